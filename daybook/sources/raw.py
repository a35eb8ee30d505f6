"""Reading the raw input tables: one Parquet data set per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED = "db_feed"
APP_LOG = "app_log"

# The catalogue snapshots: each is the whole source table on the load day.
SNAPSHOTS = (
    "sku_info",
    "spu_info",
    "base_category",
    "base_trademark",
    "sku_attr_value",
    "base_province",
    "base_dic",
    "activity_info",
    "activity_rule",
    "coupon_info",
)

# The first column of each snapshot is its key.
SNAPSHOT_KEYS = {name: ("dic_code" if name == "base_dic" else "id") for name in SNAPSHOTS}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table; Parquet keeps the declared schema, so nothing is inferred."""
    return spark.read.parquet(table_path(root, name))


def latest_delivery_day(spark: SparkSession, root: str) -> str:
    """The last business day present in the change feed (the default ``D``)."""
    row = read_table(spark, root, FEED).agg(F.max("dt").alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError(f"no deliveries in {table_path(root, FEED)}")
    return row["d"]


def first_delivery_day(spark: SparkSession, root: str) -> str:
    """The first business day present in the change feed (the first load)."""
    row = read_table(spark, root, FEED).agg(F.min("dt").alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError(f"no deliveries in {table_path(root, FEED)}")
    return row["d"]
