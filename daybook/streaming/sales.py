"""Live order value per province and business day from streamed lines and headers.

One streaming aggregate keeps the winning insert of each order line and of each
order header, a row of fixed size per id.  Lines and headers meet when the
totals are read, so a line waits for its header however late that is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import config as C
from daybook.functions.time import parse_business_time
from daybook.sources.feed import latest_change_order, valid_rows
from daybook.streaming.changelog import current_rows, run_updates

KEYS = ["source", "id"]


def inserted_rows(feed: DataFrame) -> DataFrame:
    """Per line id and per header id, the latest inserted row's order, day, amount and province."""
    valid = valid_rows(feed).where(F.col("type").isin(*C.INSERT_TYPES) & F.col("source").isin("order_detail", "order_info"))
    d = F.col("data")
    row = F.struct(d["order_id"].alias("order_id"), F.to_date(parse_business_time(d["create_time"])).alias("date_id"),
                   d["split_total_amount"].try_cast(C.MONEY).alias("amount"), d["province_id"].try_cast("bigint").alias("province_id"))
    # Spread by key first: otherwise the task that reads a large file would sort all of its changes.
    return valid.withColumn("id", d["id"]).repartition(*KEYS).groupBy(*KEYS).agg(F.max_by(row, latest_change_order()).alias("row")).select(*KEYS, "row.*")


def sales_stream(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    run_updates(inserted_rows(feed_stream), out_dir, checkpoint_dir, KEYS)


def province_sales(rows: DataFrame) -> DataFrame:
    """Lines, orders and order value per line day and province; lines without a known header have no province."""
    lines = rows.where(F.col("source") == "order_detail").drop("province_id")
    headers = rows.where(F.col("source") == "order_info").select(F.col("id").alias("order_id"), "province_id")
    ordered = lines.where(F.col("order_id").isNotNull()).join(headers, "order_id", "left")
    placed = ordered.unionByName(lines.where(F.col("order_id").isNull()), allowMissingColumns=True)
    return placed.groupBy("date_id", "province_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(C.MONEY).alias("order_total_amount"),
    )


def current_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    return province_sales(current_rows(spark, out_dir, KEYS))
