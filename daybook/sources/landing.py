"""Landing: deliveries become typed tables, one per source table, partitioned by delivery day.

Files arrive as ``<files>/<table>/dt=<day>/``: catalogue snapshots as tab-separated text, change feeds
and the app log as JSON lines.  A table or day without a folder was not delivered and is skipped.
Every write replaces just the days it was given.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.session import path_exists, scratch_folder
from daybook.sources.feed import SOURCE_FIELDS, distinct_loaded, summary_of, typed_changes
from daybook.sources.files import read_json_lines, read_quoted_snapshot

#: Declared columns of the catalogue snapshots.
SNAPSHOT_SCHEMAS = {
    "sku_info": "id bigint, spu_id bigint, price decimal(16,2), sku_name string, sku_desc string, weight decimal(16,2), "
                "tm_id bigint, category3_id bigint, sku_default_igm string, is_sale string, create_time string",
    "spu_info": "id bigint, spu_name string, description string, category3_id bigint, tm_id bigint",
    "base_category": "id bigint, name string, parent_id bigint, level int",
    "base_trademark": "id bigint, tm_name string, logo_url string",
    "sku_attr_value": "id bigint, attr_id bigint, value_id bigint, sku_id bigint, attr_name string, value_name string",
    "base_province": "id bigint, name string, region_id bigint, area_code string, iso_code string, iso_3166_2 string",
    "base_dic": "dic_code string, dic_name string, parent_code string, create_time string, operate_time string",
    "activity_info": "id bigint, activity_name string, activity_type string, activity_desc string, start_time string, "
                     "end_time string, create_time string",
    "activity_rule": "id bigint, activity_id bigint, activity_type string, condition_amount decimal(16,2), condition_num bigint, "
                     "benefit_amount decimal(16,2), benefit_discount decimal(16,2), benefit_level string",
    "coupon_info": "id bigint, coupon_name string, coupon_type string, condition_amount decimal(16,2), condition_num bigint, "
                   "activity_id bigint, benefit_amount decimal(16,2), benefit_discount decimal(16,2), create_time string, "
                   "range_type string, limit_num bigint, taken_count bigint, start_time string, end_time string, "
                   "operate_time string, expire_time string",
}

#: Declared columns of one change of any source table, and of one app log record.
CHANGE_SCHEMA = "type string, ts bigint, data map<string,string>, old map<string,string>"
RECORD_SCHEMA = (
    "common struct<ar:string, ba:string, ch:string, is_new:string, md:string, mid:string, os:string, uid:string, vc:string>, "
    "page struct<during_time:bigint, item:string, item_type:string, last_page_id:string, page_id:string, source_type:string>, "
    "actions array<struct<action_id:string, item:string, item_type:string, ts:bigint>>, "
    "displays array<struct<display_type:string, item:string, item_type:string, `order`:string, pos_id:string>>, "
    "start struct<entry:string, loading_time:bigint, open_ad_id:bigint, open_ad_ms:bigint, open_ad_skip_ms:bigint>, "
    "err struct<error_code:bigint, msg:string>, ts bigint"
)
FILE_SCHEMAS = {**SNAPSHOT_SCHEMAS, **{source: CHANGE_SCHEMA for source in SOURCE_FIELDS}, "app_log": RECORD_SCHEMA}


def replace_days(df: DataFrame, path: str, days: list[str]) -> None:
    """Replace the partitions ``days`` of the table at ``path`` by the rows of ``df``.

    A day left without rows ends empty, and a table without any rows still has its columns.
    """
    spark, empty = df.sparkSession, []
    if path_exists(spark, path):
        stored = spark.read.schema("dt string").parquet(path).where(F.col("dt").isin(days)).distinct()
        empty = [r.dt for r in stored.join(df.select(F.col("dt").cast("string")), "dt", "left_anti").collect()]
    (df.hint("rebalance", F.col("dt")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").parquet(path))
    if not path_exists(spark, f"{path}/dt=*"):
        empty = days[-1:]
    for day in empty:
        df.drop("dt").limit(0).write.mode("overwrite").parquet(f"{path}/dt={day}")


def land_files(spark: SparkSession, files: str, tables: str, days: list[str], concurrency: int = 8) -> DataFrame:
    """Land the files of ``days`` under ``files`` as typed Parquet tables under ``tables``.

    Returns a row per table and day: whether it was delivered, its rows and the NULLs among its columns.
    """

    def land(name: str) -> bool:
        if not path_exists(spark, f"{files}/{name}"):
            return False
        read = read_quoted_snapshot if name in SNAPSHOT_SCHEMAS else read_json_lines
        rows = read(spark, f"{files}/{name}", f"{FILE_SCHEMAS[name]}, dt string").where(F.col("dt").isin(days))
        replace_days(rows, f"{tables}/{name}", days)
        return True

    with ThreadPoolExecutor(concurrency) as pool:
        landed = [name for name, found in zip(FILE_SCHEMAS, pool.map(land, FILE_SCHEMAS)) if found]
    expected = spark.range(1).select(F.explode(F.array(*map(F.lit, FILE_SCHEMAS))).alias("table_name")).select(
        "table_name", F.explode(F.array(*map(F.lit, days))).alias("dt"))
    counts = [_counts(spark, f"{tables}/{name}", f"{FILE_SCHEMAS[name]}, dt string", name) for name in landed]
    if not counts:
        counts = [expected.select("table_name", "dt", F.lit(0).alias("row_count"), F.lit(0).alias("null_values")).limit(0)]
    found = expected.join(reduce(DataFrame.unionByName, counts), ["table_name", "dt"], "left")
    return found.select("table_name", "dt", F.col("row_count").isNotNull().alias("delivered"),
                        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_values")])


def once_each(log: DataFrame) -> DataFrame:
    """The distinct records, spread by content first: otherwise the task that reads a large file would hold all of its records."""
    return log.repartition(*log.columns).distinct()


def land_log(log: DataFrame, table: str) -> DataFrame:
    """Land log records under ``table``, partitioned by ``dt``; returns the landed records of the days that ``log`` holds.

    Records delivered twice land once, and the days of ``log`` replace what was landed for them before.
    """
    spark, days = log.sparkSession, [r.dt for r in log.select("dt").distinct().collect()]
    replace_days(once_each(log), table, days)
    return spark.read.schema(log.schema).parquet(table).where(F.col("dt").isin(days))


def land_snapshots(snapshots: dict[str, DataFrame], tables: str, day: str, concurrency: int = 8) -> dict[str, DataFrame]:
    """Land each catalogue snapshot as partition ``dt = day`` of its table, with its declared columns; other days stay.

    Returns the landed rows by table name.
    """

    def land(name: str) -> DataFrame:
        declared = StructType.fromDDL(SNAPSHOT_SCHEMAS[name])
        path = f"{tables}/{name}/dt={day}"
        snapshots[name].select(*[F.col(f.name).cast(f.dataType) for f in declared]).write.mode("overwrite").parquet(path)
        return snapshots[name].sparkSession.read.schema(declared).parquet(path)

    with ThreadPoolExecutor(concurrency) as pool:
        return dict(zip(snapshots, pool.map(land, snapshots), strict=True))


def add_log_files(spark: SparkSession, files: str, table: str, checkpoint: str) -> DataFrame:
    """Add the records of log files not yet taken up to their days under ``table``; returns all landed records.

    ``files`` holds JSON lines in folders ``dt=<day>``.  The checkpoint remembers every file, however old, so each
    counts once, also when a load stops half way and is started again.  Records stay as they came,
    repeated and late ones included.
    """
    schema = f"{RECORD_SCHEMA}, dt string"
    fresh = spark.readStream.schema(schema).option("basePath", files).option("maxFileAge", "36500d").json(files)
    adding = fresh.writeStream.partitionBy("dt").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table, format="parquet")
    adding.awaitTermination()
    return spark.read.schema(schema).parquet(table)


def _counts(spark: SparkSession, path: str, schema: str, name: str) -> DataFrame:
    rows = spark.read.schema(schema).parquet(path)
    nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("bigint") for c in rows.columns if c != "dt"])
    return rows.groupBy("dt").agg(F.count("*").alias("row_count"), F.sum(nulls).alias("null_values")).select(
        F.lit(name).alias("table_name"), "dt", "row_count", "null_values")


def land_changes(feed: DataFrame, tables: str, concurrency: int = 8) -> DataFrame:
    """Land change feed rows as one typed table per source table, and those that do not parse as ``quarantine``.

    Repeated deliveries land once.  Returns rows, quarantined rows and repeats per source, day and type.
    The feed is made distinct once, in a scratch folder that all tables are then read from.
    """
    spark, distinct = feed.sparkSession, distinct_loaded(feed)
    staged = scratch_folder(spark, "distinct-changes")
    distinct.write.partitionBy("source").parquet(staged)
    rows = spark.read.schema(distinct.schema).parquet(staged)
    days = [r.dt for r in rows.select("dt").distinct().collect()]
    valid, bad = rows.where(F.size("bad_fields") == 0), rows.where(F.size("bad_fields") > 0)
    written = {source: typed_changes(valid, source) for source in SOURCE_FIELDS}
    written["quarantine"] = bad.select("source", "type", "ts", "data", "old", F.col("bad_fields")[0].alias("failing_field"), "dt")
    with ThreadPoolExecutor(concurrency) as pool:
        list(pool.map(lambda name: replace_days(written[name], f"{tables}/{name}", days), written))
    return summary_of(rows)


def store_current_state(state: DataFrame, tables: str) -> DataFrame:
    """Store the current rows in the new folder ``tables``, one table ``source=<name>`` per source table; returns them all."""
    state.write.partitionBy("source").parquet(tables)
    return state.sparkSession.read.schema(state.schema).parquet(tables).select(*state.columns)
