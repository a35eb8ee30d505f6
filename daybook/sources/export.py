"""Publishing reports to a relational serving database by key.

Rows go through JDBC from the executors into a staging table; one keyed
merge then replaces the rows whose key already exists and inserts the rest,
inside the database, so readers never see a half-published report.  No bad
record is tolerated: a failed write or merge raises and publishes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.session import path_exists

# Serving keys of each report (every key starts with the report day).
REPORT_KEYS = {
    "report_traffic_by_channel": ["dt", "recent_days", "channel"],
    "report_page_path": ["dt", "recent_days", "source", "target"],
    "report_user_change": ["dt"],
    "report_user_retention": ["dt", "create_date", "retention_day"],
    "report_user_stats": ["dt", "recent_days"],
    "report_user_funnel": ["dt", "recent_days"],
    "report_new_buyers": ["dt", "recent_days"],
    "report_repeat_purchase_by_brand": ["dt", "recent_days", "tm_id"],
    "report_trade_by_brand": ["dt", "recent_days", "tm_id"],
    "report_trade_by_category": ["dt", "recent_days", "category1_id", "category2_id", "category3_id"],
    "report_cart_top3_by_category": ["dt", "sku_id"],
    "report_trade_stats": ["dt", "recent_days"],
    "report_order_by_province": ["dt", "recent_days", "province_id"],
    "report_coupon_stats": ["dt", "coupon_id"],
    "report_activity_stats": ["dt", "activity_id"],
}


def merge_statement(table: str, staging: str, columns: list[str], keys: list[str]) -> str:
    """A standard SQL MERGE replacing rows by key from the staging table; NULL keys match each other."""
    on = " AND ".join(f"t.{k} IS NOT DISTINCT FROM s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    matched = f"WHEN MATCHED THEN UPDATE SET {updates} " if updates else ""
    return (f"MERGE INTO {table} t USING {staging} s ON {on} {matched}"
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def upsert_statements(url: str, table: str, staging: str, columns: list[str], keys: list[str]) -> list[str]:
    """Statements that replace rows by key from the staging table, to run in one transaction.

    MySQL and MariaDB have no MERGE: there the rows with the new keys go first, then all new rows come in.
    """
    if not url.startswith(("jdbc:mysql:", "jdbc:mariadb:")):
        return [merge_statement(table, staging, columns, keys)]
    on, cols = " AND ".join(f"t.{k} <=> s.{k}" for k in keys), ", ".join(columns)
    return [f"DELETE t FROM {table} t JOIN {staging} s ON {on}", f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}"]


def _fingerprints(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with ``_key`` and ``_content``: its key and a hash of the whole row, NULL being a value of its own."""
    return df.withColumns({"_key": F.to_json(F.struct(*keys)), "_content": F.sha2(F.to_json(F.struct(*df.columns)), 256)})


def unsent(df: DataFrame, keys: list[str], sent: str) -> DataFrame:
    """Rows of a report that are new or differ from what was last sent under their key, as remembered in the folder ``sent``."""
    if not path_exists(df.sparkSession, f"{sent}/dt=*"):
        return df
    days = df.select(F.col("dt").cast("string")).distinct()
    known = df.sparkSession.read.schema("_key string, _content string, dt string").parquet(sent).join(days, "dt", "left_semi")
    return _fingerprints(df, keys).join(known, ["_key", "_content"], "left_anti").select(*df.columns)


def remember_sent(df: DataFrame, keys: list[str], sent: str) -> None:
    """Replace what is remembered of the report's days by the rows of ``df``."""
    (_fingerprints(df, keys).select("_key", "_content", F.col("dt").cast("string").alias("dt"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(sent))


def export_report(df: DataFrame, url: str, table: str, keys: list[str], properties: dict[str, str],
                  partitions: int = 3, sent: str | None = None) -> None:
    """Upsert ``df`` into ``table`` at JDBC ``url`` by ``keys``, the first of which is ``dt``.

    ``partitions`` bounds the number of parallel connections to the database.  With a folder ``sent`` only rows that
    changed since the last export are sent; an export that stops is sent again.  Each run has a staging table
    of its own, so exports side by side don't meet, and drops it at the end.
    """
    spark, changed = df.sparkSession, df if sent is None else unsent(df, keys, sent)
    if changed.isEmpty():
        return
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    changed.repartition(partitions).write.jdbc(url, staging, properties=properties)
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for statement in upsert_statements(url, table, staging, df.columns, keys):
            stmt.executeUpdate(statement)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.createStatement().executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
        conn.close()
    if sent is not None:
        remember_sent(df, keys, sent)


def _key(name: str) -> Column:
    return F.array(*[F.col("row")[column] for column in REPORT_KEYS[name]])


def serving_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """Rows of named reports as ``report, row, key``, ``row`` mapping column names to values as text.

    No bad record is tolerated: the job fails on a row without a day or on two rows with one key.
    """
    rows = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("report"), F.map_from_arrays(
            F.array(*map(F.lit, df.columns)), F.array(*[F.col(c).cast("string") for c in df.columns])).alias("row")).withColumn("key", _key(name))
        for name, df in reports.items()])
    one = rows.groupBy("report", "key").agg(F.collect_list("row").alias("rows"))
    sound = (F.size("rows") == 1) & F.col("key")[0].isNotNull()
    problem = F.concat(F.lit("bad record in "), "report", F.lit(": "), F.to_json("key"))
    return one.select("report", F.when(sound, F.col("rows")[0]).otherwise(F.raise_error(problem)).alias("row"), "key")


def published(served: DataFrame, fresh: DataFrame) -> DataFrame:
    """What a serving table of all reports holds after ``fresh`` rows replaced those with their keys; NULL keys match.

    ``served`` has ``report`` and ``row``.  ``change`` tells rows that were ``inserted``, ``replaced`` or ``kept``.
    """
    key = F.coalesce(*[F.when(F.col("report") == name, _key(name)) for name in REPORT_KEYS])
    old = served.select("report", "row", key.alias("key"))
    known = old.select("report", "key").distinct().withColumn("known", F.lit(True))
    new = fresh.join(known, ["report", "key"], "left").select(
        "report", "row", F.when(F.col("known"), "replaced").otherwise("inserted").alias("change"))
    kept = old.join(fresh.select("report", "key"), ["report", "key"], "left_anti")
    return new.unionByName(kept.select("report", "row", F.lit("kept").alias("change")))
