"""Continuous upsert of the change feed into current-state tables.

The state is one streaming aggregate per source and id: the winning change
(greatest ``ts``, then ``operate_time``, then content).  A repeated or an
older change cannot displace it, so arrival order and replays do not
matter.  Deletes stay in the state as tombstones, so a late older insert
cannot bring a deleted row back; they are dropped on read.
``daybook.sources.landing.store_current_state`` stores what is read as one
table per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import config as C
from daybook.sources.feed import latest_change_order, valid_rows
from daybook.streaming.changelog import current_rows, run_updates

KEYS = ["source", "id"]


def winning_changes(feed: DataFrame) -> DataFrame:
    """Per source and id, the winning valid change (works on a stream or a static table)."""
    # Spread by key first: otherwise the task that reads a large file would sort all of its changes.
    changes = valid_rows(feed).withColumn("id", F.col("data")["id"]).repartition(*KEYS)
    agg = changes.groupBy(*KEYS).agg(
        F.max_by(F.struct("type", "ts", "data"), latest_change_order()).alias("w")
    )
    return agg.select("source", "id", F.col("w.type").alias("last_type"), F.col("w.ts").alias("ts"),
                      F.col("w.data").alias("row"))


def upsert_stream(feed_stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Run the upsert over everything available."""
    run_updates(winning_changes(feed_stream), out_dir, checkpoint_dir, KEYS)


def current_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current rows of every source table, deletes removed."""
    rows = current_rows(spark, out_dir, KEYS)
    return rows.where(F.col("last_type") != C.DELETE).select("source", "id", "last_type", "ts", "row")
