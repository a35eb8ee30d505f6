"""Live app sessions per device, cut while the app log streams in.

A page record without a previous page opens a session; every page record
belongs to the latest opener of its device at or before it.  The stream cuts
each device's time into short slices and keeps, per device and slice, what an
opener that arrives late needs to split a session: time, dwell and user of
each record.  Once the watermark has passed a slice no record can change it any
more and its state ends; only its sessions remain, in the output.

A session that runs on over the end of a slice is put together when sessions
are read, from one row per session and slice.  A shared device with a large
share of all records is thus spread over many state rows and tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.functions.time import business_time
from daybook.operators.sessions import latest_opener
from daybook.streaming.changelog import current_rows, run_updates
from daybook.streaming.traffic import LATENESS, RECORD_COLUMNS

SLICE_MS = 600_000
DAY_MS = 86_400_000

PIECE = ["mid_id", "slice_start", "opener"]


def device_slices(log: DataFrame, lateness: str = LATENESS, slice_ms: int = SLICE_MS) -> DataFrame:
    """Stream of the page records per device and slice, given anew whenever one arrives; identical records count once."""
    common, page = F.col("common"), F.col("page")
    slice_start = (F.floor(F.col("ts") / F.lit(slice_ms)) * F.lit(slice_ms)).cast("bigint")
    record = F.struct("ts", F.xxhash64(*RECORD_COLUMNS).alias("digest"), page["last_page_id"].isNull().alias("opens"),
                      F.coalesce(page["during_time"], F.lit(0)).cast("bigint").alias("dwell"), common["uid"].alias("uid"))
    records = log.where(page.isNotNull()).select(
        common["mid"].alias("mid_id"), slice_start.alias("slice_start"), F.timestamp_millis(slice_start).alias("slice_time"),
        record.alias("record"))
    return records.withWatermark("slice_time", lateness).groupBy("mid_id", "slice_start", "slice_time").agg(
        F.collect_set("record").alias("records"))


def session_pieces(slices: DataFrame) -> DataFrame:
    """The sessions within each slice, and the part before its first opener.

    A late opener leaves all earlier openers in place, so the latest row of each
    (device, slice, opener) is right; the part before the first opener is given
    even when empty, as it may have shrunk.
    """
    # An empty record without a time stands for the part before the first opener.
    empty = F.array(F.get("records", F.lit(-1)))
    records = slices.select("mid_id", "slice_start", F.inline(F.concat("records", empty)))
    so_far = Window.partitionBy("mid_id", "slice_start").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cut = records.withColumn("opener", F.max(F.when(F.col("opens"), F.col("ts"))).over(so_far))
    return cut.groupBy(*PIECE).agg(
        F.max("ts").alias("last_ts"), F.count("ts").alias("page_count"), F.coalesce(F.sum("dwell"), F.lit(0)).alias("during_time"),
        F.min(F.when(F.col("uid").isNotNull(), F.struct(F.col("ts").alias("user_ts"), F.col("uid").alias("user_id")))).alias("first_user"),
    ).select(*PIECE, "last_ts", "page_count", "during_time", "first_user.*")


def sessions_stream(log_stream: DataFrame, out_dir: str, checkpoint_dir: str, lateness: str = LATENESS,
                    slice_ms: int = SLICE_MS) -> None:
    """Take up what the log stream has to offer and stop; a later run goes on from the checkpoint."""
    run_updates(device_slices(log_stream, lateness, slice_ms), out_dir, checkpoint_dir, PIECE, derive=session_pieces)


def joined_sessions(pieces: DataFrame) -> DataFrame:
    """Whole sessions, across slices and days; records before a device's first opener are left out."""
    filled = pieces.where(F.col("page_count") > 0).withColumn("starts", F.coalesce("opener", "slice_start"))
    placed = latest_opener(filled, ["mid_id"], "starts", F.col("opener").isNotNull(), "session", bucket_ms=DAY_MS)
    sessions = placed.where(F.col("session").isNotNull()).groupBy("mid_id", "session").agg(
        F.max("last_ts").alias("last_ts"), F.sum("page_count").alias("page_count"), F.sum("during_time").alias("during_time"),
        F.min(F.when(F.col("user_ts").isNotNull(), F.struct("user_ts", "user_id"))).alias("first_user"),
    )
    return sessions.select(
        "mid_id", business_time(F.col("session")).alias("session_start"), business_time(F.col("last_ts")).alias("session_end"),
        "page_count", "during_time", F.col("first_user.user_id").alias("user_id"),
    )


def current_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    return joined_sessions(current_rows(spark, out_dir, PIECE))
