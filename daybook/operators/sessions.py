"""Marker-based sessions: a record with a "new session" marker opens a session.

Every record belongs to the latest opener of its device (and day) at or
before its own time; records before a device's first opener have none.
There is no inactivity gap.

The running "latest opener" is a prefix maximum, which is associative, so it
is computed in two levels: within time buckets of one device (a bounded
window), then carried across the device's earlier buckets (a window over one
row per bucket).  A device holding a large share of all records (a shared
in-store device) is thus spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a time bucket for the first level, in milliseconds.
DEFAULT_BUCKET_MS = 3_600_000


def latest_opener(
    df: DataFrame,
    group: list[str],
    ts: str,
    opens: Column,
    out: str = "session_start",
    bucket_ms: int = DEFAULT_BUCKET_MS,
    value: Column | None = None,
) -> DataFrame:
    """Add ``out``: the greatest ``ts`` of an opening record in the same ``group``
    with a time at or before this record's (equal times are peers), else NULL.

    ``value`` is carried instead of ``ts`` if given, e.g. a struct that starts with it."""
    bucket = F.floor(F.col(ts) / F.lit(bucket_ms)).cast("bigint")
    keyed = df.withColumn("_bucket", bucket).withColumn("_open_ts", F.when(opens, F.col(ts) if value is None else value))
    within = (
        Window.partitionBy(*group, "_bucket")
        .orderBy(F.col(ts))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    keyed = keyed.withColumn("_local", F.max("_open_ts").over(within))
    per_bucket = keyed.groupBy(*group, "_bucket").agg(F.max("_open_ts").alias("_bucket_open"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_carry", F.max("_bucket_open").over(earlier)).drop("_bucket_open")
    keys = [*group, "_bucket"]
    carry = carry.withColumnsRenamed({c: f"_c_{c}" for c in keys})
    joined = keyed.join(carry, [keyed[c].eqNullSafe(carry[f"_c_{c}"]) for c in keys], "left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop(
        "_bucket", "_open_ts", "_local", "_carry", *[f"_c_{c}" for c in keys]
    )


def session_ids(df: DataFrame, device: str, day: str, ts: str, opens: Column,
                bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``session_id`` = ``<device>-<opener ts>``; NULL before the device's first opener."""
    with_start = latest_opener(df, [day, device], ts, opens, "_session_start", bucket_ms)
    return with_start.withColumn(
        "session_id", F.concat(F.col(device), F.lit("-"), F.col("_session_start").cast("string"))
    ).drop("_session_start")
