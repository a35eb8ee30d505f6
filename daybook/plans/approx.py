"""Approximate traffic statistics for dashboards.

Distinct visitors use mergeable HyperLogLog sketches: one sketch per day and
channel, unioned per horizon, so a 30-day estimate never re-reads raw rows
and sketches stay a few kilobytes whatever the traffic.  Session-length
quantiles use Spark's Greenwald-Khanna ``percentile_approx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import config as C
from daybook.operators.horizons import by_horizon, day_range

# HyperLogLog precision (log2 of the register count): about 0.8% relative error.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most 1/ACCURACY of the row count.
QUANTILE_ACCURACY = 10_000


def channel_uv_estimate(sessions_1d: DataFrame, day: str) -> DataFrame:
    """Estimated distinct devices per channel over 1, 7 and 30 days."""
    daily = day_range(sessions_1d, C.horizon_start(day, max(C.HORIZONS)), day).groupBy("dt", "channel").agg(
        F.hll_sketch_agg("mid_id", HLL_LG_K).alias("sketch")
    )
    return by_horizon(daily, day).groupBy("recent_days", "channel").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("uv_estimate")
    ).select(F.lit(day).cast("date").alias("dt"), "recent_days", "channel", "uv_estimate")


def session_duration_quantiles(sessions_1d: DataFrame, day: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session length per channel, 30 days."""
    rows = day_range(sessions_1d, C.horizon_start(day, 30), day)
    q = F.percentile_approx("during_time_1d", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = rows.groupBy("channel").agg(F.count(F.lit(1)).alias("session_count"), q.alias("q"))
    return out.select(
        F.lit(day).cast("date").alias("dt"), "channel", F.col("session_count").cast("bigint"),
        F.col("q")[0].cast("bigint").alias("p50_ms"), F.col("q")[1].cast("bigint").alias("p90_ms"),
        F.col("q")[2].cast("bigint").alias("p99_ms"),
    )
