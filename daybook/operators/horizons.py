"""Horizons: trailing sums over several windows in one scan, per-horizon copies and unpivots.

A horizon ``n`` ending on day D covers ``[D-n+1, D]``.  Day bounds are
literals, so a day-partitioned scan is pruned to the 30 days it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import config as C


def day_range(df: DataFrame, first: str, last: str, col: str = "dt") -> DataFrame:
    """Rows whose ``col`` lies in ``[first, last]`` (literal bounds for partition pruning)."""
    return df.where((F.col(col) >= F.lit(first).cast("date")) & (F.col(col) <= F.lit(last).cast("date")))


def trailing_sums(daily: DataFrame, keys: list[str], measures: list[str], day: str,
                  horizons: tuple[int, ...] = C.TRAILING_HORIZONS, labels: list[str] | None = None) -> DataFrame:
    """Sum ``<m>_1d`` columns over each trailing horizon ending on ``day``, in one pass.

    One row per key present in the widest horizon; narrower horizons sum only
    their own days and give 0 when a key has none there.  Labels (names,
    codes) come from the key's latest day, so a rename never splits a key.
    """
    widest = max(horizons)
    rows = day_range(daily, C.horizon_start(day, widest), day)
    types = dict(daily.dtypes)
    aggs = []
    for n in horizons:
        start = F.lit(C.horizon_start(day, n)).cast("date")
        for m in measures:
            src = f"{m}_1d"
            value = F.col(src) if n == widest else F.when(F.col("dt") >= start, F.col(src))
            aggs.append(F.coalesce(F.sum(value), F.lit(0)).cast(types[src]).alias(f"{m}_{n}d"))
    if labels:
        aggs.append(F.max_by(F.struct(*labels), F.col("dt")).alias("_labels"))
    out = rows.groupBy(*keys).agg(*aggs)
    label_cols = [F.col(f"_labels.{c}").alias(c) for c in labels] if labels else []
    return out.select(
        F.lit(day).cast("date").alias("dt"), *keys, *label_cols,
        *[f"{m}_{n}d" for n in horizons for m in measures],
    )


def horizon_sums(daily: DataFrame, keys: list[str], measures: list[str], day: str,
                 horizons: tuple[int, ...] = C.HORIZONS) -> DataFrame:
    """Sum ``<m>_1d`` columns over every horizon in one pass: ``keys, recent_days`` and ``<m>`` columns.

    A key of the widest horizon has a row in all, save that a one-day row needs the key on ``day`` itself.
    """
    types = dict(daily.dtypes)
    starts = {n: F.lit(C.horizon_start(day, n)).cast("date") for n in horizons}
    sums = [F.coalesce(F.sum(F.when(F.col("dt") >= start, F.col(f"{m}_1d"))), F.lit(0)).cast(types[f"{m}_1d"]).alias(f"{m}_{n}d")
            for n, start in starts.items() for m in measures]
    rows = day_range(daily, C.horizon_start(day, max(horizons)), day).groupBy(*keys).agg(F.max("dt").alias("_last"), *sums)
    every = unpivot_horizons(rows, [*keys, "_last"], measures, horizons)
    return every.where((F.col("recent_days") > 1) | (F.col("_last") == F.lit(day).cast("date"))).drop("_last")


def by_horizon(df: DataFrame, day: str, horizons: tuple[int, ...] = C.HORIZONS, col: str = "dt") -> DataFrame:
    """Copy each row into every horizon that contains its day, as ``recent_days``.

    The widest horizon is applied first as a literal range, so the scan is
    pruned before rows are copied.
    """
    rows = day_range(df, C.horizon_start(day, max(horizons)), day, col)
    d = F.lit(day).cast("date")
    spread = rows.withColumn(
        "recent_days",
        F.explode(F.filter(F.array(*[F.lit(n) for n in horizons]),
                           lambda n: F.col(col) >= F.date_sub(d, n - 1))),
    )
    return spread


def unpivot_horizons(df: DataFrame, keep: list[str], measures: list[str],
                     horizons: tuple[int, ...] = C.TRAILING_HORIZONS) -> DataFrame:
    """Turn ``<m>_7d`` and ``<m>_30d`` columns into one row per horizon with ``<m>`` columns."""
    structs = [
        F.struct(F.lit(n).alias("recent_days"), *[F.col(f"{m}_{n}d").alias(m) for m in measures])
        for n in horizons
    ]
    return df.select(*keep, F.inline(F.array(*structs)))
