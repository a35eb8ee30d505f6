"""Trailing sums, distinct counts and lifetime totals for every day of a range, in one pass.

A value counts from the day on which it comes in to the day on which it leaves a horizon, so
it is added on the one and taken off on the other.  A running sum over these changes gives a
key's figures from each change to the next: an interval.  Only the result is spread over
days.  The work thus follows the number of changes, not the number of days times horizons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook import config as C
from daybook.operators.horizons import day_range


def _date(day: str) -> Column:
    return F.lit(day).cast("date")


def spread(intervals: DataFrame, first: str, last: str) -> DataFrame:
    """One row per day of ``[first, last]`` that lies in a row's interval ``[_from, _to]``, as column ``dt``."""
    cut = intervals.withColumn("_from", F.greatest("_from", _date(first))).withColumn("_to", F.least("_to", _date(last)))
    return cut.where(F.col("_from") <= F.col("_to")).withColumn("dt", F.explode(F.sequence("_from", "_to"))).drop("_from", "_to")


def until_next(keys: list[str]) -> Column:
    """Last day before the key's next change; the end of time for its latest."""
    following = F.lead("_from").over(Window.partitionBy(*keys).orderBy("_from"))
    return F.coalesce(F.date_sub(following, 1), _date(C.OPEN_END_DATE))


def so_far(keys: list[str]):
    """Window over a key's changes up to the current one."""
    return Window.partitionBy(*keys).orderBy("_from").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing_by_day(daily: DataFrame, keys: list[str], measures: list[str], first: str, last: str,
                    horizons: tuple[int, ...] = C.TRAILING_HORIZONS, labels: list[str] | None = None) -> DataFrame:
    """What :func:`~daybook.operators.horizons.trailing_sums` gives for every day from ``first`` to ``last``.

    ``daily`` has one row per day and key.  A key has a row on each day on which its widest horizon holds any.
    """
    widest, types = max(horizons), dict(daily.dtypes)
    rows = day_range(daily, C.horizon_start(first, widest), last)
    moved = rows.withColumn("_left", F.explode(F.array(*map(F.lit, (0, *horizons)))))  # 0: comes in; n: leaves horizon n
    names = {(m, n): f"{m}_{n}d" for n in horizons for m in measures}
    sign = lambda n: F.when(F.col("_left") == 0, 1).when(F.col("_left") == n, -1)
    sums = [F.sum(F.when(F.col("_left") == 0, F.col(f"{m}_1d")).when(F.col("_left") == n, -F.col(f"{m}_1d"))).alias(name)
            for (m, n), name in names.items()]
    changes = moved.groupBy(*keys, F.date_add("dt", F.col("_left")).alias("_from")).agg(
        F.sum(sign(widest)).alias("_present"), F.max(F.when(F.col("_left") == 0, F.struct(*(labels or ["dt"])))).alias("_labels"), *sums)
    window = so_far(keys)
    running = changes.select(
        *keys, "_from", until_next(keys).alias("_to"), F.sum("_present").over(window).alias("_present"),
        F.last("_labels", ignorenulls=True).over(window).alias("_labels"),
        *[F.coalesce(F.sum(name).over(window), F.lit(0)).cast(types[f"{m}_1d"]).alias(name) for (m, _), name in names.items()])
    out = spread(running.where(F.col("_present") > 0), first, last)
    return out.select("dt", *keys, *[F.col(f"_labels.{c}").alias(c) for c in labels or []], *names.values())


def distinct_by_day(daily: DataFrame, groups: list[str], item: str, first: str, last: str, alias: str,
                    horizons: tuple[int, ...] = C.HORIZONS) -> DataFrame:
    """Distinct non-null items per group, horizon (``recent_days``) and day from ``first`` to ``last``; exact.

    An item counts from each day on which it occurs until it leaves the horizon or occurs again.
    """
    seen = day_range(daily, C.horizon_start(first, max(horizons)), last).where(F.col(item).isNotNull()).select(*groups, item, "dt").distinct()
    again = F.lead("dt").over(Window.partitionBy(*groups, item).orderBy("dt"))
    changes = seen.withColumn("_again", again).select(*groups, "dt", "_again", F.explode(F.array(*map(F.lit, horizons))).alias("recent_days"))
    leaves = F.least(F.date_add("dt", F.col("recent_days")), F.col("_again"))  # least() skips nulls
    keys = [*groups, "recent_days"]
    changes = changes.select(*keys, F.inline(F.array(
        F.struct(F.col("dt").alias("_from"), F.lit(1).alias("_n")), F.struct(leaves.alias("_from"), F.lit(-1).alias("_n")))))
    changes = changes.groupBy(*keys, "_from").agg(F.sum("_n").alias("_n"))
    running = changes.select(*keys, "_from", until_next(keys).alias("_to"), F.sum("_n").over(so_far(keys)).cast("bigint").alias(alias))
    return spread(running.where(F.col(alias) > 0), first, last).select("dt", *keys, alias)


def totals_by_day(daily: DataFrame, key: str, first_seen: str, last_seen: str, measures: list[tuple[str, str]], first: str,
                  last: str) -> DataFrame:
    """Lifetime totals (name, summed column) per key for every day from ``first`` to ``last``, with the first and latest day so far."""
    types, window = dict(daily.dtypes), so_far([key])
    changes = daily.where(F.col("dt") <= _date(last)).groupBy(key, F.col("dt").alias("_from")).agg(
        *[F.sum(source).alias(source) for _, source in measures])
    running = changes.select(
        key, "_from", until_next([key]).alias("_to"), F.min("_from").over(window).alias(first_seen), F.col("_from").alias(last_seen),
        *[F.coalesce(F.sum(source).over(window), F.lit(0)).cast(types[source]).alias(name) for name, source in measures])
    return spread(running, first, last).select("dt", key, first_seen, last_seen, *[name for name, _ in measures])


def onto_days(df: DataFrame, first: str, last: str, col: str = "dt", horizons: tuple[int, ...] = C.HORIZONS) -> DataFrame:
    """Copy each row to every day of ``[first, last]`` (``as_of``) and horizon (``recent_days``) that holds its own day.

    Meant for rows that are already summed per day.
    """
    own, rows = F.col(col), day_range(df, C.horizon_start(first, max(horizons)), last, col)
    days = F.sequence(F.greatest(own, _date(first)), F.least(F.date_add(own, max(horizons) - 1), _date(last)))
    held = rows.withColumn("as_of", F.explode(days)).withColumn("recent_days", F.explode(F.array(*map(F.lit, horizons))))
    return held.where(F.datediff("as_of", own) < F.col("recent_days"))
