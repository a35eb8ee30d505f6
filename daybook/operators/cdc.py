"""Change-detection selectors over typed change-feed rows.

Typed rows (see ``daybook.sources.feed.typed_changes``) carry ``type``,
``ts``, ``dt``, the raw ``data`` and ``old`` maps and one column per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook import config as C
from daybook.functions.time import seconds_to_business_time
from daybook.sources.feed import latest_change_order

# Stand-in delivery day shared by all bootstrap rows, so that "same type, and
# for inserts the same delivery day" becomes a plain equi-join key.
_BOOTSTRAP_DAY = "0001-01-01"


def of_type(df: DataFrame, *types: str) -> DataFrame:
    """Rows whose change type is one of ``types``."""
    return df.where(F.col("type").isin(*types))


def is_bootstrap() -> Column:
    return F.col("type") == C.BOOTSTRAP_INSERT


def column_changed(name: str) -> Column:
    """An update whose ``old`` map has the key ``name`` (its old value may be NULL)."""
    return (F.col("type") == C.UPDATE) & F.coalesce(F.map_contains_key("old", F.lit(name)), F.lit(False))


def transitioned_to(name: str, value: str) -> Column:
    """An update that changed ``name`` and left it at ``value``."""
    return column_changed(name) & (F.col("data")[name] == F.lit(value))


def reached(name: str, value: str) -> Column:
    """A bootstrap row already at ``value``, or an update that moved ``name`` to ``value``."""
    return (is_bootstrap() & (F.col("data")[name] == F.lit(value))) | transitioned_to(name, value)


def filing_day(event_time: Column) -> Column:
    """Partition day of a fact: the event's day for bootstrap rows, the delivery day otherwise."""
    return F.when(is_bootstrap(), F.to_date(event_time)).otherwise(F.col("dt"))


def change_time() -> Column:
    """The commit time of a change (``ts``, epoch seconds) as GMT+8 wall time."""
    return seconds_to_business_time(F.col("ts"))


def match_day() -> Column:
    """Join key for "same type and, for inserts, the same delivery day"."""
    return F.when(is_bootstrap(), F.lit(_BOOTSTRAP_DAY).cast("date")).otherwise(F.col("dt"))


def one_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key: the latest change (greatest ``ts``, then ``operate_time``, then content).

    Of one change delivered on several days the earliest delivery (``dt``, where the rows have it) stays.
    An aggregate rather than a window, so a key with many rows is reduced map-side before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    earliest = [(-F.unix_date("dt")).alias("earliest")] if "dt" in df.columns else []
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), F.struct(latest_change_order().alias("latest"), *earliest)).alias("_w"))
        .select(*keys, "_w.*")
    )


def positive_delta(name: str) -> Column:
    """Units added by a change: an insert's value, or the increase of an update; else NULL."""
    new = F.col("data")[name].try_cast("bigint")
    old = F.col("old")[name].try_cast("bigint")
    return (
        F.when(F.col("type") == C.INSERT, new)
        .when(column_changed(name) & old.isNotNull() & (new > old), new - old)
    )
