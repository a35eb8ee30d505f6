"""Catalogue snapshots: landing summary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.sources import raw


def snapshot_summary(snapshots: dict[str, DataFrame]) -> DataFrame:
    """One row per snapshot table: rows and distinct non-NULL keys (first column)."""
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(raw.SNAPSHOT_KEYS[name]).alias("distinct_keys"))
        .select(F.lit(name).alias("table_name"), "row_count", "distinct_keys") for name, df in snapshots.items()])
