"""Joins on keys of which a few can hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this fraction of all rows is split over several tasks.
SPLITS = 10_000


def looked_up(rows: DataFrame, found: DataFrame, keys: list[str], spread: list[str], total: int, splits: int = SPLITS) -> DataFrame:
    """``rows`` joined with ``found``, which has one row and the number of rows (``n``) for each key.

    A key of more than 1 / splits of the ``total`` rows is cut into parts of about that size by the
    hash of the ``spread`` columns.  There can be fewer than ``splits`` such keys, so their list is small at any scale.
    """
    found = found.withColumn("parts", F.ceil(F.col("n") * splits / F.lit(max(1, total))).cast("int")).drop("n")
    frequent = found.filter(F.col("parts") > 1).select(*keys, "parts")
    part = F.pmod(F.xxhash64(*spread), F.coalesce("parts", F.lit(1)))
    rows = rows.join(F.broadcast(frequent), keys, "left").withColumn("part", part).drop("parts")
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1))
    return rows.join(found.withColumn("part", parts).drop("parts"), [*keys, "part"]).drop("part")
