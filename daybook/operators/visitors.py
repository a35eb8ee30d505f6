"""Exact distinct counts over many days from stored bitmaps.

Every item (a device, say) gets a number once.  A day's items per group are then
bits in bitmaps of 4 KB, one for each block of 32,768 numbers, and the distinct
items of several days are the set bits of their union.  A 30-day count reads 30
days of bitmaps, however often each item came back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook import config as C
from daybook.operators.running import onto_days

# Numbers are dealt in this many independent series, so that no task has to order all items.
SERIES = 1024


def number_items(seen: DataFrame, item: str, known: DataFrame | None = None, series: int = SERIES) -> DataFrame:
    """Numbers of the items in ``seen`` that ``known`` doesn't hold yet: ``dt`` (first seen), item and ``number``.

    Series ``s`` deals the numbers s, s + series, s + 2 * series and so on, going on
    after the greatest one in ``known``.  The same input gives the same numbers.  Null items get none.
    """
    new = seen.where(F.col(item).isNotNull()).groupBy(item).agg(F.min("dt").alias("dt"))
    new = new.withColumn("_series", F.pmod(F.xxhash64(item), F.lit(series)))
    if known is None:
        new = new.withColumn("_next", F.col("_series"))
    else:
        dealt = known.groupBy(F.pmod("number", F.lit(series)).alias("_series")).agg((F.max("number") + series).alias("_next"))
        new = new.join(known.select(item), item, "left_anti").join(dealt, "_series", "left")
    place = F.row_number().over(Window.partitionBy("_series").orderBy(item)) - 1
    return new.select("dt", item, (F.coalesce("_next", "_series") + place * series).cast("bigint").alias("number"))


def daily_bitmaps(seen: DataFrame, groups: list[str], item: str, numbers: DataFrame) -> DataFrame:
    """Per day, group and block of numbers, a bitmap of the items seen."""
    once = seen.select("dt", *groups, item).distinct().join(numbers.select(item, "number"), item)
    return once.groupBy("dt", *groups, F.bitmap_bucket_number("number").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("items"))


def distinct_in_bitmaps(bitmaps: DataFrame, groups: list[str], day: str, alias: str,
                        horizons: tuple[int, ...] = C.HORIZONS) -> DataFrame:
    """Distinct items per group and horizon (``recent_days``) as of ``day``, from the bitmaps of its days."""
    united = onto_days(bitmaps, day, day, horizons=horizons).groupBy(F.col("as_of").alias("dt"), *groups, "recent_days", "block").agg(
        F.bitmap_or_agg("items").alias("items"))
    return united.groupBy("dt", *groups, "recent_days").agg(F.sum(F.bitmap_count("items")).cast("bigint").alias(alias))
