"""Exact decimal rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.config import MONEY


def ratio_half_up(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded half up to two decimals.

    Both sides have two decimals at most.  The quotient is rounded once, in whole
    hundredths, so 29.00 / 200.00 is 0.15 and 289999.99 / 2000000.00 is 0.14.
    NULL when either side is NULL or the divisor is 0.
    """
    num, den = (F.abs(c.cast("decimal(20,2)")) * 100 for c in (numerator, denominator))
    num, den = (num * scale).cast("decimal(26,0)"), den.cast("decimal(22,0)")
    hundredths = F.call_function("div", num * 200 + den, F.when(den != 0, den * 2))
    minus = (numerator < 0) != (denominator < 0)
    return (F.when(minus, -hundredths).otherwise(hundredths).cast("decimal(18,0)") / 100).cast(MONEY)
