"""The app clickstream log: delivery summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.time import business_time


def delivery_summary(records: DataFrame) -> DataFrame:
    """Per delivery day: distinct records, page views, launches, errors and late records.

    A record is late when its own time, read in GMT+8, falls on a business
    day before the delivery day.
    """
    late = F.to_date(business_time(F.col("ts"))) < F.to_date("dt")
    return records.groupBy("dt").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("page").isNotNull()).alias("page_views"),
        F.count_if(F.col("start").isNotNull()).alias("launches"),
        F.count_if(F.col("err").isNotNull()).alias("errors"),
        F.count_if(late).alias("late"),
    )
