"""Figures of many days in one pass against those worked out day by day, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daybook import config as C
from daybook.operators.horizons import trailing_sums
from daybook.operators.running import distinct_by_day, onto_days, totals_by_day, trailing_by_day
from daybook.plans import summaries

FIRST, LAST = "2026-12-20", "2026-12-31"


@pytest.fixture(scope="module")
def daily(spark):
    """One row per day and user with gaps of all lengths, a null user and null amounts."""
    draw = random.Random(4)
    rows = []
    for user in [None, *range(12)]:
        for day in C.days_between("2026-11-01", LAST):
            if draw.random() < (0.5 if user in (None, 1) else 0.05):
                rows.append((dt.date.fromisoformat(day), user, f"name on {day}", draw.randrange(5), draw.choice([None, Decimal(draw.randrange(9999)) / 100])))
    return spark.createDataFrame(rows, "dt date, user_id long, label string, units_1d long, amount_1d decimal(16,2)").cache()


def _rows(*frames):
    return sorted((tuple(r) for df in frames for r in df.collect()), key=repr)


def test_trailing_sums_of_every_day(daily):
    found = trailing_by_day(daily, ["user_id"], ["units", "amount"], FIRST, LAST, labels=["label"])
    plain = [trailing_sums(daily, ["user_id"], ["units", "amount"], day, labels=["label"]) for day in C.days_between(FIRST, LAST)]
    assert found.dtypes == plain[0].dtypes and _rows(found) == _rows(*plain)


def test_totals_of_every_day(daily):
    measures = [("units_td", "units_1d"), ("amount_td", "amount_1d")]
    found = totals_by_day(daily, "user_id", "first", "last", measures, FIRST, LAST)
    plain = [summaries._to_date_totals(daily, day, "first", "last", measures) for day in C.days_between(FIRST, LAST)]
    assert found.dtypes == plain[0].dtypes and _rows(found) == _rows(*plain)


def test_distinct_users_of_every_day(daily):
    groups = daily.withColumn("even", F.col("user_id") % 2 == 0)
    found = distinct_by_day(groups, ["even"], "user_id", FIRST, LAST, "users")
    held = onto_days(groups, FIRST, LAST).where("user_id is not null")
    plain = held.groupBy(F.col("as_of").alias("dt"), "even", "recent_days").agg(F.count_distinct("user_id").alias("users"))
    assert _rows(found) == _rows(plain) and found.count() > 30


def test_logins_of_every_day(spark):
    """Known users start at the first load; one who never logs in stays as created, one who signs up later joins with a login."""
    history = spark.sql("""select * from values (1L, timestamp_ntz'2026-10-01 10:00:00', date'2026-11-02', date'9999-12-31'),
        (2L, timestamp_ntz'2026-10-05 10:00:00', date'2026-11-02', date'9999-12-31'), (3L, timestamp_ntz'2026-11-04 10:00:00', date'2026-11-04', date'9999-12-31')
        t(id, create_time, start_date, end_date)""")
    logins = spark.sql("""select * from values ('1', date'2026-11-02'), ('1', date'2026-11-05'), ('1', date'2026-11-05'), ('3', date'2026-11-04'), ('03', date'2026-11-04'),
        (null, date'2026-11-04') t(user_id, dt)""")
    found = summaries.user_login_by_day(logins, history, "2026-11-02", "2026-11-06")
    plain = [summaries.user_login_td(logins, history, "2026-11-02", day) for day in C.days_between("2026-11-02", "2026-11-06")]
    assert found.dtypes == plain[0].dtypes and _rows(found) == _rows(*plain)
