"""Distinct visitors from stored bitmaps against counting them anew, on made-up sessions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from daybook import config as C
from daybook.operators.visitors import daily_bitmaps, distinct_in_bitmaps, number_items
from daybook.plans.reports import channel_sessions_1d, stored_traffic_by_channel, traffic_by_channel

DAY = "2026-12-31"


@pytest.fixture(scope="module")
def sessions(spark):
    """Sessions of 60 days: devices that come back, a channel of its own for some, null channels and devices."""
    draw = random.Random(5)
    rows = [(dt.date.fromisoformat(day), draw.choice([None, "web", "app"]) if draw.random() < 0.9 else f"only {day}",
             draw.choice([None, *(f"m{i}" for i in range(300))]), draw.randrange(90_000), draw.randrange(1, 4))
            for day in C.days_between(C.horizon_start(DAY, 60), DAY) for _ in range(20)]
    return spark.createDataFrame(rows, "dt date, channel string, mid_id string, during_time_1d long, page_count_1d long").cache()


def test_numbers_go_on_from_day_to_day(sessions):
    cut = F.lit("2026-12-10").cast("date")
    early = number_items(sessions.where(F.col("dt") < cut), "mid_id", series=4).cache()
    late = number_items(sessions.where(F.col("dt") >= cut), "mid_id", early, series=4)
    both = [*early.collect(), *late.collect()]
    devices = {r.mid_id for r in sessions.select("mid_id").distinct().collect()} - {None}
    assert late.count() > 0 and sorted(r.mid_id for r in both) == sorted(devices)
    assert len({r.number for r in both}) == len(both) and max(r.number for r in both) < 2 * len(both)
    first = {r.mid_id: r.d for r in sessions.groupBy("mid_id").agg(F.min("dt").alias("d")).collect()}
    assert all(first[r.mid_id] == r.dt for r in both)


def test_bitmaps_count_visitors_exactly(sessions):
    # Numbers far apart fall into several blocks.
    numbers = number_items(sessions, "mid_id", series=7).withColumn("number", F.col("number") * 1000)
    bitmaps = daily_bitmaps(sessions, ["channel"], "mid_id", numbers).cache()
    assert bitmaps.select("block").distinct().count() > 5
    found = {(r.channel, r.recent_days): r.n for r in distinct_in_bitmaps(bitmaps, ["channel"], DAY, "n").collect()}
    expected = {}
    for n in C.HORIZONS:
        held = sessions.where(F.col("dt") >= F.lit(C.horizon_start(DAY, n)).cast("date")).groupBy("channel").agg(F.count_distinct("mid_id").alias("n"))
        expected |= {(r.channel, n): r.n for r in held.collect() if r.n}
    assert found == expected


def test_the_stored_report_equals_the_one_from_sessions(sessions):
    bitmaps = daily_bitmaps(sessions, ["channel"], "mid_id", number_items(sessions, "mid_id"))
    found, plain = stored_traffic_by_channel(channel_sessions_1d(sessions), bitmaps, DAY), traffic_by_channel(sessions, DAY)
    assert found.dtypes == plain.dtypes
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
