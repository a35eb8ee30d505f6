"""The stored daily load: exact rates, and a user history that survives stops and reruns."""

from __future__ import annotations

from functools import reduce
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import config as C
from daybook import jobs
from daybook.functions.numbers import ratio_half_up
from daybook.plans import dimensions, pipeline
from daybook.plans.warehouse import Warehouse
from daybook.session import scratch_folder

DAY = "2026-12-02"
VERSION = "id long, login_name string, start_date date, end_date date"


@pytest.mark.parametrize(("numerator", "denominator", "rate"), [
    ("29.00", "200.00", "0.15"), ("289999.99", "2000000.00", "0.14"), ("-1.00", "8.00", "-0.13"), ("1", "0", None), (None, "1", None)])
def test_a_rate_is_rounded_once(spark, numerator, denominator, rate):
    df = spark.createDataFrame([(numerator, denominator)], "a string, b string").select(
        *(F.col(c).cast("decimal(16,2)").alias(c) for c in "ab"))
    found = df.select(ratio_half_up(F.col("a"), F.col("b")).cast("string")).first()[0]
    assert found == rate


@pytest.fixture
def load(spark, monkeypatch):
    """A warehouse whose history has two users; the day's changes are (id, name) rows made up for the test."""
    monkeypatch.setattr(dimensions, "daily_user_changes", lambda df: df)
    monkeypatch.setattr(dimensions, "user_version_rows", lambda df: df.select("id", "login_name", F.col("dt").alias("start_date"), "end_date"))
    load = pipeline.DailyLoad(spark, "unused", scratch_folder(spark, "history-test"))
    first = spark.sql(f"select * from values (1L, 'a', date'2026-12-01', date'{C.OPEN_END_DATE}'), (2L, 'b', date'2026-12-01', date'{C.OPEN_END_DATE}') t(id, login_name, start_date, end_date)")
    load.write_days(first, "dim/dim_user_history", "end_date")
    return load


def _advance(load, names):
    changes = load.spark.createDataFrame([(i, n) for i, n in names], "id long, login_name string").withColumn("dt", F.lit(DAY).cast("date"))
    load._advance_history(SimpleNamespace(typed=lambda _: changes), DAY)


def _history(load):
    return sorted((r.id, r.login_name, str(r.start_date), str(r.end_date)) for r in load.read("dim/dim_user_history").collect())


ONCE = [(1, "a", "2026-12-01", "2026-12-01"), (1, "c", DAY, C.OPEN_END_DATE), (2, "b", "2026-12-01", C.OPEN_END_DATE)]


def test_a_day_can_be_folded_again(load):
    _advance(load, [(1, "c")])
    _advance(load, [(1, "c")])
    assert _history(load) == ONCE


def test_corrected_input_replaces_the_day(load):
    _advance(load, [(1, "x"), (2, "y")])
    _advance(load, [(1, "c")])
    assert _history(load) == ONCE


@pytest.mark.parametrize("published", [0, 1])
def test_a_stop_while_publishing_loses_nothing(load, monkeypatch, published):
    publish = load._publish_history

    def stopped(eve):
        staged = load.read(pipeline.HISTORY_STAGE).drop("loaded")
        for end in (eve, C.OPEN_END_DATE)[:published]:
            staged.where(F.col("end_date") == F.lit(end).cast("date")).drop("end_date").write.mode("overwrite").parquet(
                f"{load.path('dim/dim_user_history')}/end_date={end}")
        raise InterruptedError

    monkeypatch.setattr(load, "_publish_history", stopped)
    with pytest.raises(InterruptedError):
        _advance(load, [(1, "c")])
    monkeypatch.setattr(load, "_publish_history", publish)
    _advance(load, [(1, "c")])
    assert _history(load) == ONCE


def test_rows_of_the_first_copy_that_come_late_are_built_into_their_days(spark, monkeypatch):
    load = pipeline.DailyLoad(spark, "unused", scratch_folder(spark, "late-test"))
    rebuilt = []
    monkeypatch.setattr(load, "land", lambda day: None)
    monkeypatch.setattr(load, "loaded_days", lambda: ["2026-12-01", "2026-12-02", "2026-12-03"])
    monkeypatch.setattr(load, "_changes", lambda first, last: spark.createDataFrame([(C.BOOTSTRAP_INSERT,)], "type string"))
    monkeypatch.setattr(load, "bootstrap", lambda first, settle_days: rebuilt.append((first, settle_days)))
    load.run_day("2026-12-04")
    assert rebuilt == [("2026-12-01", 3)]


@pytest.mark.parametrize("name", ["report_page_path", "report_traffic_by_channel", "report_trade_by_category", "sum_user_payment_nd"])
def test_trailing_jobs_read_no_more_than_their_days(spark, small_tables, name):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)  # plans show whole filters
    plan = getattr(Warehouse(spark, small_tables, "2026-12-31"), name)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and ("app_log" in line or "db_feed" in line)]
    assert scans and all("GreaterThanOrEqual(dt,2026-1" in scan for scan in scans)


def test_days_built_in_one_pass_equal_their_daily_load(spark, small_tables):
    load, days = pipeline.DailyLoad(spark, small_tables, scratch_folder(spark, "at-once-test")), ["2026-11-04", "2026-11-05"]
    jobs.backfill_days(spark, small_tables, load.warehouse, last=days[-1])
    names = [f"dim/{n}" for n in pipeline.DIMENSIONS] + ["dwd/fact_open_cart", "dws/sum_user_login_td"] + [
        f"dws/{n}" for n in (*pipeline.TRAILING, *pipeline.TO_DATE, "sum_coupon_order_30d", "sum_activity_order_30d")
    ] + [f"ads/{n}" for n in pipeline.REPORTS]
    assert [(n, d) for n in names for d in days if not load.exists(f"{n}/dt={d}")] == []

    def rows():
        parts = [load.read(f"{n}/dt={days[-1]}") for n in names]
        found = [df.select(F.lit(n).alias("name"), F.to_json(F.struct(*df.columns)).alias("row")) for n, df in zip(names, parts)]
        return sorted(map(tuple, reduce(DataFrame.unionByName, found).collect()))

    at_once = rows()
    load.rerun_day(days[-1])
    assert rows() == at_once


@pytest.mark.parametrize(("day", "expected"), [(None, "2026-12-31"), ("2026-11-20", "2026-11-20")])
def test_a_daily_load_follows_all_deliveries_before_it(spark, small_tables, monkeypatch, day, expected):
    done = []
    monkeypatch.setattr(pipeline.DailyLoad, "bootstrap", lambda _, first, settle_days=2: done.append(C.shift(first, settle_days)))
    monkeypatch.setattr(pipeline.DailyLoad, "run_day", lambda _, day: done.append(day))
    monkeypatch.setattr(pipeline.DailyLoad, "rerun_day", lambda _, day: done.append(day))
    monkeypatch.setattr(pipeline, "load_summary", lambda load: None)
    jobs.daily_load(spark, small_tables, day=day)
    jobs.rerun_day(spark, small_tables, day=day)
    assert done == [C.shift(expected, -1), expected] * 2 + [expected]
