"""Replacing report rows by key in a serving database, on made-up rows."""

from __future__ import annotations

import pytest

from daybook.plans.warehouse import Warehouse
from daybook.session import scratch_folder
from daybook.sources import landing
from daybook.sources.export import published, remember_sent, serving_rows, unsent, upsert_statements

COLUMNS, KEYS = ["dt", "channel", "uv_count"], ["dt", "channel"]


def test_mysql_replaces_rows_and_matches_null_keys():
    assert upsert_statements("jdbc:mysql://host/db", "r", "r_staging", COLUMNS, KEYS) == [
        "DELETE t FROM r t JOIN r_staging s ON t.dt <=> s.dt AND t.channel <=> s.channel",
        "INSERT INTO r (dt, channel, uv_count) SELECT dt, channel, uv_count FROM r_staging",
    ]


def test_other_databases_merge_and_match_null_keys():
    (merge,) = upsert_statements("jdbc:postgresql://host/db", "r", "r_staging", COLUMNS, KEYS)
    assert "t.channel IS NOT DISTINCT FROM s.channel" in merge
    assert "UPDATE SET uv_count = s.uv_count" in merge



def _visits(spark, *rows):
    return {"report_traffic_by_channel": spark.sql("select date'2026-12-31' dt, 1 recent_days, 'x' channel, 0L uv_count").limit(0).union(
        spark.createDataFrame(list(rows), "dt string, recent_days int, channel string, uv_count bigint"))}


def test_new_rows_replace_those_with_their_key(spark):
    served = spark.createDataFrame([
        ("report_traffic_by_channel", {"dt": "2026-12-31", "recent_days": "1", "channel": None, "uv_count": "5"}),
        ("report_traffic_by_channel", {"dt": "2026-12-30", "recent_days": "1", "channel": "web", "uv_count": "6"}),
        ("another_report", {"dt": "2026-12-31"}),
    ], "report string, row map<string,string>")
    fresh = serving_rows(_visits(spark, ("2026-12-31", 1, None, 7), ("2026-12-31", 1, "web", 8)))
    got = {(r.change, r.row.get("dt"), r.row.get("channel"), r.row.get("uv_count")) for r in published(served, fresh).collect()}
    assert got == {("replaced", "2026-12-31", None, "7"), ("inserted", "2026-12-31", "web", "8"),
                   ("kept", "2026-12-30", "web", "6"), ("kept", "2026-12-31", None, None)}


@pytest.mark.parametrize("rows", [[("2026-12-31", 1, "web", 7), ("2026-12-31", 1, "web", 8)], [(None, 1, "web", 7)]])
def test_a_bad_record_fails_the_export(spark, rows):
    with pytest.raises(Exception, match="bad record in report_traffic_by_channel"):
        serving_rows(_visits(spark, *rows)).collect()


def test_only_changed_rows_are_sent_again(spark):
    sent, schema = scratch_folder(spark, "sent-test"), "dt string, channel string, uv_count long"
    report = spark.createDataFrame([("2026-12-31", "web", 1), ("2026-12-31", None, 2), ("2026-12-30", "web", None)], schema)
    assert unsent(report, KEYS, sent).count() == 3
    remember_sent(report, KEYS, sent)
    assert unsent(report, KEYS, sent).count() == 0
    later = spark.createDataFrame([("2026-12-31", "web", 1), ("2026-12-31", None, 3), ("2026-12-31", "app", None)], schema)
    assert {r.channel for r in unsent(later, KEYS, sent).collect()} == {None, "app"}
    remember_sent(later, KEYS, sent)
    assert unsent(later, KEYS, sent).count() == unsent(report.where("dt < '2026-12-31'"), KEYS, sent).count() == 0


def test_reports_read_what_they_share_from_its_folder(spark):
    """Two sign-ups, one of them delivered twice, and a signed-in page view; all made up for the test."""
    root, shared = scratch_folder(spark, "raw-test"), scratch_folder(spark, "shared-test")
    for name, schema in landing.SNAPSHOT_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    users = [("user_info", "insert", i, {"id": str(i), "create_time": "2026-12-31 08:00:00"}, None, "2026-12-31") for i in (1, 2, 2)]
    spark.createDataFrame(users, f"source string, {landing.CHANGE_SCHEMA}, dt string").write.parquet(f"{root}/db_feed.parquet")
    view = ({"mid": "m", "uid": "1", "ch": "web"}, {"page_id": "home", "during_time": 5}, None, None, None, None, 1798700000000, "2026-12-31")
    spark.createDataFrame([view], f"{landing.RECORD_SCHEMA}, dt string").write.parquet(f"{root}/app_log.parquet")
    plain = Warehouse(spark, root)
    stored = plain.stored(shared)
    for name in ("report_user_stats", "report_traffic_by_channel", "report_trade_stats"):
        report = getattr(stored, name)
        assert all("shared-test" in file for file in report.inputFiles())
        assert sorted(report.collect()) == sorted(getattr(plain, name).collect()) != []
