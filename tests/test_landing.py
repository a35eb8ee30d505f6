"""Landing made-up deliveries as typed tables, and the changelog that streams write."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from daybook.session import matching_paths, scratch_folder
from daybook.sources import landing
from daybook.sources.files import write_quoted_snapshot
from daybook.streaming.changelog import current_rows, run_updates

DAYS = ["2026-12-30", "2026-12-31"]
# Values made up to break careless text formats.
NAMES = ["tab\there", 'say "hi"', '"', "back\\slash\\", "line\nbreak", "\r\nboth\r", " spaces ", None, "\\N", "ü"]


def test_files_land_as_they_were_and_missing_ones_are_skipped(spark):
    folder = scratch_folder(spark, "landing-test")
    brands = spark.createDataFrame([(i, name, "", DAYS[1]) for i, name in enumerate(NAMES)],
                                   "id bigint, tm_name string, logo_url string, dt string")
    write_quoted_snapshot(brands, f"{folder}/files/base_trademark")
    claims = [("insert", 1, {"id": "1", "note": ""}, None, DAYS[0]), ("update", 2, {}, {"note": None}, DAYS[1]), ("update", 2, {}, {"note": None}, DAYS[1])]
    spark.createDataFrame(claims, f"{landing.CHANGE_SCHEMA}, dt string").write.partitionBy("dt").json(f"{folder}/files/coupon_use")
    for _ in range(2):  # landing again changes nothing
        got = landing.land_files(spark, f"{folder}/files", f"{folder}/tables", DAYS)
        found = {(r.table_name, r.dt): (r.row_count, r.null_values) for r in got.where("delivered").collect()}
        assert found == {("base_trademark", DAYS[1]): (10, 11), ("coupon_use", DAYS[0]): (1, 1), ("coupon_use", DAYS[1]): (2, 0)}
        assert got.count() == len(landing.FILE_SCHEMAS) * 2
    stored = spark.read.parquet(f"{folder}/tables/base_trademark").orderBy("id")
    assert [r.tm_name for r in stored.collect()] == NAMES
    changes = spark.read.parquet(f"{folder}/tables/coupon_use").orderBy("ts").collect()
    assert changes[0].data == {"id": "1", "note": ""} and changes[0].old is None and changes[1].data == {} and changes[1].old == {"note": None}


def test_changes_land_typed_and_a_second_delivery_replaces_only_its_day(spark):
    tables = scratch_folder(spark, "changes-test")
    schema = "source string, type string, ts bigint, data map<string,string>, old map<string,string>, dt string"

    def land(rows):
        feed = spark.createDataFrame([(source, "insert", 1, data, None, day) for source, data, day in rows], schema)
        return {(r.source, r.dt): (r.rows, r.quarantined, r.repeats) for r in landing.land_changes(feed, tables).collect()}

    status = ("order_status_log", {"id": "5", "operate_time": "2026-12-30 10:00:00"}, DAYS[0])
    bad = ("cart_info", {"id": "7", "sku_num": "many"}, DAYS[1])
    good = ("cart_info", {"id": "8", "sku_num": "3"}, DAYS[1])
    assert land([status, status, bad, good]) == {("order_status_log", DAYS[0]): (1, 0, 1), ("cart_info", DAYS[1]): (1, 1, 0)}
    assert [r.failing_field for r in spark.read.parquet(f"{tables}/quarantine").collect()] == ["sku_num"]
    assert [(r.id, r.sku_num) for r in spark.read.parquet(f"{tables}/cart_info").collect()] == [(8, 3)]
    land([("order_status_log", {"id": "9"}, DAYS[1])])  # corrected: that day holds no cart rows any more
    assert spark.read.parquet(f"{tables}/cart_info").count() == 0 and spark.read.parquet(f"{tables}/quarantine").count() == 0
    assert {r.id for r in spark.read.parquet(f"{tables}/order_status_log").collect()} == {5, 9}


def test_folded_changelog_keeps_the_latest_row_of_every_key(spark):
    folder = scratch_folder(spark, "changelog-test")
    for part in range(5):
        spark.range(part, part + 3).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    stream = spark.readStream.schema("id bigint").option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
    run_updates(stream.groupBy("id").agg(F.count("*").alias("n")), f"{folder}/out", f"{folder}/checkpoint", ["id"], fold_every=2)
    assert len(matching_paths(spark, f"{folder}/out/whole/*/_SUCCESS")) == 2
    got = {r.id: r.n for r in current_rows(spark, f"{folder}/out", ["id"]).collect()}
    assert got == {0: 1, 1: 2, 2: 3, 3: 3, 4: 3, 5: 2, 6: 1}


def _records(spark, *rows):
    """Log records made up for the test: (time, day)."""
    common = dict.fromkeys(("ar", "ba", "ch", "is_new", "md", "mid", "os", "uid", "vc"))
    actions = [{"action_id": "cart_add", "item": "1", "item_type": None, "ts": 1}]
    return spark.createDataFrame([(common, None, actions, [], None, None, ts, day) for ts, day in rows], f"{landing.RECORD_SCHEMA}, dt string")


def test_a_log_day_lands_again_in_place_of_itself(spark):
    table = scratch_folder(spark, "log-test")
    landing.land_log(_records(spark, (1, DAYS[0]), (1, DAYS[0]), (2, DAYS[1])), table)
    assert landing.land_log(_records(spark, (3, DAYS[1]), (4, DAYS[1])), table).count() == 2
    assert sorted((r.dt, r.ts) for r in spark.read.schema("ts bigint, dt string").parquet(table).collect()) == [(DAYS[0], 1), (DAYS[1], 3), (DAYS[1], 4)]


def test_snapshots_land_as_one_day_and_other_days_stay(spark):
    tables = scratch_folder(spark, "snapshots-test")
    brands = lambda n: {"base_trademark": spark.createDataFrame([(i, "", None) for i in range(n)], "id int, tm_name string, logo_url string")}
    for day, n in ((DAYS[0], 3), (DAYS[1], 4), (DAYS[1], 2)):
        assert landing.land_snapshots(brands(n), tables, day)["base_trademark"].count() == n
    stored = spark.read.parquet(f"{tables}/base_trademark")
    assert dict(stored.dtypes)["id"] == "bigint" and [stored.where(f"dt = '{day}'").count() for day in DAYS] == [3, 2]


def test_log_files_are_taken_up_once(spark):
    """New files add to their day; a load that stopped before it was marked as done adds nothing twice."""
    folder = scratch_folder(spark, "log-files-test")
    deliver = lambda *rows: _records(spark, *rows).coalesce(1).write.mode("append").partitionBy("dt").json(f"{folder}/files")
    load = lambda: landing.add_log_files(spark, f"{folder}/files", f"{folder}/table", f"{folder}/checkpoint")
    deliver((1, DAYS[0]), (1, DAYS[0]), (2, DAYS[1]))
    assert load().count() == load().count() == 3
    deliver((3, DAYS[0]))
    os.utime(max(glob.glob(f"{folder}/files/dt={DAYS[0]}/*.json".removeprefix("file:")), key=os.path.getmtime), (1, 1))  # an old file that comes late
    assert load().count() == 4
    for mark in ("1", ".1.crc"):  # the last batch was written, but not marked as done
        os.remove(f"{folder}/checkpoint/commits/{mark}".removeprefix("file:"))
    found = load()
    assert sorted((r.dt, r.ts, len(r.actions)) for r in found.collect()) == [(DAYS[0], 1, 1), (DAYS[0], 1, 1), (DAYS[0], 3, 1), (DAYS[1], 2, 1)]
