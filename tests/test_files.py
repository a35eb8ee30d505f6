"""Round trips through the text formats at the edges, and the calendar (made-up rows)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from daybook.plans.dimensions import date_dimension
from daybook.session import scratch_folder
from daybook.sources import files


def test_snapshot_text_keeps_leading_quotes_and_empty_fields(spark):
    folder = scratch_folder(spark, "snapshot-text")
    spark.sparkContext.parallelize(['1\t"quoted name\t\t7', "2\tplain\tx\t8"]).saveAsTextFile(folder)
    df = files.read_snapshot(spark, folder, "id bigint, name string, note string, tm_id bigint")
    rows = sorted(df.collect())
    assert [tuple(r) for r in rows] == [(1, '"quoted name', None, 7), (2, "plain", "x", 8)]


def test_json_lines_are_small_files_of_few_rows(spark):
    """Log rows made up for the test come back as they were, from files far smaller than their text."""
    folder, schema = scratch_folder(spark, "json-lines"), "page struct<page_id:string, last_page_id:string>, ts bigint, dt string"
    rows = spark.range(3000).selectExpr("named_struct('page_id', 'home', 'last_page_id', '') page", "id ts", "'2026-12-31' dt").coalesce(1)
    files.write_json_lines(rows, folder, rows_per_file=1000)
    found = files.read_json_lines(spark, folder, schema)
    assert sorted(found.collect()) == sorted(rows.collect()) and len(found.inputFiles()) == 3
    written = sum(os.path.getsize(file.removeprefix("file://")) for file in found.inputFiles())
    assert 5 * written < rows.select(F.sum(F.length(F.to_json(F.struct("page", "ts"))))).first()[0]


def test_report_text_round_trip_keeps_nulls(spark):
    folder = scratch_folder(spark, "report-text")
    df = spark.createDataFrame([("2026-12-31", 1, None, "a b"), ("2026-12-31", 7, "x", None)],
                               "dt string, recent_days int, channel string, note string")
    files.write_report_text(df, folder)
    back = files.read_report_text(spark, folder, "recent_days int, channel string, note string")
    got = sorted(tuple(r) for r in back.select("recent_days", "channel", "note", F.col("dt").cast("string")).collect())
    assert got == [(1, None, "a b", "2026-12-31"), (7, "x", None, "2026-12-31")]


def test_calendar_follows_weekdays_unless_told_otherwise(spark):
    days = spark.createDataFrame([("2026-12-25",), ("2026-12-28",)], "dt string")
    told = [("2026-12-25", "0", "H1"), ("2026-12-26", "1", None), ("2026-12-28", None, "H2")]
    rows = date_dimension(days, spark.createDataFrame(told, "date_id string, is_workday string, holiday_id string")).orderBy("date_id").collect()
    assert [r.date_id.day for r in rows] == [25, 26, 27, 28]
    assert [(r.week_day, r.is_workday, r.holiday_id) for r in rows] == [(5, False, "H1"), (6, True, None), (7, False, None), (1, True, "H2")]


def test_registered_tables_show_their_day_partitions(spark, tmp_path):
    by_day, whole = str(tmp_path / "by_day"), str(tmp_path / "whole")
    rows = spark.createDataFrame([(1, "2026-12-30"), (2, "2026-12-31")], "id int, dt string")
    rows.write.partitionBy("dt").parquet(by_day)
    rows.write.parquet(whole)
    try:
        assert files.register_table(spark, "rows_by_day", by_day).where("dt = '2026-12-31'").count() == 1
        assert files.register_table(spark, "rows_whole", whole, partitioned=False).count() == 2
    finally:
        spark.sql("DROP TABLE IF EXISTS rows_by_day")
        spark.sql("DROP TABLE IF EXISTS rows_whole")
