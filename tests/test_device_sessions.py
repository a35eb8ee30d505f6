"""Device sessions cut on the stream: late records, late openers, repeats, restarts and the end of state."""

from __future__ import annotations

import datetime as dt

from daybook.session import scratch_folder
from daybook.streaming.sessions import current_sessions, device_slices, session_pieces, sessions_stream

SCHEMA = ("common struct<ar: string, ba: string, ch: string, is_new: string, md: string, mid: string, os: string, uid: string, vc: string>, "
          "page struct<during_time: bigint, item: string, item_type: string, last_page_id: string, page_id: string, source_type: string>, "
          "actions array<struct<action_id: string, ts: bigint>>, displays array<struct<item: string>>, start struct<entry: string>, "
          "err struct<msg: string>, ts bigint, dt string")
MINUTE, DAY = 60_000, 86_400_000
NOON = 20_000 * DAY + 4 * 60 * MINUTE


def _page(at, mid="m1", last="home", uid=None, dwell=10):
    """A page record made up for the test."""
    common = (None, None, None, None, None, mid, None, uid, None)
    return (common, (dwell, None, None, last, "p", None), None, None, None, None, at, "day")


def _sessions(spark, folder):
    start = dt.datetime(2024, 10, 4, 12)
    return sorted((r.mid_id, (r.session_start - start).total_seconds() / 60, (r.session_end - start).total_seconds() / 60,
                   r.page_count, r.during_time, r.user_id) for r in current_sessions(spark, f"{folder}/out").collect())


def _run(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
    sessions_stream(stream, f"{folder}/out", f"{folder}/checkpoint")


def test_late_records_split_and_extend_sessions_and_state_ends(spark):
    folder = scratch_folder(spark, "sessions-test")
    # The session of 12:00 runs on over three slices; the first record has no opener before it.
    first = [_page(NOON - 5 * MINUTE), _page(NOON, last=None), _page(NOON + 4 * MINUTE, uid="u2"), _page(NOON + 8 * MINUTE, uid="u1", dwell=None),
             _page(NOON + 25 * MINUTE), _page(NOON, "m2", None), _page(NOON, "m2", None)]
    _run(spark, folder, first)
    assert _sessions(spark, folder) == [("m1", 0, 25, 4, 30, "u2"), ("m2", 0, 0, 1, 10, None)]

    # Two days later: a record delivered again, and an opener that splits the session within a slice.
    _run(spark, folder, [first[2], _page(NOON + 6 * MINUTE, last=None), _page(NOON + 2 * DAY, "m3", None)])
    split = [("m1", 0, 4, 2, 20, "u2"), ("m1", 6, 25, 3, 20, "u1"), ("m2", 0, 0, 1, 10, None), ("m3", 2880, 2880, 1, 10, None)]
    assert _sessions(spark, folder) == split

    # An opener before all records of a slice takes over those that had none there.
    _run(spark, folder, [_page(NOON + 21 * MINUTE, last=None)])
    split[1:2] = [("m1", 6, 8, 2, 10, "u1"), ("m1", 21, 25, 2, 20, None)]
    assert _sessions(spark, folder) == split

    # When the watermark has passed them, slices leave the state and their sessions stay.
    _run(spark, folder, [_page(NOON + 9 * DAY, "m4", None)])
    _run(spark, folder, [_page(NOON + 9 * DAY + MINUTE, "m4")])
    assert _sessions(spark, folder) == [*split, ("m4", 12960, 12961, 2, 20, None)]
    state = spark.read.format("statestore").load(f"{folder}/checkpoint")
    assert [r.at for r in state.selectExpr("key.slice_start AS at").collect()] == [NOON + 9 * DAY]


def test_slices_are_cut_without_python_per_device(spark):
    rows = [_page(NOON + MINUTE), _page(NOON + 2 * MINUTE, last=None, uid="u1"), _page(NOON + 2 * MINUTE, uid="u0"), _page(NOON + 3 * MINUTE)]
    pieces = session_pieces(device_slices(spark.createDataFrame(rows, SCHEMA)))
    plan = pieces._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan
    assert {tuple(r)[2:] for r in pieces.collect()} == {
        (None, NOON + MINUTE, 1, 10, None, None), (NOON + 2 * MINUTE, NOON + 3 * MINUTE, 3, 30, NOON + 2 * MINUTE, "u0")}
