"""Order steps, conversion, baskets and last touches on small made-up rows (all invented for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from daybook.plans import selling

ORDERS = "order_id bigint, user_id bigint, province_id bigint, order_status string, create_time timestamp_ntz, total_amount decimal(16,2)"
RECORDS = ("common struct<mid:string,ch:string,uid:string>, page struct<page_id:string,item:string,item_type:string>, "
           "ts bigint, dt string")


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 12, 30, hour, minute)


def millis(time: dt.datetime) -> int:
    """Epoch milliseconds of a GMT+8 wall time."""
    return int((time - dt.datetime(1970, 1, 1)).total_seconds() * 1000) - 8 * 3_600_000


def test_each_step_has_its_earliest_time(spark):
    orders = spark.createDataFrame([(1, 7, 2, "1001", at(9), None), (2, None, None, None, None, None)], ORDERS)
    log = spark.createDataFrame(
        [("insert", 1, "1002", at(11)), ("insert", 1, "1002", at(10)), ("bootstrap-insert", 1, "1004", at(15)),
         ("update", 1, "1003", at(12)), ("insert", 1, "1005", None), ("insert", 3, "1002", at(10))],
        "type string, order_id bigint, order_status string, operate_time timestamp_ntz")
    rows = {r.order_id: r for r in selling.order_lifecycle(orders, log).collect()}
    assert set(rows) == {1, 2}
    assert tuple(rows[1])[3:] == ("1001", at(9), at(10), None, at(15), None, None)
    assert rows[2].paid_time is None


def test_pairs_count_baskets_and_not_lines(spark):
    lines = [(1, 1), (1, 2), (1, 2), (2, 2), (2, 1), (3, 1), (4, 3), (None, 1), (None, 3), (5, None)]
    out = selling.bought_together(spark.createDataFrame(lines, "order_id bigint, sku_id bigint")).collect()
    assert [tuple(r)[:5] for r in out] == [(1, 2, 2, 3, 2)]
    assert abs(out[0].lift - 4 / 3) < 1e-9


def test_last_touch_is_the_latest_view_up_to_the_order(spark):
    orders = spark.createDataFrame(
        [(1, 7, 2, "1001", at(12), Decimal("5.00")), (2, 7, 2, "1001", at(8), None), (3, None, 2, "1001", at(12), None),
         (4, 7, 2, "1001", None, None), (5, 8, 2, "1001", at(12), None)], ORDERS)
    page = ("home", None, None)
    views = [(("b", "web", "7"), page, millis(at(9)), "2026-12-30"), (("a", None, "7"), page, millis(at(9)), "2026-12-30"),
             (("a", "store", "7"), page, millis(at(9)), "2026-12-30"), (("z", "late", "7"), page, millis(at(12, 1)), "2026-12-30"),
             (("c", "start", "7"), None, millis(at(11)), "2026-12-30"), (("c", "web", None), page, millis(at(11)), "2026-12-30"),
             ((None, "tv", "8"), page, millis(at(12)), "2026-12-31")]
    out = {r.order_id: tuple(r)[4:] for r in selling.last_touch(orders, spark.createDataFrame(views, RECORDS)).collect()}
    assert out == {1: ("store", "a", at(9)), 2: (None,) * 3, 3: (None,) * 3, 4: (None,) * 3, 5: ("tv", None, at(12))}


def test_conversion_counts_events_of_the_last_30_days(spark):
    skus = spark.createDataFrame([(1, "pen"), (2, "ink")], "id bigint, sku_name string")
    records = spark.createDataFrame(
        [(("a", "web", "7"), ("good_detail", "1", "sku_id"), i, day) for i, day in enumerate(["2026-12-31"] * 3 + ["2026-12-01"])]
        + [(("a", "web", "7"), ("home", "1", "sku_id"), 9, "2026-12-31")], RECORDS)
    last = dt.date(2026, 12, 31)
    shown = spark.createDataFrame([("sku_id", "1", last), ("activity_id", "1", last), ("sku_id", "9", last)],
                                  "display_item_type string, display_item string, dt date")
    facts = spark.createDataFrame([(1, last), (1, dt.date(2026, 12, 2)), (None, last)], "sku_id bigint, dt date")
    out = selling.product_conversion(skus, records, shown, facts, facts, facts, "2026-12-31").orderBy("sku_id").collect()
    assert [tuple(r)[1:] for r in out] == [(1, "pen", 1, 3, 2, 2, 2, Decimal("66.67")), (2, "ink", 0, 0, 0, 0, 0, None)]


def test_users_are_recommended_what_others_of_their_taste_like(spark):
    # Made up: even users like SKUs 0 to 4 and odd ones 5 to 9, each all but one of them.
    rows = [(u, 5 * (u % 2) + i, 3.0) for u in range(40) for i in range(5) if i != u // 2 % 5]
    interest = spark.createDataFrame(rows, "user_id bigint, sku_id bigint, interest double")
    skus = spark.range(11).withColumn("sku_name", F.concat(F.lit("sku "), "id"))
    found = selling.recommendations(interest, skus, k=5, rank=2).collect()
    assert {u: {r.sku_id for r in found if r.user_id == u} for u in range(40)} == {u: set(range(5 * (u % 2), 5 * (u % 2) + 5)) for u in range(40)}
    assert {r.place for r in found} == {1, 2, 3, 4, 5} and all(r.sku_name == f"sku {r.sku_id}" for r in found)
    assert selling.recommendations(interest.limit(0), skus).count() == 0


def test_ids_beyond_32_bits_are_recommended(spark):
    # Made up: two tastes, with ids that only fit in 64 bits.
    far = 2 ** 40
    rows = [(far + u, far + 5 * (u % 2) + i, 3.0) for u in range(40) for i in range(5) if i != u // 2 % 5]
    interest = spark.createDataFrame(rows, "user_id bigint, sku_id bigint, interest double")
    skus = spark.range(far, far + 11).withColumn("sku_name", F.concat(F.lit("sku "), "id"))
    found = selling.recommendations(interest, skus, k=5, rank=2).collect()
    wanted = {(far + u, far + 5 * (u % 2) + i) for u in range(40) for i in range(5)}
    assert {(r.user_id, r.sku_id) for r in found} == wanted and len(found) == len(wanted)
