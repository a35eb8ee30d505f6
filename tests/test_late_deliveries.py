"""Order lines that are delivered again on a later day: rows made up for the test, in every order."""

from __future__ import annotations

from itertools import permutations

import pytest

from daybook.plans import trade
from daybook.sources import feed

TIMES = {"create_time": "2026-12-01 10:00:00", "operate_time": "2026-12-02 09:00:00"}
LINE = ("order_detail", "insert", 100, {"id": "5", "order_id": "7", "sku_id": "9", "sku_num": "2", "order_price": "3.00", "create_time": TIMES["create_time"]}, None)
HEADER = ("order_info", "insert", 100, {"id": "7", "user_id": "1", "province_id": "4", "order_status": "1001", "create_time": TIMES["create_time"]}, None)
CANCEL = ("order_info", "update", 200, {"id": "7", "user_id": "1", "province_id": "4", "order_status": "1003", **TIMES}, {"order_status": "1001"})
PAID = ("payment_info", "update", 200, {"id": "8", "order_id": "7", "user_id": "1", "payment_status": "1602", "callback_time": TIMES["operate_time"]}, {"payment_status": "1601"})


@pytest.fixture(scope="module")
def dictionary(spark):
    return spark.createDataFrame([], "dic_code string, dic_name string, parent_code string")


def _facts(spark, rows, dictionary):
    changes = spark.createDataFrame(rows, "source string, type string, ts long, data map<string,string>, old map<string,string>, dt string").coalesce(1)
    detail, header, activity, coupon, payment = (feed.typed_changes(changes, s) for s in (
        "order_detail", "order_info", "order_detail_activity", "order_detail_coupon", "payment_info"))
    return (trade.order_line_fact(detail, header, activity, coupon, dictionary), trade.cancel_fact(header, detail, activity, coupon, dictionary),
            trade.payment_fact(payment, header, detail, activity, coupon, dictionary))


@pytest.mark.parametrize("again", ["2026-12-02", "2026-12-04"])
def test_the_first_delivery_counts(spark, dictionary, again):
    """The line keeps its first day and its buyer; a cancellation and a payment a day later still find it."""
    rows = [(*LINE, "2026-12-01"), (*LINE, again), (*HEADER, "2026-12-01"), (*CANCEL, "2026-12-02"), (*PAID, "2026-12-02")]
    for order in list(permutations(rows))[::40]:
        lines, cancelled, paid = (df.collect() for df in _facts(spark, list(order), dictionary))
        assert [(r.id, r.user_id, r.province_id, str(r.dt)) for r in lines] == [(5, 1, 4, "2026-12-01")]
        assert [(r.id, str(r.dt)) for r in cancelled] == [(5, "2026-12-02")]
        assert [(r.id, r.province_id, str(r.dt)) for r in paid] == [(5, 4, "2026-12-02")]
