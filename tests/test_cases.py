"""Hand-computed cases on small made-up rows (all rows below are invented for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from daybook import config as C
from daybook.functions import business_time, coupon_offer_text, activity_offer_text, ratio_half_up
from daybook.operators.horizons import trailing_sums
from daybook.operators.sessions import session_ids
from daybook.plans import dimensions, engagement, reports, summaries, trade, traffic
from daybook.sources import feed

FEED_SCHEMA = "source string, type string, ts bigint, data map<string,string>, old map<string,string>, dt string"
D = "2026-12-31"


def typed(spark, source, rows):
    changes = feed.valid_changes(spark.createDataFrame(rows, FEED_SCHEMA))
    return feed.typed_changes(changes, source)


def dic(spark):
    return spark.createDataFrame(
        [("2401", "search", "24"), ("1101", "wallet", "11"), ("1201", "good", "12")],
        "dic_code string, dic_name string, parent_code string",
    )


def cart(i, num, **extra):
    return {"id": str(i), "user_id": "7", "sku_id": "3", "sku_num": str(num), "create_time": "2026-12-30 10:00:00",
            "source_type": "2401", **extra}


def test_cart_adds_count_inserts_and_increases_only(spark):
    rows = [
        ("cart_info", "insert", 1798700000, cart(1, 2), None, D),
        ("cart_info", "update", 1798700100, cart(1, 5), {"sku_num": "2"}, D),
        ("cart_info", "update", 1798700200, cart(1, 4), {"sku_num": "5"}, D),
        ("cart_info", "update", 1798700300, cart(1, 4, is_checked="1"), {"is_checked": "0"}, D),
        ("cart_info", "update", 1798700400, cart(1, 9), {"sku_num": None}, D),
        ("cart_info", "insert", 1798700500, {k: v for k, v in cart(2, 0).items() if k != "sku_num"}, None, D),
    ]
    out = trade.cart_add_fact(typed(spark, "cart_info", rows), dic(spark))
    assert sorted(r.sku_num or 0 for r in out.collect()) == [0, 2, 3]
    assert {r.source_type_name for r in out.collect()} == {"search"}


def test_invalid_values_are_quarantined_not_loaded(spark):
    rows = [
        ("order_info", "insert", 1, {"id": "1", "total_amount": "N/A"}, None, D),
        ("order_info", "insert", 2, {"id": "2", "operate_time": "2026-13-45 99:00:00"}, None, D),
        ("order_info", "insert", 3, {"id": "3", "refundable_time": "soon", "total_amount": "1.50"}, None, D),
        ("order_info", "insert", 3, {"id": "3", "refundable_time": "soon", "total_amount": "1.50"}, None, D),
        ("order_info", "bootstrap-start", 0, {}, None, D),
    ]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    summary = feed.load_summary(df).collect()
    assert [(r.rows, r.quarantined, r.repeats) for r in summary] == [(1, 2, 1)]
    bad = {r.failing_field for r in feed.quarantined_changes(df).collect()}
    assert bad == {"total_amount", "operate_time"}


def test_sessions_open_at_markers_and_are_null_before_the_first(spark):
    views = spark.createDataFrame(
        [("m", "2026-12-31", 1, "x"), ("m", "2026-12-31", 2, None), ("m", "2026-12-31", 3, "y"),
         ("m", "2026-12-31", 4, None)],
        "mid_id string, dt string, ts bigint, last_page_id string",
    )
    for bucket in (1, 2, 3_600_000):
        out = session_ids(views, "mid_id", "dt", "ts", F.col("last_page_id").isNull(), bucket_ms=bucket)
        got = [r.session_id for r in out.orderBy("ts").collect()]
        assert got == [None, "m-2", "m-2", "m-4"], bucket


def test_business_day_turns_at_16_utc(spark):
    utc_1559 = 1798732799000  # 2026-12-31 15:59:59 UTC
    df = spark.createDataFrame([(utc_1559,), (utc_1559 + 1000,)], "ts bigint")
    days = [r.d for r in df.select(F.to_date(business_time(F.col("ts"))).alias("d")).collect()]
    assert days == [dt.date(2026, 12, 31), dt.date(2027, 1, 1)]


def test_rates_round_half_up_in_decimals(spark):
    df = spark.createDataFrame(
        [(Decimal("29.00"), Decimal("200.00")), (Decimal("1"), Decimal("3")), (Decimal("1"), Decimal("0"))],
        "a decimal(16,2), b decimal(16,2)",
    )
    got = [r.r for r in df.select(ratio_half_up(F.col("a"), F.col("b")).alias("r")).collect()]
    assert got == [Decimal("0.15"), Decimal("0.33"), None]
    pct = df.limit(2).select(ratio_half_up(F.col("a"), F.col("b"), 100).alias("r")).collect()
    assert [r.r for r in pct] == [Decimal("14.50"), Decimal("33.33")]


def test_offer_texts(spark):
    df = spark.createDataFrame(
        [("3201", Decimal("100"), None, Decimal("9"), None), ("3202", None, 2, None, Decimal("0.15")),
         ("3203", None, None, Decimal("5"), None), ("3299", Decimal("1"), 1, Decimal("1"), Decimal("0.1")),
         ("3201", None, None, Decimal("9"), None)],
        "t string, ca decimal(16,2), cn bigint, ba decimal(16,2), bd decimal(16,2)",
    )
    texts = [r.x for r in df.select(coupon_offer_text(*[F.col(c) for c in df.columns]).alias("x")).collect()]
    assert texts == ["满100.00元减9.00元", "满2件打8.50折", "减5.00元", None, None]
    flat = spark.createDataFrame([("3103", Decimal("0.20"))], "t string, bd decimal(16,2)").select(
        activity_offer_text(F.col("t"), F.lit(None), F.lit(None), F.lit(None), F.col("bd")).alias("x"))
    assert flat.first().x == "打8.00折"


def test_top_three_keeps_ties(spark):
    carts = spark.createDataFrame([(i, i, n) for i, n in enumerate([9, 7, 5, 5, 1], start=1)],
                                  "id bigint, sku_id bigint, sku_num bigint")
    skus = spark.createDataFrame([(i, f"s{i}", 1, "a", 2, "b", 3, "c") for i in range(1, 6)],
                                 "id bigint, sku_name string, category1_id bigint, category1_name string, "
                                 "category2_id bigint, category2_name string, category3_id bigint, category3_name string")
    out = reports.cart_top3_by_category(carts, skus, D)
    assert sorted(r.rk for r in out.collect()) == [1, 2, 3, 3]


def test_trailing_windows_have_inclusive_edges(spark):
    days = [C.shift(D, k) for k in (1, 0, -6, -7, -29, -30)]
    daily = spark.createDataFrame([(d, 1, 1) for d in days], "dt string, user_id bigint, order_count_1d bigint")
    daily = daily.withColumn("dt", F.to_date("dt"))
    row = trailing_sums(daily, ["user_id"], ["order_count"], D).first()
    assert (row.order_count_7d, row.order_count_30d) == (2, 4)


def user(i, nick, op):
    return {"id": str(i), "login_name": "u", "nick_name": nick, "name": "Ann", "phone_num": "1", "email": "a@x",
            "create_time": "2026-01-01 00:00:00", "operate_time": op}


def test_user_history_closes_the_replaced_version(spark):
    d0, d1 = C.shift(D, -1), D
    rows = [
        ("user_info", "bootstrap-insert", 100, user(1, "a", None), None, d0),
        ("user_info", "update", 200, user(1, "b", "2026-12-31 01:00:00"), {"nick_name": "a"}, d1),
        ("user_info", "update", 300, user(1, None, "2026-12-31 02:00:00"), {"nick_name": "b"}, d1),
    ]
    users = typed(spark, "user_info", rows)
    history = dimensions.user_history(users, D).orderBy("start_date").collect()
    assert [(str(r.start_date), str(r.end_date), r.nick_name) for r in history] == [
        (d0, C.shift(D, -1), "a"), (d1, C.OPEN_END_DATE, None)]
    import hashlib
    assert history[0].name == hashlib.md5("Ann".encode()).hexdigest()
    folded = None
    for day in (d0, d1):
        folded = dimensions.fold_user_history(folded, users.where(F.col("dt") == F.lit(day)), day)
    assert sorted(map(tuple, folded.collect()), key=str) == sorted(
        map(tuple, dimensions.user_history(users, D).collect()), key=str)


def test_lifetime_totals_fold_equals_one_pass(spark):
    daily = spark.createDataFrame(
        [(C.shift(D, -2), 1, 1, 2, Decimal("3.00"))] + [(C.shift(D, -1), u, 1, 1, Decimal("1.50")) for u in (1, 2)]
        + [(D, 2, 2, 3, Decimal("4.00"))],
        "dt string, user_id bigint, payment_count_1d bigint, payment_num_1d bigint, payment_amount_1d decimal(16,2)",
    ).withColumn("dt", F.to_date("dt"))
    one_pass = summaries.user_payment_td(daily, D)
    state = None
    for day in (C.shift(D, -2), C.shift(D, -1), D):
        state = summaries.fold_to_date(state, daily, day, "payment_date_first", "payment_date_last",
                                       summaries.PAYMENT_TD)
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, one_pass.collect()))


def test_login_is_first_signed_in_view_of_a_session(spark):
    views = spark.createDataFrame(
        [(None, 1), ("5", 2), ("5", 3)], "user_id string, ts bigint"
    ).select(
        F.lit("m").alias("mid_id"), F.lit("m-1").alias("session_id"), F.to_date(F.lit(D)).alias("dt"),
        business_time(F.col("ts")).alias("view_time"), "user_id", F.lit("home").alias("page_id"),
        *[F.lit(None).cast(t).alias(c) for c, t in [("channel", "string"), ("province_id", "bigint"),
          ("version_code", "string"), ("brand", "string"), ("model", "string"), ("operate_system", "string")]],
    )
    logins = traffic.login_fact(views).collect()
    assert len(logins) == 1 and logins[0].login_time == dt.datetime(1970, 1, 1, 8, 0, 0, 2000)


def coupon(using):
    return {"id": "1", "coupon_id": "2", "user_id": "3", "order_id": "4", "get_time": "2026-12-30 00:00:00",
            "using_time": using}


def test_coupon_use_needs_a_value(spark):
    rows = [
        ("coupon_use", "update", 10, coupon("2026-12-31 01:00:00"), {"using_time": None}, D),
        ("coupon_use", "update", 20, coupon(None), {"using_time": "2026-12-31 01:00:00"}, D),
    ]
    out = engagement.coupon_order_fact(typed(spark, "coupon_use", rows)).collect()
    assert len(out) == 1 and out[0].order_time == dt.datetime(2026, 12, 31, 1, 0, 0)


def test_actions_null_empty_and_two(spark):
    schema = ("common struct<ar:string,ba:string,ch:string,is_new:string,md:string,mid:string,os:string,uid:string,"
              "vc:string>, page struct<during_time:bigint,item:string,item_type:string,last_page_id:string,"
              "page_id:string,source_type:string>, actions array<struct<action_id:string,item:string,"
              "item_type:string,ts:bigint>>, ts bigint, dt string")
    common = ("990000", "b", "c", "0", "m", "mid", "os", None, "v")
    page = (10, None, None, None, "home", None)
    log = spark.createDataFrame(
        [(common, page, None, 1, D), (common, page, [], 2, D),
         (common, page, [("cart_add", "1", "sku_id", 5), ("cart_add", "1", "sku_id", 5)], 3, D)], schema)
    province = spark.createDataFrame([(1, "110000")], "id bigint, area_code string")
    out = traffic.action_fact(log, province).collect()
    assert len(out) == 2 and {r.province_id for r in out} == {None}


def test_two_register_views_keep_the_earlier_device(spark):
    users = typed(spark, "user_info", [("user_info", "insert", 1, user(9, "n", None), None, D)])
    schema = "common struct<ar:string,ba:string,ch:string,is_new:string,md:string,mid:string,os:string,uid:string,vc:string>, page struct<page_id:string>, ts bigint, dt string"
    log = spark.createDataFrame(
        [(("1", "b", "c", "1", "m", "late", "os", "9", "v"), ("register",), 20, D),
         (("1", "b", "c", "1", "m", "early", "os", "9", "v"), ("register",), 10, D)], schema)
    province = spark.createDataFrame([(1, "1")], "id bigint, area_code string")
    out = traffic.registration_fact(users, log, province).collect()
    assert [(r.user_id, r.mid_id, r.province_id) for r in out] == [(9, "early", 1)]


def test_user_change_counts_churn_and_return(spark):
    def state(day, rows):
        return spark.createDataFrame(
            [(day, u, last) for u, last in rows], "dt string, user_id bigint, login_date_last string"
        ).select(F.to_date("dt").alias("dt"), "user_id", F.to_date("login_date_last").alias("login_date_last"))

    today = state(D, [(1, C.shift(D, -6)), (2, C.shift(D, -7)), (3, C.shift(D, -8)), (4, D), (5, D)])
    yesterday = state(C.shift(D, -1), [(1, C.shift(D, -6)), (2, C.shift(D, -7)), (3, C.shift(D, -8)),
                                        (4, C.shift(D, -7)), (5, C.shift(D, -8))])
    row = reports.user_change(today, yesterday, D).first()
    assert (row.user_churn_count, row.user_back_count) == (1, 1)


def test_steps_continue_across_hours(spark):
    views = spark.createDataFrame(
        [(1, "a"), (2, "b"), (5, "c"), (5, "d"), (9, "e")], "ms bigint, page_id string"
    ).select(F.to_date(F.lit(D)).alias("dt"), F.lit("m").alias("mid_id"), F.lit("m-1").alias("session_id"),
             business_time(F.col("ms")).alias("view_time"), "page_id")
    for bucket in (1, 3, 3_600_000):
        rows = reports.session_steps(views, bucket_ms=bucket).orderBy("k").collect()
        assert [(r.k, r.page_id, r.next_page, r.has_next) for r in rows] == [
            (1, "a", "b", True), (2, "b", "c", True), (3, "c", "d", True), (4, "d", "e", True), (5, "e", None, False)
        ], bucket
