"""Every job equals the SQL that states what it returns, on the smallest sample tables."""

from __future__ import annotations

import pytest

from daybook import jobs
from daybook.plans import dimensions, engagement, reports, summaries, trade, traffic
from daybook.sources import feed
from tests.reference import duckdb_over, rows_of, sql_rows

CASES = {
    "load_change_feed": feed.LOAD_SUMMARY_SQL,
    "cdc_current_state": feed.CURRENT_STATE_SQL,
    "dim_sku": dimensions.SKU_DIMENSION_SQL,
    "dim_coupon": dimensions.COUPON_DIMENSION_SQL,
    "dim_activity": dimensions.ACTIVITY_DIMENSION_SQL,
    "dim_province": dimensions.PROVINCE_DIMENSION_SQL,
    "dim_user_history": dimensions.USER_HISTORY_SQL,
    "fact_order_line": trade.ORDER_LINE_FACT_SQL,
    "fact_order_cancel": trade.CANCEL_FACT_SQL,
    "fact_payment_line": trade.PAYMENT_FACT_SQL,
    "fact_refund_request": trade.REFUND_REQUEST_FACT_SQL,
    "fact_refund_payment": trade.REFUND_PAYMENT_FACT_SQL,
    "fact_cart_add": trade.CART_ADD_FACT_SQL,
    "fact_coupon_claim": engagement.COUPON_CLAIM_FACT_SQL,
    "fact_coupon_order": engagement.COUPON_ORDER_FACT_SQL,
    "fact_coupon_payment": engagement.COUPON_PAYMENT_FACT_SQL,
    "fact_favorite_add": engagement.FAVORITE_ADD_FACT_SQL,
    "fact_review": engagement.REVIEW_FACT_SQL,
    "fact_page_view": traffic.PAGE_VIEW_FACT_SQL,
    "fact_app_start": traffic.START_FACT_SQL,
    "fact_action": traffic.ACTION_FACT_SQL,
    "fact_display": traffic.DISPLAY_FACT_SQL,
    "fact_app_error": traffic.ERROR_FACT_SQL,
    "fact_login": traffic.LOGIN_FACT_SQL,
    "fact_registration": traffic.REGISTRATION_FACT_SQL,
    **{name: getattr(summaries, f"{name.upper()}_SQL") for name in [
        "sum_user_sku_order_1d", "sum_user_sku_refund_1d", "sum_user_order_1d", "sum_user_cart_add_1d",
        "sum_user_payment_1d", "sum_province_order_1d", "sum_user_refund_1d", "sum_session_1d",
        "sum_device_page_1d", "sum_user_sku_order_nd", "sum_user_sku_refund_nd", "sum_user_order_nd",
        "sum_user_cart_add_nd", "sum_user_payment_nd", "sum_province_order_nd", "sum_user_refund_nd",
        "sum_device_page_nd", "sum_coupon_order_30d", "sum_activity_order_30d", "sum_user_order_td",
        "sum_user_payment_td", "sum_user_login_td"]},
    **{f"report_{name}": getattr(reports, f"{name.upper()}_SQL") for name in [
        "traffic_by_channel", "page_path", "user_change", "user_retention", "user_stats", "user_funnel",
        "new_buyers", "repeat_purchase_by_brand", "trade_by_brand", "trade_by_category", "cart_top3_by_category",
        "trade_stats", "order_by_province", "coupon_stats", "activity_stats"]},
}


@pytest.fixture(scope="module")
def con(small_tables):
    return duckdb_over(small_tables)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, small_tables, con, name):
    df = getattr(jobs, name)(spark, small_tables)
    cols, expected = sql_rows(con, CASES[name])
    assert df.columns == cols
    got = rows_of(df)
    assert sum(expected.values()) > 0 or name.startswith("report_"), "reference returned no rows"
    assert got == expected


# Jobs whose rules meet the unusual rows (NULLs, repeated rows and keys, rows filed under the wrong
# source, unparseable values) of the "odd" sample tables.
ODD_CASES = ["load_change_feed", "cdc_current_state", "dim_sku", "dim_user_history", "fact_order_line",
             "fact_payment_line", "fact_cart_add", "fact_page_view", "fact_login", "fact_registration",
             "sum_user_login_td", "report_trade_by_category"]


@pytest.fixture(scope="module")
def odd_tables(data_root):
    import os

    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def odd_con(odd_tables):
    return duckdb_over(odd_tables)


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_tables, odd_con, name):
    df = getattr(jobs, name)(spark, odd_tables)
    cols, expected = sql_rows(odd_con, CASES[name])
    assert df.columns == cols
    assert rows_of(df) == expected
