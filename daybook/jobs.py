"""Ready-to-run jobs: each takes a Spark session and the folder of raw tables.

Every function reads the raw tables under ``root`` (one Parquet data set per
table), computes its table as of ``day`` (default: the latest delivery day
in the change feed) over all history, and returns the DataFrame without
running it.  They are thin: the work is in ``daybook.plans`` and
``daybook.sources``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.plans import approx
from daybook.plans.dimensions import date_dimension, user_versions_as_of
from daybook.plans.warehouse import Warehouse
from daybook.session import scratch_folder
from daybook.sources import app_log, export, landing, raw, snapshots


def load_change_feed(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Land the change feed as typed tables under ``tables``; counts valid, quarantined and repeated rows."""
    return landing.land_changes(raw.read_table(spark, root, raw.FEED), tables or scratch_folder(spark, "changes"))


def load_app_log(spark: SparkSession, root: str, tables: str | None = None) -> DataFrame:
    """Land the app log by day under ``tables``; per day: distinct records, page views, launches, errors and late records."""
    tables = tables or scratch_folder(spark, "log")
    return app_log.delivery_summary(landing.land_log(raw.read_table(spark, root, raw.APP_LOG), f"{tables}/{raw.APP_LOG}"))


def load_snapshots(spark: SparkSession, root: str, tables: str | None = None, day: str | None = None) -> DataFrame:
    """Land the catalogue snapshots of ``day`` (default: the latest delivery) under ``tables``; rows and distinct keys of each."""
    found = {name: raw.read_table(spark, root, name) for name in raw.SNAPSHOTS}
    day = day or raw.latest_delivery_day(spark, root)
    return snapshots.snapshot_summary(landing.land_snapshots(found, tables or scratch_folder(spark, "snapshots"), day))


def cdc_current_state(spark: SparkSession, root: str, day: str | None = None, tables: str | None = None) -> DataFrame:
    """Store each source table's current rows under ``tables``: the winning change per id, deletes removed."""
    return landing.store_current_state(Warehouse(spark, root, day).current_state, tables or scratch_folder(spark, "current"))


def user_version_as_of(spark: SparkSession, root: str, as_of: str = "2026-12-25") -> DataFrame:
    """Each user's attributes as they stood on the business day ``as_of``."""
    return user_versions_as_of(Warehouse(spark, root).dim_user_history, as_of)


def approx_channel_uv(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Estimated distinct visitors per channel over 1, 7 and 30 days (HyperLogLog sketches)."""
    wh = Warehouse(spark, root, day)
    return approx.channel_uv_estimate(wh.recent.sum_session_1d, wh.day)


def approx_session_duration_quantiles(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Approximate p50, p90 and p99 session length per channel over the last 30 days."""
    wh = Warehouse(spark, root, day)
    return approx.session_duration_quantiles(wh.recent.sum_session_1d, wh.day)


def dim_sku(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """One wide row per SKU with product, category path, brand and attributes."""
    return Warehouse(spark, root, day).dim_sku


def dim_coupon(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """One row per coupon with type and scope named and its offer text."""
    return Warehouse(spark, root, day).dim_coupon


def dim_activity(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """One row per promotion rule with its activity and offer text."""
    return Warehouse(spark, root, day).dim_activity


def dim_province(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """One row per province with area code, ISO codes and region."""
    return Warehouse(spark, root, day).dim_province


def dim_user_history(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Every version of every user with the days it was valid; personal fields hashed."""
    return Warehouse(spark, root, day).dim_user_history


def fact_cart_add(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Add-to-cart events: new cart rows and quantity increases."""
    return Warehouse(spark, root, day).fact_cart_add


def fact_order_line(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """One row per ordered line with buyer, province, promotion, coupon and amounts."""
    return Warehouse(spark, root, day).fact_order_line


def fact_order_cancel(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Lines of cancelled orders, timed by the cancellation."""
    return Warehouse(spark, root, day).fact_order_cancel


def fact_payment_line(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Lines of orders whose payment succeeded, with payer and paid amount."""
    return Warehouse(spark, root, day).fact_payment_line


def fact_refund_request(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Refund requests with units, amount, type, reason and province."""
    return Warehouse(spark, root, day).fact_refund_request


def fact_refund_payment(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Successful refund payments with amount, units, user and province."""
    return Warehouse(spark, root, day).fact_refund_payment


def fact_open_cart(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Open carts on the day: current cart rows not yet ordered."""
    return Warehouse(spark, root, day).fact_open_cart


def fact_coupon_claim(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """One row per coupon a user took."""
    return Warehouse(spark, root, day).fact_coupon_claim


def fact_coupon_order(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Coupons put on an order."""
    return Warehouse(spark, root, day).fact_coupon_order


def fact_coupon_payment(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Coupons used in a paid order."""
    return Warehouse(spark, root, day).fact_coupon_payment


def fact_favorite_add(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """One row per product a user saved."""
    return Warehouse(spark, root, day).fact_favorite_add


def fact_review(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """One row per product review with its grade named."""
    return Warehouse(spark, root, day).fact_review


def fact_page_view(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Every page view with device, place and marker-based session."""
    return Warehouse(spark, root, day).fact_page_view


def fact_app_start(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """One row per app launch with device, place and timings."""
    return Warehouse(spark, root, day).fact_app_start


def fact_action(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """One row per action on a page, timed by the action."""
    return Warehouse(spark, root, day).fact_action


def fact_display(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """One row per product shown on a page."""
    return Warehouse(spark, root, day).fact_display


def fact_app_error(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Every record carrying a client error, with its context."""
    return Warehouse(spark, root, day).fact_app_error


def fact_registration(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """One row per new user with the device of their sign-up view."""
    return Warehouse(spark, root, day).fact_registration


def fact_login(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The first signed-in page view of each session."""
    return Warehouse(spark, root, day).fact_login


def sum_user_sku_order_1d(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Daily order lines, units and amounts per user and SKU, labelled."""
    return Warehouse(spark, root, day).sum_user_sku_order_1d


def sum_user_sku_refund_1d(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Daily refund requests per user and SKU, labelled."""
    return Warehouse(spark, root, day).sum_user_sku_refund_1d


def sum_user_order_1d(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Daily orders, units and amounts per user."""
    return Warehouse(spark, root, day).sum_user_order_1d


def sum_user_cart_add_1d(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Daily add-to-cart events and units per user."""
    return Warehouse(spark, root, day).sum_user_cart_add_1d


def sum_user_payment_1d(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Daily paid orders, units and amount per user."""
    return Warehouse(spark, root, day).sum_user_payment_1d


def sum_province_order_1d(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Daily orders and amounts per province."""
    return Warehouse(spark, root, day).sum_province_order_1d


def sum_user_refund_1d(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Daily refund requests per user."""
    return Warehouse(spark, root, day).sum_user_refund_1d


def sum_session_1d(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Daily sessions with dwell time and pages."""
    return Warehouse(spark, root, day).sum_session_1d


def sum_device_page_1d(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Daily views and dwell time per device and page."""
    return Warehouse(spark, root, day).sum_device_page_1d


def sum_user_sku_order_nd(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Trailing 7- and 30-day orders per user and SKU."""
    return Warehouse(spark, root, day).sum_user_sku_order_nd


def sum_user_sku_refund_nd(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Trailing 7- and 30-day refund requests per user and SKU."""
    return Warehouse(spark, root, day).sum_user_sku_refund_nd


def sum_user_order_nd(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Trailing 7- and 30-day orders per user."""
    return Warehouse(spark, root, day).sum_user_order_nd


def sum_user_cart_add_nd(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Trailing 7- and 30-day add-to-cart activity per user."""
    return Warehouse(spark, root, day).sum_user_cart_add_nd


def sum_user_payment_nd(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Trailing 7- and 30-day payments per user."""
    return Warehouse(spark, root, day).sum_user_payment_nd


def sum_province_order_nd(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Trailing 7- and 30-day orders per province."""
    return Warehouse(spark, root, day).sum_province_order_nd


def sum_coupon_order_30d(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Recent coupons with the order value and discount of the last 30 days."""
    return Warehouse(spark, root, day).sum_coupon_order_30d


def sum_activity_order_30d(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Recent promotions with the order value and discount of the last 30 days."""
    return Warehouse(spark, root, day).sum_activity_order_30d


def sum_user_refund_nd(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Trailing 7- and 30-day refund requests per user."""
    return Warehouse(spark, root, day).sum_user_refund_nd


def sum_device_page_nd(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Trailing 7- and 30-day views and dwell time per device and page."""
    return Warehouse(spark, root, day).sum_device_page_nd


def sum_user_order_td(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Lifetime orders per user: first and last day and totals."""
    return Warehouse(spark, root, day).sum_user_order_td


def sum_user_payment_td(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Lifetime payments per user: first and last day and totals."""
    return Warehouse(spark, root, day).sum_user_payment_td


def sum_user_login_td(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Lifetime logins per user: last login day and count."""
    return Warehouse(spark, root, day).sum_user_login_td


def report_traffic_by_channel(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Visitors, sessions, session length, pages and bounce rate per channel."""
    return Warehouse(spark, root, day).report_traffic_by_channel


def report_page_path(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Session step-to-step page paths per horizon."""
    return Warehouse(spark, root, day).report_page_path


def report_repeat_purchase_by_brand(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Repeat purchase rate per brand over 7 and 30 days."""
    return Warehouse(spark, root, day).report_repeat_purchase_by_brand


def report_trade_by_brand(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Order lines, buyers, refunds and refunding users per brand."""
    return Warehouse(spark, root, day).report_trade_by_brand


def report_trade_by_category(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Order lines, buyers, refunds and refunding users per category path."""
    return Warehouse(spark, root, day).report_trade_by_category


def report_cart_top3_by_category(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Top three SKUs per category path by units in open carts."""
    return Warehouse(spark, root, day).report_cart_top3_by_category


def report_trade_stats(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Overall order amount, orders, buyers, refunds and refunding users."""
    return Warehouse(spark, root, day).report_trade_stats


def report_order_by_province(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Orders and order amount per province."""
    return Warehouse(spark, root, day).report_order_by_province


def report_coupon_stats(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Discount rate of each recent coupon."""
    return Warehouse(spark, root, day).report_coupon_stats


def report_activity_stats(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Discount rate of each recent promotion."""
    return Warehouse(spark, root, day).report_activity_stats


def report_user_change(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Churned and returning users on the day."""
    return Warehouse(spark, root, day).report_user_change


def report_user_retention(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Retention of the last seven daily sign-up cohorts."""
    return Warehouse(spark, root, day).report_user_retention


def report_user_stats(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """New and active users per horizon."""
    return Warehouse(spark, root, day).report_user_stats


def report_user_funnel(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Home, product, cart, order and payment reach per horizon."""
    return Warehouse(spark, root, day).report_user_funnel


def report_new_buyers(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """First-time buyers and payers per horizon."""
    return Warehouse(spark, root, day).report_new_buyers


# ---- the stored, day-by-day warehouse ------------------------------------------------------

def _load(spark: SparkSession, root: str, warehouse: str | None):
    from daybook.plans.pipeline import DailyLoad

    return DailyLoad(spark, root, warehouse or scratch_folder(spark, "warehouse"))


def bootstrap_load(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """First load into a stored warehouse; returns rows per stored table and day."""
    from daybook.plans.pipeline import load_summary

    load = _load(spark, root, warehouse)
    load.bootstrap(raw.first_delivery_day(spark, root))
    return load_summary(load)


def _load_up_to(spark: SparkSession, root: str, warehouse: str | None, day: str | None):
    """A stored warehouse that has loaded every delivery before ``day`` (default: the latest) and then that day."""
    from daybook.config import days_between, shift

    load, first = _load(spark, root, warehouse), raw.first_delivery_day(spark, root)
    day = day or raw.latest_delivery_day(spark, root)
    if day <= first:
        raise ValueError(f"{day} is not after the first delivery day {first}; use bootstrap_load")
    load.bootstrap(first, settle_days=len(days_between(first, shift(day, -1))) - 1)
    load.run_day(day)
    return load, day


def daily_load(spark: SparkSession, root: str, warehouse: str | None = None, day: str | None = None) -> DataFrame:
    """The daily load of ``day`` (default: the latest delivery) on top of all deliveries before it.

    Those are built in one first load, which keeps trailing summaries and reports of its last day only
    (``backfill_days`` keeps them for every day).  Returns rows per stored table and day.
    """
    from daybook.plans.pipeline import load_summary

    return load_summary(_load_up_to(spark, root, warehouse, day)[0])


def rerun_day(spark: SparkSession, root: str, warehouse: str | None = None, day: str | None = None) -> DataFrame:
    """The daily load of ``day`` (default: the latest delivery), then a rerun of it; tables end as if it ran once."""
    from daybook.plans.pipeline import load_summary

    load, day = _load_up_to(spark, root, warehouse, day)
    load.rerun_day(day)
    return load_summary(load)


def backfill_days(spark: SparkSession, root: str, warehouse: str | None = None, last: str | None = None) -> DataFrame:
    """First load, then every delivered day up to ``last`` (default: the latest), each with all its tables.

    Equal to loading the days in order, but the facts of all days are built in one pass.
    Returns rows per stored table and day.
    """
    from daybook.plans.pipeline import load_summary

    load = _load(spark, root, warehouse)
    load.bootstrap(raw.first_delivery_day(spark, root), last=last or raw.latest_delivery_day(spark, root))
    return load_summary(load)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar of every business day the change feed covers, with its holidays and worked weekend days."""
    return date_dimension(raw.read_table(spark, root, raw.FEED).select("dt"), raw.read_table(spark, root, "calendar"))


def fact_order_lifecycle(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """When each order was placed, paid, cancelled, finished, sent for refund and refunded."""
    return Warehouse(spark, root, day).fact_order_lifecycle


def report_product_conversion(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """How often each SKU was shown, viewed, put in a cart, ordered and paid for in the last 30 days."""
    return Warehouse(spark, root, day).report_product_conversion


def products_bought_together(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """SKUs ordered together, how often, and how much more often than by chance."""
    return Warehouse(spark, root, day).products_bought_together


def attribute_orders_to_channel(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The channel and device of each buyer's last page view before the order."""
    return Warehouse(spark, root, day).orders_by_last_touch


def export_reports(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The rows of the serving database once every report of the day has replaced its rows by key.

    Reports are computed side by side and stored first, so nothing is published unless all succeed.
    What they share is built and stored once before them.
    """
    folder = scratch_folder(spark, "reports")
    wh = Warehouse(spark, root, day).stored(f"{folder}/shared")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda name: getattr(wh, name).write.parquet(f"{folder}/{name}"), export.REPORT_KEYS))
    reports = {name: spark.read.parquet(f"{folder}/{name}") for name in export.REPORT_KEYS}
    return export.published(raw.read_table(spark, root, "serving_rows"), export.serving_rows(reports))


def recommend_products(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """For each user, the ten SKUs they are most likely to buy next."""
    return Warehouse(spark, root, day).recommended_products
