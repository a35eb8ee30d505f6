"""A lazily built view of every warehouse layer over one folder of raw tables.

``Warehouse(spark, root, day)`` reads the raw tables under ``root`` and
exposes each dimension, fact, summary and report as a DataFrame property.
Nothing runs until an action: each property only extends the logical plan,
and a property used twice is the same DataFrame object, so Spark can reuse
its shuffle output within one query.  This computes any table as of ``day``
in one pass over all history; ``daybook.plans.pipeline`` instead stores the
layers and advances them one day at a time.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import config as C
from daybook.plans import dimensions as dims
from daybook.plans import engagement, reports, selling, summaries as sums, trade, traffic
from daybook.sources import feed as feedlib
from daybook.sources import raw


#: Tables that several reports read, in the order in which they build on each other.
SHARED = [
    ["fact_order_line", "fact_refund_request", "fact_cart_add", "fact_payment_line", "fact_page_view", "fact_registration", "dim_sku"],
    ["sum_user_sku_order_1d", "sum_user_sku_refund_1d", "sum_user_order_1d", "sum_user_cart_add_1d", "sum_user_payment_1d",
     "sum_user_refund_1d", "sum_session_1d", "sum_device_page_1d", "fact_login"],
    ["sum_user_login_td"],
]


class Warehouse:
    """Every layer of the warehouse as of business day ``day`` (default: the latest delivery)."""

    def __init__(self, spark: SparkSession, root: str, day: str | None = None, first_day: str | None = None,
                 changes: DataFrame | None = None, records: DataFrame | None = None):
        """``changes`` (distinct valid feed rows) and ``records`` (distinct log records) may be
        given directly, e.g. from landed tables; by default they are derived from ``root``."""
        self.spark = spark
        self.root = root
        self.day = day or raw.latest_delivery_day(spark, root)
        self._first_day = first_day
        self._changes = changes
        self._records = records

    # ---- raw inputs ---------------------------------------------------------------------

    def raw(self, name: str) -> DataFrame:
        return raw.read_table(self.spark, self.root, name)

    @cached_property
    def first_day(self) -> str:
        return self._first_day or raw.first_delivery_day(self.spark, self.root)

    @cached_property
    def feed(self) -> DataFrame:
        return self.raw(raw.FEED)

    @cached_property
    def changes(self) -> DataFrame:
        """Distinct valid feed rows delivered up to ``day``."""
        if self._changes is not None:
            return self._changes
        return feedlib.valid_changes(self.feed.where(F.col("dt") <= F.lit(self.day)))

    def typed(self, source: str) -> DataFrame:
        return self._typed[source]

    @cached_property
    def _typed(self) -> dict[str, DataFrame]:
        return {s: feedlib.typed_changes(self.changes, s) for s in feedlib.SOURCE_FIELDS}

    @cached_property
    def records(self) -> DataFrame:
        """Distinct app log records delivered up to ``day``."""
        if self._records is not None:
            return self._records
        return traffic.distinct_records(self.raw(raw.APP_LOG).where(F.col("dt") <= F.lit(self.day)))

    @cached_property
    def recent(self) -> Warehouse:
        """The same view of the last 30 days alone, for what looks no further back.

        The bounds reach the scans.  Changes of the first full copy stay, as their facts are filed by event day, and
        so do those that an event may refer to or that may have been overtaken on their way.
        """
        if self._changes is not None:
            return self
        first = C.horizon_start(self.day, max(C.HORIZONS))
        since = F.lit(C.shift(first, -C.LINE_LOOKBACK_DAYS - C.LATE_DAYS))
        feed = self.feed.where((F.col("dt") <= F.lit(self.day)) & ((F.col("dt") >= since) | (F.col("type") == C.BOOTSTRAP_INSERT)))
        return Warehouse(self.spark, self.root, self.day, self._first_day, changes=feedlib.valid_changes(feed),
                         records=self.records.where(F.col("dt") >= F.lit(first)))

    def stored(self, folder: str, concurrency: int = 4) -> Warehouse:
        """The same view with the tables that reports share written once to the new folder ``folder`` and read from there.

        For many reports at once: each would otherwise build these tables again from the raw ones.
        """

        def write(view: Warehouse, names: list[str]) -> dict[str, DataFrame]:
            def one(name: str) -> DataFrame:
                table, path = getattr(view, name), f"{folder}/{name}"
                table.write.partitionBy(*["source"] * (name == "changes")).parquet(path)
                return self.spark.read.schema(table.schema).parquet(path)

            with ThreadPoolExecutor(concurrency) as pool:
                return dict(zip(names, pool.map(one, names), strict=True))

        view = Warehouse(self.spark, self.root, self.day, self._first_day, **write(self, ["changes", "records"]))
        for names in SHARED:
            vars(view).update(write(view, names))
        return view

    @cached_property
    def dic(self) -> DataFrame:
        return self.raw("base_dic")

    @cached_property
    def province(self) -> DataFrame:
        return self.raw("base_province")

    # ---- dimensions -----------------------------------------------------------------------

    @cached_property
    def dim_sku(self) -> DataFrame:
        return dims.sku_dimension(self.raw("sku_info"), self.raw("spu_info"), self.raw("base_category"),
                                  self.raw("base_trademark"), self.raw("sku_attr_value"))

    @cached_property
    def dim_coupon(self) -> DataFrame:
        return dims.coupon_dimension(self.raw("coupon_info"), self.dic)

    @cached_property
    def dim_activity(self) -> DataFrame:
        return dims.activity_dimension(self.raw("activity_rule"), self.raw("activity_info"), self.dic)

    @cached_property
    def dim_province(self) -> DataFrame:
        return dims.province_dimension(self.province)

    @cached_property
    def dim_user_history(self) -> DataFrame:
        return dims.user_history(self.typed("user_info"), self.day)

    @cached_property
    def current_state(self) -> DataFrame:
        if self._changes is not None:
            return feedlib.current_state(self._changes)
        # Repeats do not change a key's winner: skip the full-row distinct.
        return feedlib.current_state(feedlib.valid_rows(self.feed.where(F.col("dt") <= F.lit(self.day))))

    # ---- facts ------------------------------------------------------------------------------

    @cached_property
    def fact_order_line(self) -> DataFrame:
        t = self.typed
        return trade.order_line_fact(t("order_detail"), t("order_info"), t("order_detail_activity"),
                                     t("order_detail_coupon"), self.dic)

    @cached_property
    def fact_order_cancel(self) -> DataFrame:
        t = self.typed
        return trade.cancel_fact(t("order_info"), t("order_detail"), t("order_detail_activity"),
                                 t("order_detail_coupon"), self.dic)

    @cached_property
    def fact_payment_line(self) -> DataFrame:
        t = self.typed
        return trade.payment_fact(t("payment_info"), t("order_info"), t("order_detail"),
                                  t("order_detail_activity"), t("order_detail_coupon"), self.dic)

    @cached_property
    def fact_refund_request(self) -> DataFrame:
        return trade.refund_request_fact(self.typed("order_refund_info"), self.typed("order_info"), self.dic)

    @cached_property
    def fact_refund_payment(self) -> DataFrame:
        t = self.typed
        return trade.refund_payment_fact(t("refund_payment"), t("order_info"), t("order_refund_info"), self.dic)

    @cached_property
    def fact_cart_add(self) -> DataFrame:
        return trade.cart_add_fact(self.typed("cart_info"), self.dic)

    @cached_property
    def fact_open_cart(self) -> DataFrame:
        return trade.open_cart_fact(self.current_state.where(F.col("source") == "cart_info"))

    @cached_property
    def fact_coupon_claim(self) -> DataFrame:
        return engagement.coupon_claim_fact(self.typed("coupon_use"))

    @cached_property
    def fact_coupon_order(self) -> DataFrame:
        return engagement.coupon_order_fact(self.typed("coupon_use"))

    @cached_property
    def fact_coupon_payment(self) -> DataFrame:
        return engagement.coupon_payment_fact(self.typed("coupon_use"))

    @cached_property
    def fact_favorite_add(self) -> DataFrame:
        return engagement.favorite_add_fact(self.typed("favor_info"))

    @cached_property
    def fact_review(self) -> DataFrame:
        return engagement.review_fact(self.typed("comment_info"), self.dic)

    @cached_property
    def fact_page_view(self) -> DataFrame:
        return traffic.page_view_fact(self.records, self.province)

    @cached_property
    def fact_order_lifecycle(self) -> DataFrame:
        return selling.order_lifecycle(self.current_orders, self.typed("order_status_log"))

    @cached_property
    def current_orders(self) -> DataFrame:
        return selling.current_orders(self.current_state)

    @cached_property
    def fact_app_start(self) -> DataFrame:
        return traffic.start_fact(self.records, self.province)

    @cached_property
    def fact_action(self) -> DataFrame:
        return traffic.action_fact(self.records, self.province)

    @cached_property
    def fact_display(self) -> DataFrame:
        return traffic.display_fact(self.records, self.province)

    @cached_property
    def fact_app_error(self) -> DataFrame:
        return traffic.error_fact(self.records, self.province)

    @cached_property
    def fact_login(self) -> DataFrame:
        return traffic.login_fact(self.fact_page_view)

    @cached_property
    def fact_registration(self) -> DataFrame:
        return traffic.registration_fact(self.typed("user_info"), self.records, self.province)

    # ---- one-day summaries --------------------------------------------------------------------

    @cached_property
    def sum_user_sku_order_1d(self) -> DataFrame:
        return sums.user_sku_order_1d(self.fact_order_line, self.dim_sku)

    @cached_property
    def sum_user_sku_refund_1d(self) -> DataFrame:
        return sums.user_sku_refund_1d(self.fact_refund_request, self.dim_sku)

    @cached_property
    def sum_user_order_1d(self) -> DataFrame:
        return sums.user_order_1d(self.fact_order_line)

    @cached_property
    def sum_user_cart_add_1d(self) -> DataFrame:
        return sums.user_cart_add_1d(self.fact_cart_add)

    @cached_property
    def sum_user_payment_1d(self) -> DataFrame:
        return sums.user_payment_1d(self.fact_payment_line)

    @cached_property
    def sum_province_order_1d(self) -> DataFrame:
        return sums.province_order_1d(self.fact_order_line, self.dim_province)

    @cached_property
    def sum_user_refund_1d(self) -> DataFrame:
        return sums.user_refund_1d(self.fact_refund_request)

    @cached_property
    def sum_session_1d(self) -> DataFrame:
        return sums.session_1d(self.fact_page_view)

    @cached_property
    def sum_device_page_1d(self) -> DataFrame:
        return sums.device_page_1d(self.fact_page_view)

    # ---- trailing and lifetime summaries --------------------------------------------------------

    @cached_property
    def sum_user_sku_order_nd(self) -> DataFrame:
        return sums.user_sku_order_nd(self.recent.sum_user_sku_order_1d, self.day)

    @cached_property
    def sum_user_sku_refund_nd(self) -> DataFrame:
        return sums.user_sku_refund_nd(self.recent.sum_user_sku_refund_1d, self.day)

    @cached_property
    def sum_user_order_nd(self) -> DataFrame:
        return sums.user_order_nd(self.recent.sum_user_order_1d, self.day)

    @cached_property
    def sum_user_cart_add_nd(self) -> DataFrame:
        return sums.user_cart_add_nd(self.recent.sum_user_cart_add_1d, self.day)

    @cached_property
    def sum_user_payment_nd(self) -> DataFrame:
        return sums.user_payment_nd(self.recent.sum_user_payment_1d, self.day)

    @cached_property
    def sum_province_order_nd(self) -> DataFrame:
        return sums.province_order_nd(self.recent.sum_province_order_1d, self.day)

    @cached_property
    def sum_coupon_order_30d(self) -> DataFrame:
        return sums.coupon_order_30d(self.dim_coupon, self.recent.fact_order_line, self.day)

    @cached_property
    def sum_activity_order_30d(self) -> DataFrame:
        return sums.activity_order_30d(self.dim_activity, self.recent.fact_order_line, self.day)

    @cached_property
    def sum_user_refund_nd(self) -> DataFrame:
        return sums.user_refund_nd(self.recent.sum_user_refund_1d, self.day)

    @cached_property
    def sum_device_page_nd(self) -> DataFrame:
        return sums.device_page_nd(self.recent.sum_device_page_1d, self.day)

    @cached_property
    def sum_user_order_td(self) -> DataFrame:
        return sums.user_order_td(self.sum_user_order_1d, self.day)

    @cached_property
    def sum_user_payment_td(self) -> DataFrame:
        return sums.user_payment_td(self.sum_user_payment_1d, self.day)

    def login_state(self, day: str) -> DataFrame:
        """Lifetime logins per user as of ``day`` (``day`` <= the warehouse day)."""
        return sums.user_login_td(self.fact_login, self.dim_user_history, self.first_day, day)

    @cached_property
    def sum_user_login_td(self) -> DataFrame:
        return self.login_state(self.day)

    # ---- reports ----------------------------------------------------------------------------

    @cached_property
    def report_traffic_by_channel(self) -> DataFrame:
        return reports.traffic_by_channel(self.recent.sum_session_1d, self.day)

    @cached_property
    def report_page_path(self) -> DataFrame:
        return reports.page_path(self.recent.fact_page_view, self.day)

    @cached_property
    def report_user_change(self) -> DataFrame:
        return reports.user_change(self.sum_user_login_td, self.login_state(C.shift(self.day, -1)), self.day)

    @cached_property
    def report_user_retention(self) -> DataFrame:
        return reports.user_retention(self.fact_registration, self.sum_user_login_td, self.day)

    @cached_property
    def report_user_stats(self) -> DataFrame:
        return reports.user_stats(self.spark, self.fact_registration, self.sum_user_login_td, self.day)

    @cached_property
    def report_user_funnel(self) -> DataFrame:
        return reports.user_funnel(
            self.spark, self.recent.sum_device_page_1d, None, self.recent.sum_user_cart_add_1d, None,
            self.recent.sum_user_order_1d, None, self.recent.sum_user_payment_1d, None, self.day,
        )

    @cached_property
    def report_new_buyers(self) -> DataFrame:
        return reports.new_buyers(self.spark, self.sum_user_order_td, self.sum_user_payment_td, self.day)

    @cached_property
    def report_repeat_purchase_by_brand(self) -> DataFrame:
        return reports.repeat_purchase_by_brand(self.sum_user_sku_order_nd, self.day)

    @cached_property
    def report_trade_by_brand(self) -> DataFrame:
        return reports.trade_by_brand(self.recent.sum_user_sku_order_1d, None, self.recent.sum_user_sku_refund_1d, None, self.day)

    @cached_property
    def report_trade_by_category(self) -> DataFrame:
        return reports.trade_by_category(self.recent.sum_user_sku_order_1d, None, self.recent.sum_user_sku_refund_1d, None, self.day)

    @cached_property
    def report_cart_top3_by_category(self) -> DataFrame:
        return reports.cart_top3_by_category(self.fact_open_cart, self.dim_sku, self.day)

    @cached_property
    def report_trade_stats(self) -> DataFrame:
        return reports.trade_stats(self.spark, self.recent.sum_user_order_1d, None, self.recent.sum_user_refund_1d, None, self.day)

    @cached_property
    def report_order_by_province(self) -> DataFrame:
        return reports.order_by_province(self.recent.sum_province_order_1d, None, self.day)

    @cached_property
    def report_coupon_stats(self) -> DataFrame:
        return reports.coupon_stats(self.sum_coupon_order_30d, self.day)

    @cached_property
    def report_activity_stats(self) -> DataFrame:
        return reports.activity_stats(self.sum_activity_order_30d, self.day)

    @cached_property
    def report_product_conversion(self) -> DataFrame:
        return selling.product_conversion(
            self.raw("sku_info"), self.recent.records, self.recent.fact_display, self.recent.fact_cart_add,
            self.recent.fact_order_line, self.recent.fact_payment_line, self.day)

    @cached_property
    def products_bought_together(self) -> DataFrame:
        return selling.bought_together(self.fact_order_line)

    @cached_property
    def orders_by_last_touch(self) -> DataFrame:
        return selling.last_touch(self.current_orders, self.records)

    @cached_property
    def recommended_products(self) -> DataFrame:
        interest = selling.product_interest(self.fact_order_line, self.fact_cart_add, self.fact_favorite_add, self.records)
        return selling.recommendations(interest, self.raw("sku_info"))
