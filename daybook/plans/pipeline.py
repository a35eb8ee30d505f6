"""The stored warehouse, loaded one business day at a time.

Layout under the warehouse folder: ``ods/`` (landed raw data), ``dim/``,
``dwd/`` (facts), ``dws/`` (summaries) and ``ads/`` (reports), one Parquet
table per name, partitioned by ``dt`` (user history by ``end_date``).

* :meth:`DailyLoad.bootstrap` — first day: land, then dimensions, facts filed
  by event day, summaries over all history, reports; on request also the days
  after it, with the facts of all days in one pass.
* :meth:`DailyLoad.run_day` — a later day D: land D, then every layer for D
  in dependency order, reading only the partitions each step needs.
* :meth:`DailyLoad.rerun_day` — rerun the latest day, or one that stopped half
  way, so that every table ends as if it ran once.
* :meth:`DailyLoad.backfill` — several days in order.

Every write replaces exactly the partitions of the day it computes, so a
rerun never appends; state that is read and rewritten (user history,
lifetime totals) is staged first and published afterwards.  A day is folded into
the user history from its state on the day before, however often it runs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import config as C
from daybook.operators.horizons import day_range
from daybook.operators.repeats import distinct_rows
from daybook.operators.visitors import daily_bitmaps, number_items
from daybook.plans import dimensions as dims
from daybook.plans import reports, summaries as sums
from daybook.plans.warehouse import Warehouse
from daybook.plans.trade import open_cart_fact, open_carts_by_day
from daybook.session import matching_paths, path_exists
from daybook.sources import feed as feedlib
from daybook.sources import raw
from daybook.plans import traffic

FACTS = ["fact_order_line", "fact_order_cancel", "fact_payment_line", "fact_refund_request",
         "fact_refund_payment", "fact_cart_add", "fact_coupon_claim", "fact_coupon_order", "fact_coupon_payment",
         "fact_favorite_add", "fact_review", "fact_page_view", "fact_app_start", "fact_action", "fact_display",
         "fact_app_error", "fact_login", "fact_registration"]
#: Facts whose rows stay in the order of the log, so their days lie together as read.
AS_LOGGED = ["fact_app_start", "fact_action", "fact_display", "fact_app_error"]
DIMENSIONS = ["dim_sku", "dim_coupon", "dim_activity"]
ONE_DAY = ["sum_user_sku_order_1d", "sum_user_sku_refund_1d", "sum_user_order_1d", "sum_user_cart_add_1d",
           "sum_user_payment_1d", "sum_province_order_1d", "sum_user_refund_1d", "sum_session_1d",
           "sum_device_page_1d"]
TRAILING = {
    "sum_user_sku_order_nd": (sums.user_sku_order_nd, "sum_user_sku_order_1d"),
    "sum_user_sku_refund_nd": (sums.user_sku_refund_nd, "sum_user_sku_refund_1d"),
    "sum_user_order_nd": (sums.user_order_nd, "sum_user_order_1d"),
    "sum_user_cart_add_nd": (sums.user_cart_add_nd, "sum_user_cart_add_1d"),
    "sum_user_payment_nd": (sums.user_payment_nd, "sum_user_payment_1d"),
    "sum_province_order_nd": (sums.province_order_nd, "sum_province_order_1d"),
    "sum_user_refund_nd": (sums.user_refund_nd, "sum_user_refund_1d"),
    "sum_device_page_nd": (sums.device_page_nd, "sum_device_page_1d"),
}
HISTORY_STAGE = "_staged/dim_user_history"
REPORTS = ["report_traffic_by_channel", "report_page_path", "report_user_change", "report_user_retention",
           "report_user_stats", "report_user_funnel", "report_new_buyers", "report_repeat_purchase_by_brand",
           "report_trade_by_brand", "report_trade_by_category", "report_trade_stats", "report_order_by_province",
           "report_coupon_stats", "report_activity_stats", "report_cart_top3_by_category"]
#: Stored tables that the reports read.
REPORTED = [
    "dim/dim_sku", "dwd/fact_open_cart", "dwd/fact_page_view", "dwd/fact_registration",
    "dws/sum_activity_order_30d", "dws/sum_channel_session_1d", "dws/sum_channel_visitor_1d", "dws/sum_coupon_order_30d", "dws/sum_device_page_1d",
    "dws/sum_device_page_nd", "dws/sum_province_order_1d", "dws/sum_province_order_nd", "dws/sum_session_1d",
    "dws/sum_user_cart_add_1d", "dws/sum_user_cart_add_nd", "dws/sum_user_login_td", "dws/sum_user_order_1d",
    "dws/sum_user_order_nd", "dws/sum_user_order_td", "dws/sum_user_payment_1d", "dws/sum_user_payment_nd",
    "dws/sum_user_payment_td", "dws/sum_user_refund_1d", "dws/sum_user_refund_nd",
    "dws/sum_user_sku_order_1d", "dws/sum_user_sku_order_nd", "dws/sum_user_sku_refund_1d",
    "dws/sum_user_sku_refund_nd",
]
TO_DATE = {
    "sum_user_order_td": ("sum_user_order_1d", "order_date_first", "order_date_last", sums.ORDER_TD),
    "sum_user_payment_td": ("sum_user_payment_1d", "payment_date_first", "payment_date_last", sums.PAYMENT_TD),
}


class DailyLoad:
    """Loads raw tables from ``raw_root`` into the warehouse folder, one business day at a time."""

    def __init__(self, spark: SparkSession, raw_root: str, warehouse: str,
                 lookback: int = C.LINE_LOOKBACK_DAYS, concurrency: int = 8):
        self.concurrency = concurrency
        self.spark = spark
        self.raw_root = raw_root
        self.warehouse = warehouse.rstrip("/")
        self.lookback = lookback

    # ---- storage -------------------------------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.warehouse}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read_days(self, name: str, first: str, last: str) -> DataFrame:
        """Partitions ``[first, last]`` of a table (literal bounds prune the scan)."""
        return self.read(name).where(
            (F.col("dt") >= F.lit(first).cast("date")) & (F.col("dt") <= F.lit(last).cast("date"))
        )

    def read_all(self, names: list[str]) -> dict[str, DataFrame]:
        """Several tables by name, opened side by side: listing the days of each takes a while."""
        with ThreadPoolExecutor(max_workers=self.concurrency) as pool:
            return dict(zip(names, pool.map(self.read, names), strict=True))

    def write_day(self, df: DataFrame, name: str, day: str) -> None:
        """Replace partition ``dt = day`` (an empty result leaves an empty partition)."""
        out = df.drop("dt") if "dt" in df.columns else df
        out.write.mode("overwrite").parquet(f"{self.path(name)}/dt={day}")

    def write_days(self, df: DataFrame, name: str, column: str = "dt", empty_day: str | None = None,
                   keep_others: bool = False, gather: bool = True) -> None:
        """Replace the whole table, routed by ``column``; large partitions are split over tasks.

        Without ``gather``, rows are not shuffled first: each task writes a file for every partition it has rows of.
        With ``keep_others``, partitions that ``df`` has no rows for stay as they are.
        Partition ``empty_day``, when given and absent, is written empty, so
        that a table with no rows yet still exists with its schema.
        """
        ((df.hint("rebalance", F.col(column)) if gather else df).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
         .partitionBy(column).parquet(self.path(name)))
        if empty_day is not None and not self.exists(f"{name}/{column}={empty_day}"):
            empty = df.where(F.lit(False)).drop(column)
            empty.write.mode("overwrite").parquet(f"{self.path(name)}/{column}={empty_day}")

    def write_range(self, df: DataFrame, name: str, first: str, last: str) -> None:
        """Replace the partitions of all days in ``[first, last]``; a day without rows leaves an empty partition."""
        if first == last:
            return self.write_day(df, name, last)
        self.write_days(df, name, empty_day=last, keep_others=True)
        written = {path.rpartition("dt=")[2] for path in matching_paths(self.spark, f"{self.path(name)}/dt=*")}
        for day in set(C.days_between(first, last)) - written:
            self.write_day(df.where(F.lit(False)), name, day)

    def _write_built(self, make, name: str, first: str, last: str) -> None:
        """Plan a table in the thread that writes it: planning many tables one after another would take longer than the writes."""
        self.write_range(make(), name, first, last)

    def write_all(self, writes: list[tuple]) -> None:
        """Run independent writes concurrently; Spark schedules their jobs side by side.

        Each item is ``(method, *args)``; the first error is raised after all finish.
        """
        with ThreadPoolExecutor(max_workers=self.concurrency) as pool:
            futures = [pool.submit(fn, *args) for fn, *args in writes]
        for f in futures:
            f.result()

    def loaded_days(self) -> list[str]:
        if not self.exists("_loaded_days"):
            return []
        return sorted(r.dt for r in self.read("_loaded_days").select(F.col("dt").cast("string")).distinct().collect())

    def _mark_loaded(self, day: str, first_load: bool = False) -> None:
        self.spark.createDataFrame([(first_load,)], "first_load boolean").write.mode("overwrite").parquet(
            f"{self.path('_loaded_days')}/dt={day}")

    def _write_copies(self, df: DataFrame, name: str, first: str, last: str) -> None:
        """Store ``df`` as the partition of each day in ``[first, last]``."""
        days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
        self.write_days(df.withColumn("dt", days), name, empty_day=last, keep_others=True)

    def _first_load_days(self) -> int:
        """How many days the first load built in one pass."""
        return self.read("_loaded_days").where("first_load").count()

    # ---- landing -------------------------------------------------------------------------

    def land(self, day: str, snapshots: bool = True) -> None:
        """Land delivery day ``day``: valid changes, quarantine, log records and, unless told otherwise, snapshots."""
        self._land_deliveries(day, day, self.write_day)
        if snapshots:
            self.write_all([(self.write_day, raw.read_table(self.spark, self.raw_root, name), f"ods/{name}", day)
                            for name in raw.SNAPSHOTS])

    def _land_deliveries(self, first: str, last: str, write) -> None:
        """Changes, quarantine and log records of ``[first, last]``; ``write`` takes rows, table name and ``last``."""
        delivered, one_day = F.col("dt").between(first, last), first == last
        feed = raw.read_table(self.spark, self.raw_root, raw.FEED).where(delivered)
        distinct = (feedlib.distinct_loaded if one_day else feedlib.distinct_loaded_in_place)(feed).cache()
        try:
            valid = distinct.where(F.size("bad_fields") == 0).select("source", "type", "ts", "data", "old", "dt")
            bad = distinct.where(F.size("bad_fields") > 0).select(
                "source", "type", "ts", "data", "old", "dt", F.col("bad_fields")[0].alias("failing_field"))
            write(valid, "ods/changes", last)
            write(bad, "ods/quarantine", last)
        finally:
            distinct.unpersist()
        log = raw.read_table(self.spark, self.raw_root, raw.APP_LOG).where(delivered)
        write((traffic.distinct_records if one_day else distinct_rows)(log), "ods/app_log", last)

    def _changes(self, first: str, last: str) -> DataFrame:
        df = self.read_days("ods/changes", first, last)
        return df.select("source", "type", "ts", "data", "old", F.col("dt").cast("string").alias("dt"))

    def _records(self, first: str, last: str) -> DataFrame:
        return self.read_days("ods/app_log", first, last).withColumn("dt", F.col("dt").cast("string"))

    # ---- one day -------------------------------------------------------------------------

    def bootstrap(self, first_day: str, settle_days: int = 2, last: str | None = None) -> str:
        """First load: land ``first_day`` and the next ``settle_days`` deliveries, then build
        every layer as of the last of them in one pass.

        Rows of the initial full copy keep arriving for a day or two after it
        starts; the settling window lets them in before daily loads begin.  If one
        comes later still, its day's load builds all days again with it.
        Facts from the copy are filed by event day.

        With ``last``, the deliveries after the window up to that day are loaded too.  The facts,
        one-day summaries and user history of all days are built in the same pass.  Open carts, trailing
        and lifetime summaries and reports of every day from the end of the window on follow, one job
        for all days of a table, with the rows that each daily load would write.  Returns the last day loaded.
        """
        settled = C.shift(first_day, settle_days)
        day = last or settled
        settled = min(settled, day)
        self._land_deliveries(first_day, day, lambda df, name, last: self.write_days(df, name, empty_day=last, gather=name == "ods/quarantine"))
        self.write_all([(self._write_copies, raw.read_table(self.spark, self.raw_root, name), f"ods/{name}", settled, day)
                        for name in raw.SNAPSHOTS])
        wh = _LandedSnapshots(self, day, changes=self._changes(first_day, day),
                              records=self._records(first_day, day), first_day=first_day)
        self.write_all([(self._write_copies, getattr(wh, name), f"dim/{name}", settled, day) for name in DIMENSIONS])
        wh.dim_province.write.mode("overwrite").parquet(self.path("dim/dim_province"))
        self.write_days(wh.dim_user_history, "dim/dim_user_history", "end_date", empty_day=C.OPEN_END_DATE)
        self.write_all([(self.write_days, getattr(wh, name), f"dwd/{name}", "dt", day, False, name not in AS_LOGGED)
                        for name in FACTS if name != "fact_login"])
        self.write_days(self._logins(first_day, day), "dwd/fact_login", "dt", day)
        changes = self._changes(first_day, day)
        # The next load starts from the latest state, a rerun of the latest day from the one before.
        self.write_all([(self._write_current_state, changes.where(F.col("dt") <= d), d) for d in {day, max(settled, C.shift(day, -1))}])
        self.write_range(open_carts_by_day(changes, settled, day), "dwd/fact_open_cart", settled, day)
        self._one_day_from_facts(None, day)
        logins = sums.user_login_by_day(self.read("dwd/fact_login"), self.read("dim/dim_user_history"), first_day, day)
        self.write_all([
            (self.write_range, sums.user_order_td(self.read("dws/sum_user_order_1d"), day, settled), "dws/sum_user_order_td", settled, day),
            (self.write_range, sums.user_payment_td(self.read("dws/sum_user_payment_1d"), day, settled), "dws/sum_user_payment_td", settled, day),
            (self.write_range, logins, "dws/sum_user_login_td", first_day, day)])
        self._trailing(day, settled)
        self._reports(day, settled)
        marks = self.spark.createDataFrame([(d, d <= settled) for d in C.days_between(first_day, day)],
                                           "dt string, first_load boolean")
        self.write_days(marks, "_loaded_days", keep_others=True)
        return day

    def run_day(self, day: str) -> None:
        """A later business day: land it, then each layer for that day."""
        loaded = self.loaded_days()
        if not loaded:
            raise ValueError("bootstrap first")
        if day <= loaded[-1]:
            raise ValueError(f"{day} is not after the latest loaded day {loaded[-1]}; use rerun_day")
        if day != C.shift(loaded[-1], 1):
            raise ValueError(f"days must be loaded in order; next is {C.shift(loaded[-1], 1)}")
        self._load_day(day)

    def _load_day(self, day: str) -> None:
        self.land(day)
        loaded = self.loaded_days()
        if self._changes(day, day).where(F.col("type") == C.BOOTSTRAP_INSERT).head(1):
            # Rows of the first copy belong to days already built: build them all again, in one pass.
            self.bootstrap(loaded[0], settle_days=len(C.days_between(loaded[0], day)) - 1)
            return
        wh = self._view(C.shift(day, -self.lookback), day, day)
        self._dimensions(wh, day)
        self._advance_history(wh, day)
        self.write_all([(self.write_day, getattr(wh, name).where(F.col("dt") == F.lit(day).cast("date")),
                         f"dwd/{name}", day) for name in FACTS if name != "fact_login"])
        self.write_day(self._logins(day, day), "dwd/fact_login", day)
        self._fold_current_state(C.shift(day, -1), day)
        self._one_day_from_facts(day, day)
        self._trailing(day)
        self._fold_to_date(day)
        self._fold_logins(day)
        self._reports(day)
        self._mark_loaded(day)

    def rerun_day(self, day: str) -> None:
        """Rerun the latest loaded day, say for corrected input, or the day after it if that one stopped."""
        loaded = self.loaded_days()
        if not loaded or day not in (loaded[-1], C.shift(loaded[-1], 1)):
            raise ValueError("only the latest loaded day or the one after it can be rerun")
        if day == loaded[-1] and len(loaded) == self._first_load_days():
            self.bootstrap(loaded[0], settle_days=len(loaded) - 1)
        else:
            self._load_day(day)

    def backfill(self, first: str, last: str) -> None:
        """Load ``first .. last`` in order (user history and lifetime totals need every day)."""
        for day in C.days_between(first, last):
            self.run_day(day)

    # ---- layers ----------------------------------------------------------------------------

    def _view(self, first: str, last: str, day: str) -> Warehouse:
        view = _LandedSnapshots(self, day, changes=self._changes(first, last), records=self._records(day, day))
        return view

    def _logins(self, first: str, last: str) -> DataFrame:
        """Logins of ``[first, last]`` from the stored page views, which have their sessions already."""
        return traffic.login_fact(self.read_days("dwd/fact_page_view", first, last))

    def _dimensions(self, wh: Warehouse, day: str) -> None:
        for name in DIMENSIONS:
            self.write_day(getattr(wh, name), f"dim/{name}", day)
        wh.dim_province.write.mode("overwrite").parquet(self.path("dim/dim_province"))

    def _advance_history(self, wh: Warehouse, day: str) -> None:
        """Fold the day's user changes into the history as it stood the day before.

        The two partitions that a day touches are staged whole, then published one by one.
        A run that stopped while publishing is finished from its stage first.
        """
        eve, open_end = C.shift(day, -1), F.lit(C.OPEN_END_DATE).cast("date")
        if self.exists(f"{HISTORY_STAGE}/_SUCCESS") and self.read(HISTORY_STAGE).where(F.col("loaded") == day).head(1):
            self._publish_history(eve)
        history = self.read("dim/dim_user_history").where(F.col("end_date").isin(open_end, F.lit(eve).cast("date")))
        before = history.where(F.col("start_date") < F.lit(day).cast("date")).withColumn("end_date", open_end)
        todays = wh.typed("user_info").where(F.col("dt") == F.lit(day).cast("date"))
        advanced = dims.fold_user_history(before, todays, day).withColumn("loaded", F.lit(day))
        advanced.write.mode("overwrite").parquet(self.path(HISTORY_STAGE))
        self._publish_history(eve)

    def _publish_history(self, eve: str) -> None:
        staged = self.read(HISTORY_STAGE).drop("loaded")
        for end in (eve, C.OPEN_END_DATE):
            part = staged.where(F.col("end_date") == F.lit(end).cast("date")).drop("end_date")
            part.write.mode("overwrite").parquet(f"{self.path('dim/dim_user_history')}/end_date={end}")

    def _write_current_state(self, changes: DataFrame, day: str) -> None:
        """Keep each key's winning change, deletes included, so that a late, older change can never bring a deleted row back."""
        state = changes.groupBy("source", F.col("data")["id"].alias("id")).agg(
            F.max_by(F.struct("type", "ts", "data"), feedlib.latest_change_order()).alias("w")
        ).select("source", F.col("w.type").alias("type"), F.col("w.ts").alias("ts"), F.col("w.data").alias("data"),
                 F.lit(None).cast("map<string,string>").alias("old"))
        self.write_day(state, "ods/current_state", day)

    def _fold_current_state(self, previous_day: str, day: str) -> None:
        """Merge the day's changes into yesterday's current state by source and id, and read the open carts off it."""
        before = self.read_days("ods/current_state", previous_day, previous_day).select(
            "source", "type", "ts", "data", "old", F.lit(previous_day).alias("dt"))
        self._write_current_state(before.unionByName(self._changes(day, day)), day)
        carts = self.read_days("ods/current_state", day, day).where((F.col("type") != C.DELETE) & (F.col("source") == "cart_info"))
        self.write_day(open_cart_fact(carts.select(F.col("data").alias("row"))), "dwd/fact_open_cart", day)

    def _one_day_from_facts(self, day: str | None, label_day: str) -> None:
        tables = self.read_all(["dim/dim_sku", "dim/dim_province", *(f"dwd/{name}" for name in (
            "fact_order_line", "fact_refund_request", "fact_cart_add", "fact_payment_line", "fact_page_view"))])

        def facts(name):
            df = tables[f"dwd/{name}"]
            return df if day is None else day_range(df, day, day)

        skus, provinces = day_range(tables["dim/dim_sku"], label_day, label_day), tables["dim/dim_province"]
        built = {
            "sum_user_sku_order_1d": sums.user_sku_order_1d(facts("fact_order_line"), skus),
            "sum_user_sku_refund_1d": sums.user_sku_refund_1d(facts("fact_refund_request"), skus),
            "sum_user_order_1d": sums.user_order_1d(facts("fact_order_line")),
            "sum_user_cart_add_1d": sums.user_cart_add_1d(facts("fact_cart_add")),
            "sum_user_payment_1d": sums.user_payment_1d(facts("fact_payment_line")),
            "sum_province_order_1d": sums.province_order_1d(facts("fact_order_line"), provinces),
            "sum_user_refund_1d": sums.user_refund_1d(facts("fact_refund_request")),
            "sum_session_1d": sums.session_1d(facts("fact_page_view")),
            "sum_device_page_1d": sums.device_page_1d(facts("fact_page_view")),
        }
        if day is None:
            self.write_all([(self.write_days, df, f"dws/{name}", "dt", label_day) for name, df in built.items()])
        else:
            self.write_all([(self.write_day, df, f"dws/{name}", day) for name, df in built.items()])
        self._channels_from_sessions(day, label_day)

    def _channels_from_sessions(self, day: str | None, last: str) -> None:
        """Sessions per channel and bitmaps of its visitors, of ``day`` or of all days; devices new to the shop are numbered first."""
        sessions, numbers = self.read("dws/sum_session_1d"), "dim/device_number"
        if day is None:
            write = self.write_days
            write(number_items(sessions, "mid_id"), numbers, "dt", last)
        else:
            write = lambda df, name, _, day: self.write_day(df, name, day)
            sessions = day_range(sessions, day, day)
            known = self.read(numbers).where(F.col("dt") < F.lit(day).cast("date"))
            write(number_items(sessions, "mid_id", known), numbers, "dt", day)
        self.write_all([
            (write, reports.channel_sessions_1d(sessions), "dws/sum_channel_session_1d", "dt", last),
            (write, daily_bitmaps(sessions, ["channel"], "mid_id", self.read(numbers)), "dws/sum_channel_visitor_1d", "dt", last)])

    def _trailing(self, day: str, first: str | None = None) -> None:
        """Trailing summaries of ``day``, or of every day from ``first`` to it, one job for each table."""
        start = first or day
        tables = self.read_all(["dim/dim_coupon", "dim/dim_activity", "dwd/fact_order_line", *(f"dws/{src}" for _, src in TRAILING.values())])
        month = lambda name: day_range(tables[name], C.horizon_start(start, 30), day)
        built = {name: lambda fn=fn, src=src: fn(month(f"dws/{src}"), day, first) for name, (fn, src) in TRAILING.items()}
        offers = lambda name: day_range(tables[name], start, day)
        built["sum_coupon_order_30d"] = lambda: sums.coupon_order_30d(offers("dim/dim_coupon"), month("dwd/fact_order_line"), day, first)
        built["sum_activity_order_30d"] = lambda: sums.activity_order_30d(offers("dim/dim_activity"), month("dwd/fact_order_line"), day, first)
        self.write_all([(self._write_built, make, f"dws/{name}", start, day) for name, make in built.items()])

    def _fold_to_date(self, day: str) -> None:
        prev = C.shift(day, -1)
        for name, (src, first, last, measures) in TO_DATE.items():
            previous = self.read_days(f"dws/{name}", prev, prev)
            today = self.read_days(f"dws/{src}", day, day)
            self.write_day(sums.fold_to_date(previous, today, day, first, last, measures), f"dws/{name}", day)

    def _fold_logins(self, day: str) -> None:
        prev = C.shift(day, -1)
        previous = self.read_days("dws/sum_user_login_td", prev, prev).drop("dt")
        logins = self.read_days("dwd/fact_login", day, day).where(F.col("user_id").isNotNull())
        canonical = F.col("user_id").try_cast("bigint").cast("string") == F.col("user_id")
        todays = logins.where(canonical).groupBy(F.col("user_id").try_cast("bigint").alias("user_id")).agg(
            F.count(F.lit(1)).alias("n"))
        joined = previous.join(todays, "user_id", "full")
        self.write_day(joined.select(
            F.lit(day).cast("date").alias("dt"), "user_id",
            F.when(F.col("n").isNotNull(), F.lit(day).cast("date")).otherwise(F.col("login_date_last"))
            .alias("login_date_last"),
            (F.coalesce(F.col("login_count_td"), F.lit(0)) + F.coalesce(F.col("n"), F.lit(0))).cast("bigint")
            .alias("login_count_td"),
        ), "dws/sum_user_login_td", day)

    def _reports(self, day: str, first: str | None = None) -> None:
        """Reports of ``day``, or of every day from ``first`` to it, one job for each."""
        first = first or day

        tables = self.read_all(REPORTED)

        def at(name: str) -> DataFrame:
            return day_range(tables[name], first, day)

        def month(name: str) -> DataFrame:
            return day_range(tables[name], C.horizon_start(first, 30), day)

        s = self.spark
        built = {
            "report_traffic_by_channel": lambda: (
                reports.stored_traffic_by_channel(month("dws/sum_channel_session_1d"), month("dws/sum_channel_visitor_1d"), day)
                if first == day else reports.traffic_by_channel(month("dws/sum_session_1d"), day, first)),
            "report_page_path": lambda: reports.page_path(month("dwd/fact_page_view"), day, first),
            "report_user_change": lambda: reports.user_change(
                at("dws/sum_user_login_td"), day_range(tables["dws/sum_user_login_td"], C.shift(first, -1), C.shift(day, -1)), day, first),
            "report_user_retention": lambda: reports.user_retention(month("dwd/fact_registration"), at("dws/sum_user_login_td"), day, first),
            "report_user_stats": lambda: reports.user_stats(s, month("dwd/fact_registration"), at("dws/sum_user_login_td"), day, first),
            "report_user_funnel": lambda: reports.user_funnel(
                s, at("dws/sum_device_page_1d"), at("dws/sum_device_page_nd"), at("dws/sum_user_cart_add_1d"),
                at("dws/sum_user_cart_add_nd"), at("dws/sum_user_order_1d"), at("dws/sum_user_order_nd"),
                at("dws/sum_user_payment_1d"), at("dws/sum_user_payment_nd"), day, first),
            "report_new_buyers": lambda: reports.new_buyers(s, at("dws/sum_user_order_td"), at("dws/sum_user_payment_td"), day, first),
            "report_repeat_purchase_by_brand": lambda: reports.repeat_purchase_by_brand(at("dws/sum_user_sku_order_nd"), day, first),
            "report_trade_by_brand": lambda: reports.trade_by_brand(
                at("dws/sum_user_sku_order_1d"), at("dws/sum_user_sku_order_nd"), at("dws/sum_user_sku_refund_1d"),
                at("dws/sum_user_sku_refund_nd"), day, first),
            "report_trade_by_category": lambda: reports.trade_by_category(
                at("dws/sum_user_sku_order_1d"), at("dws/sum_user_sku_order_nd"), at("dws/sum_user_sku_refund_1d"),
                at("dws/sum_user_sku_refund_nd"), day, first),
            "report_trade_stats": lambda: reports.trade_stats(
                s, at("dws/sum_user_order_1d"), at("dws/sum_user_order_nd"), at("dws/sum_user_refund_1d"),
                at("dws/sum_user_refund_nd"), day, first),
            "report_order_by_province": lambda: reports.order_by_province(
                at("dws/sum_province_order_1d"), at("dws/sum_province_order_nd"), day, first),
            "report_coupon_stats": lambda: reports.coupon_stats(at("dws/sum_coupon_order_30d"), day, first),
            "report_activity_stats": lambda: reports.activity_stats(at("dws/sum_activity_order_30d"), day, first),
            "report_cart_top3_by_category": lambda: reports.cart_top3_by_category(
                at("dwd/fact_open_cart"), at("dim/dim_sku"), day),
        }
        self.write_all([(self._write_built, make, f"ads/{name}", first, day) for name, make in built.items()])


class _LandedSnapshots(Warehouse):
    """A warehouse view over landed data: snapshots of one day, given changes and records."""

    def __init__(self, load: DailyLoad, day: str, changes: DataFrame | None = None,
                 records: DataFrame | None = None, first_day: str | None = None):
        super().__init__(load.spark, load.raw_root, day=day, first_day=first_day or day, changes=changes,
                         records=records)
        self._load = load

    def raw(self, name: str) -> DataFrame:
        return self._load.read_days(f"ods/{name}", self.day, self.day).drop("dt")


def load_summary(load: DailyLoad) -> DataFrame:
    """Rows per stored table and day, for checking a load."""
    names = [f"{layer}/{name}" for layer, own in (
        ("dwd", [*FACTS, "fact_open_cart"]), ("dws", [*ONE_DAY, *TRAILING, *TO_DATE]), ("ads", REPORTS)) for name in own]
    tables = load.read_all([name for name in names if load.exists(name)])
    counts = [df.groupBy(F.col("dt").cast("string").alias("dt")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "dt", "rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)
