"""Summaries: one-day aggregates of the facts, trailing 7/30-day sums and lifetime totals.

Grouping keys keep NULL as a value of its own.  Aggregates run before any
label join, so the join sees one row per key instead of one per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook import config as C
from daybook.operators.horizons import day_range, trailing_sums
from daybook.operators.running import onto_days, spread, so_far, totals_by_day, trailing_by_day, until_next
from daybook.plans.dimensions import (
    ACTIVITY_DIMENSION_FRAGMENTS,
    COUPON_DIMENSION_FRAGMENTS,
    PROVINCE_DIMENSION_FRAGMENTS,
    SKU_DIMENSION_FRAGMENTS,
    USER_HISTORY_FRAGMENTS,
)
from daybook.plans.trade import (
    CART_ADD_FACT_FRAGMENTS,
    ORDER_LINE_FACT_FRAGMENTS,
    PAYMENT_FACT_FRAGMENTS,
    REFUND_REQUEST_FACT_FRAGMENTS,
)
from daybook.plans.traffic import LOGIN_FACT_FRAGMENTS, PAGE_VIEW_FACT_FRAGMENTS
from daybook.reference_sql import chain, cte, query

SKU_LABELS = ["sku_name", "category1_id", "category1_name", "category2_id", "category2_name", "category3_id",
              "category3_name", "tm_id", "tm_name"]
ORDER_AMOUNTS = [
    ("order_original_amount", "split_original_amount"),
    ("activity_reduce_amount", "split_activity_amount"),
    ("coupon_reduce_amount", "split_coupon_amount"),
    ("order_total_amount", "split_total_amount"),
]


def money_sum(c: str | Column) -> Column:
    """Sum of a money column, NULL counting as 0, back in the money type."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(F.coalesce(col, F.lit(0))), F.lit(0)).cast(C.MONEY)


def count_sum(c: str) -> Column:
    return F.coalesce(F.sum(F.col(c)), F.lit(0)).cast("bigint")


def distinct_orders() -> Column:
    return F.count_distinct("order_id").cast("bigint")


def _amount_aggs(suffix: str = "_1d") -> list[Column]:
    return [money_sum(src).alias(f"{name}{suffix}") for name, src in ORDER_AMOUNTS]


def _label(daily: DataFrame, skus: DataFrame) -> DataFrame:
    """Attach SKU labels after aggregating; an unknown SKU keeps its row with NULL labels."""
    labels = skus.select(F.col("id").alias("_sku"), *SKU_LABELS)
    return daily.join(labels, daily["sku_id"] == labels["_sku"], "left").drop("_sku")


def user_sku_order_1d(order_lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Daily orders per user and SKU: lines, units and four amounts, with SKU labels."""
    daily = order_lines.groupBy("dt", "user_id", "sku_id").agg(
        F.count(F.lit(1)).alias("order_count_1d"), count_sum("sku_num").alias("order_num_1d"), *_amount_aggs()
    )
    out = _label(daily, skus)
    return out.select("dt", "user_id", "sku_id", *SKU_LABELS, "order_count_1d", "order_num_1d",
                      *[f"{n}_1d" for n, _ in ORDER_AMOUNTS])


def user_sku_refund_1d(refunds: DataFrame, skus: DataFrame) -> DataFrame:
    """Daily refund requests per user and SKU, with SKU labels."""
    daily = refunds.groupBy("dt", "user_id", "sku_id").agg(*_refund_aggs())
    out = _label(daily, skus)
    return out.select("dt", "user_id", "sku_id", *SKU_LABELS, "order_refund_count_1d", "order_refund_num_1d",
                      "order_refund_amount_1d")


def _refund_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("order_refund_count_1d"), count_sum("refund_num").alias("order_refund_num_1d"),
            money_sum("refund_amount").alias("order_refund_amount_1d")]


def user_order_1d(order_lines: DataFrame) -> DataFrame:
    """Daily orders per user: distinct orders, units and four amounts."""
    return order_lines.groupBy("dt", "user_id").agg(
        distinct_orders().alias("order_count_1d"), count_sum("sku_num").alias("order_num_1d"), *_amount_aggs()
    )


def user_cart_add_1d(cart_adds: DataFrame) -> DataFrame:
    """Daily add-to-cart events and units per user."""
    return cart_adds.groupBy("dt", "user_id").agg(
        F.count(F.lit(1)).alias("cart_add_count_1d"), count_sum("sku_num").alias("cart_add_num_1d")
    )


def user_payment_1d(payment_lines: DataFrame) -> DataFrame:
    """Daily successful payments per user: paid orders, units and amount."""
    return payment_lines.groupBy("dt", "user_id").agg(
        distinct_orders().alias("payment_count_1d"), count_sum("sku_num").alias("payment_num_1d"),
        money_sum("split_payment_amount").alias("payment_amount_1d"),
    )


def user_refund_1d(refunds: DataFrame) -> DataFrame:
    """Daily refund requests per user: requests, units and amount."""
    return refunds.groupBy("dt", "user_id").agg(*_refund_aggs())


PROVINCE_LABELS = ["province_name", "area_code", "iso_code", "iso_3166_2"]


def province_order_1d(order_lines: DataFrame, provinces: DataFrame) -> DataFrame:
    """Daily orders per province with its name and codes."""
    daily = order_lines.groupBy("dt", "province_id").agg(distinct_orders().alias("order_count_1d"), *_amount_aggs())
    labels = provinces.select(F.col("id").alias("_pid"), *PROVINCE_LABELS)
    out = daily.join(labels, daily["province_id"] == labels["_pid"], "left")
    return out.select("dt", "province_id", *PROVINCE_LABELS, "order_count_1d",
                      *[f"{n}_1d" for n, _ in ORDER_AMOUNTS])


def session_1d(page_views: DataFrame) -> DataFrame:
    """Daily sessions: one row per session and device, with dwell time and pages."""
    return page_views.groupBy(
        "dt", "session_id", "mid_id", "brand", "model", "operate_system", "version_code", "channel"
    ).agg(count_sum("during_time").alias("during_time_1d"), F.count(F.lit(1)).alias("page_count_1d"))


def device_page_1d(page_views: DataFrame) -> DataFrame:
    """Daily views per device and page: dwell time and view count."""
    return page_views.groupBy("dt", "mid_id", "brand", "model", "operate_system", "page_id").agg(
        count_sum("during_time").alias("during_time_1d"), F.count(F.lit(1)).alias("view_count_1d")
    )


# ---- trailing 7 and 30 days ------------------------------------------------------------

USER_SKU_ORDER = ["order_count", "order_num", *[n for n, _ in ORDER_AMOUNTS]]
REFUND = ["order_refund_count", "order_refund_num", "order_refund_amount"]


def _trailing(daily: DataFrame, keys: list[str], measures: list[str], day: str, first: str | None,
              labels: list[str] | None = None) -> DataFrame:
    """Trailing sums of one day, or of every day from ``first`` to it in one pass."""
    if first is None:
        return trailing_sums(daily, keys, measures, day, labels=labels)
    return trailing_by_day(daily, keys, measures, first, day, labels=labels)


def user_sku_order_nd(daily: DataFrame, day: str, first: str | None = None) -> DataFrame:
    return _trailing(daily, ["user_id", "sku_id"], USER_SKU_ORDER, day, first, SKU_LABELS)


def user_sku_refund_nd(daily: DataFrame, day: str, first: str | None = None) -> DataFrame:
    return _trailing(daily, ["user_id", "sku_id"], REFUND, day, first, SKU_LABELS)


def user_order_nd(daily: DataFrame, day: str, first: str | None = None) -> DataFrame:
    return _trailing(daily, ["user_id"], USER_SKU_ORDER, day, first)


def user_cart_add_nd(daily: DataFrame, day: str, first: str | None = None) -> DataFrame:
    return _trailing(daily, ["user_id"], ["cart_add_count", "cart_add_num"], day, first)


def user_payment_nd(daily: DataFrame, day: str, first: str | None = None) -> DataFrame:
    return _trailing(daily, ["user_id"], ["payment_count", "payment_num", "payment_amount"], day, first)


def user_refund_nd(daily: DataFrame, day: str, first: str | None = None) -> DataFrame:
    return _trailing(daily, ["user_id"], REFUND, day, first)


def province_order_nd(daily: DataFrame, day: str, first: str | None = None) -> DataFrame:
    return _trailing(daily, ["province_id"], ["order_count", *[n for n, _ in ORDER_AMOUNTS]], day, first, PROVINCE_LABELS)


def device_page_nd(daily: DataFrame, day: str, first: str | None = None) -> DataFrame:
    return _trailing(daily, ["mid_id", "brand", "model", "operate_system", "page_id"], ["during_time", "view_count"], day, first)


def _with_recent_value(offers: DataFrame, id_column: str, order_lines: DataFrame, key: str, reduced: str, amount: str, day: str,
                       first: str | None) -> DataFrame:
    """Offers starting on or after the 29th day before each report day, later starts included, with the
    value of the lines they were applied to and their discount over the last 30 days.

    Offers without ``dt`` are those of ``day``.  Lines are summed per offer and day before they are copied to report days.
    """
    if "dt" not in offers.columns:
        offers = offers.withColumn("dt", F.lit(day).cast("date"))
    recent = day_range(offers, first or day, day).where(F.to_date("start_time") >= F.date_sub("dt", 29))
    lines = day_range(order_lines, C.horizon_start(first or day, 30), day).where(F.col(key).isNotNull())
    daily = lines.groupBy("dt", key).agg(money_sum("split_original_amount").alias("_original"), money_sum(amount).alias("_reduced"))
    sums = onto_days(daily, first or day, day, horizons=(30,)).groupBy(F.col(key).alias("_key"), "as_of").agg(
        money_sum("_original").alias("original_amount_30d"), money_sum("_reduced").alias(reduced))
    return recent.join(sums, (recent[id_column] == sums["_key"]) & (recent["dt"] == sums["as_of"]), "left")


def coupon_order_30d(coupons: DataFrame, order_lines: DataFrame, day: str, first: str | None = None) -> DataFrame:
    """Recent coupons with the value of the lines they were applied to and their discount over the last 30 days."""
    out = _with_recent_value(coupons, "id", order_lines, "coupon_id", "coupon_reduce_amount_30d", "split_coupon_amount", day, first)
    return out.select(
        "dt", F.col("id").alias("coupon_id"), "coupon_name", "coupon_type_code",
        "coupon_type_name", F.col("benefit_rule").alias("coupon_rule"),
        F.to_date("start_time").alias("start_date"), "original_amount_30d", "coupon_reduce_amount_30d",
    )


def activity_order_30d(rules: DataFrame, order_lines: DataFrame, day: str, first: str | None = None) -> DataFrame:
    """Recent promotions with the value of their lines and their discount over the last 30 days.

    Rules are first collapsed to one row per activity."""
    days = [c for c in ("dt",) if c in rules.columns]
    acts = rules.groupBy("activity_id", *days).agg(
        F.min_by(F.struct("activity_name", "activity_type_code", "activity_type_name", "start_time"),
                 F.col("activity_rule_id")).alias("a")
    ).select("activity_id", *days, "a.*")
    out = _with_recent_value(acts, "activity_id", order_lines, "activity_id", "activity_reduce_amount_30d", "split_activity_amount", day, first)
    return out.select(
        "dt", "activity_id", "activity_name", "activity_type_code",
        "activity_type_name", F.to_date("start_time").alias("start_date"), "original_amount_30d",
        "activity_reduce_amount_30d",
    )


# ---- lifetime totals --------------------------------------------------------------------

ORDER_TD = [
    ("order_count_td", "order_count_1d"), ("order_num_td", "order_num_1d"),
    ("original_amount_td", "order_original_amount_1d"), ("activity_reduce_amount_td", "activity_reduce_amount_1d"),
    ("coupon_reduce_amount_td", "coupon_reduce_amount_1d"), ("total_amount_td", "order_total_amount_1d"),
]
PAYMENT_TD = [("payment_count_td", "payment_count_1d"), ("payment_num_td", "payment_num_1d"),
              ("payment_amount_td", "payment_amount_1d")]


def _to_date_totals(daily: DataFrame, day: str, first: str, last: str, measures) -> DataFrame:
    rows = daily.where(F.col("dt") <= F.lit(day).cast("date"))
    aggs = [F.min("dt").alias(first), F.max("dt").alias(last)]
    for out, src in measures:
        kind = dict(daily.dtypes)[src]
        aggs.append((money_sum(src) if kind.startswith("decimal") else count_sum(src)).alias(out))
    return rows.groupBy("user_id").agg(*aggs).select(F.lit(day).cast("date").alias("dt"), "*")


def user_order_td(daily: DataFrame, day: str, first: str | None = None) -> DataFrame:
    """Lifetime orders per user as of ``day``, or of every day from ``first`` to it, in one pass over all daily rows."""
    names = "order_date_first", "order_date_last"
    return totals_by_day(daily, "user_id", *names, ORDER_TD, first, day) if first else _to_date_totals(daily, day, *names, ORDER_TD)


def user_payment_td(daily: DataFrame, day: str, first: str | None = None) -> DataFrame:
    """Lifetime successful payments per user as of ``day``, or of every day from ``first`` to it, in one pass."""
    names = "payment_date_first", "payment_date_last"
    return totals_by_day(daily, "user_id", *names, PAYMENT_TD, first, day) if first else _to_date_totals(daily, day, *names, PAYMENT_TD)


def fold_to_date(previous: DataFrame | None, today: DataFrame, day: str, first: str, last: str,
                 measures) -> DataFrame:
    """Fold one day's daily rows into yesterday's lifetime totals.

    Keeps each user's first day, moves the last day forward, adds the
    measures and carries idle users unchanged.  Equal to the one-pass build.
    """
    todays = _to_date_totals(today.where(F.col("dt") == F.lit(day).cast("date")), day, first, last, measures)
    if previous is None:
        return todays
    both = previous.drop("dt").unionByName(todays.drop("dt"))
    aggs = [F.min(first).alias(first), F.max(last).alias(last)]
    for out, _ in measures:
        kind = dict(both.dtypes)[out]
        aggs.append((money_sum(out) if kind.startswith("decimal") else count_sum(out)).alias(out))
    return both.groupBy("user_id").agg(*aggs).select(F.lit(day).cast("date").alias("dt"), "*")


def user_login_td(page_logins: DataFrame, history: DataFrame, first_day: str, day: str) -> DataFrame:
    """Lifetime logins per user as of ``day``, seeded on the first day from all known users.

    Closed form of the day-by-day fold: the first day's state has every user
    with an open version after that day (last login that day or earlier, else
    the creation day; count of those logins, else 1); each later day adds the
    users who logged in.  Users who sign up later and never log in stay absent.
    """
    d0 = F.lit(first_day).cast("date")
    logins = page_logins.where(F.col("dt") <= F.lit(day).cast("date")).select(
        F.col("user_id").alias("uid"), "dt"
    )
    per_user = logins.groupBy("uid").agg(
        F.max(F.when(F.col("dt") <= d0, F.col("dt"))).alias("seed_last"),
        F.count_if(F.col("dt") <= d0).alias("seed_count"),
        F.max(F.when(F.col("dt") > d0, F.col("dt"))).alias("later_last"),
        F.count_if(F.col("dt") > d0).alias("later_count"),
    )
    seeded = history.where((F.col("start_date") <= d0) & (F.col("end_date") >= d0)).select(
        F.col("id").alias("sid"), F.to_date("create_time").alias("created")
    )
    joined = seeded.join(per_user, seeded["sid"].cast("string") == per_user["uid"], "full")
    is_seeded = F.col("sid").isNotNull()
    user_id = F.coalesce(F.col("sid"), F.col("uid").try_cast("bigint"))
    seed_last = F.when(F.col("seed_count") > 0, F.col("seed_last")).otherwise(F.col("created"))
    seed_count = F.when(F.col("seed_count") > 0, F.col("seed_count")).otherwise(F.lit(1))
    later_count = F.coalesce(F.col("later_count"), F.lit(0))
    last = F.when(later_count > 0, F.col("later_last")).when(is_seeded, seed_last)
    count = F.when(is_seeded, seed_count + later_count).otherwise(later_count)
    out = joined.select(user_id.alias("user_id"), last.alias("login_date_last"),
                        count.cast("bigint").alias("login_count_td"), is_seeded.alias("_seeded"),
                        later_count.alias("_later"), "uid")
    canonical = F.col("uid").try_cast("bigint").cast("string") == F.col("uid")
    out = out.withColumn("_canonical", F.coalesce(canonical, F.lit(False)))
    return out.where(F.col("_seeded") | ((F.col("_later") > 0) & F.col("_canonical"))).select(
        F.lit(day).cast("date").alias("dt"), "user_id", "login_date_last", "login_count_td"
    )


def user_login_by_day(page_logins: DataFrame, history: DataFrame, first_day: str, last: str) -> DataFrame:
    """The state of :func:`user_login_td` on every day from ``first_day`` to ``last``.

    The first day's state, then each user's later login days: every change holds until the user's next one.
    """
    seed = user_login_td(page_logins, history, first_day, first_day).select(
        "user_id", F.col("dt").alias("_from"), "login_date_last", F.col("login_count_td").alias("_n"))
    canonical = F.col("user_id").try_cast("bigint").cast("string") == F.col("user_id")
    later = page_logins.where(canonical & (F.col("dt") > F.lit(first_day).cast("date")) & (F.col("dt") <= F.lit(last).cast("date")))
    later = later.groupBy(F.col("user_id").cast("bigint").alias("user_id"), F.col("dt").alias("_from")).agg(F.count(F.lit(1)).alias("_n"))
    changes = seed.unionByName(later.withColumn("login_date_last", F.col("_from")))
    running = changes.select("user_id", "_from", until_next(["user_id"]).alias("_to"), "login_date_last",
                             F.sum("_n").over(so_far(["user_id"])).cast("bigint").alias("login_count_td"))
    return spread(running, first_day, last).select("dt", "user_id", "login_date_last", "login_count_td")


# ---- reference SQL (DuckDB) ----------------------------------------------------------------

# The business day D is the latest delivery day; the first load is the earliest.
PARAMS_SQL = cte("params", "SELECT CAST(max(dt) AS DATE) AS d, CAST(min(dt) AS DATE) AS d0 FROM db_feed")
_D = "(SELECT d FROM params)"
_D0 = "(SELECT d0 FROM params)"
_M = "DECIMAL(16,2)"


def _msum(col: str) -> str:
    return f"CAST(coalesce(sum(coalesce({col}, 0)), 0) AS {_M})"


def _csum(col: str) -> str:
    return f"CAST(coalesce(sum({col}), 0) AS BIGINT)"


_AMOUNTS_1D = ", ".join(f"{_msum(src)} AS {name}_1d" for name, src in ORDER_AMOUNTS)
_SKU_LABELS_SQL = ", ".join(f"s.{c}" for c in SKU_LABELS)

SUM_USER_SKU_ORDER_1D_FRAGMENTS = chain(ORDER_LINE_FACT_FRAGMENTS, SKU_DIMENSION_FRAGMENTS, cte("sum_user_sku_order_1d", f"""
SELECT a.dt, a.user_id, a.sku_id, {_SKU_LABELS_SQL}, a.order_count_1d, a.order_num_1d,
  {", ".join(f"a.{n}_1d" for n, _ in ORDER_AMOUNTS)}
FROM (SELECT dt, user_id, sku_id, count(*) AS order_count_1d, {_csum('sku_num')} AS order_num_1d, {_AMOUNTS_1D}
      FROM fact_order_line GROUP BY dt, user_id, sku_id) a
LEFT JOIN dim_sku s ON s.id = a.sku_id
"""))

SUM_USER_SKU_REFUND_1D_FRAGMENTS = chain(REFUND_REQUEST_FACT_FRAGMENTS, SKU_DIMENSION_FRAGMENTS, cte("sum_user_sku_refund_1d", f"""
SELECT a.dt, a.user_id, a.sku_id, {_SKU_LABELS_SQL}, a.order_refund_count_1d, a.order_refund_num_1d,
  a.order_refund_amount_1d
FROM (SELECT dt, user_id, sku_id, count(*) AS order_refund_count_1d, {_csum('refund_num')} AS order_refund_num_1d,
        {_msum('refund_amount')} AS order_refund_amount_1d
      FROM fact_refund_request GROUP BY dt, user_id, sku_id) a
LEFT JOIN dim_sku s ON s.id = a.sku_id
"""))

SUM_USER_ORDER_1D_FRAGMENTS = chain(ORDER_LINE_FACT_FRAGMENTS, cte("sum_user_order_1d", f"""
SELECT dt, user_id, count(DISTINCT order_id) AS order_count_1d, {_csum('sku_num')} AS order_num_1d, {_AMOUNTS_1D}
FROM fact_order_line GROUP BY dt, user_id
"""))

SUM_USER_CART_ADD_1D_FRAGMENTS = chain(CART_ADD_FACT_FRAGMENTS, cte("sum_user_cart_add_1d", f"""
SELECT dt, user_id, count(*) AS cart_add_count_1d, {_csum('sku_num')} AS cart_add_num_1d
FROM fact_cart_add GROUP BY dt, user_id
"""))

SUM_USER_PAYMENT_1D_FRAGMENTS = chain(PAYMENT_FACT_FRAGMENTS, cte("sum_user_payment_1d", f"""
SELECT dt, user_id, count(DISTINCT order_id) AS payment_count_1d, {_csum('sku_num')} AS payment_num_1d,
  {_msum('split_payment_amount')} AS payment_amount_1d
FROM fact_payment_line GROUP BY dt, user_id
"""))

SUM_PROVINCE_ORDER_1D_FRAGMENTS = chain(ORDER_LINE_FACT_FRAGMENTS, PROVINCE_DIMENSION_FRAGMENTS, cte("sum_province_order_1d", f"""
SELECT a.dt, a.province_id, p.province_name, p.area_code, p.iso_code, p.iso_3166_2, a.order_count_1d,
  {", ".join(f"a.{n}_1d" for n, _ in ORDER_AMOUNTS)}
FROM (SELECT dt, province_id, count(DISTINCT order_id) AS order_count_1d, {_AMOUNTS_1D}
      FROM fact_order_line GROUP BY dt, province_id) a
LEFT JOIN dim_province p ON p.id = a.province_id
"""))

SUM_USER_REFUND_1D_FRAGMENTS = chain(REFUND_REQUEST_FACT_FRAGMENTS, cte("sum_user_refund_1d", f"""
SELECT dt, user_id, count(*) AS order_refund_count_1d, {_csum('refund_num')} AS order_refund_num_1d,
  {_msum('refund_amount')} AS order_refund_amount_1d
FROM fact_refund_request GROUP BY dt, user_id
"""))

SUM_SESSION_1D_FRAGMENTS = chain(PAGE_VIEW_FACT_FRAGMENTS, cte("sum_session_1d", f"""
SELECT dt, session_id, mid_id, brand, model, operate_system, version_code, channel,
  {_csum('during_time')} AS during_time_1d, count(*) AS page_count_1d
FROM fact_page_view GROUP BY dt, session_id, mid_id, brand, model, operate_system, version_code, channel
"""))

SUM_DEVICE_PAGE_1D_FRAGMENTS = chain(PAGE_VIEW_FACT_FRAGMENTS, cte("sum_device_page_1d", f"""
SELECT dt, mid_id, brand, model, operate_system, page_id, {_csum('during_time')} AS during_time_1d,
  count(*) AS view_count_1d
FROM fact_page_view GROUP BY dt, mid_id, brand, model, operate_system, page_id
"""))


def _trailing_sql(name: str, source: str, keys: list[str], measures: list[tuple[str, str]],
                  labels: list[str] | None = None) -> str:
    """Fragment: 7- and 30-day sums of a one-day summary as of D (reference SQL)."""
    sums_sql = []
    for n in (7, 30):
        for m, kind in measures:
            cond = f"CASE WHEN dt >= {_D} - INTERVAL {n - 1} DAY THEN {m}_1d END"
            sums_sql.append(f"CAST(coalesce(sum({cond}), 0) AS {kind}) AS {m}_{n}d")
    label_pack = ""
    label_cols = ""
    if labels:
        label_pack = ", arg_max({" + ", ".join(f"'{c}': {c}" for c in labels) + "}, dt) AS lab"
        label_cols = ", " + ", ".join(f"lab.{c} AS {c}" for c in labels)
    keys_sql = ", ".join(keys)
    order = [f"{m}_{n}d" for n in (7, 30) for m, _ in measures]
    return cte(name, f"""
SELECT {_D} AS dt, {keys_sql}{label_cols}, {", ".join(order)} FROM (
  SELECT {keys_sql}{label_pack}, {", ".join(sums_sql)}
  FROM {source} WHERE dt BETWEEN {_D} - INTERVAL 29 DAY AND {_D} GROUP BY {keys_sql}
)
""")


_ORDER_MEASURES = [("order_count", "BIGINT"), ("order_num", "BIGINT")] + [(n, _M) for n, _ in ORDER_AMOUNTS]
_REFUND_MEASURES = [("order_refund_count", "BIGINT"), ("order_refund_num", "BIGINT"), ("order_refund_amount", _M)]

SUM_USER_SKU_ORDER_ND_FRAGMENTS = chain(PARAMS_SQL, SUM_USER_SKU_ORDER_1D_FRAGMENTS, _trailing_sql(
    "sum_user_sku_order_nd", "sum_user_sku_order_1d", ["user_id", "sku_id"], _ORDER_MEASURES, SKU_LABELS))
SUM_USER_SKU_REFUND_ND_FRAGMENTS = chain(PARAMS_SQL, SUM_USER_SKU_REFUND_1D_FRAGMENTS, _trailing_sql(
    "sum_user_sku_refund_nd", "sum_user_sku_refund_1d", ["user_id", "sku_id"], _REFUND_MEASURES, SKU_LABELS))
SUM_USER_ORDER_ND_FRAGMENTS = chain(PARAMS_SQL, SUM_USER_ORDER_1D_FRAGMENTS, _trailing_sql(
    "sum_user_order_nd", "sum_user_order_1d", ["user_id"], _ORDER_MEASURES))
SUM_USER_CART_ADD_ND_FRAGMENTS = chain(PARAMS_SQL, SUM_USER_CART_ADD_1D_FRAGMENTS, _trailing_sql(
    "sum_user_cart_add_nd", "sum_user_cart_add_1d", ["user_id"], [("cart_add_count", "BIGINT"), ("cart_add_num", "BIGINT")]))
SUM_USER_PAYMENT_ND_FRAGMENTS = chain(PARAMS_SQL, SUM_USER_PAYMENT_1D_FRAGMENTS, _trailing_sql(
    "sum_user_payment_nd", "sum_user_payment_1d", ["user_id"],
    [("payment_count", "BIGINT"), ("payment_num", "BIGINT"), ("payment_amount", _M)]))
SUM_PROVINCE_ORDER_ND_FRAGMENTS = chain(PARAMS_SQL, SUM_PROVINCE_ORDER_1D_FRAGMENTS, _trailing_sql(
    "sum_province_order_nd", "sum_province_order_1d", ["province_id"],
    [("order_count", "BIGINT")] + [(n, _M) for n, _ in ORDER_AMOUNTS], PROVINCE_LABELS))
SUM_USER_REFUND_ND_FRAGMENTS = chain(PARAMS_SQL, SUM_USER_REFUND_1D_FRAGMENTS, _trailing_sql(
    "sum_user_refund_nd", "sum_user_refund_1d", ["user_id"], _REFUND_MEASURES))
SUM_DEVICE_PAGE_ND_FRAGMENTS = chain(PARAMS_SQL, SUM_DEVICE_PAGE_1D_FRAGMENTS, _trailing_sql(
    "sum_device_page_nd", "sum_device_page_1d", ["mid_id", "brand", "model", "operate_system", "page_id"],
    [("during_time", "BIGINT"), ("view_count", "BIGINT")]))

SUM_COUPON_ORDER_30D_FRAGMENTS = chain(PARAMS_SQL, ORDER_LINE_FACT_FRAGMENTS, COUPON_DIMENSION_FRAGMENTS, cte("sum_coupon_order_30d", f"""
SELECT {_D} AS dt, c.id AS coupon_id, c.coupon_name, c.coupon_type_code, c.coupon_type_name,
  c.benefit_rule AS coupon_rule, CAST(c.start_time AS DATE) AS start_date, s.original_amount_30d,
  s.coupon_reduce_amount_30d
FROM dim_coupon c LEFT JOIN (
  SELECT coupon_id, {_msum('split_original_amount')} AS original_amount_30d,
    {_msum('split_coupon_amount')} AS coupon_reduce_amount_30d
  FROM fact_order_line WHERE dt BETWEEN {_D} - INTERVAL 29 DAY AND {_D} AND coupon_id IS NOT NULL GROUP BY coupon_id
) s ON s.coupon_id = c.id
WHERE CAST(c.start_time AS DATE) >= {_D} - INTERVAL 29 DAY
"""))

SUM_ACTIVITY_ORDER_30D_FRAGMENTS = chain(PARAMS_SQL, ORDER_LINE_FACT_FRAGMENTS, ACTIVITY_DIMENSION_FRAGMENTS, cte("sum_activity_order_30d", f"""
SELECT {_D} AS dt, a.activity_id, a.activity_name, a.activity_type_code, a.activity_type_name,
  CAST(a.start_time AS DATE) AS start_date, s.original_amount_30d, s.activity_reduce_amount_30d
FROM (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY activity_rule_id) AS rn
                 FROM dim_activity) WHERE rn = 1
) a LEFT JOIN (
  SELECT activity_id, {_msum('split_original_amount')} AS original_amount_30d,
    {_msum('split_activity_amount')} AS activity_reduce_amount_30d
  FROM fact_order_line WHERE dt BETWEEN {_D} - INTERVAL 29 DAY AND {_D} AND activity_id IS NOT NULL
  GROUP BY activity_id
) s ON s.activity_id = a.activity_id
WHERE CAST(a.start_time AS DATE) >= {_D} - INTERVAL 29 DAY
"""))

SUM_USER_ORDER_TD_FRAGMENTS = chain(PARAMS_SQL, SUM_USER_ORDER_1D_FRAGMENTS, cte("sum_user_order_td", f"""
SELECT {_D} AS dt, user_id, min(dt) AS order_date_first, max(dt) AS order_date_last,
  {_csum('order_count_1d')} AS order_count_td, {_csum('order_num_1d')} AS order_num_td,
  {_msum('order_original_amount_1d')} AS original_amount_td, {_msum('activity_reduce_amount_1d')} AS activity_reduce_amount_td,
  {_msum('coupon_reduce_amount_1d')} AS coupon_reduce_amount_td, {_msum('order_total_amount_1d')} AS total_amount_td
FROM sum_user_order_1d WHERE dt <= {_D} GROUP BY user_id
"""))

SUM_USER_PAYMENT_TD_FRAGMENTS = chain(PARAMS_SQL, SUM_USER_PAYMENT_1D_FRAGMENTS, cte("sum_user_payment_td", f"""
SELECT {_D} AS dt, user_id, min(dt) AS payment_date_first, max(dt) AS payment_date_last,
  {_csum('payment_count_1d')} AS payment_count_td, {_csum('payment_num_1d')} AS payment_num_td,
  {_msum('payment_amount_1d')} AS payment_amount_td
FROM sum_user_payment_1d WHERE dt <= {_D} GROUP BY user_id
"""))


def login_state_sql(name: str, day_sql: str) -> str:
    """Fragments: lifetime login state as of ``day_sql`` (reference SQL)."""
    return chain(PARAMS_SQL, LOGIN_FACT_FRAGMENTS, USER_HISTORY_FRAGMENTS, cte(f"{name}_seed", f"""
SELECT s.id AS user_id, coalesce(max(l.dt), CAST(s.create_time AS DATE)) AS last0,
  CASE WHEN count(l.dt) > 0 THEN count(l.dt) ELSE 1 END AS cnt0
FROM dim_user_history s
LEFT JOIN fact_login l ON l.user_id = CAST(s.id AS VARCHAR) AND l.dt <= {_D0}
WHERE s.start_date <= {_D0} AND s.end_date >= {_D0}
GROUP BY s.id, s.create_time
"""), cte(f"{name}_later", f"""
SELECT user_id AS uid, max(dt) AS last1, count(*) AS cnt1 FROM fact_login
WHERE dt > {_D0} AND dt <= {day_sql} GROUP BY user_id
"""), cte(name, f"""
SELECT {day_sql} AS dt, coalesce(s.user_id, TRY_CAST(l.uid AS BIGINT)) AS user_id,
  coalesce(l.last1, s.last0) AS login_date_last, CAST(coalesce(s.cnt0, 0) + coalesce(l.cnt1, 0) AS BIGINT) AS login_count_td
FROM {name}_seed s FULL JOIN {name}_later l ON l.uid = CAST(s.user_id AS VARCHAR)
WHERE s.user_id IS NOT NULL OR CAST(TRY_CAST(l.uid AS BIGINT) AS VARCHAR) = l.uid
"""))


SUM_USER_LOGIN_TD_FRAGMENTS = login_state_sql("sum_user_login_td", _D)

SUM_USER_SKU_ORDER_1D_SQL = query(SUM_USER_SKU_ORDER_1D_FRAGMENTS, select="SELECT * FROM sum_user_sku_order_1d")
SUM_USER_SKU_REFUND_1D_SQL = query(SUM_USER_SKU_REFUND_1D_FRAGMENTS, select="SELECT * FROM sum_user_sku_refund_1d")
SUM_USER_ORDER_1D_SQL = query(SUM_USER_ORDER_1D_FRAGMENTS, select="SELECT * FROM sum_user_order_1d")
SUM_USER_CART_ADD_1D_SQL = query(SUM_USER_CART_ADD_1D_FRAGMENTS, select="SELECT * FROM sum_user_cart_add_1d")
SUM_USER_PAYMENT_1D_SQL = query(SUM_USER_PAYMENT_1D_FRAGMENTS, select="SELECT * FROM sum_user_payment_1d")
SUM_PROVINCE_ORDER_1D_SQL = query(SUM_PROVINCE_ORDER_1D_FRAGMENTS, select="SELECT * FROM sum_province_order_1d")
SUM_USER_REFUND_1D_SQL = query(SUM_USER_REFUND_1D_FRAGMENTS, select="SELECT * FROM sum_user_refund_1d")
SUM_SESSION_1D_SQL = query(SUM_SESSION_1D_FRAGMENTS, select="SELECT * FROM sum_session_1d")
SUM_DEVICE_PAGE_1D_SQL = query(SUM_DEVICE_PAGE_1D_FRAGMENTS, select="SELECT * FROM sum_device_page_1d")
SUM_USER_SKU_ORDER_ND_SQL = query(SUM_USER_SKU_ORDER_ND_FRAGMENTS, select="SELECT * FROM sum_user_sku_order_nd")
SUM_USER_SKU_REFUND_ND_SQL = query(SUM_USER_SKU_REFUND_ND_FRAGMENTS, select="SELECT * FROM sum_user_sku_refund_nd")
SUM_USER_ORDER_ND_SQL = query(SUM_USER_ORDER_ND_FRAGMENTS, select="SELECT * FROM sum_user_order_nd")
SUM_USER_CART_ADD_ND_SQL = query(SUM_USER_CART_ADD_ND_FRAGMENTS, select="SELECT * FROM sum_user_cart_add_nd")
SUM_USER_PAYMENT_ND_SQL = query(SUM_USER_PAYMENT_ND_FRAGMENTS, select="SELECT * FROM sum_user_payment_nd")
SUM_PROVINCE_ORDER_ND_SQL = query(SUM_PROVINCE_ORDER_ND_FRAGMENTS, select="SELECT * FROM sum_province_order_nd")
SUM_USER_REFUND_ND_SQL = query(SUM_USER_REFUND_ND_FRAGMENTS, select="SELECT * FROM sum_user_refund_nd")
SUM_DEVICE_PAGE_ND_SQL = query(SUM_DEVICE_PAGE_ND_FRAGMENTS, select="SELECT * FROM sum_device_page_nd")
SUM_COUPON_ORDER_30D_SQL = query(SUM_COUPON_ORDER_30D_FRAGMENTS, select="SELECT * FROM sum_coupon_order_30d")
SUM_ACTIVITY_ORDER_30D_SQL = query(SUM_ACTIVITY_ORDER_30D_FRAGMENTS, select="SELECT * FROM sum_activity_order_30d")
SUM_USER_ORDER_TD_SQL = query(SUM_USER_ORDER_TD_FRAGMENTS, select="SELECT * FROM sum_user_order_td")
SUM_USER_PAYMENT_TD_SQL = query(SUM_USER_PAYMENT_TD_FRAGMENTS, select="SELECT * FROM sum_user_payment_td")
SUM_USER_LOGIN_TD_SQL = query(SUM_USER_LOGIN_TD_FRAGMENTS, select="SELECT * FROM sum_user_login_td")
