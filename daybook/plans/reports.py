"""Reports: one partition per business day D, every key led by ``dt``.

Each report is made for one day, or for all days from ``first`` to that day in one pass over
summaries that hold them.  Horizon reports read the one-day summary for n = 1 and the
trailing summaries for 7 and 30 days, so a key active in 30 days but not in 7 keeps a 7-day
row of zeros.  Reports that must always show every horizon build them from a literal horizon
list, never from the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook import config as C
from daybook.functions.numbers import ratio_half_up
from daybook.operators.horizons import day_range, horizon_sums, unpivot_horizons
from daybook.operators.running import distinct_by_day, onto_days
from daybook.operators.visitors import distinct_in_bitmaps
from daybook.plans import summaries as sums
from daybook.plans.dimensions import SKU_DIMENSION_FRAGMENTS
from daybook.plans.traffic import PAGE_VIEW_FACT_FRAGMENTS, REGISTRATION_FACT_FRAGMENTS
from daybook.reference_sql import cte, query
from daybook.sources.feed import CURRENT_STATE_FRAGMENTS

SKU_PATH = ["category1_id", "category2_id", "category3_id"]
SKU_PATH_NAMES = ["category1_name", "category2_name", "category3_name"]
DAY_HORIZON = ["dt", "recent_days"]


def _d(day: str) -> Column:
    return F.lit(day).cast("date")


def _days(df: DataFrame, day: str, first: str | None) -> DataFrame:
    """Rows of the report days."""
    return day_range(df, first or day, day)


def _every_day(spark: SparkSession, day: str, first: str | None) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(_d(first or day), _d(day))).alias("dt"))


def _horizons(spark: SparkSession, day: str, first: str | None, horizons=C.HORIZONS) -> DataFrame:
    """Every report day with every horizon."""
    return _every_day(spark, day, first).select("dt", F.explode(F.array(*map(F.lit, horizons))).alias("recent_days"))


def _filled(rows: DataFrame, sides: list[DataFrame], counts: list[str], keys: list[str] = DAY_HORIZON) -> DataFrame:
    """``rows`` with the counts of all sides; 0 where a side has no row."""
    out = reduce(lambda a, b: a.join(b, keys, "left"), sides, rows)
    return out.select(*keys, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def _stack_horizons(daily: DataFrame, trailing: DataFrame | None, keep: list[str], measures: list[str],
                    day: str, first: str | None = None) -> DataFrame:
    """One-day rows of each report day as horizon 1, plus the 7- and 30-day columns unpivoted.

    Without a stored trailing summary all horizons of one day are summed from the daily rows at once."""
    if trailing is None:
        return horizon_sums(daily, keep, measures, day).withColumn("dt", _d(day))
    one = _days(daily, day, first).select("dt", *keep, F.lit(1).alias("recent_days"),
                                          *[F.col(f"{m}_1d").alias(m) for m in measures])
    return one.unionByName(unpivot_horizons(_days(trailing, day, first), ["dt", *keep], measures))


def _null_safe_join(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on ``keys`` treating NULL as a value; keys coalesced."""
    b2 = b.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    cond = [a[k].eqNullSafe(b2[f"_r_{k}"]) for k in keys]
    out = a.join(b2, cond, "full")
    for k in keys:
        out = out.withColumn(k, F.coalesce(a[k], b2[f"_r_{k}"]))
    return out.drop(*[f"_r_{k}" for k in keys])


def _positive_users(count_col: str) -> Column:
    return F.count_distinct(F.when(F.col(count_col) > 0, F.col("user_id"))).cast("bigint")


# ---- traffic ------------------------------------------------------------------------------

def channel_sessions_1d(sessions_1d: DataFrame) -> DataFrame:
    """Sessions, their length and pages, and those of a single page, per day and channel."""
    return sessions_1d.groupBy("dt", "channel").agg(
        F.sum("during_time_1d").alias("dur_ms"), F.sum("page_count_1d").alias("pages"), F.count(F.lit(1)).alias("sv_count"),
        F.count_if(F.col("page_count_1d") == 1).alias("bounces"))


def traffic_by_channel(sessions_1d: DataFrame, day: str, first: str | None = None) -> DataFrame:
    """Visitors, sessions, mean session length and pages, and bounce rate per channel.

    Sessions are summed per day before they are copied into horizons; a visitor counts from
    each day with a session until that day leaves the horizon, so no device is copied.
    """
    first = first or day
    daily = channel_sessions_1d(day_range(sessions_1d, C.horizon_start(first, max(C.HORIZONS)), day))
    return _channel_traffic(daily, distinct_by_day(sessions_1d, ["channel"], "mid_id", first, day, "uv_count"), first, day)


def stored_traffic_by_channel(channels_1d: DataFrame, visitors_1d: DataFrame, day: str) -> DataFrame:
    """The same for one day, from stored rows per channel and bitmaps of its visitors; no session is read again."""
    return _channel_traffic(channels_1d, distinct_in_bitmaps(visitors_1d, ["channel"], day, "uv_count"), day, day)


def _channel_traffic(daily: DataFrame, visitors: DataFrame, first: str, day: str) -> DataFrame:
    totals = onto_days(daily, first, day).drop("dt").withColumnRenamed("as_of", "dt")
    both = totals.unionByName(visitors, allowMissingColumns=True).groupBy(*DAY_HORIZON, "channel").agg(
        *[F.sum(c).alias(c) for c in ("dur_ms", "pages", "sv_count", "bounces")], F.coalesce(F.sum("uv_count"), F.lit(0)).alias("uv_count"))
    return both.select(
        "dt", "recent_days", "channel", "uv_count",
        F.expr("cast(dur_ms div (sv_count * 1000) as bigint)").alias("avg_duration_sec"),
        F.expr("cast(pages div sv_count as bigint)").alias("avg_page_count"),
        F.col("sv_count").cast("bigint").alias("sv_count"),
        ratio_half_up(F.col("bounces"), F.col("sv_count")).alias("bounce_rate"),
    )


def session_steps(views: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Number each view within its session (by ``view_time``, then ``page_id``) and find the next page.

    Numbering is done in two levels so that a very long session (or a device
    that never marks a new one) is not one task: row numbers and next pages
    within each session-hour, then each hour is offset by the views of the
    session's earlier hours, and an hour's last view points to the first view
    of the next hour.
    """
    session = ["dt", "mid_id", "session_id"]
    ms = F.unix_millis(F.col("view_time").cast("timestamp"))
    keyed = views.select(*session, "view_time", "page_id", F.floor(ms / F.lit(bucket_ms)).alias("_b"))
    within = Window.partitionBy(*session, "_b").orderBy("view_time", "page_id")
    keyed = keyed.select(
        "*", F.row_number().over(within).alias("_k"), F.lead("page_id").over(within).alias("_next"),
        F.lead(F.lit(1)).over(within).alias("_has_next"),
    )
    per_hour = views.select(*session, "view_time", "page_id", F.floor(ms / F.lit(bucket_ms)).alias("_b")).groupBy(
        *session, "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct("view_time", "page_id")).alias("_first"),
    )
    hours = Window.partitionBy(*session).orderBy("_b")
    per_hour = per_hour.select(
        *[F.col(c).alias(f"_h_{c}") for c in session], F.col("_b").alias("_h_b"),
        F.coalesce(F.sum("_n").over(hours.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead(F.col("_first.page_id")).over(hours).alias("_next_hour_page"),
        F.lead(F.lit(1)).over(hours).alias("_has_next_hour"),
    )
    cond = [keyed[c].eqNullSafe(per_hour[f"_h_{c}"]) for c in session] + [keyed["_b"] == per_hour["_h_b"]]
    joined = keyed.join(per_hour, cond)
    last_in_hour = F.col("_has_next").isNull()
    return joined.select(
        *session, "page_id", (F.col("_offset") + F.col("_k")).alias("k"),
        F.when(last_in_hour, F.col("_next_hour_page")).otherwise(F.col("_next")).alias("next_page"),
        (~last_in_hour | F.col("_has_next_hour").isNotNull()).alias("has_next"),
    )


def page_path(page_views: DataFrame, day: str, first: str | None = None) -> DataFrame:
    """Sessions going from the page at step k to the page at step k+1, per horizon.

    Steps are numbered once per session (sessions live within one day); the
    edges are counted per day first and only those daily counts are copied
    into horizons.
    """
    first = first or day
    views = day_range(page_views, C.horizon_start(first, max(C.HORIZONS)), day)
    steps = session_steps(views)
    edges = steps.select(
        "dt",
        F.concat(F.lit("step-"), F.col("k").cast("string"), F.lit(":"), F.col("page_id")).alias("source"),
        F.when(~F.col("has_next"), F.lit("null")).otherwise(
            F.concat(F.lit("step-"), (F.col("k") + 1).cast("string"), F.lit(":"), F.col("next_page"))
        ).alias("target"),
    )
    daily = edges.groupBy("dt", "source", "target").agg(F.count(F.lit(1)).alias("n"))
    return onto_days(daily, first, day).groupBy("as_of", "recent_days", "source", "target").agg(
        F.sum("n").cast("bigint").alias("path_count")).withColumnRenamed("as_of", "dt")


# ---- users --------------------------------------------------------------------------------

def user_change(login_state: DataFrame, state_before: DataFrame, day: str, first: str | None = None) -> DataFrame:
    """Churned users (last login exactly D-7) and returning users (back after 8+ idle days).

    ``login_state`` holds the report days and ``state_before`` the day before each of them.
    """
    today = _days(login_state, day, first)
    before = day_range(state_before, C.shift(first or day, -1), C.shift(day, -1)).select(
        F.date_add("dt", 1).alias("_next"), F.col("user_id").alias("_uid"), F.col("login_date_last").alias("_prev_last"))
    joined = today.join(before, (today["dt"] == before["_next"]) & today["user_id"].eqNullSafe(before["_uid"]), "left")
    counted = joined.groupBy("dt").agg(
        F.count_if(F.datediff("dt", "login_date_last") == 7).alias("user_churn_count"),
        F.count_if((F.col("login_date_last") == F.col("dt")) & (F.datediff("dt", "_prev_last") >= 8)).alias("user_back_count"))
    return _filled(_every_day(login_state.sparkSession, day, first), [counted], ["user_churn_count", "user_back_count"], ["dt"])


def user_retention(registrations: DataFrame, login_state: DataFrame, day: str, first: str | None = None) -> DataFrame:
    """How many of each of the last seven daily sign-up cohorts logged in on D."""
    first = first or day
    signed_up = F.col("dt")
    days = F.sequence(F.greatest(F.date_add(signed_up, 1), _d(first)), F.least(F.date_add(signed_up, 7), _d(day)))
    cohorts = day_range(registrations, C.shift(first, -7), C.shift(day, -1)).select(
        "user_id", F.col("date_id").alias("create_date"), F.explode(days).alias("dt"))
    state = _days(login_state, day, first).select(F.col("dt").alias("_dt"), F.col("user_id").alias("_uid"), "login_date_last")
    joined = cohorts.join(state, (cohorts["user_id"] == state["_uid"]) & (cohorts["dt"] == state["_dt"]))
    out = joined.groupBy("dt", "create_date").agg(
        F.count_if(F.col("login_date_last") == F.col("dt")).alias("retention_count"),
        F.count(F.lit(1)).alias("new_user_count"),
    )
    return out.select(
        "dt", "create_date", F.datediff("dt", "create_date").alias("retention_day"),
        F.col("retention_count").cast("bigint"), F.col("new_user_count").cast("bigint"),
        ratio_half_up(F.col("retention_count"), F.col("new_user_count"), 100).alias("retention_rate"),
    )


def _users_within(state: DataFrame, date_col: str, alias: str) -> DataFrame:
    """Rows of each day's state whose date lies in each horizon; counted per date before they are copied."""
    dated = state.groupBy("dt", date_col).agg(F.count(F.lit(1)).alias("n"))
    age = F.datediff("dt", date_col)
    held = dated.withColumn("recent_days", F.explode(F.array(*map(F.lit, C.HORIZONS)))).where((age >= 0) & (age < F.col("recent_days")))
    return held.groupBy(*DAY_HORIZON).agg(F.sum("n").alias(alias))


def user_stats(spark: SparkSession, registrations: DataFrame, login_state: DataFrame, day: str, first: str | None = None) -> DataFrame:
    """New users (registrations) and active users (last login) per horizon; every horizon present."""
    daily = day_range(registrations, C.horizon_start(first or day, max(C.HORIZONS)), day).groupBy("dt").agg(F.count(F.lit(1)).alias("n"))
    new = onto_days(daily, first or day, day).groupBy(F.col("as_of").alias("dt"), "recent_days").agg(F.sum("n").alias("new_user_count"))
    active = _users_within(_days(login_state, day, first), "login_date_last", "active_user_count")
    return _filled(_horizons(spark, day, first), [new, active], ["new_user_count", "active_user_count"])


def user_funnel(spark: SparkSession, device_page_1d: DataFrame, device_page_nd: DataFrame,
                cart_1d: DataFrame, cart_nd: DataFrame, order_1d: DataFrame, order_nd: DataFrame,
                pay_1d: DataFrame, pay_nd: DataFrame, day: str, first: str | None = None) -> DataFrame:
    """Home, product page, cart, order and payment reach per horizon, each counted on its own."""
    pages = _stack_horizons(device_page_1d, device_page_nd, ["mid_id", "brand", "model", "operate_system", "page_id"],
                            ["view_count"], day, first)
    pages = pages.where(F.col("view_count") > 0).groupBy(*DAY_HORIZON).agg(
        F.count_if(F.col("page_id") == C.PAGE_HOME).alias("home_count"),
        F.count_if(F.col("page_id") == C.PAGE_PRODUCT).alias("good_detail_count"),
    )
    users = [_stack_horizons(daily, trailing, ["user_id"], [measure], day, first).groupBy(*DAY_HORIZON).agg(
        _positive_users(measure).alias(alias)) for daily, trailing, measure, alias in (
            (cart_1d, cart_nd, "cart_add_count", "cart_count"), (order_1d, order_nd, "order_count", "order_count"),
            (pay_1d, pay_nd, "payment_count", "payment_count"))]
    return _filled(_horizons(spark, day, first), [pages, *users],
                   ["home_count", "good_detail_count", "cart_count", "order_count", "payment_count"])


def new_buyers(spark: SparkSession, order_td: DataFrame, payment_td: DataFrame, day: str, first: str | None = None) -> DataFrame:
    """Users whose first order, or first payment, falls in each horizon."""
    known = F.col("user_id").isNotNull()
    orders = _users_within(_days(order_td, day, first).where(known), "order_date_first", "new_order_user_count")
    pays = _users_within(_days(payment_td, day, first).where(known), "payment_date_first", "new_payment_user_count")
    return _filled(_horizons(spark, day, first), [orders, pays], ["new_order_user_count", "new_payment_user_count"])


# ---- purchases ------------------------------------------------------------------------------

def repeat_purchase_by_brand(user_sku_nd: DataFrame, day: str, first: str | None = None) -> DataFrame:
    """Share of each brand's buyers with two or more order lines, over 7 and 30 days."""
    rows = unpivot_horizons(_days(user_sku_nd, day, first), ["dt", "user_id", "tm_id", "tm_name"], ["order_count"])
    per_user = rows.groupBy(*DAY_HORIZON, "user_id", "tm_id").agg(
        F.sum("order_count").alias("c"), F.max("tm_name").alias("tm_name")
    )
    out = per_user.groupBy(*DAY_HORIZON, "tm_id").agg(
        F.count_if(F.col("c") >= 2).alias("_repeat"), F.count_if(F.col("c") >= 1).alias("_buyers"),
        F.max("tm_name").alias("tm_name"),
    )
    return out.select(
        *DAY_HORIZON, "tm_id", "tm_name",
        ratio_half_up(F.col("_repeat"), F.when(F.col("_buyers") > 0, F.col("_buyers"))).alias("order_repeat_rate"),
    )


def _trade_by(keys: list[str], names: list[str], order_1d: DataFrame, order_nd: DataFrame,
              refund_1d: DataFrame, refund_nd: DataFrame, day: str, first: str | None) -> DataFrame:
    orders = _stack_horizons(order_1d, order_nd, ["user_id", *keys, *names], ["order_count"], day, first)
    refunds = _stack_horizons(refund_1d, refund_nd, ["user_id", *keys, *names], ["order_refund_count"], day, first)
    o = orders.groupBy(*DAY_HORIZON, *keys).agg(
        F.sum("order_count").cast("bigint").alias("order_count"),
        _positive_users("order_count").alias("order_user_count"),
        *[F.max(n).alias(f"_o_{n}") for n in names],
    )
    r = refunds.groupBy(*DAY_HORIZON, *keys).agg(
        F.sum("order_refund_count").cast("bigint").alias("order_refund_count"),
        _positive_users("order_refund_count").alias("order_refund_user_count"),
        *[F.max(n).alias(f"_r_{n}") for n in names],
    )
    both = _null_safe_join(o, r, [*DAY_HORIZON, *keys])
    measures = ["order_count", "order_user_count", "order_refund_count", "order_refund_user_count"]
    return both.select(
        *DAY_HORIZON, *keys,
        *[F.coalesce(F.col(f"_o_{n}"), F.col(f"_r_{n}")).alias(n) for n in names],
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures],
    )


def trade_by_brand(order_1d, order_nd, refund_1d, refund_nd, day: str, first: str | None = None) -> DataFrame:
    """Order lines, buyers, refund requests and refunding users per brand and horizon."""
    out = _trade_by(["tm_id"], ["tm_name"], order_1d, order_nd, refund_1d, refund_nd, day, first)
    return out.select("dt", "recent_days", "tm_id", "tm_name", "order_count", "order_user_count",
                      "order_refund_count", "order_refund_user_count")


def trade_by_category(order_1d, order_nd, refund_1d, refund_nd, day: str, first: str | None = None) -> DataFrame:
    """The same measures per three-level category path; no subtotals."""
    out = _trade_by(SKU_PATH, SKU_PATH_NAMES, order_1d, order_nd, refund_1d, refund_nd, day, first)
    return out.select("dt", "recent_days", "category1_id", "category1_name", "category2_id", "category2_name",
                      "category3_id", "category3_name", "order_count", "order_user_count", "order_refund_count",
                      "order_refund_user_count")


def cart_top3_by_category(open_carts: DataFrame, skus: DataFrame, day: str, k: int = 3) -> DataFrame:
    """SKUs ranked by units in the open carts of each day within their category path; ties kept.

    A day's carts take that day's labels; carts and SKUs without ``dt`` are those of ``day``.
    """
    open_carts, skus = (df if "dt" in df.columns else df.withColumn("dt", _d(day)) for df in (open_carts, skus))
    units = open_carts.groupBy("dt", "sku_id").agg(F.sum("sku_num").cast("bigint").alias("cart_num"))
    labels = skus.select(F.col("dt").alias("_dt"), F.col("id").alias("_sku"), "sku_name", *SKU_PATH, *SKU_PATH_NAMES)
    labelled = units.join(labels, (units["sku_id"] == labels["_sku"]) & (units["dt"] == labels["_dt"]), "left")
    path = Window.partitionBy("dt", *SKU_PATH).orderBy(F.col("cart_num").desc())
    ranked = labelled.withColumn("rk", F.rank().over(path).cast("bigint")).where(F.col("rk") <= k)
    return ranked.select(
        "dt", "category1_id", "category1_name", "category2_id", "category2_name", "category3_id",
        "category3_name", "sku_id", "sku_name", "cart_num", "rk",
    )


def trade_stats(spark: SparkSession, order_1d, order_nd, refund_1d, refund_nd, day: str, first: str | None = None) -> DataFrame:
    """Order amount, orders, buyers, refunds and refunding users per horizon; always three rows a day."""
    orders = _stack_horizons(order_1d, order_nd, ["user_id"], ["order_total_amount", "order_count"], day, first)
    refunds = _stack_horizons(refund_1d, refund_nd, ["user_id"], ["order_refund_count"], day, first)
    o = orders.groupBy(*DAY_HORIZON).agg(
        F.sum("order_total_amount").cast(C.MONEY).alias("order_total_amount"),
        F.sum("order_count").cast("bigint").alias("order_count"),
        _positive_users("order_count").alias("order_user_count"),
    )
    r = refunds.groupBy(*DAY_HORIZON).agg(
        F.sum("order_refund_count").cast("bigint").alias("order_refund_count"),
        _positive_users("order_refund_count").alias("order_refund_user_count"),
    )
    out = _horizons(spark, day, first).join(o, DAY_HORIZON, "left").join(r, DAY_HORIZON, "left")
    return out.select(
        *DAY_HORIZON,
        F.coalesce("order_total_amount", F.lit(0).cast(C.MONEY)).alias("order_total_amount"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ["order_count", "order_user_count", "order_refund_count", "order_refund_user_count"]],
    )


def order_by_province(province_1d: DataFrame, province_nd: DataFrame, day: str, first: str | None = None) -> DataFrame:
    """Orders and order amount per province and horizon, with name and codes."""
    keep = ["province_id", "province_name", "area_code", "iso_code", "iso_3166_2"]
    rows = _stack_horizons(province_1d, province_nd, keep, ["order_count", "order_total_amount"], day, first)
    return rows.select(
        *DAY_HORIZON, "province_id", "province_name", "area_code", "iso_code",
        F.col("iso_3166_2").alias("iso_code_3166_2"), "order_count", "order_total_amount",
    )


def coupon_stats(coupon_30d: DataFrame, day: str, first: str | None = None) -> DataFrame:
    """Coupon discount over the original value of the lines it was applied to."""
    return _days(coupon_30d, day, first).select(
        "dt", "coupon_id", "coupon_name", "start_date", F.col("coupon_rule").alias("rule_name"),
        ratio_half_up(F.col("coupon_reduce_amount_30d"), F.col("original_amount_30d")).alias("reduce_rate"),
    )


def activity_stats(activity_30d: DataFrame, day: str, first: str | None = None) -> DataFrame:
    """Promotion discount over the original value of its lines."""
    return _days(activity_30d, day, first).select(
        "dt", "activity_id", "activity_name", "start_date",
        ratio_half_up(F.col("activity_reduce_amount_30d"), F.col("original_amount_30d")).alias("reduce_rate"),
    )


# ---- reference SQL (DuckDB) ----------------------------------------------------------------

_D = "(SELECT d FROM params)"
_HZ = "(VALUES (1), (7), (30)) AS hz(recent_days)"


def _stack_sql(name: str, one_day: str, trailing: str, keep: list[str], measures: list[str]) -> str:
    """Fragment: n = 1 rows from the one-day table at D, n = 7 and 30 from the trailing table."""
    k = ", ".join(keep)
    parts = [f"SELECT {k}, 1 AS recent_days, {', '.join(f'{m}_1d AS {m}' for m in measures)} "
             f"FROM {one_day} WHERE dt = {_D}"]
    for n in (7, 30):
        parts.append(f"SELECT {k}, {n} AS recent_days, {', '.join(f'{m}_{n}d AS {m}' for m in measures)} "
                     f"FROM {trailing} WHERE dt = {_D}")
    return cte(name, "\nUNION ALL\n".join(parts))


def _rate_sql(num: str, den: str, scale: int = 1) -> str:
    """Half-up rate to two decimals in exact integer arithmetic on hundredths."""
    q = (f"(200 * {scale} * CAST({num} * 100 AS HUGEINT) + CAST({den} * 100 AS HUGEINT)) "
         f"// (2 * CAST({den} * 100 AS HUGEINT))")
    return (f"CASE WHEN {den} IS NULL OR {num} IS NULL OR {den} = 0 THEN NULL "
            f"ELSE CAST(CAST({q} AS DOUBLE) / 100 AS DECIMAL(16,2)) END")


def _in_horizon(col: str) -> str:
    return f"{col} BETWEEN {_D} - (hz.recent_days - 1) * INTERVAL 1 DAY AND {_D}"


TRAFFIC_BY_CHANNEL_SQL = query(sums.PARAMS_SQL, sums.SUM_SESSION_1D_FRAGMENTS, select=f"""
SELECT {_D} AS dt, hz.recent_days, s.channel, count(DISTINCT s.mid_id) AS uv_count,
  CAST(sum(s.during_time_1d) // (count(*) * 1000) AS BIGINT) AS avg_duration_sec,
  CAST(sum(s.page_count_1d) // count(*) AS BIGINT) AS avg_page_count, count(*) AS sv_count,
  {_rate_sql('count(*) FILTER (WHERE s.page_count_1d = 1)', 'count(*)')} AS bounce_rate
FROM sum_session_1d s JOIN {_HZ} ON {_in_horizon('s.dt')}
GROUP BY hz.recent_days, s.channel
""")

PAGE_PATH_SQL = query(sums.PARAMS_SQL, PAGE_VIEW_FACT_FRAGMENTS, cte("pp_steps", """
SELECT dt, page_id, row_number() OVER w AS k, lead(page_id) OVER w AS next_page,
  lead(1) OVER w AS has_next
FROM fact_page_view WINDOW w AS (PARTITION BY dt, mid_id, session_id ORDER BY view_time, page_id)
"""), select=f"""
SELECT {_D} AS dt, hz.recent_days, 'step-' || k || ':' || page_id AS source,
  CASE WHEN has_next IS NULL THEN 'null' ELSE 'step-' || (k + 1) || ':' || next_page END AS target,
  count(*) AS path_count
FROM pp_steps p JOIN {_HZ} ON {_in_horizon('p.dt')}
GROUP BY ALL
""")

USER_CHANGE_SQL = query(
    sums.SUM_USER_LOGIN_TD_FRAGMENTS, sums.login_state_sql("login_prev", f"{_D} - INTERVAL 1 DAY"),
    select=f"""
SELECT {_D} AS dt,
  (SELECT count(*) FROM sum_user_login_td WHERE login_date_last = {_D} - INTERVAL 7 DAY) AS user_churn_count,
  (SELECT count(*) FROM sum_user_login_td t JOIN login_prev p ON p.user_id = t.user_id
   WHERE t.login_date_last = {_D} AND p.login_date_last <= {_D} - INTERVAL 8 DAY) AS user_back_count
""")

USER_RETENTION_SQL = query(sums.SUM_USER_LOGIN_TD_FRAGMENTS, REGISTRATION_FACT_FRAGMENTS, select=f"""
SELECT {_D} AS dt, r.date_id AS create_date, CAST(datediff('day', r.date_id, {_D}) AS INTEGER) AS retention_day,
  count(*) FILTER (WHERE t.login_date_last = {_D}) AS retention_count, count(*) AS new_user_count,
  {_rate_sql("count(*) FILTER (WHERE t.login_date_last = " + _D + ")", "count(*)", 100)} AS retention_rate
FROM fact_registration r JOIN sum_user_login_td t ON t.user_id = r.user_id
WHERE r.dt BETWEEN {_D} - INTERVAL 7 DAY AND {_D} - INTERVAL 1 DAY
GROUP BY r.date_id
""")

USER_STATS_SQL = query(sums.SUM_USER_LOGIN_TD_FRAGMENTS, REGISTRATION_FACT_FRAGMENTS, select=f"""
SELECT {_D} AS dt, hz.recent_days,
  (SELECT count(*) FROM fact_registration r WHERE {_in_horizon('r.dt')}) AS new_user_count,
  (SELECT count(*) FROM sum_user_login_td t WHERE {_in_horizon('t.login_date_last')}) AS active_user_count
FROM {_HZ}
""")

USER_FUNNEL_SQL = query(
    sums.SUM_DEVICE_PAGE_ND_FRAGMENTS, sums.SUM_USER_CART_ADD_ND_FRAGMENTS, sums.SUM_USER_ORDER_ND_FRAGMENTS,
    sums.SUM_USER_PAYMENT_ND_FRAGMENTS,
    _stack_sql("uf_pages", "sum_device_page_1d", "sum_device_page_nd", ["page_id"], ["view_count"]),
    _stack_sql("uf_cart", "sum_user_cart_add_1d", "sum_user_cart_add_nd", ["user_id"], ["cart_add_count"]),
    _stack_sql("uf_order", "sum_user_order_1d", "sum_user_order_nd", ["user_id"], ["order_count"]),
    _stack_sql("uf_pay", "sum_user_payment_1d", "sum_user_payment_nd", ["user_id"], ["payment_count"]),
    select=f"""
SELECT {_D} AS dt, hz.recent_days,
  (SELECT count(*) FROM uf_pages p WHERE p.recent_days = hz.recent_days AND p.view_count > 0 AND p.page_id = 'home') AS home_count,
  (SELECT count(*) FROM uf_pages p WHERE p.recent_days = hz.recent_days AND p.view_count > 0 AND p.page_id = 'good_detail') AS good_detail_count,
  (SELECT count(DISTINCT user_id) FROM uf_cart c WHERE c.recent_days = hz.recent_days AND c.cart_add_count > 0) AS cart_count,
  (SELECT count(DISTINCT user_id) FROM uf_order o WHERE o.recent_days = hz.recent_days AND o.order_count > 0) AS order_count,
  (SELECT count(DISTINCT user_id) FROM uf_pay y WHERE y.recent_days = hz.recent_days AND y.payment_count > 0) AS payment_count
FROM {_HZ}
""")

NEW_BUYERS_SQL = query(sums.SUM_USER_ORDER_TD_FRAGMENTS, sums.SUM_USER_PAYMENT_TD_FRAGMENTS, select=f"""
SELECT {_D} AS dt, hz.recent_days,
  (SELECT count(*) FROM sum_user_order_td o WHERE o.user_id IS NOT NULL AND {_in_horizon('o.order_date_first')}) AS new_order_user_count,
  (SELECT count(*) FROM sum_user_payment_td p WHERE p.user_id IS NOT NULL AND {_in_horizon('p.payment_date_first')}) AS new_payment_user_count
FROM {_HZ}
""")

REPEAT_PURCHASE_BY_BRAND_SQL = query(sums.SUM_USER_SKU_ORDER_ND_FRAGMENTS, cte("rp_users", f"""
SELECT 7 AS recent_days, user_id, tm_id, max(tm_name) AS tm_name, sum(order_count_7d) AS c
FROM sum_user_sku_order_nd WHERE dt = {_D} GROUP BY user_id, tm_id
UNION ALL
SELECT 30, user_id, tm_id, max(tm_name), sum(order_count_30d)
FROM sum_user_sku_order_nd WHERE dt = {_D} GROUP BY user_id, tm_id
"""), select=f"""
SELECT {_D} AS dt, recent_days, tm_id, max(tm_name) AS tm_name,
  {_rate_sql('count(*) FILTER (WHERE c >= 2)', 'count(*) FILTER (WHERE c >= 1)')} AS order_repeat_rate
FROM rp_users GROUP BY recent_days, tm_id
""")


def _trade_by_sql(keys: list[str], names: list[str], labels: list[str]) -> str:
    k = ", ".join(keys)
    keep = ["user_id", *keys, *names]
    join_on = " AND ".join(f"o.{c} IS NOT DISTINCT FROM r.{c}" for c in ["recent_days", *keys])
    return query(
        sums.SUM_USER_SKU_ORDER_ND_FRAGMENTS, sums.SUM_USER_SKU_REFUND_ND_FRAGMENTS,
        _stack_sql("tb_orders", "sum_user_sku_order_1d", "sum_user_sku_order_nd", keep, ["order_count"]),
        _stack_sql("tb_refunds", "sum_user_sku_refund_1d", "sum_user_sku_refund_nd", keep, ["order_refund_count"]),
        cte("tb_o", f"""
SELECT recent_days, {k}, {', '.join(f'max({n}) AS {n}' for n in names)}, sum(order_count) AS order_count,
  count(DISTINCT user_id) FILTER (WHERE order_count > 0) AS order_user_count
FROM tb_orders GROUP BY recent_days, {k}
"""), cte("tb_r", f"""
SELECT recent_days, {k}, {', '.join(f'max({n}) AS {n}' for n in names)}, sum(order_refund_count) AS order_refund_count,
  count(DISTINCT user_id) FILTER (WHERE order_refund_count > 0) AS order_refund_user_count
FROM tb_refunds GROUP BY recent_days, {k}
"""),
        select=f"""
SELECT {_D} AS dt, coalesce(o.recent_days, r.recent_days) AS recent_days,
  {', '.join(f'coalesce(o.{c}, r.{c}) AS {c}' for c in labels)},
  CAST(coalesce(o.order_count, 0) AS BIGINT) AS order_count, CAST(coalesce(o.order_user_count, 0) AS BIGINT) AS order_user_count,
  CAST(coalesce(r.order_refund_count, 0) AS BIGINT) AS order_refund_count,
  CAST(coalesce(r.order_refund_user_count, 0) AS BIGINT) AS order_refund_user_count
FROM tb_o o FULL JOIN tb_r r ON {join_on}
""")


TRADE_BY_BRAND_SQL = _trade_by_sql(["tm_id"], ["tm_name"], ["tm_id", "tm_name"])
TRADE_BY_CATEGORY_SQL = _trade_by_sql(
    SKU_PATH, SKU_PATH_NAMES,
    ["category1_id", "category1_name", "category2_id", "category2_name", "category3_id", "category3_name"],
)

CART_TOP3_BY_CATEGORY_SQL = query(
    sums.PARAMS_SQL, SKU_DIMENSION_FRAGMENTS, CURRENT_STATE_FRAGMENTS, cte("open_cart", """
SELECT TRY_CAST(row['sku_id'] AS BIGINT) AS sku_id, TRY_CAST(row['sku_num'] AS BIGINT) AS sku_num
FROM current_state WHERE source = 'cart_info' AND row['is_ordered'] = '0'
"""), cte("ct_units", """
SELECT c.sku_id, CAST(sum(c.sku_num) AS BIGINT) AS cart_num, s.sku_name, s.category1_id, s.category1_name,
  s.category2_id, s.category2_name, s.category3_id, s.category3_name
FROM open_cart c LEFT JOIN dim_sku s ON s.id = c.sku_id
GROUP BY ALL
"""), cte("ct_ranked", """
SELECT *, CAST(rank() OVER (PARTITION BY category1_id, category2_id, category3_id ORDER BY cart_num DESC) AS BIGINT) AS rk
FROM ct_units
"""), select=f"""
SELECT {_D} AS dt, category1_id, category1_name, category2_id, category2_name, category3_id, category3_name,
  sku_id, sku_name, cart_num, rk
FROM ct_ranked WHERE rk <= 3
""")

TRADE_STATS_SQL = query(
    sums.SUM_USER_ORDER_ND_FRAGMENTS, sums.SUM_USER_REFUND_ND_FRAGMENTS,
    _stack_sql("ts_orders", "sum_user_order_1d", "sum_user_order_nd", ["user_id"],
               ["order_total_amount", "order_count"]),
    _stack_sql("ts_refunds", "sum_user_refund_1d", "sum_user_refund_nd", ["user_id"], ["order_refund_count"]),
    select=f"""
SELECT {_D} AS dt, hz.recent_days,
  CAST(coalesce((SELECT sum(order_total_amount) FROM ts_orders o WHERE o.recent_days = hz.recent_days), 0) AS DECIMAL(16,2)) AS order_total_amount,
  CAST(coalesce((SELECT sum(order_count) FROM ts_orders o WHERE o.recent_days = hz.recent_days), 0) AS BIGINT) AS order_count,
  (SELECT count(DISTINCT user_id) FROM ts_orders o WHERE o.recent_days = hz.recent_days AND o.order_count > 0) AS order_user_count,
  CAST(coalesce((SELECT sum(order_refund_count) FROM ts_refunds r WHERE r.recent_days = hz.recent_days), 0) AS BIGINT) AS order_refund_count,
  (SELECT count(DISTINCT user_id) FROM ts_refunds r WHERE r.recent_days = hz.recent_days AND r.order_refund_count > 0) AS order_refund_user_count
FROM {_HZ}
""")

ORDER_BY_PROVINCE_SQL = query(
    sums.SUM_PROVINCE_ORDER_ND_FRAGMENTS,
    _stack_sql("op_rows", "sum_province_order_1d", "sum_province_order_nd",
               ["province_id", "province_name", "area_code", "iso_code", "iso_3166_2"],
               ["order_count", "order_total_amount"]),
    select=f"""
SELECT {_D} AS dt, recent_days, province_id, province_name, area_code, iso_code, iso_3166_2 AS iso_code_3166_2,
  order_count, order_total_amount
FROM op_rows
""")

COUPON_STATS_SQL = query(sums.SUM_COUPON_ORDER_30D_FRAGMENTS, select=f"""
SELECT dt, coupon_id, coupon_name, start_date, coupon_rule AS rule_name,
  {_rate_sql('coupon_reduce_amount_30d', 'original_amount_30d')} AS reduce_rate
FROM sum_coupon_order_30d
""")

ACTIVITY_STATS_SQL = query(sums.SUM_ACTIVITY_ORDER_30D_FRAGMENTS, select=f"""
SELECT dt, activity_id, activity_name, start_date,
  {_rate_sql('activity_reduce_amount_30d', 'original_amount_30d')} AS reduce_rate
FROM sum_activity_order_30d
""")
