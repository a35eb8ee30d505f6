"""Trade facts from the change feed: carts, order lines, cancellations, payments, refunds.

Inputs are typed change rows (``daybook.sources.feed.typed_changes``) and the
code dictionary.  Rows from the first full copy (``bootstrap-insert``) are
filed under their event day; later changes under their delivery day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import config as C
from daybook.operators.cdc import (
    change_time,
    filing_day,
    is_bootstrap,
    match_day,
    of_type,
    one_per_key,
    positive_delta,
    reached,
)
from daybook.operators.lookups import decode
from daybook.operators.running import so_far, spread, until_next
from daybook.reference_sql import chain, cte, query
from daybook.sources.feed import latest_change_order, latest_per_key_sql, typed_changes_sql

AMOUNTS = ["split_original_amount", "split_activity_amount", "split_coupon_amount", "split_total_amount"]


def order_line_rows(lines: DataFrame, *keep: str) -> DataFrame:
    """Columns of order lines, with the original amount computed, and those to ``keep``."""
    return lines.select(
        "id", "order_id", "sku_id", "sku_num", "source_id",
        F.col("source_type").alias("source_type_code"),
        (F.col("sku_num") * F.col("order_price")).cast(C.MONEY).alias("split_original_amount"),
        "split_activity_amount", "split_coupon_amount", "split_total_amount", *keep,
    )


def _same_delivery(df: DataFrame, key: str, cols: list[str], prefix: str) -> DataFrame:
    """Lookup rows keyed by ``(key, type, match day)``, one per key (latest change)."""
    rows = of_type(df, *C.INSERT_TYPES).withColumn("_match", match_day())
    one = one_per_key(rows.select(key, "type", "_match", "ts", "data", *cols), key, "type", "_match")
    return one.select(
        F.col(key).alias(f"{prefix}_key"), F.col("type").alias(f"{prefix}_type"),
        F.col("_match").alias(f"{prefix}_match"), *cols,
    )


def order_line_fact(detail: DataFrame, header: DataFrame, activity_link: DataFrame,
                    coupon_link: DataFrame, dic: DataFrame) -> DataFrame:
    """One row per ordered line with buyer, province, promotion, coupon and amounts.

    Header and links are taken from rows of the same type and, for inserts,
    the same delivery day, so every lookup is an equi-join.
    """
    inserted = one_per_key(of_type(detail, *C.INSERT_TYPES), "id")
    lines = order_line_rows(inserted, "create_time", "type", "dt").withColumn("_match", match_day())
    h = _same_delivery(header, "id", ["user_id", "province_id"], "h")
    a = _same_delivery(activity_link, "order_detail_id", ["activity_id", "activity_rule_id"], "a")
    c = _same_delivery(coupon_link, "order_detail_id", ["coupon_id"], "c")
    joined = (
        lines.join(h, (lines["order_id"] == h["h_key"]) & (lines["type"] == h["h_type"])
                   & (lines["_match"] == h["h_match"]), "left")
        .join(a, (lines["id"] == a["a_key"]) & (lines["type"] == a["a_type"])
              & (lines["_match"] == a["a_match"]), "left")
        .join(c, (lines["id"] == c["c_key"]) & (lines["type"] == c["c_type"])
              & (lines["_match"] == c["c_match"]), "left")
    )
    named = decode(joined, "source_type_code", dic, C.DIC_SOURCE_TYPE, "source_type_name")
    return named.select(
        "id", "order_id", "user_id", "sku_id", "province_id", "activity_id", "activity_rule_id", "coupon_id",
        F.to_date("create_time").alias("date_id"), "create_time", "source_id", "source_type_code",
        "source_type_name", "sku_num", *AMOUNTS, filing_day(F.col("create_time")).alias("dt"),
    )


def _serving_days(df: DataFrame, lookback: int) -> DataFrame:
    """Give each insert-type row the event days it can serve.

    A bootstrap row serves bootstrap events only; an insert delivered on day
    ``x`` serves updates delivered on ``x .. x + lookback``.  This turns the
    "delivered within the last days" lookup into an exact equi-join, at the
    cost of ``lookback + 1`` copies of the lookup side.
    """
    rows = of_type(df, *C.INSERT_TYPES)
    offsets = F.array(*[F.lit(i) for i in range(lookback + 1)])
    return rows.withColumn(
        "_serve",
        F.when(is_bootstrap(), F.array(match_day())).otherwise(
            F.transform(offsets, lambda i: F.date_add(F.col("dt"), i))
        ),
    ).withColumn("_serve", F.explode("_serve"))


def _recent(df: DataFrame, key: str, cols: list[str], prefix: str, lookback: int) -> DataFrame:
    """Lookup rows by ``(key, serving day)``; of several changes that serve a day, the latest wins."""
    rows = _serving_days(df, lookback).select(key, "_serve", "dt", "ts", "data", "type", *cols)
    return one_per_key(rows, key, "_serve").select(F.col(key).alias(f"{prefix}_key"), F.col("_serve").alias(f"{prefix}_serve"), *cols)


def lines_of_events(events: DataFrame, detail: DataFrame, header: DataFrame | None,
                    activity_link: DataFrame, coupon_link: DataFrame, lookback: int) -> DataFrame:
    """Spread order-level events over the lines of their order.

    ``events`` have ``order_id`` and ``_serve`` (the match day of the event).
    Lines, links and (optionally) the header are looked up among bootstrap
    rows for a bootstrap event, and among inserts delivered in the last
    ``lookback + 1`` days for an update.  An event with no line gives nothing.
    """
    # The days come first: a line delivered again later still serves the days of its first delivery.
    served = one_per_key(_serving_days(detail, lookback), "id", "_serve")
    lines = order_line_rows(served, "_serve").withColumnsRenamed({"id": "line_id", "order_id": "l_order", "_serve": "l_serve"})
    out = events.join(lines, (events["order_id"] == lines["l_order"]) & (events["_serve"] == lines["l_serve"]))
    a = _recent(activity_link, "order_detail_id", ["activity_id", "activity_rule_id"], "a", lookback)
    c = _recent(coupon_link, "order_detail_id", ["coupon_id"], "c", lookback)
    out = out.join(a, (out["line_id"] == a["a_key"]) & (out["_serve"] == a["a_serve"]), "left")
    out = out.join(c, (out["line_id"] == c["c_key"]) & (out["_serve"] == c["c_serve"]), "left")
    if header is not None:
        h = _recent(header, "id", ["province_id"], "h", lookback)
        out = out.join(h, (out["order_id"] == h["h_key"]) & (out["_serve"] == h["h_serve"]), "left")
    return out


def _order_events(df: DataFrame, status_col: str, status: str, time_col: str) -> DataFrame:
    """Changes that reached ``status``, one per order key and filing day (latest change)."""
    ev = df.where(reached(status_col, status)).withColumn("_serve", match_day())
    return ev.withColumn("_time", F.col(time_col)).withColumn("_file", filing_day(F.col(time_col)))


def cancel_fact(header: DataFrame, detail: DataFrame, activity_link: DataFrame, coupon_link: DataFrame,
                dic: DataFrame, lookback: int = C.LINE_LOOKBACK_DAYS) -> DataFrame:
    """Lines of every order that moved to cancelled, timed by the cancellation."""
    ev = _order_events(header, "order_status", C.ORDER_CANCELLED, "operate_time")
    ev = one_per_key(ev.select("id", "_serve", "user_id", "province_id", "_time", "_file", "type", "ts", "data"),
                     "id", "_serve").withColumnRenamed("id", "order_id")
    out = lines_of_events(ev, detail, None, activity_link, coupon_link, lookback)
    out = decode(out, "source_type_code", dic, C.DIC_SOURCE_TYPE, "source_type_name")
    return out.select(
        F.col("line_id").alias("id"), "order_id", "user_id", "sku_id", "province_id", "activity_id",
        "activity_rule_id", "coupon_id", F.to_date("_time").alias("date_id"), F.col("_time").alias("cancel_time"),
        "source_id", "source_type_code", "source_type_name", "sku_num", *AMOUNTS, F.col("_file").alias("dt"),
    )


def payment_fact(payment: DataFrame, header: DataFrame, detail: DataFrame, activity_link: DataFrame,
                 coupon_link: DataFrame, dic: DataFrame, lookback: int = C.LINE_LOOKBACK_DAYS) -> DataFrame:
    """Lines of every order whose payment succeeded, with payer, payment type and paid amount.

    A payment inserted already successful is not counted; only a bootstrap row
    at success or an update moving to success is.
    """
    ev = _order_events(payment, "payment_status", C.PAYMENT_SUCCEEDED, "callback_time")
    ev = one_per_key(
        ev.select("order_id", "_serve", "user_id", "payment_type", "_time", "_file", "type", "ts", "data"),
        "order_id", "_serve",
    )
    out = lines_of_events(ev, detail, header, activity_link, coupon_link, lookback)
    out = decode(out, "source_type_code", dic, C.DIC_SOURCE_TYPE, "source_type_name")
    out = decode(out, "payment_type", dic, C.DIC_PAYMENT_TYPE, "payment_type_name")
    return out.select(
        F.col("line_id").alias("id"), "order_id", "user_id", "sku_id", "province_id", "activity_id",
        "activity_rule_id", "coupon_id", F.col("payment_type").alias("payment_type_code"), "payment_type_name",
        F.to_date("_time").alias("date_id"), F.col("_time").alias("callback_time"), "source_id",
        "source_type_code", "source_type_name", "sku_num", "split_original_amount", "split_activity_amount",
        "split_coupon_amount", F.col("split_total_amount").alias("split_payment_amount"),
        F.col("_file").alias("dt"),
    )


def _status_moves(header: DataFrame, name: str, status: str, cols: list[str], keys: list[str]) -> DataFrame:
    """Per key and match day, the latest change that reached ``status`` (bootstrap rows: any status)."""
    moves = header.where(
        is_bootstrap() | reached(name, status)
    ).withColumn("_match", match_day())
    return one_per_key(moves.select(*keys, "_match", "type", "ts", "data", *cols), *keys, "_match")


def refund_request_fact(refund: DataFrame, header: DataFrame, dic: DataFrame) -> DataFrame:
    """Refund requests with quantity, amount, type and reason named, and the order's province.

    The province of an insert comes from an order move to "refund requested"
    delivered the same day; of a bootstrap row, from the order's bootstrap row.
    """
    req = one_per_key(of_type(refund, *C.INSERT_TYPES), "id").withColumn("_match", match_day())
    prov = _status_moves(header.where(is_bootstrap() | (F.col("type") == C.UPDATE)), "order_status",
                         C.ORDER_REFUND_REQUESTED, ["province_id"], ["id"])
    prov = prov.select(F.col("id").alias("_oid"), F.col("_match").alias("_pm"), "province_id")
    out = req.join(prov, (req["order_id"] == prov["_oid"]) & (req["_match"] == prov["_pm"]), "left")
    out = decode(out, "refund_type", dic, C.DIC_REFUND_TYPE, "refund_type_name")
    out = decode(out, "refund_reason_type", dic, C.DIC_REFUND_REASON, "refund_reason_type_name")
    return out.select(
        "id", "user_id", "order_id", "sku_id", "province_id", F.to_date("create_time").alias("date_id"),
        "create_time", F.col("refund_type").alias("refund_type_code"), "refund_type_name",
        F.col("refund_reason_type").alias("refund_reason_type_code"), "refund_reason_type_name",
        "refund_reason_txt", "refund_num", "refund_amount", filing_day(F.col("create_time")).alias("dt"),
    )


def refund_payment_fact(refund_payment: DataFrame, header: DataFrame, refund: DataFrame,
                        dic: DataFrame) -> DataFrame:
    """Successful refund payments with amount, payment type, refunded units, user and province.

    For an update delivered on day d, user and province come from an order
    move to "refunded" on d, and the units from a refund request move to
    "completed" on d; bootstrap rows take them from the matching bootstrap rows.
    """
    pay = refund_payment.where(reached("refund_status", C.PAYMENT_SUCCEEDED))
    pay = one_per_key(pay, "id").withColumn("_match", match_day())
    order = _status_moves(header.where(is_bootstrap() | (F.col("type") == C.UPDATE)), "order_status",
                          C.ORDER_REFUNDED, ["user_id", "province_id"], ["id"])
    order = order.select(F.col("id").alias("_oid"), F.col("_match").alias("_om"), "user_id", "province_id")
    req = _status_moves(refund.where(is_bootstrap() | (F.col("type") == C.UPDATE)), "refund_status",
                        C.REFUND_COMPLETED, ["refund_num"], ["order_id", "sku_id"])
    req = req.select(F.col("order_id").alias("_roid"), F.col("sku_id").alias("_rsku"),
                     F.col("_match").alias("_rm"), "refund_num")
    out = (
        pay.join(order, (pay["order_id"] == order["_oid"]) & (pay["_match"] == order["_om"]), "left")
        .join(req, (pay["order_id"] == req["_roid"]) & (pay["sku_id"] == req["_rsku"])
              & (pay["_match"] == req["_rm"]), "left")
    )
    out = decode(out, "payment_type", dic, C.DIC_PAYMENT_TYPE, "payment_type_name")
    return out.select(
        "id", "user_id", "order_id", "sku_id", "province_id", F.col("payment_type").alias("payment_type_code"),
        "payment_type_name", F.to_date("callback_time").alias("date_id"), "callback_time", "refund_num",
        F.col("total_amount").alias("refund_amount"), filing_day(F.col("callback_time")).alias("dt"),
    )


def cart_add_fact(cart: DataFrame, dic: DataFrame) -> DataFrame:
    """Add-to-cart events: every new cart row and each quantity increase, with the source named.

    A bootstrap row gives its whole quantity at its creation time; an insert
    its quantity and an update its increase, both at the commit time.
    """
    units = F.when(is_bootstrap(), F.col("sku_num")).otherwise(positive_delta("sku_num"))
    when_added = F.when(is_bootstrap(), F.col("create_time")).otherwise(change_time())
    events = cart.where(F.col("type").isin(C.BOOTSTRAP_INSERT, C.INSERT, C.UPDATE)).select(
        "id", "user_id", "sku_id", "source_type", "source_id", "type", "dt",
        units.alias("sku_num"), when_added.alias("cart_add_time"),
    ).where((F.col("type") != C.UPDATE) | F.col("sku_num").isNotNull())
    named = decode(events, "source_type", dic, C.DIC_SOURCE_TYPE, "source_type_name")
    return named.select(
        "id", "user_id", "sku_id", F.to_date("cart_add_time").alias("date_id"), "cart_add_time",
        F.col("source_type").alias("source_type_code"), "source_type_name", "source_id", "sku_num",
        filing_day(F.col("cart_add_time")).alias("dt"),
    )


def open_cart_fact(cart_state: DataFrame, *keep: str) -> DataFrame:
    """Periodic snapshot of open carts: current cart rows not yet ordered.

    ``cart_state`` is the current state of the cart table (one ``row`` map per id).
    """
    r = F.col("row")
    return cart_state.where(r["is_ordered"] == "0").select(
        *keep,
        r["id"].try_cast("bigint").alias("id"), r["user_id"].try_cast("bigint").alias("user_id"),
        r["sku_id"].try_cast("bigint").alias("sku_id"), r["sku_name"].alias("sku_name"),
        r["sku_num"].try_cast("bigint").alias("sku_num"),
    )


def open_carts_by_day(changes: DataFrame, first: str, last: str) -> DataFrame:
    """The open carts of every day from ``first`` to ``last``, from all cart changes delivered so far.

    A cart's winning change holds from its delivery day until another wins.
    """
    order = latest_change_order()
    daily = changes.where(F.col("source") == "cart_info").groupBy(F.col("data")["id"].alias("id"), F.to_date("dt").alias("_from")).agg(
        F.max(order).alias("order"), F.max_by(F.struct("type", "data"), order).alias("change"))
    running = daily.select("id", "_from", until_next(["id"]).alias("_to"), F.max_by("change", "order").over(so_far(["id"])).alias("change"))
    current = spread(running.where(F.col("change.type") != C.DELETE), first, last)
    return open_cart_fact(current.select("dt", F.col("change.data").alias("row")), "dt")


# ---- reference SQL (DuckDB) ----------------------------------------------------------------


_INSERTS = "type IN ('bootstrap-insert', 'insert')"
_MATCH = "CASE WHEN type = 'bootstrap-insert' THEN NULL ELSE dt END"


def _dic_sql(family: str, name: str) -> str:
    return cte(name, f"SELECT dic_code, dic_name FROM base_dic WHERE parent_code = '{family}'")


ORDER_LINES_SQL = chain(
    typed_changes_sql("order_detail"), typed_changes_sql("order_info"),
    typed_changes_sql("order_detail_activity"), typed_changes_sql("order_detail_coupon"),
    latest_per_key_sql("ol_lines", "t_order_detail", "id", _INSERTS),
    _dic_sql(C.DIC_SOURCE_TYPE, "dic_source"),
    _dic_sql(C.DIC_PAYMENT_TYPE, "dic_payment"),
)

ORDER_LINE_FACT_FRAGMENTS = chain(
    ORDER_LINES_SQL,
    latest_per_key_sql("ol_head", "t_order_info", f"id, type, {_MATCH}", _INSERTS),
    latest_per_key_sql("ol_act", "t_order_detail_activity", f"order_detail_id, type, {_MATCH}", _INSERTS),
    latest_per_key_sql("ol_cou", "t_order_detail_coupon", f"order_detail_id, type, {_MATCH}", _INSERTS),
    cte("fact_order_line", """
SELECT l.id, l.order_id, h.user_id, l.sku_id, h.province_id, a.activity_id, a.activity_rule_id, c.coupon_id,
  CAST(l.create_time AS DATE) AS date_id, l.create_time, l.source_id, l.source_type AS source_type_code,
  d.dic_name AS source_type_name, l.sku_num, CAST(l.sku_num * l.order_price AS DECIMAL(16,2)) AS split_original_amount,
  l.split_activity_amount, l.split_coupon_amount, l.split_total_amount,
  CASE WHEN l.type = 'bootstrap-insert' THEN CAST(l.create_time AS DATE) ELSE l.dt END AS dt
FROM ol_lines l
LEFT JOIN ol_head h ON h.id = l.order_id AND h.type = l.type AND (l.type = 'bootstrap-insert' OR h.dt = l.dt)
LEFT JOIN ol_act a ON a.order_detail_id = l.id AND a.type = l.type AND (l.type = 'bootstrap-insert' OR a.dt = l.dt)
LEFT JOIN ol_cou c ON c.order_detail_id = l.id AND c.type = l.type AND (l.type = 'bootstrap-insert' OR c.dt = l.dt)
LEFT JOIN dic_source d ON d.dic_code = l.source_type
"""),
)
ORDER_LINE_FACT_SQL = query(ORDER_LINE_FACT_FRAGMENTS, select="SELECT * FROM fact_order_line")


def _served_sql(name: str, source: str, key: str) -> str:
    """Reference SQL: the latest change of each key for every day that it serves (NULL: events of the first copy)."""
    days = ", ".join(f"({n})" for n in range(C.LINE_LOOKBACK_DAYS + 1))
    return chain(
        cte(f"{name}_days", f"""
SELECT s.*, CASE WHEN type = 'insert' THEN CAST(dt + n AS DATE) END AS serves
FROM {source} s CROSS JOIN (VALUES {days}) AS later(n) WHERE type = 'insert' OR (type = 'bootstrap-insert' AND n = 0)
"""),
        latest_per_key_sql(name, f"{name}_days", f"{key}, serves"),
    )


def _event_lines_sql(events: str, out: str, with_header: bool) -> str:
    """Reference SQL: an event's order lines with the links (and header) that serve its day."""
    header = "LEFT JOIN served_headers h ON h.id = e.order_id AND h.serves IS NOT DISTINCT FROM e.day" if with_header else ""
    header_col = ", h.province_id AS h_province_id" if with_header else ""
    return chain(
        _served_sql("served_lines", "t_order_detail", "id"),
        _served_sql("served_activities", "t_order_detail_activity", "order_detail_id"),
        _served_sql("served_coupons", "t_order_detail_coupon", "order_detail_id"),
        _served_sql("served_headers", "t_order_info", "id"),
        cte(out, f"""
SELECT e.*, l.id AS line_id, l.sku_id, l.sku_num, l.source_id, l.source_type AS source_type_code,
  CAST(l.sku_num * l.order_price AS DECIMAL(16,2)) AS split_original_amount, l.split_activity_amount,
  l.split_coupon_amount, l.split_total_amount, a.activity_id, a.activity_rule_id, c.coupon_id {header_col}
FROM (SELECT *, CASE WHEN type = 'update' THEN dt END AS day FROM {events}) e
JOIN served_lines l ON l.order_id = e.order_id AND l.serves IS NOT DISTINCT FROM e.day
LEFT JOIN served_activities a ON a.order_detail_id = l.id AND a.serves IS NOT DISTINCT FROM e.day
LEFT JOIN served_coupons c ON c.order_detail_id = l.id AND c.serves IS NOT DISTINCT FROM e.day
{header}
"""),
    )


CANCEL_FACT_FRAGMENTS = chain(
    ORDER_LINES_SQL,
    latest_per_key_sql("cancel_events_all", "t_order_info", f"id, {_MATCH}",
                       "order_status = '1003' AND (type = 'bootstrap-insert' OR "
                       "(type = 'update' AND map_contains(old, 'order_status')))"),
    cte("cancel_events", "SELECT id AS order_id, type, dt, user_id, province_id, operate_time FROM cancel_events_all"),
    _event_lines_sql("cancel_events", "cancel_lines", False),
    cte("fact_order_cancel", """
SELECT line_id AS id, order_id, user_id, sku_id, province_id, activity_id, activity_rule_id, coupon_id,
  CAST(operate_time AS DATE) AS date_id, operate_time AS cancel_time, source_id, source_type_code,
  d.dic_name AS source_type_name, sku_num, split_original_amount, split_activity_amount, split_coupon_amount,
  split_total_amount, CASE WHEN type = 'bootstrap-insert' THEN CAST(operate_time AS DATE) ELSE dt END AS dt
FROM cancel_lines LEFT JOIN dic_source d ON d.dic_code = source_type_code
"""),
)
CANCEL_FACT_SQL = query(CANCEL_FACT_FRAGMENTS, select="SELECT * FROM fact_order_cancel")

PAYMENT_FACT_FRAGMENTS = chain(
    ORDER_LINES_SQL, typed_changes_sql("payment_info"),
    latest_per_key_sql("pay_events_all", "t_payment_info", f"order_id, {_MATCH}",
                       "payment_status = '1602' AND (type = 'bootstrap-insert' OR "
                       "(type = 'update' AND map_contains(old, 'payment_status')))"),
    cte("pay_events", "SELECT order_id, type, dt, user_id, payment_type, callback_time FROM pay_events_all"),
    _event_lines_sql("pay_events", "pay_lines", True),
    cte("fact_payment_line", """
SELECT line_id AS id, order_id, user_id, sku_id, h_province_id AS province_id, activity_id, activity_rule_id,
  coupon_id, payment_type AS payment_type_code, p.dic_name AS payment_type_name,
  CAST(callback_time AS DATE) AS date_id, callback_time, source_id, source_type_code,
  d.dic_name AS source_type_name, sku_num, split_original_amount, split_activity_amount, split_coupon_amount,
  split_total_amount AS split_payment_amount,
  CASE WHEN type = 'bootstrap-insert' THEN CAST(callback_time AS DATE) ELSE dt END AS dt
FROM pay_lines LEFT JOIN dic_source d ON d.dic_code = source_type_code
LEFT JOIN dic_payment p ON p.dic_code = payment_type
"""),
)
PAYMENT_FACT_SQL = query(PAYMENT_FACT_FRAGMENTS, select="SELECT * FROM fact_payment_line")

REFUND_REQUEST_FACT_FRAGMENTS = chain(
    typed_changes_sql("order_refund_info"), typed_changes_sql("order_info"),
    latest_per_key_sql("rr_req", "t_order_refund_info", "id", _INSERTS),
    latest_per_key_sql("rr_prov", "t_order_info", f"id, {_MATCH}",
                       "type = 'bootstrap-insert' OR (type = 'update' AND map_contains(old, 'order_status') "
                       "AND order_status = '1005')"),
    _dic_sql(C.DIC_REFUND_TYPE, "dic_refund_type"), _dic_sql(C.DIC_REFUND_REASON, "dic_refund_reason"),
    cte("fact_refund_request", """
SELECT r.id, r.user_id, r.order_id, r.sku_id, p.province_id, CAST(r.create_time AS DATE) AS date_id, r.create_time,
  r.refund_type AS refund_type_code, t.dic_name AS refund_type_name,
  r.refund_reason_type AS refund_reason_type_code, rs.dic_name AS refund_reason_type_name, r.refund_reason_txt,
  r.refund_num, r.refund_amount,
  CASE WHEN r.type = 'bootstrap-insert' THEN CAST(r.create_time AS DATE) ELSE r.dt END AS dt
FROM rr_req r
LEFT JOIN rr_prov p ON p.id = r.order_id AND ((r.type = 'bootstrap-insert' AND p.type = 'bootstrap-insert')
  OR (r.type = 'insert' AND p.type = 'update' AND p.dt = r.dt))
LEFT JOIN dic_refund_type t ON t.dic_code = r.refund_type
LEFT JOIN dic_refund_reason rs ON rs.dic_code = r.refund_reason_type
"""),
)
REFUND_REQUEST_FACT_SQL = query(REFUND_REQUEST_FACT_FRAGMENTS, select="SELECT * FROM fact_refund_request")

REFUND_PAYMENT_FACT_FRAGMENTS = chain(
    typed_changes_sql("refund_payment"), typed_changes_sql("order_info"), typed_changes_sql("order_refund_info"),
    latest_per_key_sql("rp_pay", "t_refund_payment", "id",
                       "refund_status = '1602' AND (type = 'bootstrap-insert' OR "
                       "(type = 'update' AND map_contains(old, 'refund_status')))"),
    latest_per_key_sql("rp_order", "t_order_info", f"id, {_MATCH}",
                       "type = 'bootstrap-insert' OR (type = 'update' AND map_contains(old, 'order_status') "
                       "AND order_status = '1006')"),
    latest_per_key_sql("rp_req", "t_order_refund_info", f"order_id, sku_id, {_MATCH}",
                       "type = 'bootstrap-insert' OR (type = 'update' AND map_contains(old, 'refund_status') "
                       "AND refund_status = '0705')"),
    _dic_sql(C.DIC_PAYMENT_TYPE, "dic_payment"),
    cte("fact_refund_payment", """
SELECT p.id, o.user_id, p.order_id, p.sku_id, o.province_id, p.payment_type AS payment_type_code,
  d.dic_name AS payment_type_name, CAST(p.callback_time AS DATE) AS date_id, p.callback_time, r.refund_num,
  p.total_amount AS refund_amount,
  CASE WHEN p.type = 'bootstrap-insert' THEN CAST(p.callback_time AS DATE) ELSE p.dt END AS dt
FROM rp_pay p
LEFT JOIN rp_order o ON o.id = p.order_id AND ((p.type = 'bootstrap-insert' AND o.type = 'bootstrap-insert')
  OR (p.type = 'update' AND o.type = 'update' AND o.dt = p.dt))
LEFT JOIN rp_req r ON r.order_id = p.order_id AND r.sku_id = p.sku_id
  AND ((p.type = 'bootstrap-insert' AND r.type = 'bootstrap-insert') OR (p.type = 'update' AND r.type = 'update' AND r.dt = p.dt))
LEFT JOIN dic_payment d ON d.dic_code = p.payment_type
"""),
)
REFUND_PAYMENT_FACT_SQL = query(REFUND_PAYMENT_FACT_FRAGMENTS, select="SELECT * FROM fact_refund_payment")

CART_ADD_FACT_FRAGMENTS = chain(
    typed_changes_sql("cart_info"), _dic_sql(C.DIC_SOURCE_TYPE, "dic_source"),
    cte("cart_events", """
SELECT id, user_id, sku_id, source_type, source_id, type, dt,
  CASE WHEN type = 'bootstrap-insert' THEN sku_num
       WHEN type = 'insert' THEN sku_num
       WHEN type = 'update' AND map_contains(old, 'sku_num') AND TRY_CAST(old['sku_num'] AS BIGINT) IS NOT NULL
            AND sku_num > TRY_CAST(old['sku_num'] AS BIGINT) THEN sku_num - TRY_CAST(old['sku_num'] AS BIGINT)
  END AS units,
  CASE WHEN type = 'bootstrap-insert' THEN create_time
       ELSE TIMESTAMP '1970-01-01 08:00:00' + to_seconds(ts) END AS added
FROM t_cart_info WHERE type IN ('bootstrap-insert', 'insert', 'update')
"""),
    cte("fact_cart_add", """
SELECT id, user_id, sku_id, CAST(added AS DATE) AS date_id, added AS cart_add_time, source_type AS source_type_code,
  d.dic_name AS source_type_name, source_id, units AS sku_num,
  CASE WHEN type = 'bootstrap-insert' THEN CAST(added AS DATE) ELSE dt END AS dt
FROM cart_events LEFT JOIN dic_source d ON d.dic_code = source_type
WHERE units IS NOT NULL OR type <> 'update'
"""),
)
CART_ADD_FACT_SQL = query(CART_ADD_FACT_FRAGMENTS, select="SELECT * FROM fact_cart_add")
