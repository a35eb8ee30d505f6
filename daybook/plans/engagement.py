"""Coupon, favourite and review facts from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import config as C
from daybook.operators.cdc import filing_day, is_bootstrap, column_changed, of_type, one_per_key
from daybook.operators.lookups import decode
from daybook.reference_sql import chain, cte, query
from daybook.sources.feed import latest_per_key_sql, typed_changes_sql


def coupon_claim_fact(coupon_use: DataFrame) -> DataFrame:
    """One row per coupon a user took."""
    rows = one_per_key(of_type(coupon_use, *C.INSERT_TYPES), "id")
    return rows.select(
        "id", "coupon_id", "user_id", F.to_date("get_time").alias("date_id"), "get_time",
        filing_day(F.col("get_time")).alias("dt"),
    )


def _coupon_stage(coupon_use: DataFrame, time_field: str, alias: str) -> DataFrame:
    """A coupon reaching a stage: a bootstrap row with the time set, or an update that set it.

    An update that clears the time is not a use.
    """
    stage = coupon_use.where(
        ((is_bootstrap() | column_changed(time_field)) & F.col(time_field).isNotNull())
    )
    return stage.select(
        "id", "coupon_id", "user_id", "order_id", F.to_date(time_field).alias("date_id"),
        F.col(time_field).alias(alias), filing_day(F.col(time_field)).alias("dt"),
    )


def coupon_order_fact(coupon_use: DataFrame) -> DataFrame:
    """Coupons applied to an order (``using_time`` became set)."""
    return _coupon_stage(coupon_use, "using_time", "order_time")


def coupon_payment_fact(coupon_use: DataFrame) -> DataFrame:
    """Coupons used in a paid order (``used_time`` became set)."""
    return _coupon_stage(coupon_use, "used_time", "payment_time")


def favorite_add_fact(favor: DataFrame) -> DataFrame:
    """One row per product a user saved; later cancellations are ignored."""
    rows = one_per_key(of_type(favor, *C.INSERT_TYPES), "id")
    return rows.select(
        "id", "user_id", "sku_id", F.to_date("create_time").alias("date_id"), "create_time",
        filing_day(F.col("create_time")).alias("dt"),
    )


def review_fact(comment: DataFrame, dic: DataFrame) -> DataFrame:
    """One row per review with its grade named; the review text is dropped."""
    rows = one_per_key(
        of_type(comment, *C.INSERT_TYPES).drop("comment_txt", "nick_name", "head_img"), "id"
    )
    named = decode(rows, "appraise", dic, C.DIC_REVIEW_GRADE, "appraise_name")
    return named.select(
        "id", "user_id", "sku_id", "order_id", F.to_date("create_time").alias("date_id"), "create_time",
        F.col("appraise").alias("appraise_code"), "appraise_name", filing_day(F.col("create_time")).alias("dt"),
    )


# ---- reference SQL (DuckDB) ----------------------------------------------------------------

def _filed(time_col: str) -> str:
    return f"CASE WHEN type = 'bootstrap-insert' THEN CAST({time_col} AS DATE) ELSE dt END AS dt"


COUPON_CLAIM_FACT_FRAGMENTS = chain(
    typed_changes_sql("coupon_use"),
    latest_per_key_sql("cc_rows", "t_coupon_use", "id", "type IN ('bootstrap-insert', 'insert')"),
    cte("fact_coupon_claim", f"""
SELECT id, coupon_id, user_id, CAST(get_time AS DATE) AS date_id, get_time, {_filed('get_time')} FROM cc_rows
"""),
)
COUPON_CLAIM_FACT_SQL = query(COUPON_CLAIM_FACT_FRAGMENTS, select="SELECT * FROM fact_coupon_claim")


def _stage_sql(field: str, alias: str, table: str) -> str:
    return chain(typed_changes_sql("coupon_use"), cte(table, f"""
SELECT id, coupon_id, user_id, order_id, CAST({field} AS DATE) AS date_id, {field} AS {alias}, {_filed(field)}
FROM t_coupon_use
WHERE {field} IS NOT NULL AND (type = 'bootstrap-insert' OR (type = 'update' AND map_contains(old, '{field}')))
"""))


COUPON_ORDER_FACT_SQL = query(_stage_sql("using_time", "order_time", "fact_coupon_order"),
                              select="SELECT * FROM fact_coupon_order")
COUPON_PAYMENT_FACT_SQL = query(_stage_sql("used_time", "payment_time", "fact_coupon_payment"),
                                select="SELECT * FROM fact_coupon_payment")

FAVORITE_ADD_FACT_SQL = query(
    typed_changes_sql("favor_info"),
    latest_per_key_sql("fa_rows", "t_favor_info", "id", "type IN ('bootstrap-insert', 'insert')"),
    select=f"""
SELECT id, user_id, sku_id, CAST(create_time AS DATE) AS date_id, create_time, {_filed('create_time')} FROM fa_rows
""",
)

REVIEW_FACT_SQL = query(
    typed_changes_sql("comment_info"),
    latest_per_key_sql("rv_rows", "t_comment_info", "id", "type IN ('bootstrap-insert', 'insert')"),
    select=f"""
SELECT r.id, r.user_id, r.sku_id, r.order_id, CAST(r.create_time AS DATE) AS date_id, r.create_time,
  r.appraise AS appraise_code, d.dic_name AS appraise_name, {_filed('r.create_time').replace('type', 'r.type').replace('ELSE dt', 'ELSE r.dt')}
FROM rv_rows r LEFT JOIN (SELECT dic_code, dic_name FROM base_dic WHERE parent_code = '{C.DIC_REVIEW_GRADE}') d
  ON d.dic_code = r.appraise
""",
)
