"""App clickstream facts: page views with sessions, launches, actions, impressions, errors,
logins and registrations.

All of them start from the distinct log records (a record delivered twice
counts once); the log is parsed once and shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import config as C
from daybook.functions.time import business_time
from daybook.operators.cdc import filing_day, of_type, one_per_key
from daybook.operators.lookups import province_by_area
from daybook.operators.sessions import session_ids
from daybook.reference_sql import chain, cte, query
from daybook.sources.feed import latest_per_key_sql, typed_changes_sql

DEVICE = ["province_id", "brand", "channel", "is_new", "model", "mid_id", "operate_system", "user_id",
          "version_code"]
PAGE = ["during_time", "page_item", "page_item_type", "last_page_id", "page_id", "source_type"]
WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def distinct_records(app_log: DataFrame) -> DataFrame:
    """Log records with identical rows (nested parts included) counted once."""
    return app_log.distinct()


def with_device(records: DataFrame, province: DataFrame) -> DataFrame:
    """Spread ``common`` into device columns and place the record by its area code."""
    c = F.col("common")
    out = records.select(
        "*",
        c["ba"].alias("brand"), c["ch"].alias("channel"), c["is_new"].alias("is_new"), c["md"].alias("model"),
        c["mid"].alias("mid_id"), c["os"].alias("operate_system"), c["uid"].alias("user_id"),
        c["vc"].alias("version_code"),
    )
    return province_by_area(out, out["common"]["ar"], province)


def _page_columns() -> list:
    p = F.col("page")
    return [p["during_time"].alias("during_time"), p["item"].alias("page_item"),
            p["item_type"].alias("page_item_type"), p["last_page_id"].alias("last_page_id"),
            p["page_id"].alias("page_id"), p["source_type"].alias("source_type")]


def page_view_fact(records: DataFrame, province: DataFrame) -> DataFrame:
    """Every page view with device, place, business time and session.

    A view with no previous page opens a session; the id is
    ``<device>-<opening ts>`` within the device and delivery day.
    """
    views = with_device(records.where(F.col("page").isNotNull()), province).select(
        *DEVICE, *_page_columns(), "ts", F.to_date("dt").alias("dt")
    )
    views = session_ids(views, "mid_id", "dt", "ts", F.col("last_page_id").isNull())
    view_time = business_time(F.col("ts"))
    return views.select(
        "province_id", "brand", "channel", "is_new", "model", "mid_id", "operate_system", "user_id",
        "version_code", "page_item", "page_item_type", "last_page_id", "page_id", "source_type",
        F.to_date(view_time).alias("date_id"), view_time.alias("view_time"), "session_id", "during_time", "dt",
    )


def start_fact(records: DataFrame, province: DataFrame) -> DataFrame:
    """One row per app launch with device, place, entry and timings."""
    s = F.col("start")
    launches = with_device(records.where(s.isNotNull()), province)
    t = business_time(F.col("ts"))
    return launches.select(
        *DEVICE, s["entry"].alias("entry"), s["open_ad_id"].alias("open_ad_id"), F.to_date(t).alias("date_id"),
        t.alias("start_time"), s["loading_time"].alias("loading_time_ms"), s["open_ad_ms"].alias("open_ad_ms"),
        s["open_ad_skip_ms"].alias("open_ad_skip_ms"), F.to_date("dt").alias("dt"),
    )


def action_fact(records: DataFrame, province: DataFrame) -> DataFrame:
    """One row per action on a page, timed by the action itself."""
    views = with_device(records.where(F.col("page").isNotNull()), province)
    acts = views.select(*DEVICE, *_page_columns(), F.explode("actions").alias("a"), "dt")
    t = business_time(F.col("a.ts"))
    return acts.select(
        *DEVICE, *PAGE, F.col("a.action_id").alias("action_id"), F.col("a.item").alias("action_item"),
        F.col("a.item_type").alias("action_item_type"), F.to_date(t).alias("date_id"), t.alias("action_time"),
        F.to_date("dt").alias("dt"),
    )


def _whole_number(text) -> F.Column:
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def display_fact(records: DataFrame, province: DataFrame) -> DataFrame:
    """One row per product shown on a page, with slot order and position."""
    views = with_device(records.where(F.col("page").isNotNull()), province)
    shown = views.select(*DEVICE, *_page_columns(), F.explode("displays").alias("d"), "ts", "dt")
    t = business_time(F.col("ts"))
    return shown.select(
        *DEVICE, *PAGE, F.to_date(t).alias("date_id"), t.alias("display_time"),
        F.col("d.display_type").alias("display_type"), F.col("d.item").alias("display_item"),
        F.col("d.item_type").alias("display_item_type"), _whole_number(F.col("d.order")).alias("display_order"),
        _whole_number(F.col("d.pos_id")).alias("display_pos_id"), F.to_date("dt").alias("dt"),
    )


def error_fact(records: DataFrame, province: DataFrame) -> DataFrame:
    """Every record carrying a client error, with its page or launch context and raw lists."""
    errs = with_device(records.where(F.col("err").isNotNull()), province)
    p, s = F.col("page"), F.col("start")
    t = business_time(F.col("ts"))
    return errs.select(
        *DEVICE, p["item"].alias("page_item"), p["item_type"].alias("page_item_type"),
        p["last_page_id"].alias("last_page_id"), p["page_id"].alias("page_id"),
        p["source_type"].alias("source_type"), s["entry"].alias("entry"), s["loading_time"].alias("loading_time"),
        s["open_ad_id"].alias("open_ad_id"), s["open_ad_ms"].alias("open_ad_ms"),
        s["open_ad_skip_ms"].alias("open_ad_skip_ms"), "actions", "displays", F.to_date(t).alias("date_id"),
        t.alias("error_time"), F.col("err.error_code").alias("error_code"), F.col("err.msg").alias("error_msg"),
        F.to_date("dt").alias("dt"),
    )


LOGIN_DEVICE = ["channel", "province_id", "version_code", "mid_id", "brand", "model", "operate_system"]


def login_fact(page_views: DataFrame) -> DataFrame:
    """The first signed-in view of each session is a login.

    Sessions come from the page-view fact, built before anonymous views are
    dropped.  An aggregate (not a window) picks the first view, so a very
    long session is reduced map-side.
    """
    signed_in = page_views.where(F.col("user_id").isNotNull())
    first = signed_in.groupBy("dt", F.col("mid_id").alias("_mid"), "session_id").agg(
        F.min(F.struct("view_time", "user_id", "page_id", *[c for c in LOGIN_DEVICE if c != "mid_id"])).alias("f")
    )
    return first.select(
        F.col("f.user_id").alias("user_id"), F.to_date("f.view_time").alias("date_id"),
        F.col("f.view_time").alias("login_time"), F.col("f.channel").alias("channel"),
        F.col("f.province_id").alias("province_id"), F.col("f.version_code").alias("version_code"),
        F.col("_mid").alias("mid_id"), F.col("f.brand").alias("brand"), F.col("f.model").alias("model"),
        F.col("f.operate_system").alias("operate_system"), "dt",
    )


def registration_fact(users: DataFrame, records: DataFrame, province: DataFrame) -> DataFrame:
    """One row per new user, with the device of their sign-up page view that day, if any.

    Several sign-up views never multiply a user: the earliest is taken.
    """
    new_users = one_per_key(of_type(users, *C.INSERT_TYPES), "id").select(
        F.col("id").alias("user_id"), "create_time", F.to_date("create_time").alias("date_id"),
        filing_day(F.col("create_time")).alias("dt"),
    )
    signups = with_device(
        records.where(F.col("page.page_id") == C.PAGE_REGISTER).where(F.col("common.uid").isNotNull()), province
    )
    first = signups.groupBy(F.to_date("dt").alias("_dt"), F.col("user_id").alias("_uid")).agg(
        F.min(F.struct("ts", "mid_id", *[c for c in LOGIN_DEVICE if c != "mid_id"])).alias("f")
    )
    out = new_users.join(
        first, (new_users["dt"] == first["_dt"]) & (new_users["user_id"].cast("string") == first["_uid"]), "left"
    )
    return out.select(
        "user_id", "date_id", "create_time", *[F.col(f"f.{c}").alias(c) for c in LOGIN_DEVICE], "dt",
    )


# ---- reference SQL (DuckDB) ----------------------------------------------------------------

_WALL = "epoch_ms(ts) + INTERVAL 8 HOUR"
_DEVICE_SQL = ("p.province_id, common.ba AS brand, common.ch AS channel, common.is_new AS is_new, "
               "common.md AS model, common.mid AS mid_id, common.os AS operate_system, common.uid AS user_id, "
               "common.vc AS version_code")
_PAGE_SQL = ("page.during_time AS during_time, page.item AS page_item, page.item_type AS page_item_type, "
             "page.last_page_id AS last_page_id, page.page_id AS page_id, page.source_type AS source_type")

LOG_RECORDS_SQL = chain(
    cte("log_records", "SELECT DISTINCT * FROM app_log"),
    cte("area_province", "SELECT area_code, min(id) AS province_id FROM base_province "
                         "WHERE area_code IS NOT NULL GROUP BY area_code"),
    cte("log_placed", "SELECT r.*, p.province_id AS province_id FROM log_records r "
                      "LEFT JOIN area_province p ON p.area_code = r.common.ar"),
)

PAGE_VIEW_FACT_FRAGMENTS = chain(LOG_RECORDS_SQL, cte("pv_rows", f"""
SELECT {_DEVICE_SQL.replace('p.province_id', 'province_id')}, {_PAGE_SQL}, ts, CAST(dt AS DATE) AS dt,
  {_WALL} AS view_time,
  common.mid || '-' || CAST(max(CASE WHEN page.last_page_id IS NULL THEN ts END) OVER (
    PARTITION BY common.mid, dt ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS VARCHAR) AS session_id
FROM log_placed WHERE page IS NOT NULL
"""), cte("fact_page_view", """
SELECT province_id, brand, channel, is_new, model, mid_id, operate_system, user_id, version_code, page_item,
  page_item_type, last_page_id, page_id, source_type, CAST(view_time AS DATE) AS date_id, view_time, session_id,
  during_time, dt
FROM pv_rows
"""))
PAGE_VIEW_FACT_SQL = query(PAGE_VIEW_FACT_FRAGMENTS, select="SELECT * FROM fact_page_view")

START_FACT_SQL = query(LOG_RECORDS_SQL, select=f"""
SELECT {_DEVICE_SQL.replace('p.province_id', 'province_id')}, start.entry AS entry, start.open_ad_id AS open_ad_id,
  CAST({_WALL} AS DATE) AS date_id, {_WALL} AS start_time, start.loading_time AS loading_time_ms,
  start.open_ad_ms AS open_ad_ms, start.open_ad_skip_ms AS open_ad_skip_ms, CAST(dt AS DATE) AS dt
FROM log_placed WHERE start IS NOT NULL
""")

ACTION_FACT_SQL = query(LOG_RECORDS_SQL, cte("act_rows", "SELECT *, unnest(actions) AS a FROM log_placed "
                                                         "WHERE page IS NOT NULL"), select=f"""
SELECT {_DEVICE_SQL.replace('p.province_id', 'province_id')}, {_PAGE_SQL}, a.action_id AS action_id,
  a.item AS action_item, a.item_type AS action_item_type,
  CAST(epoch_ms(a.ts) + INTERVAL 8 HOUR AS DATE) AS date_id, epoch_ms(a.ts) + INTERVAL 8 HOUR AS action_time,
  CAST(dt AS DATE) AS dt
FROM act_rows
""")

DISPLAY_FACT_SQL = query(LOG_RECORDS_SQL, cte("disp_rows", "SELECT *, unnest(displays) AS d FROM log_placed "
                                                           "WHERE page IS NOT NULL"), select=f"""
SELECT {_DEVICE_SQL.replace('p.province_id', 'province_id')}, {_PAGE_SQL}, CAST({_WALL} AS DATE) AS date_id,
  {_WALL} AS display_time, d.display_type AS display_type, d.item AS display_item,
  d.item_type AS display_item_type,
  CASE WHEN regexp_full_match(d."order", '[+-]?[0-9]+') THEN TRY_CAST(d."order" AS BIGINT) END AS display_order,
  CASE WHEN regexp_full_match(d.pos_id, '[+-]?[0-9]+') THEN TRY_CAST(d.pos_id AS BIGINT) END AS display_pos_id,
  CAST(dt AS DATE) AS dt
FROM disp_rows
""")

ERROR_FACT_SQL = query(LOG_RECORDS_SQL, select=f"""
SELECT {_DEVICE_SQL.replace('p.province_id', 'province_id')}, page.item AS page_item, page.item_type AS page_item_type,
  page.last_page_id AS last_page_id, page.page_id AS page_id, page.source_type AS source_type,
  start.entry AS entry, start.loading_time AS loading_time, start.open_ad_id AS open_ad_id,
  start.open_ad_ms AS open_ad_ms, start.open_ad_skip_ms AS open_ad_skip_ms, actions, displays,
  CAST({_WALL} AS DATE) AS date_id, {_WALL} AS error_time, err.error_code AS error_code, err.msg AS error_msg,
  CAST(dt AS DATE) AS dt
FROM log_placed WHERE err IS NOT NULL
""")

LOGIN_FACT_FRAGMENTS = chain(PAGE_VIEW_FACT_FRAGMENTS, cte("login_ranked", """
SELECT *, row_number() OVER (PARTITION BY dt, mid_id, session_id ORDER BY view_time, user_id, page_id) AS rn
FROM fact_page_view WHERE user_id IS NOT NULL
"""), cte("fact_login", """
SELECT user_id, CAST(view_time AS DATE) AS date_id, view_time AS login_time, channel, province_id, version_code,
  mid_id, brand, model, operate_system, dt
FROM login_ranked WHERE rn = 1
"""))
LOGIN_FACT_SQL = query(LOGIN_FACT_FRAGMENTS, select="SELECT * FROM fact_login")

REGISTRATION_FACT_FRAGMENTS = chain(
    LOG_RECORDS_SQL, typed_changes_sql("user_info"),
    latest_per_key_sql("reg_users", "t_user_info", "id", "type IN ('bootstrap-insert', 'insert')"),
    cte("reg_views", f"""
SELECT * FROM (
  SELECT CAST(dt AS DATE) AS vdt, common.uid AS uid, {_DEVICE_SQL.replace('p.province_id', 'province_id')},
    row_number() OVER (PARTITION BY dt, common.uid ORDER BY ts, common.mid) AS rn
  FROM log_placed WHERE page.page_id = 'register' AND common.uid IS NOT NULL
) WHERE rn = 1
"""),
    cte("fact_registration", """
SELECT u.id AS user_id, CAST(u.create_time AS DATE) AS date_id, u.create_time, v.channel, v.province_id,
  v.version_code, v.mid_id, v.brand, v.model, v.operate_system,
  CASE WHEN u.type = 'bootstrap-insert' THEN CAST(u.create_time AS DATE) ELSE u.dt END AS dt
FROM reg_users u LEFT JOIN reg_views v
  ON v.vdt = (CASE WHEN u.type = 'bootstrap-insert' THEN CAST(u.create_time AS DATE) ELSE u.dt END)
  AND v.uid = CAST(u.id AS VARCHAR)
"""),
)
REGISTRATION_FACT_SQL = query(REGISTRATION_FACT_FRAGMENTS, select="SELECT * FROM fact_registration")
