"""Dimensions built from the catalogue snapshots and the user change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from daybook import config as C
from daybook.functions.text import activity_offer_text, coupon_offer_text, mask
from daybook.functions.time import parse_business_time
from daybook.operators.lookups import decode
from daybook.reference_sql import chain, cte, query
from daybook.sources.feed import latest_change_order, latest_per_key_sql, typed_changes_sql


def sku_dimension(
    sku: DataFrame, spu: DataFrame, category: DataFrame, trademark: DataFrame, attr_value: DataFrame
) -> DataFrame:
    """One wide row per SKU: product, three category levels, brand and attributes.

    Category and brand come from the SKU itself, not its product.  Every
    lookup is a left join on a unique key, so no SKU is lost or repeated.
    Attributes are aggregated before the join (one row per SKU) and sorted
    by attribute id, value id and names, NULL first.
    """
    attrs = attr_value.groupBy("sku_id").agg(
        F.sort_array(F.collect_set(F.struct("attr_id", "value_id", "attr_name", "value_name"))).alias("attrs")
    )
    c3 = category.select(F.col("id").alias("_c3"), F.col("name").alias("category3_name"),
                         F.col("parent_id").alias("category2_id"))
    c2 = category.select(F.col("id").alias("_c2"), F.col("name").alias("category2_name"),
                         F.col("parent_id").alias("category1_id"))
    c1 = category.select(F.col("id").alias("_c1"), F.col("name").alias("category1_name"))
    s = sku.alias("s")
    return (
        s.join(spu.select(F.col("id").alias("_spu"), "spu_name"), F.col("s.spu_id") == F.col("_spu"), "left")
        .join(c3, F.col("s.category3_id") == F.col("_c3"), "left")
        .join(c2, F.col("category2_id") == F.col("_c2"), "left")
        .join(c1, F.col("category1_id") == F.col("_c1"), "left")
        .join(trademark.select(F.col("id").alias("_tm"), "tm_name"), F.col("s.tm_id") == F.col("_tm"), "left")
        .join(attrs, F.col("s.id") == attrs["sku_id"], "left")
        .select(
            F.col("s.id").alias("id"),
            F.col("s.price").cast(C.MONEY).alias("price"),
            F.col("s.sku_name").alias("sku_name"),
            F.col("s.sku_desc").alias("sku_desc"),
            F.col("s.weight").cast(C.MONEY).alias("weight"),
            F.when(F.col("s.is_sale") == "1", True).when(F.col("s.is_sale") == "0", False).alias("is_sale"),
            F.col("s.spu_id").alias("spu_id"),
            "spu_name",
            F.col("s.category3_id").alias("category3_id"),
            "category3_name",
            "category2_id",
            "category2_name",
            "category1_id",
            "category1_name",
            F.col("s.tm_id").alias("tm_id"),
            "tm_name",
            "attrs",
            parse_business_time(F.col("s.create_time")).alias("create_time"),
        )
    )


def coupon_dimension(coupon: DataFrame, dic: DataFrame) -> DataFrame:
    """One row per coupon with type and scope named and a readable offer text."""
    named = decode(coupon, "coupon_type", dic, C.DIC_COUPON_TYPE, "coupon_type_name")
    named = decode(named, "range_type", dic, C.DIC_COUPON_SCOPE, "range_type_name")
    return named.select(
        "id",
        "coupon_name",
        F.col("coupon_type").alias("coupon_type_code"),
        "coupon_type_name",
        F.col("condition_amount").cast(C.MONEY).alias("condition_amount"),
        F.col("condition_num").try_cast("bigint").alias("condition_num"),
        F.col("activity_id").try_cast("bigint").alias("activity_id"),
        F.col("benefit_amount").cast(C.MONEY).alias("benefit_amount"),
        F.col("benefit_discount").cast(C.MONEY).alias("benefit_discount"),
        coupon_offer_text(F.col("coupon_type"), F.col("condition_amount"), F.col("condition_num"),
                          F.col("benefit_amount"), F.col("benefit_discount")).alias("benefit_rule"),
        parse_business_time("create_time").alias("create_time"),
        F.col("range_type").alias("range_type_code"),
        "range_type_name",
        F.col("limit_num").try_cast("bigint").alias("limit_num"),
        F.col("taken_count").try_cast("bigint").alias("taken_count"),
        parse_business_time("start_time").alias("start_time"),
        parse_business_time("end_time").alias("end_time"),
        parse_business_time("operate_time").alias("operate_time"),
        parse_business_time("expire_time").alias("expire_time"),
    )


def activity_dimension(rule: DataFrame, activity: DataFrame, dic: DataFrame) -> DataFrame:
    """One row per promotion rule with its activity's name, dates, type name and offer text.

    ``activity_id`` is the rule's own, so a rule of an unknown activity keeps it.
    """
    info = activity.select(
        F.col("id").alias("_activity"), "activity_name", "activity_desc",
        parse_business_time("start_time").alias("start_time"),
        parse_business_time("end_time").alias("end_time"),
        parse_business_time("create_time").alias("create_time"),
    )
    r = decode(rule, "activity_type", dic, C.DIC_ACTIVITY_TYPE, "activity_type_name")
    return r.join(info, r["activity_id"] == info["_activity"], "left").select(
        F.col("id").alias("activity_rule_id"),
        "activity_id",
        "activity_name",
        F.col("activity_type").alias("activity_type_code"),
        "activity_type_name",
        "activity_desc",
        "start_time",
        "end_time",
        "create_time",
        F.col("condition_amount").cast(C.MONEY).alias("condition_amount"),
        F.col("condition_num").try_cast("bigint").alias("condition_num"),
        F.col("benefit_amount").cast(C.MONEY).alias("benefit_amount"),
        F.col("benefit_discount").cast(C.MONEY).alias("benefit_discount"),
        activity_offer_text(F.col("activity_type"), F.col("condition_amount"), F.col("condition_num"),
                            F.col("benefit_amount"), F.col("benefit_discount")).alias("benefit_rule"),
        F.col("benefit_level").cast("string").alias("benefit_level"),
    )


def date_dimension(days: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Calendar rows for every day from the first to the last in ``days`` (column ``dt``).

    Weeks are ISO weeks and Monday is day 1.  ``exceptions`` (``date_id, is_workday '1'/'0', holiday_id``) names
    holidays and worked weekend days; where it does not say, Monday to Friday are workdays.
    """
    bounds = days.agg(F.min(F.to_date("dt")).alias("a"), F.max(F.to_date("dt")).alias("b")).where(F.col("a").isNotNull())
    cal = bounds.select(F.explode(F.sequence("a", "b")).alias("date_id")).withColumn("week_day", F.weekday("date_id") + 1)
    named = exceptions.select(F.to_date("date_id").alias("date_id"), (F.col("is_workday") == "1").alias("worked"), "holiday_id")
    return cal.join(named, "date_id", "left").select(
        "date_id", F.weekofyear("date_id").alias("week_id"), "week_day", F.dayofmonth("date_id").alias("day"),
        F.month("date_id").alias("month"), F.quarter("date_id").alias("quarter"), F.year("date_id").alias("year"),
        F.coalesce("worked", F.col("week_day") <= 5).alias("is_workday"), "holiday_id",
    )


def province_dimension(province: DataFrame) -> DataFrame:
    """One row per province with area code, ISO codes and region id."""
    return province.select(
        "id", F.col("name").alias("province_name"), "area_code", "iso_code", "iso_3166_2", "region_id"
    )


USER_COLUMNS = ["id", "login_name", "nick_name", "name", "phone_num", "email", "user_level", "birthday",
                "gender", "create_time", "operate_time"]


def daily_user_changes(users: DataFrame) -> DataFrame:
    """The winning change of each user on each delivery day.

    ``users`` are typed ``user_info`` changes.  Every change type counts,
    delete included.  Ties on ``ts`` go to the greater ``operate_time``, then
    to the content.
    """
    return (
        users.groupBy("id", "dt")
        .agg(F.max_by(F.struct(*USER_COLUMNS[1:]), latest_change_order()).alias("v"))
        .select("id", "dt", "v.*")
    )


def user_version_rows(winners: DataFrame) -> DataFrame:
    """Versioned user rows from daily winners, personal fields hashed."""
    return winners.select(
        "id", "login_name", "nick_name",
        mask("name").alias("name"), mask("phone_num").alias("phone_num"), mask("email").alias("email"),
        "user_level", "birthday", "gender", "create_time", "operate_time",
        F.col("dt").alias("start_date"), "end_date",
    )


def user_history(users: DataFrame, day: str) -> DataFrame:
    """Type-2 user history as of ``day``, built in one pass.

    Equivalent to folding the days in order: each day's winning change opens
    a version on that day, and closes the previous one the day before.  The
    window is per user and holds at most one row per day, so it stays small.
    """
    winners = daily_user_changes(users.where(F.col("dt") <= F.lit(day)))
    by_user = Window.partitionBy("id").orderBy("dt")
    versions = winners.withColumn(
        "end_date",
        F.coalesce(F.date_sub(F.lead("dt").over(by_user), 1), F.lit(C.OPEN_END_DATE).cast("date")),
    )
    return user_version_rows(versions)


def fold_user_history(previous: DataFrame | None, changes_of_day: DataFrame, day: str) -> DataFrame:
    """Advance the user history by one day: the day's winners open versions,
    the versions they replace end the day before, everything else carries on."""
    winners = daily_user_changes(changes_of_day).withColumn("end_date", F.lit(C.OPEN_END_DATE).cast("date"))
    opened = user_version_rows(winners)
    if previous is None:
        return opened
    changed = opened.select(F.col("id").alias("_changed"))
    closes = (F.col("end_date") == F.lit(C.OPEN_END_DATE).cast("date")) & F.col("_changed").isNotNull()
    carried = (
        previous.join(changed, previous["id"] == changed["_changed"], "left")
        .withColumn("end_date", F.when(closes, F.lit(C.shift(day, -1)).cast("date")).otherwise(F.col("end_date")))
        .drop("_changed")
    )
    return carried.unionByName(opened)


def user_versions_as_of(history: DataFrame, day: str) -> DataFrame:
    """Each user's version valid on ``day`` (``start_date <= day <= end_date``)."""
    d = F.lit(day).cast("date")
    return history.where((F.col("start_date") <= d) & (F.col("end_date") >= d))


# ---- reference SQL (DuckDB) ----------------------------------------------------------------

def _parse_sql(col: str) -> str:
    return f"try_strptime({col}, '%Y-%m-%d %H:%M:%S')"


def _money_sql(col: str) -> str:
    return f"printf('%.2f', CAST({col} AS DECIMAL(18,2)))"


def _tenths_sql(col: str) -> str:
    return _money_sql(f"10 * (1 - CAST({col} AS DECIMAL(16,2)))")


SKU_DIMENSION_FRAGMENTS = chain(cte("dim_sku", f"""
SELECT s.id, CAST(s.price AS DECIMAL(16,2)) AS price, s.sku_name, s.sku_desc,
  CAST(s.weight AS DECIMAL(16,2)) AS weight,
  CASE s.is_sale WHEN '1' THEN true WHEN '0' THEN false END AS is_sale, s.spu_id, p.spu_name,
  s.category3_id, c3.name AS category3_name, c3.parent_id AS category2_id, c2.name AS category2_name,
  c2.parent_id AS category1_id, c1.name AS category1_name, s.tm_id, t.tm_name, a.attrs,
  {_parse_sql('s.create_time')} AS create_time
FROM sku_info s
LEFT JOIN spu_info p ON p.id = s.spu_id
LEFT JOIN base_category c3 ON c3.id = s.category3_id
LEFT JOIN base_category c2 ON c2.id = c3.parent_id
LEFT JOIN base_category c1 ON c1.id = c2.parent_id
LEFT JOIN base_trademark t ON t.id = s.tm_id
LEFT JOIN (
  SELECT sku_id, list({{'attr_id': attr_id, 'value_id': value_id, 'attr_name': attr_name, 'value_name': value_name}}
    ORDER BY attr_id NULLS FIRST, value_id NULLS FIRST, attr_name NULLS FIRST, value_name NULLS FIRST) AS attrs
  FROM (SELECT DISTINCT sku_id, attr_id, value_id, attr_name, value_name FROM sku_attr_value) GROUP BY sku_id
) a ON a.sku_id = s.id
"""))
SKU_DIMENSION_SQL = query(SKU_DIMENSION_FRAGMENTS, select="SELECT * FROM dim_sku")

COUPON_DIMENSION_FRAGMENTS = chain(cte("dim_coupon", f"""
SELECT c.id, c.coupon_name, c.coupon_type AS coupon_type_code, t.dic_name AS coupon_type_name,
  CAST(c.condition_amount AS DECIMAL(16,2)) AS condition_amount, TRY_CAST(c.condition_num AS BIGINT) AS condition_num,
  TRY_CAST(c.activity_id AS BIGINT) AS activity_id, CAST(c.benefit_amount AS DECIMAL(16,2)) AS benefit_amount,
  CAST(c.benefit_discount AS DECIMAL(16,2)) AS benefit_discount,
  CASE c.coupon_type
    WHEN '{C.COUPON_SPEND_SAVE}' THEN '满' || {_money_sql('c.condition_amount')} || '元减' || {_money_sql('c.benefit_amount')} || '元'
    WHEN '{C.COUPON_MULTI_BUY}' THEN '满' || CAST(TRY_CAST(c.condition_num AS BIGINT) AS VARCHAR) || '件打' || {_tenths_sql('c.benefit_discount')} || '折'
    WHEN '{C.COUPON_CASH_OFF}' THEN '减' || {_money_sql('c.benefit_amount')} || '元'
  END AS benefit_rule,
  {_parse_sql('c.create_time')} AS create_time, c.range_type AS range_type_code, r.dic_name AS range_type_name,
  TRY_CAST(c.limit_num AS BIGINT) AS limit_num, TRY_CAST(c.taken_count AS BIGINT) AS taken_count,
  {_parse_sql('c.start_time')} AS start_time, {_parse_sql('c.end_time')} AS end_time,
  {_parse_sql('c.operate_time')} AS operate_time, {_parse_sql('c.expire_time')} AS expire_time
FROM coupon_info c
LEFT JOIN base_dic t ON t.dic_code = c.coupon_type AND t.parent_code = '{C.DIC_COUPON_TYPE}'
LEFT JOIN base_dic r ON r.dic_code = c.range_type AND r.parent_code = '{C.DIC_COUPON_SCOPE}'
"""))
COUPON_DIMENSION_SQL = query(COUPON_DIMENSION_FRAGMENTS, select="SELECT * FROM dim_coupon")

ACTIVITY_DIMENSION_FRAGMENTS = chain(cte("dim_activity", f"""
SELECT r.id AS activity_rule_id, r.activity_id, a.activity_name, r.activity_type AS activity_type_code,
  d.dic_name AS activity_type_name, a.activity_desc, {_parse_sql('a.start_time')} AS start_time,
  {_parse_sql('a.end_time')} AS end_time, {_parse_sql('a.create_time')} AS create_time,
  CAST(r.condition_amount AS DECIMAL(16,2)) AS condition_amount, TRY_CAST(r.condition_num AS BIGINT) AS condition_num,
  CAST(r.benefit_amount AS DECIMAL(16,2)) AS benefit_amount, CAST(r.benefit_discount AS DECIMAL(16,2)) AS benefit_discount,
  CASE r.activity_type
    WHEN '{C.ACTIVITY_SPEND_SAVE}' THEN '满' || {_money_sql('r.condition_amount')} || '元减' || {_money_sql('r.benefit_amount')} || '元'
    WHEN '{C.ACTIVITY_MULTI_BUY}' THEN '满' || CAST(TRY_CAST(r.condition_num AS BIGINT) AS VARCHAR) || '件打' || {_tenths_sql('r.benefit_discount')} || '折'
    WHEN '{C.ACTIVITY_FLAT_DISCOUNT}' THEN '打' || {_tenths_sql('r.benefit_discount')} || '折'
  END AS benefit_rule,
  CAST(r.benefit_level AS VARCHAR) AS benefit_level
FROM activity_rule r
LEFT JOIN activity_info a ON a.id = r.activity_id
LEFT JOIN base_dic d ON d.dic_code = r.activity_type AND d.parent_code = '{C.DIC_ACTIVITY_TYPE}'
"""))
ACTIVITY_DIMENSION_SQL = query(ACTIVITY_DIMENSION_FRAGMENTS, select="SELECT * FROM dim_activity")

PROVINCE_DIMENSION_FRAGMENTS = chain(cte("dim_province", """
SELECT id, name AS province_name, area_code, iso_code, iso_3166_2, region_id FROM base_province
"""))
PROVINCE_DIMENSION_SQL = query(PROVINCE_DIMENSION_FRAGMENTS, select="SELECT * FROM dim_province")

USER_HISTORY_FRAGMENTS = chain(
    typed_changes_sql("user_info"),
    latest_per_key_sql("uh_daily", "t_user_info", "id, dt"),
    cte("dim_user_history", f"""
SELECT id, login_name, nick_name, md5(name) AS name, md5(phone_num) AS phone_num, md5(email) AS email, user_level,
  birthday, gender, create_time, operate_time, dt AS start_date,
  coalesce(CAST(lead(dt) OVER (PARTITION BY id ORDER BY dt) - INTERVAL 1 DAY AS DATE), DATE '{C.OPEN_END_DATE}') AS end_date
FROM uh_daily
"""),
)
USER_HISTORY_SQL = query(USER_HISTORY_FRAGMENTS, select="SELECT * FROM dim_user_history")
