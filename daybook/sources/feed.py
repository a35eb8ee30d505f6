"""The database change feed: validation, de-duplication and typed per-source views.

A feed row carries ``source`` (the table it changed), ``type``, ``ts`` (epoch
seconds), ``data`` (the whole row after the change, text values), ``old``
(prior values of the changed columns, updates only) and ``dt`` (the business
day of the delivery it arrived in).

A row is *loaded* when its type is a real change and ``data`` has an id; a
loaded row is *valid* when every money, count and time field in ``data``
parses.  Identical rows are one row.  Everything downstream reads the
distinct valid rows through :func:`typed_changes`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook import config as C
from daybook.reference_sql import chain, cte, query
from daybook.functions.text import key_value_text
from daybook.functions.time import is_business_time_text, parse_business_time
from daybook.operators.repeats import distinct_rows

DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
COUNT_FIELDS = ("sku_num", "refund_num")
UNCHECKED_TIME_FIELDS = ("refundable_time",)

_ID, _MONEY, _LONG, _TIME, _TEXT = "bigint", C.MONEY, "bigint", "timestamp_ntz", "string"

# Declared fields of ``data`` per source table, in source order, with their types.
SOURCE_FIELDS: dict[str, list[tuple[str, str]]] = {
    "cart_info": [
        ("id", _ID), ("user_id", _ID), ("sku_id", _ID), ("cart_price", _MONEY), ("sku_num", _LONG),
        ("img_url", _TEXT), ("sku_name", _TEXT), ("is_checked", _TEXT), ("create_time", _TIME),
        ("operate_time", _TIME), ("is_ordered", _TEXT), ("order_time", _TIME), ("source_type", _TEXT),
        ("source_id", _ID),
    ],
    "comment_info": [
        ("id", _ID), ("user_id", _ID), ("nick_name", _TEXT), ("head_img", _TEXT), ("sku_id", _ID),
        ("spu_id", _ID), ("order_id", _ID), ("appraise", _TEXT), ("comment_txt", _TEXT),
        ("create_time", _TIME), ("operate_time", _TIME),
    ],
    "coupon_use": [
        ("id", _ID), ("coupon_id", _ID), ("user_id", _ID), ("order_id", _ID), ("coupon_status", _TEXT),
        ("get_time", _TIME), ("using_time", _TIME), ("used_time", _TIME), ("expire_time", _TIME),
    ],
    "favor_info": [
        ("id", _ID), ("user_id", _ID), ("sku_id", _ID), ("spu_id", _ID), ("is_cancel", _TEXT),
        ("create_time", _TIME), ("cancel_time", _TIME),
    ],
    "order_detail": [
        ("id", _ID), ("order_id", _ID), ("sku_id", _ID), ("sku_name", _TEXT), ("img_url", _TEXT),
        ("order_price", _MONEY), ("sku_num", _LONG), ("create_time", _TIME), ("source_type", _TEXT),
        ("source_id", _ID), ("split_total_amount", _MONEY), ("split_activity_amount", _MONEY),
        ("split_coupon_amount", _MONEY),
    ],
    "order_detail_activity": [
        ("id", _ID), ("order_id", _ID), ("order_detail_id", _ID), ("activity_id", _ID),
        ("activity_rule_id", _ID), ("sku_id", _ID), ("create_time", _TIME),
    ],
    "order_detail_coupon": [
        ("id", _ID), ("order_id", _ID), ("order_detail_id", _ID), ("coupon_id", _ID),
        ("coupon_use_id", _ID), ("sku_id", _ID), ("create_time", _TIME),
    ],
    "order_info": [
        ("id", _ID), ("consignee", _TEXT), ("consignee_tel", _TEXT), ("total_amount", _MONEY),
        ("order_status", _TEXT), ("user_id", _ID), ("payment_way", _TEXT), ("delivery_address", _TEXT),
        ("order_comment", _TEXT), ("out_trade_no", _TEXT), ("trade_body", _TEXT), ("create_time", _TIME),
        ("operate_time", _TIME), ("expire_time", _TIME), ("process_status", _TEXT), ("tracking_no", _TEXT),
        ("parent_order_id", _ID), ("img_url", _TEXT), ("province_id", _ID),
        ("activity_reduce_amount", _MONEY), ("coupon_reduce_amount", _MONEY),
        ("original_total_amount", _MONEY), ("freight_fee", _MONEY), ("freight_fee_reduce", _MONEY),
        ("refundable_time", _TEXT),
    ],
    "order_refund_info": [
        ("id", _ID), ("user_id", _ID), ("order_id", _ID), ("sku_id", _ID), ("refund_type", _TEXT),
        ("refund_num", _LONG), ("refund_amount", _MONEY), ("refund_reason_type", _TEXT),
        ("refund_reason_txt", _TEXT), ("refund_status", _TEXT), ("create_time", _TIME),
    ],
    "order_status_log": [
        ("id", _ID), ("order_id", _ID), ("order_status", _TEXT), ("operate_time", _TIME),
    ],
    "payment_info": [
        ("id", _ID), ("out_trade_no", _TEXT), ("order_id", _ID), ("user_id", _ID), ("payment_type", _TEXT),
        ("trade_no", _TEXT), ("total_amount", _MONEY), ("subject", _TEXT), ("payment_status", _TEXT),
        ("create_time", _TIME), ("callback_time", _TIME), ("callback_content", _TEXT),
    ],
    "refund_payment": [
        ("id", _ID), ("out_trade_no", _TEXT), ("order_id", _ID), ("sku_id", _ID), ("payment_type", _TEXT),
        ("trade_no", _TEXT), ("total_amount", _MONEY), ("subject", _TEXT), ("refund_status", _TEXT),
        ("create_time", _TIME), ("callback_time", _TIME), ("callback_content", _TEXT),
    ],
    "user_info": [
        ("id", _ID), ("login_name", _TEXT), ("nick_name", _TEXT), ("passwd", _TEXT), ("name", _TEXT),
        ("phone_num", _TEXT), ("email", _TEXT), ("head_img", _TEXT), ("user_level", _TEXT),
        ("birthday", _TEXT), ("gender", _TEXT), ("create_time", _TIME), ("operate_time", _TIME),
        ("status", _TEXT),
    ],
}


def _is_money_field(k: Column) -> Column:
    return k.endswith("_amount") | k.endswith("_price") | k.isin("freight_fee", "freight_fee_reduce")


def _is_time_field(k: Column) -> Column:
    return k.endswith("_time") & ~k.isin(*UNCHECKED_TIME_FIELDS)


def _entry_is_bad(k: Column, v: Column) -> Column:
    """The validity rule for one ``data`` entry, decided by the field's name."""
    return v.isNotNull() & (
        (_is_money_field(k) & ~v.rlike(DECIMAL_TEXT))
        | (k.isin(*COUNT_FIELDS) & ~v.rlike(INTEGER_TEXT))
        | (_is_time_field(k) & ~is_business_time_text(v))
    )


def failing_fields(data: Column | str = "data") -> Column:
    """Sorted names of the ``data`` fields whose non-NULL value does not parse.

    The rule depends only on a field's name: money fields (``*_amount``,
    ``*_price``, freight) must be decimal numbers, counts whole numbers, and
    ``*_time`` fields (except ``refundable_time``) real ``yyyy-MM-dd HH:mm:ss``
    times.
    """
    d = F.col(data) if isinstance(data, str) else data
    return F.sort_array(F.map_keys(F.map_filter(d, _entry_is_bad)))


def loaded_rows(feed: DataFrame) -> DataFrame:
    """Real changes with an id; start and complete markers of a bootstrap are dropped."""
    return feed.where(F.col("type").isin(*C.LOADED_TYPES) & F.col("data")["id"].isNotNull())


def with_row_identity(feed: DataFrame) -> DataFrame:
    """Add order-independent, comparable copies of the two maps.

    Maps cannot be grouped or compared in Spark; their sorted entry arrays can,
    and two rows are equal exactly when all six columns agree.
    """
    return feed.withColumn("_data_entries", F.sort_array(F.map_entries("data"))).withColumn(
        "_old_entries", F.sort_array(F.map_entries("old"))
    )


ROW_IDENTITY = ["source", "type", "ts", "dt", "_data_entries", "_old_entries"]


def distinct_loaded(feed: DataFrame) -> DataFrame:
    """Distinct loaded rows with ``copies`` (deliveries of the row) and ``bad_fields``."""
    keyed = with_row_identity(loaded_rows(feed))
    # The grouping key holds the whole row, so the maps are rebuilt from it and
    # the aggregate keeps only a count (a hash aggregate, no map in its buffer).
    return _checked(keyed.groupBy(*ROW_IDENTITY).agg(F.count(F.lit(1)).alias("copies")))


def distinct_loaded_in_place(feed: DataFrame) -> DataFrame:
    """The same without ``copies``, for many days of stored files: only rows that are repeated are shuffled."""
    return _checked(distinct_rows(with_row_identity(loaded_rows(feed)).select(*ROW_IDENTITY)))


def _checked(distinct: DataFrame) -> DataFrame:
    """Rebuild the maps from their entries and name the fields that do not parse."""
    return (
        distinct.withColumn("data", F.map_from_entries("_data_entries"))
        .withColumn("old", F.map_from_entries("_old_entries"))
        .withColumn("bad_fields", failing_fields("data"))
        .drop("_data_entries", "_old_entries")
    )


def valid_changes(feed: DataFrame) -> DataFrame:
    """The distinct valid feed rows: ``source, type, ts, data, old, dt``."""
    return (
        distinct_loaded(feed)
        .where(F.size("bad_fields") == 0)
        .select("source", "type", "ts", "data", "old", "dt")
    )


def valid_rows(feed: DataFrame) -> DataFrame:
    """Valid loaded feed rows with repeated deliveries kept: ``source, type, ts, data, old, dt``.

    Validity depends only on a row's content, so repeated copies are all valid
    or all not.  Where repeats cannot change the result (the winning change
    per key), this avoids the full-row distinct and its shuffle of the feed.
    """
    return (
        loaded_rows(feed)
        .where(F.size(failing_fields("data")) == 0)
        .select("source", "type", "ts", "data", "old", "dt")
    )


def quarantined_changes(feed: DataFrame) -> DataFrame:
    """Distinct loaded rows that do not parse, with the first failing field."""
    return (
        distinct_loaded(feed)
        .where(F.size("bad_fields") > 0)
        .select("source", "type", "ts", "data", "old", "dt",
                F.col("bad_fields")[0].alias("failing_field"), "bad_fields")
    )


def load_summary(feed: DataFrame) -> DataFrame:
    """Per source, delivery day and type: distinct valid rows, quarantined rows, repeats."""
    return summary_of(distinct_loaded(feed))


def summary_of(distinct: DataFrame) -> DataFrame:
    """The same of rows that :func:`distinct_loaded` gave."""
    return (
        distinct
        .groupBy("source", "dt", "type")
        .agg(
            F.count_if(F.size("bad_fields") == 0).alias("rows"),
            F.count_if(F.size("bad_fields") > 0).alias("quarantined"),
            F.sum(F.col("copies") - 1).cast("bigint").alias("repeats"),
        )
    )


def typed_field(name: str, kind: str, data: Column | str = "data") -> Column:
    """One field of ``data`` converted to its declared type (bad text gives NULL)."""
    d = F.col(data) if isinstance(data, str) else data
    raw = d[name]
    if kind == "timestamp_ntz":
        return parse_business_time(raw).alias(name)
    if kind == "string":
        return raw.alias(name)
    return raw.try_cast(kind).alias(name)


def typed_changes(changes: DataFrame, source: str) -> DataFrame:
    """The valid changes of one source table with ``data`` spread into typed columns.

    Keeps the envelope as ``type, ts, dt`` (``dt`` as a date), the raw ``data``
    and ``old`` maps (for change detection), and one column per declared field.
    """
    fields = SOURCE_FIELDS[source]
    return changes.where(F.col("source") == source).select(
        "type",
        "ts",
        F.to_date("dt").alias("dt"),
        "data",
        "old",
        *[typed_field(name, kind) for name, kind in fields],
    )


def latest_change_order(ts: Column | str = "ts", data: Column | str = "data") -> Column:
    """Ordering of two changes of one key: ``ts``, then ``operate_time`` (NULL lowest),
    then the content as sorted ``k=v`` text, then the type."""
    t = F.col(ts) if isinstance(ts, str) else ts
    d = F.col(data) if isinstance(data, str) else data
    op = d["operate_time"]
    return F.struct(
        t.alias("ts"),
        op.isNotNull().alias("has_operate_time"),
        op.alias("operate_time"),
        key_value_text(d).alias("content"),
        F.col("type").alias("type"),
    )


def current_state(changes: DataFrame, day: str | None = None) -> DataFrame:
    """Current state of every source table: the winning change per source and id.

    The winner is the greatest :func:`latest_change_order`, whatever its
    delivery day; deleted rows are gone.  ``max_by`` is an aggregate, so a key
    with very many changes is combined map-side before the shuffle.  Repeated
    copies of a change give the same winner, so ``changes`` may be either
    :func:`valid_changes` or :func:`valid_rows`.
    """
    rows = changes if day is None else changes.where(F.col("dt") <= F.lit(day))
    winners = rows.groupBy("source", F.col("data")["id"].alias("id")).agg(
        F.max_by(F.struct("type", "ts", "data"), latest_change_order()).alias("w")
    )
    return winners.where(F.col("w.type") != C.DELETE).select(
        "source", "id", F.col("w.type").alias("last_type"), F.col("w.ts").alias("ts"), F.col("w.data").alias("row")
    )


# ---- reference SQL (DuckDB) --------------------------------------------------------------

# Distinct valid feed rows: the definition every fact builds on.
VALID_CHANGES_SQL = chain(
    cte("feed_loaded", """
SELECT source, type, ts, data, old, dt FROM db_feed
WHERE type IN ('bootstrap-insert', 'insert', 'update', 'delete') AND data['id'] IS NOT NULL
"""),
    cte("feed_distinct", """
SELECT source, type, ts, data, old, dt, count(*) AS copies,
  len(list_filter(map_entries(data), lambda e: e.value IS NOT NULL AND (
    ((suffix(e.key, '_amount') OR suffix(e.key, '_price') OR e.key IN ('freight_fee', 'freight_fee_reduce'))
      AND NOT regexp_full_match(e.value, '[+-]?[0-9]+([.][0-9]+)?'))
    OR (e.key IN ('sku_num', 'refund_num') AND NOT regexp_full_match(e.value, '[+-]?[0-9]+'))
    OR (suffix(e.key, '_time') AND e.key <> 'refundable_time'
      AND NOT coalesce(regexp_full_match(e.value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
               AND try_strptime(e.value, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))
  ))) AS bad
FROM feed_loaded GROUP BY ALL
"""),
    cte("feed_valid", "SELECT source, type, ts, data, old, dt FROM feed_distinct WHERE bad = 0"),
)

LOAD_SUMMARY_SQL = query(VALID_CHANGES_SQL, select="""
SELECT source, dt, type, count(*) FILTER (WHERE bad = 0) AS rows,
  count(*) FILTER (WHERE bad > 0) AS quarantined, sum(copies - 1)::BIGINT AS repeats
FROM feed_distinct GROUP BY source, dt, type
""")

# Winning change per source and id: greatest ts, then operate_time (NULL lowest), then content.
CURRENT_STATE_FRAGMENTS = chain(VALID_CHANGES_SQL, cte("feed_ranked", """
SELECT *, row_number() OVER (PARTITION BY source, data['id'] ORDER BY ts DESC,
  data['operate_time'] DESC NULLS LAST,
  array_to_string(list_transform(list_sort(map_entries(data)), lambda e: e.key || '=' || coalesce(e.value, '')), ';') DESC,
  type DESC) AS rn
FROM feed_valid
"""), cte("current_state", """
SELECT source, data['id'] AS id, type AS last_type, ts, data AS row FROM feed_ranked
WHERE rn = 1 AND type <> 'delete'
"""))

CURRENT_STATE_SQL = query(CURRENT_STATE_FRAGMENTS, select="SELECT * FROM current_state")

_SQL_CONTENT = (
    "array_to_string(list_transform(list_sort(map_entries(data)), "
    "lambda e: e.key || '=' || coalesce(e.value, '')), ';')"
)
# Latest-change ordering of two changes of one key, for window ORDER BY clauses.
LATEST_ORDER_SQL = f"ts DESC, data['operate_time'] DESC NULLS LAST, {_SQL_CONTENT} DESC, type DESC"


def typed_changes_sql(source: str, name: str | None = None) -> str:
    """Fragment: the valid changes of one source with typed columns (reference SQL)."""
    cols = []
    for field, kind in SOURCE_FIELDS[source]:
        raw = f"data['{field}']"
        if kind == "timestamp_ntz":
            expr = f"try_strptime({raw}, '%Y-%m-%d %H:%M:%S')"
        elif kind == "string":
            expr = raw
        elif kind == "bigint":
            expr = f"TRY_CAST({raw} AS BIGINT)"
        else:
            expr = f"TRY_CAST({raw} AS DECIMAL(16,2))"
        cols.append(f"{expr} AS {field}")
    body = (f"SELECT type, ts, CAST(dt AS DATE) AS dt, data, old, {', '.join(cols)} "
            f"FROM feed_valid WHERE source = '{source}'")
    return chain(VALID_CHANGES_SQL, cte(name or f"t_{source}", body))


def latest_per_key_sql(name: str, source: str, partition: str, where: str = "true") -> str:
    """Fragment: one row per ``partition`` of ``source`` — its latest change, as first delivered (reference SQL)."""
    return cte(name, f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {partition} ORDER BY {LATEST_ORDER_SQL}, dt) AS rn
  FROM {source} WHERE {where}
) WHERE rn = 1
""")
