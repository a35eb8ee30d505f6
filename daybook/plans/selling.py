"""What leads to an order and what follows it: order steps, product conversion, baskets and last touches."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import config as C
from daybook.functions.numbers import ratio_half_up
from daybook.functions.time import business_time, parse_business_time
from daybook.operators.cdc import of_type
from daybook.operators.horizons import day_range
from daybook.operators.sessions import latest_opener
from daybook.operators.visitors import number_items
from daybook.session import scratch_folder

#: Order status codes and the column that tells when an order first had them.
ORDER_STEPS = {
    "1002": "paid_time",
    "1003": "cancelled_time",
    "1004": "finished_time",
    "1005": "refund_requested_time",
    "1006": "refunded_time",
}

#: How much an ordered line, a cart add, a favourite and a detail page view say about what a user wants.
INTEREST = {"order": 8, "cart": 4, "favorite": 3, "view": 1}


def current_orders(state: DataFrame) -> DataFrame:
    """The orders in the current state of all source tables, with typed columns."""
    row = F.col("row")
    return state.where(F.col("source") == "order_info").select(
        F.col("id").try_cast("bigint").alias("order_id"), row["user_id"].try_cast("bigint").alias("user_id"),
        row["province_id"].try_cast("bigint").alias("province_id"), row["order_status"].alias("order_status"),
        parse_business_time(row["create_time"]).alias("create_time"), row["total_amount"].try_cast(C.MONEY).alias("total_amount"),
    )


def order_lifecycle(orders: DataFrame, status_log: DataFrame) -> DataFrame:
    """Each order with the earliest time of every step that the status log tells."""
    steps = of_type(status_log, C.INSERT, C.BOOTSTRAP_INSERT).groupBy("order_id").agg(
        *[F.min(F.when(F.col("order_status") == code, F.col("operate_time"))).alias(name) for code, name in ORDER_STEPS.items()])
    return orders.drop("total_amount").join(steps, "order_id", "left")


def product_conversion(skus: DataFrame, records: DataFrame, displays: DataFrame, cart_adds: DataFrame,
                       order_lines: DataFrame, payment_lines: DataFrame, day: str) -> DataFrame:
    """Per SKU: impressions, detail page views, cart adds, order lines and paid lines of the last 30 days.

    All events go through one aggregation, combined before the shuffle, so a bestseller is no hot key.
    """
    page, first = F.col("page"), C.shift(day, 1 - max(C.HORIZONS))
    views = records.where((page["page_id"] == "good_detail") & (page["item_type"] == "sku_id")).select(
        page["item"].alias("item"), F.to_date("dt").alias("dt"))
    events = {
        "display_count": displays.where(F.col("display_item_type") == "sku_id").select(F.col("display_item").alias("item"), "dt"),
        "view_count": views,
        "cart_count": cart_adds.select(F.col("sku_id").cast("string").alias("item"), "dt"),
        "order_count": order_lines.select(F.col("sku_id").cast("string").alias("item"), "dt"),
        "payment_count": payment_lines.select(F.col("sku_id").cast("string").alias("item"), "dt"),
    }
    every = None
    for name, rows in events.items():
        rows = day_range(rows, first, day).select("item", F.lit(name).alias("event"))
        every = rows if every is None else every.unionByName(rows)
    counts = every.groupBy("item").agg(*[F.count_if(F.col("event") == name).alias(name) for name in events])
    named = skus.select(F.col("id").cast("bigint").alias("sku_id"), "sku_name")
    return named.join(counts, named["sku_id"].cast("string") == counts["item"], "left").select(
        F.lit(day).cast("date").alias("dt"), "sku_id", "sku_name", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in events],
    ).withColumn("order_rate", ratio_half_up(F.col("order_count"), F.col("view_count"), 100))


def bought_together(order_lines: DataFrame) -> DataFrame:
    """Every pair of SKUs that share an order, with the orders of both and of each, and the lift."""
    baskets = order_lines.where(F.col("order_id").isNotNull() & F.col("sku_id").isNotNull()).select("order_id", "sku_id").distinct()
    others = baskets.withColumnRenamed("sku_id", "other_sku_id")
    pairs = baskets.join(others, "order_id").where(F.col("sku_id") < F.col("other_sku_id")).groupBy("sku_id", "other_sku_id").agg(
        F.count("*").alias("order_count"))
    single = baskets.groupBy("sku_id").agg(F.count("*").alias("sku_order_count"))
    other = single.withColumnsRenamed({"sku_id": "other_sku_id", "sku_order_count": "other_order_count"})
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    return pairs.join(single, "sku_id").join(other, "other_sku_id").select(
        "sku_id", "other_sku_id", "order_count", "sku_order_count", "other_order_count",
        (F.col("order_count").cast("double") * total / (F.col("sku_order_count").cast("double") * F.col("other_order_count"))).alias("lift"))


def last_touch(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Each order with the channel, device and time of its user's latest page view up to the order.

    Of views at the same time, that with the smallest device and then channel counts (null last).
    Views and orders go through one running maximum that is split by time, so a user with very many
    views is spread over several tasks.
    """
    common = F.col("common")
    ranked = F.struct(common["mid"].isNull(), common["mid"].alias("mid"), common["ch"].isNull(), common["ch"].alias("ch"))
    views = records.where(F.col("page").isNotNull() & common["uid"].isNotNull() & F.col("ts").isNotNull()).groupBy(
        common["uid"].alias("uid"), "ts").agg(F.min(ranked).alias("by"))
    since_epoch = F.timestamp_diff("MILLISECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("create_time"))
    placed = orders.select(F.col("user_id").cast("string").alias("uid"), (since_epoch - C.BUSINESS_OFFSET_MS).alias("ts"),
                           F.struct("order_id", "user_id", "create_time", "total_amount").alias("order"))
    touch = F.struct("ts", F.col("by")["mid"].alias("mid"), F.col("by")["ch"].alias("ch"))
    found = latest_opener(views.unionByName(placed, allowMissingColumns=True), ["uid"], "ts", F.col("order").isNull(), "touch", value=touch)
    return found.where(F.col("order").isNotNull()).select(
        "order.*", F.col("touch")["ch"].alias("channel"), F.col("touch")["mid"].alias("mid_id"), business_time(F.col("touch")["ts"]).alias("touch_time"))


def product_interest(order_lines: DataFrame, cart_adds: DataFrame, favorites: DataFrame, records: DataFrame) -> DataFrame:
    """Per user and SKU, how much interest all orders, cart adds, favourites and detail page views show."""
    page = F.col("page")
    views = records.where((page["page_id"] == C.PAGE_PRODUCT) & (page["item_type"] == "sku_id")).select(
        F.col("common.uid").try_cast("bigint").alias("user_id"), page["item"].try_cast("bigint").alias("sku_id"))
    every = None
    for kind, rows in {"order": order_lines, "cart": cart_adds, "favorite": favorites, "view": views}.items():
        rows = rows.select("user_id", "sku_id", F.lit(INTEREST[kind]).alias("weight"))
        every = rows if every is None else every.unionByName(rows)
    return every.dropna().groupBy("user_id", "sku_id").agg(F.log1p(F.sum("weight")).alias("interest"))


def recommendations(interest: DataFrame, skus: DataFrame, k: int = 10, rank: int = 16) -> DataFrame:
    """Each user's ``k`` best SKUs of ``skus`` by factors learned from everybody's interest; SKUs bought before count too.

    Users and SKUs are factorised in blocks by alternating least squares.  Training takes 32-bit ids only, so longer
    ids are numbered for it.  The numbered interest is stored first: training reads it several times.
    """
    spark = interest.sparkSession
    folder = scratch_folder(spark, "interest")  # training also cuts its lineage under the checkpoint root
    interest.join(skus.select(F.col("id").alias("sku_id")), "sku_id", "left_semi").write.parquet(f"{folder}/rows")
    rows, numbers = spark.read.parquet(f"{folder}/rows"), {}
    if rows.isEmpty():
        return rows.select("user_id", F.lit(0).alias("place"), "sku_id", F.lit("").alias("sku_name"), F.lit(0.0).cast("float").alias("score"))
    for item in ("user_id", "sku_id"):
        low, high = rows.agg(F.min(item), F.max(item)).first()
        if -2**31 <= low and high < 2**31:
            dealt = rows.select(item, F.col(item).alias("number")).distinct()
        else:
            dealt = number_items(rows.select(item, F.lit(None).cast("string").alias("dt")), item)
        dealt.select(item, F.col("number").cast("int").alias(f"{item}_number")).write.parquet(f"{folder}/{item}")
        numbers[item] = spark.read.parquet(f"{folder}/{item}")
    rows.join(numbers["user_id"], "user_id").join(numbers["sku_id"], "sku_id").select(
        "user_id_number", "sku_id_number", "interest").write.parquet(f"{folder}/numbered")
    model = ALS(userCol="user_id_number", itemCol="sku_id_number", ratingCol="interest", implicitPrefs=True, alpha=10.0, rank=rank,
                seed=7).fit(spark.read.parquet(f"{folder}/numbered"))
    best = model.recommendForAllUsers(k).select("user_id_number", F.posexplode("recommendations").alias("place", "best"))
    return best.select("user_id_number", (F.col("place") + 1).alias("place"), "best.sku_id_number", F.col("best.rating").alias("score")).join(
        numbers["user_id"], "user_id_number").join(numbers["sku_id"], "sku_id_number").join(
        skus.select(F.col("id").alias("sku_id"), "sku_name"), "sku_id").select("user_id", "place", "sku_id", "sku_name", "score")
