"""Product, brand, category and session reports over the deduplicated events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.functions.cleaning import money_sum
from cartograph.operators.warehouse import PURCHASE


def revenue_by(enriched_purchases: DataFrame, key: str) -> DataFrame:
    """key, purchases, revenue (null if no price), buyers (distinct non-null users)."""
    return enriched_purchases.groupBy(key).agg(
        F.count(F.lit(1)).alias("purchases"), money_sum("price").alias("revenue"),
        F.count_distinct("user_id").alias("buyers"))


def brand_revenue(enriched_purchases: DataFrame) -> DataFrame:
    """brand, purchases, revenue, buyers; null brand is one row."""
    return revenue_by(enriched_purchases, "brand")


def category_revenue(enriched_purchases: DataFrame) -> DataFrame:
    """category_code, purchases, revenue, buyers; null code is one row."""
    return revenue_by(enriched_purchases, "category_code")


def product_event_funnel(events: DataFrame) -> DataFrame:
    """product_id, views, carts, removals, purchases, other_events (they add up to all events)."""
    t = F.col("event_type")
    return events.groupBy("product_id").agg(
        F.count_if(t == "view").alias("views"),
        F.count_if(t == "cart").alias("carts"),
        F.count_if(t == "remove_from_cart").alias("removals"),
        F.count_if(t == PURCHASE).alias("purchases"),
        F.count_if(t.isNull() | ~t.isin("view", "cart", "remove_from_cart", PURCHASE)).alias("other_events"))


def abandoned_carts(events: DataFrame) -> DataFrame:
    """user_session, product_id, user_id, cart_time, price of products left in a session's cart.

    A product is left if nobody removed or bought it in the session at or after
    the last time it went into the cart.  Of several cart events at that time,
    the greatest price and the smallest user count.  Repeated events change nothing.
    """
    t, when = F.col("event_type"), F.col("event_time")
    in_cart = t == "cart"
    last = (events.where(when.isNotNull() & F.col("product_id").isNotNull() & F.col("user_session").isNotNull()
                         & t.isin("cart", "remove_from_cart", PURCHASE))
            .groupBy("user_session", "product_id").agg(
                F.max(F.when(in_cart, F.struct("event_time", "price"))).alias("cart"),
                F.max(F.when(in_cart, F.struct("event_time", F.bitwise_not("user_id").alias("user")))).alias("shopper"),
                F.max(F.when(~in_cart, when)).alias("gone")))
    left = F.col("gone").isNull() | (F.col("gone") < F.col("cart.event_time"))
    return last.where(F.col("cart").isNotNull() & left).select(
        "user_session", "product_id", F.bitwise_not("shopper.user").alias("user_id"),
        F.col("cart.event_time").alias("cart_time"), F.col("cart.price").alias("price"))


def session_summary(events: DataFrame) -> DataFrame:
    """Per non-null session: smallest user, events, purchases, purchase spend, time span in seconds."""
    is_purchase = F.col("event_type") == F.lit(PURCHASE)
    return (events.where(F.col("user_session").isNotNull())
            .groupBy("user_session").agg(
                F.min("user_id").alias("user_id"),
                F.count(F.lit(1)).alias("events"),
                F.count_if(is_purchase).alias("purchases"),
                money_sum(F.when(is_purchase, F.col("price"))).alias("spend"),
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"))
            .withColumn("seconds", F.timestamp_diff("SECOND", F.col("first_time"), F.col("last_time"))))
