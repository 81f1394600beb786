"""Per-buyer aggregates, buyer filters, ranges, histograms, bands and the customer profile.

A buyer is a user_id among purchases; purchases with a null user_id form one
buyer.  Every per-buyer figure comes from one ``groupBy("user_id")`` whose
partial aggregation runs before the shuffle, so a heavy shopper costs one row
per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.functions.calendar import ntz_literal, recency_lifetime
from cartograph.functions.cleaning import money_sum
from cartograph.operators.distributions import equal_width_histogram, right_closed_bands

AS_OF = dt.datetime(2023, 12, 1)
SPEND_LIMIT = 225.0
FREQUENCY_LIMIT = 40
OCCASIONAL_LIMIT = 30
# Right-closed spend bands: (0, 50], (50, 100], (100, 200], (200, 500], (500, 1000], above 1000.
BAND_EDGES = [0.0, 50.0, 100.0, 200.0, 500.0, 1000.0, float("inf")]
BAND_LABELS = ["0-50", "51-100", "101-200", "201-500", "501-1000", "1000+"]


def buyer_stats(purchases: DataFrame) -> DataFrame:
    """user_id, frequency, total_spent (exact sum of non-null prices), avg_price, first and last purchase."""
    return purchases.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        money_sum("price").alias("total_spent"),
        F.avg("price").alias("avg_price"),
        F.min("event_time").alias("first_purchase"),
        F.max("event_time").alias("last_purchase"))


def user_frequency(purchases: DataFrame) -> DataFrame:
    """user_id, frequency: purchase rows per buyer."""
    return purchases.groupBy("user_id").agg(F.count(F.lit(1)).alias("frequency"))


def user_spend(purchases: DataFrame) -> DataFrame:
    """user_id, total_spent: exact sum of the buyer's non-null prices (null if none)."""
    return purchases.groupBy("user_id").agg(money_sum("price").alias("total_spent"))


def user_avg_price(purchases: DataFrame) -> DataFrame:
    """user_id, avg_basket_price: mean of the buyer's non-null prices."""
    return purchases.groupBy("user_id").agg(F.avg("price").alias("avg_basket_price"))


def users_below_spend(purchases: DataFrame, limit: float = SPEND_LIMIT) -> DataFrame:
    """Buyers whose total is strictly under ``limit``; null totals are dropped."""
    return user_spend(purchases).where(F.col("total_spent") < F.lit(limit))


def users_within_frequency(purchases: DataFrame, limit: int = FREQUENCY_LIMIT) -> DataFrame:
    """Buyers with at most ``limit`` purchases; the others are dropped, not clipped."""
    return user_frequency(purchases).where(F.col("frequency") <= F.lit(limit))


def occasional_buyers(purchases: DataFrame, limit: int = OCCASIONAL_LIMIT) -> DataFrame:
    """user_id, purchases: buyers with strictly fewer than ``limit`` purchases, most active first."""
    return (user_frequency(purchases).where(F.col("frequency") < F.lit(limit))
            .select("user_id", F.col("frequency").alias("purchases"))
            .orderBy(F.desc("purchases"), F.asc_nulls_last("user_id")))


def customer_ranges(purchases: DataFrame, frequency_limit: int = FREQUENCY_LIMIT,
                    spend_limit: float = SPEND_LIMIT) -> DataFrame:
    """measure, n, min, max of the capped frequencies and the capped spend totals.

    Both come from one per-buyer aggregate.
    """
    stats = buyer_stats(purchases)
    freq = F.when(F.col("frequency") <= F.lit(frequency_limit), F.col("frequency").cast("double"))
    spend = F.when(F.col("total_spent") < F.lit(spend_limit), F.col("total_spent"))
    row = stats.agg(F.count(freq).alias("fn"), F.min(freq).alias("fmin"), F.max(freq).alias("fmax"),
                    F.count(spend).alias("sn"), F.min(spend).alias("smin"), F.max(spend).alias("smax"))
    return row.select(F.explode(F.array(
        F.struct(F.lit("frequency").alias("measure"), F.col("fn").alias("n"),
                 F.col("fmin").alias("min"), F.col("fmax").alias("max")),
        F.struct(F.lit("spend").alias("measure"), F.col("sn").alias("n"),
                 F.col("smin").alias("min"), F.col("smax").alias("max")))).alias("r")).select("r.*")


def frequency_histogram(purchases: DataFrame, limit: int = FREQUENCY_LIMIT, bins: int = 5) -> DataFrame:
    """Equal-width histogram of the frequencies of buyers with at most ``limit`` purchases."""
    return equal_width_histogram(users_within_frequency(purchases, limit), "frequency", bins)


def spend_histogram(purchases: DataFrame, limit: float = SPEND_LIMIT, bins: int = 5) -> DataFrame:
    """Equal-width histogram of the totals of buyers spending under ``limit``."""
    return equal_width_histogram(users_below_spend(purchases, limit), "total_spent", bins)


def frequency_distribution(purchases: DataFrame) -> DataFrame:
    """order_count, customers: buyers per exact purchase count, ascending, no cap."""
    return (user_frequency(purchases).groupBy(F.col("frequency").alias("order_count"))
            .agg(F.count(F.lit(1)).alias("customers")).orderBy("order_count"))


def spend_bands(purchases: DataFrame, edges=BAND_EDGES, labels=BAND_LABELS) -> DataFrame:
    """band, band_order, customers per right-closed spend band; all bands, empty ones with 0."""
    return right_closed_bands(user_spend(purchases), "total_spent", edges, labels)


def customer_profile(purchases: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per buyer: purchase_count, total_spent, avg_order_value, first and last purchase,
    days_since_last (whole days to ``as_of``, rounded down) and customer_lifetime."""
    stats = buyer_stats(purchases).select(
        "user_id", F.col("frequency").alias("purchase_count"), "total_spent",
        F.col("avg_price").alias("avg_order_value"), "first_purchase", "last_purchase")
    return recency_lifetime(stats, ntz_literal(as_of))
