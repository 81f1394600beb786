"""What happens to products within one shopping session: bought together, and the way to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartograph.operators.warehouse import PURCHASE

BASKET = 256  # products of a session that are paired in one task

_STEPS = ["view", "cart", PURCHASE]


def session_products(purchases: DataFrame) -> DataFrame:
    """(user_session, product_id), once each, of purchases that have both."""
    return purchases.where(F.col("user_session").isNotNull() & F.col("product_id").isNotNull()).select(
        "user_session", "product_id").distinct()


def product_pairs(baskets: DataFrame, size: int = BASKET) -> DataFrame:
    """(product_a, product_b, sessions) for products that share a session, product_a < product_b.

    ``baskets`` (user_session, product_id) must be stored, as it is read more than once.  The products of a session
    with more than ``size`` of them are dealt into parts by hash, and every two parts meet in a group of
    their own.  So a session of any size is paired by many tasks, and no group exceeds about twice ``size``.
    """
    large = baskets.groupBy("user_session").count().where(F.col("count") > size).select(
        "user_session", F.ceil(F.col("count") / size).cast("int").alias("parts"))
    dealt = baskets.join(large, "user_session", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn(
        "part", F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int"))
    groups = (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .groupBy("user_session", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
              .agg(F.collect_list(F.when(F.col("part") <= F.col("other"), F.col("product_id"))).alias("first"),
                   F.collect_list(F.when(F.col("part") >= F.col("other"), F.col("product_id"))).alias("second")))
    pairs = groups.select("low", "high", F.explode("first").alias("x"), "second").select(
        "low", "high", "x", F.explode("second").alias("y")).where((F.col("low") < F.col("high")) | (F.col("x") < F.col("y")))
    return pairs.groupBy(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b")).agg(
        F.count(F.lit(1)).alias("sessions"))


def bought_together(baskets: DataFrame) -> DataFrame:
    """product_a, product_b, sessions, and the share of each product's sessions that hold the other one too."""
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    a, b = (sold.select(F.col("product_id").alias(f"product_{s}"), F.col("n").alias(f"n_{s}")) for s in "ab")
    return product_pairs(baskets).join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "sessions", (F.col("sessions") / F.col("n_a")).alias("share_a"),
        (F.col("sessions") / F.col("n_b")).alias("share_b"))


def purchase_paths(events: DataFrame) -> DataFrame:
    """product_id, viewed, carted, purchased, seconds_to_cart, seconds_to_purchase.

    In each session a product is followed from its first view to the first cart event at or after that, and on to
    the first purchase at or after the cart.  Events are read in time order, views before carts before
    purchases at equal times, so no list of a session's events is gathered.  Repeated events change nothing.
    """
    step = F.array_position(F.array(*map(F.lit, _STEPS)), F.col("event_type"))
    known = events.where(F.col("event_time").isNotNull() & F.col("product_id").isNotNull()
                         & F.col("user_session").isNotNull() & F.col("event_type").isin(_STEPS))
    so_far = (Window.partitionBy("user_session", "product_id").orderBy("event_time", "step")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def first(step_no: int, after: str | None = None):
        reached = F.col("step") == step_no if after is None else (F.col("step") == step_no) & F.col(after).isNotNull()
        return F.min(F.when(reached, F.col("event_time"))).over(so_far)

    paths = (known.select("user_session", "product_id", "event_time", step.alias("step"))
             .withColumn("view_time", first(1)).withColumn("cart_time", first(2, "view_time"))
             .withColumn("purchase_time", first(3, "cart_time"))
             .groupBy("user_session", "product_id")
             .agg(*[F.min(c).alias(c) for c in ("view_time", "cart_time", "purchase_time")])
             .where(F.col("view_time").isNotNull()))

    def mean_seconds(start: str, end: str):
        return F.avg(F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))) / 1_000_000

    return paths.groupBy("product_id").agg(
        F.count("view_time").alias("viewed"), F.count("cart_time").alias("carted"),
        F.count("purchase_time").alias("purchased"), mean_seconds("view_time", "cart_time").alias("seconds_to_cart"),
        mean_seconds("cart_time", "purchase_time").alias("seconds_to_purchase"))
