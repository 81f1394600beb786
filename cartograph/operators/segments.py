"""Rule-based customer segments and their summaries.

Segments use recency, purchase count and spend quantiles over all buyers; the
first rule that holds wins:

====  ===================================  ===================
order rule                                 label
====  ===================================  ===================
1     days_since_last > inactive_days      Inactive Customer
2     purchase_count <= new_max            New Customer
3     total_spent >= quantile ``platinum``  Platinum Customer
4     total_spent >= quantile ``gold``      Gold Customer
5     otherwise                            Silver Customer
====  ===================================  ===================

Null comparisons fail and fall through to the next rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.operators.distributions import share_of_total
from cartograph.operators.quantiles import approx_quantiles, exact_quantiles, with_scalar

# Segment labels, in rule order.
INACTIVE = "Inactive Customer"
NEW = "New Customer"
PLATINUM = "Platinum Customer"
GOLD = "Gold Customer"
SILVER = "Silver Customer"
SEGMENTS = [INACTIVE, NEW, PLATINUM, GOLD, SILVER]


def _label(profile: DataFrame, thresholds: DataFrame, inactive_days: int, new_max: int) -> DataFrame:
    t = F.col("_t")
    seg = (F.when(F.col("days_since_last") > F.lit(inactive_days), F.lit(INACTIVE))
           .when(F.col("purchase_count") <= F.lit(new_max), F.lit(NEW))
           .when(F.col("total_spent") >= t["platinum"], F.lit(PLATINUM))
           .when(F.col("total_spent") >= t["gold"], F.lit(GOLD))
           .otherwise(F.lit(SILVER)))
    return with_scalar(profile, thresholds, "_t").withColumn("segment", seg).drop("_t")


def assign_segments(profile: DataFrame, inactive_days: int = 365, new_max: int = 2,
                    platinum: float = 0.9, gold: float = 0.7) -> DataFrame:
    """The profile plus ``segment``; spend thresholds are exact interpolated quantiles."""
    q = exact_quantiles(profile, "total_spent", {"platinum": platinum, "gold": gold})
    return _label(profile, q, inactive_days, new_max)


def approx_assign_segments(profile: DataFrame, inactive_days: int = 365, new_max: int = 2,
                           platinum: float = 0.9, gold: float = 0.7, accuracy: int = 10_000) -> DataFrame:
    """As ``assign_segments`` with thresholds within n/accuracy ranks of the exact ones (one pass)."""
    q = approx_quantiles(profile, "total_spent", {"platinum": platinum, "gold": gold}, accuracy)
    return _label(profile, q, inactive_days, new_max)


def segment_points(segmented: DataFrame, segment: str | None = None) -> DataFrame:
    """user_id, segment, purchase_count, total_spent, optionally for one segment only."""
    out = segmented.select("user_id", "segment", "purchase_count", "total_spent")
    return out if segment is None else out.where(F.col("segment") == F.lit(segment))


def segment_metrics(segmented: DataFrame) -> DataFrame:
    """segment, avg_purchases, avg_spent, avg_order_value (unweighted means over buyers)."""
    return segmented.groupBy("segment").agg(
        F.avg("purchase_count").alias("avg_purchases"), F.avg("total_spent").alias("avg_spent"),
        F.avg("avg_order_value").alias("avg_order_value"))


def segment_summary(segmented: DataFrame) -> DataFrame:
    """segment, customers, avg_purchases, avg_spent, avg_days_since_last."""
    return segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("purchase_count").alias("avg_purchases"),
        F.avg("total_spent").alias("avg_spent"), F.avg("days_since_last").alias("avg_days_since_last"))


def segment_share(segmented: DataFrame) -> DataFrame:
    """segment, customers, pct of all buyers, largest first."""
    counts = segmented.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    return (share_of_total(counts, "customers").select("segment", "customers", "pct")
            .orderBy(F.desc("customers"), "segment"))
