"""How buyers develop: monthly retention by cohort and moves between segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """cohort_month, month, months_since, cohort_size, buyers, retention.

    A buyer's cohort is the month of the first purchase.  Each buyer becomes one
    row with the set of months bought in, so buyers are shuffled once.
    """
    month = F.trunc(F.to_date("event_time"), "month")
    buyers = (purchases.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
              .groupBy("user_id").agg(F.collect_set(month).alias("months")))
    active = (buyers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("buyers")))
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", "buyers", (F.col("buyers") / F.col("cohort_size")).alias("retention"))


def segment_migration(before: DataFrame, later: DataFrame) -> DataFrame:
    """from_segment, to_segment, customers, from two tables of user_id and segment.

    Buyers who are only in ``later`` have no from_segment.
    """
    old = before.select(F.col("user_id").alias("old_id"), F.col("segment").alias("from_segment"))
    return (later.join(old, later["user_id"].eqNullSafe(old["old_id"]), "left")
            .groupBy("from_segment", F.col("segment").alias("to_segment")).agg(F.count(F.lit(1)).alias("customers")))
