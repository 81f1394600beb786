"""Distinct buyers of any period, from one small summary per day.

A summary is a HyperLogLog sketch of the day's buyers.  Sketches can be united, so a buyer of several days
counts once and the event log is not read again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRECISION = 14  # 2^14 registers: estimates are within 0.8 % of the true number in two cases of three


def daily_buyer_sketches(purchases: DataFrame, precision: int = PRECISION) -> DataFrame:
    """(purchase_date, buyers): one sketch of at most 16 KB per date; repeated events change nothing."""
    return (purchases.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
            .groupBy(F.to_date("event_time").alias("purchase_date"))
            .agg(F.hll_sketch_agg("user_id", F.lit(precision)).alias("buyers")))


def buyers_between(sketches: DataFrame, first_date: str, last_date: str) -> DataFrame:
    """One row: the estimated distinct ``buyers`` from ``first_date`` to ``last_date``, both included."""
    return sketches.where(F.col("purchase_date").between(F.lit(first_date).cast("date"), F.lit(last_date).cast("date"))).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).cast("long").alias("buyers"))


def active_customers(sketches: DataFrame, windows: Iterable[int] = (7, 30)) -> DataFrame:
    """purchase_date and, for each window, ``buyers_<days>``: estimated buyers of the calendar days that end with it.

    Each day's sketch goes to the dates whose longest window it lies in; dates without purchases have no row.
    """
    windows = sorted(windows)
    ahead = F.explode(F.sequence(F.lit(0), F.lit(windows[-1] - 1)))
    spread = sketches.select(F.col("purchase_date").alias("day"), "buyers", ahead.alias("ahead")).select(
        F.date_add("day", F.col("ahead")).alias("purchase_date"), "ahead", "buyers")
    return (spread.join(sketches.select("purchase_date"), "purchase_date", "left_semi").groupBy("purchase_date").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ahead") < n, F.col("buyers")))).alias(f"buyers_{n}")
        for n in windows]))
