"""Visits to the shop, told apart by the pauses between a shopper's events.

A stay is a stretch of one shopper's events that certainly belong to one visit.  Stays can be merged in any order and
any number of times, so stored visits are stays too, and late events extend or join them without the old events being read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartograph.functions.calendar import ntz_literal
from cartograph.functions.cleaning import money_parts, money_total
from cartograph.operators.warehouse import PURCHASE

PAUSE_MINUTES = 30
STAY_SCHEMA = ("user_id long, visit_start timestamp_ntz, visit_end timestamp_ntz, events long, purchases long, "
               "exact_spend decimal(30,6), other_spend double")


def _micros(minutes: int) -> int:
    return minutes * 60_000_000


def event_stays(events: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """The stays of distinct ``events``: one per shopper and span of the clock as long as the pause.

    Two events in one span are less than a pause apart.  This aggregates before the shuffle, so a shopper with very many
    events (a robot) leaves at most 48 stays a day.  Events without shopper or time are left out.
    """
    micros = F.timestamp_diff("MICROSECOND", ntz_literal("1970-01-01 00:00:00"), F.col("event_time"))
    span = micros - F.pmod(micros, F.lit(_micros(pause_minutes)))
    bought = F.col("event_type").eqNullSafe(F.lit(PURCHASE))
    exact, other = money_parts(F.when(bought, F.col("price")))
    return (events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
            .groupBy("user_id", span.alias("span"))
            .agg(F.min("event_time").alias("visit_start"), F.max("event_time").alias("visit_end"),
                 F.count(F.lit(1)).alias("events"), F.count_if(bought).alias("purchases"),
                 exact.cast("decimal(30,6)").alias("exact_spend"), other.alias("other_spend"))
            .drop("span"))


def with_visit(stays: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Add ``visit``, the start of the visit that each stay belongs to."""
    in_order = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
    before = F.max("visit_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.timestamp_diff("MICROSECOND", F.col("before"), F.col("visit_start"))
    opens = F.col("before").isNull() | (pause >= _micros(pause_minutes))
    return stays.withColumn("before", before).withColumn("visit", F.max(F.when(opens, F.col("visit_start"))).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("before")


def merge_stays(numbered: DataFrame) -> DataFrame:
    """One stay per visit, from stays with their ``visit``."""
    def total(name: str, kind: str) -> Column:
        return F.sum(name).cast(kind).alias(name)

    return numbered.groupBy("user_id", "visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), total("events", "long"),
        total("purchases", "long"), total("exact_spend", "decimal(30,6)"), total("other_spend", "double")).drop("visit")


def visit_report(stays: DataFrame) -> DataFrame:
    """user_id, visit_start, visit_end, events, purchases, spend (null without a priced purchase)."""
    return stays.select("user_id", "visit_start", "visit_end", "events", "purchases",
                        money_total(F.col("exact_spend"), F.col("other_spend")).alias("spend"))
