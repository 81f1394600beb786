"""Activity and sales over time: event shares, daily and monthly purchase series.

Days and months are dates (``to_date`` / ``trunc``), never zoned timestamps or
month names, so October of two years stays two rows.  Periods without events
get no row.  Null times form one row with a null key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.functions.calendar import day_of, month_key_label, month_of, month_short_name, ntz_literal
from cartograph.functions.cleaning import money_sum
from cartograph.operators.distributions import share_of_total

PERIOD_START = dt.datetime(2022, 10, 1)
PERIOD_END = dt.datetime(2023, 2, 28)


def event_type_counts(events: DataFrame) -> DataFrame:
    """event_type, count: all events by exact type text (null is one row)."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))


def event_type_share(events: DataFrame) -> DataFrame:
    """event_type, count, pct, is_largest (ties all flagged)."""
    return share_of_total(event_type_counts(events)).select("event_type", "count", "pct", "is_largest")


def daily_event_type_counts(events: DataFrame) -> DataFrame:
    """event_date, event_type, events: one row per date and exact type that occur."""
    return (events.groupBy(day_of(F.col("event_time")).alias("event_date"), "event_type")
            .agg(F.count(F.lit(1)).alias("events")))


def daily_customers(purchases: DataFrame) -> DataFrame:
    """purchase_date, number_of_customers: distinct non-null buyers per day, in date order.

    Exact repeats of an event cannot change a distinct count, so this needs no
    prior deduplication; the distinct aggregate shuffles on (day, user) first,
    which spreads a busy day over all partitions.
    """
    return (purchases.groupBy(day_of(F.col("event_time")).alias("purchase_date"))
            .agg(F.count_distinct("user_id").alias("number_of_customers"))
            .orderBy(F.asc_nulls_last("purchase_date")))


def daily_spend_per_customer(purchases: DataFrame) -> DataFrame:
    """purchase_date, average_per_user: the day's revenue over its distinct buyers.

    Null when the day has no known buyer or no price (no division by zero).
    """
    return (purchases.groupBy(day_of(F.col("event_time")).alias("purchase_date"))
            .agg(money_sum("price").alias("revenue"), F.count_distinct("user_id").alias("buyers"))
            .select("purchase_date", F.try_divide(F.col("revenue"), F.col("buyers")).alias("average_per_user"))
            .orderBy(F.asc_nulls_last("purchase_date")))


def monthly_sales(purchases: DataFrame) -> DataFrame:
    """month, month_label ('Oct'), total_sales, total_sales_million."""
    return (purchases.groupBy(month_of(F.col("event_time")).alias("month"))
            .agg(money_sum("price").alias("total_sales"))
            .select("month", month_short_name(F.col("month")).alias("month_label"), "total_sales",
                    (F.col("total_sales") / F.lit(1_000_000.0)).alias("total_sales_million"))
            .orderBy(F.asc_nulls_last("month")))


def monthly_purchase_count(purchases: DataFrame) -> DataFrame:
    """month, purchases: purchase rows per month."""
    return (purchases.groupBy(month_of(F.col("event_time")).alias("month"))
            .agg(F.count(F.lit(1)).alias("purchases")).orderBy(F.asc_nulls_last("month")))


def monthly_order_value(purchases: DataFrame) -> DataFrame:
    """month, avg_order_value: mean non-null price per month; an order is one purchase row."""
    return (purchases.groupBy(month_of(F.col("event_time")).alias("month"))
            .agg(F.avg("price").alias("avg_order_value")).orderBy(F.asc_nulls_last("month")))


def purchases_in_period(purchases: DataFrame, start: dt.datetime = PERIOD_START,
                        end: dt.datetime = PERIOD_END) -> DataFrame:
    """Purchases with start <= event_time <= end (both inclusive, compared as timestamps).

    With the default end only the first instant of 28 February counts.  The
    bounds are zone-less literals, so the filter reaches the Parquet scan.
    """
    t = F.col("event_time")
    return purchases.where((t >= ntz_literal(start)) & (t <= ntz_literal(end)))


def monthly_trend_report(purchases: DataFrame, start: dt.datetime = PERIOD_START,
                         end: dt.datetime = PERIOD_END) -> DataFrame:
    """month, label ('2022-10'), revenue, purchases, avg_order_value for purchases in the period."""
    return (purchases_in_period(purchases, start, end)
            .groupBy(month_of(F.col("event_time")).alias("month"))
            .agg(money_sum("price").alias("revenue"), F.count(F.lit(1)).alias("purchases"),
                 F.avg("price").alias("avg_order_value"))
            .select("month", month_key_label(F.col("month")).alias("label"), "revenue", "purchases",
                    "avg_order_value")
            .orderBy("month"))
