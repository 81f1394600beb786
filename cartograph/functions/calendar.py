"""Calendar keys and elapsed-day arithmetic on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def day_of(c: Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(c)


def month_of(c: Column) -> Column:
    """First day of the timestamp's month, as a date (never a zoned timestamp)."""
    return F.trunc(F.to_date(c), "month")


def month_short_name(month: Column) -> Column:
    """English three-letter month name, e.g. 'Oct'."""
    return F.date_format(month, "MMM")


def month_key_label(month: Column) -> Column:
    """Month label such as '2022-10'."""
    return F.date_format(month, "yyyy-MM")


def calendar_keys(df: DataFrame, name: str = "event_time") -> DataFrame:
    """Add ``day``, ``month``, ``month_key`` ('2022-10') and ``month_label`` ('Oct')."""
    return (df.withColumn("day", day_of(F.col(name)))
              .withColumn("month", month_of(F.col(name)))
              .withColumn("month_key", month_key_label(F.col("month")))
              .withColumn("month_label", month_short_name(F.col("month"))))


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour spans from ``start`` to ``end``, rounded down (negative allowed).

    Exact integer arithmetic on microseconds: 23:00 to 01:00 the next day is 0
    and the reverse is -1, unlike ``datediff`` (calendar days) or
    ``timestampdiff(DAY)`` (rounds toward zero).
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("bigint")


def recency_lifetime(profile: DataFrame, as_of: Column) -> DataFrame:
    """Add ``days_since_last`` (to ``as_of``) and ``customer_lifetime`` (first to last, plus one)."""
    return (profile
            .withColumn("days_since_last", whole_days(F.col("last_purchase"), as_of))
            .withColumn("customer_lifetime",
                        whole_days(F.col("first_purchase"), F.col("last_purchase")) + F.lit(1)))


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` or 'yyyy-MM-dd HH:mm:ss' text.

    Built from text so that neither the Python process's zone nor the
    session's zone can shift it.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
