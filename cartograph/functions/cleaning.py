"""Missing-value markers, numeric coercion and exact money sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that a catalogue cell holds when the value is missing.
MISSING_TEXT = "NaN"

# Text that a CSV price field may hold instead of a number, all meaning "missing".
PRICE_NULL_MARKERS = ["NaN", "N/A", "NULL", "null", "None", "nan", "NA"]

# Money is summed as an exact decimal so that totals do not depend on row order
# and thresholds such as "under 225" cannot flip; six decimals hold any price.
MONEY_TYPE = T.DecimalType(20, 6)


def nan_to_null(c: Column) -> Column:
    """A double column with NaN turned into null."""
    return F.when(~F.isnan(c), c)


def text_or_null(c: Column) -> Column:
    """A text column with the exact text 'NaN' turned into null."""
    return F.nullif(c, F.lit(MISSING_TEXT))


def null_sentinels(df: DataFrame, cols: list[str]) -> DataFrame:
    """Turn NaN doubles and the text 'NaN' into null in the given columns."""
    out = df
    for name in cols:
        dtype = df.schema[name].dataType
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            out = out.withColumn(name, nan_to_null(F.col(name)))
        elif isinstance(dtype, T.StringType):
            out = out.withColumn(name, text_or_null(F.col(name)))
    return out


def coerce_numeric(df: DataFrame, name: str) -> DataFrame:
    """Convert a column to double; unparsable text and NaN become null."""
    return df.withColumn(name, nan_to_null(F.col(name).try_cast("double")))


def money_parts(c: Column | str) -> tuple[Column, Column]:
    """Two sums of a price column that can be added up further: exact decimals, and doubles.

    The first adds prices that the decimal type holds exactly, the second all others, very large or very small ones.
    """
    c = F.col(c) if isinstance(c, str) else c
    money = c.try_cast(MONEY_TYPE)
    held = F.coalesce(money.cast("double") == c, F.lit(False))
    return F.sum(F.when(held, money)), F.sum(F.when(~held, c).cast("double"))


def money_total(exact: Column, rest: Column) -> Column:
    """The double that two such sums make together (null when both are)."""
    exact = exact.cast("double")
    return F.coalesce(exact + rest, exact, rest)


def money_sum(c: Column | str) -> Column:
    """Sum of a price column, returned as double (null when no value)."""
    return money_total(*money_parts(c))
