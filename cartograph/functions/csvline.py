"""Splitting and validating CSV lines with JVM regular expressions (no Python per row).

A field is either quoted - double quotes around any text, a quote inside
written as two - or unquoted text without commas or quotes.  A line is valid
only if it consists of exactly the expected number of fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive repeats: a long quoted field neither backtracks nor recurses.
FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
DIGITS = r"\A[0-9]+\z"
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# yyyy-MM-dd HH:mm:ss, an optional fraction of up to six digits, an optional ' UTC'.
EVENT_TIME = (r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9](\.[0-9]{1,6})?)"
              r"( UTC)?\z")


def line_pattern(n_fields: int) -> str:
    return r"\A" + ",".join([FIELD] * n_fields) + r"\z"


def drop_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def unquote(field: Column) -> Column:
    """A raw field's value: outer quotes removed, doubled quotes undone, blank as null."""
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(field.isin("", '""'), F.lit(None)).when(field.startswith('"'), inner).otherwise(field)


def split_fields(text: Column, n_fields: int) -> tuple[Column, Column]:
    """(whether the text is exactly ``n_fields`` CSV fields, the array of raw fields).

    Use ``unquote`` on an element to get its value.
    """
    # Without quotes every comma ends a field, so most lines need no regular expression.
    # Otherwise each match is a field and the comma after it (or the end); on a line of the
    # right shape the first n matches are its n fields.
    quoted, parts = text.contains('"'), F.split(text, ",")
    return (F.when(quoted, text.rlike(line_pattern(n_fields))).otherwise(F.size(parts) == n_fields),
            F.when(quoted, F.regexp_extract_all(text, F.lit(FIELD + r"(?:,|\z)"), 1)).otherwise(parts))


def parse_event_time(value: Column) -> tuple[Column, Column]:
    """(valid, timestamp_ntz) for 'yyyy-MM-dd HH:mm:ss[.ffffff][ UTC]' read as wall-clock time.

    Null input is valid and null; impossible dates such as 30 February are invalid.
    """
    ts = F.when(value.rlike(EVENT_TIME), F.substring_index(value, " UTC", 1).try_cast("timestamp_ntz"))
    return value.isNull() | ts.isNotNull(), ts


def parse_digits(value: Column, to_type: str) -> tuple[Column, Column]:
    """(valid, number) for a field of digits only; null input is valid and null."""
    num = F.when(value.rlike(DIGITS), value.try_cast(to_type))
    return value.isNull() | num.isNotNull(), num


def parse_price(value: Column, null_markers: list[str]) -> tuple[Column, Column]:
    """(valid, double) for a decimal number or a missing-value marker (null)."""
    is_marker = value.isin(*null_markers)
    num = F.when(value.rlike(DECIMAL_NUMBER), value.try_cast("double"))
    return value.isNull() | is_marker | num.isNotNull(), F.when(~is_marker, num)
