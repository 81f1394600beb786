"""Landed CSV files, stored one row per line, parsed and judged line by line.

A file is its lines in ``line_no`` order.  Line 1 is the header (it may start
with a byte-order mark) and is skipped, as are lines that are empty once one
trailing carriage return is dropped.  Every other line must split into the
file kind's fixed number of fields, bound by position; a line breaking a rule
is bad and goes to quarantine with its file name, line number and text.

Parsing is a projection: every line is judged on its own inside whole-stage
code generation, so files of any size split over all executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartograph.functions.cleaning import PRICE_NULL_MARKERS
from cartograph.functions.csvline import (drop_one_cr, parse_digits, parse_event_time, parse_price, split_fields,
                                          unquote)
from cartograph.schemas import CATEGORY_ID_TYPE, EVENT_COLUMNS, ITEM_COLUMNS

EVENT_FOLDER = "customer"
ITEM_FOLDER = "item"

HEADER, EMPTY, GOOD, BAD = "header", "empty", "good", "bad"


def _all(conds):
    return reduce(lambda a, b: a & b, conds)


BASE = ["folder", "file_name", "line_no", "line", "arrived_at"]


def _split(lines: DataFrame, n_fields: int) -> DataFrame:
    """Base columns, ``text`` and ``shaped`` plus raw values f0..f(n-1), each extracted once.

    Projections are staged so every regular expression runs once per line and
    each generated method stays small.
    """
    staged = lines.select(*BASE, drop_one_cr(F.col("line")).alias("text"))
    shaped, raw = split_fields(F.col("text"), n_fields)
    return (staged.select(*BASE, "text", shaped.alias("shaped"), raw.alias("raw"))
            .select(*BASE, "text", "shaped", *[unquote(F.get(F.col("raw"), i)).alias(f"f{i}") for i in range(n_fields)]))


def _finish(split: DataFrame, names: list[str], typed: dict[int, Column]) -> DataFrame:
    """Base columns, ``text``, ``kind`` and the columns ``names``, null unless the line is good.

    ``typed`` converts fields by position, the others are text.  A field that is not null must get a value.
    Conversion is a projection of its own, so each field is converted once.
    """
    converted = split.select(*BASE, "text", "shaped", *[f"f{i}" for i in typed],
                             *[typed.get(i, F.col(f"f{i}")).alias(f"t_{n}") for i, n in enumerate(names)])
    valid = F.col("shaped") & _all([F.col(f"f{i}").isNull() | F.col(f"t_{names[i]}").isNotNull() for i in typed])
    kind = (F.when(F.col("line_no") == 1, F.lit(HEADER))
            .when(F.col("text") == "", F.lit(EMPTY))
            .when(valid, F.lit(GOOD))
            .otherwise(F.lit(BAD)))
    staged = converted.select(*BASE, "text", kind.alias("kind"), *[F.col(f"t_{n}") for n in names])
    good = F.col("kind") == GOOD
    return staged.select(*BASE, "text", "kind", *[F.when(good, F.col(f"t_{n}")).alias(n) for n in names])


def judge_event_lines(lines: DataFrame) -> DataFrame:
    """Lines of event files with ``kind`` and the six typed event columns (null unless good)."""
    price = F.col("f3")
    split = _split(lines, 6).withColumn("f3", F.when(~price.isin(*PRICE_NULL_MARKERS), price))
    return _finish(split, EVENT_COLUMNS, {
        0: parse_event_time(F.col("f0"))[1], 2: parse_digits(F.col("f2"), "bigint")[1],
        3: parse_price(price, [])[1], 4: parse_digits(F.col("f4"), "bigint")[1]})


def judge_item_lines(lines: DataFrame) -> DataFrame:
    """Lines of catalogue files with ``kind`` and the four typed columns (null unless good).

    Category ids become exact decimals, so 19-digit ids keep every digit.
    """
    return _finish(_split(lines, 4), ITEM_COLUMNS, {
        0: parse_digits(F.col("f0"), "bigint")[1], 1: parse_digits(F.col("f1"), CATEGORY_ID_TYPE.simpleString())[1]})


def event_lines(landing: DataFrame) -> DataFrame:
    return judge_event_lines(landing.where(F.col("folder") == EVENT_FOLDER))


def item_lines(landing: DataFrame) -> DataFrame:
    return judge_item_lines(landing.where(F.col("folder") == ITEM_FOLDER))


def good_events(judged: DataFrame) -> DataFrame:
    """file_name, line_no and the six event columns of good lines; repeated lines stay."""
    return judged.where(F.col("kind") == GOOD).select("file_name", "line_no", *EVENT_COLUMNS)


def good_items(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("kind") == GOOD).select("file_name", "line_no", *ITEM_COLUMNS)


def bad_lines(judged: DataFrame) -> DataFrame:
    """Quarantine rows: folder, file_name, line_no, line (the text as landed), arrived_at."""
    return judged.where(F.col("kind") == BAD).select("folder", "file_name", "line_no", "line", "arrived_at")


def landing_file_report(landing: DataFrame) -> DataFrame:
    """Per landed file: folder, arrived_at, lines, empty, good, bad and repeated good lines.

    lines = 1 + empty + good + bad.  A good line is repeated when its text
    equals an earlier line of the same file; counted per (file, text) group, so
    no window over a whole file is needed.
    """
    judged = event_lines(landing).unionByName(item_lines(landing), allowMissingColumns=True)
    per_text = (judged.groupBy("file_name", "folder", "arrived_at", "text", "kind")
                .agg(F.count(F.lit(1)).alias("n")))
    kind = F.col("kind")
    return (per_text.groupBy("file_name", "folder", "arrived_at").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(kind == EMPTY, F.col("n")).otherwise(0)).alias("empty"),
        F.sum(F.when(kind == GOOD, F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(kind == BAD, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(kind == GOOD, F.col("n") - 1).otherwise(0)).alias("repeated"))
        .select("file_name", "folder", "arrived_at", *[F.col(c).cast("bigint").alias(c) for c in
                                                      ["lines", "empty", "good", "bad", "repeated"]]))
