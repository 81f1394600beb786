"""Loading and summing values at the edges: missing times, odd CSV fields, extreme prices."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from cartograph.functions import csvline
from cartograph.functions.cleaning import money_sum
from cartograph.plans.loads import add_new_rows, read_event_table, read_stored
from cartograph.schemas import EVENT_SCHEMA
from cartograph.session import run_folder
from cartograph.sources import landing


def test_an_event_without_a_time_is_stored_once_over_two_loads(spark):
    table = f"{run_folder(spark, 'test')}/events"
    rows = [(None, "purchase", 1, 2.0, 3, "s"), (dt.datetime(2023, 1, 1), "view", 1, None, 3, "s")]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    assert add_new_rows(events, "event_time", table, "first").count() == 2
    assert add_new_rows(events, "event_time", table, "second").count() == 0
    assert add_new_rows(events, "event_time", table, "first").count() == 2
    assert read_event_table(spark, table).count() == 2


def test_a_very_long_quoted_field_is_one_field(spark):
    line = 'a,"' + 'x""y,' * 200_000 + '",c'
    ok, fields = csvline.split_fields(F.col("line"), 3)
    row = spark.createDataFrame([(line,)], "line string").select(
        ok.alias("ok"), F.length(csvline.unquote(F.get(fields, 1))).alias("n")).first()
    assert (row.ok, row.n) == (True, 800_000)


@pytest.mark.parametrize("value, valid", [("2023-01-01 12:00:59 UTC", True), ("2023-01-01 12:00:60", False),
                                          ("2023-01-01 24:00:00", False), ("2023-01-01 12:00:00\r", False)])
def test_event_times_stay_within_the_clock(spark, value, valid):
    ok, _ = csvline.parse_event_time(F.col("v"))
    assert spark.createDataFrame([(value,)], "v string").select(ok).first()[0] is valid


def test_line_ends_inside_numbers_are_refused(spark):
    digits, _ = csvline.parse_digits(F.col("v"), "long")
    price, _ = csvline.parse_price(F.col("v"), [])
    assert spark.createDataFrame([("12\r",)], "v string").select(digits, price).first() == (False, False)


@pytest.mark.parametrize("prices, total", [([1e15, 1.0], 1e15 + 1), ([4e-7] * 10, 4e-6), ([0.1] * 2250, 225.0), ([None], None)])
def test_money_sums_of_extreme_prices(spark, prices, total):
    found = spark.createDataFrame([(p,) for p in prices], "p double").agg(money_sum("p")).first()[0]
    assert found == (total if total in (None, 225.0) else pytest.approx(total))


@pytest.mark.parametrize("judge", [landing.judge_event_lines, landing.judge_item_lines])
def test_the_line_parser_stays_small_enough_to_be_compiled(spark, capsys, judge):
    judge(spark.range(9).selectExpr(
        "'f' AS folder", "'a.csv' AS file_name", "id AS line_no", "string(id) AS line", "timestamp_ntz '2023-03-01' AS arrived_at",
    )).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM interprets larger methods, which takes several times as long


def test_opening_a_stored_table_runs_no_job(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/table")
    spark.sparkContext.setJobGroup("opening", "")
    found = [read_stored(spark, f"{tmp_path}/{name}", "id long") for name in ("table", "missing")]
    spark.sparkContext.setJobGroup("reading", "")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("opening")
    assert [df.count() for df in found] == [3, 0]
