"""Tables of the running reports, batch by batch."""

import datetime as dt
import os

import pytest

from cartograph.schemas import LANDING_SCHEMA
from cartograph.streaming import landed


def test_very_large_and_very_small_prices_count_in_full(spark, tmp_path):
    prices = [["1000000000000000", "2.5"], ["0.0000004", "0.1", "0.2"], ["", "NaN"]]
    days = ["2023-03-01", "2023-03-02", "2023-03-03"]
    for batch in (0, 1):
        lines = [f"{day} 10:00:0{batch} UTC,purchase,{i},{price},{i},s" for day, found in zip(days, prices, strict=True)
                 for i, price in enumerate(found)]
        rows = [("customer", f"{batch}.csv", n, line, dt.datetime(2023, 3, 4)) for n, line in enumerate(["header", *lines], 1)]
        landed.apply_batch(spark, spark.createDataFrame(rows, LANDING_SCHEMA), batch, str(tmp_path))
    got = {str(r.purchase_date): (r.revenue, r.buyers) for r in landed.running_daily_spend(spark, str(tmp_path)).collect()}
    assert got == {days[0]: (2 * (1e15 + 2.5), 2), days[1]: (pytest.approx(0.6000008, abs=1e-12), 3), days[2]: (None, 2)}


def test_many_waiting_files_take_few_batches_and_all_count(spark, tmp_path):
    for file in range(9):
        rows = [("customer", f"{file}.csv", 1, "header", dt.datetime(2023, 3, 4)),
                ("customer", f"{file}.csv", 2, f"2023-03-01 10:00:00 UTC,purchase,1,2.5,{file},s", dt.datetime(2023, 3, 4)),
                ("customer", f"{file}.csv", 3, "2023-03-02 10:00:00 UTC,view,1,2.5,1,s", dt.datetime(2023, 3, 4))]
        spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/landing/{file}")
    state = f"{tmp_path}/state"
    landed.run_landed_stream(spark, f"{tmp_path}/landing/*", state)
    assert 1 < len([f for f in os.listdir(f"{state}/deltas/days") if f.startswith("batch=")]) <= landed.BACKLOG_BATCHES
    assert {r.event_type: r["count"] for r in landed.running_event_type_counts(spark, state).collect()} == {
        "purchase": 9, "view": 1}
    assert [r.number_of_customers for r in landed.running_daily_customers(spark, state).collect()] == [9]


def test_two_batches_take_in_a_backlog(spark, tmp_path):
    for file in range(5):
        spark.createDataFrame([], LANDING_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/{file}")
    files = len(spark.read.schema(LANDING_SCHEMA).parquet(f"{tmp_path}/*").inputFiles())
    assert files == 5 and files / 2 <= landed.files_per_batch(spark, f"{tmp_path}/*") < files
