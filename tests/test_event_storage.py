"""Events are made distinct and dealt by time for storage in one shuffle."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from cartograph.plans import jobs, loads
from cartograph.schemas import EVENT_LOG_SCHEMA, EVENT_SCHEMA, ITEM_SCHEMA, LANDING_SCHEMA
from cartograph.session import run_folder
from cartograph.sources import landing


def _shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange" in line and "BroadcastExchange" not in line for line in plan.splitlines())


def _events(spark):
    times = [None, *[dt.datetime(2023, 1, day, 10) for day in range(1, 9)]]
    rows = [(t, "view", p, price, 1, None) for t in times for p in range(5) for price in (None, 1.5)]
    return rows, spark.createDataFrame(rows * 3, EVENT_SCHEMA)


def test_distinct_events_reach_their_days_in_one_shuffle(spark):
    rows, events = _events(spark)
    distinct = loads.distinct_in_time_order(events)
    assert _shuffles(distinct) == 1
    assert Counter(tuple(r) for r in distinct.collect()) == Counter(rows)


def test_enriched_events_reach_their_months_in_one_shuffle_after_the_join(spark):
    rows, events = _events(spark)
    items = spark.createDataFrame([(p, None, "code", f"brand {p}") for p in range(4)], ITEM_SCHEMA)
    enriched = loads.enriched_by_month(events, F.broadcast(items))
    assert _shuffles(enriched) == 1
    brands = {p: f"brand {p}" for p in range(4)}
    assert Counter((r.event_time, r.product_id, r.price, r.brand, r.month) for r in enriched.collect()) == Counter(
        (t, p, price, brands.get(p), t and dt.date(2023, 1, 1)) for t, _, p, price, _, _ in rows)


def test_good_lines_are_stored_as_their_values_only(spark):
    # Lines made up for the test.
    texts = ["event_time,event_type,product_id,price,user_id,user_session", "2023-01-01 10:00:00 UTC,view,1,2.5,3,s", "bad"]
    lines = [("customer", "a.csv", i, text, dt.datetime(2023, 1, 2)) for i, text in enumerate(texts, 1)]
    judged = landing.judge_event_lines(spark.createDataFrame(lines, LANDING_SCHEMA))
    staged = loads.stage_lines(judged, f"{run_folder(spark, 'test')}/staged")
    assert {r.line_no: r.line for r in staged.collect()} == {1: texts[0], 2: None, 3: "bad"}
    assert [r.user_id for r in landing.good_events(staged).collect()] == [3]


def test_events_that_are_not_stored_yet_are_found_in_one_shuffle(spark):
    rows, events = _events(spark)
    stored = [r for r in rows if r[2] < 3]
    new = loads.not_stored(events, spark.createDataFrame(stored, EVENT_SCHEMA), "event_time")
    assert _shuffles(new) == 1
    assert Counter(tuple(r) for r in new.collect()) == Counter(r for r in rows if r[2] >= 3)


def test_the_stored_log_is_not_dealt_by_file(spark, tmp_path):
    rows, _ = _events(spark)
    log = [(*r, f"file {i % 7}") for i, r in enumerate(rows)]
    spark.createDataFrame(log, EVENT_LOG_SCHEMA).write.parquet(f"{tmp_path}/shop_events.parquet")
    spark.createDataFrame([], LANDING_SCHEMA).write.parquet(f"{tmp_path}/landing_lines.parquet")
    stored = loads.append_event_batch(spark, str(tmp_path), f"{tmp_path}/wh")
    assert Counter(tuple(r) for r in stored.collect()) == Counter(log)
    assert len(os.listdir(f"{tmp_path}/wh/event_log/load_id={loads.INITIAL}")) == 1


def test_events_with_the_attributes_of_their_time_are_stored_in_time_order(spark):
    rows, events = _events(spark)
    start = dt.datetime(2023, 1, 4)
    versions = spark.createDataFrame([(1, start, None, "code", "brand", None)],
                                     "product_id long, valid_from timestamp_ntz, category_id decimal(38,0), "
                                     "category_code string, brand string, valid_to timestamp_ntz")
    enriched = jobs.distinct_events_as_of(events, F.broadcast(versions))
    assert _shuffles(enriched) == 1 and "rangepartitioning(event_time" in enriched._jdf.queryExecution().toString()
    assert Counter((*r[:6], r.brand) for r in enriched.collect()) == Counter(
        (*r, "brand" if r[2] == 1 and r[0] and r[0] >= start else None) for r in rows)


def test_lines_staged_by_a_load_can_be_read_again(spark, tmp_path):
    # Lines made up for the test; the second event is in the log already.
    texts = ["header", "2023-01-01 10:00:00 UTC,view,1,2.5,3,s", "2023-01-01 10:00:00 UTC,view,1,2.5,4,s", "bad"]
    lines = [("customer", "a.csv", i, text, dt.datetime(2023, 1, 2)) for i, text in enumerate(texts, 1)]
    log = [(dt.datetime(2023, 1, 1, 10), "view", 1, 2.5, 4, "s", "old.csv")]
    spark.createDataFrame(log, EVENT_LOG_SCHEMA).write.parquet(f"{tmp_path}/shop_events.parquet")
    spark.createDataFrame(lines, LANDING_SCHEMA).write.parquet(f"{tmp_path}/landing_lines.parquet")
    args = spark, str(tmp_path), landing.EVENT_FOLDER, f"{tmp_path}/wh"
    assert loads.all_staged(*args).count() == 0
    assert loads.load_landed_events(spark, str(tmp_path), f"{tmp_path}/wh").count() == 2
    assert sorted(r.user_id for r in landing.good_events(loads.all_staged(*args)).collect()) == [3, 4]
