"""Chains of events logged again within seconds."""

import datetime as dt
import os

from cartograph.operators.warehouse import dedup_events, drop_near_repeats
from cartograph.plans import jobs
from cartograph.plans.common import events
from cartograph.schemas import EVENT_COLUMNS, EVENT_SCHEMA


def test_a_chain_may_last_longer_than_its_gaps(spark):
    rows = [(dt.datetime(2023, 1, 1, 0, 0, s), "view", None, None, 1, "s") for s in (0, 1, 2, 3, 6, 7, 10)]
    rows += [(None, "view", None, None, 1, "s"), (dt.datetime(2023, 1, 1), "cart", None, None, 1, "s")]
    table = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = sorted((r.event_type, str(r.event_time)[-2:], r.repeats) for r in drop_near_repeats(table).collect())
    assert got == [("cart", "00", 0), ("view", "00", 3), ("view", "06", 1), ("view", "10", 0), ("view", "ne", 0)]
    assert drop_near_repeats(table, 0).count() == 9


def test_a_second_pass_removes_nothing(spark, data_root):
    rows = events(spark, os.path.join(data_root, "sf0.001"))
    once = drop_near_repeats(rows)
    assert once.selectExpr("sum(repeats + 1)").first()[0] == rows.count()
    again = drop_near_repeats(once.select(*EVENT_COLUMNS))
    assert again.where("repeats > 0").count() == 0 and again.count() == once.count()


def test_one_shuffle_serves_distinct_events_and_chains(spark, sf0001):
    plan = jobs.drop_near_repeats(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_events_laid_out_for_chains_are_the_distinct_ones(spark):
    # Made up for the test: every row comes twice, prices and times are missing or odd.
    time = dt.datetime(2023, 1, 1)
    rows = [(t, kind, product, price, user, "s") for t in (time, None) for kind in ("view", None) for product in (1, None)
            for price in (0.0, -0.0, float("nan"), None, 2.5) for user in (1, None)]
    table = spark.createDataFrame(rows * 2, EVENT_SCHEMA)
    want, got = ([str(r) for r in dedup_events(table, in_chains).collect()] for in_chains in (False, True))
    assert sorted(got) == sorted(want) and len(want) == 48
