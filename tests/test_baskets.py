"""Products bought together in large and small sessions, and the way from view to purchase."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from cartograph.operators import baskets

EVENT = "event_time timestamp_ntz, event_type string, product_id long, price double, user_id long, user_session string"


def test_pairs_of_large_sessions_equal_plain_combinations(spark):
    pick = random.Random(2)
    sessions = {"large": range(70), "one": [5], "two": [1, 2], **{f"s{i}": pick.sample(range(80), 9) for i in range(20)}}
    rows = spark.createDataFrame([(s, p) for s, products in sessions.items() for p in products], "user_session string, product_id long")
    want = Counter(pair for products in sessions.values() for pair in combinations(sorted(products), 2))
    for size in (4, 1000):
        got = {(r.product_a, r.product_b): r.sessions for r in baskets.product_pairs(rows, size).collect()}
        assert got == want


def test_a_session_with_very_many_products_is_paired_in_small_groups(spark):
    rows = spark.range(3000).select(F.lit("s").alias("user_session"), F.col("id").alias("product_id"))
    pairs = baskets.product_pairs(rows, 100)
    assert pairs.agg(F.count("*"), F.max("sessions")).first()[:] == (3000 * 2999 // 2, 1)
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" not in plan and "Cross" not in plan


def test_a_path_needs_its_steps_in_order(spark):
    def at(second):
        return dt.datetime(2023, 1, 1, 0, 0, second)

    steps = {"bought": [("purchase", 1), ("view", 2), ("cart", 1), ("cart", 5), ("purchase", 4), ("purchase", 9)],
             "same time": [("purchase", 3), ("cart", 3), ("view", 3)], "no view": [("cart", 1), ("purchase", 2)],
             "left": [("view", 1), ("cart", 4), ("purchase", 2), ("VIEW", 0)]}
    rows = [(at(s), kind, 1, 1.0, 1, session) for session, events in steps.items() for kind, s in events]
    rows += [(None, "view", 1, 1.0, 1, "x"), (at(1), "view", None, 1.0, 1, "x"), (at(1), "view", 2, 1.0, 1, "x")]
    got = [tuple(r) for r in baskets.purchase_paths(spark.createDataFrame(rows * 2, EVENT)).orderBy("product_id").collect()]
    assert got == [(1, 3, 3, 2, 2.0, 2.0), (2, 1, 0, 0, None, None)]
