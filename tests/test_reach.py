"""Buyers of any period from daily sketches, against exact counts."""

import datetime as dt
import os

import pandas as pd
import pytest

from cartograph.operators import reach
from cartograph.plans import jobs
from cartograph.plans.common import purchase_rows_with_repeats


def _purchases(tables_dir):
    rows = pd.read_parquet(os.path.join(tables_dir, "shop_events.parquet"))
    rows = rows[(rows.event_type == "purchase") & rows.user_id.notna() & rows.event_time.notna()]
    return rows.assign(day=rows.event_time.dt.date)


def _near(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_stay_within_five_percent(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    rows = _purchases(tables_dir)
    got = {r.purchase_date: r for r in jobs.active_customers(spark, tables_dir).collect()}
    assert set(got) == set(rows.day)
    for day, row in got.items():
        for days, estimate in ((7, row.buyers_7), (30, row.buyers_30)):
            first = day - dt.timedelta(days=days - 1)
            assert _near(estimate, rows[(rows.day >= first) & (rows.day <= day)].user_id.nunique())


def test_any_period_is_answered_from_the_sketches(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    rows = _purchases(tables_dir)
    sketches = reach.daily_buyer_sketches(purchase_rows_with_repeats(spark, tables_dir))
    for first, last in (("2022-11-05", "2023-01-20"), ("2022-12-24", "2022-12-24")):
        chosen = rows[(rows.day >= dt.date.fromisoformat(first)) & (rows.day <= dt.date.fromisoformat(last))]
        assert _near(reach.buyers_between(sketches, first, last).first().buyers, chosen.user_id.nunique())
    assert reach.buyers_between(sketches, "1999-01-01", "1999-02-01").first().buyers == 0
