"""Visits against a reading of each shopper's events one by one, with files landing in turns."""

import datetime as dt
from collections import defaultdict

import pytest

from cartograph.operators import visits as V
from cartograph.plans import visits
from cartograph.schemas import EVENT_SCHEMA
from tests.test_loads import _rows

PAUSE = dt.timedelta(minutes=30)


def _visits(events):
    """Brute force: walk through each shopper's distinct events in time order."""
    by_user = defaultdict(list)
    for time, kind, _, price, user, _ in set(events):
        if time is not None and user is not None:
            by_user[int(user)].append((time, kind, price))
    found = {}
    for user, rows in by_user.items():
        rows.sort(key=lambda r: r[0])
        last = start = None
        for time, kind, price in rows:
            if last is None or time - last >= PAUSE:
                start = time
                found[user, start] = [time, 0, 0, None]
            visit, last = found[user, start], time
            visit[0] = time
            visit[1] += 1
            if kind == "purchase":
                visit[2] += 1
                if price is not None:
                    visit[3] = (visit[3] or 0) + price
    return found


def _found(df):
    rows = df.collect()
    found = {(r.user_id, r.visit_start): [r.visit_end, r.events, r.purchases, r.spend] for r in rows}
    assert len(found) == len(rows)
    return found


def _assert_same(got, want):
    assert got.keys() == want.keys()
    for key, (*counts, spend) in want.items():
        assert got[key][:3] == counts
        assert got[key][3] == (None if spend is None else pytest.approx(spend))


def _at(minute, user=1, kind="view", price=None):
    return (dt.datetime(2023, 1, 31, 23) + dt.timedelta(minutes=minute), kind, 1, price, user, None)


def _refresh(spark, wh, *loads):
    """Store each load's events as merged ones and refresh the visits after each."""
    for number, events in loads:
        spark.createDataFrame(events, EVENT_SCHEMA).withColumns(
            {"load_id": visits.F.lit(number), "event_day": visits.L.day_of("event_time")}).write.mode("append").partitionBy(
            "load_id", "event_day").parquet(f"{wh}/events")
        visits.L.record_step(spark, wh, number, visits.L.MERGED)
        found = visits.refresh_visits(spark, wh)
    return _found(V.visit_report(found))


def test_late_events_extend_and_join_stored_visits(spark, tmp_path):
    first = [_at(0), _at(50, kind="purchase", price=2.5), _at(80), _at(0, user=2)]
    late = [_at(25, kind="purchase", price=1e15), _at(-29.5, user=2), _at(500, user=3)]
    got = _refresh(spark, str(tmp_path), ("1", first))
    assert sorted(start.minute for user, start in got if user == 1) == [0, 20, 50]  # exactly 30 minutes part two visits
    got = _refresh(spark, str(tmp_path), ("2", late))
    _assert_same(got, _visits(first + late))
    assert got[1, _at(0)[0]] == [_at(50)[0], 3, 2, pytest.approx(1e15 + 2.5)]


def test_a_shopper_with_many_events_leaves_few_stays(spark):
    rows = spark.range(200_000).selectExpr("timestampadd(SECOND, cast(id as int), timestamp_ntz'2023-01-01') as event_time",
                                           "'view' as event_type", "1.0 as price", "7L as user_id")
    stays = V.event_stays(rows)
    assert stays.count() <= 48 * 3
    assert [tuple(r)[3] for r in _rows(V.merge_stays(V.with_visit(stays)))] == [200_000]
