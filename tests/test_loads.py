"""Landed-file ingestion and incremental loads against brute-force readings of the same lines."""

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import pandas as pd
import pytest

from cartograph.plans import loads
from cartograph.schemas import EVENT_COLUMNS, EVENT_LOG_SCHEMA, LANDING_SCHEMA
from tests.landing_reference import judge


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _landing(tables_dir):
    return pd.read_parquet(os.path.join(tables_dir, "landing_lines.parquet")).to_dict("records")


def _clean(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _shop_rows(tables_dir):
    df = pd.read_parquet(os.path.join(tables_dir, "shop_events.parquet"))
    df = df.astype(object).where(df.notna(), None)
    return [tuple(_clean(r[c]) for c in EVENT_COLUMNS) for r in df.to_dict("records")]


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _wh():
    return tempfile.mkdtemp(prefix="cartograph-wh-")


def test_ingest_event_files_matches_brute_force(spark, tables):
    judged = judge(_landing(tables), "customer")
    want = Counter((f, n) + row for f, n, k, row in judged if k == "good")
    got = Counter(_rows(loads.ingest_event_files(spark, tables, _wh())))
    assert got == want


def test_ingest_item_files_matches_brute_force(spark, tables):
    judged = judge(_landing(tables), "item")
    want = Counter((f, n) + row for f, n, k, row in judged if k == "good")
    got = Counter(_rows(loads.ingest_item_files(spark, tables, _wh())))
    assert got == want


def test_landing_file_report_matches_brute_force(spark, tables):
    rows = _landing(tables)
    judged = judge(rows, "customer") + judge(rows, "item")
    text = {(r["file_name"], r["line_no"]): (r["line"][:-1] if r["line"].endswith("\r") else r["line"])
            for r in rows}
    want = {}
    seen = set()
    for f, n, k, _ in sorted(judged):
        w = want.setdefault(f, Counter())
        w["lines"] += 1
        w[k] += 1
        if k == "good":
            if (f, text[(f, n)]) in seen:
                w["repeated"] += 1
            seen.add((f, text[(f, n)]))
    got = {r.file_name: r for r in loads.landing_file_report(spark, tables).collect()}
    assert set(got) == set(want)
    for f, w in want.items():
        r = got[f]
        assert (r.lines, r.empty, r.good, r.bad, r.repeated) == (
            w["lines"], w["empty"], w["good"], w["bad"], w["repeated"]), f
        assert r.lines == 1 + r.empty + r.good + r.bad


def test_incremental_load_is_distinct_union_and_rerun_safe(spark, tables):
    good = [row for _, _, k, row in judge(_landing(tables), "customer") if k == "good"]
    want = set(_shop_rows(tables)) | set(good)
    wh = _wh()
    first = _rows(loads.incremental_event_load(spark, tables, wh))
    assert len(first) == len(set(first))
    assert set(first) == want
    again = _rows(loads.incremental_event_load(spark, tables, wh))
    assert Counter(again) == Counter(first)


def _daily_sales(rows):
    """purchase_date -> (purchases, revenue, buyers), computed row by row."""
    days = {}
    for time, kind, _, price, user, _ in rows:
        if kind == "purchase":
            day = days.setdefault(time and time.date(), [0, [], set()])
            day[0] += 1
            day[1] += [] if price is None else [price]
            day[2] |= {user} - {None}
    return {d: (n, pytest.approx(math.fsum(prices)) if prices else None, len(users)) for d, (n, prices, users) in days.items()}


def test_refresh_daily_sales_equals_full_recomputation(spark, tables):
    good = [row for _, _, k, row in judge(_landing(tables), "customer") if k == "good"]
    want = _daily_sales(set(_shop_rows(tables)) | set(good))
    wh = _wh()
    for _ in range(2):
        rows = _rows(loads.refresh_daily_sales(spark, tables, wh))
        assert len(rows) == len(want)
        assert {r[0]: r[1:] for r in rows} == want


def test_daily_sales_catch_up_after_a_stop_between_merge_and_refresh(spark, data_root, monkeypatch):
    tables = os.path.join(data_root, "odd")
    good = [row for _, _, k, row in judge(_landing(tables), "customer") if k == "good"]
    wh = _wh()
    with monkeypatch.context() as stopped:
        stopped.setattr(loads, "daily_sales", lambda purchases: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loads.refresh_daily_sales(spark, tables, wh)
    got = {r[0]: tuple(r[1:]) for r in _rows(loads.refresh_daily_sales(spark, tables, wh))}
    assert got == _daily_sales(set(_shop_rows(tables)) | set(good))


def test_a_load_stopped_before_its_step_is_recorded_adds_nothing_twice(spark, data_root, monkeypatch):
    tables = os.path.join(data_root, "odd")
    good = [row for _, _, k, row in judge(_landing(tables), "customer") if k == "good"]
    wh, record = _wh(), loads.record_step

    def stop(spark, wh, load_id, step):
        if load_id != loads.INITIAL and step in (loads.MERGED, loads.LOGGED):
            raise RuntimeError("stopped")
        record(spark, wh, load_id, step)

    with monkeypatch.context() as stopped:
        stopped.setattr(loads, "record_step", stop)
        for job in (loads.incremental_event_load, loads.append_event_batch):
            with pytest.raises(RuntimeError, match="stopped"):
                job(spark, tables, wh)
    assert Counter(_rows(loads.incremental_event_load(spark, tables, wh))) == Counter(set(_shop_rows(tables)) | set(good))
    n_shop = len(pd.read_parquet(os.path.join(tables, "shop_events.parquet")))
    assert loads.append_event_batch(spark, tables, wh).count() == n_shop + len(good)


def test_a_landed_file_may_reuse_the_name_of_a_logged_one(spark, tmp_path):
    time = dt.datetime(2023, 1, 1)
    event = (time, "view", 1, 2.0, 3, "s", "2023.csv")
    spark.createDataFrame([event] * 2, EVENT_LOG_SCHEMA).write.parquet(f"{tmp_path}/shop_events.parquet")
    lines = ["header", "2023-01-01 00:00:00 UTC,view,1,2.0,3,s"]
    spark.createDataFrame([("customer", "2023.csv", n, line, time) for n, line in enumerate(lines, 1)],
                          LANDING_SCHEMA).write.parquet(f"{tmp_path}/landing_lines.parquet")
    wh = _wh()
    for _ in range(2):
        assert _rows(loads.append_event_batch(spark, str(tmp_path), wh)) == [event] * 3


def test_merge_catalog_updates_equals_consolidating_everything(spark, tables):
    items = judge(_landing(tables), "item")
    cat = pd.read_parquet(os.path.join(tables, "catalog_rows.parquet"))
    from decimal import Decimal
    rows = []
    for r in cat.astype(object).where(cat.notna(), None).to_dict("records"):
        cid = r["category_id"]
        rows.append((r["product_id"], None if cid in (None, "NaN") else Decimal(cid),
                     None if r["category_code"] == "NaN" else r["category_code"],
                     None if r["brand"] == "NaN" else r["brand"]))
    rows += [row for _, _, k, row in items if k == "good"]
    want = {}
    for pid, cid, code, brand in rows:
        cur = want.setdefault(pid, [None, None, None])
        for i, v in enumerate([cid, code, brand]):
            if v is not None and (cur[i] is None or (v.encode() if isinstance(v, str) else v) >
                                  (cur[i].encode() if isinstance(cur[i], str) else cur[i])):
                cur[i] = v
    wh = _wh()
    got = {r[0]: list(r[1:]) for r in _rows(loads.merge_catalog_updates(spark, tables, wh))}
    assert got == want
    again = {r[0]: list(r[1:]) for r in _rows(loads.merge_catalog_updates(spark, tables, wh))}
    assert again == got


def test_append_event_batch_keeps_every_row(spark, tables):
    judged = judge(_landing(tables), "customer")
    n_good = sum(1 for _, _, k, _ in judged if k == "good")
    n_shop = len(pd.read_parquet(os.path.join(tables, "shop_events.parquet")))
    wh = _wh()
    log = loads.append_event_batch(spark, tables, wh)
    assert log.count() == n_shop + n_good
    assert loads.append_event_batch(spark, tables, wh).count() == n_shop + n_good


def test_build_warehouse_equals_enrichment_and_audit(spark, tables):
    from cartograph.plans import jobs
    wh = _wh()
    built = _rows(loads.build_warehouse(spark, tables, wh))
    assert Counter(built) == Counter(_rows(jobs.enrich_events(spark, tables)))
    audit = sorted(_rows(spark.read.parquet(f"{loads.latest_build(spark, wh)}/audit")))
    assert audit == sorted(_rows(jobs.dedup_audit(spark, tables)))
    rebuilt = _rows(loads.build_warehouse(spark, tables, wh))
    assert Counter(rebuilt) == Counter(built)


def test_a_build_counts_rows_without_reading_the_events_again(spark, sf0001, monkeypatch):
    events, seen = loads.shop_events(spark, sf0001), spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(loads, "shop_events", lambda *_: events.mapInArrow(watched, events.schema))
    wh = _wh()
    built = loads.build_warehouse(spark, sf0001, wh)
    assert seen.value <= 2 * events.count()  # to find the time ranges, and to deal the events by them
    audit = {r.table_name: (r.rows_before, r.rows_after) for r in spark.read.parquet(f"{loads.latest_build(spark, wh)}/audit").collect()}
    assert audit["events"] == (events.count(), built.count())
