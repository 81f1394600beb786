"""Building the warehouse from folders of CSV files."""

import datetime as dt

import pytest

from cartograph.plans.loads import latest_build, load_csv_folders
from cartograph.session import run_folder
from cartograph.sources.csv_folder import csv_lines

EVENT_HEADER = "event_time,event_type,product_id,price,user_id,user_session"
ITEM_HEADER = "product_id,category_id,category_code,brand"


def _write(folder, name, text):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(text.encode())


def test_events_are_enriched_and_bad_lines_kept_apart(spark, tmp_path):
    good = '2023-03-01 10:00:00 UTC,purchase,7,2.50,5,"a,b"'
    _write(tmp_path / "events", "one.csv", f"﻿{EVENT_HEADER}\r\n{good}\r\n\r\nnot a time,view,7,1,5,s\r\n")
    _write(tmp_path / "events", "again", f"{EVENT_HEADER}\n{good}\n{good}\n,view,8,N/A,5,s")
    _write(tmp_path / "items", "items.csv", f"{ITEM_HEADER}\n7,2093931321790864813,,acme\n7,,beauty.skin,NaN\n")
    warehouse = run_folder(spark, "test")

    for _ in range(2):
        found = load_csv_folders(spark, str(tmp_path / "events"), str(tmp_path / "items"), warehouse)
        rows = {tuple(r) for r in found.collect()}
        assert (dt.datetime(2023, 3, 1, 10), "purchase", 7, 2.5, 5, "a,b", 2093931321790864813, "beauty.skin", "acme") in rows
        build = latest_build(spark, warehouse)
        audit = {r.table_name: (r.rows_before, r.rows_after) for r in spark.read.parquet(f"{build}/audit").collect()}
        bad = spark.read.parquet(f"{build}/quarantine/customer").select("file_name", "line").collect()
        assert audit["items"] == (2, 1)
        assert audit["events"][1] == found.count() == len(rows)
        assert ("one.csv", "not a time,view,7,1,5,s\r") in [tuple(r) for r in bad]


@pytest.mark.parametrize("split", ["200", "128m"])
def test_only_the_first_line_of_each_file_is_numbered(spark, tmp_path, split):
    for name in "abc":
        _write(tmp_path / "files", name, "\n".join([f"first {name}", *[f"line {i} of {name}" for i in range(300)]]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        rows = csv_lines(spark, str(tmp_path / "files"), "customer").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 903
    assert sorted((r.file_name, r.line) for r in rows if r.line_no == 1) == [(n, f"first {n}") for n in "abc"]


@pytest.mark.parametrize("names", [["_a.csv", ".b.csv", "c.csv", "_d=1", "e f+%41ü.csv"], ["_a.csv", ".b c+%41ü.csv"]])
def test_files_are_read_whatever_their_names(spark, tmp_path, names):
    for name in names:
        _write(tmp_path / "files", name, f"first {name}\nsecond {name}")
    rows = csv_lines(spark, str(tmp_path / "files"), "customer").collect()
    assert sorted((r.file_name, r.line_no or 2, r.line) for r in rows) == sorted(
        (n, i, f"{word} {n}") for n in names for i, word in ((1, "first"), (2, "second")))
    times = {r.file_name: r.arrived_at.timestamp() for r in rows}
    assert times == {n: pytest.approx((tmp_path / "files" / n).stat().st_mtime, abs=1) for n in names}


def test_only_files_in_the_folder_itself_are_read(spark, tmp_path):
    _write(tmp_path / "files", "a[1] {b}.csv", "direct")
    for folder in ("plain", "year=2023", "_hidden"):
        _write(tmp_path / "files" / folder, "b.csv", "below")
    assert [(r.file_name, r.line) for r in csv_lines(spark, str(tmp_path / "files"), "item").collect()] == [("a[1] {b}.csv", "direct")]
    (tmp_path / "empty").mkdir()
    assert csv_lines(spark, str(tmp_path / "empty"), "item").count() == 0
