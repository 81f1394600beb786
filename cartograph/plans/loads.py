"""Loading jobs: build the warehouse, ingest landed files, merge them incrementally,
upsert the catalogue and refresh the daily sales table.

All state lives in folders below a warehouse folder (by default a new run
folder under ``spark.checkpoint.dir``), so any executor or the driver can be
lost and the job rerun:

* the plan assigns every landed file to one load before anything is loaded, so a
  load has the same id and the same files when it is repeated;
* landed lines are parsed once per load and stored partitioned by their
  verdict (good / bad / header / empty); loads and quarantine read a pruned
  partition of that staging table;
* every table keeps the rows of a load in partitions of their own, and repeating
  the load replaces just these;
* the steps table records what each load has been through.  A job takes up the
  loads that lack its step, also those that a stopped run left behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from cartograph.functions.cleaning import money_sum
from cartograph.operators import warehouse as W
from cartograph.schemas import EVENT_COLUMNS, EVENT_LOG_SCHEMA, EVENT_SCHEMA, ITEM_COLUMNS, ITEM_SCHEMA
from cartograph.session import run_folder
from cartograph.sources import landing as L
from cartograph.sources.csv_folder import csv_lines
from cartograph.sources.tables import catalog_rows, landing_lines, shop_events

INITIAL = "000000"  # the load that holds the tables stored before any file landed
NO_DAY = "none"  # partition of rows without a time
STAGED, LOGGED, MERGED, REFRESHED, CATALOGUED, BUILT = "staged", "logged", "merged", "refreshed", "catalogued", "built"
_JUDGES = {L.EVENT_FOLDER: L.judge_event_lines, L.ITEM_FOLDER: L.judge_item_lines}
_DAILY_SCHEMA = "purchase_date date, purchases bigint, revenue double, buyers bigint, day string"


def _with_text(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields]
                        + [T.StructField(n, T.StringType()) for n in names])


LOG_SCHEMA = T.StructType([*EVENT_LOG_SCHEMA.fields, T.StructField("line_no", T.LongType()),
                           T.StructField("load_id", T.StringType()), T.StructField("file", T.StringType())])
EVENT_TABLE_SCHEMA = _with_text(EVENT_SCHEMA, "load_id", "event_day")


def _wh(spark: SparkSession, warehouse_dir: str | None, job: str) -> str:
    return warehouse_dir or run_folder(spark, job)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path``, without rows if none were written yet."""
    try:
        stored = spark.read.schema(schema).parquet(path)
        stored.schema  # a missing folder is noticed here at the latest
        return stored
    except AnalysisException:
        return spark.createDataFrame([], schema)


def replace_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Write ``df`` partitioned by ``columns``; only partitions that it has rows for are replaced."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def grouped_for_write(df: DataFrame, period: str) -> DataFrame:
    """Bring rows of a period together before a write partitioned by it.

    Small periods share a task and large ones are split, rows without a time included.
    """
    return df.hint("rebalance", F.col(period))


def counted(df: DataFrame, rows: Observation) -> DataFrame:
    """``df``, whose number of rows is in ``rows.get["n"]`` once a write has used it, without a read of its own.

    Use it only after the last shuffle, where every row passes exactly once, also when tasks are repeated.
    """
    return df.observe(rows, F.count(F.lit(1)).alias("n"))


def distinct_in_time_order(events: DataFrame, rows: Observation | None = None) -> DataFrame:
    """The distinct ``events``, dealt over tasks by time, so they can be stored by day without a second shuffle.

    Ranges cover all event columns: equal rows meet in one task, and a busy day or rows without a time are split.
    If ``rows`` is given, it counts ``events`` with their repeats.
    """
    dealt = events.repartitionByRange(*EVENT_COLUMNS)
    return (counted(dealt, rows) if rows else dealt).distinct()


# Loads: which files they hold and what they have been through


def record_step(spark: SparkSession, wh: str, load_id: str, step: str) -> None:
    spark.createDataFrame([(load_id, step)], "load_id string, step string").coalesce(1).write.mode("append").parquet(
        f"{wh}/steps")


def loads_with(spark: SparkSession, wh: str, step: str) -> list[str]:
    """Ids of the loads that have been through ``step``, oldest first."""
    steps = read_stored(spark, f"{wh}/steps", "load_id string, step string")
    return sorted(r.load_id for r in steps.where(F.col("step") == step).select("load_id").distinct().collect())


def plan_loads(landing: DataFrame, folder: str, wh: str) -> list[str]:
    """Assign landed files without a load to a new one; returns the ids of all loads, oldest first."""
    spark, path, schema = landing.sparkSession, f"{wh}/plan/{folder}", "file_name string, arrived_at timestamp_ntz, load_id string"

    def ids() -> list[str]:
        return sorted(r.load_id for r in read_stored(spark, path, schema).select("load_id").distinct().collect())

    load_id = f"{len(ids()) + 1:06d}-{folder}-{uuid.uuid4().hex[:8]}"
    (landing.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
     .join(read_stored(spark, path, schema), "file_name", "left_anti")
     .withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(path))
    return ids()


def stage_lines(judged: DataFrame, path: str) -> DataFrame:
    """Store judged lines partitioned by ``kind`` (one parse pass) and return the stored table.

    A good line is kept as its typed columns only, any other one as it landed.
    """
    lines = judged.drop("text").withColumn("line", F.when(F.col("kind") != L.GOOD, F.col("line")))
    replace_partitions(lines, path, "kind")
    return _staged(judged, path)


def _staged_schema(judged: DataFrame) -> T.StructType:
    return T.StructType([*[f for f in judged.schema.fields if f.name not in ("kind", "text")], judged.schema["kind"]])


def _staged(judged: DataFrame, path: str) -> DataFrame:
    return judged.sparkSession.read.schema(_staged_schema(judged)).parquet(path)


def all_staged(spark: SparkSession, tables_dir: str, folder: str, wh: str) -> DataFrame:
    """The judged lines of every load of ``folder``, as they were stored when it was loaded."""
    schema = _staged_schema(_JUDGES[folder](landing_lines(spark, tables_dir)))
    return read_stored(spark, f"{wh}/staging/{folder}/*", schema)


def quarantine(staged: DataFrame, path: str) -> None:
    """Write bad lines (folder, file_name, line_no, line, arrived_at) to the quarantine table."""
    replace_partitions(L.bad_lines(staged), path, "file_name")


def pending_loads(spark: SparkSession, tables_dir: str, folder: str, wh: str, step: str) -> Iterator[tuple[str, DataFrame]]:
    """(load id, judged lines) of every load of ``folder`` that has not been through ``step``.

    A load's step is recorded when the caller asks for the next load, so one that fails is given out again.
    """
    landing = landing_lines(spark, tables_dir).where(F.col("folder") == folder)
    loads, done, staged = plan_loads(landing, folder, wh), loads_with(spark, wh, step), loads_with(spark, wh, STAGED)
    for load_id in loads:
        if load_id in done:
            continue
        files = spark.read.parquet(f"{wh}/plan/{folder}").where(F.col("load_id") == load_id)
        judged = _JUDGES[folder](landing.join(files.select("file_name"), "file_name", "left_semi"))
        path = f"{wh}/staging/{folder}/{load_id}"
        if load_id not in staged:
            quarantine(stage_lines(judged, path), f"{wh}/quarantine/{folder}")
            record_step(spark, wh, load_id, STAGED)
        yield load_id, _staged(judged, path)
        record_step(spark, wh, load_id, step)


# Event log and raw catalogue: every row as it came


def _log_landed_events(spark: SparkSession, tables_dir: str, wh: str) -> DataFrame:
    """Add the good lines of pending event files to the log, one partition per file; returns the log."""
    for load_id, staged in pending_loads(spark, tables_dir, L.EVENT_FOLDER, wh, LOGGED):
        rows = L.good_events(staged).withColumn("source_file", F.col("file_name")).withColumnRenamed("file_name", "file")
        replace_partitions(rows.withColumn("load_id", F.lit(load_id)), f"{wh}/event_log", "load_id", "file")
    return read_stored(spark, f"{wh}/event_log", LOG_SCHEMA)


def ingest_event_files(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Parse landed event files, quarantine bad lines and load good rows into the event log.

    A file loads completely or not at all, and loading it again replaces it
    instead of adding it twice.  Returns file_name, line_no and the six event
    columns of every good line (repeated lines stay).
    """
    log = _log_landed_events(spark, tables_dir, _wh(spark, warehouse_dir, "ingest_event_files"))
    return log.where(F.col("load_id") != INITIAL).select(F.col("source_file").alias("file_name"), "line_no", *EVENT_COLUMNS)


def append_event_batch(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """The event log after appending every good line of each landed event file as it is.

    Nothing is deduplicated: repeated lines and resent files are appended
    again, and a landed file may have the name of one that the log already
    holds.  A missing log is created from the stored one.
    """
    wh = _wh(spark, log_dir, "append_event_batch")
    if INITIAL not in loads_with(spark, wh, LOGGED):
        # The stored log is one partition, written as it is read: dealing it by file would sort all of it in memory.
        stored = shop_events(spark, tables_dir).select(*EVENT_COLUMNS, "source_file")
        stored.write.mode("overwrite").parquet(f"{wh}/event_log/load_id={INITIAL}/file={INITIAL}")
        record_step(spark, wh, INITIAL, LOGGED)
    return _log_landed_events(spark, tables_dir, wh).select(*EVENT_COLUMNS, "source_file")


def ingest_item_files(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Parse landed catalogue files, quarantine bad lines and append good rows to the raw catalogue."""
    wh = _wh(spark, warehouse_dir, "ingest_item_files")
    table = f"{wh}/catalog_rows"
    for load_id, staged in pending_loads(spark, tables_dir, L.ITEM_FOLDER, wh, LOGGED):
        rows = L.good_items(staged).withColumns({"load_id": F.lit(load_id), "file": F.col("file_name")})
        replace_partitions(rows, table, "load_id", "file")
    schema = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                           *_with_text(ITEM_SCHEMA, "load_id", "file").fields])
    return read_stored(spark, table, schema).select("file_name", "line_no", *ITEM_COLUMNS)


def landing_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.landing_file_report(landing_lines(spark, tables_dir))


# Distinct event table with incremental merges


def _null_safe_match(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def day_of(column: str) -> Column:
    """The calendar day of a date or time as text, ``NO_DAY`` if it is missing."""
    return F.coalesce(F.col(column).cast("date").cast("string"), F.lit(NO_DAY))


def _days(df: DataFrame) -> list[str]:
    """The days in ``df``: as many as the calendar has, however many rows there are."""
    return [r.event_day for r in df.select("event_day").distinct().collect()]


def not_stored(rows: DataFrame, stored: DataFrame, time_column: str) -> DataFrame:
    """The distinct ``rows`` that ``stored`` lacks, nulls equal.

    Both meet in time order: equal rows share a task, neighbours compress well on the way, and the result can be
    written by day as it is.
    """
    columns = rows.columns
    both = W.union_batches(stored.select(*columns, F.lit(True).alias("known")), rows.withColumn("known", F.lit(False)))
    return (both.repartitionByRange(time_column, *[c for c in columns if c != time_column])
            .groupBy(*columns).agg(F.max("known").alias("known")).where(~F.col("known")).select(*columns))


def add_new_rows(rows: DataFrame, time_column: str, table: str, load_id: str) -> DataFrame:
    """Store the distinct ``rows`` that no other load has stored; returns what this load holds.

    The table is partitioned by load and day.  Only the days of ``rows`` are
    read, and repeating a load replaces its own rows.
    """
    spark, columns, schema = rows.sparkSession, rows.columns, _with_text(rows.schema, "load_id", "event_day")
    days = _days(rows.select(day_of(time_column).alias("event_day")))
    stored = read_stored(spark, table, schema).where(F.col("event_day").isin(days) & (F.col("load_id") != load_id))
    new = not_stored(rows, stored, time_column).withColumns({"load_id": F.lit(load_id), "event_day": day_of(time_column)})
    replace_partitions(new, table, "load_id", "event_day")
    return read_stored(spark, table, schema).where(F.col("load_id") == load_id).select(*columns)


def read_event_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored distinct events with the load that added each and its day."""
    return read_stored(spark, table, EVENT_TABLE_SCHEMA)


def load_landed_events(spark: SparkSession, tables_dir: str, wh: str) -> DataFrame:
    """Merge every pending landed event file into the distinct-event table, which starts as the stored log."""
    table = f"{wh}/events"
    if INITIAL not in loads_with(spark, wh, MERGED):
        rows = distinct_in_time_order(W.clean_events(shop_events(spark, tables_dir))).withColumns(
            {"load_id": F.lit(INITIAL), "event_day": day_of("event_time")})
        replace_partitions(rows, table, "load_id", "event_day")
        record_step(spark, wh, INITIAL, MERGED)
    for load_id, staged in pending_loads(spark, tables_dir, L.EVENT_FOLDER, wh, MERGED):
        add_new_rows(L.good_events(staged).select(*EVENT_COLUMNS), "event_time", table, load_id)
    return read_event_table(spark, table)


def incremental_event_load(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The distinct-event table after merging every landed event file into it."""
    return load_landed_events(spark, tables_dir, _wh(spark, warehouse_dir, "incremental_event_load")).select(*EVENT_COLUMNS)


# Daily sales, refreshed for touched dates only


def daily_sales(purchases: DataFrame) -> DataFrame:
    """purchase_date, purchases, revenue, buyers."""
    return (purchases.groupBy(F.to_date("event_time").alias("purchase_date"))
            .agg(F.count(F.lit(1)).alias("purchases"), money_sum("price").alias("revenue"),
                 F.count_distinct("user_id").alias("buyers")))


def refresh_daily_sales(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Merge landed event files, then rewrite the stored daily sales only for the dates they touched.

    Loads whose days were not refreshed yet are taken up, also after a stop
    between the merge and the refresh.  The result equals a full recomputation.
    """
    wh = _wh(spark, warehouse_dir, "refresh_daily_sales")
    events, refreshed = load_landed_events(spark, tables_dir, wh), loads_with(spark, wh, REFRESHED)
    loads = [i for i in loads_with(spark, wh, MERGED) if i not in refreshed]
    if loads:
        touched = _days(W.purchases(events.where(F.col("load_id").isin(loads))))
        sales = daily_sales(W.purchases(events.where(F.col("event_day").isin(touched))))
        replace_partitions(sales.withColumn("day", day_of("purchase_date")), f"{wh}/daily_sales", "day")
        for load_id in loads:
            record_step(spark, wh, load_id, REFRESHED)
    return read_stored(spark, f"{wh}/daily_sales", _DAILY_SCHEMA).drop("day")


# Catalogue: consolidated table replaced by versions


def read_catalog(spark: SparkSession, wh: str, version: str | None = None) -> DataFrame:
    """A version of the consolidated catalogue, named by its last load; by default the newest complete one."""
    version = version or loads_with(spark, wh, CATALOGUED)[-1]
    rows = read_stored(spark, f"{wh}/catalog", _with_text(ITEM_SCHEMA, "version"))
    return rows.where(F.col("version") == version).select(*ITEM_COLUMNS)


def merge_catalog_updates(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Upsert landed catalogue rows into the consolidated catalogue.

    The new content reads the current version, so it is written as the next
    one, which readers take only when it is complete.  Consolidation takes
    maxima per column, so merging updates one load at a time, in any order,
    equals consolidating all rows at once.
    """
    wh = _wh(spark, warehouse_dir, "merge_catalog_updates")

    def write(items: DataFrame, version: str) -> None:
        replace_partitions(W.consolidate_items(items).withColumn("version", F.lit(version)), f"{wh}/catalog", "version")

    if not loads_with(spark, wh, CATALOGUED):
        write(catalog_rows(spark, tables_dir), INITIAL)
        record_step(spark, wh, INITIAL, CATALOGUED)
    for load_id, staged in pending_loads(spark, tables_dir, L.ITEM_FOLDER, wh, CATALOGUED):
        write(read_catalog(spark, wh).unionByName(L.good_items(staged).select(*ITEM_COLUMNS)), load_id)
    return read_catalog(spark, wh)


# The warehouse


def latest_build(spark: SparkSession, wh: str) -> str:
    """Folder of the newest complete build: events, items and audit."""
    return f"{wh}/builds/{loads_with(spark, wh, BUILT)[-1]}"


def build_warehouse(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load events and catalogue, remove repeat events, consolidate the catalogue, store both.

    Inputs are bound by position to the fixed schemas.  The enriched events
    are partitioned by month, so reports over a period prune files.  Row
    counts before and after each cleaning step are taken while the tables are
    written, except for those of raw catalogue rows (a column-less scan), and
    are stored as the audit table.
    Every build has a folder of its own, and readers stay with the last one
    until the next is complete.
    """
    wh = _wh(spark, warehouse_dir, "build_warehouse")
    return _store_build(by_position(shop_events(spark, tables_dir), EVENT_COLUMNS),
                        by_position(catalog_rows(spark, tables_dir), ITEM_COLUMNS), wh, _new_build(spark, wh))


def load_csv_folders(spark: SparkSession, events_dir: str, items_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build the warehouse from a folder of event CSV files and a folder of catalogue CSV files.

    Lines are judged like those of landed files; bad ones are kept in the
    build's quarantine with their file name.  Running it again makes a new
    build from the files that are there then, so nothing is added twice.
    """
    wh = _wh(spark, warehouse_dir, "load_csv_folders")
    build = _new_build(spark, wh)
    staged = {}
    for folder, path in ((L.EVENT_FOLDER, events_dir), (L.ITEM_FOLDER, items_dir)):
        judged = _JUDGES[folder](csv_lines(spark, path, folder))
        judged.write.partitionBy("kind").parquet(f"{wh}/builds/{build}/staging/{folder}")
        staged[folder] = spark.read.schema(judged.schema).parquet(f"{wh}/builds/{build}/staging/{folder}")
        L.bad_lines(staged[folder]).write.parquet(f"{wh}/builds/{build}/quarantine/{folder}")
    return _store_build(L.good_events(staged[L.EVENT_FOLDER]).select(*EVENT_COLUMNS),
                        L.good_items(staged[L.ITEM_FOLDER]).select(*ITEM_COLUMNS), wh, build)


def _new_build(spark: SparkSession, wh: str) -> str:
    return f"{len(loads_with(spark, wh, BUILT)) + 1:06d}-{uuid.uuid4().hex[:8]}"


def enriched_by_month(raw_ev: DataFrame, items: DataFrame, rows: Observation | None = None) -> DataFrame:
    """The distinct events with their attributes and month.

    Equal events get equal attributes, so they are made distinct on the way from the join to the monthly files.
    An event meets one product at most, so ``rows``, if given, counts those of ``raw_ev``.
    """
    return distinct_in_time_order(W.enrich_events(W.clean_events(raw_ev), items), rows).withColumn(
        "month", F.trunc(F.to_date("event_time"), "month"))


def _store_build(raw_ev: DataFrame, raw_it: DataFrame, wh: str, build: str) -> DataFrame:
    """Clean and store events, items and audit as ``build``; returns the enriched events."""
    spark, folder = raw_ev.sparkSession, f"{wh}/builds/{build}"
    events_read, events_stored, items_stored = Observation(), Observation(), Observation()
    counted(W.consolidate_items(raw_it), items_stored).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    counted(enriched_by_month(raw_ev, items, events_read), events_stored).write.partitionBy("month").parquet(
        f"{folder}/events")
    events = spark.read.parquet(f"{folder}/events")

    audit = spark.createDataFrame(
        [("events", events_read.get["n"], events_stored.get["n"]), ("items", raw_it.count(), items_stored.get["n"])],
        "table_name string, rows_before bigint, rows_after bigint")
    audit.write.parquet(f"{folder}/audit")
    record_step(spark, wh, build, BUILT)
    return events.select(*W.ENRICHED_COLUMNS)


def by_position(df: DataFrame, names: list[str]) -> DataFrame:
    """Bind the first ``len(names)`` columns to ``names`` by position, ignoring header names."""
    return df.select(*[F.col(df.columns[i]).alias(n) for i, n in enumerate(names)])
