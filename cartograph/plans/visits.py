"""The stored table of visits, corrected as late events land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartograph.operators import visits as V
from cartograph.operators.warehouse import union_batches
from cartograph.plans import loads as L
from cartograph.plans import snapshots as S
from cartograph.plans.common import store


def _write_days(stays: DataFrame, table: str, run: str) -> list[str]:
    """Write ``stays`` by the day on which they start; returns the new folders."""
    rows = stays.withColumn("day", L.day_of("visit_start"))
    L.grouped_for_write(rows, "day").write.partitionBy("day").parquet(f"{table}/{run}/visits")
    written = L.read_stored(stays.sparkSession, f"{table}/{run}/visits", "day string")
    return [f"{run}/visits/day={r.day}" for r in written.distinct().collect()]


def refresh_visits(spark: SparkSession, wh: str, pause_minutes: int = V.PAUSE_MINUTES) -> DataFrame:
    """Bring the stored visits of the warehouse folder ``wh`` in line with its events; returns them as stays.

    Only events of loads that the table lacks are read.  Their stays are merged with the stored visits that they touch, and
    only the days on which these start are rewritten.
    """
    table = f"{wh}/visits"
    now, merged = S.latest(spark, table), L.loads_with(spark, wh, L.MERGED)
    folders, known = (now.folders, now.note["loads"]) if now else ([], [])
    missing = [i for i in merged if i not in known]
    if missing:
        run = S.new_folder()
        events = L.read_event_table(spark, f"{wh}/events").where(F.col("load_id").isin(missing))
        new = store(V.event_stays(events, pause_minutes), f"{table}/{run}/new")
        if folders:
            folders = _correct_days(new, table, folders, run, pause_minutes)
        else:
            folders = _write_days(V.merge_stays(V.with_visit(new, pause_minutes)), table, run)
        folders = S.publish(spark, table, folders, {"loads": merged}).folders
    return S.read_folders(spark, table, folders, V.STAY_SCHEMA)


def _correct_days(new: DataFrame, table: str, folders: list[str], run: str, pause_minutes: int) -> list[str]:
    """Merge the ``new`` stays into the stored visits; returns the folders that then make up the table."""
    spark = new.sparkSession
    # Visits that ended a pause before the first new stay can't change; file statistics skip them.
    earliest = new.agg((F.min("visit_start") - F.make_dt_interval(mins=F.lit(pause_minutes))).cast("string")).first()[0]
    if earliest is None:
        return folders
    near = S.read_folders(spark, table, folders, V.STAY_SCHEMA).where(F.col("visit_end") > F.lit(earliest).cast("timestamp_ntz"))
    rows = V.with_visit(union_batches(near.withColumn("is_new", F.lit(False)), new.withColumn("is_new", F.lit(True))),
                        pause_minutes)
    visit = Window.partitionBy("user_id", "visit")
    changed = store(rows.withColumn("changes", F.max("is_new").over(visit)).where("changes").drop("changes"),
                    f"{table}/{run}/changed")
    days = {r.day for r in changed.select(L.day_of("visit_start").alias("day")).distinct().collect()}
    stale = [f for f in folders if f.rpartition("=")[2] in days]
    kept = S.read_folders(spark, table, stale, V.STAY_SCHEMA).join(
        changed.where(~F.col("is_new")).select("user_id", "visit_start"), ["user_id", "visit_start"], "left_anti")
    return [f for f in folders if f not in stale] + _write_days(union_batches(kept, V.merge_stays(changed)), table, run)


def customer_visits(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load all landed event files and return every shopper's visits, told apart by pauses of 30 minutes or more.

    Session ids play no part.  Files may land in any order: a late event extends a stored visit or joins two.
    """
    wh = L._wh(spark, warehouse_dir, "customer_visits")
    L.load_landed_events(spark, tables_dir, wh)
    return V.visit_report(refresh_visits(spark, wh))
