"""Continuous ingestion of landed event files and running reports over them.

The source is a folder that receives one Parquet file of lines (folder,
file_name, line_no, line, arrived_at) per landed CSV file, or per group of
small ones; Structured Streaming reads it in arrival order, several files per
micro-batch when many wait, and records its progress in a checkpoint.

Late rows must always count, so no watermark may evict state.  Instead of an
ever-growing in-memory state store, the state lives in tables under
``state_dir`` on shared storage, and every micro-batch is applied by
``foreachBatch`` with writes keyed by its batch id:

* ``events`` - distinct good rows, partitioned by batch and event date.  A batch
  stores the rows that no other batch has (only the dates it touches are read),
  and a replayed batch replaces its own;
* ``buyer_days`` - distinct (purchase date, buyer) pairs, maintained the same way;
* ``deltas/*/batch=<id>`` - what each batch added to the running reports
  (events per type; purchases, revenue and new buyers per day), recomputed from
  the rows tagged with that batch and overwritten on replay.  A report is the
  sum of its deltas.

Bad lines go to ``quarantine/batch=<id>``.  A restart resumes from the
checkpoint and yields the same final tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cartograph.functions.cleaning import money_parts, money_total
from cartograph.plans.loads import add_new_rows, read_event_table, stage_lines
from cartograph.schemas import EVENT_COLUMNS, LANDING_SCHEMA
from cartograph.sources import landing as L

PURCHASE = "purchase"
BACKLOG_BATCHES = 2  # micro-batches that take in all files of the folder, however many there are


def landed_line_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Streaming lines of landed event files, oldest file first."""
    return (spark.readStream.schema(LANDING_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", False)
            .parquet(source_dir)
            .where(F.col("folder") == L.EVENT_FOLDER))


def apply_batch(spark: SparkSession, lines: DataFrame, batch_id: int, state_dir: str) -> None:
    """Apply one micro-batch of landed lines to the state tables (idempotent per batch id)."""
    tag = f"batch-{batch_id}"
    staged = stage_lines(L.judge_event_lines(lines), f"{state_dir}/staging/batch={batch_id}")
    (staged.where(F.col("kind") == L.BAD).select("folder", "file_name", "line_no", "line", "arrived_at")
     .write.mode("overwrite").parquet(f"{state_dir}/quarantine/batch={batch_id}"))
    added = add_new_rows(L.good_events(staged).select(*EVENT_COLUMNS), "event_time", f"{state_dir}/events", tag)
    purchases = added.where(F.col("event_type") == PURCHASE)
    new_pairs = add_new_rows(purchases.select(F.to_date("event_time").alias("purchase_date"), "user_id"),
                             "purchase_date", f"{state_dir}/buyer_days", tag)

    (added.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))
     .write.mode("overwrite").parquet(f"{state_dir}/deltas/event_types/batch={batch_id}"))
    exact, rest = money_parts("price")
    day_rows = (purchases.groupBy(F.to_date("event_time").alias("purchase_date"))
                .agg(F.count(F.lit(1)).alias("purchases"), exact.alias("exact_revenue"), rest.alias("other_revenue")))
    day_buyers = new_pairs.groupBy("purchase_date").agg(F.count("user_id").alias("buyers"))
    (day_rows.join(day_buyers, day_rows["purchase_date"].eqNullSafe(day_buyers["purchase_date"]), "full")
     .select(F.coalesce(day_rows["purchase_date"], day_buyers["purchase_date"]).alias("purchase_date"),
             F.coalesce("purchases", F.lit(0)).alias("purchases"), "exact_revenue", "other_revenue",
             F.coalesce("buyers", F.lit(0)).alias("buyers"))
     .write.mode("overwrite").parquet(f"{state_dir}/deltas/days/batch={batch_id}"))


def files_per_batch(spark: SparkSession, source_dir: str) -> int:
    """How many files a micro-batch takes so that ``BACKLOG_BATCHES`` of them take in the whole folder.

    Every micro-batch has fixed costs and compares its rows with those stored before, so their number must
    not grow with the number of files.
    """
    try:
        files = len(spark.read.schema(LANDING_SCHEMA).parquet(source_dir).inputFiles())
    except AnalysisException:  # nothing has landed yet
        return 1
    return max(1, -(-files // BACKLOG_BATCHES))


def run_landed_stream(spark: SparkSession, source_dir: str, state_dir: str, files_per_trigger: int | None = None):
    """Process every landed file available now, then stop; rerun to continue after a stop."""
    query = (landed_line_stream(spark, source_dir, files_per_trigger or files_per_batch(spark, source_dir)).writeStream
             .foreachBatch(lambda df, batch_id: apply_batch(spark, df, batch_id, state_dir))
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def ingested_events(spark: SparkSession, state_dir: str) -> DataFrame:
    """The distinct good rows of every processed file."""
    return read_event_table(spark, f"{state_dir}/events").select(*EVENT_COLUMNS)


def running_event_type_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """event_type, count over the distinct rows processed so far."""
    return (spark.read.parquet(f"{state_dir}/deltas/event_types").groupBy("event_type")
            .agg(F.sum("count").cast("bigint").alias("count")))


def _days(spark: SparkSession, state_dir: str) -> DataFrame:
    return (spark.read.parquet(f"{state_dir}/deltas/days").groupBy("purchase_date")
            .agg(money_total(F.sum("exact_revenue"), F.sum("other_revenue")).alias("revenue"),
                 F.sum("buyers").cast("bigint").alias("buyers")))


def running_daily_customers(spark: SparkSession, state_dir: str) -> DataFrame:
    """purchase_date, number_of_customers over the purchases processed so far."""
    return _days(spark, state_dir).select("purchase_date", F.col("buyers").alias("number_of_customers"))


def running_daily_spend(spark: SparkSession, state_dir: str) -> DataFrame:
    """purchase_date, revenue, buyers, average_per_user over the purchases processed so far."""
    return _days(spark, state_dir).select(
        "purchase_date", "revenue", "buyers", F.try_divide("revenue", "buyers").alias("average_per_user"))
