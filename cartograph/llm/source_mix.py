"""Mixing sources to target weights: capped water-filling and seeded repetition of documents.

Everything here is DataFrame functions.  A seeded hash deals each source's documents into buckets.  Running
sums over bucket sizes find the bucket in which a source meets its target, and only that bucket's
documents are put in order, so a dominant source neither moves nor meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartograph.plans.common import store_in_run
from cartograph.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 17
_BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab and line ends; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(values, (place % len(weights)).cast("int")))


def water_fill(sources: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, source_size, weight).

    ``share`` of all sizes is split by weight.  A source stops at ``max_epochs`` times its size and
    what exceeds that is split again among the others by weight, until no source is above its cap.
    The fixed point is found directly: in order of cap per weight, a source is capped while the
    level that the uncapped ones would reach (what is left over their weights) is not below it.
    If even all caps are too small, every target is its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy((cap / F.col("weight")).asc(), F.col("source").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    levels = (sources.withColumn("cap", cap).withColumn("place", F.row_number().over(order))
              .withColumn("left", F.sum("source_size").over(whole) * F.lit(float(share))
                          - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(whole)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", F.col("left") / F.col("open")))
    fits = F.col("level") <= F.col("cap") / F.col("weight")
    level = F.min(F.when(fits, F.struct("place", "level"))).over(whole)
    return (levels.withColumn("final", level.getField("level"))
            .withColumn("target", F.when(F.col("final").isNull(), F.col("cap"))
                        .otherwise(F.least("cap", F.col("final") * F.col("weight"))))
            .select("source", "source_size", "weight", "target"))


def _same_source(left: str, right: str) -> Column:
    return F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source"))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
             max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Decide how many words of each row of ``docs`` (doc_id, text, source) the mix takes.

    Adds ``size``, ``source_size``, ``target`` and ``taken``.  A source is repeated whole as often as
    its target holds it; for the rest its documents are taken in seeded random order until the
    target is met, where the last one is cut.  So each source meets its target to the word, and the
    same rows and seed give the same choice.  Rows without words take 0; no documents give no rows.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    bucket = F.pmod(F.shiftrightunsigned(draw, 40), F.lit(_BUCKETS))
    buckets = (docs.select("source", bucket.alias("bucket"), word_count(F.col("text")).alias("size"))
               .groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")))
    buckets = store_in_run(docs.sparkSession, buckets, "source-mix", "buckets")
    totals = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    targets = water_fill(cycled_weights(totals, weights), share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("long")).withColumn(
        "rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0))
    cut = F.min(F.when(F.col("left") < F.col("bucket_size"), F.struct("bucket", "left")))
    plan = (targets.alias("t").join(buckets.alias("b"), _same_source("t", "b"))
            .select("t.*", "b.bucket", "b.bucket_size").withColumn("left", left)
            .groupBy("source", "source_size", "target", "epochs").agg(cut.alias("cut")))
    plan = store_in_run(docs.sparkSession, plan, "source-mix", "plan")

    rows = (docs.withColumns({"draw": draw, "bucket": bucket}).alias("d").join(plan.alias("p"), _same_source("d", "p"))
            .select(*[F.col(f"d.{c}") for c in docs.columns], "d.draw", "d.bucket", "p.source_size", "p.target",
                    "p.epochs", "p.cut"))
    size = word_count(F.col("text"))
    at_cut = F.coalesce(F.col("bucket") == F.col("cut.bucket"), F.lit(False))
    first = F.coalesce(F.col("bucket") < F.col("cut.bucket"), F.lit(True))
    clear = rows.where(~at_cut).withColumn("size", size).withColumn(
        "taken", F.col("size") * (F.col("epochs") + first.cast("long")))
    inside = (Window.partitionBy("source").orderBy("draw", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    part = F.col("cut.left") - F.coalesce(F.sum("size").over(inside), F.lit(0))
    split = rows.where(at_cut).withColumn("size", size).withColumn(
        "taken", F.col("size") * F.col("epochs") + F.greatest(F.lit(0), F.least("size", part)))
    kept = [*docs.columns, "size", "source_size", "target", "taken"]
    return clear.select(*kept).unionByName(split.select(*kept))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: rows repeated as often as they are taken.

    The one document per source that is cut keeps its first words.  Rows without words are left out.
    """
    plan = mix_plan(docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row")), **options)
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    each = plan.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    words = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    pattern = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), words.cast("string"), F.lit("}+"))
    first_words = F.call_function("regexp_extract", F.col("text"), pattern, F.lit(0))
    text = F.when(words < F.col("size"), first_words).otherwise(F.col("text"))
    return each.select(*[text.alias(c) if c == "text" else F.col(f"row.{c}").alias(c) for c in docs.columns])


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each row of the documents table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_plan(docs).select("doc_id", "size", "source_size", "target", "taken")
