"""Token budgets for every context length from one exact histogram of document lengths.

A document of ``n`` tokens gives ``min(n, c)`` training tokens at context limit ``c`` when it is
truncated.  All such totals follow from the number of documents per length, so the corpus is
encoded once and the answers are running sums over distinct lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartograph.llm.encoding import default_tokenizer, encoder
from cartograph.plans.common import store_in_run
from cartograph.sources.tables import read_table

_BLOCK = 1024  # lengths per partial running sum


def token_lengths(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """(n_tokens, n_docs): documents per encoded length; a null or empty text has length 0."""
    tokenizer_path = tokenizer_path or default_tokenizer()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_path)
        for batch in batches:
            sizes = [len(words.encode(t.as_py() or "")) // words.width for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], names=["n_tokens"])

    texts = docs.select(F.col("text").cast("string").alias("text"))
    return (texts.mapInArrow(measure, "n_tokens long")
            .groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs")))


def length_budget(lengths: DataFrame) -> DataFrame:
    """Answers for every context limit that is the length of some document.

    Per limit ``n_tokens``: ``n_docs`` of exactly that length, ``docs_within`` and ``tokens_within``
    for documents no longer than it, ``docs_longer``, ``truncated_tokens`` (tokens kept when every
    document is cut to the limit), ``quantile`` (share of documents no longer than it) and
    ``total_tokens``.  Between two lengths the truncated total grows by ``docs_longer`` per token.
    An empty histogram gives no rows.  Running sums are taken within blocks of lengths and over
    blocks, so no task sorts all lengths of a large corpus.
    """
    tokens = F.col("n_tokens") * F.col("n_docs")
    rows = lengths.withColumn("block", F.floor(F.col("n_tokens") / _BLOCK)).withColumn("tokens", tokens)
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (rows.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum("tokens").alias("toks"))
              .select("block",
                      F.coalesce(F.sum("docs").over(earlier), F.lit(0)).alias("docs_before"),
                      F.coalesce(F.sum("toks").over(earlier), F.lit(0)).alias("tokens_before"),
                      F.sum("docs").over(everything).alias("all_docs"),
                      F.sum("toks").over(everything).alias("total_tokens")))
    inside = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    summed = (rows.withColumn("docs_in", F.sum("n_docs").over(inside))
              .withColumn("tokens_in", F.sum("tokens").over(inside)).join(blocks, "block"))
    within = F.col("docs_before") + F.col("docs_in")
    longer = F.col("all_docs") - within
    return summed.select(
        "n_tokens", "n_docs", within.alias("docs_within"),
        (F.col("tokens_before") + F.col("tokens_in")).alias("tokens_within"), longer.alias("docs_longer"),
        (F.col("tokens_before") + F.col("tokens_in") + longer * F.col("n_tokens")).alias("truncated_tokens"),
        (within / F.col("all_docs")).alias("quantile"), "total_tokens")


def token_length_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals, quantiles and truncated totals of the documents table for every context limit."""
    lengths = token_lengths(read_table(spark, tables_dir, "documents"))
    return length_budget(store_in_run(spark, lengths, "token-counts", "lengths"))
