"""Identity of document rows across passes over the same table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["key_a", "key_b"]


def row_key() -> list[Column]:
    """key_a and key_b: a 128-bit key of a row with columns doc_id and text; null text is empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return [F.xxhash64("doc_id", text).alias("key_a"), F.xxhash64(text, F.lit(5), "doc_id").alias("key_b")]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """(key_a, key_b, doc_id, text) of every row, with null text as empty.

    Ids may repeat or be null; rows equal in id and text share a key and so every decision.
    """
    return docs.select(*row_key(), F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
