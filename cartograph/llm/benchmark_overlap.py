"""Finding benchmark items in training documents, edited copies included.

Word trigrams of the items are seeds, and word pairs of short items.  Documents that hold seeds of an item, however common, are aligned
with it word by word (Smith-Waterman) around every place that has seeds, and the score is the share of the
item's words that the best local alignment recovers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.llm.documents import KEY, keyed_texts
from cartograph.llm.word_arrays import shingles, text_blocks, words
from cartograph.plans.common import store_in_run
from cartograph.sources.tables import read_table

SEED_WORDS = 3
SHORT_SEED_WORDS = 2
SHORT_ITEM = 25  # words; copies of shorter items can lose all their trigrams to edits
THRESHOLD = 0.5
MIN_WORDS = 8
_FILTER_BITS = 22
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_TOGETHER = 256  # pairs aligned at once


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Best local alignment score of each item with its passage, word by word with linear gaps.

    A row of every pair's table is filled at once: gaps within the row are a running maximum.
    """
    best = np.zeros(len(items), dtype=np.int32)
    order = np.argsort([len(p) for p in passages], kind="stable")
    for some in (order[i:i + _TOGETHER] for i in range(0, len(order), _TOGETHER)):
        width, height = (max(len(texts[i]) for i in some) for texts in (passages, items))
        passage, item = np.zeros((len(some), width), np.int64), np.zeros((len(some), height), np.int64)
        for at, i in enumerate(some):
            passage[at, :len(passages[i])] = passages[i]
            item[at, :len(items[i])] = items[i]
        in_passage = np.arange(width) < np.array([len(passages[i]) for i in some])[:, None]
        in_item = np.arange(height) < np.array([len(items[i]) for i in some])[:, None]
        slope = np.arange(width + 1, dtype=np.int32) * -_GAP
        above = np.zeros((len(some), width + 1), dtype=np.int32)
        top = np.zeros(len(some), dtype=np.int32)
        for k in range(height):
            same = (passage == item[:, k:k + 1]) & in_passage & in_item[:, k:k + 1]
            row = np.zeros_like(above)
            row[:, 1:] = np.maximum(above[:, :-1] + np.where(same, np.int32(_MATCH), np.int32(_MISMATCH)), above[:, 1:] + _GAP)
            above = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + slope, axis=1) - slope, 0)
            top = np.maximum(top, above.max(axis=1))
        best[some] = top
    return best


def places(begins: list[int], size: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the passages to align with an item of ``size`` words.

    ``begins`` are the words where the item would begin by each seed.  Neighbouring ones share a passage.
    A copy that scores half or more has at most ``size`` words added, so it fits into its passage.  One of a
    short item with words changed or left out keeps two word pairs at least, so a single pair is no place.
    """
    begins = sorted(begins)
    first = 0
    for i in range(1, len(begins) + 1):
        if i == len(begins) or begins[i] - begins[first] > size:
            if i - first > 1 or size >= SHORT_ITEM:
                yield max(begins[first] - size, 0), begins[i - 1] + 2 * size
            first = i


def _item_words(items: DataFrame) -> DataFrame:
    """(item_id, words, seeds): hashes of an item's words and of its runs of ``SEED_WORDS`` words.

    Items of fewer than ``SHORT_ITEM`` words have runs of ``SHORT_SEED_WORDS`` words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = words(block)
                rows = range(block.rows)
                own = [found.hash[found.row == r].view(np.int64) for r in rows]
                runs = {size: shingles(found, size) for size in (SEED_WORDS, SHORT_SEED_WORDS)}
                seeds = [runs[SHORT_SEED_WORDS if len(own[r]) < SHORT_ITEM else SEED_WORDS] for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows),
                     pa.array(own, pa.list_(pa.int64())),
                     pa.array([seed[row == r].view(np.int64) for r, (row, seed) in zip(rows, seeds, strict=True)],
                              pa.list_(pa.int64()))],
                    names=["item_id", "words", "seeds"])

    return items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")
                        ).mapInArrow(cut, "item_id long, words array<long>, seeds array<long>")


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A fixed-size bitmap of seed hashes; a document's run of words that misses it is no seed."""
    mask = (1 << _FILTER_BITS) - 1
    slots = seeds.select(F.col("seed").bitwiseAND(F.lit(mask)).alias("slot")).distinct().toPandas()["slot"]
    flags = np.zeros(1 << _FILTER_BITS, dtype=bool)
    flags[slots.to_numpy(dtype=np.int64)] = True
    return np.packbits(flags)


def seed_hits(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """(key_a, key_b, doc_id, seed, at): where documents hold seeds, ``at`` counting words from 0."""
    spread = docs.sparkSession.sparkContext.broadcast(_seed_filter(seeds))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags, mask = np.unpackbits(spread.value).astype(bool), np.uint64((1 << _FILTER_BITS) - 1)
        for batch in batches:
            for block in text_blocks(batch.column(3)):
                found = words(block)
                first = np.searchsorted(found.row, np.arange(block.rows))
                for size in (SEED_WORDS, SHORT_SEED_WORDS):
                    row, seed = shingles(found, size)
                    inside = found.row[:len(found.row) - size + 1] == found.row[size - 1:] if len(row) else []
                    at = np.flatnonzero(inside) - first[row]
                    hit = np.flatnonzero(flags[seed & mask])
                    keys = [batch.column(i).take(pa.array(row[hit] + block.first)) for i in range(3)]
                    yield pa.RecordBatch.from_arrays([*keys, pa.array(seed[hit].view(np.int64)), pa.array(at[hit])],
                                                     names=[*KEY, "doc_id", "seed", "at"])

    return docs.select(*KEY, "doc_id", "text").mapInArrow(
        find, "key_a long, key_b long, doc_id long, seed long, at long").join(seeds.select("seed").distinct(), "seed", "left_semi")


def overlapping_rows(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD,
                     min_words: int = MIN_WORDS) -> DataFrame:
    """(key_a, key_b, doc_id, item_id, score) of rows that hold at least ``threshold`` of an item.

    The keys are those of ``row_key``.  Items of fewer than ``min_words`` words are too short to tell from
    ordinary text and match nothing, as do null and empty texts.  Repeated rows are reported once.
    """
    spark = docs.sparkSession
    items = store_in_run(spark, _item_words(items).where(F.size("words") >= min_words).dropDuplicates(["item_id", "words"]),
                         "benchmark", "items")
    seeds = items.select("item_id", F.posexplode("seeds").alias("item_at", "seed"))
    hits = store_in_run(spark, seed_hits(keyed_texts(docs), seeds), "benchmark", "hits")
    begins = (hits.join(seeds, "seed").groupBy(*KEY, "item_id")
              .agg(F.collect_list(F.col("at") - F.col("item_at")).alias("begins")))
    pairs = begins.join(items.select("item_id", "words"), "item_id").where(
        (F.size("begins") > 1) | (F.size("words") >= SHORT_ITEM)).groupBy(*KEY).agg(
        F.collect_list(F.struct("item_id", "begins", "words")).alias("items"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found_items, queries, passages = [], [], [], []
            for block in text_blocks(batch.column(3)):
                found = words(block)
                ends = np.searchsorted(found.row, np.arange(block.rows + 1))
                for r in range(block.rows):
                    text = found.hash[ends[r]:ends[r + 1]].view(np.int64)
                    for item in batch.column(4)[block.first + r].as_py():
                        query = np.array(item["words"], dtype=np.int64)
                        for start, end in places(item["begins"], len(query)):
                            rows.append(block.first + r)
                            found_items.append(item["item_id"])
                            queries.append(query)
                            passages.append(text[start:end])
            scores = align(queries, passages) / (_MATCH * np.array([len(q) for q in queries]))
            keys = [batch.column(i).take(pa.array(rows, pa.int64())) for i in range(3)]
            yield pa.RecordBatch.from_arrays(
                [*keys, pa.array(found_items, pa.int64()), pa.array(scores, pa.float64())],
                names=[*KEY, "doc_id", "item_id", "score"])

    scored = (keyed_texts(docs).join(pairs, KEY).select(*KEY, "doc_id", "text", "items")
              .mapInArrow(score, "key_a long, key_b long, doc_id long, item_id long, score double"))
    return (scored.where(F.col("score") >= threshold).groupBy(*KEY, "doc_id", "item_id")
            .agg(F.max("score").alias("score")))


def find_overlaps(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD,
                  min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, item_id, score) of the documents that ``overlapping_rows`` finds."""
    return (overlapping_rows(docs, items, threshold, min_words).groupBy("doc_id", "item_id")
            .agg(F.max("score").alias("score")))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark table, with the item and the score."""
    return find_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
