"""Groups of near-duplicate documents: an exact Jaccard join on word 5-grams.

Documents with equal n-gram sets are one from the start.  Two different sets can reach the threshold
only if their prefixes meet, where a prefix is the first part of a set in an order that puts n-grams
frequent in the corpus last.  Sets that meet are first compared with one or two leaders of each shared
n-gram, which joins large families of copies with few comparisons; then all pairs that still lie in
different groups are compared.  Length and a bound on the symmetric difference (the suffix filter)
come before the exact comparison, which every pair undergoes at most once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.llm.batches import small_batches
from cartograph.llm.components import connected_components
from cartograph.llm.documents import KEY, keyed_texts, row_key
from cartograph.llm.key_filter import key_filter, maybe
from cartograph.llm.word_arrays import Words, mix, shingles, text_blocks, words
from cartograph.plans.common import store, store_in_run
from cartograph.session import run_folder
from cartograph.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 75  # percent
_SLOTS = 1 << 20  # counters of n-gram frequency
_SIGNATURE_WORDS = 8
_SIGNATURE = [f"s{i}" for i in range(_SIGNATURE_WORDS)]


def shingle_sets(found: Words, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each text's distinct n-grams, rows ascending; a shorter text is one n-gram."""
    row, value = shingles(found, SHINGLE_WORDS)
    counts = np.bincount(found.row, minlength=rows)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        first = np.searchsorted(found.row, short)
        whole = counts[short].astype(np.uint64)
        for i in range(SHINGLE_WORDS - 1):
            there = i < counts[short]
            whole[there] = mix(whole[there]) + found.hash[first[there] + i]
        row, value = np.append(row, short), np.append(value, mix(whole))
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    fresh = np.append(True, (row[1:] != row[:-1]) | (value[1:] != value[:-1]))[:len(row)]
    return row[fresh], value[fresh]


def _frequency_levels(docs: DataFrame) -> np.ndarray:
    """How frequent n-grams are, by hash slot.

    Counts cover every document.  A slot holds many rare n-grams, so its count says little by itself; a frequent
    one shows by how far the slot lies above the usual count, measured in the usual spread between slots.
    Mistakes affect only how selective the prefixes are: any order shared by all documents gives the same pairs.
    """
    piece = 1 << 13

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SLOTS, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                _, value = shingle_sets(words(block), block.rows)
                total += np.bincount((value % np.uint64(_SLOTS)).astype(np.int64), minlength=_SLOTS)
        packed = total.astype("<u4")
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(_SLOTS // piece), pa.int32()),
             pa.array([packed[i:i + piece].tobytes() for i in range(0, _SLOTS, piece)], pa.binary())],
            names=["part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(piece, dtype=np.int64)
        for batch in batches:
            for counts in batch.column(1):
                total += np.frombuffer(counts.as_py(), "<u4")
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])],
                                         names=["part", "counts"])

    parts = (docs.select("text").mapInArrow(count, "part int, counts binary")
             .groupBy("part").applyInArrow(add, "part int, counts binary").collect())
    total = np.zeros(_SLOTS, dtype=np.int64)
    for part in parts:
        total[part.part * piece:(part.part + 1) * piece] = np.frombuffer(part.counts, np.int64)
    usual = np.median(total)
    spread = 1.5 * np.median(np.abs(total - usual)) + 1
    return np.log2(np.maximum(total - usual, 0) / spread + 1).astype(np.uint8)


def _set_ids(row: np.ndarray, value: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """(size, id) of each row's set; equal sets have equal ids."""
    ends = np.searchsorted(row, np.arange(rows + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value ^ np.uint64(0x5851F42D4C957F2D)))])
    size = np.diff(ends)
    return size, mix(sums[ends[1:]] - sums[ends[:-1]] + size.astype(np.uint64)).view(np.int64)


def _describe_sets(docs: DataFrame) -> DataFrame:
    """Per row: its key, set size ``n``, set id and signature (parity of the set's hashes in 512 slots)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(3)):
                row, value = shingle_sets(words(block), block.rows)
                size, ids = _set_ids(row, value, block.rows)
                slot = (value >> np.uint64(40)).astype(np.int64) % (64 * _SIGNATURE_WORDS)
                parity = np.bincount(row * 64 * _SIGNATURE_WORDS + slot, minlength=block.rows * 64 * _SIGNATURE_WORDS) & 1
                bits = np.packbits(parity.astype(bool).reshape(block.rows, -1), axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i).slice(block.first, block.rows) for i in range(3)], pa.array(size, pa.int64()),
                     pa.array(ids), *[pa.array(np.ascontiguousarray(bits[:, i])) for i in range(_SIGNATURE_WORDS)]],
                    names=[*KEY, "doc_id", "n", "id", *_SIGNATURE])

    signature = ", ".join(f"{s} long" for s in _SIGNATURE)
    return docs.select(*KEY, "doc_id", "text").mapInArrow(
        describe, f"key_a long, key_b long, doc_id long, n long, id long, {signature}")


def _prefixes(docs: DataFrame, levels: Broadcast, among: Broadcast | None = None) -> DataFrame:
    """(gram, id): the n-grams in the prefix of each row's set, if given only those that may be ``among`` them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                row, value = shingle_sets(words(block), block.rows)
                size, ids = _set_ids(row, value, block.rows)
                level = levels.value[(value % np.uint64(_SLOTS)).astype(np.int64)]
                order = np.lexsort((value, level, row))
                place = np.arange(len(row)) - (np.cumsum(size) - size)[row]
                within = place <= size[row] - -(-size[row] * SIMILARITY // 100)
                gram, owner = value[order][within].view(np.int64), ids[row[within]]
                if among is not None:
                    some = maybe(among.value, gram)
                    gram, owner = gram[some], owner[some]
                yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(owner)], names=["gram", "id"])

    return docs.select("text").mapInArrow(cut, "gram long, id long")


def _plausible(left: str, right: str) -> Column:
    """Whether sizes and signatures allow two sets to reach the threshold.

    Sets of sizes n and m reach a similarity t only if they differ in at most (n + m)(1 - t)/(1 + t)
    elements, and signatures never differ in more bits than the sets do in elements.
    """
    n, m = F.col(f"{left}.n"), F.col(f"{right}.n")
    differ = sum((F.bit_count(F.col(f"{left}.{s}").bitwiseXOR(F.col(f"{right}.{s}"))) for s in _SIGNATURE), F.lit(0))
    return ((F.least(n, m) * 100 >= F.greatest(n, m) * SIMILARITY)
            & (differ * (100 + SIMILARITY) <= (n + m) * (100 - SIMILARITY)))


def _least_met(n: Column, m: Column) -> Column:
    """N-grams that the prefixes of two sets of sizes ``n`` and ``m`` share if the sets reach the threshold.

    Then the sets share at least ``both``, so a prefix holds at most its set's remainder of others; the
    shared ones in the prefix that ends first in the common order are in the other prefix too.
    """
    both = F.ceil((n + m) * SIMILARITY / (100 + SIMILARITY))
    return F.least(both - F.ceil(n * SIMILARITY / 100), both - F.ceil(m * SIMILARITY / 100)) + 1


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """The pairs (a, b) of set ids whose exact similarity reaches the threshold."""
    pairs = store(pairs, f"{folder}/pairs")
    needed = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    needed = key_filter(sets.join(needed, "id"), "key_a")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(maybe(needed.value, batch.column(0).to_numpy())))
            for block in text_blocks(batch.column(1)):
                row, value = shingle_sets(words(block), block.rows)
                _, ids = _set_ids(row, value, block.rows)
                ends = np.searchsorted(row, np.arange(block.rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(value.view(np.int64)))],
                    names=["id", "grams"])

    found = docs.select("key_a", "text").mapInArrow(grams, "id long, grams array<long>").dropDuplicates(["id"])
    both = (pairs.join(found.select(F.col("id").alias("a"), F.col("grams").alias("x")), "a")
            .join(found.select(F.col("id").alias("b"), F.col("grams").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return store(both.where(shared * 100 >= (F.size("x") + F.size("y") - shared) * SIMILARITY).select("a", "b"),
                 f"{folder}/links")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(key_a, key_b, doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Words are runs of characters other than white space, with A-Z as a-z.  A text shorter than five
    words is one n-gram; a text without words has none and is its own group.  ``component_id`` is the
    smallest doc_id of the row's group.  Rows may repeat; a null id is never a group's id unless all of
    its rows lack one.
    """
    with small_batches(docs.sparkSession):
        return _grouped(docs)


def _grouped(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    docs = keyed_texts(docs)
    rows = store(_describe_sets(docs), f"{folder}/rows")
    sets = store(rows.where("n > 0").groupBy("id").agg(
        F.min(F.struct(*KEY, "n", *_SIGNATURE)).alias("one")).select("id", "one.*"), f"{folder}/sets")

    levels = spark.sparkContext.broadcast(_frequency_levels(docs))
    shared = store(_prefixes(docs, levels).groupBy("gram").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                   .where("low < high"), f"{folder}/shared")
    meeting = store(_prefixes(docs, levels, key_filter(shared, "gram")).join(shared, "gram").distinct(), f"{folder}/meeting")

    # Whom this round leaves out, the next one compares; so it takes only pairs that meet often.
    leaders = meeting.select("id", F.explode(F.array("low", "high")).alias("leader")).where("id <> leader").groupBy(
        F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).agg(F.count(F.lit(1)).alias("met"))
    described = sets.select("id", "n", *_SIGNATURE)
    often = F.col("p.met") * 2 >= _least_met(F.col("l.n"), F.col("r.n"))
    likely = (leaders.alias("p").join(described.alias("l"), F.col("p.a") == F.col("l.id"))
              .join(described.alias("r"), (F.col("p.b") == F.col("r.id")) & _plausible("l", "r") & often).select("a", "b"))
    links = _verified(likely, docs, sets, f"{folder}/leaders")
    groups = store(connected_components(links), f"{folder}/groups")

    group = F.coalesce("component", "id")
    placed = meeting.select("gram", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "gram", "id", group.alias("group"))
    placed = store(placed, f"{folder}/placed")
    mixed = store(placed.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                  .where("low < high").select("gram"), f"{folder}/mixed")
    apart = store(placed.join(mixed, "gram").join(described, "id"), f"{folder}/apart")
    others = (apart.alias("l").join(apart.alias("r"), (F.col("l.gram") == F.col("r.gram")) & (F.col("l.id") < F.col("r.id"))
                                    & (F.col("l.group") != F.col("r.group")) & _plausible("l", "r"))
              .groupBy(F.col("l.id").alias("a"), F.col("r.id").alias("b"), F.col("l.n").alias("n"), F.col("r.n").alias("m"))
              .agg(F.count(F.lit(1)).alias("met")).where(F.col("met") >= _least_met(F.col("n"), F.col("m"))).select("a", "b")
              .join(spark.read.parquet(f"{folder}/leaders/pairs"), ["a", "b"], "left_anti"))
    links = links.unionByName(_verified(others, docs, sets, f"{folder}/others"))
    groups = store(connected_components(links), f"{folder}/final")

    placed = rows.select(*KEY, "doc_id", "n", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "group", F.when(F.col("n") > 0, group))
    placed = store(placed, f"{folder}/members")
    names = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    names = store(names, f"{folder}/names")
    return placed.join(names, "group", "left").select(
        *KEY, "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    Texts without words are alike only if their rows are equal.
    """
    members = near_duplicate_groups(docs)
    group = F.when(F.col("n_shingles") > 0, F.struct("component_id")).otherwise(F.struct(F.col("key_a").alias("component_id")))
    chosen = members.groupBy(F.col("n_shingles") > 0, group).agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *KEY)).alias("one")).select("one.key_a", "one.key_b")
    chosen = store_in_run(docs.sparkSession, chosen, "near-duplicates", "chosen")
    names = [F.col(f"row.{c}").alias(c) for c in docs.columns]
    keyed = docs.select(*row_key(), F.struct(*docs.columns).alias("row"))
    return keyed.join(chosen, KEY, "left_semi").dropDuplicates(KEY).select(*names)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id")
