"""Removing every byte that belongs to a long string occurring more than once in the corpus.

A string of ``length`` bytes is named by its anchor, the smallest hash among its substrings of
``ANCHOR`` bytes.  Neighbouring strings mostly share an anchor and form a run, and equal strings have
equal anchors, so only runs whose anchor occurs again can hold repeats.  Runs equal as a whole are
repeated as a whole.  Where runs share an anchor but differ, every string in them is compared by its own
hash, once per distinct run.  Nothing depends on how often a string occurs, so large groups of copies are
counted, never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.llm.documents import KEY, keyed_texts
from cartograph.llm.key_filter import key_filter, maybe
from cartograph.llm.word_arrays import Texts, prefix_sums, span_hashes, text_blocks
from cartograph.plans.common import store
from cartograph.session import run_folder
from cartograph.sources.tables import read_table

LENGTH = 400
ANCHOR_SHARE = 0.6  # of the length


class Runs(NamedTuple):
    """Per run of starts with one anchor: row, first start in the block, number of starts, hashes."""

    row: np.ndarray
    start: np.ndarray
    n: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima within blocks of that width."""
    n = len(values)
    padded = np.append(values, np.full(-n % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def anchored_runs(texts: Texts, length: int = LENGTH) -> Runs:
    """Cut the starts of all strings of ``length`` bytes in a block into runs with the same anchor."""
    anchor = max(1, int(length * ANCHOR_SHARE))
    if len(texts.data) < length:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none, none)
    sums = prefix_sums(texts.data)
    begin = np.arange(len(texts.data) - anchor + 1)
    hashes = span_hashes(sums, begin, begin + anchor)
    # The leftmost of equal hashes counts: the position fills the low half.
    keyed = (hashes & np.uint64(0xFFFFFFFF00000000)) | begin.astype(np.uint64)
    chosen = (_sliding_min(keyed, length - anchor + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    size = np.diff(texts.offsets)
    whole = np.zeros(len(chosen) + 1, dtype=np.int64)
    fits = size >= length
    np.add.at(whole, texts.offsets[:-1][fits], 1)
    np.add.at(whole, texts.offsets[1:][fits] - length + 1, -1)
    valid = np.cumsum(whole[:-1]) > 0
    edge = np.append(True, chosen[1:] != chosen[:-1])
    edge[1:] |= valid[1:] != valid[:-1]
    inner = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(edge))]
    edge[inner] = True
    start = np.flatnonzero(edge)
    n = np.diff(np.append(start, len(chosen)))
    start, n = start[valid[start]], n[valid[start]]
    content = span_hashes(sums, start, start + n + length - 1)
    row = np.searchsorted(texts.offsets, start, "right") - 1
    return Runs(row, start, n, hashes[chosen[start]].view(np.int64), content.view(np.int64))


def _shared_anchors(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, differ): anchors that occur again, and whether in different runs."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                runs = anchored_runs(block, length)
                yield pa.RecordBatch.from_arrays([pa.array(runs.anchor), pa.array(runs.content)], names=["anchor", "content"])

    return (docs.select("text").mapInArrow(scan, "anchor long, content long").groupBy("anchor")
            .agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
            .where("n > 1").select("anchor", (F.col("low") < F.col("high")).alias("differ")))


def _runs_among(docs: DataFrame, anchors: Broadcast, length: int) -> DataFrame:
    """(key_a, key_b, anchor, content, start, n) of runs whose anchor may be among ``anchors``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                runs = anchored_runs(block, length)
                some = np.flatnonzero(maybe(anchors.value, runs.anchor))
                row = runs.row[some]
                keys = [batch.column(i).take(pa.array(row + block.first)) for i in range(2)]
                yield pa.RecordBatch.from_arrays(
                    [*keys, pa.array(runs.anchor[some]), pa.array(runs.content[some]),
                     pa.array((runs.start[some] - block.offsets[row]).astype(np.int32)),
                     pa.array(runs.n[some].astype(np.int32))], names=[*KEY, "anchor", "content", "start", "n"])

    return docs.select(*KEY, "text").mapInArrow(
        scan, "key_a long, key_b long, anchor long, content long, start int, n int")


def _distinct_runs(docs: DataFrame, anchors: Broadcast, length: int) -> DataFrame:
    """(content, text) of each distinct run whose anchor may be among ``anchors``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                runs = anchored_runs(block, length)
                data = block.data.tobytes()
                contents, texts = [], []
                for i in np.flatnonzero(maybe(anchors.value, runs.anchor)).tolist():
                    content = int(runs.content[i])
                    if content not in seen:
                        seen.add(content)
                        contents.append(content)
                        texts.append(data[runs.start[i]:runs.start[i] + runs.n[i] + length - 1])
                if len(seen) > 500_000:
                    seen.clear()
                yield pa.RecordBatch.from_arrays([pa.array(contents, pa.int64()), pa.array(texts, pa.binary())],
                                                 names=["content", "text"])

    return docs.select("text").mapInArrow(scan, "content long, text binary").dropDuplicates(["content"])


def _strings(runs: DataFrame, length: int) -> DataFrame:
    """(string, content, at): hash of every string of ``length`` bytes in distinct runs."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), 1 << 18):
                sums = prefix_sums(block.data)
                n = np.diff(block.offsets) - length + 1
                row = np.repeat(np.arange(block.rows), n)
                at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                start = block.offsets[row] + at
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span_hashes(sums, start, start + length).view(np.int64)),
                     batch.column(0).take(pa.array(row + block.first)), pa.array(at.astype(np.int32))],
                    names=["string", "content", "at"])

    return runs.select("content", "text").mapInArrow(cut, "string long, content long, at int")


def repeated_starts(docs: DataFrame, folder: str, length: int = LENGTH) -> DataFrame:
    """(key_a, key_b, spans): per row, where strings that occur again start.

    ``spans`` lists (start, n, some): all of ``n`` starts from ``start`` on, or only the offsets in
    ``some`` if that is not null.  ``docs`` is what ``keyed_texts`` returns.
    """
    anchors = store(_shared_anchors(docs, length), f"{folder}/anchors")
    runs = store(_runs_among(docs, key_filter(anchors, "anchor"), length).join(anchors, "anchor").drop("anchor"),
                 f"{folder}/runs")
    distinct = _distinct_runs(docs, key_filter(anchors.where("differ"), "anchor"), length)
    strings = store(_strings(distinct, length), f"{folder}/strings")
    # A string may also occur twice within one run, so places are told apart by run and offset.
    place = F.xxhash64("content", "at")
    again = store(strings.groupBy("string").agg(F.min(place).alias("low"), F.max(place).alias("high"))
                  .where("low < high").select("string"), f"{folder}/again")
    copies = runs.where("differ").groupBy("content").agg((F.count(F.lit(1)) > 1).alias("copied"))
    marks = (strings.join(again, "string").groupBy("content").agg(F.collect_list("at").alias("at"))
             .join(copies, "content", "full").select("content", F.when(F.col("copied"), None).otherwise(F.col("at")).alias("some"),
                                                     F.coalesce("copied", F.lit(False)).alias("copied")))
    marks = store(marks, f"{folder}/marks")
    found = (runs.join(marks.where("copied or some is not null"), "content", "left")
             .where("not differ or copied or some is not null"))
    return found.groupBy(*KEY).agg(F.collect_set(F.struct(
        "start", "n", F.when(F.col("differ"), F.col("some")).alias("some"))).alias("spans"))


def _removed(size: int, spans: list[dict], length: int) -> np.ndarray:
    """Flags of the bytes covered by strings that start where ``spans`` says."""
    change = np.zeros(size + 1, dtype=np.int64)
    for span in spans:
        if span["some"] is None:
            change[span["start"]] += 1
            change[span["start"] + span["n"] + length - 1] -= 1
        else:
            at = np.array(span["some"]) + span["start"]
            np.add.at(change, at, 1)
            np.add.at(change, at + length, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) per row of ``docs`` (doc_id, text).

    Texts are UTF-8 bytes, null is empty.  A byte goes if any string of ``length`` bytes around it also
    starts elsewhere in the corpus, in the same document or overlapping included; all occurrences go.
    ``kept`` joins the remaining bytes and is null where nothing was removed.  Strings are told apart by 64-bit hashes.
    """
    folder = run_folder(docs.sparkSession, "repeated-spans")
    docs = keyed_texts(docs)
    spans = store(repeated_starts(docs, folder, length), f"{folder}/spans")
    touched = key_filter(spans, "key_a")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts that lose nothing are finished here and need not move."""
        for batch in batches:
            moves = maybe(touched.value, batch.column(0).to_numpy())
            texts = [t.as_py().encode() for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([None if m else hashlib.sha256(t).hexdigest() for m, t in zip(moves, texts, strict=True)], pa.string()),
                 pa.array([t if m else None for m, t in zip(moves, texts, strict=True)], pa.binary())],
                names=[*KEY, "doc_id", "n_bytes", "sha", "data"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for sha, data, found in zip(*batch.columns[2:], strict=True):
                text, places = data.as_py(), found.as_py()
                if text is None or not places:
                    rows.append((0, 0, sha.as_py() or hashlib.sha256(text).hexdigest(), None))
                    continue
                gone = _removed(len(text), places, length)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                n_spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                rows.append((int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            removed, n_spans, sha, kept = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64()),
                 pa.array(sha, pa.string()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    rows = docs.select(*KEY, "doc_id", "text").mapInArrow(
        split, "key_a long, key_b long, doc_id long, n_bytes long, sha string, data binary")
    return (rows.join(spans, KEY, "left").select("doc_id", "n_bytes", "sha", "data", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without strings of 400 bytes that occur more than once."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept")
