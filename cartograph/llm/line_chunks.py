"""Removing passages of lines that occur more than once in a corpus.

A passage is one long line or two lines and more.  Any such passage is made up of long lines and of
neighbouring lines of which at least one is short, so these are the pieces that are compared, by
128-bit cryptographic digests.  Every piece that occurs before is removed, which takes out each shared
passage from its first line to its last, whatever stands around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.llm.documents import KEY, keyed_texts
from cartograph.llm.word_arrays import Texts, text_blocks
from cartograph.plans.common import store_in_run
from cartograph.sources.tables import read_table

LONG_LINE = 100  # bytes from which a line is a passage by itself; a line of more than 50 words has them
_NEWLINE = 10
_SPACE = 32
_PIECES = "key_a long, key_b long, doc_id long, digest binary, start long, size long"
_PLACE = ["doc_id", *KEY, "start"]


def piece_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end) of long lines and of neighbouring lines that are not both long.

    A piece includes its last newline.  Blank lines are no lines of a passage, but go with the two lines
    that they stand between.
    """
    data = texts.data
    bounds = np.unique(np.concatenate([texts.offsets, np.flatnonzero(data == _NEWLINE) + 1]))
    start, end = bounds[:-1], bounds[1:]
    if not len(start):
        none = np.zeros(0, np.int64)
        return none, none, none
    filled = np.add.reduceat(data > _SPACE, start, dtype=np.int64) > 0
    start, end = start[filled], end[filled]
    row = np.searchsorted(texts.offsets, start, "right") - 1
    long = end - start - (data[end - 1] == _NEWLINE) >= LONG_LINE
    alone = np.flatnonzero(long)
    pair = np.flatnonzero((row[1:] == row[:-1]) & ~(long[1:] & long[:-1]))
    first, last = np.append(alone, pair), np.append(alone, pair + 1)
    return row[first], start[first], end[last]


def _piece_rows(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(3)):
                row, start, end = piece_spans(block)
                # A last line without a newline is the same line.
                stop = end - (block.data[end - 1] == _NEWLINE)
                data = memoryview(block.data)
                digests = [blake2b(data[a:b], digest_size=16).digest()
                           for a, b in zip(start.tolist(), stop.tolist(), strict=True)]
                keys = [batch.column(i).take(pa.array(row + block.first)) for i in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [*keys, pa.array(digests, pa.binary()), pa.array(start - block.offsets[row]), pa.array(end - start)],
                    names=[c.split()[0] for c in _PIECES.split(", ")])

    return docs.select(*KEY, "doc_id", "text").mapInArrow(cut, _PIECES)


def repeated_pieces(docs: DataFrame) -> DataFrame:
    """(key_a, key_b, start, size) of pieces that occur before; ``docs`` is what ``keyed_texts`` returns.

    A piece that overlaps its own first occurrence does not repeat it.
    """
    spark = docs.sparkSession
    pieces = store_in_run(spark, _piece_rows(docs), "line-chunks", "pieces")
    firsts = (pieces.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*_PLACE, "size")).alias("first"))
              .where("n > 1").select("digest", *[F.col(f"first.{c}").alias(f"first_{c}") for c in [*KEY, "start", "size"]]))
    firsts = store_in_run(spark, firsts, "line-chunks", "firsts")
    in_first = (F.col("key_a") == F.col("first_key_a")) & (F.col("key_b") == F.col("first_key_b")) & (
        F.col("start") < F.col("first_start") + F.col("first_size"))
    return pieces.join(firsts, "digest").where(~in_first).select(*KEY, "start", "size")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_lines, n_removed) per row of ``docs`` with repeated passages cut out.

    The first occurrence of a passage (smallest doc_id, nulls first, then position) stays.  ``n_lines``
    and ``n_removed`` count lines before and among the removed.  A null or empty text stays empty and
    has no lines.  Rows that repeat both id and text are decided alike.
    """
    keyed = keyed_texts(docs)
    spans = repeated_pieces(keyed).groupBy(*KEY).agg(F.collect_set(F.struct("start", "size")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, removed = [], [], []
            for text, spans_here in zip(batch.column(1), batch.column(2), strict=True):
                data = text.as_py().encode()
                lines.append(data.count(b"\n") + (data[-1:] not in (b"", b"\n")))
                kept, at, gone = [], 0, 0
                for start, size in sorted((s["start"], s["size"]) for s in spans_here.as_py() or []):
                    if start + size > at:
                        kept.append(data[at:max(start, at)])
                        passage = data[max(start, at):start + size]
                        gone += passage.count(b"\n") + (not passage.endswith(b"\n"))
                        at = start + size
                kept.append(data[at:])
                texts.append(b"".join(kept).decode())
                removed.append(gone)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_lines", "n_removed"])

    return (keyed.join(spans, KEY, "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, text string, n_lines long, n_removed long"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table without passages of lines that stand in it before."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))
