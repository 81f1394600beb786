"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  Its features are shares and sizes read from its own text and those of
the lines before and after it; a transition weight couples neighbouring labels.  The forward-backward
pass gives each line's probability of being good, and a document's score is their mean weighted by
line length.  The model learns from documents that carry a quality label, every line taking the label
of its document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from cartograph.llm.word_arrays import Texts, text_blocks, words
from cartograph.sources.tables import read_table

THRESHOLD = 0.3
TRAINING_DOCUMENTS = 3000
_PENALTY = 2e-4
_STEPS = 250
# Steps of the staircase that turns a share or a logarithm of a size into on/off features.
_SHARES = (0.02, 0.06, 0.12, 0.2, 0.3, 0.45, 0.65)
_SIZES = (0.5, 1.5, 2.5, 3.2, 4.0, 5.0, 6.5)
_NEWLINE = 10


def _byte_class(test) -> np.ndarray:
    return np.array([test(chr(b)) if b < 128 else False for b in range(256)])


_CLASSES = (
    _byte_class(lambda c: c.isprintable() and not c.isalnum() and c not in " .,'\"-()?"),
    _byte_class(str.isupper), _byte_class(str.isdigit), _byte_class(lambda c: c == "|"),
)


class Lines(NamedTuple):
    """Per line: its row within the block, length in bytes and features."""

    row: np.ndarray
    size: np.ndarray
    features: np.ndarray


class LineModel(NamedTuple):
    """Weights of a line's own features, bias included, and of two neighbours sharing a label."""

    weights: np.ndarray
    coupling: float


def line_features(texts: Texts) -> Lines:
    """Cut a block's texts at newlines and measure the lines; an empty text is one empty line."""
    data = texts.data
    breaks = np.flatnonzero(data == _NEWLINE)
    start = np.concatenate([texts.offsets[:-1], breaks + 1])
    row = np.concatenate([np.arange(texts.rows), np.searchsorted(texts.offsets, breaks, "right") - 1])
    order = np.lexsort((start, row))
    start, row = start[order], row[order]
    last = np.append(row[1:] != row[:-1], True)
    end = np.where(last, texts.offsets[row + 1], np.append(start[1:], 0) - 1)
    size = end - start

    def per_line(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[end] - total[start]

    shares = [per_line(table[data]) / np.maximum(size, 1) for table in _CLASSES]
    found = words(texts)
    repeat = np.zeros(len(data), dtype=np.int8)
    repeat[found.start[1:][found.hash[1:] == found.hash[:-1]]] = 1
    begin = np.zeros(len(data), dtype=np.int8)
    begin[found.start] = 1
    n_words = per_line(begin)
    shares.append(per_line(repeat) / np.maximum(n_words, 1))
    doc_words = np.bincount(found.row, minlength=texts.rows)[row]
    n_lines = np.bincount(row, minlength=texts.rows)[row]
    sizes = [np.log1p(n_words), np.log1p(doc_words), np.log1p(n_lines),
             np.log1p(size / np.maximum(n_words, 1))]
    steps = [s[:, None] > np.array(_SHARES) for s in shares] + [s[:, None] > np.array(_SIZES) for s in sizes]
    own = np.concatenate(steps, axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:][~last[:-1]] = own[:-1][~last[:-1]]
    after[:-1][~last[:-1]] = own[1:][~last[:-1]]
    first = np.append(True, last[:-1])
    context = np.concatenate([own, before, after, first[:, None], last[:, None], np.ones((len(own), 1), bool)], axis=1)
    return Lines(row, size, context)


def forward_backward(scores: np.ndarray, row: np.ndarray, coupling: float) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of a batch of chains.

    ``scores`` is each line's log-odds for good, ``row`` its document, ascending.  Returns each line's
    probability of being good and of sharing its label with the line before (0 for first lines).
    All chains advance together, the longest first, so a step costs as much as chains still run.
    """
    begin = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else np.zeros(0, np.int64)
    length = np.diff(np.append(begin, len(row)))
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    forward, backward = scores.astype(float), np.zeros(len(scores))

    def through(odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(odds + coupling, 0) - np.logaddexp(odds, coupling)

    alive = np.searchsorted(-length, -np.arange(1, (length.max() if len(length) else 0) + 1), "right")
    for step in range(1, len(alive)):
        at = begin[:alive[step]] + step
        forward[at] += through(forward[at - 1])
    for step in range(len(alive) - 1, 0, -1):
        at = begin[:alive[step]] + step
        backward[at - 1] = through(scores[at] + backward[at])
    good = 1 / (1 + np.exp(-np.clip(forward + backward, -60, 60)))
    same = np.zeros(len(scores))
    inner = np.ones(len(scores), dtype=bool)
    inner[begin] = False
    at = np.flatnonzero(inner)
    left, right = forward[at - 1], scores[at] + backward[at]
    both = np.logaddexp(left + right, 0) + coupling
    same[at] = 1 / (1 + np.exp(np.clip(np.logaddexp(left, right) - both, -60, 60)))
    return good, same


def train(lines: Lines, labels: np.ndarray) -> LineModel:
    """Fit the field to lines (rows ascending) labelled 0 or 1 by gradient ascent with momentum.

    Every document counts the same, whatever its number of lines.  Without both labels there is
    nothing to learn, and every line gets even odds.
    """
    x = lines.features.astype(np.float32)
    weights, coupling = np.zeros(x.shape[1]), 0.0
    if len(np.unique(labels)) < 2:
        return LineModel(weights, coupling)
    share = 1 / np.bincount(lines.row)[lines.row]
    share /= share.sum()
    inner = np.append(False, lines.row[1:] == lines.row[:-1])
    mean = np.zeros(len(weights) + 1)
    spread = np.zeros(len(weights) + 1)
    for step in range(1, _STEPS + 1):
        good, same = forward_backward(x @ weights, lines.row, coupling)
        slope = np.append(x.T @ ((labels - good) * share), np.sum((inner - same) * share))
        slope -= _PENALTY * np.append(weights, coupling)
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        move = 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        weights, coupling = weights + move[:-1], min(max(coupling + move[-1], 0.0), 2.0)
    return LineModel(weights, coupling)


def document_scores(texts: Texts, model: LineModel) -> np.ndarray:
    """Length-weighted mean probability of a block's lines being good, per text."""
    lines = line_features(texts)
    good, _ = forward_backward(lines.features.astype(np.float32) @ model.weights, lines.row, model.coupling)
    weight = lines.size + 1.0
    return (np.bincount(lines.row, good * weight, texts.rows) / np.bincount(lines.row, weight, texts.rows)).clip(0, 1)


def fold(doc_id: Column) -> Column:
    """A stable fifth (0 to 4) for every document; fold 0 is held out from training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5


def fit_line_model(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """Learn from at most ``max_documents`` labelled documents outside fold 0, chosen by a hash of their id.

    ``labels`` has doc_id and quality (0 or 1); other values and null ids are ignored, and an id with
    both labels counts as 0.  The chosen ids are few by that limit, so they are sent to all tasks.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & (fold(F.col("doc_id")) != 0))
              .groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                lines = line_features(block)
                packed = np.packbits(lines.features, axis=1)
                ends = np.searchsorted(lines.row, np.arange(block.rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(block.first, block.rows),
                     pa.array([packed[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())],
                    names=["label", "lines"])

    sample = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
              .select("text", "label").mapInArrow(measure, "label double, lines binary").collect())
    width = line_features(Texts(0, np.zeros(0, np.uint8), np.zeros(2, np.int64))).features.shape[1]
    sample.sort(key=lambda r: (r.label, r.lines))
    packed = [np.frombuffer(r.lines, np.uint8).reshape(-1, -(-width // 8)) for r in sample]
    if not packed:
        return LineModel(np.zeros(width), 0.0)
    counts = [len(p) for p in packed]
    features = np.unpackbits(np.concatenate(packed), axis=1, count=width)
    row = np.repeat(np.arange(len(counts)), counts)
    return train(Lines(row, np.zeros(len(row)), features), np.repeat([r.label for r in sample], counts))


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to ``docs``, from the whole of ``text``.

    A null or empty text is scored as one empty line.  Other columns pass through unchanged.
    """
    fields = [f for f in docs.schema.fields if f.name != "score"]
    columns = [f.name for f in fields]
    place = columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(place)):
                part = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(document_scores(block, model), pa.float64())], names=[*columns, "score"])

    return docs.select(*columns).mapInArrow(score, StructType(fields).add("score", DoubleType()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model learned from the labels outside fold 0."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_line_model(docs, read_table(spark, tables_dir, "labels"))
    held_out = fold(F.col("doc_id")) == 0
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
