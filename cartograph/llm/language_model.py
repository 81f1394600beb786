"""A hashed maximum-entropy language model that scores whole texts.

The next word is predicted by factors: a group of classes, a class in the group, and the word in its
class.  The first two are softmax choices among 16, with weights that depend on the words before; the last
follows from the word's count.  The most frequent words are classes of their own, the others are
classed by their ending.  The features of a place (the word before, the two before, and the one two places
back) are hashed, with the choice at hand, into one table of weights; rare words stand for their class there.

Training goes through all documents to learn from, in rounds.  In a round each task moves a copy of the weights
along the gradients of its own documents; Spark adds the copies up, each row of weights counting as much
as the task has used it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartograph.llm.batches import small_batches
from cartograph.llm.coded_words import byte_table, code_words, read_bytes
from cartograph.llm.documents import KEY, row_key
from cartograph.llm.word_arrays import mix
from cartograph.plans.common import store
from cartograph.session import run_folder
from cartograph.sources.tables import read_table

WAYS = 16  # groups of classes, and classes in a group
CLASSES = WAYS * WAYS
SINGLE = 160  # classes that hold one frequent word each, the end of a text among them
ROWS = 1 << 16  # rows of weights that features are hashed to
RARE = 50  # words with fewer occurrences in the texts learned from are features by their class only
ROUNDS = 2
TASK_TOKENS = 4_000_000  # a task that trains has about so many tokens, whatever the size of the corpus
BLOCK_BYTES = 10 << 20  # of texts that are coded together; larger blocks repeat fewer words
_RATE = 0.1
_STEP = 4096  # tokens of a gradient step
_WHITE = " \t\n\v\f\r"
_BREAK = ord("\n")
_SALTS = np.array([i * 0x9E3779B97F4A7C15 % (1 << 64) for i in range(1, 4)], np.uint64)
_CHOICES = np.array([i * 0xD1B54A32D192ED03 % (1 << 64) | 1 for i in range(1, WAYS + 2)], np.uint64)
_PIECE = 1 << 10  # rows of weights in one record on the way to the driver
_BLOCKS = "block long, key_a array<long>, key_b array<long>, learn array<boolean>, codes binary, names array<string>, counts array<long>"


class Model(NamedTuple):
    """``weights`` per hashed feature and way; ``prior`` log-odds of each choice: of the groups, then of each group's classes."""

    weights: np.ndarray
    prior: np.ndarray


class Tokens(NamedTuple):
    """Tokens of a block: the text of each, its place there, its hash, its class and whether it ends the text."""

    text: np.ndarray
    place: np.ndarray
    hash: np.ndarray
    cls: np.ndarray
    ends: np.ndarray


def _parts(texts: pa.Array, table: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, bool]]:
    """(first row, next row, bytes, complete) of blocks of texts; a very long text comes in several parts."""
    data = read_bytes(texts, table)
    starts = np.append(np.flatnonzero(data == _BREAK), len(data))
    row, even = 0, len(data) // -(-len(data) // BLOCK_BYTES) + 1 if len(data) else 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(starts, starts[row] + even, "right")) - 1)
        part = data[starts[row]:starts[stop]]
        while len(part) > 2 * BLOCK_BYTES:
            blank = np.flatnonzero(part[BLOCK_BYTES:] == ord(" "))
            if not len(blank):
                break
            yield row, stop, part[:BLOCK_BYTES + blank[0]], False
            part = part[BLOCK_BYTES + blank[0]:].copy()
            part[0] = _BREAK
        yield row, stop, part, True
        row = stop


def coded_texts(docs: DataFrame) -> DataFrame:
    """Blocks of coded texts from ``docs`` (key_a, key_b, learn, text).

    Code 0 ends a text and counts as a word with an empty name.  ``counts`` are the occurrences of each
    word in texts to learn from.
    """
    table = byte_table(_WHITE)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, stop, part, complete in _parts(batch.column(3), table):
                codes, names = code_words(part)
                codes = codes if complete else codes[:-1]
                key_a, key_b, learn = (c.slice(first, stop - first) for c in batch.columns[:3])
                used = codes[learn.to_numpy(zero_copy_only=False)[_text_of(codes)]]
                names = pa.concat_arrays([pa.array([""]), names])
                yield pa.RecordBatch.from_arrays([
                    pa.array([block]), _one_list(key_a), _one_list(key_b), _one_list(learn),
                    pa.array([_pack(codes)]), _one_list(names),
                    _one_list(pa.array(np.bincount(used, minlength=len(names))))],
                    names=["block", *KEY, "learn", "codes", "names", "counts"])
                block += 1

    return docs.select(*KEY, "learn", F.col("text").cast("string").alias("text")).mapInArrow(encode, _BLOCKS)


def _pack(codes: np.ndarray) -> bytes:
    """All lowest bytes first, all highest last: most high ones are 0, which compresses well."""
    return codes.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.int32).ravel()


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _text_of(codes: np.ndarray) -> np.ndarray:
    """The number of the text that each token belongs to; its end is its last token."""
    ends = codes == 0
    return np.cumsum(ends) - ends


def with_classes(words: DataFrame) -> DataFrame:
    """Add ``cls`` to ``words`` (word, total, one): its class.  ``one`` marks one row of every word.

    The most frequent words have the last ``SINGLE`` classes for themselves.  The others are grouped by their last two
    characters: the most frequent endings have a class each, the rest share class 0.
    """
    spark = words.sparkSession
    known = words.where("one and total > 0")
    single = [r.word for r in known.orderBy(F.desc("total"), "word").select("word").limit(SINGLE).collect()]
    ending = F.substring("word", -2, 2)
    endings = [r.ending for r in known.where(~F.col("word").isin(single)).groupBy(ending.alias("ending"))
               .agg(F.sum("total").alias("n")).orderBy(F.desc("n"), "ending").limit(CLASSES - SINGLE - 1).collect()]
    own = spark.createDataFrame([(w, i) for i, w in enumerate(single, CLASSES - SINGLE)], "word string, own int")
    shared = spark.createDataFrame([(e, i) for i, e in enumerate(endings, 1)], "ending string, shared int")
    return (words.join(F.broadcast(own), "word", "left").withColumn("ending", ending)
            .join(F.broadcast(shared), "ending", "left")
            .withColumn("cls", F.coalesce("own", "shared", F.lit(0))).drop("own", "shared", "ending"))


def _per_code(row: dict, field: str) -> np.ndarray:
    """A value of each word of a block, by the word's code."""
    words = row["words"].values
    values = words.field(field).to_numpy()
    out = np.zeros_like(values)
    out[words.field("code").to_numpy()] = values
    return out


def _tokens(row: dict) -> Tokens:
    codes = _unpack(row["codes"])
    text = _text_of(codes)
    begin = np.searchsorted(text, text)
    return Tokens(text, np.arange(len(codes)) - begin, _per_code(row, "hash").view(np.uint64)[codes],
                  _per_code(row, "cls")[codes], codes == 0)


class Choices(NamedTuple):
    """Two choices for each token, all groups first: rows of weights by feature, prior odds and the way taken."""

    rows: np.ndarray
    prior: np.ndarray
    way: np.ndarray


def choices(tokens: Tokens, model: Model, start: int, stop: int) -> Choices:
    """The choices that lead to the tokens from ``start`` to ``stop``; before a text begins there is nothing."""
    back = np.zeros((3, stop - start), np.uint64)
    for k in range(1, 3):
        here = np.arange(max(start, k), stop)
        here = here[tokens.place[here] >= k]
        back[k, here - start] = tokens.hash[here - k]
    found = mix(np.stack([back[1], back[1] * np.uint64(31) + back[2], back[2]]) + _SALTS[:, None])
    group, member = np.divmod(tokens.cls[start:stop], WAYS)
    choice = np.concatenate([np.zeros_like(group), group + 1])
    rows = (np.tile(found, 2) * _CHOICES[choice]) >> np.uint64(64 - ROWS.bit_length() + 1)
    return Choices(rows.astype(np.uint16), model.prior[choice], np.concatenate([group, member]))


def log_odds(model: Model, made: Choices) -> np.ndarray:
    """(ways, choices) log-probabilities."""
    odds = model.weights[made.rows[0]]
    for row in made.rows[1:]:
        odds += model.weights[row]
    odds += made.prior
    odds = np.ascontiguousarray(odds.T)
    odds -= odds.max(axis=0)
    odds -= np.log(np.exp(odds).sum(axis=0))
    return odds


def learn_from(tokens: Tokens, model: Model, used: np.ndarray, chosen: np.ndarray, starts: range) -> None:
    """Move the model's weights along the gradients of the texts ``chosen``, with AdaGrad's step sizes.

    Each step takes the tokens that follow one of ``starts``.  ``used`` adds up the squared gradients of each row of weights.
    """
    for start in starts:
        made = choices(tokens, model, start, min(start + _STEP, len(tokens.text)))
        some = np.tile(chosen[tokens.text[start:start + _STEP]], 2)
        if not some.any():
            continue
        made = Choices(made.rows[:, some], made.prior[some], made.way[some])
        slope = -np.exp(log_odds(model, made))
        slope[made.way, np.arange(len(made.way))] += 1
        order = np.argsort(made.rows, axis=None, kind="stable")
        rows = made.rows.ravel()[order]
        last = np.flatnonzero(np.append(rows[1:] != rows[:-1], True))
        sums = np.cumsum(slope.take(order % len(made.way), axis=1), axis=1).take(last, axis=1).T
        sums = np.diff(sums, axis=0, prepend=np.float32(0))
        touched = rows[last]
        used[touched] += np.einsum("ij,ij->i", sums, sums)
        model.weights[touched] += _RATE * sums / np.sqrt(used[touched] / 8 + 1)[:, None]


def _train_round(spark: SparkSession, blocks: DataFrame, model: Model, number: int, tasks: int) -> Model:
    """One pass over the steps of round ``number``: the tasks' weights, averaged by how much each row was used."""
    sent = spark.sparkContext.broadcast(model)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(sent.value.weights.copy(), sent.value.prior)
        used = np.zeros(ROWS, np.float32)
        for batch in batches:
            for row in _rows(batch):
                tokens = _tokens(row)
                learn = row["learn"].values.to_numpy(zero_copy_only=False)
                learn_from(tokens, own, used, learn, range(number * _STEP, len(tokens.text), ROUNDS * _STEP))
        table = np.concatenate([own.weights * used[:, None], used[:, None]], axis=1)
        for part in range(0, ROWS, _PIECE) if used.any() else ():
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([table[part:part + _PIECE].tobytes()])], names=["part", "sums"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_PIECE * (WAYS + 1))
        for batch in batches:
            for sums in batch.column(1):
                total += np.frombuffer(sums.as_buffer(), np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])],
                                         names=["part", "sums"])

    weights = model.weights.copy()
    for r in (blocks.select("learn", "codes", "words").coalesce(tasks).mapInArrow(train, "part int, sums binary")
              .groupBy("part").applyInArrow(add, "part int, sums binary").collect()):
        table = np.frombuffer(r.sums).reshape(_PIECE, WAYS + 1)
        used = table[:, -1] > 0
        weights[r.part:r.part + _PIECE][used] = table[used, :-1] / table[used, -1:]
    sent.unpersist()
    return Model(weights, model.prior)


def _store_small(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` with Zstandard, which halves arrays of codes."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for i in range(batch.num_rows):
        yield {name: column[i] for name, column in zip(batch.schema.names, batch.columns, strict=True)}


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Add the length and the log10 probabilities of every text to ``docs``; the model learns where ``learn`` holds.

    Added columns: ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in texts learned from),
    ``train_tokens`` (all tokens of those), ``base_score`` (from counts alone, one added to each) and
    ``score`` (the model's).  A null text is empty and has only its end; a null ``learn`` is false;
    repeated rows count as often as they occur.  Columns of ``docs`` with these names are replaced.  A text of more than
    20 MB is scored in parts of 10 MB, each without the words before it.
    """
    with small_batches(docs.sparkSession):
        total = _scores_by_key(docs, learn)
    scored = docs.select(F.struct(*row_key()).alias("key"), F.struct(*docs.columns).alias("row")).join(
        total.select(F.struct(*KEY).alias("key"), F.struct(*total.columns[2:]).alias("found")), "key")
    return scored.select(*[F.col(f"row.{c}").alias(c) for c in docs.columns if c not in total.columns[2:]], "found.*")


def _scores_by_key(docs: DataFrame, learn: Column) -> DataFrame:
    """Train on ``docs`` and store the scores of every different row under its key."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "language-model")
    texts = docs.select(*row_key(), F.coalesce(learn, F.lit(False)).alias("learn"), "text")
    plain = _store_small(coded_texts(texts), f"{folder}/texts")

    same = Window.partitionBy("word")
    words = (plain.select("block", F.posexplode(F.arrays_zip("names", "counts")).alias("code", "entry"))
             .select("block", "code", F.col("entry.names").alias("word"), F.col("entry.counts").alias("n"))
             .withColumns({"total": F.sum("n").over(same), "one": F.col("block") == F.min("block").over(same)}))
    words = with_classes(_store_small(words.select("block", "code", "word", "total", "one"), f"{folder}/words"))
    sizes = words.where("one and total > 0").groupBy("cls").agg(F.sum("total").alias("n"), F.count("*").alias("v")).collect()
    tokens_in, types_in = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for r in sizes:
        tokens_in[r.cls], types_in[r.cls] = r.n, r.v
    n_all, v_all = int(tokens_in.sum()), int(types_in.sum())

    entries = words.groupBy("block").agg(F.collect_list(F.struct(
        "code", F.col("total").alias("count"), "cls", F.when(F.col("total") < RARE, F.col("cls").cast("long") + 1).otherwise(F.xxhash64("word")).alias("hash"))).alias("words"))
    blocks = _store_small(plain.drop("names", "counts").join(entries, "block"), f"{folder}/blocks")

    members = tokens_in.reshape(WAYS, WAYS)
    counts = np.concatenate([members.sum(axis=1)[None], members]) + 1
    model = Model(np.zeros((ROWS, WAYS), np.float32), np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))
    for number in range(ROUNDS):
        model = _train_round(spark, blocks, model, number, max(1, -(-n_all // TASK_TOKENS)))
    sent = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                tokens, texts = _tokens(row), len(row["key_a"])
                count = _per_code(row, "count")[_unpack(row["codes"])]
                points = np.log10((count + 1) / (tokens_in + types_in + 1)[tokens.cls])
                for start in range(0, len(count), _STEP):
                    stop = min(start + _STEP, len(count))
                    made = choices(tokens, sent.value, start, stop)
                    odds = log_odds(sent.value, made)[made.way, np.arange(2 * (stop - start))]
                    points[start:stop] += odds.reshape(2, -1).sum(axis=0) / np.log(10)

                def per_text(values: np.ndarray) -> pa.Array:
                    return pa.array(np.bincount(tokens.text, values, texts))

                yield pa.RecordBatch.from_arrays(
                    [row["key_a"].values, row["key_b"].values, per_text(tokens.ends), per_text(np.ones(len(count))),
                     per_text(count > 0), per_text(np.log10((count + 1) / (n_all + v_all + 1))), per_text(points)],
                    names=[*KEY, "copies", "n_tokens", "n_known", "base_score", "score"])

    parts = blocks.select(*KEY, "codes", "words").mapInArrow(
        score, "key_a long, key_b long, copies double, n_tokens double, n_known double, base_score double, score double")
    # Equal rows have equal scores and one key; every copy has one end.
    each = {c: F.sum(c) / F.sum("copies") for c in ("n_tokens", "n_known", "base_score", "score")}
    return store(parts.groupBy(*KEY).agg(
        each["n_tokens"].cast("long").alias("n_tokens"), each["n_known"].cast("long").alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"), each["base_score"].alias("base_score"),
        each["score"].alias("score")), f"{folder}/scores")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model learned from six sevenths of them, chosen by a checksum of their ids."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, ~held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
