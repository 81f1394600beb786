"""The language model against plain counts and on texts it has not seen."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartograph.llm import language_model as lm
from cartograph.llm.coded_words import byte_table, code_words
from tests.llm.rows import ODD, documents, sentence

COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x20\x09-\x0d]+", lowered) + [""]


def scored(docs, learn="doc_id % 3 > 0"):
    return lm.score_texts(docs, F.expr(learn)).orderBy("doc_id").collect()


def test_counts_and_base_scores_equal_a_plain_count(spark):
    texts = [*ODD, *[sentence(i % 7, 40) + f" Extra{i}" for i in range(60)]]
    rows = scored(documents(spark, texts).repartition(3))
    counts = Counter(t for i, text in enumerate(texts) if i % 3 for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts, strict=True):
        found = tokens(text)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(found), sum(t in counts for t in found), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in found))
        assert row.score < 0 and row.hash == "x"


def test_word_order_is_learned(spark):
    pick = random.Random(5)
    verses = ["the cat sat on a mat", "we walk to old towns", "rain falls from dark skies"]
    texts = [" ".join(pick.choice(verses) for _ in range(30)) for _ in range(200)]
    shuffled = [" ".join(pick.sample(words, len(words))) for words in map(str.split, texts[:30])]
    rows = scored(documents(spark, texts + shuffled), "doc_id >= 30 and doc_id < 200")
    held_out, mixed = rows[:30], rows[200:]
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)
    assert all(a.score > b.score for a, b in zip(held_out, mixed, strict=True))


def test_nothing_to_learn_from(spark):
    assert scored(documents(spark, [])) == []
    row, = scored(documents(spark, ["a b"]), "null")
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(lm.CLASSES), rel=1e-5)


def test_gradient_steps_follow_the_log_likelihood():
    random_words = np.random.default_rng(1)
    n = 3000
    follow = random_words.integers(0, 40, n)
    follow[1::2] = (follow[::2] * 7) % 40
    hashes = random_words.integers(1, 1 << 62, 40).astype(np.uint64)
    made = lm.Tokens(np.arange(n) // 100, np.arange(n) % 100, hashes[follow], follow.astype(np.int32) * 5, np.zeros(n, bool))
    model = lm.Model(np.zeros((lm.ROWS, lm.WAYS), np.float32), np.zeros((lm.WAYS + 1, lm.WAYS), np.float32))

    def likelihood():
        taken = lm.choices(made, model, 0, n)
        odds = lm.log_odds(model, taken)
        assert np.allclose(np.exp(odds).sum(axis=0), 1, atol=1e-5)
        return odds[taken.way, np.arange(2 * n)].sum()

    steps = [likelihood()]
    used = np.zeros(lm.ROWS, np.float32)
    for _ in range(4):
        lm.learn_from(made, model, used, np.ones(n // 100, bool), range(0, n, lm._STEP))
        steps.append(likelihood())
    assert steps == sorted(steps) and steps[-1] > 0.9 * steps[0]


def test_a_very_long_text_is_coded_in_parts(monkeypatch):
    monkeypatch.setattr(lm, "BLOCK_BYTES", 20)
    texts = ["a b", " ".join(f"w{i}" for i in range(50)), None, "c"]
    parts = list(lm._parts(pa.array(texts), byte_table("\t")))
    assert len(parts) > 5
    words = [[] for _ in texts]
    for first, stop, part, complete in parts:
        codes, names = code_words(part)
        codes = codes if complete else codes[:-1]
        for i, code in zip(lm._text_of(codes), codes, strict=True):
            words[first + i].append(names[code - 1].as_py() if code else "")
    assert words == [tokens(t) for t in texts]
