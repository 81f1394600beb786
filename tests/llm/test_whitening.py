"""Whitening against NumPy's eigenvectors and exact integer sums."""

import math

import numpy as np
import pytest

from cartograph.llm import whitening as W

SCHEMA = "vec_id long, embedding array<float>, n string, whitened int"


def fitted(spark, vectors):
    rows = [(i, v, "n", 1) for i, v in enumerate(vectors)]
    return W.usable_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), "embedding")


def test_whitened_vectors_equal_numpy(spark):
    pick = np.random.default_rng(4)
    good = (pick.normal(size=(300, 7)) * [5, 3, 2, 1, 1, 0.5, 0.1]).astype(np.float32).tolist()
    odd = [None, [], [1.0, None] + [0.0] * 5, [math.nan] + [0.0] * 6, [math.inf] * 7, [1.0, 2.0]]
    vectors = good + good[:40] + odd
    x = np.floor(np.array(good, float) * 256).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    values, parts = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, parts = values[::-1], parts[:, ::-1]

    table = fitted(spark, vectors)
    model = W.fit_whitening(table)
    assert (model.n, model.total.tolist()) == (n, total.tolist())
    assert model.explained == pytest.approx(values[:4] / values.sum(), rel=1e-10)
    assert model.identity_error < 1e-9
    rows = {r.vec_id: r for r in W.whiten(table, model).collect()}
    assert sorted(rows) == list(range(340))
    want = (x - total / n) @ parts[:, :4] / np.sqrt(values[:4])
    got = np.array([rows[i].whitened for i in range(300)])
    signs = np.sign((want * got).sum(axis=0))
    assert np.allclose(got * signs, want, atol=1e-9)
    for i in range(340):
        assert rows[i].deviation == sum((n * int(v) - int(t)) ** 2 for v, t in zip(x[i % 300], total, strict=True))
        assert rows[i].n == "n"


def test_vectors_without_variance_have_no_components(spark):
    table = fitted(spark, [[1.0, 2.0]] * 5)
    model = W.fit_whitening(table)
    assert (model.n, model.axes.shape[1]) == (1, 0)
    assert [(r.whitened, r.deviation) for r in W.whiten(table, model).collect()] == [([], 0)] * 5
    flat = fitted(spark, [[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]])
    assert W.fit_whitening(flat).explained == pytest.approx([1.0])


def test_very_large_entries_stay_exact(spark):
    table = fitted(spark, [[2.0 ** 40, 0.0], [0.0, 1.0], [-(2.0 ** 40), 5.0]])
    rows = W.whiten(table, W.fit_whitening(table)).orderBy("vec_id").collect()
    assert rows[0].deviation == (3 * 2 ** 48) ** 2 + (6 * 256) ** 2


def test_no_vectors(spark):
    table = fitted(spark, [None, []])
    assert W.whiten(table, W.fit_whitening(table)).collect() == []
