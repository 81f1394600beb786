"""Whitening of embeddings: principal axes scaled to unit variance, from exact integer vectors.

Entries are counted in steps of 1/256.  Every different vector counts once.  Spark adds up the centred
scatter matrix; a pivoted Cholesky factorisation turns it into a triangular factor, whose columns one-sided
Jacobi rotations make orthogonal.  Their squared norms are the eigenvalues and their directions the
components, so the scatter matrix itself is never iterated on and small eigenvalues stay accurate.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructType

from cartograph.plans.common import store_in_run
from cartograph.sources.tables import read_table

STEPS = 256  # per unit
COMPONENTS = 4
_LONG = 2.0 ** 62
_EXACT = DecimalType(38, 0)


class Whitening(NamedTuple):
    """``axes`` maps a centred vector to its whitened coordinates, one column per component.

    ``total`` are the exact sums of the ``n`` vectors that it was fitted on, ``explained`` each component's share
    of the variance, and ``identity_error`` the largest entry of the whitened vectors' covariance minus the identity.
    """

    n: int
    total: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def steps(vector: Column) -> Column:
    """Each entry as a whole number of 1/256, rounded down; null for vectors with missing or non-finite entries."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sum_by_place(rows: DataFrame, kind: str, per_batch) -> np.ndarray:
    """Add up arrays that ``per_batch`` makes of batches of vectors, entry by entry."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = per_batch(_matrix(batch.column(0)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(values)), pa.int32()), pa.array([str(v) for v in values])], names=["place", "value"])

    found = rows.mapInArrow(parts, "place int, value string").groupBy("place").agg(
        F.sum(F.col("value").cast(kind)).alias("value")).orderBy("place").collect()
    return np.array([int(r.value) if kind != "double" else r.value for r in found], object if kind != "double" else float)


def _exactly(x: np.ndarray, largest: float) -> np.ndarray:
    """``x`` for whole-number arithmetic with results up to ``largest``: as longs, or as Python's integers beyond."""
    return x if largest < _LONG else x.astype(object)


def triangular_factor(scatter: np.ndarray) -> np.ndarray:
    """L with L L' = ``scatter`` by Cholesky with pivoting, as many columns as the matrix has rank.

    Rows are in the matrix's own order, so L is triangular up to the order of the pivots.
    """
    rest, columns = scatter.copy(), []
    least = np.finfo(float).eps * len(scatter) * max(np.diag(scatter).max(initial=0), 0)
    for _ in range(len(scatter)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
        columns.append(column)
    return np.array(columns).T.reshape(len(scatter), -1)


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal (one-sided Jacobi), longest first.

    Each round rotates disjoint pairs at once; after n - 1 rounds every pair has had its turn.
    """
    a = np.concatenate([factor, np.zeros((len(factor), factor.shape[1] % 2))], axis=1)
    n = a.shape[1]
    order = np.arange(n)
    for _ in range(60):
        worst = 0.0
        for _ in range(n - 1):
            i, j = order[:n // 2], order[n // 2:][::-1]
            x, y = a[:, i], a[:, j]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            size = np.sqrt(xx * yy)
            turn = np.abs(xy) > 1e-15 * size
            worst = max(worst, np.max(np.abs(xy[turn]) / size[turn], initial=0))
            zeta = (yy - xx) / (2 * np.where(turn, xy, 1))
            tangent = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            cosine = 1 / np.hypot(1, tangent)
            a[:, i], a[:, j] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            order = np.concatenate([order[:1], np.roll(order[1:], 1)])
        if worst < 1e-14:
            break
    norms = np.linalg.norm(a, axis=0)
    return a[:, np.argsort(-norms, kind="stable")][:, :factor.shape[1]]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on the different vectors of ``vectors`` (x: array of longs, all of one length).

    Directions without variance have no component.  What reaches Spark's driver is one number per pair of
    dimensions.
    """
    fit = store_in_run(vectors.sparkSession, vectors.select("x").distinct(), "whitening", "fit")
    n = fit.count()
    total = _sum_by_place(fit, "decimal(38,0)", lambda x: _exactly(x, float(np.abs(x).max(initial=0)) * len(x)).sum(axis=0))
    mean = np.array([s / n for s in total], float)

    def covariance(axes: np.ndarray) -> np.ndarray:
        upper = np.triu_indices(axes.shape[1])

        def scatter(x: np.ndarray) -> np.ndarray:
            centred = (x - mean) @ axes
            return (centred.T @ centred)[upper]

        out = np.zeros((axes.shape[1],) * 2)
        out[upper] = _sum_by_place(fit, "double", scatter) / n
        return np.maximum(out, out.T) if axes.shape[1] < 2 else out + np.triu(out, 1).T

    if not len(total):
        return Whitening(n, total, np.zeros((0, 0)), np.zeros(0), 0.0)
    variance = covariance(np.eye(len(total)))
    columns = orthogonal_columns(triangular_factor(variance))[:, :components]
    values = (columns * columns).sum(axis=0)
    axes = columns / values  # a unit component is column / sqrt(value), and scaling divides by that again
    error = np.abs(covariance(axes) - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(n, total, axes, values / np.trace(variance), float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened`` (an array, one entry per component) and ``deviation`` to ``vectors`` with their ``x``.

    ``deviation`` is the squared distance from the mean times n squared, exact; null beyond 38 digits.
    """
    mean = np.array([s / max(model.n, 1) for s in model.total], float)
    widest = max([abs(s) for s in model.total], default=0)
    fields = [f for f in vectors.schema.fields if f.name not in ("whitened", "deviation")]
    names = [f.name for f in fields]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            whitened = (x - mean) @ model.axes
            far = float(np.abs(x).max(initial=0)) * model.n + widest
            total = model.total if far * far * x.shape[1] >= _LONG else model.total.astype(np.int64)
            off = _exactly(x, far * far * x.shape[1]) * model.n - total
            square = [int(s) if s < 10 ** 38 else None for s in (off * off).sum(axis=1)]
            ends = np.arange(0, whitened.size + 1, max(whitened.shape[1], 1), dtype=np.int32)
            ends = ends if whitened.shape[1] else np.zeros(len(x) + 1, np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel())),
                 pa.array(square, pa.decimal128(38, 0))], names=[*names, "whitened", "deviation"])

    schema = StructType(fields).add("whitened", ArrayType(DoubleType())).add("deviation", _EXACT)
    return vectors.select(*names).mapInArrow(project, schema)


def usable_vectors(table: DataFrame, column: str) -> DataFrame:
    """``table`` with ``x``, the vector in steps, without rows whose vector is missing, empty or not finite.

    Vectors can only be compared at one length: the most frequent one stays (of equally frequent ones, the longest).
    """
    found = table.withColumn("x", steps(F.col(column))).where(F.size("x") > 0)
    usual = found.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return found.where(F.size("x") == (usual["size"] if usual else 0))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per usable vector of the embeddings table and component, with the quality of the fit."""
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    model = fit_whitening(vectors)
    shares = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return (whiten(vectors.select("vec_id", "x"), model)
            .select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", shares[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error")))
