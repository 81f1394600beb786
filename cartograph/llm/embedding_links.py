"""Near-duplicate embeddings: binary codes with correction factors, then exact cosines where needed.

A vector's code is the sign of each coordinate after a random rotation.  Stored beside it is how well the
code matches its own vector; dividing by that factor makes the inner product of a code with any other
vector an unbiased estimate of the cosine.  For a pair at the threshold the estimate cannot fall below a
known bound, so only pairs above it are computed exactly, in double precision.

Vectors meet in hash buckets of random hyperplanes.  Bits and tables follow from the number of vectors
so that a pair at the threshold misses every table with a probability of ``MISS``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from cartograph.llm.components import connected_components
from cartograph.plans.common import store
from cartograph.session import run_folder
from cartograph.sources.tables import read_table

COSINE = 0.95
MISS = 2e-4
_PART = 512  # vectors of a bucket that are compared at a time
_SEED = 11
_ROW = "place long, node long, side int, number int, factor double, code binary, buckets binary, vector binary"


def table_plan(n_vectors: int, cosine: float = COSINE) -> tuple[int, int]:
    """(bits, tables): about 16 unrelated vectors a bucket, and tables enough for ``MISS``."""
    bits = min(30, max(8, round(math.log2(max(n_vectors, 2) / 16))))
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log1p(-meet))


def rotation(dim: int) -> np.ndarray:
    """A random rotation, the same on every executor."""
    q, r = np.linalg.qr(np.random.Generator(np.random.PCG64(_SEED)).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(code, factor) of unit vectors: signs after rotation, and the cosine of a vector with its code."""
    rotated = unit @ rotation(unit.shape[1])
    return rotated > 0, np.abs(rotated).sum(axis=1) / math.sqrt(unit.shape[1])


def lower_bound(factor: np.ndarray, cosine: float) -> np.ndarray:
    """The least estimate that a vector with this factor can give for a true cosine of ``cosine``.

    With y = cos x + sin u, u orthogonal to x, the estimate is cos + sin <code, u> / factor, and the part
    of the code outside x has length sqrt(1 - factor^2).
    """
    return cosine - math.sqrt(1 - cosine ** 2) * np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor - 1e-9


def _index(vectors: DataFrame, bits: int, tables: int, kind: str) -> DataFrame:
    """One row per vector and table: its node, bucket, code, correction factor and the vector."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                lengths = np.array([len(v) for v in part.column(1)])
                for dim in np.unique(lengths):
                    rows = np.flatnonzero(lengths == dim)
                    data = np.array(part.column(1).take(pa.array(rows)).to_pylist(), dtype=np.float64)
                    scale = np.abs(data).max(axis=1, keepdims=True)
                    unit = data / scale
                    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                    if dim not in planes:
                        random = np.random.Generator(np.random.PCG64([_SEED, int(dim)]))
                        planes[dim] = random.standard_normal((dim, bits * tables))
                    code, factor = encode(unit)
                    signs = (unit @ planes[dim] > 0).reshape(len(rows), tables, bits)
                    buckets = (signs * (1 << np.arange(bits))).sum(axis=2).astype("<i4")
                    nodes = part.column(0).take(pa.array(rows))
                    packed = np.packbits(code, axis=1)
                    fields = [[x.tobytes() for x in values] for values in (packed, buckets, data.astype(kind))]
                    for number in range(tables):
                        place = (buckets[:, number].astype(np.int64) * tables + number) * 65536 + int(dim) % 65536
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(place), nodes, pa.array(np.zeros(len(rows), np.int32)),
                             pa.array(np.full(len(rows), number, np.int32)), pa.array(factor),
                             *[pa.array(f, pa.binary()) for f in fields]], names=[c.split()[0] for c in _ROW.split(", ")])

    return vectors.select("node", "embedding").mapInArrow(index, _ROW)


def compare(rows: pa.Table, kind: str, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, n_links, smallest) within one bucket part.

    ``n_links`` counts links of pairs that met in no earlier table; ``smallest`` is the smallest node
    connected inside this part.  Rows of side 1 are compared with those of side 2, rows of side 0 with
    one another.
    """
    node = rows["node"].to_numpy()
    side, factor = rows["side"].to_numpy(), rows["factor"].to_numpy()
    number = rows["number"][0].as_py()
    data = np.frombuffer(b"".join(rows["vector"].to_pylist()), kind).reshape(len(node), -1).astype(np.float64)
    unit = data / np.abs(data).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    dim = unit.shape[1]
    packed = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(node), -1)
    code = (np.unpackbits(packed, axis=1, count=dim) * 2.0 - 1) / math.sqrt(dim)
    estimate = code @ (unit @ rotation_of(dim)).T / factor[:, None]
    likely = estimate >= lower_bound(factor, cosine)[:, None]
    likely &= (node[:, None] < node[None, :]) & ((side[:, None] == 0) | (side[:, None] != side[None, :]))
    a, b = np.nonzero(likely | (likely.T & (node[:, None] < node[None, :])))
    exact = np.concatenate([np.einsum("ij,ij->i", unit[a[i:i + 65536]], unit[b[i:i + 65536]])
                            for i in range(0, len(a), 65536)] or [np.zeros(0)])
    a, b = a[exact >= cosine], b[exact >= cosine]
    buckets = np.frombuffer(b"".join(rows["buckets"].to_pylist()), "<i4").reshape(len(node), -1)
    fresh = np.ones(len(a), dtype=bool)
    for earlier in range(number):
        fresh &= buckets[a, earlier] != buckets[b, earlier]
    links = np.bincount(a[fresh], minlength=len(node)) + np.bincount(b[fresh], minlength=len(node))
    smallest = node.copy()
    while len(a):
        before = smallest.copy()
        np.minimum.at(smallest, a, smallest[b])
        np.minimum.at(smallest, b, smallest[a])
        if np.array_equal(before, smallest):
            break
    return node, links, smallest


_rotations: dict[int, np.ndarray] = {}


def rotation_of(dim: int) -> np.ndarray:
    if dim not in _rotations:
        _rotations[dim] = rotation(dim)
    return _rotations[dim]


def _links(placed: DataFrame, kind: str, cosine: float) -> DataFrame:
    """(node, n_links, smallest) per vector and bucket part in which it has links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.Table | None = None

        def finish(table: pa.Table) -> Iterator[pa.RecordBatch]:
            keys = np.stack([table["place"].to_numpy(), table["part"].to_numpy()])
            bounds = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
            for begin, end in zip(bounds, np.append(bounds[1:], table.num_rows), strict=True):
                if end - begin > 1:
                    node, links, smallest = compare(table.slice(begin, end - begin), kind, cosine)
                    some = (links > 0) | (smallest != node)
                    if some.any():
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(node[some]), pa.array(links[some]), pa.array(smallest[some])],
                            names=["node", "n_links", "smallest"])

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = table if waiting is None else pa.concat_tables([waiting, table])
            last = (table["place"].to_numpy() == table["place"][-1].as_py()) & (
                table["part"].to_numpy() == table["part"][-1].as_py())
            cut = int(np.argmax(last))
            yield from finish(table.slice(0, cut)) if cut else ()
            waiting = table.slice(cut)
        if waiting is not None:
            yield from finish(waiting)

    return placed.mapInArrow(run, "node long, n_links long, smallest long")


def link_embeddings(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Vectors that are null, empty, zero or hold null or non-finite components link with nothing, nor do
    vectors of different lengths.  Rows equal in id and vector are one vector.  A large bucket is
    compared part against part, so no task holds all of it.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "embedding-links")
    kind = "<f4" if vectors.schema["embedding"].dataType == ArrayType(FloatType()) else "<f8"
    values = F.col("embedding").cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(
        values, lambda x: x != 0)
    rows = store(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("vec_id", "embedding").alias("node"),
                                values.alias("embedding"), F.coalesce(usable, F.lit(False)).alias("usable")), f"{folder}/rows")
    nodes = rows.where("usable").dropDuplicates(["node"]).select("node", "embedding")
    bits, tables = table_plan(nodes.count(), cosine)
    placed = store(_index(nodes, bits, tables, kind), f"{folder}/index")

    parts = F.ceil(F.col("size") / _PART).cast("int")
    sizes = store(placed.groupBy("place").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
                  .select("place", parts.alias("parts")), f"{folder}/sizes")
    own = F.pmod(F.col("node"), F.col("parts")).cast("int")
    # Part i of a bucket is compared with itself and with every other part j once.
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        (F.least(own, other) * F.col("parts") + F.greatest(own, other)).alias("part"),
        F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("side")))
    spread = (placed.drop("side").join(sizes, "place").withColumn("meet", F.explode(meets))
              .select("*", "meet.part", "meet.side").drop("meet", "parts"))
    found = store(_links(spread.repartition("place", "part").sortWithinPartitions("place", "part"), kind, cosine),
                  f"{folder}/found")

    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("smallest").alias("b")))
    linked = store(rows.select("vec_id", "node").join(counts, "node", "left").join(groups, "node", "left")
                   .withColumn("component", F.coalesce("component", "node")), f"{folder}/linked")
    names = store(linked.where("n_links > 0").groupBy("component").agg(F.min("vec_id").alias("smallest")), f"{folder}/names")
    component = F.coalesce("smallest", "vec_id")
    return linked.join(names, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors in the embeddings table."""
    return link_embeddings(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
