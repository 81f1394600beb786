"""A fixed-size membership filter for 64-bit keys, built by Spark and sent to every task.

It answers "maybe" or "no" and never misses a key, so it can only spare rows from a shuffle, never
change a result.  Its size does not grow with the keys; more keys make it less selective.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 25
_PIECE = 1 << 20  # bits per row on the way to the driver


def key_filter(keys: DataFrame, column: str) -> Broadcast:
    """Filter of the long values in ``column``, for ``maybe``."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.zeros(1 << _BITS, dtype=bool)
        for batch in batches:
            flags[_slots(batch.column(0).to_numpy())] = True
        parts = [(i, np.packbits(flags[i * _PIECE:(i + 1) * _PIECE])) for i in range(len(flags) // _PIECE)]
        parts = [(i, bits.tobytes()) for i, bits in parts if bits.any()]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int32()),
                                          pa.array([b for _, b in parts], pa.binary())], names=["part", "bits"])

    def unite(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_PIECE // 8, dtype=np.uint8)
        for batch in batches:
            for bits in batch.column(1):
                total |= np.frombuffer(bits.as_py(), np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])],
                                         names=["part", "bits"])

    rows = (keys.select(F.col(column)).where(F.col(column).isNotNull()).mapInArrow(mark, "part int, bits binary")
            .groupBy("part").applyInArrow(unite, "part int, bits binary").collect())
    flags = np.zeros((1 << _BITS) // 8, dtype=np.uint8)
    for row in rows:
        flags[row.part * _PIECE // 8:(row.part + 1) * _PIECE // 8] = np.frombuffer(row.bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(flags)


def _slots(values: np.ndarray) -> np.ndarray:
    return ((values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)).astype(np.int64)


def maybe(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each of ``values`` (64-bit integers) may be among the filter's keys."""
    slots = _slots(np.ascontiguousarray(values))
    return (bits[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1 == 1
