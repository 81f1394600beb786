"""Words, shingles and rolling hashes of whole columns of texts as NumPy arrays.

Texts are read as UTF-8 bytes straight from Arrow buffers.  A word is a run of bytes other than
space, tab and line ends.  Hashes are 64-bit polynomials over a fixed random table, so equal strings
have equal hashes on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_TABLE = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_powers = [np.ones(1, _U64), np.ones(1, _U64)]


class Texts(NamedTuple):
    """Consecutive rows ``first`` .. of a column: their bytes and where each text starts and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Per word: its row within the block, first byte, end byte and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Cut a string column into blocks of about ``limit`` bytes; a longer text is its own block."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        part = offsets[row:stop + 1]
        yield Texts(row, data[part[0]:part[-1]], part - part[0])
        row = stop


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, dtype=_U64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
    return h ^ (h >> _U64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=_U64)
    np.cumsum(_TABLE[data] * _power_tables(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _power_tables(len(sums))[1][start])


def words(texts: Texts, lower: bool = True) -> Words:
    """All words of a block, by default with A-Z compared as a-z."""
    data = _LOWER[texts.data] if lower else texts.data
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, _U64))
    solid = ~_SPACE[data]
    fresh = np.ones(len(data) + 1, dtype=bool)  # a word may start here: white space or a text's end precedes
    fresh[1:] = ~solid
    fresh[texts.offsets] = True
    start = np.flatnonzero(solid & fresh[:-1])
    last = np.ones(len(data), dtype=bool)
    last[:-1] = ~solid[1:]
    inner = texts.offsets[1:]
    last[inner[inner > 0] - 1] = True
    end = np.flatnonzero(solid & last) + 1
    row = np.searchsorted(texts.offsets, start, "right") - 1
    return Words(row, start, end, span_hashes(prefix_sums(data), start, end))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words within one text; shorter texts have none."""
    n = len(found.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, _U64)
    total = np.zeros(n, dtype=_U64)
    for i in range(size):
        total = total * _U64(_BASE) + found.hash[i:i + n]
    inside = found.row[:n] == found.row[size - 1:]
    return found.row[:n][inside], mix(total[inside])
