"""Texts as arrays of word codes, with exact words and no hashing.

A block holds the texts of some rows, or parts of them, as one array: the code of each word in order,
and 0 where a text or a piece of it ends.  Neighbouring words of one piece are so neighbours in the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 8 << 20
_BLANK, _BREAK = ord(" "), ord("\n")


class CodedWords(NamedTuple):
    """``codes``: word i of ``names`` is i + 1, the end of a piece is 0."""

    codes: np.ndarray
    names: pa.Array


def byte_table(blanks: str, breaks: str = "") -> np.ndarray:
    """What each byte is read as: A-Z as a-z, ``blanks`` as a space, ``breaks`` as the end of a piece."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[[ord(c) for c in blanks]] = _BLANK
    table[[ord(c) for c in breaks]] = _BREAK
    return table


def read_bytes(column: pa.Array, table: np.ndarray) -> np.ndarray:
    """The bytes of all texts as ``table`` reads them, each text after a break; null texts are empty.

    ``table`` must leave no other byte a break if texts are to be told apart by them.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return np.insert(table[data], offsets[:-1] - offsets[0], _BREAK)


def cut(data: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[np.ndarray]:
    """Parts of about ``limit`` bytes that begin at a break; a longer piece is a part of its own."""
    breaks = np.flatnonzero(data == _BREAK)
    start = 0
    while start < len(data):
        last = breaks[np.searchsorted(breaks, start + limit, "right") - 1]
        if last <= start:
            last = breaks[np.searchsorted(breaks, start, "right"):][:1]
            last = int(last[0]) if len(last) else len(data)
        if len(data) - start <= limit:
            last = len(data)
        yield data[start:last]
        start = int(last)


def _without_first_byte(values: pa.Array) -> pa.Array:
    """A dictionary of strings of one byte or more, each without its first."""
    offsets = np.frombuffer(values.buffers()[1], np.int64)[:len(values) + 1]
    rest = np.delete(np.frombuffer(values.buffers()[2], np.uint8)[:offsets[-1]], offsets[:-1])
    return pa.Array.from_buffers(pa.large_binary(), len(values),
                                 [None, pa.py_buffer(offsets - np.arange(len(offsets))), pa.py_buffer(rest)])


def code_words(data: np.ndarray) -> CodedWords:
    """Code the words of ``data``, which begins with a break."""
    marks = np.flatnonzero((data == _BLANK) | (data == _BREAK))
    offsets = np.append(marks, len(data)).astype(np.int64)
    # Every word with the mark before it; the few different ones lose it afterwards.
    marked = pa.Array.from_buffers(pa.large_binary(), len(marks), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    marked = marked.dictionary_encode()
    names = _without_first_byte(marked.dictionary).dictionary_encode()
    filled = pc.greater(pc.binary_length(names.dictionary), 0).to_numpy(zero_copy_only=False)
    code = (np.cumsum(filled) * filled).astype(np.int32)[names.indices.to_numpy()][marked.indices.to_numpy()]
    piece = np.cumsum(data[marks] == _BREAK)
    found = np.flatnonzero(code)
    codes = np.zeros(len(found) + piece[-1], np.int32)
    codes[np.arange(len(found)) + piece[found] - 1] = code[found]
    return CodedWords(codes, names.dictionary.filter(pa.array(filled)).cast(pa.string()))
