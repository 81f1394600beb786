"""Exact byte-level BPE encoding that encodes every distinct word once per worker."""

from __future__ import annotations

import functools
import os
import re
import string

import numpy as np

# White space always starts a new unit of the pre-tokenizer, so a text may be cut before it.
_SPACE_BEGINS = re.compile(r"(?<=\S)(?=\s)")
_CACHE_LIMIT = 600_000


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[int, int]:
    """Byte-level BPE writes printable Latin-1 bytes as themselves, the others as 256, 257, ..."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


class _Uneven(Exception):
    """A word that holds or lacks white space where a single space or newline was expected."""


class _Words(dict):
    """Ids of ``word`` after a space, or of ``\\nword``; missing ones are encoded on first use."""

    def __init__(self, owner: WordEncoder):
        super().__init__()
        self._owner = owner

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._owner.encode_word(word)
        return ids


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, remembering the ids of words seen before.

    ``encode`` returns the ids as little-endian unsigned integers of ``width`` bytes and equals
    encoding the whole text at once.  Strings of special tokens in a text are ordinary text.
    The memory is emptied whenever it holds ``_CACHE_LIMIT`` words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._letters = byte_letters()
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._dtype = np.dtype(f"<u{self.width}")
        self._newline = self._ids("\n")
        self._words = _Words(self)
        self._parts: dict[str, bytes] = {}

    def pack(self, ids) -> bytes:
        return b"".join([i.to_bytes(self.width, "little") for i in ids])

    def _ids(self, text: str) -> bytes:
        return self.pack(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _part(self, part: str, unit: bool) -> bytes:
        """Ids of a part of a text; a single unit of the pre-tokenizer goes straight to the model."""
        ids = self._parts.get(part)
        if ids is None:
            if len(self._parts) > _CACHE_LIMIT:
                self._parts.clear()
            if unit:
                ids = self.pack([t.id for t in self._model.tokenize(
                    part.encode().decode("latin-1").translate(self._letters))])
            else:
                ids = self._ids(part)
            self._parts[part] = ids
        return ids

    def encode_word(self, word: str) -> bytes:
        lead, bare = (self._newline, word[1:]) if word[:1] == "\n" else (b"", word)
        if len(bare.split()) != 1 or bare[0].isspace() or bare[-1].isspace():
            raise _Uneven
        spaced = bare if lead else f" {bare}"
        stem = bare.rstrip(string.punctuation)
        if not stem.isalpha():
            return lead + self._part(spaced, False)
        ids = lead + self._part(spaced[:len(spaced) - len(bare) + len(stem)], True)
        return ids + self._part(bare[len(stem):], True) if len(stem) < len(bare) else ids

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if len(self._words) > _CACHE_LIMIT:
            self._words.clear()
        words = f"\n{text}".replace("\n", " \n")[1:].split(" ")
        try:
            return b"".join(map(self._words.__getitem__, words))[self.width:]
        except _Uneven:
            return b"".join([self._part(piece, False) for piece in _SPACE_BEGINS.split(text)])


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    return WordEncoder(path)
