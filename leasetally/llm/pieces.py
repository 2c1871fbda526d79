"""Encoding whole texts through a memo of their space-separated parts.

The split pattern of byte-level tokenizers never matches across the place where white space
follows a visible character. A text can therefore be cut before such spaces, and each part
encoded once and looked up afterwards, with the same ids as for the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import regex

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The same for ASCII texts, in which it is found several times faster.
_ASCII_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"


class _RunOfSpaces(Exception):
    """A cut would fall inside a run of white space."""


class _Memo(dict):
    """Remembers short keys in bounded memory.

    When it is full, the entries become the older generation, and those of them that are
    asked for again move back; the rest go the next time it is full.
    """

    def __init__(self, compute: Callable[[str], bytes], entries: int):
        self.compute, self.entries, self.older = compute, entries, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
            if len(key) > 64:
                return value
        if len(self) >= self.entries:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class TextEncoder:
    """``encode_piece`` gives the ids of one match of the split pattern, packed as bytes."""

    def __init__(self, encode_piece: Callable[[str], bytes], entries: int = 120_000):
        self.find = regex.compile(SPLIT_PATTERN).findall
        self.find_ascii = re.compile(_ASCII_PATTERN, re.ASCII).findall
        self.pieces = _Memo(encode_piece, entries // 4)
        self.parts = _Memo(self._after_space, entries)

    def _after_space(self, part: str) -> bytes:
        if part.isascii() and part.isalpha():
            return self.pieces[" " + part]  # a single match
        if not part or part[-1].isspace():
            raise _RunOfSpaces
        return self._split(" " + part)

    def _split(self, text: str) -> bytes:
        find = self.find_ascii if text.isascii() else self.find
        return b"".join(map(self.pieces.__getitem__, find(text)))

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        first, *rest = text.split(" ")
        if rest and first[-1:].isspace():
            return self._split(text)
        try:
            return self._split(first) + b"".join(map(self.parts.__getitem__, rest))
        except _RunOfSpaces:
            return self._split(text)
