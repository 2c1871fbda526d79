"""Byte-level BPE: encoding texts to token ids and decoding ids to bytes.

An automaton over the vocabulary finds every token that starts at each byte. The encoder
takes the longest one that may follow the token before it and steps back where none may.
Two tokens may stand side by side exactly if merging their joined bytes gives them back,
which is remembered per pair; a sequence whose neighbours are all compatible is the one that
the merges produce. Each position is given up at most once, so time is linear in the text.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from leasetally.llm.pieces import TextEncoder


def read_ranks(path: str) -> bytes:
    """The rank file's content. The driver reads it, so executors need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


_NEVER = 1 << 40
Edge = list[tuple[bytes, int]]


def merge_by_rank(data: bytes, ranks: dict[bytes, int], below: int = _NEVER) -> list[bytes]:
    """Plain merging: again and again joins the neighbours whose union ranks lowest.

    Only unions that rank ``below`` a given one are made.
    """
    parts = [data[i : i + 1] for i in range(len(data))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= below:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class BytePairCodec:
    def __init__(self, rank_file: bytes, pairs: int = 100_000):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        self.may_follow = lru_cache(pairs)(self._may_follow)
        self.edges: dict[int, tuple[Edge, Edge]] = {}
        self.encode_text = TextEncoder(lambda piece: array("I", self.encode(piece.encode())).tobytes())

    def _edges(self, token: int) -> tuple[Edge, Edge]:
        """The tokens at the left and right end of ``token`` while it is merged from its bytes.

        Each comes with the rank of the merge that takes it up. Empty if merging never gives
        the token.
        """
        if token not in self.edges:
            data = self.tokens[token]
            halves = merge_by_rank(data, self.ranks, below=token)
            if len(data) == 1:
                self.edges[token] = ([(data, _NEVER)],) * 2
            elif len(halves) != 2 or not all(ends := [self._edges(self.ranks[half])[side] for side, half in enumerate(halves)]):
                self.edges[token] = ([], [])
            else:
                self.edges[token] = tuple([*end[:-1], (end[-1][0], token), (data, _NEVER)] for end in ends)
        return self.edges[token]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether no merge ever crosses from one token into the other.

        Follows the two tokens that meet at the border through all merges. They join if their
        union ranks before the merges that take them up; of equal ranks the leftmost is first.
        """
        a, b = self._edges(left)[1], self._edges(right)[0]
        if not a or not b:
            return False
        i = j = 0
        while True:
            (x, x_taken), (y, y_taken) = a[i], b[j]
            joined = self.ranks.get(x + y, _NEVER)
            if joined < x_taken and joined <= y_taken and joined < _NEVER:
                return False
            if x_taken == y_taken == _NEVER:
                return True
            if x_taken <= y_taken:
                i += 1
            else:
                j += 1

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        starting: list[list[int]] = [[] for _ in piece]
        for end, (rank, size) in self.automaton.iter(piece.decode("latin-1")):
            starting[end - size + 1].append(rank)  # shorter tokens end, and so come, first
        given_up = bytearray(len(piece) + 1)
        path: list[int] = []
        at = 0
        while at < len(piece):
            while starting[at]:
                token = starting[at].pop()
                end = at + len(self.tokens[token])
                if not given_up[end] and (not path or self.may_follow(path[-1], token)):
                    path.append(token)
                    at = end
                    break
            else:
                given_up[at] = 1
                at -= len(self.tokens[path.pop()])
        return path

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


@lru_cache(2)
def _codec(rank_file: bytes) -> BytePairCodec:
    """One codec a worker process, kept between its tasks with what it has remembered."""
    return BytePairCodec(rank_file)


def encode(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids)``: each whole text's token ids as little-endian unsigned 32-bit integers.

    One row per input row, repeated rows included; a null or empty text has no ids. Other
    columns of ``docs`` are not carried, so their names cannot clash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file)
        for batch in batches:
            ids = pa.array([codec.encode_text(t.as_py()) for t in batch.column(1)], pa.binary())
            yield pa.record_batch([batch.column(0), ids], [id_col, "ids"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, rank_file: bytes, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, ids, decoded)``: the bytes that the ids stand for, beside the ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file)
        for batch in batches:
            data = pa.array([codec.decode(i.as_py() or b"") for i in batch.column(1)], pa.binary())
            yield pa.record_batch([batch.column(0), batch.column(1), data], [id_col, "ids", "decoded"])

    rows = encoded.select(id_col, "ids")
    return rows.mapInArrow(
        run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, ids binary, decoded binary")
