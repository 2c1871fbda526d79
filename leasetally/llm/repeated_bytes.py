"""Removing byte strings of a given length that stand anywhere else too.

Every string of ``length`` bytes is filed under an anchor, the short piece with the least hash
among its first places; equal strings have equal anchors at equal distances. Neighbouring
strings with one anchor form a group, which is a single row with a hash of the bytes it spans.

* Groups with equal spans settle all their strings at once: whole copies and the inside of
  long repeats cost a row per group, not per byte.
* Where an anchor recurs with different spans, at the ends of repeats, one group per distinct
  span is compared with the others, by the hashes of its strings. They travel packed, a row a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasetally.llm.scratch import Scratch
from leasetally.llm.word_hashes import least_places

_PIECE = 16
_GROUPS_OF_A_TASK = 20_000  # of one anchor, compared together; each has under 200 strings
_STEPS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class ByteHashes:
    """Hashes of the runs of bytes of one text."""

    def __init__(self, data: bytes, which: int = 0):
        self.step = _STEPS[which]
        noise = np.random.default_rng(which + 1).integers(1, 1 << 63, 256, np.uint64)
        self.of_size = {1: noise[np.frombuffer(data, np.uint8)]}

    def runs(self, size: int) -> np.ndarray:
        """The hash of each run of ``size`` bytes, put together from runs of half that size."""
        if size not in self.of_size:
            half = size // 2
            left, right = self.runs(size - half), self.runs(half)
            n = max(0, len(self.of_size[1]) - size + 1)
            move = size - half
            self.of_size[size] = left[:n] * np.uint64(pow(self.step, half, 1 << 64)) + right[move : move + n]
        return self.of_size[size]

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each span, of any size, from those of the runs of the sizes 2**k in it."""
        total = (ends - starts).astype(np.uint64)
        at = starts.copy()
        for bit in range(int((ends - starts).max(initial=0)).bit_length()):
            size = 1 << bit
            has = ((ends - starts) >> bit & 1).astype(bool)
            if has.any():
                total[has] = total[has] * np.uint64(pow(self.step, size, 1 << 64)) + self.runs(size)[at[has]]
                at[has] += size
        return total


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def groups_of(data: bytes, length: int):
    """``(anchor, span, low, high)`` of each group: strings start at ``low`` to ``high``."""
    if len(data) < length:
        return None
    hashes = ByteHashes(data)
    pieces = mixed(hashes.runs(_PIECE))
    place = least_places(pieces, length - _PIECE + 1)
    low = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    high = np.append(low[1:], len(place)) - 1
    anchor = place[low]
    span = hashes.spans(low, high + length) + (anchor - low).astype(np.uint64) * np.uint64(_STEPS[1])
    return pieces[anchor].view(np.int64), mixed(span).view(np.int64), low.astype(np.int32), high.astype(np.int32)


def _group_rows(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(*batch.columns):
                found = groups_of((text.as_py() or "").encode(), length)
                if found:
                    yield pa.record_batch(
                        [pa.array(np.full(len(found[0]), doc.as_py(), np.int64)), *map(pa.array, found)],
                        ["doc_id", "anchor", "span", "low", "high"])

    return texts.mapInArrow(run, "doc_id bigint, anchor bigint, span bigint, low int, high int")


def _hashed(rows: DataFrame, length: int) -> DataFrame:
    """``(anchor, doc_id, low, strings)``: each group with the packed hashes of its strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, groups in zip(*batch.columns):
                anchor, low, high = (groups.values.field(i) for i in range(3))
                hashes = mixed(ByteHashes(text.as_py().encode()).runs(length))
                packed = [hashes[a : b + 1].tobytes() for a, b in zip(low.to_pylist(), high.to_pylist())]
                yield pa.record_batch(
                    [anchor, pa.array(np.full(len(low), doc.as_py(), np.int64)), low, pa.array(packed, pa.binary())],
                    ["anchor", "doc_id", "low", "strings"])

    return rows.mapInArrow(run, "anchor bigint, doc_id bigint, low int, strings binary")


def _matched(groups: DataFrame, length: int) -> DataFrame:
    """``(doc_id, low, end)``: what strings that another group of the same anchor has cover."""

    def match(rows: pa.Table) -> pa.Table:
        sizes = np.array([len(s) // 8 for s in rows["strings"].to_pylist()])
        hashes = np.frombuffer(b"".join(rows["strings"].to_pylist()), np.uint64)
        _, string, count = np.unique(hashes, return_inverse=True, return_counts=True)
        group = np.repeat(np.arange(len(sizes)), sizes)
        start = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(rows["low"].to_numpy(), sizes)
        again = np.flatnonzero(count[string] > 1)
        # Neighbouring strings are one cut.
        first = np.ones(len(again), bool)
        first[1:] = (np.diff(again) > 1) | (np.diff(group[again]) > 0)
        last = np.append(first[1:], True) if len(again) else first
        return pa.table({
            "doc_id": rows["doc_id"].to_numpy()[group[again[first]]],
            "low": start[again[first]].astype(np.int32), "end": (start[again[last]] + length).astype(np.int32)})

    return groups.groupBy("anchor").applyInArrow(match, "doc_id bigint, low int, end int")


def _matched_one_by_one(groups: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """The same with a row for each string, for anchors with too many groups for one task."""
    packed = F.posexplode(F.sequence(F.lit(1), F.octet_length("strings"), F.lit(8)))
    strings = scratch.write(
        groups.select("doc_id", "low", "strings", packed.alias("at", "byte"))
        .select("doc_id", (F.col("low") + F.col("at")).alias("low"), F.substring("strings", F.col("byte"), F.lit(8)).alias("string")), "strings")
    again = scratch.write(strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "again")
    return strings.join(again, "string").select("doc_id", "low", (F.col("low") + length).alias("end"))


def _remove(rows: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, cuts in zip(*batch.columns[1:]):
                data = (text.as_py() or "").encode()
                gone = np.zeros(len(data), bool)
                if cuts.is_valid:
                    low, end = (cuts.values.field(i).to_numpy() for i in (0, 1))
                    edge = np.zeros(len(data) + 1, np.int64)
                    np.add.at(edge, low, 1)
                    np.add.at(edge, end, -1)
                    gone = edge.cumsum()[:-1] > 0
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                spans.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()))
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            yield pa.record_batch(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: each text's UTF-8 bytes without repeats.

    A byte goes if it lies in a string of ``length`` bytes that also starts at another place of
    any text; all its occurrences go, judged on the input. ``n_spans`` counts the gaps; ``kept``
    joins what is left. Shorter texts stay whole, a null text has no bytes, an empty table
    gives an empty result, and other columns are not carried. ``doc_id`` must be unique; rows
    without one are left out.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    groups = scratch.write(_group_rows(texts, length), "groups")
    spans = scratch.write(
        groups.groupBy("anchor", "span").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "low", "high")).alias("first")), "spans")
    repeated = spans.where("n > 1").select("anchor", "span")
    equal = scratch.write(
        groups.join(repeated, ["anchor", "span"]).select("doc_id", "low", (F.col("high") + length).alias("end")), "equal")
    scratch.drop(groups)

    several = spans.groupBy("anchor").agg(F.count("*").alias("spans")).where("spans > 1")
    single = scratch.write(
        spans.join(several, "anchor").select("first.doc_id", "spans", F.struct("anchor", "first.low", "first.high").alias("group")), "single")
    scratch.drop(spans)

    def hashed(some: DataFrame) -> DataFrame:
        per_text = some.groupBy("doc_id").agg(F.collect_list("group").alias("groups"))
        return _hashed(texts.join(per_text, "doc_id").select("doc_id", "text", "groups"), length)

    unequal = _matched(hashed(single.where(F.col("spans") <= _GROUPS_OF_A_TASK)), length)
    large = single.where(F.col("spans") > _GROUPS_OF_A_TASK)
    if not large.isEmpty():
        unequal = unequal.unionByName(_matched_one_by_one(hashed(large), length, scratch))

    cuts = scratch.write(equal.unionByName(unequal).groupBy("doc_id").agg(F.collect_list(F.struct("low", "end")).alias("cuts")), "cuts")
    for done in (equal, single):
        scratch.drop(done)
    return _remove(texts.join(cuts, "doc_id", "left").select("doc_id", "text", "cuts"))
