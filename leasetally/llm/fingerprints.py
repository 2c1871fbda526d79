"""Near-duplicate documents by SimHash.

A fingerprint's bit is set if over half of the hashes of the text's shingles have it set.
Cut into segments, a fingerprint becomes a vector of bit counts, and the Manhattan distance
of two such vectors never exceeds the number of differing bits. Near fingerprints are
therefore neighbours in a grid of bit counts; pairs from the grid are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasetally.llm.graph import connected_components
from leasetally.llm.scratch import Scratch

HASH_SEED = 42
_SEGMENT = 2  # bits counted together
_HALVES = (0, 32)


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of lower-cased ASCII letters and words between ASCII white space; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0]
    for word in words:
        starts.append(starts[-1] + len(word) + 1)
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, starts[size:])], np.uint64)
    total = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        part = hashes[i : i + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)``, the latter a signed 64-bit integer; one row per input row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _grid_rows(prints: np.ndarray, reach: int):
    """Cells of each fingerprint in the grid of either half: its own, and those up to ``reach`` above.

    One half holds at most ``reach`` of the differing bits, so its two vectors lie that close
    together, and raising single counts of either by ``reach`` in all leads to a common cell.
    """
    for half, low in enumerate(_HALVES):
        bits = prints >> np.uint64(low) & np.uint64(0xFFFFFFFF)
        # The counts of two neighbouring bits each, kept in the two bits that they count.
        cells = bits - (bits >> np.uint64(1) & np.uint64(0x55555555))
        rows = np.arange(len(prints))
        yield half, 0, cells, rows
        for raised in range(1, reach + 1):
            free = [(cells >> np.uint64(at) & np.uint64(3)) < 2 for at in range(0, 32, _SEGMENT)]
            cells, rows = (
                np.concatenate([cells[f] + np.uint64(1 << at * _SEGMENT) for at, f in enumerate(free)]),
                np.concatenate([rows[f] for f in free]),
            )
            yield half, raised, cells, rows


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``(a, b)``: every pair of distinct fingerprints at most ``max_bits`` bits apart, once."""
    reach = max_bits // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for half, raised, cells, rows in _grid_rows(values.view(np.uint64), reach):
                key = (cells | np.uint64(half << 32)).astype(np.int64)
                yield pa.record_batch(
                    [pa.array(key), pa.array(np.full(len(key), raised, np.int8)), pa.array(values[rows])],
                    ["cell", "raised", "fingerprint"])

    cells = prints.select("fingerprint").distinct().mapInArrow(run, "cell bigint, raised tinyint, fingerprint bigint")
    left, right = cells.alias("l"), cells.alias("r")
    a, b = F.col("l.fingerprint"), F.col("r.fingerprint")
    near = (
        (F.col("l.cell") == F.col("r.cell"))
        & (F.col("l.raised") + F.col("r.raised") <= reach)
        & (a != b)
        & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)
    )
    # The planner takes the cells, dozens for each fingerprint, for a table small enough to broadcast.
    return left.join(right.hint("merge"), near).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable by links, the document's own
    included. Documents with one fingerprint form one node, so groups of copies cost no
    pairs. Texts without words share the fingerprint 0. Repeated rows stay; an empty table
    gives an empty result; other columns are not carried.
    """
    scratch = Scratch(docs.sparkSession)
    prints = scratch.write(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    classes = scratch.write(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "classes")
    pairs = links(classes, max_bits)
    for side in "ab":
        node = classes.select(F.col("fingerprint").alias(side), F.col("node").alias(f"node_{side}"))
        pairs = pairs.join(node, side)
    edges = pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    found = scratch.write(connected_components(edges, scratch), "components")
    labels = scratch.write(
        classes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")),
        "labels")
    return prints.join(labels, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
