"""Merkle manifest of a collection: one digest for all rows, and a proof for each of them.

Rows are the leaves of one tree a group, in the order of their id; the groups' roots are the
leaves of a tree above them. Every ``FANOUT`` neighbours share a parent, whose digest covers
theirs. Digests travel by time-forward processing:

* Node labels grow towards the root, so a sweep by label meets every node after its children.
  A priority queue ordered by the parents' labels hands each parent its children's digests.
* A reversed sweep hands each node the rest of its proof, from its parent down to the leaves.

A sweep covers one block of neighbouring leaves in memory. Between blocks the queue is a
written table: the blocks' digests are the leaves of the next, far smaller sweep.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasetally.llm.scratch import Scratch

FANOUT = 3
LEVELS = 7  # of a block, which so has at most 2,187 leaves
BLOCK = FANOUT**LEVELS
NODE = ("tree", "place", "nodes", "digest")
PROOF = ("proof", "subroot", "root")


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as text after its length in UTF-8 bytes; null is ``-``."""
    texts = [value.cast("string") for value in values]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed).cast("binary"), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by ``proof``; it is the true one only for the true leaf."""
    steps = F.filter(F.split(proof, "/"), lambda step: step != "")
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit("_"), digest).cast("binary"), 256))


def proof_digests(proof: Column) -> Column:
    """The digests of a proof alone, from the leaf's siblings up to the root's children."""
    return F.translate(proof, "_/", "")


class BlockTree:
    """The nodes above one block of leaves, swept in the order of their labels."""

    def __init__(self, leaves: list[str], levels: int):
        self.levels = levels
        self.runs: dict[tuple[int, int], list[str]] = {}  # children's digests by parent, in label order
        self.top = leaves[0]
        queue: list[tuple[int, int, int, int, str]] = []

        def send(level: int, place: int, digest: str) -> None:
            """Queues a digest under its parent's label: the last leaf below it, then its level."""
            parent = place // FANOUT
            last = min((parent + 1) * FANOUT ** (level + 1), len(leaves)) - 1
            heappush(queue, (last, level + 1, parent, place, digest))

        for at, leaf in enumerate(leaves if levels else ()):
            send(0, at, leaf)
            while queue and queue[0][0] == at:
                label = queue[0][:3]
                run = []
                while queue and queue[0][:3] == label:
                    run.append(heappop(queue)[4])
                _, level, place = label
                self.runs[level, place] = run
                self.top = sha256("".join(run).encode()).hexdigest()
                if level < levels:
                    send(level, place, self.top)

    def proofs(self, rest: str, n: int) -> list[str]:
        """Each leaf's proof, where ``rest`` is that of the block's top node.

        A step is a run of siblings with ``_`` for the node itself, ended by ``/``.
        """
        known = {(self.levels, 0): rest}
        for (level, parent), run in reversed(self.runs.items()):
            above = known.pop((level, parent))
            for i in range(len(run)):
                known[level - 1, parent * FANOUT + i] = f"{''.join(run[:i])}_{''.join(run[i + 1:])}/{above}"
        return [known[0, place] for place in range(n)]


def _levels(nodes: int) -> int:
    """Levels to go up in a tree with ``nodes`` nodes left: to its top, or one block's."""
    levels = 0
    while levels < LEVELS and FANOUT**levels < nodes:
        levels += 1
    return levels


def _block_tree(rows: pa.Table) -> tuple[pa.Table, BlockTree]:
    rows = rows.sort_by("place")
    return rows, BlockTree(rows["digest"].to_pylist(), _levels(rows["nodes"][0].as_py()))


def _parents(nodes: DataFrame) -> DataFrame:
    """One node for each block of ``nodes``."""

    def up(rows: pa.Table) -> pa.Table:
        rows, tree = _block_tree(rows)
        first = rows.slice(0, 1).to_pylist()[0]
        return pa.table({
            "tree": [first["tree"]], "place": [first["place"] // BLOCK],
            "nodes": [-(-first["nodes"] // BLOCK)], "digest": [tree.top]})

    block = F.floor(F.col("place") / BLOCK)
    return nodes.select(*NODE).groupBy("tree", block.alias("block")).applyInArrow(
        up, "tree string, place bigint, nodes bigint, digest string")


def _prove(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """``nodes`` with their proofs, given those of the blocks' own nodes ``tops``."""

    def down(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, tree = _block_tree(rows)
        top = above.to_pylist()[0]
        proofs = {"proof": tree.proofs(top["proof"], len(rows)), **{c: [top[c]] * len(rows) for c in PROOF[1:]}}
        for name, values in proofs.items():
            rows = rows.append_column(name, pa.array(values, pa.string()))
        return rows

    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
    schema = T.StructType([*nodes.schema, *(T.StructField(c, T.StringType()) for c in PROOF)])
    return blocks.cogroup(tops.groupBy("tree", F.col("place").alias("block"))).applyInArrow(down, schema)


def _numbered(rows: DataFrame, order: list[str], scratch: Scratch) -> DataFrame:
    """``rows`` with their place in their tree by ``order``, and its number of nodes.

    Rows are sorted over all tasks, so that a huge tree has many; each task's share of a tree
    then starts where those before it end.
    """
    by = ["tree", *order]
    # The number's high bits are the task's.
    ordered = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("number", F.monotonically_increasing_id())
    ordered = scratch.write(ordered, "ordered").withColumn("task", F.shiftright("number", 33))
    shares = ordered.groupBy("tree", "task").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    starts = scratch.write(
        shares.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("nodes")), "starts")
    return ordered.join(starts, ["tree", "task"]).withColumn("place", F.col("number") + F.col("shift")).drop("task", "number", "shift")


class _Forest:
    """Trees over numbered leaves, with the written nodes of every sweep."""

    def __init__(self, leaves: DataFrame, scratch: Scratch):
        self.scratch = scratch
        self.sweeps = [leaves]
        while True:
            # Even a lone leaf passes one sweep, so every tree ends at place 0 of the last one.
            self.sweeps.append(scratch.write(_parents(self.sweeps[-1]), "nodes"))
            if (self.sweeps[-1].agg(F.max("nodes")).first()[0] or 0) <= 1:
                break

    @property
    def roots(self) -> DataFrame:
        return self.sweeps[-1].select("tree", "digest")

    def prove(self, tops: DataFrame) -> DataFrame:
        """The leaves with their proofs; ``tops`` has those of the trees' roots."""
        for nodes in reversed(self.sweeps[1:-1]):
            tops = self.scratch.write(_prove(nodes, tops), "proofs")
        return _prove(self.sweeps[0], tops)


def manifest(docs: DataFrame, leaf: Column, group_col: str = "source", id_col: str = "doc_id",
             carry: Mapping[str, Column] | None = None) -> DataFrame:
    """``(id_col, leaf, subroot, root, proof, …)``: the place of every row under one root digest.

    ``leaf`` is a row's own digest, such as :func:`leaf_digest` of its columns. ``subroot`` is
    the root of the rows with the same ``group_col`` and ``root`` that of all; ``proof`` leads
    from the leaf to the root (see :func:`folded`). ``carry`` adds columns by name.

    Rows without a group have one of their own, which comes first. Rows that repeat an id stand
    side by side, ordered by digest, and those without an id stand first. Null and empty texts
    are ordinary leaves. An empty table gives an empty result. Other columns are not carried.
    """
    scratch = Scratch(docs.sparkSession)
    leaves = docs.select(
        # Keeps the order of the groups, and puts the one of null before all of them.
        F.coalesce(F.concat(F.lit("+"), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).cast("bigint").alias("id"), leaf.alias("digest"),
        F.struct(F.lit(0), *(c.alias(n) for n, c in (carry or {}).items())).alias("carried"))
    groups = _Forest(scratch.write(_numbered(leaves, ["id", "digest"], scratch), "leaves"), scratch)
    subroots = groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    above = _Forest(scratch.write(_numbered(subroots, ["group"], scratch), "groups"), scratch)
    root = above.sweeps[-1].withColumns({"proof": F.lit(""), "subroot": F.col("digest"), "root": F.col("digest")})
    tops = above.prove(root).select(
        F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("place"), "proof", F.col("digest").alias("subroot"), "root")
    return groups.prove(scratch.write(tops, "subroots")).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), *PROOF[1:], "proof", *(f"carried.`{n}`" for n in carry or {}))
