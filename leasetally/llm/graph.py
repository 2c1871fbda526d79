"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasetally.llm.scratch import Scratch


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.inline(F.array(
        F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
        F.struct(F.col("b").alias("u"), F.col("a").alias("v")),
    )))


def _hang(neighbours: DataFrame, scratch: Scratch, larger: bool) -> DataFrame:
    """Links neighbours of each node to the smallest node around it.

    ``larger``: only neighbours above the node move, else the node itself and those below.
    The minima are written before the join, so that both inputs of the join are plain
    exchanges, which adaptive execution can split where one node has very many neighbours.
    """
    least = scratch.write(
        neighbours.groupBy("u").agg(F.min("v").alias("m"))
        .select("u", F.least("u", "m").alias("m")), "least")
    moved = neighbours.join(least, "u")
    if larger:
        moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.inline(F.array(
            F.struct(F.col("v").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("u").alias("a"), F.col("m").alias("b")),
        )))
    return scratch.write(moved.where("a <> b").distinct(), "edges")


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``.

    ``component`` is the smallest node reachable. Alternates two steps until nothing moves:
    each node hangs its larger neighbours, then its smaller ones, on the smallest node it
    sees. Every step is linear in the number of edges, and the number of steps grows with
    the logarithm of the longest path. Loops and repeated edges do no harm; a table without
    edges gives an empty result.
    """
    edges = scratch.write(edges.where("a <> b").select("a", "b").distinct(), "edges")
    before = _state(edges)
    while before[0]:
        larger = _hang(_both_ways(edges), scratch, larger=True)
        # Each edge once, from the larger node to the smaller.
        down = larger.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        smaller = _hang(down, scratch, larger=False)
        scratch.drop(edges)
        scratch.drop(larger)
        edges, after = smaller, _state(smaller)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
