"""Near-duplicate embeddings, found by exact comparison within overlapping clusters.

Vectors are dealt to the clusters of their nearest pivots. Pivots keep a distance, so that none
of them cuts through a tight group. In each cluster all vectors are compared by exact cosine,
large clusters in blocks that run as tasks of their own. Links are counted where they are found:
a group of many near copies has too many pairs to write. Recall is then measured against
brute force, cluster by cluster, and clusters that miss links are made to overlap more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasetally.llm.graph import connected_components
from leasetally.llm.scratch import Scratch

_BLOCK = 128
_JUDGED = 20  # true links in a sample that say something about a single cluster
Home = tuple[int, int] | None  # group and pivot; None stands for all without an entry of their own


def _unit(rows: pd.Series) -> np.ndarray:
    vectors = np.stack(rows.to_numpy()).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _apart(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Rows of ``vectors``, in order, without those within twice the linking angle of an earlier one."""
    free, kept = np.ones(len(vectors), bool), []
    for i in range(len(vectors)):
        if free[i]:
            kept.append(i)
            free &= vectors @ vectors[i] < math.cos(2 * math.acos(threshold))
    return vectors[kept]


def _pivots(nodes: DataFrame, threshold: float, cluster_rows: int, max_pivots: int) -> dict[int, np.ndarray]:
    wanted = min(max_pivots, max(1, nodes.count() // cluster_rows))
    rows = nodes.orderBy(F.xxhash64("node"), "node").limit(wanted).select("group", "vector").collect()
    vectors: dict[int, list] = {}
    for row in rows:
        vectors.setdefault(row["group"], []).append(row["vector"])
    return {group: _apart(_unit(pd.Series(found)), threshold) for group, found in vectors.items()}


def _members(nodes: DataFrame, pivots: dict[int, np.ndarray], overlap: dict[Home, int]) -> DataFrame:
    """Each node with its ``home``, the nearest pivot of its group, and the ``clusters`` it is dealt to.

    ``overlap`` has the number of clusters by home.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for group, rows in frame.groupby("group"):
                centres = pivots.get(group)
                if centres is None:
                    yield rows.assign(home=0, clusters=[[0]] * len(rows))
                    continue
                widths = np.array([overlap.get((group, c), overlap[None]) for c in range(len(centres))])
                for low in range(0, len(rows), _BLOCK):
                    part = rows.iloc[low : low + _BLOCK]
                    order = np.argsort(-(_unit(part["vector"]) @ centres.T), axis=1, kind="stable")
                    yield part.assign(home=order[:, 0], clusters=[np.sort(o[: widths[o[0]]]) for o in order])

    return nodes.select("node", "group", "vector", "n").mapInPandas(
        run, "node bigint, group bigint, vector array<float>, n bigint, home int, clusters array<int>")


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the two blocks of a cluster in ``rows``, or within its only block.

    Two vectors that share several clusters are counted in the first. ``root`` is the smallest
    node that a node reaches over links found here.
    """
    rows = rows.sort_values("node")
    node, n, block, cluster = (rows[c].to_numpy() for c in ("node", "n", "block", "cluster"))
    vectors, own = _unit(rows["vector"]), rows["clusters"].to_numpy()
    earlier = np.full((len(rows), max(map(len, own))), -1)  # clusters before this one
    for i, clusters in enumerate(own):
        before = clusters[clusters < cluster[0]]
        earlier[i, : len(before)] = before
    earlier = earlier[:, : max(1, int((earlier >= 0).sum(1).max()))]
    across = rows["i"].iat[0] != rows["j"].iat[0]
    links, others, root = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), np.arange(len(rows))
    for low in range(0, len(rows), _BLOCK):
        near = vectors[low : low + _BLOCK] @ vectors.T >= threshold
        near[np.arange(len(near)), low + np.arange(len(near))] = False
        if across:
            near &= block[low : low + _BLOCK, None] != block
        for q in np.flatnonzero(near.any(1)):
            x = np.flatnonzero(near[q])
            q += low
            joined = root[x]
            if (joined != root[q]).any():
                joined = np.unique(np.append(joined, root[q]))
                root[np.isin(root, joined)] = joined[0]
            before = earlier[q][earlier[q] >= 0]
            if len(before):
                x = x[~np.isin(earlier[x], before).any(1)]
            links[q], others[q] = len(x), n[x].sum()
    found = (links > 0) | (root != np.arange(len(rows)))
    return pd.DataFrame({"node": node, "links": links, "others": others, "root": node[root]})[found]


def _links(members: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """``(node, links, others, root)`` for each comparison in which a node has links.

    Clusters of more than ``block_rows`` rows are cut into blocks, and each two blocks meet in a
    task of their own.
    """
    dealt = members.withColumn("cluster", F.explode("clusters"))
    blocks = dealt.groupBy("group", "cluster").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    block, other = F.col("block"), F.col("other")
    met = (
        dealt.join(blocks, ["group", "cluster"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "group", "vector", "n", "clusters", "cluster", "block", F.least(block, other).alias("i"), F.greatest(block, other).alias("j")))
    return met.groupBy("group", "cluster", "i", "j").applyInPandas(
        lambda rows: _compare(rows, threshold), "node bigint, links bigint, others bigint, root bigint")


def audit_recall(members: DataFrame, links: DataFrame, threshold: float, sample: int = 1_000) -> dict[Home, float]:
    """Share of true links that ``links (node, links)`` has, by brute force, per home.

    Homes with few true links in the sample are judged together, as ``None``.

    Half of the ``sample`` are vectors with links, spread over the homes, those with most links
    first; a quarter are others with links, and a quarter any vectors.
    """
    known = members.join(links.select("node", "links"), "node", "left").fillna(0, ["links"])
    columns = ["node", "group", "home", "links", "vector"]
    order = F.xxhash64("node", F.lit("audit"))
    homes = max(1, members.select("group", "home").distinct().count())
    linked = known.where("links > 0").select(*columns)
    spread = linked.groupBy("group", "home", F.pmod(order, F.lit(-(-sample // (2 * homes)))).alias("part")).agg(
        F.min_by(F.struct(*columns), order).alias("q")).select("q.*")
    picks = [spread.orderBy(F.desc("links"), "node").limit(sample // 2), linked.orderBy(order, "node").limit(sample // 4),
             known.select(*columns).orderBy(order, "node").limit(sample // 4)]
    queries = {row["node"]: row for pick in picks for row in pick.collect()}
    by_group: dict[int, list] = {}
    for row in queries.values():
        by_group.setdefault(row["group"], []).append(row)
    units = {g: (np.array([r["node"] for r in rows]), _unit(pd.Series([r["vector"] for r in rows]))) for g, rows in by_group.items()}

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for group, rows in frame.groupby("group"):
                if group in units:
                    node, vectors = units[group]
                    near = (vectors @ _unit(rows["vector"]).T >= threshold) & (node[:, None] != rows["node"].to_numpy())
                    yield pd.DataFrame({"node": node, "true": near.sum(1)})[near.any(1)]

    true = members.select("node", "group", "vector").mapInPandas(run, "node bigint, true bigint").groupBy("node").agg(F.sum("true").alias("true"))
    totals: dict[Home, list[int]] = {}
    for row in true.collect():
        query = queries[row["node"]]
        total = totals.setdefault((query["group"], query["home"]), [0, 0])
        total[0] += query["links"]
        total[1] += row["true"]
    few = [total for total in totals.values() if total[1] < _JUDGED]
    recall: dict[Home, float] = {home: total[0] / total[1] for home, total in totals.items() if total[1] >= _JUDGED}
    return recall | ({None: sum(t[0] for t in few) / sum(t[1] for t in few)} if few else {})


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, min_recall: float = 0.9,
                    cluster_rows: int = 1_000, max_pivots: int = 50_000) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors (vec_id, embedding, label)``.

    Vectors of one label and cosine ``threshold`` or more are linked. ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the smallest ``vec_id`` reachable and
    ``kept`` marks it. Equal vectors form one node, so groups of copies cost no pairs. Rows
    without a label, and vectors that are null, zero, or hold null or non-finite numbers, link
    with nothing; vectors of different lengths don't link. Where fewer than ``min_recall`` of
    a cluster's true links are found, its vectors are dealt to twice as many clusters, in the
    end to all.
    """
    scratch = Scratch(vectors.sparkSession)
    vector = F.col("vector")
    sound = (
        F.col("label").isNotNull() & F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<float>").alias("vector"), "label")
    rows = rows.withColumn("group", F.when(sound, F.xxhash64("label", F.size("vector"))))
    usable = rows.where("group is not null")
    nodes = scratch.write(usable.groupBy("group", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("n")), "nodes")
    pivots = _pivots(nodes, threshold, cluster_rows, max_pivots)
    most = max(map(len, pivots.values()), default=1)
    overlap: dict[Home, int] = {None: 2}
    while True:
        members = scratch.write(_members(nodes, pivots, overlap), "members")
        found = scratch.write(_links(members, threshold, 2 * cluster_rows), "found")
        linked = scratch.write(found.groupBy("node").agg(F.sum("links").alias("links"), F.sum("others").alias("others")), "linked")
        recall = audit_recall(members, linked, threshold)
        weak = [home for home, share in recall.items() if share < min_recall and overlap.get(home, overlap[None]) < most]
        if not weak:
            break
        overlap |= {home: 2 * overlap.get(home, overlap[None]) for home in weak}
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), scratch)
    linked = linked.select("node", "others")
    classes = scratch.write(
        nodes.join(linked, "node", "left").join(components, "node", "left").select(
            "group", "vector", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
            F.coalesce("component", "node").alias("component")), "classes")
    return rows.join(classes, ["group", "vector"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"))
