"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np
import plain

from leasetally.llm import vector_duplicates


def test_links_and_groups_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    rows = [(i, (centres[i % 60] + rng.normal(size=16) * 0.05).tolist(), i % 60 % 3) for i in range(600)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(50)]  # copies
    rows += [(2000, rows[0][1], None), (2001, None, 0), (2002, [0.0] * 16, 0), (2003, [float("nan")] * 16, 0), (2004, [None] * 16, 0), (2005, [], 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = {r["vec_id"]: r for r in vector_duplicates.near_duplicates(table, cluster_rows=100).collect()}
    sound = {i: np.array(v, np.float32).astype(float) for i, v, label in rows if i < 2000}
    unit = {i: v / np.linalg.norm(v) for i, v in sound.items()}
    label = {i: x for i, _, x in rows}
    ids = sorted(unit)
    stack = np.stack([unit[i] for i in ids])
    near = (stack @ stack.T >= 0.98) & (np.array([label[i] for i in ids])[:, None] == np.array([label[i] for i in ids]))
    np.fill_diagonal(near, False)
    at = {i: n for n, i in enumerate(ids)}
    assert len(found) == len(rows)
    assert sum(found[i]["n_links"] for i in ids) >= 0.9 * near.sum()
    assert all(found[i]["n_links"] <= near[at[i]].sum() for i in ids)
    groups = plain.components(ids, lambda a, b: near[at[a], at[b]])
    assert np.mean([found[i]["component_id"] == groups[i] for i in ids]) >= 0.9
    assert all((found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True) for i in range(2000, 2006))


def test_a_small_tight_group_in_a_large_table_keeps_its_links(spark):
    rng = np.random.default_rng(3)
    lone, centre = rng.normal(size=(6000, 32)), rng.normal(size=32)
    group = centre + rng.normal(size=(80, 32)) * 0.05
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([lone, group]))]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = {r["vec_id"]: r for r in vector_duplicates.near_duplicates(table, cluster_rows=20).collect()}
    assert all((found[i]["n_links"], found[i]["component_id"]) == (79, 6000) for i in range(6000, 6080))
    assert all(found[i]["n_links"] == 0 for i in range(6000))


def test_large_clusters_are_compared_in_blocks(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=16) + rng.normal(size=(500, 16)) * 0.1).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>, label int")
    found = {r["vec_id"]: r["n_links"] for r in vector_duplicates.near_duplicates(table, cluster_rows=50, min_recall=1.0).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    assert found == dict(enumerate((unit @ unit.T >= 0.98).sum(1) - 1))


def test_an_empty_table_gives_an_empty_result(spark):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert vector_duplicates.near_duplicates(none).count() == 0
