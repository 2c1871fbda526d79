"""Near-duplicates, repeated passages and repeated byte strings against plain versions."""

from __future__ import annotations

import plain
from made_texts import documents, texts

from leasetally.llm import fingerprints, repeated_bytes, repeated_passages


def test_fingerprints_and_groups_match_all_pairs(spark):
    rows = texts()
    found = {r["doc_id"]: r for r in fingerprints.near_duplicates(documents(spark, rows)).collect()}
    prints = {doc: plain.simhash(text, 3) for doc, text in rows.items()}
    groups = plain.components(sorted(rows), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {d: r["fingerprint"] % (1 << 64) for d, r in found.items()} == prints
    assert {d: r["component_id"] for d, r in found.items()} == groups
    assert groups[3] == 1 and groups[47] == 40


def test_every_pair_within_three_bits_is_linked(spark):
    base = 0x0123456789ABCDEF
    values = [base] + [base ^ (1 << a) ^ (1 << b) ^ (1 << c) for a, b, c in ((0, 1, 2), (0, 32, 63), (30, 31, 33), (5, 40, 41))]
    values += [base ^ 0b1111, base ^ (1 << 60)]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    found = [(r["a"], r["b"]) for r in fingerprints.links(rows).collect()]
    near = lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 3
    assert sorted(found) == sorted((a, b) for a in signed for b in signed if a < b and near(a, b))


def test_cells_of_fingerprints_are_not_broadcast(spark, capsys):
    fingerprints.links(spark.range(1_000).selectExpr("xxhash64(id) as fingerprint")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_repeated_passages_match_a_scan_in_order(spark):
    rows = texts()
    found = repeated_passages.remove_repeats(documents(spark, rows), window=20).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in found} == plain.passages(rows, 20)


def test_repeated_byte_strings_match_a_count_of_all(spark):
    rows = texts()
    found = repeated_bytes.remove_repeats(documents(spark, rows), length=200).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == plain.byte_strings(rows, 200)


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, {1: "x"}).where("false")
    assert fingerprints.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert repeated_bytes.remove_repeats(none).count() == 0


def test_anchors_with_many_groups_are_compared_alike(spark, monkeypatch):
    rows = texts()
    monkeypatch.setattr(repeated_bytes, "_GROUPS_OF_A_TASK", 1)
    found = repeated_bytes.remove_repeats(documents(spark, rows), length=40).collect()
    expected = plain.byte_strings(rows, 40)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept) for r in found} == {d: (*e[:3], e[3]) for d, e in expected.items()}
