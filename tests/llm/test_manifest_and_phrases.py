"""Manifest, benchmark passages and collocations against plain versions, over small odd tables."""

import hashlib

import made_texts
import plain
import pytest
from pyspark.sql import functions as F

from leasetally.llm import collocations, contamination, merkle
from leasetally.llm import queries as q

LONG = " ".join(f"item{i}" for i in range(25))
# Made-up benchmark items: with and without words, one twice, one shorter than a window.
ITEMS = [(1, LONG), (2, LONG.upper()), (3, "two words"), (4, None), (5, " ?! "), (6, "Straße 数据 never-there"), (None, "one"), (7, "one")]


@pytest.fixture(scope="module")
def rows():
    texts = made_texts.texts()
    # Made up: half an item, items side by side, and an item cut by another word.
    texts |= {70: " ".join(LONG.split()[4:16]) + " x", 71: f"{LONG}, {LONG}", 72: LONG.replace("item9 ", "item9 - a "), 73: "Two. WORDS two"}
    return texts


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    made_texts.documents(spark, rows).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_benchmark_passages(spark, folder, rows):
    for row in q.benchmark_passages(spark, folder).collect():
        n, hit, items = plain.benchmark_hits(rows[row.doc_id], [i for i in ITEMS if i[0]], 10)
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (n, hit, len(items), hit > 0), row.doc_id
        assert row.items_sha256 == plain.sha256(",".join(items).encode())


def test_passages_are_the_same_in_blocks_and_in_parts_of_long_texts(spark, rows, monkeypatch):
    docs = made_texts.documents(spark, rows)
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    whole = sorted(contamination.find_passages(docs, items).collect())
    assert sorted(contamination.find_passages(docs, items, block_bytes=200).collect()) == whole
    phrases = contamination.Phrases([(t, [str(i)]) for i, t in ITEMS if t], 10)
    monkeypatch.setattr(contamination, "_SHARD_WORDS", 12)
    words = contamination.words_of(f"a b {LONG} c")
    row = contamination._Row([1, None], len(words), None, None)
    for start in range(0, len(words) - 9, 3):
        shard = contamination._Shard()
        shard.add(row, start, phrases.encode(words[start : start + 12]))
        shard.mark(phrases)
    assert row.merged() == [{"start": 2, "end": 27}]


def test_manifest_proves_each_document(spark, folder, rows):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    framed = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    digest = lambda r, text: plain.sha256("".join(map(framed, (r.doc_id, r.source, r.lang, r.n_chars, text))).encode())
    groups = {s: sorted(d for d, r in docs.items() if r.source == s) for s in (None, "web")}
    trees = {s: plain.tree([digest(docs[d], docs[d].text) for d in ids]) for s, ids in groups.items()}
    above = plain.tree([trees[s][-1][0] for s in groups])
    found = {r.doc_id: r for r in q.dataset_manifest(spark, folder).collect()}
    assert len(found) == len(docs)
    for at, (source, ids) in enumerate(groups.items()):
        for place, doc in enumerate(ids):
            row, steps = found[doc], plain.siblings(trees[source], place) + plain.siblings(above, at)
            assert (row.leaf, row.subroot, row.root) == (trees[source][0][place], trees[source][-1][0], above[-1][0])
            assert row.proof_sha256 == plain.sha256("".join(a + b for a, b in steps).encode())
            assert row.verified == (row.folded_root == row.root)
    changed = {d for d, r in docs.items() if "\n" in (r.text or "")}
    assert {d for d, r in found.items() if not r.verified} <= changed and not all(r.verified for r in found.values())


def test_trees_of_several_blocks(spark):
    ids = spark.range(7000).select(F.col("id").alias("doc_id"), F.when(F.col("id") > 6990, "small").alias("source"))
    found = merkle.manifest(ids, merkle.leaf_digest(F.col("doc_id")))
    leaves = [hashlib.sha256(f"{len(str(i))}:{i}".encode()).hexdigest() for i in range(7000)]
    large, small = plain.tree(leaves[:6991]), plain.tree(leaves[6991:])
    root = plain.sha256((large[-1][0] + small[-1][0]).encode())
    good = found.where(merkle.folded(F.col("leaf"), F.col("proof")) == F.lit(root)).where(F.col("root") == F.lit(root))
    assert good.count() == 7000


def test_manifest_of_repeated_and_missing_ids_groups_and_empty_tables(spark):
    rows = [(None, None), (None, "a"), (1, "a"), (1, "a"), (2, "")]
    found = merkle.manifest(spark.createDataFrame(rows, "doc_id bigint, source string"), merkle.leaf_digest(F.col("doc_id"), F.col("source")))
    assert found.count() == 5 and found.where(merkle.folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    empty = spark.createDataFrame([], "doc_id bigint, source string")
    assert merkle.manifest(empty, merkle.leaf_digest(F.col("doc_id"))).count() == 0


def test_collocations(spark, monkeypatch):
    # Made-up texts with repeated phrases, breaks inside phrases and rows without a language.
    texts = ["New York city, new york CITY; York new", "a\ta a  a a", "new york. city new york", None, "", "x\x1fy x\x1fy é É é É", "the new york city"]
    rows = [(lang, text) for lang in ("en", None, "de") for text in texts for _ in range(3 if lang else 2)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({"phrase": F.lit(1), "f": F.lit(2), "words": F.lit(3)})
    for top in (3, 2000):
        found = collocations.collocations(docs, min_count=4, top=top)
        assert sorted(map(tuple, found.collect())) == plain.collocations(rows, 4, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_phrases_of_a_text_longer_than_a_block_are_counted_once():
    words = ["a", "b", "c", "a", "b", "c", "a"]
    total: dict[str, int] = {}
    for start in range(0, len(words), 2):
        block = collocations._Block()
        block.add("en", [w.encode() for w in words[start : start + 4]], 2)
        for batch in block.counts(None):
            for row in batch.to_pylist():
                total[row["phrase"]] = total.get(row["phrase"], 0) + row["f"]
    assert total == {"": 7, "a": 3, "b": 2, "c": 2, "a b": 2, "b c": 2, "c a": 2}
