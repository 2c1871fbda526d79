"""The stages of the corpus pipeline on odd rows: missing and repeated ids, clashing names."""

from __future__ import annotations

import corpus_pipeline as pipeline
import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, row int, document string, cut int"
PASSAGE = " ".join(f"p{i}" for i in range(30))


def some(prefix: str, n: int = 40) -> str:
    return " ".join(f"{prefix}{i}" for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts; ids are missing, repeated and unique.
    texts = [(None, some("a")), (None, some("b")), (1, some("c") + " " + PASSAGE), (1, PASSAGE + " " + some("d")), (2, some("a")), (3, None), (4, "")]
    rows = [(i, t, "en", "web", len(t or ""), "k", 7, "d", 1) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).coalesce(1)


def test_near_duplicates_keep_one_row_of_each_group(spark, docs):
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text or "")[:2] for r in kept.collect()) == ["", "a0", "b0", "c0", "p0"]


def test_passages_are_cut_from_later_rows_only(spark, docs):
    found = pipeline.cut_repeated_passages(spark, docs.where("doc_id = 1 or doc_id is null or doc_id > 2"), "")
    assert found.schema.names == docs.columns and found.count() == 6
    texts = {r.text: r for r in found.collect()}
    assert some("d") in texts and some("c") + " " + PASSAGE in texts
    assert texts[some("d")].n_chars == len(some("d")) and texts[some("d")].kept == "k"


def test_toxic_rows_go_whatever_their_id(spark, docs):
    model = pipeline.toxicity.ToxicityModel({"b": 9.0}, -3.0)
    marked = docs.withColumn("text", F.when(F.col("text").startswith("b0"), "b b").otherwise(F.col("text")))
    kept = pipeline.toxicity.accepted(marked, model)
    assert kept.columns == docs.columns and kept.count() == 6 and not kept.where("text = 'b b'").count()


def test_empty_tables_stay_empty(spark, docs):
    for stage in (pipeline.drop_near_duplicates, pipeline.cut_repeated_passages):
        assert stage(spark, docs.limit(0), "").count() == 0
