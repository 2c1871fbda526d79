"""Prepares the documents of a folder for language-model training, stage by stage.

Toxic documents go, one document of each group of near-duplicates stays, passages that an
earlier document has are cut out, languages are mixed to their target shares, and the texts
are encoded to token ids. Each stage is written and read again before the next one, so a lost
executor repeats part of one stage at most.

Every stage takes any rows: ids may be null or repeated, texts null or empty, and further
columns, whatever their names, are kept. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasetally.llm import byte_pairs, fingerprints, mixing, repeated_passages, toxicity
from leasetally.llm import queries as q
from leasetally.llm.scratch import Scratch


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``(row, document)``: a number for each row, since ids may be missing or repeated.

    It is written, so that every later read of a row finds the same number.
    """
    document = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    return Scratch(spark).write(docs.select(F.monotonically_increasing_id().alias("row"), document.alias("document")), "numbered")


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("row").alias("doc_id"), F.col("document.text").alias("text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the toxicity classifier rejects."""
    return toxicity.accepted(docs, q.toxicity_model(spark, sf_dir, docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, the first as they are stored.

    Texts without words are copies of each other.
    """
    rows = _numbered(spark, docs)
    found = fingerprints.near_duplicates(_texts(rows), shingle=3, max_bits=3)
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return rows.join(first, "row", "left_semi").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 20 words or more that stand earlier, as the documents are stored.

    Texts without any stay as they are; those of which nothing is left go.
    """
    rows = _numbered(spark, docs)
    found = repeated_passages.remove_repeats(_texts(rows), window=20).where("n_removed > 0")
    changed = Scratch(spark).write(found.select(F.col("doc_id").alias("row"), F.col("kept").alias("cut")), "cut")
    new = {"text": F.col("cut"), "n_chars": F.char_length("cut").cast("bigint")}
    column = lambda c: F.when(F.col("cut").isNotNull(), new[c]).otherwise(F.col(f"document.`{c}`")) if c in new else F.col(f"document.`{c}`")
    joined = rows.join(changed, "row", "left").where("cut is null or cut <> ''")
    return joined.select(*(column(c).alias(c) for c in docs.columns))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of scarce languages until all have their target share; none is dropped."""
    model = q.language_model(spark, sf_dir, docs)
    members = Scratch(spark).write(mixing.membership(docs, model), "members")
    return mixing.mix(docs, mixing.fit(members, model, q.LANGUAGE_WEIGHTS, least_rate=1.0))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, as little-endian unsigned 32-bit integers."""
    ranks = byte_pairs.read_ranks(q.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_pairs.encode(docs, ranks).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("language mix", mix_languages),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    scratch = Scratch(spark)
    docs = q.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
