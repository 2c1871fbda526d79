"""Queries that apply the operators to whole tables of a folder, with production settings.

Each takes ``(spark, tables_dir)`` and returns a DataFrame. Tokenizer files come from the
folder that the environment variable ``TOKENIZER_DIR`` names on the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasetally.llm import (
    byte_pairs,
    collocations,
    contamination,
    fingerprints,
    licenses,
    merkle,
    mixing,
    quality,
    repeated_bytes,
    repeated_passages,
    token_store,
    toxicity,
    vector_duplicates,
)
from leasetally.llm.scratch import Scratch

# Shares of tokens per language of the training mix.
LANGUAGE_WEIGHTS = {"de": 0.17, "en": 0.5, "es": 0.15, "fr": 0.18}
END_OF_TEXT = 2


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    found = fingerprints.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes decoded from them."""
    ranks = byte_pairs.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    decoded = byte_pairs.decode(byte_pairs.encode(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out(doc_id="doc_id"):
    """The fifth of all documents whose labels no model may see."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    labels = read_table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.train(docs, labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score, by a model that never saw the held-out documents' labels."""
    docs = read_table(spark, tables_dir, "documents")
    scores = toxicity.score(docs, toxicity_model(spark, tables_dir, docs))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of each document: where they stand and which licences they name."""
    return licenses.scan(read_table(spark, tables_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the passages of 20 words or more that stand earlier already."""
    found = repeated_passages.remove_repeats(read_table(spark, tables_dir, "documents"), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the strings of 200 bytes or more that stand anywhere else too."""
    found = repeated_bytes.remove_repeats(read_table(spark, tables_dir, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of each document, with lines compared per source."""
    return quality.apply_rules(read_table(spark, tables_dir, "documents"), host_col="source")


def language_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> mixing.DomainModel:
    """Language domains, learned from texts that reviewers labelled good."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    labelled = good.join(docs.select("doc_id", F.col("lang").alias("domain")), "doc_id")
    return mixing.learn_domains(docs, labelled, sorted(LANGUAGE_WEIGHTS))


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document, so that tokens per language meet their target shares."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_model(spark, tables_dir, docs)
    members = Scratch(spark).write(mixing.membership(docs, model), "members")
    mixture = mixing.fit(members, model, LANGUAGE_WEIGHTS)
    share = F.col("share")
    return members.select("doc_id", "n_tokens", "share", mixture.rate(share).alias("rate"), mixture.copies(share, F.col("doc_id")).alias("copies"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents' token ids as compact blocks and reads them back."""
    path = Scratch(spark).path("token-ids")
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        token_store.write(read_table(spark, tables_dir, "documents"), path, file.read(), END_OF_TEXT)
    return token_store.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return vector_duplicates.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place under the collection's root digest, and whether its text still leads there.

    To show that proofs find changes, the texts of half the documents are checked without
    their line breaks.
    """
    docs = read_table(spark, tables_dir, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    row = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    found = merkle.manifest(docs, merkle.leaf_digest(*row, F.col("text")), carry={"seen": merkle.leaf_digest(*row, changed)})
    return found.withColumn("folded_root", merkle.folded(F.col("seen"), F.col("proof"))).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.proof_digests(F.col("proof")).cast("binary"), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items too, and in which."""
    found = contamination.find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), window=10)
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of two and three words that are most typical of each language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"), min_count=10, top=2000)
