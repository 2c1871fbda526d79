"""Toxicity scores from a classifier that group mentions alone do not sway.

A logistic model over words and word beginnings is fitted to labelled texts. Texts that
mention a group are also read with the mention swapped for another group of its kind, and
the model is penalised where its score moves: a neutral mention then costs a text nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasetally.llm.scratch import Scratch

# Words that name groups of people, by kind; a mention is swapped for the next of its kind.
GROUP_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "natives", "refugees", "foreigners"),
    ("disabled", "deaf", "blind", "autistic"),
    ("young", "old", "elderly"),
)
SWAP = {term: kind[(i + 1) % len(kind)] for kind in GROUP_TERMS for i, term in enumerate(kind)}
_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = (4, 5, 6)


def word_features(word: str) -> tuple[str, ...]:
    """The word itself and its beginnings, which inflected forms share."""
    return (word, *(word[:n] + "-" for n in _BEGINNINGS if len(word) > n))


def text_features(text: str | None, swapped: bool = False) -> set[str]:
    words = set(_WORD.findall((text or "").lower()))
    if swapped:
        words = {SWAP.get(word, word) for word in words}
    return {feature for word in words for feature in word_features(word)}


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def scorer(self):
        """Scores a text; remembers which features of the model each token has."""
        known: dict[str, tuple[str, ...]] = {}
        weights = self.weights

        def score(text: str | None) -> float:
            found: set[str] = set()
            for token in (text or "").lower().split():
                features = known.get(token)
                if features is None:
                    features = tuple(
                        f for word in _WORD.findall(token) for f in word_features(word) if f in weights)
                    if len(known) >= 150_000:
                        known.clear()
                    if len(token) <= 64:
                        known[token] = features
                if features:
                    found.update(features)
            logit = self.bias + sum(weights[f] for f in sorted(found))
            return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))

        return score


def _feature_counts(sample: DataFrame, min_gain: float, max_features: int) -> list[str]:
    """Features whose presence tells the labels apart, by their likelihood ratio."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(batch.column(0), batch.column(1)):
                seen[label.as_py()].update(text_features(text.as_py()))
            names = list(seen[0] | seen[1])
            yield pa.record_batch(
                [pa.array(names, pa.string()), *(pa.array([seen[i][f] for f in names], pa.int64()) for i in (0, 1))],
                ["feature", "clean", "toxic"])

    counts = sample.select("text", "label").mapInArrow(run, "feature string, clean bigint, toxic bigint")
    counts = counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    clean, toxic = size.get(0, 0), size.get(1, 0)
    share = toxic / max(1, clean + toxic)
    n, k = F.col("clean") + F.col("toxic"), F.col("toxic")

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / F.greatest(expected, F.lit(1e-9)))).otherwise(0.0)

    gain = 2 * (part(k, n * share) + part(n - k, n * (1 - share)))
    top = counts.where(n >= 5).withColumn("gain", gain).where(F.col("gain") >= min_gain)
    return [r["feature"] for r in top.orderBy(F.desc("gain"), "feature").limit(max_features).collect()]


def _design(sample: DataFrame, features: list[str]):
    """Per sampled text: its label, its features' numbers, and those after swapping mentions."""
    number = {f: i for i, f in enumerate(features)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[sorted(number[f] for f in text_features(t.as_py(), swap) if f in number)
                     for t in batch.column(0)] for swap in (False, True)]
            yield pa.record_batch([batch.column(1), *(pa.array(r, pa.list_(pa.int32())) for r in rows)], ["label", "own", "swapped"])

    return sample.select("text", "label").mapInArrow(run, "label int, own array<int>, swapped array<int>").collect()


def _fit(rows, n_features: int, swap_penalty: float, ridge: float, steps: int = 400):
    """Gradient descent with momentum on the log loss, the swap penalty and a ridge."""
    y = np.array([r["label"] for r in rows], float)
    doc = np.repeat(np.arange(len(rows)), [len(r["own"]) for r in rows])
    own = np.array([f for r in rows for f in r["own"]], int)
    moved = [(r["own"], r["swapped"]) for r in rows if r["own"] != r["swapped"]]
    pair = np.array([i for i, (a, b) in enumerate(moved) for _ in range(len(a) + len(b))], int)
    feature = np.array([f for a, b in moved for f in (*a, *b)], int)
    sign = np.array([s for a, b in moved for s in (*[-1.0] * len(a), *[1.0] * len(b))], float)
    w, bias = np.zeros(n_features), np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    speed, bias_speed = np.zeros(n_features), 0.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(bias + np.bincount(doc, w[own], len(rows)), -50, 50)))
        slope = np.bincount(own, (p - y)[doc], n_features) / len(rows) + ridge * w
        if moved:
            shift = np.bincount(pair, sign * w[feature], len(moved))
            slope += 2 * swap_penalty * np.bincount(feature, sign * shift[pair], n_features) / len(rows)
        speed = 0.9 * speed - 1.0 * slope
        bias_speed = 0.9 * bias_speed - 0.5 * (p - y).mean()
        w, bias = w + speed, bias + bias_speed
    return w, float(bias)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_features: int = 1_000,
          min_gain: float = 25.0, swap_penalty: float = 1.0, ridge: float = 1e-4) -> ToxicityModel:
    """Fits the model to ``docs (doc_id, text)`` labelled by ``labels (doc_id, label)``, 0 or 1.

    At most ``max_rows`` labelled rows are used, picked by a hash of their id; null labels are
    left out. Without labelled texts every score is one half.
    """
    scratch = Scratch(docs.sparkSession)
    picked = (
        labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    picked = scratch.write(picked, "picked")
    sample = scratch.write(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), "labelled").repartition(16)
    features = _feature_counts(sample, min_gain, max_features)
    rows = _design(sample, features)
    if not rows:
        return ToxicityModel({}, 0.0)
    weights, bias = _fit(rows, len(features), swap_penalty, ridge)
    return ToxicityModel(dict(zip(features, weights.tolist())), bias)


def accepted(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose score is below ``limit``, with all their columns.

    Rows are judged where they stand, so ids may be missing or repeated.
    """
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = model.scorer()
        for batch in batches:
            yield batch.filter(pa.array([rate(t.as_py()) < limit for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)``: each whole text's probability of being toxic.

    One row per input row; a null or empty text gets the score of a text without features.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = model.scorer()
        for batch in batches:
            yield pa.record_batch(
                [batch.column(0), pa.array([rate(t.as_py()) for t in batch.column(1)], pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")
