"""Mixing texts to target shares of tokens per domain, in Spark SQL functions only.

A text belongs to every domain a little: a word model of the domains, learned from labelled
texts, gives it posterior probabilities. Each text then gets a rate, how often to use it, such
that the expected tokens of all domains match their targets. The rates solve a least-squares
problem by projected gradient steps. A step needs one total per domain, so a text's rate is a
function of its own posteriors and the short list of steps so far, and no state is kept.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasetally.llm.quality import let, words_of
from leasetally.llm.scratch import Scratch

BUCKETS = 4096  # word classes of the model
EVIDENCE = 64  # words that a longer text counts for, so that mixed texts stay mixed


def _numbers(values) -> str:
    return "array(" + ", ".join(f"{v!r}D" for v in values) + ")"


def _buckets(text: Column) -> Column:
    return F.transform(words_of(F.lower(F.coalesce(text, F.lit("")))), lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


@dataclass(frozen=True)
class DomainModel:
    """Log frequencies of word classes in each domain."""

    domains: tuple[str, ...]
    log_frequency: tuple[tuple[float, ...], ...]

    def membership(self, text: Column) -> Column:
        """``n_tokens`` and ``share``: the posterior of each domain, in the order of ``domains``."""

        def posterior(buckets: Column) -> Column:
            weight = F.least(F.lit(1.0), EVIDENCE / F.greatest(F.size(buckets), F.lit(1)))

            def evidence(table: tuple[float, ...]) -> Column:
                logs = F.expr(_numbers(table))
                return weight * F.aggregate(buckets, F.lit(0.0), lambda s, b: s + F.get(logs, b))

            logs = F.array(*map(evidence, self.log_frequency))
            scaled = let(logs, lambda x: F.transform(x, lambda v: F.exp(v - F.array_max(x))))
            total = let(scaled, lambda x: F.transform(x, lambda v: v / F.aggregate(x, F.lit(0.0), lambda a, b: a + b)))
            return F.struct(F.size(buckets).cast("bigint").alias("n_tokens"), total.alias("share"))

        return let(_buckets(text), posterior)


def learn_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], max_rows: int = 20_000) -> DomainModel:
    """Learns the word model from the texts of ``docs`` that ``labelled (doc_id, domain)`` lists.

    At most ``max_rows`` labelled rows are used, picked by a hash of their id. A domain without
    labelled texts gets even frequencies.
    """
    scratch = Scratch(docs.sparkSession)
    picked = scratch.write(
        labelled.select("doc_id", "domain").where(F.col("domain").isin(domains))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows), "picked")
    words = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("domain", F.explode(_buckets(F.col("text"))).alias("bucket"))
    counts = {(r["domain"], r["bucket"]): r["count"] for r in words.groupBy("domain", "bucket").count().collect()}
    tables = []
    for domain in domains:
        total = sum(counts.get((domain, b), 0) for b in range(BUCKETS))
        tables.append(tuple(round(math.log((counts.get((domain, b), 0) + 0.1) / (total + 0.1 * BUCKETS)), 4) for b in range(BUCKETS)))
    return DomainModel(tuple(domains), tuple(tables))


@dataclass(frozen=True)
class Mixture:
    """The fitted steps, from which every text's rate follows."""

    model: DomainModel
    steps: tuple[tuple[float, ...], ...]
    least_rate: float

    def rate(self, share: Column) -> Column:
        if not self.steps:
            return F.lit(1.0)
        steps = F.expr("array(" + ", ".join(map(_numbers, self.steps)) + ")")
        moved = lambda step: sum((F.get(step, k) * F.get(share, k) for k in range(len(self.model.domains))), F.lit(0.0))
        return F.aggregate(steps, F.lit(1.0), lambda rate, step: F.greatest(F.lit(self.least_rate), rate - moved(step)))

    def copies(self, share: Column, doc_id: Column) -> Column:
        """The rate as a whole number: rounded up for a part of the ids, picked by their hash."""
        chance = F.pmod(F.xxhash64(doc_id, F.lit("mix")), F.lit(1 << 20)) / float(1 << 20)
        return F.floor(self.rate(share) + chance).cast("int")


def membership(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``(doc_id, n_tokens, share)`` of every whole text; a text without words has even shares."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), model.membership(F.col("text")).alias("m")).select("doc_id", "m.*")


def fit(members: DataFrame, model: DomainModel, weights: dict[str, float], least_rate: float = 0.0,
        tolerance: float = 0.002, max_steps: int = 60) -> Mixture:
    """Fits rates of at least ``least_rate`` to ``members``, a written ``membership`` table.

    Targets share out the present number of tokens by ``weights``. With a positive
    ``least_rate`` they share out the smallest number from which no domain has to give:
    texts stay, and scarce domains are repeated. A domain with no tokens is left alone.
    """
    count = len(model.domains)
    mass = lambda rate: [F.sum(rate * F.col("n_tokens") * F.get("share", k)).alias(f"d{k}") for k in range(count)]
    now = [x or 0.0 for x in members.agg(*mass(F.lit(1.0))).first()]
    part = [weights[d] / sum(weights.values()) for d in model.domains]
    total = sum(now) if not least_rate else max((n / p for n, p in zip(now, part) if p), default=0.0) * least_rate
    steps: list[tuple[float, ...]] = []
    expected = now
    while len(steps) < max_steps:
        error = [(e - p * total) / n if n else 0.0 for e, p, n in zip(expected, part, now)]
        if max(map(abs, error), default=0.0) <= tolerance:
            break
        steps.append(tuple(error))
        expected = [x or 0.0 for x in members.agg(*mass(Mixture(model, tuple(steps), least_rate).rate(F.col("share")))).first()]
    return Mixture(model, tuple(steps), least_rate)


def mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """``docs`` with each row as often as its rate says, and its columns unchanged."""
    share = mixture.model.membership(F.col("text"))["share"]
    columns = [F.col(f"`{c}`") for c in docs.columns]
    times = let(share, lambda s: mixture.copies(s, F.col("doc_id")))
    return docs.withColumns({"__times": F.array_repeat(F.lit(0), times)}).select(*columns, F.explode("__times").alias("__copy")).drop("__copy")
