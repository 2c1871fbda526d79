"""Toxicity, licence notices, quality rules and source mixing on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from made_texts import documents, texts

from leasetally.llm import licenses, mixing, quality, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_toxicity_is_learned_and_group_mentions_do_not_sway_it(spark):
    # Sentences made up for the test; the insults stand for any hostile wording.
    rng = random.Random(1)
    calm = ["garden", "music", "weather", "report", "lunch", "travel", "paper", "window"]
    hostile = ["idiot", "disgusting", "worthless", "vermin"]
    rows, labels = {}, []
    for doc in range(600):
        toxic = doc % 3 == 0
        mention = ["muslim"] if rng.random() < (0.8 if toxic else 0.1) else []
        rows[doc] = " ".join(rng.sample(calm, 4) + mention + (rng.sample(hostile, 2) if toxic else []))
        labels.append((doc, int(toxic)))
    docs = documents(spark, rows | {1000: None, 1001: "muslim garden music", 1002: "christian garden music"})
    known = spark.createDataFrame([x for x in labels if x[0] % 5], "doc_id bigint, label int")
    found = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.train(docs, known)).collect()}
    assert all((found[doc] >= 0.5) == bool(label) for doc, label in labels if doc % 5 == 0)
    assert found[1001] < 0.5 and abs(found[1001] - found[1002]) < 0.2
    assert 0 <= found[1000] <= 1


def test_scores_without_labels_are_one_half(spark):
    docs = documents(spark, {1: "text", 2: None})
    none = spark.createDataFrame([], "doc_id bigint, label int")
    assert [r["score"] for r in toxicity.score(docs, toxicity.train(docs, none)).collect()] == [0.5, 0.5]


def test_license_notices_are_located_and_named(spark):
    rows = texts() | {
        80: "Under the MIT License, or the\nApache License; MIT-license.",
        81: "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:",
        82: "We met with permission and use of forms in the source.",
    }
    found = {r["doc_id"]: r for r in licenses.scan(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    assert found[80][1:6] == (10, 3, 2, 8, "apache,mit")
    assert found[80]["score"] == 1.0
    assert (found[81]["base_labels"], found[81]["labels"]) == ("", "bsd") and found[81]["score"] > 0.9
    assert (found[82]["labels"], found[82]["score"], found[82]["first_word"]) == ("", 0.0, None)
    assert found[1]["n_words"] == 0
    assert licenses.scan(documents(spark, rows).where("false")).count() == 0


def expected_measures(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
            len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_quality_measures_match_plain_counts(spark):
    rows = texts()
    found = {r["doc_id"]: r for r in quality.apply_rules(documents(spark, rows)).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {d: tuple(r[n] for n in names) for d, r in found.items()} == {d: expected_measures(t) for d, t in rows.items()}
    assert not any(r["kept"] for r in found.values() if r["base_failed"])


def test_lines_that_a_host_repeats_are_removed(spark):
    menu = "Home News Sport Weather Travel Culture Science Video Audio Shop Login Help About Terms Privacy Contact Jobs Press Site Map"
    rng = random.Random(9)
    own = lambda doc: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60))
    rows = {doc: f"{menu}\n{own(doc)}" for doc in range(40)} | {40: f"{menu}\nfew words are left of this one"}
    found = {r["doc_id"]: r for r in quality.apply_rules(documents(spark, rows), host_col="lang").collect()}
    assert all(found[doc]["kept"] and found[doc]["n_line_words"] == 20 for doc in range(40))
    assert not found[40]["kept"] and not found[40]["base_failed"]


def test_a_line_in_a_small_share_of_a_large_host_is_removed(spark):
    line = "all rights reserved by the publisher of this page"
    rng = random.Random(10)
    own = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(30))
    rows = {doc: f"{own()}\n{line}" if doc < 21 else f"{own()}\n{doc} {doc + 1}" for doc in range(400)}
    rows |= {doc: f"{own()}\nonly twenty texts have this line" for doc in range(400, 420)}
    found = {r["doc_id"]: r["n_line_words"] for r in quality.apply_rules(documents(spark, rows), host_col="lang").collect()}
    assert found == {doc: 9 if doc < 21 else 0 for doc in rows}


@pytest.mark.parametrize("least_rate", [0.0, 1.0])
def test_mixing_meets_the_target_shares(spark, least_rate):
    rng = random.Random(5)
    vocabulary = {"a": [f"alpha{i}" for i in range(50)], "b": [f"beta{i}" for i in range(50)]}
    rows = {doc: " ".join(rng.choices(vocabulary["b" if doc % 5 == 0 else "a"], k=40)) for doc in range(300)} | {900: None, 901: ""}
    docs = documents(spark, rows)
    labelled = spark.createDataFrame([(doc, "b" if doc % 5 == 0 else "a") for doc in range(100)], "doc_id bigint, domain string")
    model = mixing.learn_domains(docs, labelled, ["a", "b"])
    members = mixing.membership(docs, model)
    mixture = mixing.fit(members, model, {"a": 1, "b": 1}, least_rate=least_rate)
    totals = [0.0, 0.0]
    for row in members.withColumn("rate", mixture.rate(members["share"])).collect():
        assert row["rate"] >= least_rate
        totals = [t + row["rate"] * row["n_tokens"] * s for t, s in zip(totals, row["share"])]
    assert totals[0] / sum(totals) == pytest.approx(0.5, abs=0.01)
    mixed = mixing.mix(docs, mixture)
    assert mixed.columns == docs.columns
    if least_rate:
        assert mixed.select("doc_id").distinct().count() == len(rows)
