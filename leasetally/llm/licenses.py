"""License notices in texts.

Templates hold the wording of known licences. For each text, the index looks up the licence
words it contains, rarest first by their document frequency over all texts, and reads where
the templates have them. Places where several rare words stand at the same distances as in a
template are candidates; a candidate counts once the template's key phrase stands there.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence by themselves.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Wording of notices, each with its label and the phrase that must be there.
TEMPLATES = (
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "mit license", "released under the mit license"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("gpl", "general public license", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "general public license", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by", "creative commons attribution", "licensed under a creative commons attribution 4 0 international license"),
)
# ASCII letters lower-cased, other ASCII but digits a blank; bytes of other characters stay.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def phrase_starts(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Where ``phrase`` stands in ``words``, overlaps included."""
    ends = [i for i, word in enumerate(words) if word == phrase[-1]]
    size = len(phrase)
    return [i - size + 1 for i in ends if i + 1 >= size and words[i - size + 1 : i + 1] == phrase]


class TemplateIndex:
    """Postings of the templates' words: word -> (template, position)."""

    def __init__(self, frequency: dict[bytes, int], n_docs: int, anchors: int = 4):
        self.templates = [(label, key.encode().split(), text.encode().split()) for label, key, text in TEMPLATES]
        vocabulary = {w for _, _, text in self.templates for w in text}
        self.idf = {w: math.log((n_docs + 1) / (frequency.get(w, 0) + 1)) for w in vocabulary}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.rare: list[set[int]] = []
        for t, (_, _, text) in enumerate(self.templates):
            order = sorted(range(len(text)), key=lambda i: (-self.idf[text[i]], i))[: max(anchors, len(text) // 3)]
            self.rare.append(set(order))
            for i in order:
                self.postings[text[i]].append((t, i))

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """Label -> share of the template's weight found in place, for verified candidates."""
        votes: Counter = Counter()
        present = self.postings.keys() & set(words)
        if not present:
            return {}
        for at, word in enumerate(words):
            if word in present:
                votes.update((t, at - i) for t, i in self.postings[word])
        best: dict[str, float] = {}
        for (t, start), n in votes.items():
            label, key, text = self.templates[t]
            if 2 * n < len(self.rare[t]):
                continue
            low = max(0, start)
            if not phrase_starts(words[low : start + len(text)], key):
                continue
            weight = sum(self.idf[w] for w in text) or 1.0
            here = sum(self.idf[w] for i, w in enumerate(text) if 0 <= start + i < len(words) and words[start + i] == w)
            best[label] = max(best.get(label, 0.0), min(1.0, here / weight))
        return best


def _document_frequency(docs: DataFrame) -> tuple[dict[bytes, int], int]:
    """In how many texts each template word occurs: one row a word, whatever the collection's size."""
    vocabulary = {w for _, _, text in TEMPLATES for w in text.encode().split()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(vocabulary.intersection(words_of(text.as_py())))
                seen[b""] += 1
        yield pa.record_batch([pa.array([w.decode() for w in seen], pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    counts = docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    found = {r["word"].encode(): r["n"] for r in counts.collect()}
    return found, found.pop(b"", 0)


def scan(docs: DataFrame) -> DataFrame:
    """License notices of every whole text, one row per input row.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how many base phrases there are
    and where the first and last start (null without one); ``base_labels`` and ``labels``:
    sorted, comma-joined, empty if none; ``score``: 1 with a base phrase, else how much of the
    best template stands in the text, 0 if none. A null text has no words.
    """
    index = TemplateIndex(*_document_frequency(docs))
    phrases = [(phrase.encode().split(), label) for phrase, label in BASE_PHRASES.items()]

    def row(text: str | None) -> tuple:
        words = words_of(text)
        places, base = [], set()
        if b"license" in words:
            for phrase, label in phrases:
                if starts := phrase_starts(words, phrase):
                    places += starts
                    base.add(label)
        found = index.matches(words)
        return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
                ",".join(sorted(base | found.keys())), 1.0 if base else max(found.values(), default=0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
        for batch in batches:
            columns = list(zip(*(row(t.as_py()) for t in batch.column(1)))) or [()] * len(types)
            yield pa.record_batch(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
             "base_labels string, labels string, score double")
