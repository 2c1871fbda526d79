"""Passages of benchmark items in training texts.

Texts are dealt to shards of about a million words, and each shard is indexed (see
``word_index``). Every run of ``window`` words of an item is looked up in the index, and the
runs that occur are joined to the spans of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasetally.llm.licenses import words_of
from leasetally.llm.word_index import WordIndex

_SHARD_WORDS = 1_000_000
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_ITEMS = pa.list_(pa.string())


class Phrases:
    """The distinct runs of words to look for, and the items that have each."""

    def __init__(self, texts: list[tuple[str, list[str]]], window: int):
        """``texts`` holds each text with the ids of its items."""
        self.numbers: dict[bytes, int] = {}
        names: dict[str, int] = {}
        runs: dict[tuple[int, ...], set[int]] = {}
        for text, items in texts:
            words = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words_of(text)]
            ids = {names.setdefault(item, len(names)) for item in items}
            for start in range(max(1, len(words) - window + 1) if words else 0):
                runs.setdefault(tuple(words[start : start + window]), set()).update(ids)
        self.items, self.longest = list(names), window
        self.by_size = []
        for size in sorted({len(run) for run in runs}):
            some = [(run, sorted(found)) for run, found in runs.items() if len(run) == size]
            count = np.array([len(found) for _, found in some])
            self.by_size.append((
                np.array([run for run, _ in some]), np.cumsum(count) - count, count,
                np.array([item for _, found in some for item in found], np.int64)))

    def encode(self, words: list[bytes]) -> np.ndarray:
        """The words' numbers and a 0 at the end; 0 also stands for words that no item has."""
        found = map(self.numbers.get, words, repeat(0))
        return np.append(np.fromiter(found, np.int32, len(words)), np.int32(0))

    def find(self, index: WordIndex):
        """``(place, size)`` of all occurrences, and ``(place, item)`` of their items."""
        for runs, first, count, items in self.by_size:
            run, place = index.search(runs)
            n = count[run]
            of_run = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[run], n)
            yield place, runs.shape[1], np.repeat(place, n), items[of_run]


class _Row:
    def __init__(self, values: list, n_words: int, spans: list | None, items: list | None):
        self.values, self.n_words = values, n_words
        self.spans = [(s["start"], s["end"]) for s in spans or ()]
        self.items = set(items or ())

    def merged(self) -> list[dict[str, int]]:
        """The spans, joined where they touch or overlap."""
        found: list[dict[str, int]] = []
        for start, end in sorted(self.spans):
            if found and start <= found[-1]["end"]:
                found[-1]["end"] = max(end, found[-1]["end"])
            else:
                found.append({"start": start, "end": end})
        return found


class _Shard:
    """Texts, or parts of very long ones, that are indexed together."""

    def __init__(self):
        self.parts: list[np.ndarray] = []
        self.of: list[tuple[_Row, int]] = []
        self.size = 0

    def add(self, row: _Row, start: int, words: np.ndarray) -> None:
        self.parts.append(words)
        self.of.append((row, start))
        self.size += len(words)

    def mark(self, phrases: Phrases) -> None:
        """Notes spans and items of all occurrences in the shard's rows."""
        if not self.size:
            return
        words = np.concatenate(self.parts)
        begins = np.cumsum([0, *map(len, self.parts)])
        edge, pairs = np.zeros(len(words) + 1, np.int64), []
        for place, size, item_place, item in phrases.find(WordIndex(words, len(phrases.numbers))):
            edge += np.bincount(place, minlength=len(edge)) - np.bincount(place + size, minlength=len(edge))
            part = np.searchsorted(begins, item_place, "right") - 1
            pairs.append(np.unique(part * len(phrases.items) + item))
        covered = np.diff(np.concatenate([[False], edge.cumsum() > 0]).astype(np.int8))
        starts, ends = np.flatnonzero(covered == 1), np.flatnonzero(covered == -1)
        for part, start, end in zip((np.searchsorted(begins, starts, "right") - 1).tolist(), starts.tolist(), ends.tolist()):
            row, skipped = self.of[part]
            row.spans.append((start - int(begins[part]) + skipped, end - int(begins[part]) + skipped))
        for pair in np.concatenate(pairs).tolist() if pairs else ():
            part, item = divmod(pair, len(phrases.items))
            self.of[part][0].items.add(phrases.items[item])


def _scan(rows: DataFrame, phrases: Phrases, keep_text: bool) -> DataFrame:
    """Adds the spans and items of ``phrases`` to ``rows (doc_id, text, n_words, spans, items)``."""
    shared = phrases.longest - 1  # words of a long text that neighbouring parts both have

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, waiting = _Shard(), []

        def done(ready: list[_Row]) -> pa.RecordBatch:
            ids, texts = zip(*(row.values for row in ready))
            return pa.record_batch([
                pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array([r.n_words for r in ready], pa.int64()),
                pa.array([r.merged() for r in ready], _SPANS), pa.array([sorted(r.items) for r in ready], _ITEMS),
            ], ["doc_id", "text", "n_words", "spans", "items"])

        for batch in batches:
            for doc, text, _, spans, items in zip(*batch.columns):
                text = text.as_py()
                words = words_of(text)
                row = _Row([doc.as_py(), text if keep_text else None], len(words), spans.as_py(), items.as_py())
                for start in range(0, max(1, len(words) - shared), _SHARD_WORDS - shared):
                    part = words[start : start + _SHARD_WORDS]
                    if shard.size + len(part) > _SHARD_WORDS:
                        shard.mark(phrases)
                        shard = _Shard()
                        if waiting:
                            yield done(waiting)
                            waiting = []
                    if part:
                        shard.add(row, start, phrases.encode(part))
                waiting.append(row)
        shard.mark(phrases)
        if waiting:
            yield done(waiting)

    return rows.mapInArrow(run, rows.schema)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 32 << 20) -> DataFrame:
    """``(doc_id, n_words, spans, items)``: where each whole text has passages of benchmark items.

    Words are runs of ASCII letters, lower-cased, digits and all other than ASCII characters.
    ``spans`` are the words ``[start, end)`` that lie in a run of ``window`` words which some
    ``benchmark (item_id, text)`` row has too; an item with fewer words counts as one run.
    ``items`` are the ids of those items as text, sorted.

    One row per input row, repeated ids included. A null or empty text has no words and no
    spans; items without words, and ids that are null, are never listed. With an empty
    benchmark all spans are empty, and an empty table gives an empty result. Other columns
    are not carried.

    Items are shipped to the tasks in blocks of about ``block_bytes``, one scan each, however
    many there are.
    """
    texts = (
        benchmark.where("text is not null").groupBy("text")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )
    size = texts.agg(F.sum(F.octet_length("text") + 20 * F.size("items"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    found = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        some = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        found = _scan(found, Phrases([tuple(row) for row in some], window), keep_text=block + 1 < blocks)
    return found.drop("text")
