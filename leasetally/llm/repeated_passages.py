"""Removing passages that an earlier text, or an earlier place of the text, already has.

1. Of each window of words, the phrase with the least hash is sampled. Equal windows sample
   the same phrase, so a window can only recur if its phrase does. Phrases that recur are
   confirmed by counting.
2. Texts with confirmed phrases are dealt to shards. Each shard compiles the phrases confirmed
   for its texts into an Aho-Corasick automaton and streams the texts through it, which finds
   every place of every phrase. The windows whose phrase was found are left as candidates.
3. The first place of each candidate window is kept; the words of later ones are removed.

A phrase is an integer with ten bits a word. In an automaton a word is two letters of five
bits, since a node's letters are tried one after the other. Phrases that share an integer by
chance only add candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasetally.llm.scratch import Scratch
from leasetally.llm.word_hashes import least_places, runs, scatter, second_runs, text_hashes

PHRASE = 6  # words
_WORD_BITS = 10
_SHARD_WORDS = 1_000_000
_LETTER_SHIFTS = np.arange(0, _WORD_BITS * PHRASE, 5, dtype=np.uint64)
_FIRST_LETTERS = np.array([64, 96] * PHRASE, np.uint64)  # a word's two letters are never the same


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space."""
    return (text or "").encode().split()


def _phrases(hashes: np.ndarray) -> np.ndarray:
    """The phrase that starts at each word."""
    n = max(len(hashes) - PHRASE + 1, 0)
    words = hashes >> np.uint64(64 - _WORD_BITS)
    found = np.zeros(n, np.uint64)
    for i in range(PHRASE):
        found |= words[i : i + n] << np.uint64(_WORD_BITS * i)
    return found


def _letters(values: np.ndarray, words: int) -> str:
    """Phrases, or single words, as letters of an automaton."""
    shifts, first = _LETTER_SHIFTS[: 2 * words], _FIRST_LETTERS[: 2 * words]
    return (((values[:, None] >> shifts) & np.uint64(31)) + first).astype(np.uint8).tobytes().decode("ascii")


def _sample(rows: DataFrame, window: int) -> DataFrame:
    """``(doc_id, phrase, again)``: sampled phrases, once a text; ``again`` if it repeats there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, phrases, again = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                every = _phrases(text_hashes((text.as_py() or "").encode()))
                places = np.unique(least_places(scatter(every), window - PHRASE + 1))
                found, count = np.unique(every[places], return_counts=True)
                docs.append(np.full(len(found), doc, np.int64))
                phrases.append(found.view(np.int64))
                again.append(count > 1)
            if docs:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in (docs, phrases, again)], ["doc_id", "phrase", "again"])

    return rows.mapInArrow(run, "doc_id bigint, phrase bigint, again boolean")


class _Shard:
    """Some texts, and the phrases confirmed for them."""

    def __init__(self):
        self.texts: list[tuple[int, np.ndarray]] = []
        self.phrases: list[np.ndarray] = []
        self.words = 0

    def add(self, doc: int, text: str, phrases: np.ndarray) -> None:
        hashes = text_hashes(text.encode())
        self.texts.append((doc, hashes))
        self.phrases.append(phrases)
        self.words += len(hashes)

    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        letters = _letters(np.unique(np.concatenate(self.phrases)), PHRASE)
        for at in range(0, len(letters), 2 * PHRASE):
            automaton.add_word(letters[at : at + 2 * PHRASE], 1)
        automaton.make_automaton()
        return automaton

    def windows(self, window: int) -> Iterator[pa.RecordBatch]:
        """Candidate windows; ``settled`` if the same text has the window at an earlier place."""
        if not self.texts:
            return
        automaton, found = self._automaton(), []
        for doc, hashes in self.texts:
            text = _letters(hashes >> np.uint64(64 - _WORD_BITS), 1)
            ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
            hit = np.zeros(len(hashes), bool)
            hit[ends // 2 - PHRASE + 1] = True
            starts = np.flatnonzero(hit[least_places(scatter(_phrases(hashes)), window - PHRASE + 1)])
            key, check = runs(hashes, window)[starts].view(np.int64), second_runs(hashes, window)[starts]
            order = np.lexsort((starts, check, key))
            same = np.zeros(len(starts), bool)
            same[order[1:]] = (key[order[1:]] == key[order[:-1]]) & (check[order[1:]] == check[order[:-1]])
            found.append((key, check, np.full(len(key), doc, np.int64), starts.astype(np.int32), same))
        yield pa.record_batch(
            [pa.array(np.concatenate(column)) for column in zip(*found)], ["window", "check", "doc_id", "start", "settled"])


def _locate(rows: DataFrame, window: int) -> DataFrame:
    """Candidate windows of ``rows (doc_id, text, phrases)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard()
        for batch in batches:
            for doc, text, phrases in zip(*batch.columns):
                shard.add(doc.as_py(), text.as_py(), phrases.values.to_numpy().view(np.uint64))
                if shard.words >= _SHARD_WORDS:
                    yield from shard.windows(window)
                    shard = _Shard()
        yield from shard.windows(window)

    return rows.mapInArrow(run, "window bigint, check int, doc_id bigint, start int, settled boolean")


def _remove(rows: DataFrame, window: int) -> DataFrame:
    """Drops the words covered by windows at ``starts``, or all where ``copy`` is true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, starts, copy in zip(*batch.columns[1:]):
                words = split_words(text.as_py())
                size = len(words)
                if copy.as_py() and size >= window:
                    words = []
                elif starts.is_valid:
                    edge = np.zeros(size + 1, np.int64)
                    at = starts.values.to_numpy()
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + window, -1)
                    words = [words[i] for i in np.flatnonzero(edge.cumsum()[:size] == 0).tolist()]
                sizes.append(size)
                removed.append(size - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return rows.mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: each whole text without its repeated passages.

    A word goes if it lies in a run of ``window`` words that also starts earlier: in a text
    with a smaller ``doc_id``, or further up in the same text. Runs are judged on the input.
    ``kept`` joins the other words with single spaces. Texts with fewer words than a window
    stay whole, a null text has no words, an empty table gives an empty result, and other
    columns are not carried. ``doc_id`` must be unique; rows without one are left out.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")

    # Whole copies of an earlier text are settled by their digest alone.
    digests = texts.select("doc_id", F.unhex(F.md5("text")).alias("digest")).where("digest is not null")
    # Aggregates are written before they are joined, so that Spark can split a hot key's rows.
    first = scratch.write(
        digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"), "first")
    copies = scratch.write(
        digests.join(first, "digest").where("doc_id > first").select("doc_id", F.lit(True).alias("copy")), "copies")

    phrases = scratch.write(_sample(texts, window), "phrases")
    recurring = scratch.write(
        phrases.groupBy("phrase").agg(F.count("*").alias("n"), F.max("again").alias("again"))
        .where("n > 1 or again").select("phrase"), "recurring")
    located = scratch.write(
        phrases.join(recurring, "phrase").groupBy("doc_id").agg(F.collect_list("phrase").alias("phrases"))
        .join(copies, "doc_id", "left_anti"), "located")
    scratch.drop(phrases)
    scratch.drop(recurring)

    windows = scratch.write(_locate(texts.join(located, "doc_id").select("doc_id", "text", "phrases"), window), "windows")
    scratch.drop(located)
    place = F.struct("doc_id", "start")
    earliest = scratch.write(
        windows.where("not settled").groupBy("window", "check")
        .agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n"), "earliest")
    later = (
        windows.where("not settled").join(earliest, ["window", "check"]).where(place > F.col("earliest"))
        .select("doc_id", "start").unionByName(windows.where("settled").select("doc_id", "start"))
    )
    starts = scratch.write(later.groupBy("doc_id").agg(F.collect_list("start").alias("starts")), "starts")
    scratch.drop(windows)
    scratch.drop(earliest)
    marked = texts.join(starts, "doc_id", "left").join(copies, "doc_id", "left")
    return _remove(marked.select("doc_id", "text", "starts", "copy"), window)
