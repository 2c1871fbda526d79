"""Phrases whose words stand together far more often than their own counts suggest.

All runs of one to three words are counted into one stream. Sorted from the first word on,
every phrase follows the shorter phrases it begins with, so one pass over the stream hands it
their counts; sorted from the last word back, it follows those it ends with. The same passes
show each pair the most frequent longer phrase around it. Both are running windows over sorted
rows, which Spark spills to disk as needed: no phrase is looked up in a hash table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasetally.llm.scratch import Scratch

_BLOCK_WORDS = 1_000_000  # counted together before the shuffle; word numbers then fit 21 bits
_BREAK = b"\xff"  # no byte of UTF-8; stands for the end of a piece
# ASCII letters lower-cased; characters that end a piece become a break.
_BYTES = bytes(c + 32 if 65 <= c <= 90 else 255 if chr(c) in ".,;:!?\n\v\f\r" else c for c in range(256))
_FILTER_BITS = 27
_SPREAD = 16  # streams over which the phrases of one first (or last) word are dealt


def pieces_of(text: str | None) -> list[bytes]:
    """The words of a text, with a break between pieces."""
    return (text or "").encode().translate(_BYTES).replace(_BREAK, b" \xff ").split()


def _pair_slots(words: np.ndarray) -> np.ndarray:
    """The bit of the filter of frequent pairs for each two neighbours among hashed words."""
    mixed = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + (words[1:] ^ (words[1:] >> np.uint64(29)))
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - _FILTER_BITS)


class _Block:
    """Word numbers of some texts by language, to be counted together."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {_BREAK: 0}
        self.texts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        self.size = 0

    def add(self, lang: str, words: list[bytes], own: int) -> None:
        """Adds words; phrases are counted that start in the first ``own`` of them."""
        numbers = self.numbers
        found = [numbers.setdefault(word, len(numbers)) for word in words]
        self.texts.setdefault(lang, []).append((np.array([*found, 0], np.int64), np.arange(len(found) + 1) < own))
        self.size += len(words)

    def counts(self, pairs: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        """Words and pairs, or, given the filter of frequent ``pairs``, the threes made of those."""
        words = pa.array(list(self.numbers)[1:] or [b""], pa.binary()).cast(pa.string())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.numbers), np.uint64, len(self.numbers))
        for lang, texts in self.texts.items():
            run, own = map(np.concatenate, zip(*texts))
            whole = own & (run > 0)
            slots = _pair_slots(hashes[run]).astype(np.int64)
            two = run[:-1] << 21 | run[1:]
            is_pair = whole[:-1] & (run[1:] > 0)
            if pairs is None:
                yield self._batch(lang, pa.array([""]), np.array([whole.sum()]))
                yield from self._phrases(lang, words, run[whole], 1)
                yield from self._phrases(lang, words, two[is_pair], 2, slots[is_pair])
            else:
                frequent = pairs[slots >> 3] >> (slots & 7) & 1 > 0
                yield from self._phrases(
                    lang, words, (two[:-1] << 21 | run[2:])[is_pair[:-1] & (run[2:] > 0) & frequent[:-1] & frequent[1:]], 3)

    def _phrases(self, lang: str, words: pa.Array, keys: np.ndarray, size: int, slots: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        """Counts ``keys``, which hold the numbers of ``size`` words in 21 bits each."""
        if slots is None:
            found, count = np.unique(keys, return_counts=True)
        else:
            found, first, count = np.unique(keys, return_index=True, return_counts=True)
            slots = slots[first]
        for start in range(0, len(found), 100_000):
            some = slice(start, start + 100_000)
            each = [words.take(pa.array((found[some] >> 21 * i & 0x1FFFFF) - 1)) for i in reversed(range(size))]
            yield self._batch(lang, pc.binary_join_element_wise(*each, " "), count[some], None if slots is None else slots[some])

    @staticmethod
    def _batch(lang: str, phrases: pa.Array, count: np.ndarray, slots: np.ndarray | None = None) -> pa.RecordBatch:
        n = len(phrases)
        return pa.record_batch([
            pa.array([lang]).take(pa.array(np.zeros(n, np.int64))), phrases, pa.array(count, pa.int64()),
            pa.nulls(n, pa.int64()) if slots is None else pa.array(slots)], ["lang", "phrase", "f", "slot"])


def _counts(texts: DataFrame, pairs: np.ndarray | None = None) -> DataFrame:
    """``(lang, phrase, f, slot)`` over all texts; see :meth:`_Block.counts`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = pieces_of(text.as_py())
                for start in range(0, len(words), _BLOCK_WORDS):
                    block.add(lang, words[start : start + _BLOCK_WORDS + 2], _BLOCK_WORDS)
                    if block.size >= _BLOCK_WORDS:
                        yield from block.counts(pairs)
                        block = _Block()
        yield from block.counts(pairs)

    counts = texts.select("lang", "text").mapInArrow(run, "lang string, phrase string, f bigint, slot bigint")
    # The blocks are counted already: merging them before the shuffle too would save little.
    return counts.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("f").alias("f"), F.first("slot").alias("slot"))


def frequent_phrases(texts: DataFrame, min_count: int, scratch: Scratch) -> DataFrame:
    """``(lang, phrase, f)`` for the runs of one to three words that occur ``min_count`` times.

    The empty phrase counts all words of its language. A phrase is frequent only if its parts
    are, so threes are counted where both pairs in them may be. That is read from a filter
    with a bit for each frequent pair; it has 16 MB however many there are, and where pairs
    share a bit, a few more threes are counted in vain.
    """
    often = (F.col("f") >= min_count) | (F.col("phrase") == "")
    short = scratch.write(_counts(texts).where(often), "short")
    slot = F.col("slot") + 1  # Spark's bitmaps, and their parts, count from 1
    bits = (
        short.where("slot is not null").groupBy(F.bitmap_bucket_number(slot).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    )
    pairs = np.zeros(1 << _FILTER_BITS >> 3, np.uint8)
    for part, some in bits.collect():
        pairs[(part - 1) * len(some) : part * len(some)] = np.frombuffer(some, np.uint8)
    long = scratch.write(_counts(texts, pairs).where(often), "long")
    return short.unionByName(long).drop("slot")


def _along(counts: DataFrame, words: Column, of_first: str, of_pair: str, longer: str) -> DataFrame:
    """One pass over ``counts`` in the order of ``words``, an array of each phrase's words.

    Adds the counts of the phrase's first word and first pair, and for pairs the highest count
    of the three words that go on from them. The phrases of one first word are dealt to
    several streams by their second word; the count of the word alone goes to all of them.
    """
    second = F.get(words, F.lit(1))
    stream = F.when(second.isNull(), F.sequence(F.lit(0), F.lit(_SPREAD - 1))).otherwise(
        F.array(F.pmod(F.xxhash64(second), F.lit(_SPREAD)).cast("int")))
    rows = counts.select("*", words[0].alias("_1"), second.alias("_2"), F.get(words, F.lit(2)).alias("_3"), F.explode(stream).alias("_s"))
    head = Window.partitionBy("lang", "_1", "_s")
    so_far = head.orderBy("_2", "_3").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.size(words)
    return rows.select(
        "*",
        F.last(F.when(size == 1, F.col("f")), ignorenulls=True).over(so_far).alias(of_first),
        F.last(F.when(size == 2, F.col("f")), ignorenulls=True).over(so_far).alias(of_pair),
        F.max(F.when(size == 3, F.col("f"))).over(Window.partitionBy("lang", "_1", "_s", "_2")).alias(longer),
    ).where((size > 1) | (F.col("_s") == 0)).drop("_1", "_2", "_3", "_s")


def collocations(docs: DataFrame, min_count: int = 10, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's phrases of two and three words.

    Texts are lower-cased (ASCII) and cut into pieces at ``.,;:!?`` and line ends, and those into words at blanks
    and tabs. ``a`` counts the phrase, ``n`` all words of the language. Of the cuts of a phrase in two,
    ``l`` and ``r`` count the parts of the one with the least ``score``, a million times
    ``a² / (l·r)`` without the fraction; of equal ones the first cut.

    Phrases need ``min_count`` occurrences. A pair is left out if a longer phrase that has it
    and also meets ``min_count`` makes up ``covered_percent`` or more of its occurrences. The ``top`` phrases
    of a language are returned, by score, then count, both from the highest, then by their bytes.

    Rows without a language are counted as ``und``. Null, empty and repeated texts are ordinary texts; ids and other
    columns are not read. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    frequent = frequent_phrases(texts, min_count, scratch)
    counts = frequent.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    words = F.col("words")
    forward = _along(counts, words, "first", "first_pair", "onward")
    both = _along(forward, F.reverse(words), "last", "last_pair", "backward")

    def cut(at: int, left: str, right: str) -> Column:
        """The score of a cut after word ``at``, and what it is made of; exact in 38 digits."""
        count, l, r = (f"cast({c} as decimal(15,0))" for c in ("f", left, right))
        score = F.expr(f"1000000BD * {count} * {count} div ({l} * {r})")
        return F.struct(score.alias("score"), F.lit(at).alias("at"), F.col(left).alias("l"), F.col(right).alias("r"))

    size = F.size("words")
    weakest = F.when(size == 2, cut(1, "first", "last")).otherwise(
        F.least(cut(1, "first", "last_pair"), cut(2, "first_pair", "last")))
    longer = F.greatest("onward", "backward")
    covered = (size == 2) & F.coalesce(100 * longer >= covered_percent * F.col("f"), F.lit(False))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (
        both.where((size > 1) & ~covered).withColumn("cut", weakest)
        .select("lang", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    )
    total = frequent.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return best.join(total, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")
