"""Quality rules for texts, in Spark SQL functions only.

Besides rules on a single text, lines are compared across each host's texts: a line that many
of them share is furniture, not content. Texts left with little after removing such lines
are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasetally.llm.scratch import Scratch

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8  # words
_WORD_BREAK = r"[\x20\x09-\x0D]+"


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` mentions it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, _WORD_BREAK, -1), lambda w: w != "")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(words: Column) -> Column:
    """Words inside windows that the text has at least twice, the first included."""
    size = REPEAT_WINDOW

    def covered(hashes: Column) -> Column:
        # Windows by hash, so that equal ones are neighbours; their places, in order.
        def places(order: Column) -> Column:
            n = F.size(order)
            return F.array_sort(F.filter(F.transform(order, lambda x, i: F.when(
                (x["h"] == F.get(order, i - 1)["h"]) | ((i + 1 < n) & (x["h"] == F.get(order, i + 1)["h"])), x["i"])),
                lambda i: i.isNotNull()))

        order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        spread = let(let(order, places), lambda at: F.aggregate(
            at, F.struct(F.lit(0).alias("sum"), F.lit(-size).alias("last")),
            lambda s, i: F.struct((s["sum"] + F.least(F.lit(size), i - s["last"])).alias("sum"), i.alias("last")),
            lambda s: s["sum"]))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(spread)

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - size)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))

    counted = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(windows(h), covered))
    return F.when(F.size(words) > size, counted).otherwise(F.lit(0))


def text_measures(docs: DataFrame, host_col: str) -> DataFrame:
    """Measures of each whole text, and its lines as hashes with their word counts."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def measure(words: Column) -> Column:
        return F.struct(F.size(words).cast("bigint").alias("n_words"), _repeated_words(words).cast("bigint").alias("n_repeat_words"))

    def line_measures(lines: Column) -> Column:
        # A line of digits and punctuation only is compared as it is: nothing else is left of it.
        normal = F.transform(lines, lambda x: F.struct(
            F.xxhash64(F.when(x.rlike(r"[^\s\p{Punct}\d]"), F.lower(F.trim(F.regexp_replace(x, r"[\s\p{Punct}\d]+", " ")))).otherwise(x)).alias("line"),
            F.size(words_of(x)).alias("words")))
        return F.struct((F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"), normal.alias("lines"))

    lines = F.filter(F.split(text, "\n", -1), lambda x: _without(x, WHITE_SPACE) != "")
    found = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col(host_col).alias("host"),
        F.xxhash64(text).alias("content"),
        F.char_length(_without(text, WHITE_SPACE)).cast("bigint").alias("word_chars"),
        (F.char_length(text) - F.char_length(_without(text, SYMBOLS))).cast("bigint").alias("n_symbols"),
        let(words_of(text), measure).alias("w"),
        let(lines, line_measures).alias("l"),
    )
    return found.select("doc_id", "host", "content", "w.n_words", "word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.lines")


def apply_rules(docs: DataFrame, host_col: str = "source", max_texts: int = 20, min_words: int = 20,
                max_repeated: float = 0.3, min_left: float = 0.3) -> DataFrame:
    """Measures and verdict of every whole text, one row per input row.

    Lines are compared without case, digits and punctuation. A line is removed if more than
    ``max_texts`` distinct texts of its host have it, however large the host; whole copies
    count as one text. ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated`` of them in repeated windows. ``kept``: not failed, and at least
    ``min_words`` words and the share ``min_left`` of them remain after removing lines. A
    null text has no words; texts without a host form one host.
    """
    scratch = Scratch(docs.sparkSession)
    texts = text_measures(docs, host_col)
    host = F.xxhash64("host", F.isnull("host"))
    texts = scratch.write(texts.withColumn("host", host).withColumn("row", F.monotonically_increasing_id()), "texts")
    lines = texts.select("row", "host", "content", F.explode("lines").alias("l")).select("row", "host", "content", "l.*")
    shared = scratch.write(
        lines.groupBy("host", "line").agg(F.count_distinct("content").alias("n")).where(F.col("n") > max_texts)
        .select("host", "line"), "shared")
    removed = lines.join(shared, ["host", "line"]).groupBy("row").agg(F.sum("words").alias("n_line_words"))
    left = F.col("n_words") - F.coalesce("n_line_words", F.lit(0))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return texts.join(removed, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.coalesce("n_line_words", F.lit(0)).alias("n_line_words"),
        failed.alias("base_failed"),
        (~failed & (left >= min_words) & (left >= min_left * F.col("n_words"))).alias("kept"))
