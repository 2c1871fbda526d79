"""Token ids of a collection as compact binary blocks, in ascending document order.

Documents are dealt to shards by ranges of their id and sorted; a shard's rows are frames.
A frame holds whole documents: their directory (ids and lengths) and their token ids, cut
into blocks that ``id_coder`` codes independently, each with its own checksum. Frames are
stored as rows of Parquet files, so Spark writes and reads them on any file system.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from leasetally.llm.id_coder import BLOCK, decode_blocks, encode_blocks
from leasetally.llm.pieces import TextEncoder

FRAME = 1 << 18  # ids after which a frame ends with its current document
_TOGETHER = 1 << 22  # ids coded in one go
# ``start``: the ids of the shard before the frame.
FRAME_SCHEMA = (
    "shard int, start bigint, n_tokens bigint, doc_ids array<bigint>, sizes array<bigint>, "
    "blocks array<binary>"
)
# Byte-level vocabularies write each byte as one visible character: itself, or one from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_HIDDEN = [byte for byte in range(256) if byte not in _VISIBLE]
_LETTERS = [chr(byte if byte in _VISIBLE else 256 + _HIDDEN.index(byte)) for byte in range(256)]


@lru_cache(2)
def _encoder(tokenizer_json: str) -> TextEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    merge = tokenizer.model.tokenize

    def merged(piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            letters = piece.replace(" ", _LETTERS[32])
        else:
            letters = "".join([_LETTERS[byte] for byte in piece.encode()])
        return array("I", [token.id for token in merge(letters)]).tobytes()

    # Without further steps, a piece only has to be merged, which takes a fifth of the time.
    added = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.normalizer is None and isinstance(tokenizer.pre_tokenizer, ByteLevel) and all(t.special for t in added):
        return TextEncoder(merged)
    return TextEncoder(lambda piece: array("I", tokenizer.encode(piece, add_special_tokens=False).ids).tobytes())


def _frames(texts: Iterator[tuple[int, str | None]], encode: TextEncoder, end_id: int):
    """Ids and directory of each frame."""
    ids, docs, sizes, held = [], [], [], 0
    end = array("I", [end_id]).tobytes()
    for doc, text in texts:
        data = encode(text) + end
        ids.append(data)
        docs.append(doc)
        sizes.append(len(data) // 4)
        held += sizes[-1]
        if held >= FRAME:
            yield np.frombuffer(b"".join(ids), np.uint32), docs, sizes
            ids, docs, sizes, held = [], [], [], 0
    if docs:
        yield np.frombuffer(b"".join(ids), np.uint32), docs, sizes


def write(docs: DataFrame, path: str, tokenizer_json: str, end_id: int,
          id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes every whole text, appends ``end_id`` and writes the frames to the new folder ``path``.

    A null or empty text has the end id alone. Rows that repeat an id are kept side by side.
    An empty table gives a folder without frames. Other columns are not stored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = _encoder(tokenizer_json), TaskContext.get().partitionId()
        texts = ((d.as_py(), t.as_py()) for b in batches for d, t in zip(b.column(0), b.column(1)))
        waiting, start = [], 0

        def coded() -> pa.RecordBatch:
            cuts = [[ids[i : i + BLOCK] for i in range(0, len(ids), BLOCK)] for _, ids, _, _ in waiting]
            blocks = iter(encode_blocks([block for cut in cuts for block in cut]))
            return pa.record_batch([
                pa.array([shard] * len(waiting), pa.int32()),
                pa.array([start for start, *_ in waiting], pa.int64()),
                pa.array([len(ids) for _, ids, _, _ in waiting], pa.int64()),
                pa.array([docs for _, _, docs, _ in waiting], pa.list_(pa.int64())),
                pa.array([sizes for *_, sizes in waiting], pa.list_(pa.int64())),
                pa.array([[next(blocks) for _ in cut] for cut in cuts], pa.list_(pa.binary())),
            ], ["shard", "start", "n_tokens", "doc_ids", "sizes", "blocks"])

        for frame in _frames(texts, encode, end_id):
            waiting.append((start, *frame))
            start += len(frame[0])
            if start - waiting[0][0] >= _TOGETHER:
                yield coded()
                waiting = []
        if waiting:
            yield coded()

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, FRAME_SCHEMA).write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every stored document.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with the end id;
    ``ids`` are little-endian unsigned 32-bit integers. Raises if a block's checksum fails.
    """
    frames = spark.read.schema(FRAME_SCHEMA).parquet(path)
    # One row a shard: their number follows the write's tasks, not the documents.
    shards = frames.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, start, total, docs, sizes, blocks = (batch.column(i).to_pylist() for i in range(6))
            counts = [min(BLOCK, n - i) for n in total for i in range(0, n, BLOCK)]
            ids = iter(decode_blocks([b for row in blocks for b in row], counts))
            for i, row in enumerate(blocks):
                data = np.concatenate([next(ids) for _ in row]).astype("<u4").tobytes()
                ends = np.cumsum(sizes[i])
                yield pa.record_batch([
                    pa.array([shard[i]] * len(ends), pa.int32()),
                    pa.array(docs[i], pa.int64()), pa.array(start[i] + ends - sizes[i], pa.int64()), pa.array(sizes[i], pa.int64()),
                    pa.array([data[4 * (e - n) : 4 * e] for e, n in zip(ends, sizes[i])], pa.binary()),
                ], ["shard", "doc_id", "in_shard", "n_tokens", "ids"])

    stored = frames.mapInArrow(run, "shard int, doc_id bigint, in_shard bigint, n_tokens bigint, ids binary")
    return stored.join(F.broadcast(shards.select("shard", before.alias("before"))), "shard").select(
        "doc_id", (F.col("before") + F.col("in_shard")).alias("start"), "n_tokens", "ids")
