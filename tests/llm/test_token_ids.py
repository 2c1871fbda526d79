"""Token ids against the tokenizer libraries, and round trips of the stored form."""

from __future__ import annotations

import base64
import os
import random
from types import SimpleNamespace

import numpy as np
import pytest
import tiktoken
from made_texts import documents, texts
from tokenizers import Tokenizer, normalizers

from leasetally.llm import byte_pairs, id_coder, token_store
from leasetally.llm.pieces import SPLIT_PATTERN


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_pairs_match_plain_merging_and_decode_to_the_text(spark):
    content = byte_pairs.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, content.splitlines())}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = texts() | {70: "<|endoftext|> as text", 71: "abab" * 200, 72: "  \n \n\n  x\t\t y  "}
    found = byte_pairs.decode(byte_pairs.encode(documents(spark, rows), content), content).collect()
    assert len(found) == len(rows)
    for row in found:
        text = rows[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_stored_ids_come_back_in_document_order(spark, tmp_path):
    rows = texts()
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    library, at = Tokenizer.from_str(content), 0
    library.encode_special_tokens = True
    token_store.write(documents(spark, rows), str(tmp_path / "ids"), content, end_id=2)
    for row in token_store.read(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        ids = library.encode(rows[row["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (row["start"], row["n_tokens"]) == (at, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        at += len(ids)
    assert at


def test_an_empty_table_is_stored_without_frames(spark, tmp_path):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        token_store.write(documents(spark, {1: "x"}).where("false"), str(tmp_path / "ids"), file.read(), end_id=2)
    assert token_store.read(spark, str(tmp_path / "ids")).count() == 0


def test_blocks_of_any_ids_survive_coding_and_damage_is_noticed():
    rng = np.random.default_rng(3)
    blocks = [rng.integers(0, top, size).astype(np.uint32) for top, size in ((5, 4096), (50_000, 999), (1 << 32, 300), (2, 1), (9, 0))]
    blocks.append(np.zeros(4096, np.uint32))
    coded = id_coder.encode_blocks(blocks)
    decoded = id_coder.decode_blocks(coded, [len(b) for b in blocks])
    assert all(np.array_equal(a, b) for a, b in zip(blocks, decoded))
    assert len(coded[-1]) < 200
    damaged = bytearray(coded[1])
    damaged[40] ^= 1  # a flipped bit, made for the test
    with pytest.raises(ValueError):
        id_coder.decode_blocks([bytes(damaged)], [999])


def test_pieces_of_byte_level_vocabularies_are_only_merged(monkeypatch):
    """The tokenizer's whole chain of steps takes several times longer for each unseen word."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        library = Tokenizer.from_str(file.read())
    library.encode_special_tokens = True
    steps = {name: getattr(library, name) for name in ("model", "normalizer", "pre_tokenizer", "get_added_tokens_decoder")}
    monkeypatch.setattr(token_store, "Tokenizer", SimpleNamespace(from_str=lambda _: SimpleNamespace(**steps)))
    encode = token_store._encoder.__wrapped__("")
    # Odd characters strung together for the test.
    odd = ["'s", "'", "ll", " ", "  ", "\n", "\t", "\x1c", "\x00", "\r", "a", "Zb", "7", "_", "!", "\x7f", "é", "日", "\x85", "\xa0", "\xad"]
    plain, rng = [part for part in odd if part.isascii()], random.Random(4)
    for i in range(3000):
        text = "".join(rng.choices(plain if i % 2 else odd, k=9))
        assert np.frombuffer(encode(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_a_tokenizer_that_normalizes_keeps_doing_so():
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    library.normalizer = normalizers.Lowercase()
    ids = np.frombuffer(token_store._encoder(library.to_str())("Some Words HERE"), np.uint32)
    assert ids.tolist() == library.encode("some words here", add_special_tokens=False).ids
