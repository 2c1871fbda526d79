"""The index of words against a plain search."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from leasetally.llm.word_index import WordIndex, suffix_order


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60), st.lists(st.integers(1, 3), min_size=1, max_size=5))
def test_finds_every_place_of_a_phrase(words, phrase):
    words = np.array([*words, 0], np.int32)
    which, places = WordIndex(words, 3).search(np.array([phrase]))
    expected = [i for i in range(len(words) - len(phrase) + 1) if words[i : i + len(phrase)].tolist() == phrase]
    assert sorted(places.tolist()) == expected and not which.any()


def test_long_repeats_are_sorted():
    symbols = np.array([*[5, 6] * 500, 1, *[5, 6] * 500, 0])
    order = suffix_order(symbols)
    assert order.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())
