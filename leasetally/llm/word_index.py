"""FM-index of a run of words: finds and locates phrases by backward search.

The words' places are sorted by the text that follows them. The words before those places, in
that order, are kept as a wavelet matrix, whose ranks extend a phrase by one word to the left.
Only every ``_STEP``-th place is stored; the others are reached by walking left to one.
"""

from __future__ import annotations

import numpy as np

_STEP = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Places of ``symbols`` in the order of what follows; the last symbol must be unique.

    Sorts by the first few symbols, then doubles the number compared where places still tie.
    """
    n = len(symbols)
    bits = max(1, int(symbols.max(initial=0)).bit_length())
    depth = max(1, 63 // bits)
    key = np.zeros(n, np.int64)
    for i in range(depth):
        key <<= bits
        key[: max(n - i, 0)] |= symbols[i:]
    order = np.argsort(key)
    rank = np.empty(n, np.int64)
    open_, now, key = np.arange(n), order, key[order]
    while len(open_):
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(starts, len(key)))
        rank[now] = np.repeat(open_[starts], sizes)
        tied = np.repeat(sizes > 1, sizes)
        open_, now = open_[tied], now[tied]
        if not len(open_):
            break
        key = rank[now] * n + rank[now + depth]
        by_key = np.argsort(key)
        now, key = now[by_key], key[by_key]
        order[open_] = now
        depth *= 2
    return order


class WaveletMatrix:
    """Ranks of numbers in a sequence, bit by bit."""

    def __init__(self, values: np.ndarray, bits: int):
        self.zeros = []
        for bit in reversed(range(bits)):
            ones = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~ones, dtype=np.int32)]).astype(np.int32))
            values = np.concatenate([values[~ones], values[ones]])
        # Where each number's copies start once the sequence is sorted by all bits.
        found, first = np.unique(values, return_index=True)
        self.start = np.zeros(1 << len(self.zeros), np.int64)
        self.start[found] = first

    def rank(self, values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each value stands before its end."""
        for bit, zeros in zip(reversed(range(len(self.zeros))), self.zeros):
            left = zeros[ends]
            ends = np.where(values >> bit & 1, zeros[-1] + ends - left, left)
        return ends - self.start[values]

    def at(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values at ``places``, and how often each stands before its place."""
        values = np.zeros(len(places), np.int64)
        for zeros in self.zeros:
            left = zeros[places]
            one = zeros[places + 1] == left
            values = values << 1 | one
            places = np.where(one, zeros[-1] + places - left, left)
        return values, places - self.start[values]


class WordIndex:
    """Index of word numbers above 0; a 0 ends a text or stands for a word never looked for."""

    def __init__(self, words: np.ndarray, n_words: int):
        ends = words == 0
        n_ends = int(ends.sum())
        # Every 0 is a symbol of its own, so no comparison runs on past it.
        symbols = np.where(ends, np.cumsum(ends) - 1, words.astype(np.int64) + n_ends - 1)
        order = suffix_order(symbols)
        before = words[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=n_words + 1))])  # rows that start with each word
        self.matrix = WaveletMatrix(before, n_words.bit_length())
        stored = (order % _STEP == 0) | (before == 0)
        self.places, self.stored = order[stored], np.concatenate([[0], np.cumsum(stored)])

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, place)`` of every occurrence of the rows of ``phrases``, all of one length."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.first[-1])
        for column in reversed(range(phrases.shape[1])):
            word = phrases[which, column]
            low = self.first[word] + self.matrix.rank(word, low)
            high = self.first[word] + self.matrix.rank(word, high)
            some = low < high
            which, low, high = which[some], low[some], high[some]
        count = high - low
        rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        return np.repeat(which, count), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        found = np.empty(len(rows), np.int64)
        left, steps = np.arange(len(rows)), 0
        while len(left):
            at = self.stored[rows]
            known = self.stored[rows + 1] > at
            found[left[known]] = self.places[at[known]] + steps
            left, rows, steps = left[~known], rows[~known], steps + 1
            word, rank = self.matrix.at(rows)
            rows = self.first[word] + rank
        return found
