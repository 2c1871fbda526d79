"""Adaptive range coding of blocks of token ids.

Blocks are coded independently, each starting from an empty model, so any block can be
decoded alone. All blocks of a call advance together, one id at a time, as numpy vectors.

For each id the model asks three contexts for a prediction: the two ids before it, the one
before it, and none. How sure each context is, and whether they agree, selects an adaptive
probability that the favourite is right. The range coder codes that answer. Ids that were not
the favourite are stored beside the answers, in 16 bits each, or 32 if one of them is larger.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 4096  # ids in a block
_SLOTS = 1024  # remembered contexts a block and order
_CERTAIN = 3
_HEAD = 7  # bytes of a block before its ids: their CRC-32, their width, how many are stored
# A coder's range lies within 48 bits. Below 28 bits, its highest 16 bits are settled and leave.
_SMALL, _REST = 1 << 28, (1 << 32) - 1


class _Model:
    def __init__(self, blocks: int):
        # A prediction is an id and, in its two lowest bits, how sure the context is of it.
        self.seen = np.zeros((2 * _SLOTS + 1) * blocks, np.int64)
        self.row = np.arange(blocks) * (2 * _SLOTS + 1)
        self.right = np.full(blocks * 256, 1 << 14, np.int64)
        self.states = np.arange(blocks) * 256
        self.last = np.zeros(blocks, np.int64)
        self.before = np.zeros(blocks, np.int64)

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The favourite ids of the first ``n`` blocks and the odds, of 65,536, that they are right."""
        last, row = self.last[:n], self.row[:n]
        self.at = np.empty((3, n), np.int64)
        self.at[0] = row + ((last * 0x9E3B + self.before[:n] * 0x85EB) >> 3 & _SLOTS - 1)
        self.at[1] = row + ((last & _SLOTS - 1) + _SLOTS)
        self.at[2] = row + 2 * _SLOTS
        self.found = self.seen.take(self.at)
        self.sure, self.guess = self.found & 3, self.found >> 2
        (two, one, none), guess = self.sure, self.guess
        best = np.where(two, guess[0], np.where(one, guess[1], guess[2]))
        agree = guess[1:] == best
        self.state = self.states[:n] + (((two * 4 + one) * 4 + none) * 4 + agree[0] * 2 + agree[1])
        self.odds = self.right.take(self.state)
        return best, self.odds

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        # Neither answer ever becomes impossible: the odds stay above 0 and below 65,536.
        self.right[self.state] = self.odds + (hit * 65505 + 31 - self.odds >> 4)
        surer = self.found + (self.sure < _CERTAIN)
        self.seen[self.at] = np.where(self.guess == ids, surer, np.where(self.sure, self.found - 1, ids * 4 + 1))
        self.before[: len(ids)] = self.last[: len(ids)]
        self.last[: len(ids)] = ids


def _settle(low: np.ndarray, span: np.ndarray, small: np.ndarray) -> np.ndarray:
    """Takes the highest 16 bits from the ranges ``small``, cut where those bits would change."""
    x = low[small]
    span[small] = np.minimum(span[small], _REST + 1 - (x & _REST)) << 16
    low[small] = (x & _REST) << 16
    return x >> 32


def encode_blocks(ids: list[np.ndarray]) -> list[bytes]:
    """Codes blocks of at most ``BLOCK`` ids, each below 2**32; CRC-32 of the ids comes first."""
    order = sorted(range(len(ids)), key=lambda i: -len(ids[i]))
    sizes = np.array([len(ids[i]) for i in order], np.int64)
    grid = np.zeros((sizes[0] if len(ids) else 0, len(ids)), np.uint32)
    for column, i in enumerate(order):
        grid[: len(ids[i]), column] = ids[i]
    hits = np.zeros(grid.shape, bool)
    low, span = np.zeros(len(ids), np.int64), np.full(len(ids), 1 << 48)
    lanes, words = [], []

    model = _Model(len(ids))
    for step, row in enumerate(grid):
        n = int(np.searchsorted(-sizes, -step, "left"))
        now = row[:n].astype(np.int64)
        best, odds = model.predict(n)
        hits[step, :n] = hit = now == best
        part = (span[:n] >> 16) * odds
        low[:n] += np.where(hit, 0, part)
        span[:n] = np.where(hit, part, span[:n] - part)
        while len(small := np.flatnonzero(span[:n] < _SMALL)):
            lanes.append(small)
            words.append(_settle(low, span, small))
        model.learn(now, hit)

    for shift in (32, 16, 0):
        lanes.append(np.arange(len(ids)))
        words.append(low >> shift & 0xFFFF)
    lane = np.concatenate(lanes)
    word = np.concatenate(words).astype("<u2")[np.argsort(lane, kind="stable")]
    answers = np.split(word, np.cumsum(np.bincount(lane, minlength=len(ids)))[:-1]) if len(ids) else []
    result = [b""] * len(ids)
    for column, i in enumerate(order):
        missed = ids[i][~hits[: len(ids[i]), column]]
        width = 4 if len(missed) and missed.max() >> 16 else 2
        head = zlib.crc32(ids[i].astype("<u4").tobytes()).to_bytes(4, "little") + bytes([width])
        result[i] = head + len(missed).to_bytes(2, "little") + missed.astype(f"<u{width}").tobytes() + answers[column].tobytes()
    return result


def _end_to_end(rows: list[np.ndarray], dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The rows end to end, with where each starts."""
    ends = np.cumsum([len(row) for row in rows], dtype=np.int64)
    return np.concatenate([*rows, np.zeros(1, dtype)], dtype=dtype), np.concatenate([np.zeros(1, np.int64), ends])[: len(rows)]


def decode_blocks(blocks: list[bytes], sizes: list[int]) -> list[np.ndarray]:
    """The ids of each block as unsigned 32-bit integers; raises ValueError if one is damaged."""
    order = sorted(range(len(blocks)), key=lambda i: -sizes[i])
    length = np.array([sizes[i] for i in order], np.int64)
    missed, answers = [], []
    for i in order:
        width, count = blocks[i][4], int.from_bytes(blocks[i][5:_HEAD], "little")
        end = _HEAD + width * count
        if width not in (2, 4) or len(blocks[i]) < end + 6 or (len(blocks[i]) - end) % 2:
            raise ValueError("a block of token ids is damaged")
        missed.append(np.frombuffer(blocks[i], f"<u{width}", count, _HEAD))
        answers.append(np.frombuffer(blocks[i], "<u2", offset=end))
    # A damaged block may run past its end; its checksum then tells.
    stored, at = _end_to_end(missed, np.int64)
    word, used = _end_to_end(answers, np.int64)
    low, span = np.zeros(len(blocks), np.int64), np.full(len(blocks), 1 << 48)
    offset = np.zeros(len(blocks), np.int64)  # where in its range each coder stands
    for _ in range(3):
        offset = offset << 16 | word.take(used, mode="clip")
        used += 1
    grid = np.zeros((length[0] if len(blocks) else 0, len(blocks)), np.uint32)

    model = _Model(len(blocks))
    for step in range(len(grid)):
        n = int(np.searchsorted(-length, -step, "left"))
        best, odds = model.predict(n)
        part = (span[:n] >> 16) * odds
        hit = offset[:n] < part
        start = np.where(hit, 0, part)
        low[:n] += start
        offset[:n] -= start
        span[:n] = np.where(hit, part, span[:n] - part)
        while len(small := np.flatnonzero(span[:n] < _SMALL)):
            _settle(low, span, small)
            offset[small] = offset[small] << 16 | word.take(used[small], mode="clip")
            used[small] += 1
        now = np.where(hit, best, stored.take(at[:n], mode="clip"))
        at[:n] += ~hit
        grid[step, :n] = now
        model.learn(now, hit)
    result: list[np.ndarray] = [np.empty(0, np.uint32)] * len(blocks)
    for column, i in enumerate(order):
        result[i] = grid[: sizes[i], column].copy()
        if zlib.crc32(result[i].astype("<u4").tobytes()) != int.from_bytes(blocks[i][:4], "little"):
            raise ValueError("a block of token ids is damaged")
    return result
