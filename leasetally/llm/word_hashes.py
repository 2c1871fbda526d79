"""Hashes of runs of words, as numpy vectors."""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_OTHER_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
_PLACE_BITS = np.uint64(30)


def scatter(values: np.ndarray) -> np.ndarray:
    """Spreads integers evenly over 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _factors(first: int, n: int) -> np.ndarray:
    return scatter(np.arange(first, first + n, dtype=np.uint64) * _STEP)


_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_OF_BYTE, _OF_PLACE = _factors(1, 256), _factors(257, 256)


def text_hashes(text: bytes) -> np.ndarray:
    """The hash of each word between ASCII white space, for all words of the text at once."""
    letters = np.frombuffer(text, np.uint8)
    inside = ~_SPACE[letters]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return np.empty(0, np.uint64)
    sizes = edges[1::2] - edges[::2]
    firsts = np.cumsum(sizes) - sizes
    letters = letters[inside]
    longest = int(sizes.max())
    of_place = _OF_PLACE if longest <= len(_OF_PLACE) else _factors(257, longest)
    places = np.arange(len(letters)) - np.repeat(firsts, sizes)
    return scatter(np.add.reduceat(_OF_BYTE[letters] * of_place[places], firsts))


def runs(hashes: np.ndarray, size: int, step: np.uint64 = _STEP) -> np.ndarray:
    """The hash of each run of ``size`` words, by its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n].copy()
    for i in range(1, size):
        total *= step
        total += hashes[i : i + n]
    total ^= total >> np.uint64(29)
    total *= _OTHER_STEP
    return total ^ (total >> np.uint64(32))


def second_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A second, independent hash of each run, in 32 bits."""
    return (runs(hashes, size, _OTHER_STEP) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def least_places(values: np.ndarray, size: int) -> np.ndarray:
    """For each ``size`` neighbours, where the least of them is, the first of equals.

    The place within the neighbours depends on them alone, so equal passages agree on it.
    """
    if len(values) < size:
        return np.empty(0, np.int64)
    # The place, in the low bits, decides between equal high bits.
    packed = (values >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(values), dtype=np.uint64)
    reach = 1
    while reach < size:
        move = min(reach, size - reach)
        packed = np.minimum(packed[:-move], packed[move:])
        reach += move
    return (packed & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
