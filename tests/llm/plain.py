"""Plain single-machine versions of the text operators, for comparison on small rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def passages(texts: dict[int, str | None], window: int) -> dict[int, tuple[int, int, str]]:
    """Words, words removed and what is kept, with the first place of each window remembered."""
    seen, result = set(), {}
    for doc in sorted(texts):
        words = (texts[doc] or "").encode().split()
        gone = [False] * len(words)
        for start in range(len(words) - window + 1):
            key = tuple(words[start : start + window])
            if key in seen:
                gone[start : start + window] = [True] * window
            seen.add(key)
        result[doc] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return result


def byte_strings(texts: dict[int, str | None], length: int) -> dict[int, tuple[int, int, int, bytes]]:
    """Bytes, bytes removed, gaps and what is kept, with every string counted."""
    count: dict[bytes, int] = {}
    data = {doc: (text or "").encode() for doc, text in texts.items()}
    for text in data.values():
        for start in range(len(text) - length + 1):
            key = hashlib.blake2b(text[start : start + length], digest_size=12).digest()
            count[key] = count.get(key, 0) + 1
    result = {}
    for doc, text in data.items():
        gone = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if count[hashlib.blake2b(text[start : start + length], digest_size=12).digest()] > 1:
                gone[start : start + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        result[doc] = (len(text), sum(gone), sum(g and not before for g, before in zip(gone, b"\0" + gone)), kept)
    return result


def simhash(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(nodes, linked) -> dict[int, int]:
    """The smallest node reachable from each, by comparing all pairs."""
    label = {node: node for node in nodes}
    moved = True
    while moved:
        moved = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], moved = label[b], True
    return label


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())


def benchmark_hits(text: str | None, items: list[tuple[object, str | None]], window: int) -> tuple[int, int, list[str]]:
    """Words, words that stand in a run of an item, and the ids of those items."""
    own = words(text)
    hit, found = set(), set()
    for item, other in items:
        run = words(other)
        size = min(window, len(run))
        runs = {tuple(run[i : i + size]) for i in range(len(run) - size + 1)} if size else set()
        for start in range(len(own) - size + 1):
            if tuple(own[start : start + size]) in runs:
                hit.update(range(start, start + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


def tree(leaves: list[str]) -> list[list[str]]:
    """The digests of every level, three neighbours to a parent."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha256("".join(last[i : i + 3]).encode()) for i in range(0, len(last), 3)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """What stands left and right of the node on the way up from a leaf."""
    found = []
    for level in levels[:-1]:
        run = level[place // 3 * 3 : place // 3 * 3 + 3]
        found.append(("".join(run[: place % 3]), "".join(run[place % 3 + 1 :])))
        place //= 3
    return found


def collocations(rows: list[tuple[str | None, str | None]], min_count: int, top: int) -> list[tuple]:
    """Each language's most typical phrases, with every phrase counted in memory."""
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        count = counts.setdefault(lang or "und", Counter())
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            own = tuple(re.findall(r"[^\x20\x09]+", piece))
            count.update(own[i : i + n] for n in (1, 2, 3) for i in range(len(own) - n + 1))
    result = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        covered = {p for long, b in frequent.items() if len(long) == 3 for p in (long[:2], long[1:]) if 2 * b >= frequent[p]}
        found = []
        for p in frequent.keys() - covered:
            a = frequent[p]
            score, cut = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        n = sum(a for p, a in count.items() if len(p) == 1)
        result += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(result)
