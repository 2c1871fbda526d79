"""Small collections of texts, made up for the tests, with the odd rows that operators must take."""

from __future__ import annotations

import random

SCHEMA = (
    "doc_id bigint, text string, source string, lang string, n_chars bigint, "
    "label string, fingerprint string, ids string, n bigint, row bigint, host string"
)


def texts() -> dict[int, str | None]:
    """Plain texts, copies, near copies, shared passages, and null, empty, blank and long ones."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)] + ["Été", "straße", "数据", "🙂", "don't", "x,y", "3.14", "MIT"]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = some(60), some(120)
    found: dict[int, str | None] = {i: some(rng.randint(1, 90)) for i in range(10, 30)}
    found |= {1: None, 2: "", 3: " \t\n\r ", 4: "one", 5: "two words", 6: "   spaces of  other kinds \n\n x  "}
    found |= {i: base for i in range(40, 48)}  # copies
    found |= {50: base + " tail", 51: base.upper(), 52: f"{some(30)} {passage}\n{some(9)}", 53: f"{passage} {some(25)}"}
    found |= {54: f"{passage} {some(5)} {passage}", 55: "same " * 300, 56: "a" * 3000, 57: "line one here\n" * 30 + "end # * $"}
    found[60] = some(30_000) + " " + passage
    return found


def documents(spark, rows: dict[int, str | None]):
    """``rows`` as documents, with columns whose names operators use themselves."""
    return spark.createDataFrame([(d, t, None if d % 3 else "web", "en", len(t or ""), "x", "y", "z", 1, 2, None) for d, t in rows.items()], SCHEMA)
