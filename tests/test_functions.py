"""Scalar rules: billing period, title parsing, quantities, rounding, external ids."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leasetally.functions import (
    billing_period,
    billing_period_col,
    cents,
    client_key_from_title,
    export_kind,
    is_decimal_text,
    truncated_quantity,
    unit_price,
)
from leasetally.operators.invoices import external_id

PERIOD_CASES = [
    (date(2024, 1, 3), date(2023, 12, 31)),
    (date(2024, 1, 26), date(2023, 12, 31)),
    (date(2024, 1, 27), date(2024, 1, 31)),
    (date(2024, 2, 24), date(2024, 1, 31)),
    (date(2024, 2, 25), date(2024, 2, 29)),
    (date(2023, 2, 24), date(2023, 2, 28)),
    (date(2024, 12, 26), date(2024, 11, 30)),
    (date(2024, 12, 27), date(2024, 12, 31)),
    (date(2027, 1, 3), date(2026, 12, 31)),
    (date(2026, 12, 27), date(2026, 12, 31)),
    (date(2026, 12, 26), date(2026, 11, 30)),
]


@pytest.mark.parametrize("as_of,expected", PERIOD_CASES)
def test_billing_period_python(as_of, expected):
    assert billing_period(as_of) == expected


def test_billing_period_column_agrees(spark):
    df = spark.createDataFrame([(a,) for a, _ in PERIOD_CASES], "d date")
    got = [r[0] for r in df.select(billing_period_col(F.col("d"))).collect()]
    assert got == [e for _, e in PERIOD_CASES]


def test_title_key_and_kind(spark):
    titles = [
        ("Lease Count acme.example.com",),
        ("Equipment Count acme.example.com",),
        ("equipment Count acme",),
        ("Portfolio Lease Count as of 12/31/2026 trisholo000000.lx",),
    ]
    df = spark.createDataFrame(titles, "t string")
    got = [
        (r[0], r[1])
        for r in df.select(client_key_from_title(F.col("t")), export_kind(F.col("t"))).collect()
    ]
    assert got == [
        ("acme", "lease"),
        ("acme", "equipment"),
        ("acme", "lease"),
        ("trisholo000000", "lease"),
    ]


def test_item_quantity_truncates_toward_zero(spark):
    values = ["2.9", "-2.9", "2.99999", "abc", "+08.00", "3.", ".5", "-0.5"]
    df = spark.createDataFrame([(v,) for v in values], "q string")
    got = [
        (r[0], r[1])
        for r in df.select(is_decimal_text(F.col("q")), truncated_quantity(F.col("q"))).collect()
    ]
    assert [g[0] for g in got] == [True, True, True, False, True, False, False, True]
    assert [g[1] for g, ok in zip(got, [g[0] for g in got]) if ok] == [2, -2, 2, 8, 0]


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (1.245,), (-0.125,), (10.12345,)], "x double")
    got = [r[0] for r in df.select(cents(F.col("x"))).collect()]
    assert got == [Decimal(v) for v in ("0.12", "1.02", "1.24", "-0.12", "10.12")]
    four = [r[0] for r in df.select(unit_price(F.col("x"))).collect()]
    assert four[-1] == Decimal("10.1234")


def test_external_ids_share_prefixes(spark):
    df = spark.createDataFrame([("Pair One",), ("Pair Two",), ("B. Co, Inc",), ("Ünï Co",)], "c string")
    got = [r[0] for r in df.select(external_id(F.col("c"), date(2024, 2, 29))).collect()]
    assert got == ["2402Pair_", "2402Pair_", "2402B._Co", "2402Ünï_C"]
