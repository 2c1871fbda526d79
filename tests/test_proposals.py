"""Suggestions for mistyped client keys, and stores listed twice. All keys and addresses are made up."""

from __future__ import annotations

from datetime import date

from leasetally.operators.counts import renumbered_stores
from leasetally.operators.proposals import key_suggestions


def test_keys_within_two_slips_are_suggested(spark):
    known = spark.createDataFrame([("acme", "Acme"), ("ACME ", "Acme 2"), ("bär", "Bär"), ("x", "X")], "client_key string, customer string")
    unknown = spark.createDataFrame([("amce",), ("ac me",), ("acmexyz",), ("baer",), ("acme12",), ("",)], "client_key string")
    found = {(r["client_key"], r["known_key"]): r["distance"] for r in key_suggestions(unknown, known).collect()}
    assert found == {
        ("amce", "acme"): 2, ("amce", "ACME "): 2, ("ac me", "acme"): 0, ("ac me", "ACME "): 0,
        ("baer", "bär"): 2, ("acme12", "acme"): 2, ("acme12", "ACME "): 2, ("", "x"): 1}


def test_a_store_under_two_ids_is_found_by_its_address(spark):
    day, other = date(2020, 1, 1), date(2021, 1, 1)
    rows = [("a", "1", "5 Main  St", day), ("a", "2", "5 main st ", day), ("a", "2", "5 MAIN ST", day), ("a", "3", "5 Main St", other),
            ("b", "9", "5 Main St", day), ("a", "7", " ", day), ("a", "8", " ", day), ("a", "1", None, day)]
    leases = spark.createDataFrame(
        [(*r, "Open", None) for r in rows],
        "client_key string, contract_id string, property_address string, commencement_date date, lease_status string, reject_reason string")
    assert [tuple(r) for r in renumbered_stores(leases).collect()] == [("a", "5 MAIN ST", day, ["1", "2"], 3)]
