"""Repeated contract IDs within an export, and the per-key reconciliation of lease rows.

Built on the example month, with made-up rows added to export 1 (feed ``group``): an exact
copy of row 1, contract ``01001`` pasted again as row 6, two rows without an ID, and
``05002`` (routed to both ``group_a`` and ``group_b``) pasted again as row 9. The export
reconciliation also gets a made-up export 5 that has no rows.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest

from example_month import AS_OF, EXPORTS, HEADER, ROWS, example_inputs
from leasetally.operators import counts, staging
from leasetally.plans.month import BillingMonth, MonthPlan
from leasetally.sources.tables import SCHEMAS

EXTRA_ROWS = [
    (1, 1, "01001", "Store A", "Open", None),
    (1, 6, "01001", "Store A", "Open", None),
    (1, 7, None, "Store X", "Open", None),
    (1, 8, None, "Store Y", "Open", None),
    (1, 9, "05002", "Home E", "Open", None),
]


@pytest.fixture(scope="module")
def plan(spark):
    inputs = example_inputs(spark)
    rows = spark.createDataFrame(ROWS + EXTRA_ROWS, SCHEMAS["lease_rows"])
    return MonthPlan(replace(inputs, rows=rows), BillingMonth(AS_OF))


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_repeated_contracts(plan):
    got = _rows(
        counts.repeated_contracts(plan.lease_rows("contract_id")),
        "client_key", "export_id", "contract_id", "rows", "first_row", "last_row",
    )
    # The exact copy of row 1 is one row; rows without an ID are never repeats.
    assert got == [
        ("group_a", 1, "05002", 2, 5, 9),
        ("group_b", 1, "05002", 2, 5, 9),
        ("group_rest", 1, "01001", 2, 1, 6),
    ]


def test_count_reconciliation(plan):
    got = _rows(
        counts.count_reconciliation(plan.tally, plan.count_lines),
        "client_key", "staged_rows", "counted_rows", "uncounted_rows", "billed_rows",
    )
    assert got == [
        ("globe", 5, 4, 1, 4),
        ("group_a", 2, 2, 0, 2),
        ("group_b", 3, 3, 0, 3),
        ("group_rest", 6, 5, 1, 5),
        ("pair_a", 1, 1, 0, 1),
        ("pair_rest", 1, 1, 0, 1),
        # No customer name: counted, but its counts make no line.
        ("stray", 1, 1, 0, 0),
    ]
    for _, staged, counted, uncounted, _ in got:
        assert staged == counted + uncounted


def test_export_reconciliation(spark, plan):
    empty = (5, "in/empty.xlsx", datetime(2024, 3, 1, 9), "Lease Count empty.xlsx", HEADER)
    exports = spark.createDataFrame(EXPORTS + [empty], SCHEMAS["lease_exports"])
    inputs = replace(plan.inputs, exports=exports)
    got = _rows(
        staging.export_reconciliation(inputs),
        "export_id", "client_key", "kind", "sheet_rows", "copies", "unrouted_rows", "staged_rows",
    )
    assert got == [
        # Nine distinct rows; 05002 (rows 5 and 9) is staged under two keys.
        (1, "group", "lease", 10, 1, 0, 11),
        # Home G matches no prefix rule and the remainder excludes it.
        (2, "pair", "lease", 3, 0, 1, 2),
        (3, "globe", "lease", 5, 0, 0, 5),
        (4, "stray", "lease", 1, 0, 0, 1),
        (5, "empty", "lease", 0, 0, 0, 0),
    ]
