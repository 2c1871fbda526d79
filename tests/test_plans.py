"""Plan shape: no Python evaluation, no cartesian products, filters reach the scans."""

from __future__ import annotations

import pytest

from conftest import data_dir
from leasetally.operators import counts
from leasetally.plans import queries
from leasetally.plans.month import MonthPlan

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def month(spark):
    return MonthPlan.open(spark, data_dir("sf0.001"))


@pytest.mark.parametrize(
    "name",
    ["count_by_status", "count_by_status_region", "monthly_lines", "unmapped_customers",
     "double_billed_contracts", "client_readiness", "repeated_type_codes", "price_changes"],
)
def test_no_python_and_no_cartesian(spark, name):
    text = _plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
    assert not any(op in text for op in PYTHON_OPERATORS)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_prior_month_filter_reaches_the_scan(month):
    text = month.prior._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(period), EqualTo(period,2026-11-30)" in text


def test_sheet_rows_scan_reads_only_billing_columns(month):
    text = _plan_text(counts.lease_tally(month.staged, month.inputs.regional))
    scans = [line for line in text.split("\n") if "lease_rows.parquet" in line]
    assert scans and all("rentable_sf" not in line and "landlord" not in line for line in scans)


def test_counts_and_checks_read_the_written_tally(month):
    for df in (month.by_status, month.monthly_lines, month.client_readiness()):
        text = _plan_text(df)
        assert "lease_rows.parquet" not in text and "lease_tally" in text


def test_staging_clusters_rows_on_the_row_key(month):
    text = _plan_text(month.stage_leases)
    row_shuffles = [line for line in text.split("\n") if "Exchange hashpartitioning(export_id" in line]
    assert len(row_shuffles) == 1 and "row_no" in row_shuffles[0]
    dedup = [line for line in text.split("\n") if "HashAggregate(keys=[" in line and "row_no" in line]
    assert len(dedup) == 2


@pytest.mark.parametrize("name", ["double_billed_contracts", "unrouted_contracts"])
def test_feed_checks_narrow_to_feed_exports_before_the_row_shuffle(spark, name):
    text = _plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
    lines = text.split("\n")
    shuffle = "Exchange hashpartitioning(export_id"
    row_shuffles = [i for i, line in enumerate(lines) if shuffle in line]
    semi = [i for i, line in enumerate(lines) if "LeftSemi" in line]
    assert len(row_shuffles) == 1 and "row_no" in lines[row_shuffles[0]]
    # The feed filter sits in the subtree under the row shuffle (printed after it).
    assert semi and min(semi) > row_shuffles[0]
