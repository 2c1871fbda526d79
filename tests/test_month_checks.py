"""The checks of a month, on the hand-worked example and on a few made-up rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

import pytest

from example_month import EXPORTS, HEADER, PERIOD, PRICES, PRIOR, REGIONAL, example_inputs, example_plan
from leasetally.operators import analysis, checks, customers, exports, invoices, reports, staging
from leasetally.plans.month import ReviewPlan
from leasetally.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def plan(spark):
    return example_plan(spark)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_feed_contracts_billed_twice_or_not_at_all(spark):
    inputs = example_inputs(spark)
    [twice] = staging.double_billed_contracts(inputs).collect()
    assert (twice.export_id, twice.row_no, twice.contract_id) == (1, 5, "05002")
    assert sorted(twice.targets) == ["group_a", "group_b"]
    assert _rows(staging.unrouted_contracts(inputs)) == [(2, 2, "pair", "11001", "Home G")]


def test_an_older_export_of_a_client_is_superseded(spark):
    older = (9, "in/first group.xlsx", datetime(2024, 3, 1, 8), "Lease Count group.xlsx", HEADER)
    equipment = (10, "in/tools.xlsx", datetime(2024, 3, 1, 7), "Equipment Count group.xlsx", HEADER)
    received = spark.createDataFrame([*EXPORTS, older, equipment], SCHEMAS["lease_exports"])
    assert _rows(exports.superseded_exports(received).select("export_id", "client_key", "kind", "kept_export_id")) == [
        (9, "group", "lease", 1)]


def test_codes_that_came_went_or_changed_price(plan):
    lines, prior, prices = plan.monthly_lines, plan.prior, plan.inputs.prices
    assert _rows(checks.discontinued_lines(prior, lines)) == [("Gone Co_Open", 4, D(28))]
    assert _rows(checks.new_lines(lines, prior)) == [
        ("B. Co, Inc_Open", "B. Co, Inc", 2),
        ("Globe_Abstract", "Globe", 2),
        ("Globe_Open - International - Europe", "Globe", 2),
        ("Home Co_Open", "Home Co", 1),
        ("Pair One_Open", "Pair One", 1),  # last month's line had quantity 0
        ("Pair Two_Closed", "Pair Two", 1),
        ("walkin_Fee", "walkin", -1),
    ]
    assert _rows(checks.price_changes(lines, prior, prices)) == [("Main Co_Open", D(10), D(9), "Main Co", D(1))]
    # Two lines of this month, one of last month and one price give two rows of detail.
    assert _rows(checks.repeated_type_codes(lines, prior, prices)) == [("Globe_Open - Domestic", 2, 1, 1, 2)]


def test_price_lines_that_conflict_or_serve_nothing(spark, plan):
    more = [
        (20, "Left Ltd_Open", "Leases", 3.0), (21, "Left Ltd_Open", "Leases", 4.0),
        (22, "Main Co_Open", "Leases", 10.0),  # repeated, but the same
        (23, "Home Co_Open", None, 10.125), (24, None, "Leases", 1.0),
    ]
    prices = spark.createDataFrame([*PRICES, *more], SCHEMAS["price_matrix"])
    assert _rows(checks.unused_prices(prices, plan.monthly_lines, plan.prior)) == [("Left Ltd_Open", 2)]
    assert _rows(checks.conflicting_prices(prices)) == [
        ("Home Co_Open", 2, [D("10.125")], ["Leases"]), ("Left Ltd_Open", 2, [D(3), D(4)], ["Leases"])]


def test_keys_with_several_names_and_names_with_several_keys(spark):
    names = spark.createDataFrame(
        [(1, "a", "Old"), (2, "b", "New"), (3, "a", "New"), (4, "c", "Other"), (5, "c", "Other"), (6, "d", None)],
        SCHEMAS["customer_names"])
    assert _rows(customers.renamed_customers(names)) == [("a", ["Old", "New"], "New")]
    assert _rows(customers.merged_customers(names)) == [("New", ["a", "b"])]


def test_readiness_of_each_client(plan):
    assert _rows(plan.client_readiness()) == [
        # client, staged rows, rejected, named, lines, priced lines
        ("globe", 5, False, True, 3, 3),
        ("group_a", 1, False, True, 1, 1),
        ("group_b", 2, False, True, 1, 1),
        ("group_rest", 3, False, True, 1, 1),
        ("pair_a", 1, False, True, 1, 1),
        ("pair_rest", 1, False, True, 1, 0),
        ("stray", 1, False, False, 0, 0),
    ]


def test_invoice_lines_that_differ_from_the_report(plan):
    review = ReviewPlan(plan.initial_analysis(ordered=False), PERIOD)
    # The mean price of Globe's leases is 12, so 4 of them bill 48 where the report has 52.
    [wrong] = reports.invoice_total_mismatch(review.summary_rows).collect()
    assert (wrong.customer, wrong.invoice_description) == ("Globe", "Leases")
    assert {D(48), D(52)} <= {v for v in wrong if isinstance(v, D)}
    assert invoices.external_id_collisions(review.invoice_lines()).count() == 0
    top = reports.largest_variances(review.customer_rows).first()
    assert top.customer == "Globe" and top.total_vs_lm == 212


def test_exports_that_lack_a_needed_column_are_rejected(spark):
    when = datetime(2024, 3, 1, 9)
    received = spark.createDataFrame([
        (1, "in/a.xlsx", when, "Lease Count plain.xlsx", ["Contract ID", "Lease Status"]),
        (2, "in/b.xlsx", when, "Lease Count bare.xlsx", ["Contract ID", "Region"]),
        (3, "in/c.xlsx", when, "Lease Count globe.xlsx", ["Contract ID", "Lease Status"]),  # billed by region
        (4, "in/d.xlsx", when, "Equipment Count tools.xlsx", ["Contract ID"]),
    ], SCHEMAS["lease_exports"])
    regional = spark.createDataFrame(REGIONAL, SCHEMAS["regional_clients"])
    assert _rows(exports.incomplete_exports(received, regional)) == [
        (2, "bare", "missing Lease Status"), (3, "globe", "missing Region")]


def test_a_reviewed_month_is_recalculated_after_corrections(spark):
    # The first quantity was corrected from 3 to 5 by hand, and nothing that follows from it.
    stale = (1, PRIOR, "01/31/2024", "Main Co", "Open", "Main Co_Open", "Leases", 5.0, 9.0, 27.0, 0.0, 0.0, 0.0, 3.0, 9.0, 27.0)
    right = (2, PRIOR, "01/31/2024", "Globe", "Open", "Globe_Open", "Leases", 2.0, 10.0, 20.0, 1.0, 0.0, 10.0, 1.0, 10.0, 10.0)
    names = ("quantity", "price", "total", "qnty_vs_lm", "price_vs_lm", "total_vs_lm", "lm_quantity", "lm_price", "lm_total")
    columns = ["row_no", "period", "date", "customer", "lx_type", "lx_type_code", "invoice_description", *names]
    by_name = [dict(zip(columns, row)) for row in (stale, right)]
    reviewed = spark.createDataFrame(by_name, SCHEMAS["analysis_history"])
    wanted = ("lx_type_code", "quantity", "total", "lm_total", "qnty_vs_lm", "total_vs_lm")
    got = {row[0]: tuple(row)[1:] for row in analysis.recalculated(reviewed).select(*wanted).collect()}
    assert got == {
        "Main Co_Open": (5, D(45), D(27), 2, D(18)),
        "Globe_Open": (2, D(20), D(10), 1, D(10)),
        None: (7, D(65), D(37), 3, D(28)),  # the totals row
    }
    [wrong] = analysis.reviewed_total_mismatches(reviewed).collect()
    assert (wrong.row_no, wrong.total, wrong.expected, wrong.difference) == (1, D(27), D(45), D(-18))
