"""The whole month on a hand-checked example: staging through the invoice upload file."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from example_month import PERIOD, example_plan
from leasetally.plans import jobs
from leasetally.plans.month import ReviewPlan


@pytest.fixture(scope="module")
def plan(spark):
    return example_plan(spark)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_routing_overlap_and_exclusion(plan):
    staged = _rows(plan.stage_leases.where("kind = 'lease'"), "client_key", "export_id", "row_no")
    # Home E (05002) matches both prefix rules of its feed and is staged twice.
    assert ("group_a", 1, 5) in staged and ("group_b", 1, 5) in staged
    # Home G matches no prefix rule of its feed; the remainder's exclusion drops it.
    assert not [r for r in staged if r[1] == 2 and r[2] == 2]
    assert ("group_rest", 1, 1) in staged and ("pair_rest", 2, 3) in staged


def test_counts(plan):
    by_status = _rows(plan.by_status, "client_key", "lease_status", "quantity")
    assert by_status == [
        ("group_a", "Open", 1),
        ("group_b", "Open", 2),
        ("group_rest", "Open", 2),
        ("pair_a", "Open", 1),
        ("pair_rest", "Closed", 1),
        ("stray", "Open", 1),
    ]
    by_region = _rows(plan.by_status_region, "region", "lx_type", "quantity")
    assert by_region == [
        ("Europe", "Open - International", 2),
        ("North America", "Open - Domestic", 1),
        ("United States", "Open - Domestic", 1),
    ]


def test_item_lines_and_rejects(plan):
    lines = _rows(plan.item_lines, "customer", "lx_type_code", "quantity")
    assert lines == [("Globe", "Globe_Abstract", 2), ("walkin", "walkin_Fee", -1)]
    assert _rows(plan.item_rejects, "line_no", "reason") == [(3, "blank")]


DETAIL = [
    ("B. Co, Inc", "Open", "B. Co, Inc_Open", "Leases", 2, "8", "16", 0, "0", "0", 2, "8", "16"),
    ("Globe", "Abstract", "Globe_Abstract", "Abstracts", 2, "100", "200", 0, "0", "0", 2, "100", "200"),
    ("Globe", "Open - Domestic", "Globe_Open - Domestic", "Leases", 1, "10", "10", 2, "10", "20", -1, "0", "-10"),
    ("Globe", "Open - Domestic", "Globe_Open - Domestic", "Leases", 1, "10", "10", 2, "10", "20", -1, "0", "-10"),
    ("Globe", "Open - International", "Globe_Open - International - Europe", "Leases", 2, "16", "32", 0, "0", "0", 2, "16", "32"),
    (None, None, "Gone Co_Open", "Leases", 0, "7", "0", 4, "7", "28", -4, "0", "-28"),
    ("Home Co", "Open", "Home Co_Open", "Leases", 1, "10.125", "10.125", 0, "0", "0", 1, "10.125", "10.125"),
    ("Main Co", "Open", "Main Co_Open", "Leases", 2, "10", "20", 3, "9", "27", -1, "1", "-7"),
    ("Pair One", "Open", "Pair One_Open", "Leases", 1, "5", "5", 0, "0", "0", 1, "5", "5"),
    ("Pair Two", "Closed", "Pair Two_Closed", None, 1, "0", "0", 0, "0", "0", 1, "0", "0"),
    ("walkin", "Fee", "walkin_Fee", "Fees", -1, "50", "-50", 0, "0", "0", -1, "50", "-50"),
    (None, None, None, None, 12, None, "253.125", 11, None, "95", 1, None, "158.125"),
]
DETAIL_COLS = (
    "customer", "lx_type", "lx_type_code", "invoice_description", "quantity", "price", "total",
    "lm_quantity", "lm_price", "lm_total", "qnty_vs_lm", "price_vs_lm", "total_vs_lm",
)
MONEY = {"price", "total", "lm_price", "lm_total", "price_vs_lm", "total_vs_lm"}


def _as_expected(rows, cols):
    return [
        tuple(D(v) if c in MONEY and v is not None else v for c, v in zip(cols, row))
        for row in rows
    ]


def test_initial_analysis_in_order(plan):
    detail = plan.initial_analysis().collect()
    got = [tuple(r[c] for c in DETAIL_COLS) for r in detail]
    assert got == _as_expected(DETAIL, DETAIL_COLS)
    assert [r["is_total"] for r in detail] == [False] * 11 + [True]
    assert {r["date"] for r in detail if r["customer"] is not None} == {PERIOD}


SUMMARY = [
    ("B. Co, Inc", "Leases", 2, "8", "16", 0, "0", "0", 2, "8", "16"),
    ("Globe", "Abstracts", 2, "100", "200", 0, "0", "0", 2, "100", "200"),
    ("Globe", "Leases", 4, "12", "52", 4, "6.67", "40", 0, "16", "12"),
    ("Home Co", "Leases", 1, "10.12", "10.12", 0, "0", "0", 1, "10.12", "10.12"),
    ("Main Co", "Leases", 2, "10", "20", 3, "9", "27", -1, "1", "-7"),
    ("Pair One", "Leases", 1, "5", "5", 0, "0", "0", 1, "5", "5"),
    ("walkin", "Fees", -1, "50", "-50", 0, "0", "0", -1, "50", "-50"),
    (None, None, 11, "195.12", "253.12", 7, "15.67", "67", 4, "190.12", "186.12"),
]
SUMMARY_COLS = (
    "customer", "invoice_description", "quantity", "price", "total", "lm_quantity", "lm_price",
    "lm_total", "qnty_vs_lm", "price_vs_lm", "total_vs_lm",
)
CUSTOMERS = [
    ("B. Co, Inc", "16", "0", "16"),
    ("Globe", "252", "40", "212"),
    ("Home Co", "10.12", "0", "10.12"),
    ("Main Co", "20", "27", "-7"),
    ("Pair One", "5", "0", "5"),
    ("walkin", "-50", "0", "-50"),
    (None, "253.12", "67", "186.12"),
]


@pytest.fixture(scope="module")
def review(plan):
    return ReviewPlan(plan.initial_analysis(ordered=False), PERIOD)


def test_final_summary(review):
    got = [tuple(r[c] for c in SUMMARY_COLS) for r in review.summary().collect()]
    assert got == _as_expected(SUMMARY, SUMMARY_COLS)


def test_customer_summary(review):
    cols = ("customer", "total", "lm_total", "total_vs_lm")
    got = [tuple(r[c] for c in cols) for r in review.customer_summary().collect()]
    assert got == _as_expected(CUSTOMERS, cols)


UPLOAD = """External ID,Date,Customer,Invoice_Description,Memo,Quantity,Price
2402B._Co,02/29/2024,"B. Co, Inc",Leases,Lease Admin Services,2,8.00
2402Globe,02/29/2024,Globe,Abstracts,Lease Admin Services,2,100.00
2402Globe,02/29/2024,Globe,Leases,Lease Admin Services,4,12.00
2402Home_,02/29/2024,Home Co,Leases,Lease Admin Services,1,10.12
2402Main_,02/29/2024,Main Co,Leases,Lease Admin Services,2,10.00
2402Pair_,02/29/2024,Pair One,Leases,Lease Admin Services,1,5.00
2402walki,02/29/2024,walkin,Fees,Lease Admin Services,-1,50.00
"""


def test_upload_file_bytes(review, tmp_path):
    path = jobs.write_invoice_upload(review.summary(ordered=False), PERIOD, str(tmp_path))
    assert "/period=2024-02-29/run-" in path and path.endswith("/0224_invoice_upload.csv")
    with open(path.removeprefix("file:"), encoding="utf-8") as f:
        assert f.read() == UPLOAD


def test_exceptions(plan):
    unmapped = _rows(plan.unmapped_customers, "origin", "client_key", "rows")
    assert unmapped == [("item", "walkin", 1), ("lease", "stray", 1)]
    assert _rows(plan.unpriced_codes, "lx_type_code", "quantity") == [("Pair Two_Closed", 1)]
    uncounted = _rows(plan.uncounted, "client_key", "row_no", "reason")
    assert uncounted == [("globe", 5, "no region"), ("group_rest", 3, "no status")]
