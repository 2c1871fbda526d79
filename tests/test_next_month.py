"""Closing a month and running the next one from received files."""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest

from leasetally.operators.lines import roll_forward
from leasetally.plans import jobs
from leasetally.plans.month import BillingMonth, MonthPlan
from leasetally.sources.csv_inputs import received_additional_items, received_customer_names
from leasetally.sources.tables import load_inputs

PERIOD, NEXT = date(2026, 12, 31), date(2027, 1, 31)


@pytest.fixture(scope="module")
def closed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("month"))
    inputs = load_inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    plan = jobs.staged_month(MonthPlan(inputs, BillingMonth(date(2027, 1, 4)), root=root), root)
    jobs.write_initial_analysis(plan, root)
    return plan, root, jobs.close_month(plan, root)


def test_next_month_compares_with_the_closed_detail(spark, closed):
    plan, root, history = closed
    detail = jobs.read_detail(spark, root, PERIOD).where("not is_total and quantity > 0")
    prior = roll_forward(history, NEXT).select("lx_type_code", "lm_quantity", "lm_price")
    expected = Counter(map(tuple, detail.select("lx_type_code", "quantity", "price").collect()))
    assert expected and Counter(map(tuple, prior.collect())) == expected


def test_closing_keeps_other_months_and_numbers_rows_once(closed):
    plan, root, history = closed
    assert history.count() == history.select("row_no").where("row_no is not null").distinct().count()
    old = plan.inputs.history
    assert not old.exceptAll(history.select(*old.columns)).count()


def test_closing_again_replaces_only_the_month(closed):
    plan, root, history = closed
    again = MonthPlan(replace(plan.inputs, history=history), plan.month, root=root)
    columns = [c for c in history.columns if c != "row_no"]
    second = jobs.close_month(again, root).select(columns)
    assert second.count() == history.count()
    assert not second.exceptAll(history.select(columns)).count()


def test_received_lists(spark):
    # The names and notes are made up for the test.
    files = spark.createDataFrame(
        [
            (2, "lists/b/customer_names.csv", datetime(2027, 2, 1), b"acme,\"Acme, \"\"New\"\" Ltd\"\n\nbeta\n"),
            (1, "lists/a/customer_names.csv", datetime(2027, 2, 2), b"acme,Acme Old"),
            (3, "lists/a/additional_invoice_items.csv", datetime(2027, 2, 2),
             b"Notes,Quantity,Customer_File_Name,Description\r\n\"two\nlines\",3,acme,Abstract\r\n,,beta\r\n"),
            (4, "lists/c/additional_invoice_items.csv", datetime(2027, 2, 2), b""),
        ],
        "export_id bigint, path string, modified timestamp_ntz, content binary",
    )
    names = received_customer_names(files).orderBy("line_no").drop("line_no").collect()
    assert list(map(tuple, names)) == [("acme", "Acme Old"), ("acme", 'Acme, "New" Ltd'), ("beta", None)]
    items = received_additional_items(files).orderBy("line_no").drop("line_no").collect()
    assert list(map(tuple, items)) == [("acme", "Abstract", "3"), ("beta", None, None)]
