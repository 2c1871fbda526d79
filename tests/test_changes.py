"""Changes between months and between runs of a month, on hand-worked rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from example_month import AS_OF, HEADER, ROWS, example_inputs, example_plan
from leasetally.operators import analysis
from leasetally.plans import changes, jobs
from leasetally.plans.month import MonthPlan, ReviewPlan, closed_months
from leasetally.sources.tables import SCHEMAS

LATE = datetime(2024, 3, 5, 8)


def test_contract_changes(spark, tmp_path):
    last = example_plan(spark)
    changed = {
        (1, 1): (1, 1, "01001", "Store A", "Closed", None),  # another status
        (1, 2): None,  # dropped
        (1, 3): (1, 3, "01003", "Store C", "Open", None),  # had no status
        (2, 1): (2, 1, None, "Store F", "Open", None),  # lost its id, so it moves to the other key
        (4, 1): None,  # the client sent nothing else
    }
    rows = [changed.get(r[:2], r) for r in ROWS if changed.get(r[:2], r)]
    rows += [(1, 90, "05001", "Store D", "Open", None), (1, 91, "777", "Store Z", "Open", None), (1, 92, "777", "Store Z", "Open", None)]
    now = MonthPlan(replace(last.inputs, rows=spark.createDataFrame(rows, SCHEMAS["lease_rows"])), last.month.next)
    found = changes.contract_changes(last, now, str(tmp_path)).collect()
    # ``pair_a`` and ``stray`` have rows in the last month only.
    assert sorted(map(tuple, found)) == [
        ("group_b", "05001", "Open", 1, 2),
        ("group_rest", "01001", "Closed", 0, 1),
        ("group_rest", "01001", "Open", 1, 0),
        ("group_rest", "01002", "Open", 1, 0),
        ("group_rest", "01003", "Open", 0, 1),
        ("group_rest", "777", "Open", 0, 2),
        ("pair_rest", None, "Open", 0, 1),
    ]


def test_supplementary_invoice(spark, tmp_path):
    plan = example_plan(spark)
    # A newer export of ``group`` arrives late: one store less for Main Co, none for Home Co.
    late = [(11, "in/group-2.xlsx", LATE, "Lease Count group.xlsx", HEADER)]
    rows = [(11, 1, "01001", "Store A", "Open", None), (11, 4, "05001", "Store D", "Open", None)]
    inputs = replace(
        plan.inputs,
        exports=plan.inputs.exports.unionByName(spark.createDataFrame(late, SCHEMAS["lease_exports"])),
        rows=plan.inputs.rows.unionByName(spark.createDataFrame(rows, SCHEMAS["lease_rows"])),
    )
    after = MonthPlan(inputs, plan.month, root=str(tmp_path))
    found = {r["customer"]: tuple(r)[1:] for r in changes.supplementary_invoice(after, date(2024, 3, 5)).collect()}
    eight, ten = Decimal("8.00"), Decimal("10.00")
    assert found == {
        "Main Co": ("Leases", "changed", 2, ten, 1, ten),
        "B. Co, Inc": ("Leases", "changed", 2, eight, 1, eight),
        "Home Co": ("Leases", "withdrawn", 1, Decimal("10.12"), None, None),
    }
    # Nothing arrived in between: nothing to bill.
    assert changes.supplementary_invoice(after, date(2024, 3, 6)).count() == 0


def test_a_later_session_compares_with_the_closed_month(spark, tmp_path):
    root = str(tmp_path / "out")
    plan = MonthPlan(example_inputs(spark), example_plan(spark).month, root=root)
    jobs.write_initial_analysis(plan, root)
    jobs.close_month(plan, root)

    tables = tmp_path / "tables"
    for name, frame in (("lease_exports", "exports"), ("lease_rows", "rows"), ("customer_names", "names"), ("additional_items", "items"),
                        ("price_matrix", "prices"), ("analysis_history", "history"), ("routing_rules", "rules"), ("regional_clients", "regional")):
        getattr(plan.inputs, frame).write.parquet(str(tables / f"{name}.parquet"))
    other = spark.newSession()
    other.conf.set("spark.leasetally.outputDir", root)
    later = MonthPlan.open(other, str(tables), as_of=date(2024, 4, 2))
    billed = jobs.read_detail(spark, root, plan.period).where("quantity > 0 and not is_total")
    assert sorted(r["lx_type_code"] for r in later.prior.collect()) == sorted(r["lx_type_code"] for r in billed.collect())
    assert later.prior.count() > 0
    # The closed month itself still compares with the one before it.
    same = MonthPlan.open(other, str(tables), as_of=AS_OF)
    assert sorted(same.prior.collect()) == sorted(plan.prior.collect())


def test_a_stopped_closing_leaves_the_month_as_it_was(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    plan = MonthPlan(example_inputs(spark), example_plan(spark).month, root=root)
    jobs.write_initial_analysis(plan, root)
    before = jobs.close_month(plan, root).drop("row_no").collect()
    table = closed_months(spark, root)
    monkeypatch.setattr(table, "spark", type("Stopped", (), {"read": spark.read, "createDataFrame": None})())
    with pytest.raises(TypeError):
        table.replace(plan.inputs.history.where("row_no = 1").withColumn("period", analysis.F.lit(plan.period)))
    after = closed_months(spark, root).over(plan.inputs.history).drop("row_no").collect()
    assert sorted(map(str, after)) == sorted(map(str, before))


def test_totals_row_sums_the_joined_rows(spark):
    plan = example_plan(spark)
    lines, prior = plan.monthly_lines, plan.prior
    # Codes repeated on every side, so that rows multiply.
    lines, prior, prices = lines.unionByName(lines.limit(3)), prior.unionByName(prior), plan.inputs.prices.unionByName(plan.inputs.prices)
    rows = analysis.detail_rows(lines, prior, prices)
    summed = rows.agg(*(analysis.F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in analysis.DETAIL_TOTALS)).first()
    assert analysis.detail_totals(lines, prior, prices).select(*analysis.DETAIL_TOTALS).first() == summed
    none = analysis.detail_totals(lines.limit(0), prior.limit(0), prices).select(*analysis.DETAIL_TOTALS).first()
    assert set(none) == {0}
    assert ReviewPlan(plan.initial_analysis(ordered=False), plan.period).summary().count() > 1
