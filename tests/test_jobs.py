"""Jobs write one period each: a rerun replaces only that period and is idempotent."""

from __future__ import annotations

import os
from datetime import date

from example_month import AS_OF, example_inputs
from leasetally.plans import jobs
from leasetally.plans.month import BillingMonth, MonthPlan, ReviewPlan
from leasetally.sources import sinks
from leasetally.sources.tables import BillingInputs


def _sorted(df):
    return sorted(df.collect(), key=lambda row: [(v is None, str(v)) for v in row])


def test_staging_rerun_replaces_the_period_only(spark, tmp_path):
    root = str(tmp_path)
    inputs = example_inputs(spark)
    march = MonthPlan(inputs, BillingMonth(AS_OF))
    april = MonthPlan(inputs, BillingMonth(date(2024, 4, 3)))
    jobs.write_staged(april, root)
    jobs.write_staged(march, root)
    first = _sorted(jobs.read_staged(spark, root, march.period))
    assert {r["client_key"] for r in first} >= {"stray", "group_a", "globe"}

    # Next run of the same period: client ``stray`` sent nothing this time.
    without_stray = BillingInputs(
        **{**inputs.__dict__, "exports": inputs.exports.where("export_id != 4")}
    )
    jobs.write_staged(MonthPlan(without_stray, BillingMonth(AS_OF)), root)
    again = _sorted(jobs.read_staged(spark, root, march.period))
    assert "stray" not in {r["client_key"] for r in again}
    assert again == [r for r in first if r["client_key"] != "stray"]
    # The other period is untouched.
    assert len(_sorted(jobs.read_staged(spark, root, april.period))) == len(first)
    run = sinks.current_run(spark, os.path.join(root, jobs.STAGED_TABLE), march.period)
    clients = os.listdir(os.path.join(run.removeprefix("file:"), "kind=lease"))
    assert "client=group_a" in clients and "client=stray" not in clients


def test_whole_month_is_idempotent(spark, tmp_path):
    root = str(tmp_path)
    plan = MonthPlan(example_inputs(spark), BillingMonth(AS_OF))
    jobs.write_staged(plan, root)
    staged = MonthPlan(plan.inputs, plan.month, jobs.read_staged(spark, root, plan.period))
    outputs = []
    for _ in range(2):
        jobs.write_initial_analysis(staged, root)
        detail = jobs.read_detail(spark, root, plan.period)
        review = ReviewPlan(detail, plan.period)
        jobs.write_final_report(review, root)
        summary = jobs.read_report(spark, root, "summary", plan.period)
        path = jobs.write_invoice_upload(summary, plan.period, root)
        with open(path.removeprefix("file:"), encoding="utf-8") as f:
            upload = f.read()
        exceptions = _sorted(jobs.read_exceptions(spark, root, "billing_exceptions", plan.period))
        outputs.append((_sorted(detail), _sorted(summary), upload, exceptions))
    assert outputs[0] == outputs[1]
    kinds = {r["kind"] for r in outputs[0][3]}
    assert kinds == {"unmapped lease client", "unmapped item client", "item rejected", "unpriced code", "uncounted lease"}
