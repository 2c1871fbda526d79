"""Results belong to the run that made them: later runs and late files change nothing."""

from __future__ import annotations

from datetime import date

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from leasetally.functions.text import is_decimal_text
from leasetally.operators import reports
from leasetally.plans import jobs, queries
from leasetally.plans.month import resolve_month


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("query", [
    queries.count_by_status, queries.stage_leases, queries.final_analysis, queries.invoice_upload,
    queries.summary_by_period, queries.item_rejects,
])
def test_a_result_outlives_the_next_run(spark, fresh_output, query):
    first = query(spark, data_dir("sf0.001"))
    expected = _rows(first)
    held = query(spark, data_dir("sf0.001"))
    other = query(spark, data_dir("sf0.01"))
    assert _rows(held) == expected
    assert _rows(other) != expected


def test_a_stopped_write_leaves_the_last_finished_run(spark, tmp_path):
    from leasetally.sources import sinks

    table, period = str(tmp_path / "table"), date(2026, 12, 31)
    done = sinks.replace_period(spark.range(3), table, period)
    unfinished = sinks.run_folder(table, period)
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(unfinished)
    assert sinks.current_run(spark, table, period).removeprefix("file:") == done


def test_the_run_date_must_be_given(spark, monkeypatch):
    monkeypatch.delenv("LEASETALLY_AS_OF", raising=False)
    configured = spark.conf.get("spark.leasetally.asOf")
    assert resolve_month(spark).period == date(2026, 12, 31)
    spark.conf.unset("spark.leasetally.asOf")
    try:
        with pytest.raises(ValueError, match="no run date"):
            resolve_month(spark)
    finally:
        spark.conf.set("spark.leasetally.asOf", configured)


def test_quantities_end_with_their_digits(spark):
    rows = spark.createDataFrame([("3",), ("3\n",), ("-2.5",), ("3.",)], "q string")
    assert [r[0] for r in rows.select(is_decimal_text(F.col("q"))).collect()] == [True, False, True, False]


def test_every_period_has_a_totals_row(spark):
    columns = [*reports.TEXT_COLUMNS, *reports.MEASURES]
    rows = spark.range(2).select(
        F.when(F.col("id") == 0, "2026-10-31").otherwise("2026-11-30").alias("period"),
        *[F.when(F.col("id") == 0, "x").alias(c) for c in reports.TEXT_COLUMNS],
        *[F.lit(1.0).alias(c) for c in reports.MEASURES])
    assert set(columns) <= set(rows.columns)
    found = reports.summary(reports.rounded_detail(rows, ["period"]), ["period"]).where("is_total").collect()
    assert {r["period"]: r["total"] for r in found} == {"2026-10-31": 1, "2026-11-30": 0}


def test_means_are_rounded_once(spark):
    # 20,001 unit prices whose mean is just below half a cent more than one cent.
    rows = spark.range(20_001).select(
        *[F.lit("x").alias(c) for c in reports.TEXT_COLUMNS],
        *[F.when(F.col("id") < 10_000, 0.02).otherwise(0.01).alias(c) for c in reports.MEASURES])
    row = reports.summary_rows(reports.rounded_detail(rows)).first()
    assert str(row["price"]) == "0.01"


def test_empty_client_keys_survive_staging(spark, tmp_path):
    from example_month import AS_OF, example_inputs
    from leasetally.plans.month import BillingMonth, MonthPlan

    inputs = example_inputs(spark)
    plan = MonthPlan(inputs, BillingMonth(AS_OF))
    staged = plan.staged.withColumn("client_key", F.lit(""))
    jobs.write_staged(plan.with_staged(staged), str(tmp_path))
    found = jobs.read_staged(spark, str(tmp_path), plan.period)
    assert {r[0] for r in found.select("client_key").distinct().collect()} == {""}
