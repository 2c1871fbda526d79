"""Tasks that keep all of their rows in memory get no more of them as the tables grow."""

from dataclasses import replace

from pyspark.sql import functions as F

from example_month import example_inputs, example_plan
from leasetally.operators import counts, proposals, spread, staging
from leasetally.plans import changes
from leasetally.plans.month import MonthPlan


def _with_leases(spark, inputs, number, status="Open"):
    """``inputs`` with more leases of one client, made up for the test."""
    more = spark.range(number).select(
        F.lit(4).cast("bigint").alias("export_id"), (F.col("id") + 100).alias("row_no"), F.col("id").cast("string").alias("contract_id"),
        F.lit("Store").alias("contract_name"), F.lit(status).alias("lease_status"), F.lit(None).cast("string").alias("region"))
    return replace(inputs, rows=inputs.rows.unionByName(more))


def test_rows_of_a_task_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 1_000)
    inputs = _with_leases(spark, example_inputs(spark), 60_000)
    rows = staging.routed_sheet_rows(inputs)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(sizes) == inputs.rows.distinct().count()
    assert max(sizes) < 1_300


def test_a_client_is_estimated_in_few_tasks(spark):
    # Made up for the test: 400 small clients, and one with a very long export.
    rows = spark.range(8_000).selectExpr(
        "'lease' as kind", "concat('client', id % 400) as client_key", "id as row_no", "string(id % 4000) as contract_id")
    long = spark.range(2_000).selectExpr("'lease' as kind", "'long' as client_key", "id * 1000 as row_no", "string(id) as contract_id")
    both = rows.union(long).repartition(8)
    dealt = counts.by_client(both).withColumn("task", F.spark_partition_id())
    tasks = dealt.groupBy("client_key").agg(F.count_distinct("task").alias("tasks")).collect()
    assert {r["tasks"] for r in tasks if r["client_key"] != "long"} == {1}
    found = {r["client_key"]: r for r in counts.approx_distinct_contracts(both).collect()}
    assert len(found) == 401 and found["long"]["rows"] == 2_000
    assert abs(found["long"]["approx_contracts"] - 2_000) <= 100


def test_contracts_of_a_task_do_not_grow_with_the_table(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 1_000)
    plan = example_plan(spark)
    last = MonthPlan(_with_leases(spark, plan.inputs, 20_000), plan.month)
    now = MonthPlan(_with_leases(spark, plan.inputs, 20_000, "Closed"), plan.month.next)
    assert changes.contract_changes(last, now, str(tmp_path)).count() == 40_000
    compared = spark.read.parquet(str(tmp_path / "contract_counts" / "*"))
    sizes = [r["count"] for r in compared.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) > 40_000 and max(sizes) < 1_300


def test_variants_of_keys_are_spread_over_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 1_000)
    # Made up for the test: 300 known keys, and as many with a letter too many.
    known = spark.range(300).selectExpr("concat('client', id * 7919) as client_key", "concat('Client ', id) as customer")
    found = proposals.key_suggestions(known.selectExpr("concat(client_key, 'x') as client_key"), known)
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan and "hashpartitioning(variant" in plan and ", 60), REPARTITION_BY_NUM" in plan
    assert found.where("distance = 1 and concat(known_key, 'x') = client_key").count() == 300
