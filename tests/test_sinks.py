"""Partition writers: dynamic overwrite, fixed write tasks, and rows sorted within files."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from leasetally.sources import sinks


def _frame(spark, n, keys):
    return spark.range(n).select(
        (F.col("id") % keys).cast("int").alias("part"),
        ((F.col("id") * 7919) % 1000).alias("export_id"),
        F.col("id").alias("row_no"),
    )


def test_sorted_files_and_dynamic_overwrite(spark, tmp_path):
    table = str(tmp_path / "log")
    sinks.replace_partitions(_frame(spark, 5000, 4), table, ["part"], sort_by=["export_id", "row_no"])
    for path in glob.glob(os.path.join(table, "part=*", "*.parquet")):
        ids = pq.read_table(path).column("export_id").to_pylist()
        assert ids == sorted(ids)
    # Rewriting one partition leaves the others as they were.
    sinks.replace_partitions(
        _frame(spark, 10, 4).where("part = 1"), table, ["part"], sort_by=["export_id"]
    )
    per_part = spark.read.parquet(table).groupBy("part").agg(F.count("*").alias("n"))
    counts = {r["part"]: r["n"] for r in per_part.collect()}
    assert counts == {0: 1250, 1: 3, 2: 1250, 3: 1250}


def test_fixed_write_tasks_keep_every_row(spark, tmp_path):
    table = str(tmp_path / "counts")
    sinks.replace_partitions(_frame(spark, 3000, 300), table, ["part"], tasks=8)
    back = spark.read.parquet(table)
    assert back.count() == 3000
    assert back.select("part").distinct().count() == 300
