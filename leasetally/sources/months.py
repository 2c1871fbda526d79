"""Tables whose months are replaced one by one, such as the history of closed months.

A run writes its months into a folder of its own and then appends one commit record for each of
them. The latest record of a month says which run's rows are its content, so a run that stops
midway changes nothing, and replacing one month leaves the others as they are.
"""

from __future__ import annotations

import os
import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasetally.sources.sinks import run_scoped_name

COMMITS = "commits"
COMMIT_SCHEMA = "period date, run string, committed bigint"


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


class MonthTable:
    """A stored table with a ``period`` column, one replaceable part a month."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, schema

    def replace(self, rows: DataFrame) -> list[date]:
        """Makes ``rows`` the content of every month they have, and returns those months."""
        now = time.time_ns()
        run = run_scoped_name(f"run-{now:020d}")
        target = os.path.join(self.folder, run)
        # The period also stays in the files, so that months can be read folder by folder.
        spread = rows.withColumn("month", F.col("period")).hint("rebalance", "month")
        spread.write.partitionBy("month").parquet(target)
        months = [r["month"] for r in self.spark.read.parquet(target).select(F.col("month").cast("date")).distinct().collect()]
        records = self.spark.createDataFrame([(m, run, now) for m in months], COMMIT_SCHEMA)
        records.coalesce(1).write.mode("append").parquet(os.path.join(self.folder, COMMITS))
        return months

    def months(self, before: date | None = None) -> dict[date, str]:
        """The folder of each stored month: one entry a month, so a short list."""
        commits = os.path.join(self.folder, COMMITS)
        if not path_exists(self.spark, commits):
            return {}
        latest = (
            self.spark.read.schema(COMMIT_SCHEMA).parquet(commits)
            .groupBy("period").agg(F.max(F.struct("committed", "run"))["run"].alias("run")).collect()
        )
        return {
            r["period"]: os.path.join(self.folder, r["run"], f"month={r['period'].isoformat()}")
            for r in latest if before is None or r["period"] < before
        }

    def read(self, before: date | None = None) -> DataFrame:
        """The rows of all stored months, or of those that end before a day."""
        months = self.months(before)
        if not months:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*months.values())

    def over(self, given: DataFrame, before: date | None = None) -> DataFrame:
        """``given`` with the stored months in place of its own rows for them."""
        months = self.months(before)
        if not months:
            return given
        stored = self.spark.read.schema(self.schema).parquet(*months.values()).select(*given.columns)
        return given.where(~F.col("period").isin(list(months))).unionByName(stored)
