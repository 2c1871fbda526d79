"""Intermediate tables leave nothing behind but themselves."""

import time

from leasetally.llm.scratch import Scratch


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}


def test_a_written_table_frees_the_disk_of_its_shuffles(spark):
    before = _shuffle_files(spark)
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    configured = spark.conf.get(setting, None)
    counts = spark.range(10_000).selectExpr("id % 100 as key").groupBy("key").count()
    written = Scratch(spark).write(counts, "counts")
    until = time.monotonic() + 10
    while (left := _shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left
    assert written.count() == 100 and counts.count() == 100
    assert spark.conf.get(setting, None) == configured
