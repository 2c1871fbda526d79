"""Intermediate tables in the folder that all executors share.

A written table cuts the lineage: after a lost executor, Spark reads it again instead of
recomputing what led to it. The folder is the session's checkpoint folder
(``spark.checkpoint.dir``). A local-mode session without one gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="leasetally-llm-"))
    return context.getCheckpointDir()


@contextmanager
def _clean_shuffles(spark: SparkSession) -> Iterator[None]:
    """Lets Spark delete the shuffle files of a query when it ends, not when its plan is collected."""
    before = spark.conf.get(_CLEAN_SHUFFLES, None)
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_SHUFFLES)
        else:
            spark.conf.set(_CLEAN_SHUFFLES, before)


class Scratch:
    """Tables of one run of an operator, each in a new folder of its own."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/run-{uuid.uuid4().hex}"
        self._tables: dict[int, str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Writes ``df`` and returns a read of what was written.

        What was shuffled for it is not needed any more, and goes from the disks.
        """
        path = self.path(name)
        with _clean_shuffles(self.spark):
            df.write.parquet(path)
        written = self.spark.read.schema(df.schema).parquet(path)
        self._tables[id(written)] = path
        return written

    def drop(self, written: DataFrame) -> None:
        """Deletes a table that this run wrote and no longer reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._tables.pop(id(written)))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
