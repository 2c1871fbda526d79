"""Writers of billing outputs.

Outputs are Parquet folders partitioned by ``period``. A job replaces exactly the partition
of the period it computes, so a rerun is idempotent and other periods are never touched:

* ``replace_period`` writes everything of one period into a new run folder. The latest
  finished run is the period's content: a stopped write changes nothing, and results that
  were read from an earlier run stay as they are.
* ``replace_partitions`` uses dynamic partition overwrite; only partitions present in the
  data are replaced.

Before a partitioned write the rows are rebalanced on the partition columns (adaptive
execution splits large partitions and merges small ones), so one huge client does not
become one huge file and thousands of small clients do not become thousands of tiny files
per task.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

# CSV options that keep values as written: doubled quotes inside quoted values, no
# trimming, empty text unquoted, nulls empty.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}


def period_folder(table_dir: str, period: date) -> str:
    return os.path.join(table_dir, f"period={period.isoformat()}")


def run_folder(table_dir: str, period: date) -> str:
    """A new folder of ``period`` for one run; later runs have later names."""
    return os.path.join(period_folder(table_dir, period), run_scoped_name(f"run-{time.time_ns():020d}"))


def current_run(spark: SparkSession, table_dir: str, period: date) -> str:
    """The folder of the latest run of ``period`` that finished writing."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    folder = path(period_folder(table_dir, period))
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    runs = [s.getPath() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    for run in sorted(runs, key=lambda p: p.getName(), reverse=True):
        if fs.exists(path(run, "_SUCCESS")):
            return run.toString()
    raise FileNotFoundError(f"no finished run in {folder.toString()}")


def replace_period(
    df: DataFrame, table_dir: str, period: date, partition_by: Sequence[str] = ()
) -> str:
    """Writes ``df`` (without its ``period`` column) as the whole content of ``period``.

    Returns the folder of this run.
    """
    body = df.drop("period") if "period" in df.columns else df
    if partition_by:
        body = body.hint("rebalance", *partition_by)
    writer = body.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    target = run_folder(table_dir, period)
    writer.parquet(target)
    return target


def replace_partitions(
    df: DataFrame,
    table_dir: str,
    partition_by: Sequence[str],
    tasks: int | None = None,
    sort_by: Sequence[str] = (),
) -> str:
    """Writes ``df`` with dynamic overwrite: only the partitions it holds are replaced.

    ``tasks`` fixes the number of write tasks (rows hashed on the partition columns) for
    small tables with many partitions, such as per-client counts: adaptive rebalancing
    would merge such a table into one task that writes every partition folder in turn.
    Leave it unset for row-level tables, whose large partitions rebalancing splits.
    ``sort_by`` orders rows within each file, so that Parquet row-group statistics on those
    columns let later filtered reads skip row groups.
    """
    if tasks:
        spread = df.repartition(tasks, *partition_by)
    else:
        spread = df.hint("rebalance", *partition_by)
    if sort_by:
        spread = spread.sortWithinPartitions(*partition_by, *sort_by)
    (
        spread.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(table_dir)
    )
    return table_dir


def write_single_csv(
    df: DataFrame, folder: str, file_name: str, header: Sequence[str] | None = None
) -> str:
    """Writes ``df`` as one CSV file ``folder/file_name`` in the new folder ``folder``.

    For outputs bounded by design (one line per customer and invoice description), written
    by one task so that row order and a single file survive. Returns the file's path.
    """
    spark = df.sparkSession
    out = df.toDF(*header) if header else df
    out.coalesce(1).write.options(**CSV_OPTIONS).csv(folder)
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(base) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part in {folder}, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(base, file_name)
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not name the CSV part {file_name} in {folder}")
    return target.toString()


def run_scoped_name(prefix: str) -> str:
    """A folder name no other run uses."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
