"""Clustering rows by a key in tasks that each get a bounded number of rows.

A hash aggregate that keeps almost every row of its task needs memory for all of them. The
session's number of shuffle partitions is fixed, and adaptive execution merges small ones until
there is about one for each core, so a task's rows would grow with the table. Here the number of
partitions grows instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows of one task; keyed on all their values, they need some 200 MB.
ROWS_PER_TASK = 250_000


def clustered(rows: DataFrame, total: int, *keys: str) -> DataFrame:
    """``rows``, about ``total`` of them, hashed on ``keys`` to tasks of ``ROWS_PER_TASK`` at most.

    ``keys`` should have few rows per value. Small tables are left to adaptive execution.
    """
    if total <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    tasks = -(-total // ROWS_PER_TASK)
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys)
