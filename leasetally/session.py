"""Spark session settings and the shared output folder of billing jobs.

Jobs write their tables under one output root. It comes from the ``spark.leasetally.outputDir``
setting, or else from a ``leasetally`` folder inside the cluster's checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach. A session in local mode with
neither setting gets a new temporary folder of its own, recorded in the session so that every
job of the session uses it; on a cluster one of the settings is required.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.leasetally.outputDir"

# Settings every billing session needs: adaptive execution (runtime join choice, skew
# splitting, partition coalescing), a fixed time zone, and no web UI.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra) -> SparkSession:
    """A session for running the jobs on one machine."""
    builder = SparkSession.builder.master(master).appName("leasetally")
    for key, value in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get("spark.checkpoint.dir", None)


def output_root(spark: SparkSession) -> str:
    """Where billing jobs write their tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    base = checkpoint_dir(spark)
    if base:
        return os.path.join(base, "leasetally")
    if spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so a folder of its own is shared by all of them.
        local = tempfile.mkdtemp(prefix="leasetally-")
        spark.conf.set(OUTPUT_DIR_CONF, local)
        return local
    raise RuntimeError(
        f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder all executors share"
    )
