"""Shared fixtures: one local Spark session and the folder holding the test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    out = tmp_path_factory.mktemp("leasetally-out")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("leasetally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.leasetally.outputDir", str(out))
        .config("spark.leasetally.asOf", "2027-01-04")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture()
def fresh_output(spark, tmp_path):
    """Points the jobs at a folder of this test only."""
    previous = spark.conf.get("spark.leasetally.outputDir")
    spark.conf.set("spark.leasetally.outputDir", str(tmp_path / "out"))
    yield str(tmp_path / "out")
    spark.conf.set("spark.leasetally.outputDir", previous)
