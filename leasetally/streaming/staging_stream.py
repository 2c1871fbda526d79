"""Staging lease exports continuously, as manifest rows and sheet rows arrive.

One streaming query reads the manifest and the sheet rows as two file streams and unions
them. Repeats, which may arrive at any time, are dropped by keyed state in the query's
checkpoint. What is left of a micro-batch (``foreachBatch``) is staged by export:

1. Sheet rows whose manifest row is known are routed and stored, with their number per
   export, billed client and status. Nothing that arrived earlier is read for that.
2. Rows that come before their manifest row wait, and are staged in the batch that brings it.

Which exports count is decided when the results are read: those that are the newest of their
client and kind by then. A newer export so takes back the rows and counts of the one it
replaces, however large, without touching them.

Every attempt at a batch writes folders of its own and then a commit record. Only the last
attempt with a record counts, so a stop at any point neither loses nor repeats rows. A restart
resumes from the checkpoint.
"""

from __future__ import annotations

import os
import time
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasetally.operators import counts, exports, staging
from leasetally.operators.joins import bounded_broadcast
from leasetally.plans.month import resolve_month
from leasetally.session import output_root
from leasetally.sources import sinks
from leasetally.sources.months import path_exists
from leasetally.sources.tables import SCHEMAS, BillingInputs, load_inputs, table_path

MANIFEST = "manifest"
WAITING = "waiting_rows"
STAGED = "staged"
COUNTS = "status_counts"
COMMITS = "commits"
CHECKPOINT = "checkpoint"
STORED = {
    MANIFEST: SCHEMAS["lease_exports"],
    WAITING: SCHEMAS["lease_rows"],
    STAGED: (
        "period date, kind string, client_key string, export_id bigint, row_no bigint, contract_id string, "
        "contract_name string, lease_status string, region string, source_key string, reject_reason string"
    ),
    COUNTS: "export_id bigint, client_key string, lease_status string, quantity bigint",
}


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def table_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream of a Parquet table given as a folder of parts or as one file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_folder(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def arrivals(manifest: DataFrame, rows: DataFrame) -> DataFrame:
    """Both streams as one, each record once: an ``export`` or a ``row``, the other null.

    The keys seen are the query's state. They are kept for the whole month, since a repeat may
    come at any time.
    """
    as_exports = manifest.select("export_id", F.lit(None).cast("bigint").alias("row_no"), F.struct(*manifest.columns).alias("export"))
    as_rows = rows.select("export_id", "row_no", F.struct(*rows.columns).alias("row"))
    return as_exports.unionByName(as_rows, allowMissingColumns=True).dropDuplicates(["export_id", "row_no"])


class StreamState:
    """The stored results of all batches, by attempt."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def write(self, df: DataFrame, name: str, batch: int, attempt: str) -> DataFrame:
        """Stores one attempt's part of a table and returns a read of it."""
        path = os.path.join(self.folder, name, f"batch={batch}", f"attempt={attempt}")
        df.write.parquet(path)
        return self.spark.read.schema(STORED[name]).parquet(path)

    def commit(self, batch: int, attempt: str) -> None:
        record = self.spark.createDataFrame([(batch, attempt)], "batch bigint, attempt string")
        record.coalesce(1).write.mode("append").parquet(os.path.join(self.folder, COMMITS))

    def read(self, name: str) -> DataFrame:
        """A table's rows from the last finished attempt at every batch."""
        if not path_exists(self.spark, os.path.join(self.folder, COMMITS)):
            return self.spark.createDataFrame([], STORED[name])
        commits = self.spark.read.schema("batch bigint, attempt string").parquet(os.path.join(self.folder, COMMITS))
        counted = commits.groupBy("batch").agg(F.max("attempt").alias("attempt"))
        stored = self.spark.read.schema(f"{STORED[name]}, batch bigint, attempt string").parquet(os.path.join(self.folder, name))
        return stored.join(bounded_broadcast(counted), ["batch", "attempt"], "left_semi").drop("batch", "attempt")

    def kept_exports(self) -> DataFrame:
        """Ids of the exports that are the newest of their client and kind so far."""
        return bounded_broadcast(exports.kept_exports(self.read(MANIFEST)).select("export_id"))


class StagingSink:
    """The ``foreachBatch`` function of the staging stream, bound to its state folder."""

    def __init__(self, state_dir: str, rules: DataFrame, regional: DataFrame, period: date):
        self.state_dir = state_dir
        self.inputs = BillingInputs(None, None, None, None, None, None, rules, regional)
        self.period = period

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        state, attempt = StreamState(batch.sparkSession, self.state_dir), f"{time.time_ns():020d}"
        earlier, waiting = state.read(MANIFEST), state.read(WAITING)

        # Both kinds come from the same stateful source, so it is evaluated once for both.
        arrived = batch.persist()
        try:
            new = state.write(arrived.where("export is not null").select("export.*"), MANIFEST, batch_id, attempt)
            rows = arrived.where("row is not null").select("row.*")
            manifest = earlier.unionByName(new)
            state.write(rows.join(manifest, "export_id", "left_anti"), WAITING, batch_id, attempt)
            rows = rows.unionByName(waiting.join(new, "export_id", "left_semi"))
            known = exports.reject_reason(exports.accepted_exports(manifest), self.inputs.regional)
            staged = staging.staged_rows(
                replace(self.inputs, rows=rows), self.period,
                exports=known.select("export_id", "client_key", "kind", "reject_reason"))
            staged = state.write(staged, STAGED, batch_id, attempt)
        finally:
            arrived.unpersist()
        by_status = counts.countable_leases(staged, self.inputs.regional).where("domestic_regions is null and lease_status is not null")
        state.write(
            by_status.groupBy("export_id", "client_key", "lease_status").agg(F.count(F.lit(1)).alias("quantity")),
            COUNTS, batch_id, attempt)
        state.commit(batch_id, attempt)


def start_staging_stream(
    manifest_stream: DataFrame,
    rows_stream: DataFrame,
    rules: DataFrame,
    regional: DataFrame,
    period: date,
    state_dir: str,
    available_now: bool = True,
):
    """Starts the staging stream; its state and checkpoint live under ``state_dir``."""
    writer = (
        arrivals(manifest_stream, rows_stream)
        .writeStream.foreachBatch(StagingSink(state_dir, rules, regional, period))
        .option("checkpointLocation", os.path.join(state_dir, CHECKPOINT))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_staged(spark: SparkSession, state_dir: str) -> DataFrame:
    """The staged rows so far, in the staged-table layout."""
    state = StreamState(spark, state_dir)
    return state.read(STAGED).join(state.kept_exports(), "export_id", "left_semi").select(*staging.STAGED_COLUMNS)


def read_stream_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Running lease counts per billed client and status."""
    state = StreamState(spark, state_dir)
    return (
        state.read(COUNTS).join(state.kept_exports(), "export_id", "left_semi")
        .groupBy("client_key", "lease_status")
        .agg(F.sum("quantity").alias("quantity"))
    )


def _run_over_tables(spark: SparkSession, tables_dir: str) -> str:
    inputs = load_inputs(spark, tables_dir)
    state_dir = os.path.join(output_root(spark), "streams", sinks.run_scoped_name("staging"))
    streams = (table_stream(spark, table_path(tables_dir, name), SCHEMAS[name]) for name in ("lease_exports", "lease_rows"))
    query = start_staging_stream(*streams, inputs.rules, inputs.regional, resolve_month(spark).period, state_dir)
    query.awaitTermination()
    return state_dir


def stream_stage_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the month's manifest and sheet rows through staging; returns the staged table."""
    return read_stream_staged(spark, _run_over_tables(spark, tables_dir))


def stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the month's exports and returns the running counts once all have arrived."""
    return read_stream_counts(spark, _run_over_tables(spark, tables_dir))
