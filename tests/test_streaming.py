"""Streaming staging: out-of-order arrival, superseded exports, repeats and restarts."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from example_month import EXPORTS, HEADER, PERIOD, ROWS, example_inputs
from leasetally.operators import counts, staging
from leasetally.sources.tables import SCHEMAS, BillingInputs
from leasetally.streaming.staging_stream import (
    STAGED,
    STORED,
    StagingSink,
    read_stream_counts,
    read_stream_staged,
    start_staging_stream,
    table_stream,
)

EXPORT_TYPE = pa.schema(
    [
        ("export_id", pa.int64()),
        ("path", pa.string()),
        ("modified", pa.timestamp("us")),
        ("title", pa.string()),
        ("header", pa.list_(pa.string())),
    ]
)
ROW_TYPE = pa.schema(
    [
        ("export_id", pa.int64()),
        ("row_no", pa.int64()),
        ("contract_id", pa.string()),
        ("contract_name", pa.string()),
        ("lease_status", pa.string()),
        ("region", pa.string()),
    ]
)

# A second, newer export of client ``pair`` with other rows; the first one's rows come last.
NEWER_PAIR = (5, "in/pair-2.xlsx", datetime(2024, 3, 2, 9), "Lease Count pair.xlsx", HEADER)
NEWER_PAIR_ROWS = [(5, 1, "90001", "Store P", "Open", None), (5, 2, "11009", "Store Q", "Open", None)]

# Arrival order, one file per micro-batch: rows of ``globe`` before its manifest row,
# the newer ``pair`` export before the older one's rows, and a repeated row.
MANIFEST_FILES = [[EXPORTS[0]], [EXPORTS[2], EXPORTS[3], NEWER_PAIR], [EXPORTS[1]]]
ROW_FILES = [
    [r for r in ROWS if r[0] == 3],
    [r for r in ROWS if r[0] in (1, 4)] + NEWER_PAIR_ROWS,
    [r for r in ROWS if r[0] == 2] + [ROWS[0]],
]


def _write(folder, k, rows, schema):
    os.makedirs(folder, exist_ok=True)
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: list(c) for f, c in zip(schema, columns)}, schema=schema)
    pq.write_table(table, os.path.join(folder, f"{k:03d}.parquet"))


def _expected(spark):
    base = example_inputs(spark)
    inputs = BillingInputs(
        exports=base.exports.unionByName(spark.createDataFrame([NEWER_PAIR], SCHEMAS["lease_exports"])),
        rows=base.rows.unionByName(spark.createDataFrame(NEWER_PAIR_ROWS, SCHEMAS["lease_rows"])),
        names=None,
        items=None,
        prices=None,
        history=None,
        rules=base.rules,
        regional=base.regional,
    )
    staged = staging.staged_rows(inputs, PERIOD)
    return (
        sorted(staging.stage_leases(inputs, PERIOD).collect()),
        sorted(counts.count_by_status(counts.lease_tally(staged, base.regional)).collect()),
    )


def _run(spark, src, state):
    base = example_inputs(spark)
    manifest = table_stream(spark, os.path.join(src, "exports"), SCHEMAS["lease_exports"], 1)
    rows = table_stream(spark, os.path.join(src, "rows"), SCHEMAS["lease_rows"], 1)
    query = start_staging_stream(manifest, rows, base.rules, base.regional, PERIOD, state)
    query.awaitTermination()
    return query


def test_stream_equals_batch_staging_with_restart(spark, tmp_path):
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    want_staged, want_counts = _expected(spark)

    # First run sees only the first two files of each stream, then stops.
    for k in range(2):
        _write(os.path.join(src, "exports"), k, MANIFEST_FILES[k], EXPORT_TYPE)
        _write(os.path.join(src, "rows"), k, ROW_FILES[k], ROW_TYPE)
    first = _run(spark, src, state)
    assert first.lastProgress is not None
    partial = read_stream_staged(spark, state).collect()
    # The newer pair export is kept; none of the older one's rows are staged.
    assert not [r for r in partial if r["export_id"] == 2]
    assert {r["export_id"] for r in partial if r["client_key"] == "pair_a"} == {5}

    # The rest arrives; a restart on the same checkpoint picks up only the new files.
    _write(os.path.join(src, "exports"), 2, MANIFEST_FILES[2], EXPORT_TYPE)
    _write(os.path.join(src, "rows"), 2, ROW_FILES[2], ROW_TYPE)
    _run(spark, src, state)
    assert sorted(read_stream_staged(spark, state).collect()) == want_staged
    assert sorted(read_stream_counts(spark, state).collect()) == want_counts


def test_stream_replaces_superseded_rows(spark, tmp_path):
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    older = [EXPORTS[1]]
    older_rows = [r for r in ROWS if r[0] == 2]
    _write(os.path.join(src, "exports"), 0, older, EXPORT_TYPE)
    _write(os.path.join(src, "rows"), 0, older_rows, ROW_TYPE)
    _run(spark, src, state)
    assert {r["export_id"] for r in read_stream_staged(spark, state).collect()} == {2}
    # A newer export of the same client with no rows at all still removes the older rows.
    empty_newer = (6, "in/pair-3.xlsx", datetime(2024, 3, 3), "Lease Count pair.xlsx", HEADER)
    _write(os.path.join(src, "exports"), 1, [empty_newer], EXPORT_TYPE)
    _write(os.path.join(src, "rows"), 1, [], ROW_TYPE)
    _run(spark, src, state)
    assert read_stream_staged(spark, state).collect() == []
    assert read_stream_counts(spark, state).collect() == []


def test_a_batch_stages_its_own_rows_only(spark, tmp_path):
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    _write(os.path.join(src, "exports"), 0, EXPORTS, EXPORT_TYPE)
    _write(os.path.join(src, "rows"), 0, [r for r in ROWS if r[:2] != (1, 5)], ROW_TYPE)
    _run(spark, src, state)
    # One more row of a client that has others, and a repeat of one of those.
    _write(os.path.join(src, "rows"), 1, [ROWS[4], ROWS[0]], ROW_TYPE)
    _run(spark, src, state)
    stored = spark.read.schema(f"{STORED[STAGED]}, batch bigint").parquet(os.path.join(state, STAGED))
    last = stored.where("batch > 0").select("export_id", "row_no").distinct().collect()
    assert [tuple(r) for r in last] == [(1, 5)]
    assert sorted(read_stream_staged(spark, state).collect()) == sorted(staging.stage_leases(example_inputs(spark), PERIOD).collect())


def test_rows_without_any_manifest_stage_nothing(spark, tmp_path):
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    _write(os.path.join(src, "exports"), 0, [], EXPORT_TYPE)
    _write(os.path.join(src, "rows"), 0, ROWS, ROW_TYPE)
    _run(spark, src, state)
    assert read_stream_staged(spark, state).collect() == [] and read_stream_counts(spark, state).collect() == []


def test_a_batch_that_stopped_midway_counts_once(spark, tmp_path, monkeypatch):
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    _write(os.path.join(src, "exports"), 0, EXPORTS, EXPORT_TYPE)
    _write(os.path.join(src, "rows"), 0, ROWS, ROW_TYPE)
    sink = StagingSink.__call__

    def stopped(self, batch, batch_id):
        sink(self, batch, batch_id)
        raise RuntimeError("stopped after its writes")

    monkeypatch.setattr(StagingSink, "__call__", stopped)
    with pytest.raises(StreamingQueryException):
        _run(spark, src, state)
    monkeypatch.undo()
    _run(spark, src, state)
    assert sorted(read_stream_staged(spark, state).collect()) == sorted(staging.stage_leases(example_inputs(spark), PERIOD).collect())
