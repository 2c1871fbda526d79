"""Every query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

from collections import Counter

import os

import duckdb
import pytest

from conftest import data_dir
from leasetally.plans import queries
from leasetally.plans.reference import INPUT_TABLES, reference_names, reference_sql
from leasetally.streaming import staging_stream

SCALES = ("sf0.01", "odd")


def query_function(name):
    return getattr(queries, name, None) or getattr(staging_stream, name)


def _normal(value):
    if isinstance(value, list):
        return tuple(_normal(v) for v in value)
    return value


def _bag(rows):
    return Counter(tuple(_normal(v) for v in row) for row in rows)


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    tables = data_dir(request.param)
    if not os.path.isdir(tables):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    yield tables, con
    con.close()


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference(spark, scale, name):
    tables, con = scale
    got = _bag(query_function(name)(spark, tables).collect())
    want = _bag(con.execute(reference_sql(name)).fetchall())
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])


def test_approx_distinct_within_tolerance(spark, scale):
    tables, con = scale
    got = {r["client_key"]: r for r in queries.approx_distinct_contracts(spark, tables).collect()}
    exact = dict(
        con.execute(
            reference_sql("stage_leases").replace(
                "SELECT period, kind, client_key, export_id, row_no, contract_id, contract_name,"
                " lease_status, region\nFROM staged",
                "SELECT client_key, count(DISTINCT contract_id) FROM staged WHERE kind = 'lease'"
                " GROUP BY client_key HAVING count(contract_id) > 0",
            )
        ).fetchall()
    )
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key]["approx_contracts"] - n) <= 0.05 * n
