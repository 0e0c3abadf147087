"""Each job with reference SQL returns the same rows as DuckDB running that SQL over the raw tables."""

from __future__ import annotations

import duckdb
import pytest

from compare import same_rows
from table_folders import data_dir
from releaselab.plans import queries
from releaselab.sql import reference_sql
from releaselab.sources.raw import RAW_SCHEMAS

SQL = reference_sql()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    folder = data_dir(request.param)
    con = duckdb.connect()
    for name in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, scale, name):
    folder, con = scale
    got = getattr(queries, name)(spark, folder).toPandas()
    expected = con.execute(SQL[name]).df()
    assert list(got.columns) == list(expected.columns)
    ok, why = same_rows(got, expected)
    assert ok, why
