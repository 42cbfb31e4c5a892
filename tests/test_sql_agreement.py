"""Each job with DuckDB SQL in ``airstate.sql`` returns the same rows as that
SQL over the same tables (the sample tables and the table copy with nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from airstate import jobs, sql
from compare import diff, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql(spark, name, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    cols, expected = duckdb_rows(tables_dir, sql.load(name, **jobs.sql_params()))
    df = getattr(jobs, name)(spark, tables_dir)
    assert set(df.columns) == set(cols)
    got = [tuple(r) for r in df.select(*cols).collect()]
    problem = diff(got, expected)
    assert not problem, problem
