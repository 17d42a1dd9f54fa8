"""Every job with a DuckDB statement of its result must match it row for row."""

import os

import pytest

from compare import diff, duck, duck_rows, same_rows, spark_rows
from sensorq import duckdb_sql, jobs

ROOTS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=ROOTS)
def tables(request, data_root):
    root = os.path.join(data_root, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no tables under {root}")
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(duckdb_sql.BY_JOB))
def test_job_matches_sql(spark, tables, name):
    root, con = tables
    cols, got = spark_rows(getattr(jobs, name)(spark, root))
    want = duck_rows(con, duckdb_sql.BY_JOB[name], cols)
    if name == "sort_by_time":
        key = lambda r: (r[0], r[3] is not None, r[3], r[2], r[1])
        assert [key(r) for r in got] == [key(r) for r in want]
    assert same_rows(got, want), diff(got, want)
