"""Every job that has a SQL statement of its result is compared with DuckDB
running that statement over the same tables: the smallest scale, and the
small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from tests.oracle import compare, duckdb_rows, jobs_with_sql

JOBS = jobs_with_sql()
FOLDERS = ["sf0.001", "odd"]


def _ordered(sql: str) -> bool:
    return "ORDER BY" in sql.rsplit(")", 1)[-1]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_dir, folder, name):
    job, sql = JOBS[name]
    path = os.path.join(data_dir, folder)
    got = job(spark, path).collect()
    want = duckdb_rows(path, sql)
    assert compare(got, want, ordered=_ordered(sql)) is None, compare(got, want, ordered=_ordered(sql))
