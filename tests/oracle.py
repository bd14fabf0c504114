"""Run a job and its SQL statement (DuckDB) over the same folder of tables
and compare the results as multisets, optionally also in order."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from itemsight.plans import cohort, genesets, movies, rules
from itemsight.sources.tables import SCHEMAS, table_path

PLAN_MODULES = (cohort, genesets, movies, rules)


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


def jobs_with_sql() -> dict[str, tuple]:
    """``name -> (job, sql)`` for every job that has a ``NAME_SQL`` text."""
    found = {}
    for module in PLAN_MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str):
                job_name = name[: -len("_SQL")].lower()
                job = getattr(module, job_name, None)
                if callable(job):
                    found[job_name] = (job, value)
    return found


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normalize(value):
    """Comparable, hashable form: arrays and structs become tuples, floats
    are rounded to 9 significant digits."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    return value


def compare(spark_rows, sql_rows, ordered: bool = False) -> str | None:
    """None when equal, else a short description of the difference."""
    a = [normalize(tuple(r)) for r in spark_rows]
    b = [normalize(tuple(r)) for r in sql_rows]
    ca, cb = Counter(a), Counter(b)
    if ca != cb:
        only_a = list((ca - cb).elements())[:5]
        only_b = list((cb - ca).elements())[:5]
        return f"rows differ: {len(a)} vs {len(b)}; only job: {only_a}; only sql: {only_b}"
    if ordered and a != b:
        return "same rows, different order"
    return None
