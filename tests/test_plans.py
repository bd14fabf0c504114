"""Plan checks: the headline jobs run without Python in the row path,
without nested-loop or cartesian joins, and with filters and column
pruning pushed into the Parquet scans."""

from __future__ import annotations

import os

import pytest

from itemsight.plans import cohort, movies, rules

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PAIRWISE_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [cohort.cohort_marker_counts, rules.association_rules, cohort.order_by_count,
                                 movies.genre_average_rating, movies.genre_top_movies,
                                 cohort.join_disease_expression, movies.genre_rating_stats,
                                 movies.approx_genre_top_movies])
def test_no_python_or_pairwise_join(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    for node in PYTHON_NODES + PAIRWISE_JOINS:
        assert node not in plan, node


def test_marker_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(cohort.cohort_marker_counts(spark, os.path.join(data_dir, "sf0.001")))
    assert "EqualTo(gene_id,42)" in plan
    assert "GreaterThan(expression_value,1250000.0)" in plan
    assert "ReadSchema: struct<patient_id:string,diseases:string,response:string>" in plan


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    plan = _plan(movies.top_k_per_group(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan
    assert "ReadSchema: struct<movie_id:bigint>" in plan


def test_no_job_runs_python_on_executors(spark, data_dir):
    """Every job of the plans modules, planned over the smallest tables."""
    import inspect

    from itemsight.plans import genesets

    folder = os.path.join(data_dir, "sf0.001")
    for module in (cohort, genesets, movies, rules):
        for name, job in vars(module).items():
            if not inspect.isfunction(job) or job.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(job).parameters)[:2] != ["spark", "folder"] or name.startswith("write"):
                continue
            plan = _plan(job(spark, folder))
            for node in PYTHON_NODES:
                assert node not in plan, (name, node)


def test_genre_average_reads_only_needed_rating_columns(spark, data_dir):
    plan = _plan(movies.genre_average_rating(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "ReadSchema: struct<movie_id:bigint,genres:string>" in plan
    assert "partial_sum" in plan  # per-movie sums are combined before the shuffle
