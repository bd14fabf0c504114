"""Single-operator edge cases on tiny DataFrames built in the tests.

Ids, genes and padded or repeated lines below are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from itemsight.functions.itemsets import contains_all, subsets_between
from itemsight.operators import aggregations as agg
from itemsight.operators import generators as gen
from itemsight.operators import mining, rules
from itemsight.plans import cohort, genesets
from tests.test_golden_files import EXPRESSION, PATIENTS, _lines
from itemsight.sources import readers


def _inputs(spark, scratch, expression=EXPRESSION, patients=PATIENTS):
    return (readers.parse_expression_lines(_lines(spark, scratch, "e.txt", expression)),
            readers.parse_patient_lines(_lines(spark, scratch, "p.txt", patients)))


def test_padded_id_joins(spark, scratch):
    expr, pats = _inputs(spark, scratch, patients=PATIENTS.replace("\np1,", "\n p1\t,"))
    counts = {r.disease: r["count"] for r in cohort.marker_counts(expr, pats).collect()}
    assert counts["breast-cancer"] == 3
    sets = {tuple(r["items"]): r.support for r in genesets.mine_gene_sets(expr, pats).collect()}
    assert sets[(42,)] == 5


def test_repeated_measurement_counts_again(spark, scratch):
    expr, pats = _inputs(spark, scratch, expression=EXPRESSION + "p3,42,1600000\n")
    counts = {r.disease: r["count"] for r in cohort.marker_counts(expr, pats).collect()}
    assert counts["lymphoma"] == 2


def test_repeated_metadata_repeats_transactions(spark, scratch):
    expr, pats = _inputs(spark, scratch, patients=PATIENTS + "p1,x,x,x,breast-cancer diabetes,x\n")
    weights = genesets.cohort_weights(pats)
    with_basket = weights.join(genesets.overexpressed_pairs(expr).select("patient_id").distinct(), "patient_id", "left_semi")
    assert with_basket.agg(F.sum("weight")).first()[0] == 7


def test_size_cap(spark, scratch):
    expr, pats = _inputs(spark, scratch)
    assert genesets.mine_gene_sets(expr, pats, 0.3, 1).count() == 4
    assert genesets.mine_gene_sets(expr, pats, 0.3, 2).count() == 8


def test_inclusive_support(spark, scratch):
    expr, pats = _inputs(spark, scratch)
    got = sorted(tuple(r["items"]) for r in genesets.mine_gene_sets(expr, pats, 0.5, 4).collect())
    assert got == [(7,), (7, 42), (42,)]


def test_sets_in_any_order_are_one(spark):
    df = spark.createDataFrame([([72, 73, 74],), ([8, 105, 240],), ([74, 72, 73],)], "items array<int>")
    got = sorted(tuple(r["items"]) for r in agg.distinct_itemsets(df).collect())
    assert got == [(8, 105, 240), (72, 73, 74)]


def test_missing_antecedent_gives_no_rule(spark):
    sets = spark.createDataFrame([(3, [1, 2]), (4, [1])], "support bigint, items array<int>")
    got = [(tuple(r.antecedent), tuple(r.consequent), round(r.confidence, 4))
           for r in rules.association_rules(sets, 0.6).collect()]
    assert got == [((1,), (2,), 0.75)]


def test_unseen_candidate_gets_zero(spark, scratch):
    expr, pats = _inputs(spark, scratch)
    cohort_rows = readers.cancer_pairs(pats).select("patient_id").distinct()
    tx = cohort_rows.join(genesets.patient_baskets(expr), "patient_id")
    cands = spark.createDataFrame([([9, 100],), ([7, 42],)], "items array<int>")
    got = {tuple(r["items"]): r.support for r in mining.count_support(cands, tx).collect()}
    assert got == {(9, 100): 0, (7, 42): 3}


def test_subsets_bounds(spark):
    df = spark.createDataFrame([("a", [1, 2, 3])], "patient_id string, items array<int>")
    assert gen.explode_subsets(df, 1, 2).count() == 6
    assert gen.explode_subsets(df, 0, 9).count() == 8
    assert gen.explode_subsets(df, 4, 5).count() == 0
    row = df.select(F.size(subsets_between("items", 1, 2)).alias("n")).first()
    assert row.n == 6


def test_pairwise_union_only(spark):
    sets = spark.createDataFrame([([1],)], "items array<int>")
    singles = spark.createDataFrame([(1,), (2,), (3,)], "item int")
    want = [(1,), (1, 2), (1, 3)]
    assert sorted(tuple(r["items"]) for r in mining.extend_itemsets(sets, singles).collect()) == want
    assert sorted(tuple(r["items"]) for r in mining.extend_itemsets_broadcast(sets, singles).collect()) == want


def test_contains_all(spark):
    df = spark.createDataFrame([([1, 2, 3], [1, 3]), ([1, 2], [3]), ([1], [])], "a array<int>, b array<int>")
    assert [r.c for r in df.select(contains_all("a", "b").alias("c")).collect()] == [True, False, True]


def test_subset_bounds_are_checked(spark):
    import pytest

    df = spark.createDataFrame([("a", [1, 2, 3])], "patient_id string, items array<int>")
    with pytest.raises(ValueError):
        gen.explode_subsets(df, 3, 2)
    with pytest.raises(ValueError):
        gen.explode_subsets(df, 1, None)
