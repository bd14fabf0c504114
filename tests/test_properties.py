"""Properties on seeded random inputs built in the tests: the miner and the
support counter equal brute force, results do not depend on partitioning,
and helpers agree with plain Python."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from itemsight.functions.numbers import shortest_decimal
from itemsight.operators import generators as gen
from itemsight.operators import joins, mining
from itemsight.operators.approximate import sample_rate_for_itemsets, sketch_size
from itemsight.operators.ranking import global_rank


def _baskets(seed: int, n: int = 60, items: int = 9):
    rng = random.Random(seed)
    rows = []
    for t in range(n):
        size = rng.randint(0, 6)
        rows.append((f"t{t}", sorted(rng.sample(range(1, items + 1), size)), rng.randint(1, 3), rng.choice("ab")))
    return rows


def _brute(rows, min_support, max_size, weighted=True, group=None):
    out = {}
    groups = sorted({r[3] for r in rows}) if group else [None]
    for g in groups:
        sel = [r for r in rows if g is None or r[3] == g]
        sel = [r for r in sel if r[1]]
        n = sum(r[2] if weighted else 1 for r in sel)
        counts = Counter()
        for _, items, w, _ in sel:
            for k in range(1, (max_size or len(items)) + 1):
                for combo in itertools.combinations(items, k):
                    counts[combo] += w if weighted else 1
        for combo, c in counts.items():
            if c >= n * min_support:
                out[(g, combo)] = c
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("max_size", [2, 4, None])
def test_miner_equals_brute_force(spark, seed, max_size):
    rows = _baskets(seed)
    pairs = spark.createDataFrame([(t, i) for t, items, _, _ in rows for i in items], "tid string, item int")
    weights = spark.createDataFrame([(t, w) for t, _, w, _ in rows], "tid string, weight int")
    got = mining.frequent_itemsets(pairs, tid="tid", item="item", min_support=0.2, max_size=max_size, weights=weights)
    assert {(None, tuple(r["items"])): r.support for r in got.collect()} == _brute(rows, 0.2, max_size)
    # unweighted, on a different partitioning of the same pairs
    got = mining.frequent_itemsets(pairs.repartition(7), tid="tid", item="item", min_support=0.2, max_size=max_size)
    assert {(None, tuple(r["items"])): r.support for r in got.collect()} == _brute(rows, 0.2, max_size, weighted=False)


def test_miner_with_more_frequent_items_than_a_literal_may_hold(spark, monkeypatch):
    monkeypatch.setattr(mining, "BROADCAST_ITEMS", 2)
    rows = _baskets(6)
    pairs = spark.createDataFrame([(t, i) for t, items, _, _ in rows for i in items], "tid string, item int")
    weights = spark.createDataFrame([(t, w) for t, _, w, _ in rows], "tid string, weight int")
    got = mining.frequent_itemsets(pairs, tid="tid", item="item", min_support=0.2, max_size=3, weights=weights)
    assert {(None, tuple(r["items"])): r.support for r in got.collect()} == _brute(rows, 0.2, 3)


def test_grouped_miner_equals_brute_force(spark):
    rows = _baskets(5, n=80)
    pairs = spark.createDataFrame([(t, i) for t, items, _, _ in rows for i in items], "tid string, item int")
    weights = spark.createDataFrame([(g, t, w) for t, _, w, g in rows], "grp string, tid string, weight int")
    got = mining.frequent_itemsets(pairs, tid="tid", item="item", min_support=0.25, max_size=3,
                                   weights=weights, group_by=["grp"])
    assert {(r.grp, tuple(r["items"])): r.support for r in got.collect()} == _brute(rows, 0.25, 3, group=True)


def test_every_subset_of_a_frequent_set_is_frequent(spark):
    rows = _baskets(8, n=100)
    pairs = spark.createDataFrame([(t, i) for t, items, _, _ in rows for i in items], "tid string, item int")
    found = {tuple(r["items"]) for r in mining.frequent_itemsets(pairs, tid="tid", item="item",
                                                                  min_support=0.1).collect()}
    for s in found:
        for k in range(1, len(s)):
            for sub in itertools.combinations(s, k):
                assert sub in found


def test_count_support_equals_brute_force(spark):
    rows = _baskets(11, n=50)
    tx = spark.createDataFrame([(t, items) for t, items, _, _ in rows], "patient_id string, items array<int>")
    rng = random.Random(4)
    cands = [sorted(rng.sample(range(1, 11), rng.randint(1, 4))) for _ in range(40)]
    cdf = spark.createDataFrame([(c,) for c in cands], "items array<int>")
    got = {tuple(r["items"]): r.support for r in mining.count_support(cdf, tx).collect()}
    want = {tuple(c): sum(1 for _, items, _, _ in rows if set(c) <= set(items)) for c in cands}
    assert got == want


def test_subsets_match_combinations(spark):
    rows = _baskets(3, n=20)
    df = spark.createDataFrame([(t, items) for t, items, _, _ in rows], "patient_id string, items array<int>")
    got = Counter((r.patient_id, tuple(r.subset)) for r in gen.explode_subsets(df, 1, 3).collect())
    want = Counter((t, c) for t, items, _, _ in rows for k in (1, 2, 3) for c in itertools.combinations(items, k))
    assert got == want


def test_global_rank_matches_sorted(spark):
    rng = random.Random(9)
    data = [(rng.randint(0, 5), f"k{rng.randint(0, 50):03d}", i) for i in range(500)]
    df = spark.createDataFrame(data, "score int, name string, id int").repartition(5)
    ranked = global_rank(df, [("score", True), ("name", False), ("id", False)])
    got = sorted((r["rank"], r.id) for r in ranked.collect())
    order = sorted(data, key=lambda r: (-r[0], r[1], r[2]))
    assert got == [(i + 1, r[2]) for i, r in enumerate(order)]


def test_shortest_decimal_round_trips(spark):
    rng = np.random.default_rng(7)
    doubles = [float(x) for x in rng.uniform(0.001, 5.0, 200)] + [4.0, 3.0625, 0.5, 1e-3, 123456789.25]
    floats = [float(np.float32(x)) for x in rng.uniform(0.001, 5.0, 200)] + [2 / 3, 0.75, 1.0]
    df = spark.createDataFrame([(d, f) for d, f in zip(doubles, floats + [1.0] * (len(doubles) - len(floats)))],
                               "d double, f double")
    rows = df.select("d", "f", shortest_decimal("d").alias("ds"),
                     shortest_decimal("f", float32=True).alias("fs")).collect()
    for r in rows:
        want_d = np.format_float_positional(r.d, unique=True, trim="0")
        want_f = np.format_float_positional(np.float32(r.f), unique=True, trim="0")
        assert r.ds == want_d, (r.d, r.ds, want_d)
        assert r.fs == want_f, (r.f, r.fs, want_f)


def test_sketch_size_covers_eps():
    for eps in (0.2, 0.05, 0.001):
        size = sketch_size(eps)
        assert 3.5 / size <= eps and size & (size - 1) == 0
    with pytest.raises(ValueError):
        sketch_size(1e-6)


def test_sample_rate_is_one_when_population_small():
    assert sample_rate_for_itemsets(10_000, 2, 20_000, 4, 0.01, 0.01) == 1.0
    assert sample_rate_for_itemsets(10**10, 2, 20_000, 4, 0.01, 0.01) < 0.01


def test_miner_on_empty_input(spark):
    pairs = spark.createDataFrame([], "tid string, item int")
    assert mining.frequent_itemsets(pairs, tid="tid", item="item", min_support=0.3, max_size=3).count() == 0
    weights = spark.createDataFrame([], "grp string, tid string, weight int")
    grouped = mining.frequent_itemsets(pairs, tid="tid", item="item", min_support=0.3, max_size=3,
                                       weights=weights, group_by=["grp"])
    assert grouped.count() == 0


@pytest.fixture()
def small_parts_stay_apart(spark):
    """Spark merges small partitions, as all are in tests; here it must not."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_copies_of_a_basket_are_spread(spark, small_parts_stay_apart):
    cohort = spark.createDataFrame([("hot",)] * 20_000 + [("a",), ("a",), ("none",)], "patient_id string")
    baskets = spark.createDataFrame([("hot", [1, 2]), ("a", [3]), ("b", [4])], "patient_id string, items array<int>")
    got = joins.join_cohort_baskets(cohort, baskets)
    assert Counter((r.patient_id, tuple(r["items"])) for r in got.collect()) == {("hot", (1, 2)): 20_000, ("a", (3,)): 2}
    assert got.where("patient_id = 'hot'").groupBy(F.spark_partition_id()).count().count() > 1


def test_subsets_of_one_basket_come_from_many_tasks(spark, small_parts_stay_apart):
    basket = spark.createDataFrame([("p", list(range(60)))], "patient_id string, items array<int>")
    got = gen.explode_subsets(basket, 2, 3)
    assert got.distinct().count() == got.count() == 60 * 59 // 2 + 60 * 59 * 58 // 6
    assert got.where("size(subset) = 3").groupBy(F.spark_partition_id()).count().count() > 1
