"""Vector operators against brute force on vectors built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from itemsight.llm.ann_forest import nearest_neighbours
from itemsight.llm.embedding_dedup import embedding_duplicates, window_collisions

SCHEMA = "vec_id long, embedding array<float>, score int, rank int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 16))
    points = (centres[rng.integers(0, 60, 900)] + 0.12 * rng.standard_normal((900, 16))).astype(np.float32)
    points[100:180] = points[100]  # a group of equal vectors
    return points


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows = [(i, v.tolist(), 1, None) for i, v in enumerate(vectors)] + [(1000 + i, v, 1, None) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_neighbours(spark, table, vectors):
    points, hits = vectors.astype(float), 0
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=5, leaf=100).collect()
    for query in range(0, 900, 50):
        distances = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distances[query] = np.inf
        best = np.lexsort((np.arange(900), distances))[:5]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r["score"] for r in own], distances[[r["vec_id"] for r in own]], atol=1e-12)
        hits += len({r["vec_id"] for r in own} & set(best.tolist()))
    assert len(found) == 90 and hits >= 81
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_neighbours_have_the_length_of_the_query(spark):
    rows = [(i, [float(i), 1.0, 2.0]) for i in range(20)] + [(i, [float(i), 1.0]) for i in range(20, 25)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id").isin(0, 20), k=2).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found) == [(0, 1, 1), (0, 2, 2), (20, 1, 21), (20, 2, 22)]


def test_collisions_equal_all_differences():
    projected = np.random.default_rng(5).standard_normal((70, 12))
    projected[10:20] = projected[10]
    near = np.abs(projected[:, None] - projected) <= 0.4
    assert (window_collisions(projected, 0.4) == np.triu(near.sum(axis=2), 1)).all()


@pytest.mark.parametrize("group", [800, 60])
def test_duplicates(spark, table, vectors, group):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    component = np.arange(900)
    for _ in range(20):
        component = np.array([component[linked[i]].min() for i in range(900)])
    found = {r["vec_id"]: r for r in embedding_duplicates(table, group=group).collect()}
    assert len(found) == 905 and all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(1000, 1005))
    links = np.array([found[i]["n_links"] for i in range(900)])
    assert (links <= linked.sum(axis=1) - 1).all() and links.sum() >= 0.98 * (linked.sum() - 900)
    assert np.mean([found[i]["component_id"] == component[i] for i in range(900)]) >= 0.98
    assert embedding_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
