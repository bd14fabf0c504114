"""Exact top-k search against brute force on vectors built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from itemsight.llm import topk_search

SCHEMA = "vec_id long, vector array<double>, score int, part string"


def brute_force(rows: dict[int, np.ndarray], queries: list[int], k: int) -> set[tuple]:
    found = set()
    for query in queries:
        scores = [(-int(rows[query] @ v), i) for i, v in rows.items() if i != query and len(v) == len(rows[query])]
        found |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])}
    return found


@pytest.mark.parametrize("block", [7, 64, 4096])
def test_highest_products_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", block)
    monkeypatch.setattr(topk_search, "PART_ROWS", 150)
    monkeypatch.setattr(topk_search, "PACK_QUERIES", 20)
    rng = np.random.default_rng(5)
    rows = {i: rng.integers(-200, 200, 12).astype(float) for i in range(400)}
    rows |= {i: rows[3] for i in range(400, 480)}  # many equal scores
    rows |= {480: np.zeros(12), 500: np.array([1.0, 2.0]), 501: np.array([3.0, -1.0])}
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    table = [(i, v.tolist(), 1, "x") for i, v in rows.items()] + [(600 + 10 * i, v, 1, None) for i, v in enumerate(odd)]
    table += [(7, rows[7].tolist(), 2, None), (None, rows[7].tolist(), 2, None)]
    found = topk_search.highest_products(spark.createDataFrame(table, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == sorted(brute_force(rows, [i for i in rows if i % 10 == 0], 5))


def test_few_or_no_rows(spark):
    one = spark.createDataFrame([(0, [1.0], 0, "")], SCHEMA)
    assert topk_search.highest_products(one, F.lit(True)).count() == 0
    assert topk_search.highest_products(one.where("false"), F.lit(True)).count() == 0
    two = one.union(spark.createDataFrame([(1, [-2.0], 0, "")], SCHEMA))
    assert {tuple(r) for r in topk_search.highest_products(two, F.lit(True)).collect()} == {(0, 1, 1, -2), (1, 1, 0, -2)}


def test_embedding_table(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").collect()
    valid = {r["vec_id"]: r["embedding"] for r in table if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"])}
    rows = {i: np.floor(256 * np.array(v, float)) for i, v in valid.items()}
    found = topk_search.embedding_products(spark, f"{data_dir}/odd").collect()
    assert {tuple(r) for r in found} == brute_force(rows, [i for i in rows if i % 50 == 0], 5)
