"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves the vectors again and again at the median of their projection
on the line through two random ones.  A query walks all trees through one
priority queue ordered by how close it lies to the borders it did not cross,
and the vectors of the leaves it reaches are ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemsight.llm.common import read_table, store
from itemsight.llm.vectors import distinct_vectors, matrix, valid_vectors

#: Vectors that the trees are fitted on, at most; all vectors are indexed.
SAMPLE = 20_000
TREES = 8
#: Vectors per leaf that the depth aims at.
LEAF = 400
#: Recall that the number of visited leaves must reach on the sample.
RECALL = 0.97


class Forest:
    """Directions and borders of complete binary trees; node 1 is the root."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.depth, self.trees = depth, trees
        self.directions = np.zeros((trees, 2**depth, sample.shape[1]))
        self.borders = np.zeros((trees, 2**depth))
        for tree in range(trees):
            rows = {1: np.arange(len(sample))}
            for node in range(1, 2**depth):
                own = rows.pop(node)
                a, b = sample[rng.choice(own, 2)] if len(own) else (0, 0)
                direction = a - b + 1e-9 * rng.standard_normal(sample.shape[1])
                direction /= np.linalg.norm(direction)
                projected = sample[own] @ direction
                border = np.median(projected) if len(own) else 0.0
                self.directions[tree, node], self.borders[tree, node] = direction, border
                rows[2 * node], rows[2 * node + 1] = own[projected <= border], own[projected > border]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.ones((len(vectors), self.trees), np.int64)
        for tree in range(self.trees):
            node = found[:, tree]
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, self.directions[tree, node]) > self.borders[tree, node]
                node = 2 * node + side
            found[:, tree] = node
        return found

    def visit(self, query: np.ndarray, leaves: int) -> list[tuple[int, int]]:
        """The first ``leaves`` leaves (tree, node) on the query's way."""
        queue, found = [(0.0, tree, 1) for tree in range(self.trees)], []
        margins = self.directions @ query - self.borders
        while queue and len(found) < leaves:
            crossed, tree, node = heapq.heappop(queue)
            while node < 2**self.depth:
                margin = margins[tree, node]
                right = int(margin > 0)
                heapq.heappush(queue, (max(crossed, abs(margin)), tree, 2 * node + 1 - right))
                node = 2 * node + right
            found.append((tree, node))
        return found

    def visits_needed(self, sample: np.ndarray, k: int, recall: float) -> int:
        """Leaves per query that find ``recall`` of the ``k`` nearest in the sample."""
        own = self.leaves(sample)
        queries = np.arange(0, len(sample), max(1, len(sample) // 100))
        reached = []
        for q in queries:
            nearest = np.argsort(((sample - sample[q]) ** 2).sum(axis=1))[: k + 1]
            order = {leaf: i for i, leaf in enumerate(self.visit(sample[q], self.trees * 2**self.depth))}
            reached += [min(order[tree, own[n, tree]] for tree in range(self.trees)) for n in nearest if n != q]
        return int(np.quantile(reached, recall)) + 1 if reached else 1


def nearest_neighbours(
    table: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
    sample: int = SAMPLE, trees: int = TREES, leaf: int = LEAF, recall: float = RECALL,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each
    row that the condition ``is_query`` (on ``vec_id``) selects, by Euclidean
    distance in double precision, ties to the smaller id.

    A row is no neighbour of its own.  Null, zero or non-finite vectors and
    those without an id take no part; equal vectors are searched once.  Vectors
    of each length have a forest of their own and are neighbours of each other
    only.  If no vector is left the result is empty.
    """
    vectors = valid_vectors(table, id_col, vector_col)
    points = store(distinct_vectors(vectors, k + 1), "points")
    size = F.size("vector")
    counts = {row["size"]: row["count"] for row in points.groupBy(size.alias("size")).count().collect()} or {0: 0}
    found = [
        _neighbours_of_one_length(vectors.where(size == n), points.where(size == n), count, is_query, k, sample, trees, leaf, recall)
        for n, count in sorted(counts.items())
    ]
    return reduce(DataFrame.union, found)


def _neighbours_of_one_length(
    vectors: DataFrame, points: DataFrame, count: int, is_query, k: int, sample: int, trees: int, leaf: int, recall: float
) -> DataFrame:
    """The neighbours among ``vectors``, of which ``points`` are the ``count`` distinct ones."""
    spark = vectors.sparkSession
    fitted = points.orderBy(F.xxhash64("vector"), "vec_id").limit(sample).select("vector").toPandas()["vector"]
    drawn = matrix(fitted) if len(fitted) else np.zeros((1, 1))
    depth = int(np.clip(np.round(np.log2(max(count, 1) / leaf)), 0, max(0, np.log2(len(drawn) / 16))))
    forest = Forest(drawn, depth, trees)
    visits = forest.visits_needed(drawn, k, recall)
    shared = spark.sparkContext.broadcast(forest)  # at most sample / 16 nodes per tree

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leaves = shared.value.leaves(matrix(batch["vector"])) if len(batch) else np.zeros((0, trees))
            for tree in range(trees):
                yield batch.assign(tree=tree, node=leaves[:, tree])

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query, vector in zip(batch["query"], batch["vector"]):
                way = shared.value.visit(np.asarray(vector, np.float64), visits)
                yield pd.DataFrame(way, columns=["tree", "node"]).assign(query=query, vector=[vector] * len(way))

    def rank(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or found.empty:
            return pd.DataFrame({"query": [], "vec_id": [], "score": []})
        found = found.sort_values("vec_id")
        candidates, ids, parts = matrix(found["vector"]), found["vec_id"].to_numpy(), []
        for query, vector in zip(queries["query"], queries["vector"]):
            distances = np.sqrt(((candidates - np.asarray(vector, np.float64)) ** 2).sum(axis=1))
            best = np.argsort(distances, kind="stable")[: k + 1]
            parts.append(pd.DataFrame({"query": query, "vec_id": ids[best], "score": distances[best]}))
        return pd.concat(parts)

    asked = vectors.where(is_query)
    queries = asked.groupBy("vector").agg(F.min("vec_id").alias("query"))
    kind = points.schema["vector"].dataType.simpleString()
    routed = queries.repartition("query").mapInPandas(route, f"tree int, node long, query long, vector {kind}")
    placed = points.select("vec_id", "vector").mapInPandas(place, f"vec_id long, vector {kind}, tree int, node long")
    near = (
        routed.groupBy("tree", "node")
        .cogroup(placed.groupBy("tree", "node"))
        .applyInPandas(rank, "query long, vec_id long, score double")
        .distinct()
    )
    nearest = Window.partitionBy("query").orderBy("score", "vec_id")
    near = near.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k + 1)
    near = near.join(points.select("vec_id", "ids"), "vec_id").select("query", "score", F.explode("ids").alias("vec_id"))
    answers = (
        asked.join(queries, "vector").select(F.col("vec_id").alias("query_id"), "query").join(near, "query").where("query_id != vec_id")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return answers.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
