"""Exact top-k search by inner product without random access.

Every component has a list of the rows sorted by its value.  A query reads the
lists of its positive components from the top and those of its negative ones
from the bottom, all to the same depth.  What has been read gives each row a
lower and an upper bound of its score: a component not read yet is at most what
its list gave last, and at least what the list ends with.  Reading stops when
few rows can still be among the best; these get their final scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemsight.llm.common import read_table, store
from itemsight.llm.vectors import matrix

#: Rows whose lists are sorted together, queries that read them together, and rows that one task goes through.
BLOCK_ROWS, PACK_QUERIES, PART_ROWS = 4096, 512, 32_768
#: Shares of the lists after which the bounds are compared, and the share of rows that may be left to stop before the end.
DEPTHS, FEW = (0.5, 0.65, 0.8, 1.0), 0.05


def bounds(queries: np.ndarray, values: np.ndarray, lists: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of each query's score with each row when ``depth``
    entries of every list have been read; ``lists`` are the sorted columns."""
    rising, falling = np.minimum(queries, 0), np.maximum(queries, 0)
    first, last = lists[depth - 1], lists[len(lists) - depth]
    upper = falling @ np.maximum(values, last).T + rising @ np.minimum(values, first).T
    lower = falling @ np.where(values >= last, values, lists[0]).T + rising @ np.where(values <= first, values, lists[-1]).T
    return lower, upper


def candidates(queries: np.ndarray, own: np.ndarray, values: np.ndarray, k: int, floor: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each query with the rows that may have one of its ``k`` highest scores.

    ``own`` marks the rows that a query must not find; ``floor`` is a score
    that ``k`` rows seen elsewhere reach.
    """
    lists, active = np.sort(values, axis=0), np.arange(len(queries))
    for share in DEPTHS:
        lower, upper = bounds(queries[active], values, lists, ceil(share * len(values)))
        lower[own[active]] = upper[own[active]] = -np.inf
        least = floor[active]
        if len(values) > k:
            least = np.maximum(least, np.partition(lower, -k, axis=1)[:, -k])
        left = (upper >= least[:, None]) & (upper > -np.inf)
        ready = left.sum(axis=1) <= (max(k, FEW * len(values)) if share < 1 else len(values))
        for i in np.flatnonzero(ready):
            yield active[i], np.flatnonzero(left[i])
        active = active[~ready]
        if not len(active):
            return


def highest_products(table: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` highest inner products of
    every query among all rows but its own; equal scores by smaller id.

    Exact as long as scores are whole numbers below 2**53.  Rows without an id
    or a vector, and vectors with a null or non-finite component, take no part;
    of several vectors with one id the smallest counts; a query is compared
    with vectors of its own length.  Other columns of ``table`` are ignored.

    Rows are dealt into parts and queries into packs of bounded size by a hash
    of their ids; each part meets each pack in a task of its own.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.col(id_col).isNotNull() & finite).groupBy(F.col(id_col).cast("long").alias("vec_id"))
    rows = store(rows.agg(F.min(F.col(vector_col).cast("array<double>")).alias("vector")), "vectors")
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.size("vector").alias("length"))
    parts, packs = ceil(rows.count() / PART_ROWS) or 1, ceil(queries.count() / PACK_QUERIES) or 1

    def search(asked: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(part):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        wanted, query_ids = matrix(asked["query"]), asked["query_id"].to_numpy()
        ids, values = part["vec_id"].to_numpy(), matrix(part["vector"])
        best_ids, best = np.zeros((len(wanted), 0), np.int64), np.zeros((len(wanted), 0))
        for a in range(0, len(ids), BLOCK_ROWS):
            block_ids, block = ids[a : a + BLOCK_ROWS], values[a : a + BLOCK_ROWS]
            floor = best[:, k - 1] if best.shape[1] >= k else np.full(len(wanted), -np.inf)
            kept_ids, kept = np.zeros((len(wanted), k), np.int64), np.full((len(wanted), k), -np.inf)
            for i, found in candidates(wanted, query_ids[:, None] == block_ids, block, k, floor):
                scores = block[found] @ wanted[i]
                order = np.lexsort((block_ids[found], -scores))[:k]
                kept_ids[i, : len(order)], kept[i, : len(order)] = block_ids[found][order], scores[order]
            best_ids, best = np.hstack([best_ids, kept_ids]), np.hstack([best, kept])
            order = np.lexsort((best_ids, -best))[:, :k]
            best_ids, best = np.take_along_axis(best_ids, order, 1), np.take_along_axis(best, order, 1)
        query, place = np.nonzero(best > -np.inf)
        return pd.DataFrame({"query_id": query_ids[query], "vec_id": best_ids[query, place], "score": best[query, place].astype(np.int64)})

    def dealt(side: DataFrame, key: str, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """Every row once for each of the other side's shares."""
        share = F.pmod(F.xxhash64(key), F.lit(own_count)).cast("int").alias(own)
        return side.select("*", share, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other))

    keys = ["part", "pack", "length"]
    asked = dealt(queries, "query_id", "pack", packs, "part", parts)
    offered = dealt(rows.select("*", F.size("vector").alias("length")), "vec_id", "part", parts, "pack", packs)
    meeting = asked.groupBy(*keys).cogroup(offered.groupBy(*keys))
    found = meeting.applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding, whose
    components count in whole 256ths."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    table = read_table(spark, folder, "embeddings")
    return highest_products(table.select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0)
