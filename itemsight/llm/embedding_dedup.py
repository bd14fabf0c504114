"""Near-duplicate embeddings by counting collisions of projections.

Unit vectors are projected on many random directions.  Two vectors collide on
a direction when one lies in the window around the other, and near duplicates
collide on many more directions than others do.  So that not all pairs have
to be counted, vectors are grouped by the sides of a few directions at a time;
the number of such groupings is chosen so that nearly every near-duplicate
pair meets in one.  Pairs that collide often enough are checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi, sqrt
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsight.llm.common import read_table, store
from itemsight.llm.components import connected_components
from itemsight.llm.vectors import distinct_vectors, matrix, valid_vectors

SIMILARITY = 0.9
#: Share of the pairs right at the threshold that may be missed by the grouping, and by the count.
MISSED = 0.003
#: Vectors per group that the number of sides aims at; larger groups are cut into blocks of this size.
GROUP = 800
#: Directions on which collisions are counted.
DIRECTIONS = 48
#: Half the window's width, as a multiple of the distance of a pair at the threshold.
WINDOW = 0.8


def collisions_needed(directions: int, distance: float, window: float, missed: float) -> int:
    """The count that all but ``missed`` of the pairs at ``distance`` reach."""
    p = 2 * NormalDist(0, distance).cdf(window) - 1
    return int(NormalDist(directions * p, sqrt(directions * p * (1 - p))).inv_cdf(missed))


def window_collisions(projected: np.ndarray, window: float) -> np.ndarray:
    """On how many columns each pair of rows lies within ``window``, counted
    above the diagonal.

    A column is sorted, so that the rows that collide with one are those that
    follow it up to the end of its window; other pairs are never looked at.
    """
    n = len(projected)
    count = np.zeros(n * n, np.uint8)
    for column in projected.T:
        order = np.argsort(column)
        line = column[order]
        ahead = np.searchsorted(line, line + window, "right") - np.arange(1, n + 1)
        before = np.repeat(order, ahead)
        after = order[np.arange(ahead.sum()) + np.repeat(np.arange(1, n + 1) - np.cumsum(ahead) + ahead, ahead)]
        count[np.minimum(before, after) * n + np.maximum(before, after)] += 1
    return count.reshape(n, n)


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``n`` rows is connected to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def embedding_duplicates(
    table: DataFrame, similarity: float = SIMILARITY, id_col: str = "vec_id", vector_col: str = "embedding",
    missed: float = MISSED, group: int = GROUP, directions: int = DIRECTIONS,
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row with an id:
    how many others have a cosine of at least ``similarity`` with it, the
    smallest id that links lead to, and whether that is its own.

    Vectors that are null, zero or not finite link with nothing, nor do those
    of different lengths with each other.  Equal vectors are compared once
    and counted each.  An id given more than once is one row.
    """
    vectors = valid_vectors(table, id_col, vector_col)
    points = store(distinct_vectors(vectors, 1), "points")
    total = max(points.count(), 1)
    sides = max(1, ceil(log2(total / group)))
    same_side = 1 - acos(similarity) / pi
    groupings = ceil(log(missed) / log(1 - same_side**sides)) if total > group else 1
    distance = sqrt(2 - 2 * similarity)
    window = WINDOW * distance
    needed = collisions_needed(directions, distance, window, missed)

    def unit(vectors: pd.Series) -> np.ndarray:
        rows = matrix(vectors)
        return rows / np.linalg.norm(rows, axis=1)[:, None]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                normals = np.random.default_rng(size).standard_normal((size, groupings * sides))
                bits = (unit(rows["vector"]) @ normals > 0).reshape(-1, groupings, sides)
                cells = bits @ (1 << np.arange(sides)) if total > group else np.zeros((len(rows), 1), int)
                yield rows.assign(size=size, cells=list(cells.astype(np.int64)))

    kind = points.schema["vector"].dataType.simpleString()
    dealt = store(points.mapInPandas(deal, f"vec_id long, copies long, vector {kind}, size int, cells array<long>"), "dealt")
    placed = dealt.select("*", F.posexplode("cells").alias("grouping", "cell"))
    keys = ["size", "grouping", "cell"]
    blocks = placed.groupBy(*keys).agg(F.ceil(F.count("*") / F.lit(2 * group)).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"), F.col("other")
    met = (
        placed.join(blocks, keys)
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("vec_id", "copies", "vector", "cells", *keys, "block", F.least("block", other).alias("low"), F.greatest("block", other).alias("high"))
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        vectors, cells, block = unit(rows["vector"]), np.stack(rows["cells"].to_list()), rows["block"].to_numpy()
        grouping, within = rows["grouping"].iloc[0], rows["low"].iloc[0] == rows["high"].iloc[0]
        normals = np.random.default_rng(vectors.shape[1] + 1_000_003).standard_normal((vectors.shape[1], directions))
        count = window_collisions(vectors @ normals, window)
        left, right = np.nonzero(count >= needed)
        linked = np.einsum("ij,ij->i", vectors[left], vectors[right]) >= similarity
        left, right = left[linked], right[linked]
        if not within:
            crossing = block[left] != block[right]
            left, right = left[crossing], right[crossing]
        new = (cells[left, :grouping] != cells[right, :grouping]).all(axis=1)  # not met in an earlier grouping
        left, right = left[new], right[new]
        copies, ids = rows["copies"].to_numpy(), rows["vec_id"].to_numpy()
        links = np.bincount(left, copies[right], len(rows)) + np.bincount(right, copies[left], len(rows))
        root = local_components(len(rows), left, right)
        some = links > 0
        return pd.DataFrame({"vec_id": ids[some], "links": links[some].astype(np.int64), "root": ids[root[some]]})

    found = store(met.groupBy(*keys, "low", "high").applyInPandas(compare, "vec_id long, links long, root long"), "links")
    members = connected_components(found.select(F.col("vec_id").alias("u"), F.col("root").alias("v")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    nodes = (
        dealt.select("vec_id", "copies", "vector")
        .join(links, "vec_id", "left")
        .join(members.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    linked = vectors.join(nodes, "vector").groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    ids = table.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("vec_id")).distinct()
    component = F.coalesce("component_id", "vec_id")
    return ids.join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings, whatever their labels."""
    return embedding_duplicates(read_table(spark, folder, "embeddings"))
