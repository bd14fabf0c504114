"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsight.llm.common import discard, store


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each ``u`` with the smallest node among itself and its neighbours."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``u, v``; the component
    is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then itself and its smaller ones, over to the smallest node it
    knows.  The steps are sums and joins on the node, so a node with very many
    edges never has them gathered in one place.
    """
    edges = store(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    seen = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        seen = state
        both = edges.union(edges.select("v", "u"))
        larger = both.join(_to_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smaller = (
            larger.join(_to_smallest(larger), "u")
            .select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
            .select(F.col("e.v").alias("u"), F.col("e.m").alias("v"))
        )
        before, edges = edges, store(smaller.where("u != v").distinct(), "edges")
        discard(before)
