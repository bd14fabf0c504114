"""Ranking, ordering and limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemsight.session import materialize


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int = 5, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each ``group`` by ``order``.

    ``row_number() <= k`` is planned as a partial ``WindowGroupLimit`` before the
    shuffle, so each task sends at most k rows per group: a group holding a
    third of the data costs no more than any other.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= F.lit(k))


def collect_sorted(df: DataFrame, group: str, fields: list[str], sort_key: list[Column], name: str) -> DataFrame:
    """One row per group with every member as a struct, in ``sort_key`` order.

    Members are collected together with their sort key and sorted with
    ``array_sort``; the key is dropped afterwards.  The whole group is one
    value, so a group must fit in one task's memory.
    """
    keyed = df.select(group, F.struct(F.struct(*sort_key).alias("k"), F.struct(*fields).alias("v")).alias("_e"))
    grouped = keyed.groupBy(group).agg(F.array_sort(F.collect_list("_e")).alias("_l"))
    return grouped.select(group, F.transform("_l", lambda e: e["v"]).alias(name))


def order_by(df: DataFrame, order: list[Column]) -> DataFrame:
    """One global order: a range-partitioned sort, never a single task."""
    return df.orderBy(*order)


def global_rank(df: DataFrame, keys: list[tuple[str | Column, bool]], name: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in one global order.

    ``keys`` lists ``(column, descending)`` pairs and must form a total order
    (ties broken down to every column).  The rows are sorted with a
    range-partitioned sort and tagged, in the same stage, with
    ``monotonically_increasing_id`` (partition index in the upper bits,
    position within the partition in the lower 33 bits).  The tagged rows are
    written once, so both passes below see the same partitioning; per-
    partition row counts (one row per partition) are summed into offsets and
    added to the positions.  No step moves all rows into one task, and no
    Python runs.
    """
    sort = []
    for c, desc in keys:
        col = F.col(c) if isinstance(c, str) else c
        sort.append(col.desc() if desc else col.asc())
    tagged = materialize(df.orderBy(*sort).withColumn("_id", F.monotonically_increasing_id()), "ranked")
    low = F.lit((1 << 33) - 1)
    placed = tagged.select("*", F.shiftright("_id", 33).alias("_part"), F.col("_id").bitwiseAND(low).alias("_pos"))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
    )
    # ``offsets`` has one row per partition, so broadcasting it is bounded.
    ranked = placed.join(F.broadcast(offsets), "_part")
    return ranked.select(*df.columns, (F.col("_off") + F.col("_pos") + F.lit(1)).cast("int").alias(name))


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """At most ``n`` rows, for display when no output folder is given."""
    return df.limit(n)
