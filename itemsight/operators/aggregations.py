"""Grouped aggregations.  All of them combine partially before the shuffle,
so a hot key costs one partial row per task, not one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsight.functions.itemsets import canonical


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per ``key``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def average_by_key(df: DataFrame, key: str, value: str, avg_name: str = "avg", count_name: str = "n") -> DataFrame:
    """Mean and count of the non-null ``value`` per ``key`` (sum over count)."""
    return df.filter(F.col(value).isNotNull()).groupBy(key).agg(
        F.avg(value).alias(avg_name), F.count(value).alias(count_name)
    )


def build_baskets(pairs: DataFrame, id_col: str = "patient_id", item_col: str = "gene_id") -> DataFrame:
    """``(id, items)``: each id's distinct items, ascending.

    Pairs are de-duplicated first, shuffled by (id, item): an id holding a
    third of all rows is spread over the item hash, and the second shuffle
    sends each distinct pair once, so no task merges one partial set per
    map task for a hot id.
    """
    distinct = pairs.select(id_col, item_col).distinct()
    return distinct.groupBy(id_col).agg(F.array_sort(F.collect_list(item_col)).alias("items"))


def distinct_itemsets(itemsets: DataFrame) -> DataFrame:
    """One row per distinct set, whatever the order or repetition of items."""
    return itemsets.select(canonical("items").alias("items")).distinct()


def item_frequencies(transactions: DataFrame) -> DataFrame:
    """``(items=[item], support)``: transactions containing each item, an item
    counting once per transaction."""
    items = transactions.select(F.explode(F.array_distinct("items")).alias("_item"))
    return items.groupBy("_item").agg(F.count(F.lit(1)).alias("support")).select(
        F.array("_item").alias("items"), "support"
    )


def support_threshold(transactions: DataFrame, min_support: float) -> DataFrame:
    """One row: ``n_transactions`` and ``min_count = n * min_support`` (double)."""
    n = F.count(F.lit(1))
    return transactions.agg(n.alias("n_transactions")).select(
        "n_transactions", (F.col("n_transactions").cast("double") * F.lit(float(min_support))).alias("min_count")
    )
