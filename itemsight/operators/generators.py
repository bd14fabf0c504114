"""Row generators: one input row becomes many output rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsight.functions.itemsets import itemset_difference
from itemsight.functions.text import pipe_tokens, whitespace_tokens


def explode_diseases(patients: DataFrame) -> DataFrame:
    """``(patient_id, disease)`` per white-space separated token of
    ``diseases``; repeats are kept and null or blank lists give no row."""
    return patients.select("patient_id", F.explode(whitespace_tokens("diseases")).alias("disease"))


def explode_genres(movies: DataFrame) -> DataFrame:
    """``(movie_id, title, genre)`` per ``|``-separated genre token, taken
    exactly; ``(no genres listed)`` is one token."""
    return movies.select("movie_id", "title", F.explode(pipe_tokens("genres")).alias("genre"))


def explode_baskets(baskets: DataFrame, id_col: str = "patient_id", item_col: str = "gene_id") -> DataFrame:
    """One row per item of each basket."""
    return baskets.select(id_col, F.explode("items").alias(item_col))


def leave_one_out(itemsets: DataFrame, keep=("support",)) -> DataFrame:
    """For each set of two or more items and each item ``x`` of it:
    ``antecedent`` = the other items (ascending), ``consequent`` = ``[x]``."""
    sets = itemsets.select(*keep, F.array_sort(F.array_distinct("items")).alias("items"))
    sets = sets.filter(F.size("items") >= 2)
    split = sets.select(*keep, "items", F.explode("items").alias("_x"))
    return split.select(
        itemset_difference("items", F.array(F.col("_x"))).alias("antecedent"),
        F.array(F.col("_x")).alias("consequent"),
        *keep,
    )


def explode_subsets(baskets: DataFrame, min_size: int = 1, max_size: int | None = None,
                    id_col: str = "patient_id") -> DataFrame:
    """``(id, subset)`` for every subset of each basket with a size from
    ``min_size`` to ``max_size`` (bounded by the basket's size).

    Subsets are generated level by level: a subset of size k is extended only
    by the basket's items above its largest item, so each subset is produced
    once, in ascending order, and no row ever holds more than one subset.  The
    subsets that begin with the same item come from one task, those of a large
    basket from many.
    """
    if max_size is None:
        raise ValueError("max_size is required: the number of subsets grows as 2^n")
    if min_size < 0 or min_size > max_size:
        raise ValueError("need 0 <= min_size <= max_size")
    sets = baskets.select(id_col, F.array_sort(F.array_distinct("items")).alias("items"))
    levels = []
    if min_size == 0:
        levels.append(sets.select(id_col, F.filter("items", lambda x: F.lit(False)).alias("subset")))
    frontier = sets.select(id_col, "items", F.explode("items").alias("_x")).select(
        id_col, F.filter("items", lambda y: y > F.col("_x")).alias("items"), F.array("_x").alias("subset"))
    if max_size > 1:
        frontier = frontier.repartition(id_col, "subset")
    for size in range(1, max_size + 1):
        if size > 1:
            frontier = frontier.select(
                id_col, "items", "subset",
                F.explode(F.filter("items", lambda y: y > F.element_at("subset", -1))).alias("_x"),
            ).select(id_col, "items", F.concat("subset", F.array("_x")).alias("subset"))
        if size >= min_size:
            levels.append(frontier.select(id_col, "subset"))
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out
