"""Frequent-itemset mining as a level-wise DataFrame job.

Input is a table of ``(transaction id, item)`` pairs, optionally weighted: a
weight says how many transactions one id stands for (a patient listed on two
cohort rows is two transactions), optionally within groups (mining each
cancer type separately).

The job follows the Apriori principle but is written for Spark's shuffle:

1. The pairs are de-duplicated and grouped into baskets, joined to their
   weights and written; nothing later reads the raw data again.  From that table each item's
   weighted count is summed; an item is frequent when it reaches
   ``N * min_support`` (compared in double precision, equality passes), where
   ``N`` is the weighted number of transactions that have any item.
2. Each transaction keeps only its frequent items, and equal restricted
   baskets are merged into one *pattern* with the summed weight.  Any set
   made of frequent items has the same support over the patterns as over the
   transactions, and the number of patterns is bounded by the distinct
   baskets, not by the number of transactions: at scale millions of patients
   collapse into a few thousand weighted rows before any set is counted.
3. Level k+1 extends each frequent k-set found in a pattern by the
   pattern's larger items, sums the weights per candidate (a partial
   aggregate, so hot sets cost nothing extra) and keeps the frequent ones.
   Only extensions of frequent sets are ever counted.

The weighted patterns and every level's frequent sets are written to the
checkpoint folder, so the loop's lineage stays short: a lost executor
re-reads them instead of replaying earlier levels.  Extensions of a level are
regenerated from the written patterns, semi-joined (broadcast, when the
level's size is checked small) with the written frequent sets.  The number
of levels is ``max_size`` or, without a cap, the size of the largest
frequent set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsight.functions.itemsets import itemset_union
from itemsight.operators.aggregations import build_baskets
from itemsight.session import materialize

# A level's frequent sets are broadcast into the next join only when counted
# at or below this many rows (each row is a group key and a short array).
BROADCAST_SET_ROWS = 200_000

# Item lists broadcast into a literal must be counted at or below this size.
BROADCAST_ITEMS = 4_000


def _check_support(min_support: float) -> None:
    if not (0.0 < float(min_support) <= 1.0):
        raise ValueError("min_support must be in (0, 1]")


def weighted_baskets(pairs: DataFrame, tid: str, item: str, weights: DataFrame | None = None,
                     weight: str = "weight", group_by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``(groups..., tid, items, w)``: each transaction's distinct items
    (ascending) with the number of transactions it stands for.

    Baskets are built from de-duplicated pairs (``build_baskets``), so a
    transaction id holding a large share of all rows is spread over the
    items before its basket is assembled.
    """
    groups = list(group_by)
    if weights is None and groups:
        raise ValueError("group_by needs a weights table that carries the group columns")
    if weights is not None:
        # only transactions with a weight get a basket; basket building goes on in the join's partitions
        pairs = pairs.select(tid, item).distinct().join(weights.select(tid), tid, "left_semi")
    baskets = build_baskets(pairs, tid, item)
    if weights is None:
        return baskets.select(tid, "items", F.lit(1).cast("bigint").alias("w"))
    wsel = weights.select(*groups, tid, F.col(weight).cast("bigint").alias("w"))
    return baskets.join(wsel, tid).select(*groups, tid, "items", "w")


def weighted_patterns(baskets: DataFrame, tid: str, min_support: float,
                      group_by: list[str] | tuple[str, ...] = (),
                      min_count: float | None = None) -> tuple[DataFrame, DataFrame | float]:
    """Steps 1 and 2 on written weighted baskets: ``(patterns, threshold)``.

    ``patterns``: ``(groups..., items, w)`` with ``items`` the ascending
    frequent items of a set of transactions and ``w`` their number
    (transactions without a frequent item are left out).  ``threshold`` is
    the absolute support threshold: a number when there are no groups, else
    a written table ``(groups..., min_count)``.  ``min_count``, when given,
    replaces ``N * min_support``.
    """
    _check_support(min_support)
    groups = list(group_by)
    n = baskets.groupBy(*groups).agg(F.sum("w").alias("n"))
    limit = F.lit(float(min_count)) if min_count is not None else F.col("n").cast("double") * F.lit(float(min_support))
    singles = baskets.select(*groups, "w", F.explode("items").alias("_x"))
    support = singles.groupBy(*groups, "_x").agg(F.sum("w").alias("_s"))
    if groups:
        # one row per group, recomputed from the written baskets when used
        threshold = n.select(*groups, limit.alias("min_count"))
        frequent = support.join(threshold, groups).filter(F.col("_s").cast("double") >= F.col("min_count"))
    else:
        total = n.select(limit.alias("min_count")).first()
        empty = total is None or total["min_count"] is None  # no transaction at all
        threshold = float("inf") if empty else float(total["min_count"])
        frequent = support.filter(F.col("_s").cast("double") >= F.lit(threshold))
    frequent = frequent.select(*groups, "_x")
    values = None
    if not groups:
        # at most BROADCAST_ITEMS + 1 rows ever reach the driver
        head = frequent.limit(BROADCAST_ITEMS + 1).collect()
        if len(head) <= BROADCAST_ITEMS:
            values = sorted(r["_x"] for r in head)
    if values is not None:
        # few frequent items: ship them as one literal set (a hash set lookup
        # per item) and filter every basket in place
        restricted = baskets.select(
            "w", F.filter("items", lambda x: x.isin(values) if values else F.lit(False)).alias("items"))
    else:
        frequent = materialize(frequent, "items")
        count = frequent.count()
        exploded = baskets.select(*groups, tid, "w", F.explode("items").alias("_x"))
        kept = exploded.join(_broadcast_if_small(frequent, count), [*groups, "_x"], "left_semi")
        restricted = kept.groupBy(*groups, tid).agg(
            F.array_sort(F.collect_list("_x")).alias("items"), F.first("w").alias("w"))
    restricted = restricted.filter(F.size("items") > 0)
    patterns = restricted.groupBy(*groups, "items").agg(F.sum("w").alias("w"))
    return patterns, threshold


def _broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_SET_ROWS else df


def frequent_itemsets(pairs: DataFrame, *, tid: str, item: str, min_support: float,
                      max_size: int | None = None, weights: DataFrame | None = None,
                      weight: str = "weight", group_by: list[str] | tuple[str, ...] = (),
                      min_count: float | None = None) -> DataFrame:
    """All sets of 1 to ``max_size`` items (any size when ``None``) contained
    in at least ``N * min_support`` weighted transactions of their group
    (or in ``min_count``, when given).

    Returns ``(groups..., items, support)`` with ``items`` ascending.

    Inside the loop a k-set is held as k scalar columns, not an array:
    grouping and joining on primitive columns runs several times faster
    than on array keys.
    """
    if max_size is not None and max_size < 1:
        raise ValueError("max_size must be at least 1")
    groups = list(group_by)
    baskets = materialize(weighted_baskets(pairs, tid, item, weights, weight, groups), "baskets")
    patterns, threshold = weighted_patterns(baskets, tid, min_support, groups, min_count)
    patterns = materialize(patterns, "patterns")
    if groups:
        threshold = materialize(threshold, "thresholds")
        threshold = _broadcast_if_small(threshold, threshold.count())

        def keep_frequent(counted: DataFrame) -> DataFrame:
            joined = counted.join(threshold, groups)
            return joined.filter(F.col("support").cast("double") >= F.col("min_count")).drop("min_count")
    else:
        def keep_frequent(counted: DataFrame) -> DataFrame:
            return counted.filter(F.col("support").cast("double") >= F.lit(threshold))

    singles = patterns.select(*groups, "w", F.explode("items").alias("_i0"))
    level = singles.groupBy(*groups, "_i0").agg(F.sum("w").alias("support"))
    results = [level.select(*groups, F.array("_i0").alias("items"), "support")]

    # state: one frequent set found in a pattern (columns _i0.._i{k-1}), the
    # pattern's weight, and the pattern's items above the set's largest item
    state = patterns.select(*groups, "w", F.posexplode("items").alias("_p", "_i0"), "items").select(
        *groups, "w", "_i0", F.slice("items", F.col("_p") + 2, F.size("items") - F.col("_p") - 1).alias("tail"))
    # Each (pattern, first item) row is an independent unit of work that may
    # grow into many candidates; spreading these rows over all shuffle
    # partitions splits even one very long basket across tasks.
    partitions = int(patterns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    state = state.filter(F.size("tail") > 0).repartition(partitions)
    size = 1
    while max_size is None or size < max_size:
        members = [f"_i{j}" for j in range(size)]
        new = f"_i{size}"
        if max_size is not None and size + 1 >= max_size:
            # last level: the sets are only counted, never extended
            cand = state.select(*groups, "w", *members, F.explode("tail").alias(new))
        else:
            cand = state.select(*groups, "w", *members, F.posexplode("tail").alias("_p", new), "tail").select(
                *groups, "w", *members, new,
                F.slice("tail", F.col("_p") + 2, F.size("tail") - F.col("_p") - 1).alias("tail"))
        counted = cand.groupBy(*groups, *members, new).agg(F.sum("w").alias("support"))
        frequent = materialize(keep_frequent(counted), "level")
        found = frequent.count()
        if found == 0:
            break
        size += 1
        results.append(frequent.select(*groups, F.array(*members, new).alias("items"), "support"))
        if max_size is not None and size >= max_size:
            break
        keys = [*groups, *members, new]
        # The next level's state stays lazy: extensions are regenerated from
        # the written patterns (map-side work) rather than writing millions of
        # state rows; only the small frequent-set tables are written.
        state = cand.filter(F.size("tail") > 0).join(
            _broadcast_if_small(frequent.select(*keys), found), keys, "left_semi")

    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(*groups, "items", "support")


def extend_itemsets(sets: DataFrame, singles: DataFrame, buckets: int | None = None) -> DataFrame:
    """Distinct unions ``S | {g}`` of every set ``S`` of ``sets`` with every
    item ``g`` of ``singles`` (column ``item``); a union with a member of S is
    S itself.

    Every pair is wanted, so the work is ``|sets| * |singles|``.  It is spread
    without a cross join: items are hashed into ``buckets`` and each set is
    replicated once per bucket, so each task pairs a slice of the sets with a
    slice of the items.
    """
    spark = sets.sparkSession
    distinct_items = singles.select("item").distinct()
    # never more buckets than items: each set is copied once per bucket
    b = buckets or max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), distinct_items.count()))
    items = distinct_items.select(F.col("item"), F.pmod(F.xxhash64("item"), F.lit(b)).alias("_b"))
    rep = sets.select("items", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(b - 1).cast("bigint"))).alias("_b"))
    joined = rep.join(items, "_b")
    return joined.select(itemset_union("items", F.array("item")).alias("items")).distinct()


def extend_itemsets_broadcast(sets: DataFrame, singles: DataFrame) -> DataFrame:
    """``extend_itemsets`` for few single items: they are counted, and when
    at most ``BROADCAST_ITEMS`` they are shipped to every task as one array
    literal and each set is extended in place, with no shuffle before the
    final distinct.  Larger item lists take the bucketed path."""
    head = singles.select("item").distinct().limit(BROADCAST_ITEMS + 1).collect()
    if len(head) > BROADCAST_ITEMS:
        return extend_itemsets(sets, singles)
    values = sorted(r["item"] for r in head)
    lit_items = F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<int>")
    unions = F.transform(lit_items, lambda g: itemset_union(F.col("items"), F.array(g)))
    return sets.select(F.explode(unions).alias("items")).distinct()


def count_support(candidates: DataFrame, transactions: DataFrame) -> DataFrame:
    """``(items, support)``: for each candidate set, the number of rows of
    ``transactions`` (column ``items``) that contain all of its items;
    candidates found nowhere get 0.

    Transactions are first cut down to the items that occur in some
    candidate and merged into weighted patterns.  Candidates are then found
    inside each pattern through tables of candidate prefixes: a partial set
    (held as scalar columns) is extended only while it is a prefix of some
    candidate, so the work is the number of (pattern, candidate prefix)
    containments, never candidates x transactions.
    """
    cands = materialize(candidates.select(F.array_sort(F.array_distinct("items")).alias("items")).distinct(),
                        "candidates")
    universe = cands.select(F.explode("items").alias("_x")).distinct()
    grouped = transactions.groupBy("items").agg(F.count(F.lit(1)).alias("w"))
    flagged = grouped.select("items", "w", F.explode(F.array_distinct("items")).alias("_x")).join(
        universe, "_x", "left_semi")
    restricted = flagged.groupBy("items").agg(F.array_sort(F.collect_list("_x")).alias("_r"), F.first("w").alias("w"))
    patterns = materialize(restricted.groupBy(F.col("_r").alias("items")).agg(F.sum("w").alias("w")), "patterns")

    # every candidate prefix, flagged when it is a whole candidate, written
    # once; one small collect gives each length's row count
    lengths = F.sequence(F.lit(1), F.size("items"))
    prefixes = cands.select("items", F.explode(lengths).alias("_len")).select(
        "_len", F.slice("items", 1, F.col("_len")).alias("_pre"), (F.size("items") == F.col("_len")).alias("_whole"))
    prefixes = materialize(prefixes.groupBy("_len", "_pre").agg(F.max("_whole").alias("_whole")), "prefixes")
    per_length = {r["_len"]: r["n"] for r in prefixes.groupBy("_len").agg(F.count(F.lit(1)).alias("n")).collect()}
    longest = max(per_length, default=0)

    state = patterns.select("w", F.posexplode("items").alias("_p", "_i0"), "items").select(
        "w", "_i0", F.slice("items", F.col("_p") + 2, F.size("items") - F.col("_p") - 1).alias("tail"))
    hits = []
    for size in range(1, longest + 1):
        members = [f"_i{j}" for j in range(size)]
        if size > 1:
            new = members[-1]
            state = state.select("w", *members[:-1], F.posexplode("tail").alias("_p", new), "tail").select(
                "w", *members, F.slice("tail", F.col("_p") + 2, F.size("tail") - F.col("_p") - 1).alias("tail"))
        level = prefixes.filter(F.col("_len") == F.lit(size)).select(
            *[F.element_at("_pre", j + 1).alias(f"_i{j}") for j in range(size)], "_whole")
        level = _broadcast_if_small(level, per_length[size])
        state = state.join(level, members, "left_semi")
        found = state.join(level.filter("_whole"), members, "left_semi")
        hits.append(found.groupBy(*members).agg(F.sum("w").alias("support")).select(
            F.array(*members).alias("items"), "support"))
    if not hits:
        return cands.select("items", F.lit(0).cast("bigint").alias("support"))
    counted = hits[0]
    for h in hits[1:]:
        counted = counted.unionByName(h)
    return cands.join(counted, "items", "left").select(
        "items", F.coalesce("support", F.lit(0)).cast("bigint").alias("support"))
