"""Documents that share most of their word n-grams, found exactly.

The overlaps of all documents are the product of the sparse document by n-gram
matrix with its own transpose.  Most of it never has to be formed.  N-grams
are ordered, rare ones first, and a document enters the product with its first
few only: two documents above the threshold have one of those in common.
Pairs whose sizes, whose n-grams left after the common one, or whose sketches
show that they cannot reach the threshold are dropped, and the full overlap is
counted for the others.

A column with very many documents must not yield a row for each of their
pairs.  Every document is compared with one leader of its columns first.  Then
only columns are left whose documents no chain of links connects yet.  Short
ones list their pairs; long ones are multiplied in tiles of bounded size, each
within a task, which returns no more links than it takes to connect the
documents of the tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsight.llm.common import discard, read_table, store
from itemsight.llm.components import connected_components
from itemsight.llm.shingles import Shingler, mix

WORDS = 4
PERCENT = 85
#: N-grams that count as frequent, at most, and the documents that must hold
#: one of them.  The choice decides how fast the join is, never its result.
FREQUENT, FREQUENT_DOCS = 200_000, 10
#: Texts shingled at a time.
TEXTS = 500
#: Documents of a column that lists its pairs, at most, and n-grams on each side
#: of a tile of the longer ones.  They never change the result.
LISTED, TILE = 32, 500_000
#: A pair above the threshold is missed with a probability of exp(-45) at most, like a clash of 64-bit hashes.
CERTAINTY = 45
#: Bits of a set's sketch, in words of 64.
SKETCH_BITS = 256


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, TEXTS):
            yield batch.slice(i, TEXTS)


def frequent_shingles(docs: DataFrame, words: int, text_col: str = "text") -> np.ndarray:
    """The most frequent n-grams among those that several texts of a batch share."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            found = [np.concatenate(shingler(rows[0].to_pylist())) for rows in _batches([batch]) if rows.num_rows]
            shingles, n = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            shared = n >= 3
            yield pa.RecordBatch.from_arrays([pa.array(shingles[shared].view("i8")), pa.array(n[shared])], ["shingle", "n"])

    sums = docs.select(text_col).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = sums.where(F.col("n") >= FREQUENT_DOCS).orderBy(F.desc("n"), "shingle").limit(FREQUENT)
    return np.sort(top.toArrow()["shingle"].to_numpy().view(np.uint64))


def prefix(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The first n-grams in the common order: rare ones by hash, then frequent ones.

    Two sets of which at most ``100 - percent`` of a hundred elements differ
    share one of their first ``n - ceil(percent * n / 100) + 1``.  As hashes
    put the rare ones in random order, fewer do where these make up enough of
    the set for the two to agree on a share of them: each further element is
    not in common with a probability of ``miss`` at most.
    """
    n = len(shingles)
    if not n:
        return shingles
    length = n - ceil(percent * n / 100) + 1
    known = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] == shingles if len(frequent) else np.zeros(n, bool)
    rare = n - int(known.sum())
    miss = (100 - percent) * n / (percent * rare) if rare else 1
    if miss < 1:
        length = min(length, ceil(CERTAINTY / -log(miss)))
    return np.concatenate([shingles[~known], shingles[known]])[:length]


def set_id(shingles: np.ndarray) -> int:
    """One number for a set of n-grams."""
    return int(mix(mix(shingles ^ np.uint64(0x5BF03635)).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))).view("i8")[0])


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit for each of ``SKETCH_BITS`` equal ranges of hashes: the lowest
    bit of the smallest n-gram there, 0 if there is none."""
    borders = np.arange(SKETCH_BITS, dtype=np.uint64) << np.uint64(64 - SKETCH_BITS.bit_length() + 1)
    at = np.searchsorted(shingles, borders)
    filled = np.diff(at, append=len(shingles)) > 0
    bits = np.zeros(SKETCH_BITS, np.uint8)
    bits[filled] = shingles[at[filled]] & np.uint64(1)
    return np.packbits(bits).view(np.uint64)


def sketch_distance(percent: int) -> int:
    """Differing sketch bits that two sets above the threshold may have.

    A bit differs if the smallest n-gram of its range is in one set only, and
    then in half of the cases; more bits than returned do so with a
    probability of exp(-CERTAINTY) at most (Chernoff's bound).
    """
    p = (100 - percent) / 200
    if not p:
        return 0

    def surprise(q: float) -> float:
        return q * log(q / p) + (1 - q) * log((1 - q) / (1 - p))

    return next((d for d in range(ceil(SKETCH_BITS * p) + 1, SKETCH_BITS) if SKETCH_BITS * surprise(d / SKETCH_BITS) >= CERTAINTY), SKETCH_BITS)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*arrays, np.zeros(0, np.uint64)]).view("i8")))


def _may_link(percent: int) -> Column:
    """Whether sizes ``n, other_n`` and what follows the common n-gram at
    ``place, other_place`` leave room for enough overlap, if that n-gram is
    the first that the two have in common."""
    most = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place"))
    return (100 + percent) * most >= percent * (F.col("n") + F.col("other_n"))


def _differing_bits() -> Column:
    """The number of bits in which ``sketch, other_sketch`` differ."""
    return sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))


def _sketches_agree(percent: int) -> Column:
    """Whether ``sketch, other_sketch`` differ in no more bits than those of
    linked sets of ``n`` and ``other_n`` n-grams may.  Each n-gram that only
    one of the sets has changes one bit at most."""
    bits = _differing_bits()
    unlike = (100 + percent) * bits <= (100 - percent) * (F.col("n") + F.col("other_n"))
    return unlike & (bits <= sketch_distance(percent))


def connecting_links(sets: pa.ListArray, group: np.ndarray, rows: np.ndarray, columns: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the sets at ``rows`` and those at ``columns``, as few as
    connect all groups that any links between them connect."""
    found, group = [], group.copy()
    _, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    ends = np.cumsum(sizes)
    inside = np.zeros(len(sets), bool)
    inside[columns] = True
    columns = np.flatnonzero(inside)
    others, starts = codes[np.repeat(inside, sizes)], np.cumsum(sizes[columns]) - sizes[columns]
    held = np.zeros(len(codes) + 1, np.int32)
    for row in rows.tolist():
        own = codes[ends[row] - sizes[row] : ends[row]]
        held[own] = 1
        overlap = np.add.reduceat(held[others], starts)
        held[own] = 0
        linked = columns[(100 + percent) * overlap >= percent * (sizes[columns] + sizes[row])]
        joined, first = np.unique(group[linked], return_index=True)
        new = joined != group[row]
        if new.any():
            found += [(row, other) for other in linked[first[new]].tolist()]
            group[np.isin(group, joined[new])] = group[row]
    return found


def similar_documents(
    docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row: the number of its
    distinct n-grams and the smallest id that links lead to, its own included.

    Two texts link when 100 times the overlap of their n-grams is at least
    ``percent`` times their union.  Null texts and texts without words link
    with nothing; a row without an id takes part, but gives its component no
    id.  Repeated rows are returned each; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))  # never null, unlike the id
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs, words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for rows in _batches(batches):
            sets = shingler(rows[1].to_pylist())
            columns = [
                rows[0],
                rows[2],
                pa.array([set_id(s) for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                _lists([sketch(s) for s in sets]),
                _lists([prefix(s, frequent.value, percent) for s in sets]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "node", "n", "sketch", "first"])

    schema = "doc_id long, key long, node long, n long, sketch array<long>, first array<long>"
    sets = store(docs.mapInArrow(describe, schema), "sets")

    # the columns of the product that hold more than one distinct set
    nodes = sets.where("n > 0").dropDuplicates(["node"]).select("node", "n", F.posexplode("first").alias("place", "shingle"))
    leader = nodes.groupBy("shingle").agg(F.count("*").alias("size"), F.min(F.struct("node", "n", "place")).alias("leader")).where("size > 1")
    shared = store(nodes.join(leader, "shingle"), "columns")

    # one document per set
    keys = sets.where("n > 0").groupBy("node").agg(F.min("key").alias("key"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    keys = store(keys, "keys")
    sketches = keys.select("node", "n", "sketch")
    other_sketches = sketches.toDF("other", "other_n", "other_sketch")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for rows in _batches(batches):
            pairs = [(node, s) for node, s in zip(rows[0].to_pylist(), shingler(rows[1].to_pylist())) if set_id(s) == node]
            yield pa.RecordBatch.from_arrays([pa.array([node for node, _ in pairs], pa.int64()), _lists([s for _, s in pairs])], ["node", "shingles"])

    def full_sets(nodes: DataFrame) -> DataFrame:
        """``node, shingles``: all n-grams of the nodes."""
        texts = docs.join(keys.join(nodes, "node", "left_semi").select("node", "key"), "key").select("node", "text")
        texts = texts.dropDuplicates(["node"])  # repeated rows have one key
        return store(texts.mapInArrow(shingle, "node long, shingles array<long>"), "shingles")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs ``u, v`` whose full overlap reaches the threshold."""
        pairs = store(pairs, "pairs")
        full = full_sets(pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct())
        both = pairs.join(full.toDF("u", "a"), "u").join(full.toDF("v", "b"), "v")
        both = both.select("u", "v", (F.size("a") + F.size("b")).alias("total"), F.size(F.array_intersect("a", "b")).alias("overlap"))
        found = store(both.where((100 + percent) * F.col("overlap") >= percent * F.col("total")).select("u", "v"), "links")
        discard(pairs, full)
        return found

    with_leader = shared.withColumns({"other_n": F.col("leader.n"), "other_place": F.col("leader.place"), "other": F.col("leader.node")})
    with_leader = with_leader.where((F.col("node") != F.col("other")) & _may_link(percent)).select("node", "other").distinct()
    with_leader = with_leader.join(sketches, "node").join(other_sketches, "other").where(_sketches_agree(percent))
    links = linked(with_leader.groupBy("node").agg(F.min("other")).toDF("u", "v"))

    # the columns whose documents the links do not connect yet, with the group of each document and the column's largest group
    rows = shared.join(connected_components(links), "node", "left")
    rows = rows.select("shingle", "node", "n", "place", F.coalesce("component", "node").alias("group"))
    sizes = rows.groupBy("shingle", "group").agg(F.count("*").alias("size"), F.sum("n").alias("held"))
    largest = F.max(F.struct("size", "group", "held"))
    mixed = sizes.groupBy("shingle").agg(
        largest["group"].alias("main"), F.sum("size").alias("size"), F.sum("held").alias("held"), (F.sum("held") - largest["held"]).alias("outside"), F.count("*").alias("groups")
    )
    rows = store(rows.join(mixed.where("groups > 1").drop("groups"), "shingle"), "apart")

    # short columns: all pairs of different groups
    short = rows.where(F.col("size") <= LISTED).select("shingle", "node", "n", "place", "group").join(sketches.drop("n"), "node")
    other = short.select("shingle", "node", "n", "place", "group", "sketch")
    other = other.toDF("shingle", "other", "other_n", "other_place", "other_group", "other_sketch")
    new = (F.col("node") > F.col("other")) & (F.col("group") != F.col("other_group"))
    pairs = short.join(other, "shingle").where(new & _may_link(percent) & _sketches_agree(percent))
    listed = linked(pairs.select(F.col("node").alias("u"), F.col("other").alias("v")).distinct())

    # long columns: whoever is outside the largest group (down) and all documents (across), in tiles
    long = rows.where(F.col("size") > LISTED).withColumns({"down": F.ceil(F.col("outside") / TILE), "across": F.ceil(F.col("held") / TILE)})
    long = long.withColumns({"i": F.when(F.col("group") != F.col("main"), F.pmod(F.xxhash64("node"), "down")), "j": F.pmod(F.xxhash64("node"), "across")})
    in_row = F.when(F.col("i").isNull(), F.array().cast("array<long>")).otherwise(
        F.transform(F.sequence(F.lit(0).cast("long"), F.col("across") - 1), lambda j: F.col("i") * F.col("across") + j)
    )
    in_column = F.transform(F.sequence(F.lit(0).cast("long"), F.col("down") - 1), lambda i: i * F.col("across") + F.col("j"))
    tiles = long.select("shingle", "node", "group", "i", "j", "across", F.explode(F.array_union(in_row, in_column)).alias("tile"))
    tiles = tiles.select(
        "shingle", "tile", "node", "group",
        F.coalesce(F.col("i") == F.floor(F.col("tile") / F.col("across")), F.lit(False)).alias("down"),
        (F.col("j") == F.col("tile") % F.col("across")).alias("across"),
    )

    def multiply(tile: pa.Table) -> pa.Table:
        node, group, down, across = (tile[name].to_numpy() for name in ("node", "group", "down", "across"))
        sets = tile["shingles"].combine_chunks()
        found = connecting_links(sets, group, np.flatnonzero(down), np.flatnonzero(across), percent)
        u, v = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"u": node[u], "v": node[v]})

    full = full_sets(long.select("node").distinct())
    multiplied = store(tiles.join(full, "node").groupBy("shingle", "tile").applyInArrow(multiply, "u long, v long"), "links")

    members = connected_components(links.union(listed).union(multiplied))
    discard(rows, full, shared, keys)
    labelled = sets.select("doc_id", "node", "n").join(members, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents among all documents."""
    return similar_documents(read_table(spark, folder, "documents"))
