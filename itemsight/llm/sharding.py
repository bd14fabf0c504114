"""Placing documents into shards by a weighted hash tree.

Shards hang on racks and racks on regions.  A document descends the tree: at
each level every child draws ``-ln(u) / weight`` with a uniform ``u`` hashed
from the document id and the child's name, and the smallest draw wins, so a
child wins with a probability proportional to its weight.  A draw depends on
nothing but its own child, hence a change of weights moves documents only
into subtrees that grew and out of subtrees that shrank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsight.llm.common import number_in_groups, read_table

#: Regions, each a list of racks, each a mapping from shard number to weight.
Tree = list[list[dict[int, float]]]


def even_tree(shards: int, racks: int = 2, per_rack: int = 4) -> Tree:
    """Shards of weight 1, ``per_rack`` to a rack and ``racks`` to a region."""
    rack_list = [dict.fromkeys(range(i, min(i + per_rack, shards)), 1.0) for i in range(0, shards, per_rack)]
    return [rack_list[i : i + racks] for i in range(0, len(rack_list), racks)]


def add_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard in a region of its own: no existing region
    changes its weight, so documents move into the new shard only."""
    new = 1 + max(shard for region in tree for rack in region for shard in rack)
    return [*tree, [{new: weight}]]


def _draw(key: Column, name: str, weight: float) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / F.lit(float(weight))


def _choose(key: Column, children: list[tuple[str, float, Column]]) -> Column:
    """The value of the child with the smallest draw; the others' values are
    not evaluated."""
    children = [child for child in children if child[1] > 0]
    if len(children) == 1:
        return children[0][2]
    draws = [_draw(key, name, weight) for name, weight, _ in children]
    smallest = F.least(*draws)
    chosen = F.when(draws[0] == smallest, children[0][2])
    for draw, (_, _, value) in zip(draws[1:-1], children[1:-1]):
        chosen = chosen.when(draw == smallest, value)
    return chosen.otherwise(children[-1][2])


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a row: region, rack and shard drawn in turn."""
    regions = []
    for r, region in enumerate(tree):
        racks = []
        for k, rack in enumerate(region):
            leaves = [(f"shard {s}", weight, F.lit(s)) for s, weight in rack.items()]
            racks.append((f"rack {r}/{k}", sum(rack.values()), _choose(key, leaves)))
        regions.append((f"region {r}", sum(weight for _, weight, _ in racks), _choose(key, racks)))
    return _choose(key, regions)


def shard_documents(docs: DataFrame, tree: Tree, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document a shard and a gapless slot from 0 in it.

    Returns ``doc_id, size, text_crc32, shard, slot, grown_shard``: ``size``
    is the text's UTF-8 bytes plus 1 (1 for a null text, whose checksum is 0)
    and ``grown_shard`` the shard after ``add_shard``.  Each row is placed by
    its id alone; repeated rows get slots of their own, a null id hashes like
    one fixed value, other columns are ignored, and an empty table gives an
    empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col(id_col), tree).cast("int").alias("shard"),
        shard_of(F.col(id_col), add_shard(tree)).cast("int").alias("grown_shard"),
    )
    return number_in_groups(rows, ["shard"], ["doc_id", "text_crc32"], F.xxhash64("doc_id", F.lit("slot")), "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 equal shards, and where each would lie with 17."""
    placed = shard_documents(read_table(spark, folder, "documents"), even_tree(16))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )
