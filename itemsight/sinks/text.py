"""Render results as text lines and write them.

Lines are built with column expressions; numbers use the exact shortest
decimal form (``itemsight.functions.numbers``).  A sorted DataFrame is written
as range-partitioned part files, so reading the files in name order gives
the lines in result order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsight.functions.numbers import shortest_decimal


def count_lines(counts: DataFrame, key: str = "disease", value: str = "count") -> DataFrame:
    """``key<TAB>count`` in plain digits."""
    return counts.select(F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("line"))


def itemset_lines(itemsets: DataFrame) -> DataFrame:
    """``support<TAB>item<TAB>item...`` with items ascending, no trailing tab."""
    items = F.array_sort(F.col("items")).cast("array<string>")
    return itemsets.select(F.concat_ws("\t", F.col("support").cast("string"), items).alias("line"))


def rule_lines(rules: DataFrame) -> DataFrame:
    """``a b<TAB>c<TAB>confidence``: antecedent items joined by spaces, the
    consequent item, and the confidence as the shortest decimal that reads
    back as the same 32-bit float."""
    return rules.select(
        F.concat_ws(
            "\t",
            F.array_join(F.col("antecedent").cast("array<string>"), " "),
            F.array_join(F.col("consequent").cast("array<string>"), " "),
            shortest_decimal("confidence", float32=True),
        ).alias("line")
    )


def average_lines(averages: DataFrame, key: str = "genre", value: str = "avg_rating") -> DataFrame:
    """``key,value`` with the value as its shortest round-tripping decimal;
    no quoting."""
    return averages.select(F.concat(F.col(key), F.lit(","), shortest_decimal(value)).alias("line"))


def top_list_lines(tops: DataFrame) -> DataFrame:
    """``genre,[title:count, title:count, ...]`` with titles written as they
    are (no quoting or escaping)."""
    entries = F.transform(
        "top_movies",
        lambda e: F.concat(e["title"], F.lit(":"), e["rating_count"].cast("string")),
    )
    return tops.select(F.concat(F.col("genre"), F.lit(",["), F.array_join(entries, ", "), F.lit("]")).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files into a new folder ``path``."""
    lines.select("line").write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written folder, as column ``line``, in the order written:
    by part file, block and place in it."""
    place = ["_metadata.file_name", "_metadata.file_block_start", F.monotonically_increasing_id()]
    return spark.read.text(path).orderBy(*place).select(F.col("value").alias("line"))
