"""Gapless numbers within groups of any size."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from itemsight.llm.common import number_in_groups, parts_of_large_groups


@pytest.fixture()
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", n)
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("count", [1, 8, 2000])
def test_numbers_are_gapless(spark, partitions, count):
    rows = spark.range(6000).select(
        "id", F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 3 == 1, F.col("id") % 1000).alias("kind")
    )  # one group and the rows without a group hold a third each
    partitions(count)
    numbered = number_in_groups(rows, ["kind"], ["id"], F.xxhash64("id"), "n").coalesce(8)
    assert numbered.columns == ["id", "kind", "n"]
    groups = defaultdict(list)
    for row in numbered.collect():
        groups[row["kind"]].append(row["n"])
    assert sum(map(len, groups.values())) == 6000
    assert all(sorted(numbers) == list(range(len(numbers))) for numbers in groups.values())


def test_few_parts_whatever_the_number_of_groups(spark, partitions):
    """What is broadcast depends on the partitions, not on groups times partitions."""
    rows = spark.range(40_000).select("id", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 4000).alias("kind"))
    partitions(2000)
    assert parts_of_large_groups(rows, ["kind"]).coalesce(8).collect() == [(-1, 1000)]
    partitions(4000)
    parts = parts_of_large_groups(rows, ["kind"]).coalesce(8).agg(F.sum("_parts")).first()[0]
    assert parts == 2000 and rows.select("kind").distinct().count() == 2001
