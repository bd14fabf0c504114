"""Rating histories: streams with late, repeated and revised rows across
restarts, large groups cut into parts, and hand-made ratings."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from itemsight import streaming
from itemsight.operators.running import totals_before
from itemsight.sources.tables import SCHEMAS


def test_late_ratings_join_sessions(spark, scratch):
    day = 24 * 3600
    rows = [(1, 1, 4.0, 0), (1, 2, 2.0, 60 * day), (1, 1, 4.0, 0), (1, 3, 3.0, 30 * day), (1, 4, 5.0, 90 * day + 1), (2, 1, None, 0)]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], SCHEMAS["ratings"]).write.parquet(f"{scratch}/in/{i}")
        found = streaming.rating_sessions(spark, scratch, checkpoint=f"{scratch}/ck", output=f"{scratch}/out", source=f"{scratch}/in/*")
        sessions = sorted(tuple(r)[1:4] for r in found.collect())
        assert len(sessions) == [1, 2, 2, 1, 2, 2][i]
    assert sessions == [(0, 60 * day, 3), (90 * day + 1, 90 * day + 1, 1)]


def largest_partition(table):
    return max(r["count"] for r in table.groupBy(F.spark_partition_id()).count().collect())


def test_totals_before_across_parts(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.8 else rng.choice("ab"), rng.randint(0, 300), i) for i in range(3000)]
    table = spark.createDataFrame(rows, "g string, t long, i int")
    found = totals_before(table, "g", "t", {"n": F.lit(1), "s": F.col("i")}).collect()
    assert len(found) == 3000
    for r in rng.sample(found, 200):
        before = [i for g, t, i in rows if g == r["g"] and t < r["t"]]
        same = [i for g, t, i in rows if g == r["g"] and t == r["t"]]
        assert (r["n"], r["s"], r["n_equal"], r["s_equal"]) == (len(before), sum(before), len(same), sum(same))
