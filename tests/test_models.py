"""Recommendations, subtypes and sequences: against all possibilities on small
tables, and by their quality on the generated ones."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest

from itemsight.plans import  subtypes


@pytest.mark.parametrize("seed", range(3))
def test_subtypes_are_close_to_the_best_division(spark, seed):
    rng = random.Random(seed)
    baskets = [(i, sorted({g for g in range(8) if rng.random() < (0.7 if (g < 4) == (i % 2) else 0.3)} | {i % 8})) for i in range(11)]
    vectors = np.array([[g in items for g in range(8)] for _, items in baskets], float)

    def cost(division: np.ndarray) -> float:
        return sum(((part - part.mean(axis=0)) ** 2).sum() for part in (vectors[division == s] for s in (0, 1)) if len(part))

    found = dict(subtypes.divide_baskets(spark.createDataFrame(baskets, "id int, items array<int>"), 2).select("id", "subtype").collect())
    best = min(cost(np.array((0, *rest))) for rest in itertools.product((0, 1), repeat=10))
    assert cost(np.array([found[i] for i in range(11)])) <= 1.05 * best
