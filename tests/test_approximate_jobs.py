"""Jobs without an exact SQL statement: checked against exact results
computed by the exact jobs on the same tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from itemsight.plans import genesets, movies


@pytest.mark.parametrize("eps", [0.001, 0.05, 0.2])
def test_approx_top_movies_within_bounds(spark, data_dir, eps):
    folder = os.path.join(data_dir, "odd")
    exact = defaultdict(dict)
    totals = defaultdict(int)
    for r in movies.join_genre_counts(spark, folder).collect():
        exact[r.genre][(r.movie_id, r.title)] = r.rating_count
        totals[r.genre] += r.rating_count
    fifth = {}
    for genre, counts in exact.items():
        ordered = sorted((c for c in counts.values()), reverse=True)
        fifth[genre] = ordered[4] if len(ordered) >= 5 else 0
    rows = movies.approx_genre_top_movies(spark, folder, eps=eps).collect()
    per_genre = defaultdict(list)
    for r in rows:
        per_genre[r.genre].append(r)
    for genre, got in per_genre.items():
        assert len(got) <= 5
        assert sorted(r["rank"] for r in got) == list(range(1, len(got) + 1))
        by_rank = sorted(got, key=lambda r: r["rank"])
        assert all(a.rating_count >= b.rating_count for a, b in zip(by_rank, by_rank[1:]))
        for r in got:
            true = exact[genre][(r.movie_id, r.title)]
            assert abs(true - r.rating_count) <= eps * totals[genre]
            assert true >= fifth[genre] - eps * totals[genre]


def test_approx_gene_sets_sampled_path(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    eps = 0.1
    exact = {tuple(r["items"]): r.support for r in genesets.frequent_gene_sets(spark, folder, 0.3, 4).collect()}
    n = genesets.support_threshold(spark, folder).first().n_transactions
    got = {tuple(r["items"]): r.support
           for r in genesets.approx_frequent_gene_sets(spark, folder, sample_rate=0.5).collect()}
    assert got
    every = {tuple(r["items"]): r.support
             for r in genesets.frequent_gene_sets(spark, folder, 0.05, 4).collect()}
    for items, support in got.items():
        true = every.get(items, exact.get(items, 0))
        assert abs(true - support) <= eps * n
    for items, support in exact.items():
        if support >= (0.3 + eps) * n:
            assert items in got


def test_approx_gene_sets_exact_when_small(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    exact = {tuple(r["items"]): r.support for r in genesets.frequent_gene_sets(spark, folder).collect()}
    got = {tuple(r["items"]): r.support for r in genesets.approx_frequent_gene_sets(spark, folder).collect()}
    assert got == exact


def test_preview_is_a_bounded_subset(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    full = {r.genre: r.avg_rating for r in movies.genre_average_rating(spark, folder).collect()}
    shown = movies.preview(spark, folder, n=10).collect()
    assert len(shown) == min(10, len(full))
    assert len({r.genre for r in shown}) == len(shown)
    assert all(full[r.genre] == r.avg_rating for r in shown)
