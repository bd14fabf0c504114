"""Equi-joins of the cohort and rating jobs.

Both sides are reduced to one row per join key (with a multiplicity) before
they meet, so a key that is hot on both sides never multiplies inside one
task; where the result is the many-to-many rows themselves they are
expanded after the join by ``replicate_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsight.operators.skew import replicate_rows


def join_disease_expression(pairs: DataFrame, markers: DataFrame) -> DataFrame:
    """``(disease, patient_id)`` once per (cancer pair, marker row) with the
    same patient: repeats on either side multiply."""
    left = pairs.groupBy("patient_id", "disease").agg(F.count(F.lit(1)).alias("_a"))
    right = markers.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_b"))
    joined = left.join(right, "patient_id").select("disease", "patient_id", (F.col("_a") * F.col("_b")).alias("_n"))
    return replicate_rows(joined, "_n")


def marker_pair_counts(pairs: DataFrame, markers: DataFrame) -> DataFrame:
    """``(disease, count)``: the number of (cancer pair, marker row) pairs per
    disease, computed from per-patient counts without forming the pairs."""
    left = pairs.groupBy("patient_id", "disease").agg(F.count(F.lit(1)).alias("_a"))
    right = markers.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_b"))
    joined = left.join(right, "patient_id")
    return joined.groupBy("disease").agg(F.sum(F.col("_a") * F.col("_b")).alias("count"))


def join_cohort_baskets(cohort: DataFrame, baskets: DataFrame) -> DataFrame:
    """``(patient_id, items)`` once per cohort row whose patient has a basket.

    A patient's cohort rows are counted before the join and their copies of the
    basket made after it, spread over all tasks."""
    counted = cohort.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_n"))
    return replicate_rows(baskets.join(counted, "patient_id"), "_n")


def join_genre_ratings(entries: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(movie_id, genre, rating)`` per genre entry and rating of its movie."""
    per_movie = entries.groupBy("movie_id", "genre").agg(F.count(F.lit(1)).alias("_a"))
    rated = ratings.select("movie_id", "rating")
    counted = rated.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("_b"))
    joined = per_movie.join(counted, "movie_id").select(
        "movie_id", "genre", "rating", (F.col("_a") * F.col("_b")).alias("_n"))
    return replicate_rows(joined, "_n")


def join_genre_counts(entries: DataFrame, counts: DataFrame) -> DataFrame:
    """``(genre, title, movie_id, rating_count)`` per genre entry of a movie
    with a count; one count row per movie, so entries are not multiplied."""
    return entries.join(counts, "movie_id").select("genre", "title", "movie_id", "rating_count")
