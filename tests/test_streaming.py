"""Incremental jobs: results equal the batch jobs, and a stopped stream
resumes without losing or double counting rows when new files arrive."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from itemsight import streaming
from itemsight.plans import cohort, movies
from itemsight.sources.tables import read_table
from tests.oracle import compare


def _split(spark, data_dir, table, target, parts):
    rows = read_table(spark, os.path.join(data_dir, "odd"), table)
    chunks = rows.randomSplit([1.0] * parts, seed=3)
    os.makedirs(target, exist_ok=True)
    return chunks


def test_genre_average_resumes_after_stop(spark, data_dir, scratch):
    src = os.path.join(scratch, "ratings")
    chunks = _split(spark, data_dir, "ratings", src, 3)
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    folder = os.path.join(data_dir, "odd")
    chunks[0].write.parquet(os.path.join(src, "a"))
    chunks[1].write.parquet(os.path.join(src, "b"))
    first = streaming.genre_average_rating_stream(spark, folder, checkpoint=ck, output=out,
                                                  max_files_per_trigger=1, source=src + "/*")
    assert first.count() > 0
    chunks[2].write.parquet(os.path.join(src, "c"))
    again = streaming.genre_average_rating_stream(spark, folder, checkpoint=ck, output=out,
                                                  max_files_per_trigger=1, source=src + "/*")
    assert compare(again.collect(), movies.genre_average_rating(spark, folder).collect()) is None


def test_top_movies_and_marker_streams_equal_batch(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = streaming.genre_top_movies_stream(spark, folder).collect()
    assert compare(got, movies.top_k_per_group(spark, folder).collect()) is None
    got = streaming.cohort_marker_counts_stream(spark, folder).collect()
    assert compare(got, cohort.cohort_marker_counts(spark, folder).collect(), ordered=True) is None


def test_daily_stream_keeps_late_rows(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    src = os.path.join(scratch, "ratings")
    ratings = read_table(spark, folder, "ratings")
    # six files in row order, one per batch, with a stop after the third: re-delivered rows are years late
    ordered = ratings.coalesce(1).withColumn("_b", F.floor(F.monotonically_increasing_id() * 6 / ratings.count()))
    ordered.write.partitionBy("_b").parquet(os.path.join(scratch, "parts"))
    run = {"checkpoint": os.path.join(scratch, "ck"), "output": os.path.join(scratch, "out"), "max_files_per_trigger": 1}
    for part in range(6):
        spark.read.parquet(os.path.join(scratch, "parts", f"_b={part}")).coalesce(1).write.parquet(os.path.join(src, str(part)))
        if part in (2, 5):
            got = streaming.genre_daily_ratings_stream(spark, folder, source=src + "/*", **run)
    entries = movies.genre_entries(read_table(spark, folder, "movies")).select("movie_id", "genre")
    rated = ratings.filter(F.col("rating").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int"))
    want = rated.join(entries, "movie_id").groupBy("genre", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    assert compare(got.collect(), want.collect()) is None
