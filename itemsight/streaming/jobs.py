"""The incremental jobs.

Each job streams one table, keeps the smallest state that answers its
question (per-movie counts, per-disease counts, per-(genre, day) sums) and
refreshes its result folder after every batch.  A call processes everything
that has arrived since the previous call with the same ``checkpoint`` and
``output`` (or all input, for new folders) and returns the current result;
scheduling it repeatedly, or as often as files land, keeps the result fresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsight.functions.text import trim_control
from itemsight.operators import filters as flt
from itemsight.operators import generators as gen
from itemsight.operators.ranking import top_k_per_group
from itemsight.plans import rating_history
from itemsight.session import materialize, scratch_path
from itemsight.sources import readers
from itemsight.sources.tables import SCHEMAS, table_path
from itemsight.streaming.results import all_batches, change_writer, combined_changes, latest_snapshot, snapshot_writer


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 source: str | None = None) -> DataFrame:
    """Stream the files of table ``name``: ``source`` when given (a folder new
    files land in), else ``<folder>/<name>.parquet``, file or folder."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = source or table_path(folder, name)
    # A one-character class makes a plain path a pattern matching exactly
    # itself, which the file source accepts for a single file as well as a
    # folder; paths that already are patterns are used as given.
    path = path.rstrip("/")
    if not any(ch in path for ch in "*?[{"):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _locations(spark: SparkSession, label: str, checkpoint: str | None, output: str | None):
    root = None
    if checkpoint is None or output is None:
        root = scratch_path(spark, f"stream-{label}")
    return checkpoint or f"{root}/checkpoint", output or f"{root}/result"


def _run(stream: DataFrame, mode: str, writer, checkpoint: str) -> None:
    """Process every file that has arrived since the last run, in micro-batches,
    then stop.  Scheduling the job again continues from the checkpoint."""
    query = stream.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


# --------------------------------------------------------------------------
# Marker counts per cancer
# --------------------------------------------------------------------------

def cohort_marker_counts_stream(spark: SparkSession, folder: str, checkpoint: str | None = None,
                                output: str | None = None, max_files_per_trigger: int | None = None,
                                source: str | None = None) -> DataFrame:
    """Per-cancer marker counts maintained while measurements stream in.

    Each batch's marker rows meet the fixed metadata (cancer tokens counted
    per patient) and only per-disease sums are kept as state.
    """
    checkpoint, output = _locations(spark, "marker-counts", checkpoint, output)
    rows = stream_table(spark, folder, "gene_expression", max_files_per_trigger, source)
    markers = flt.filter_marker_gene(rows.select(trim_control("patient_id").alias("patient_id"), "gene_id",
                                                 "expression_value"))
    pairs = readers.cancer_pairs(readers.read_patients(spark, folder))
    # the metadata is fixed for the run: aggregate and write it once, so each
    # micro-batch joins a small written table instead of re-reading the source
    per_patient = materialize(pairs.groupBy("patient_id", "disease").agg(F.count(F.lit(1)).alias("_n")),
                              "stream-cancers")
    counts = markers.select("patient_id").join(per_patient, "patient_id").groupBy("disease").agg(
        F.sum("_n").alias("count"))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select("disease", F.col("count").cast("bigint").alias("count"))

    _run(counts, "complete", snapshot_writer(output, shape), checkpoint)
    result = latest_snapshot(spark, output, "disease STRING, count BIGINT")
    return result.orderBy(F.col("count").desc(), F.col("disease").asc())


# --------------------------------------------------------------------------
# Genre averages and top movies
# --------------------------------------------------------------------------

def _movie_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog's genre entries, written once for the run (the catalog is
    fixed while ratings stream)."""
    return materialize(gen.explode_genres(readers.read_movies(spark, folder)), "stream-entries")


def genre_average_rating_stream(spark: SparkSession, folder: str, checkpoint: str | None = None,
                                output: str | None = None, max_files_per_trigger: int | None = None,
                                source: str | None = None) -> DataFrame:
    """Genre average ratings maintained while ratings stream in.

    State is one (sum, count) per movie; every batch joins it to the fixed
    catalog and writes the per-genre means.  Late rows count like any other.
    """
    checkpoint, output = _locations(spark, "genre-averages", checkpoint, output)
    rows = stream_table(spark, folder, "ratings", max_files_per_trigger, source)
    per_movie = rows.filter(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.sum("rating").alias("_sum"), F.count("rating").alias("_n"))
    entries = _movie_entries(spark, folder).select("movie_id", "genre")

    def shape(batch: DataFrame) -> DataFrame:
        return entries.join(batch, "movie_id").groupBy("genre").agg((F.sum("_sum") / F.sum("_n")).alias("avg_rating"))

    _run(per_movie, "complete", snapshot_writer(output, shape), checkpoint)
    return latest_snapshot(spark, output, "genre STRING, avg_rating DOUBLE")


def genre_top_movies_stream(spark: SparkSession, folder: str, k: int = 5, checkpoint: str | None = None,
                            output: str | None = None, max_files_per_trigger: int | None = None,
                            source: str | None = None) -> DataFrame:
    """Each genre's k most-rated entries maintained while ratings stream in.

    State is one count per movie; every batch ranks the counted catalog
    entries per genre (a partial top-k before the shuffle) and writes the
    ranking.
    """
    checkpoint, output = _locations(spark, "genre-top", checkpoint, output)
    rows = stream_table(spark, folder, "ratings", max_files_per_trigger, source)
    counts = rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))
    entries = _movie_entries(spark, folder)
    order = [F.col("rating_count").desc(), F.col("title").asc(), F.col("movie_id").asc()]

    def shape(batch: DataFrame) -> DataFrame:
        ranked = top_k_per_group(entries.join(batch, "movie_id"), "genre", order, k)
        return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "rating_count")

    _run(counts, "complete", snapshot_writer(output, shape), checkpoint)
    return latest_snapshot(spark, output,
                           "genre STRING, rank INT, movie_id BIGINT, title STRING, rating_count BIGINT")


# --------------------------------------------------------------------------
# Daily totals per genre, with late rows
# --------------------------------------------------------------------------

def genre_daily_ratings_stream(spark: SparkSession, folder: str, checkpoint: str | None = None,
                               output: str | None = None, max_files_per_trigger: int | None = None,
                               source: str | None = None) -> DataFrame:
    """Per genre and UTC day, the number and mean of ratings, maintained
    while ratings stream in.

    Every batch sums its ratings per movie and day, joins the sums to the
    catalog and writes the totals per genre and day to a folder of its own;
    the result adds up all folders.  No state waits for late rows, so a row
    counts however late it comes, and a replayed batch replaces its folder.
    """
    checkpoint, output = _locations(spark, "genre-daily", checkpoint, output)
    rows = stream_table(spark, folder, "ratings", max_files_per_trigger, source).select("movie_id", "rating", "ts")
    entries = _movie_entries(spark, folder).select("movie_id", "genre")

    def shape(batch: DataFrame) -> DataFrame:
        day = F.date_from_unix_date(F.floor(F.col("ts") / F.lit(86400)).cast("int")).alias("day")
        sums = batch.filter(F.col("rating").isNotNull()).groupBy("movie_id", day).agg(
            F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
        return sums.join(entries, "movie_id").groupBy("genre", "day").agg(
            F.sum("_n").alias("n_ratings"), F.sum("_sum").alias("total"))

    _run(rows, "append", snapshot_writer(output, shape), checkpoint)
    totals = all_batches(spark, output, "genre STRING, day DATE, n_ratings BIGINT, total DOUBLE")
    return totals.groupBy("genre", "day").agg(
        F.sum("n_ratings").alias("n_ratings"), (F.sum("total") / F.sum("n_ratings")).alias("avg_rating"))


# The same result as one batch statement over the whole table (DuckDB).
GENRE_DAILY_RATINGS_SQL = (
    "WITH entries AS (SELECT m.movie_id, g AS genre FROM movies m, "
    "unnest(list_filter(string_split(m.genres, '|'), lambda t: t <> '')) AS u(g) "
    "WHERE m.genres IS NOT NULL AND m.genres <> '') "
    "SELECT e.genre, CAST(DATE '1970-01-01' + CAST(floor(r.ts / 86400) AS INTEGER) AS DATE) AS day, "
    "CAST(COUNT(*) AS BIGINT) AS n_ratings, AVG(r.rating) AS avg_rating "
    "FROM entries e JOIN ratings r USING (movie_id) WHERE r.rating IS NOT NULL GROUP BY 1, 2"
)


# --------------------------------------------------------------------------
# Each user's current ratings and periods of activity
# --------------------------------------------------------------------------

def current_ratings(spark: SparkSession, folder: str, checkpoint: str | None = None, output: str | None = None,
                    max_files_per_trigger: int | None = None, source: str | None = None) -> DataFrame:
    """Each user's newest rating of each movie, kept while ratings stream in
    late, repeated or revised.

    Every batch writes the newest of its own ratings; the newest over all
    batches is the result.  It depends on the times in the rows alone, so no
    state has to wait for late ones and their order does not matter.
    """
    checkpoint, output = _locations(spark, "current-ratings", checkpoint, output)
    newest = rating_history.latest_ratings
    rows = stream_table(spark, folder, "ratings", max_files_per_trigger, source)
    _run(rows, "append", change_writer(output, newest, newest), checkpoint)
    return combined_changes(spark, output, SCHEMAS["ratings"], newest).select("user_id", "movie_id", "rating", "ts")


def rating_sessions(spark: SparkSession, folder: str, max_gap: int = rating_history.SESSION_GAP, checkpoint: str | None = None,
                    output: str | None = None, max_files_per_trigger: int | None = None, source: str | None = None) -> DataFrame:
    """Each user's ratings in sessions without a pause of more than
    ``max_gap`` seconds, kept while ratings stream in.

    The stream's state remembers the ratings seen, so that repeated rows count
    once, however late.  Every batch writes pieces of sessions; a late rating
    is a piece of its own that may lengthen a session or join two.
    """
    checkpoint, output = _locations(spark, "rating-sessions", checkpoint, output)
    rows = rating_history.rated(stream_table(spark, folder, "ratings", max_files_per_trigger, source))
    rows = rows.dropDuplicates(["user_id", "movie_id", "ts", "rating"])

    def pieces(batch: DataFrame) -> DataFrame:
        return rating_history.session_pieces(batch, max_gap)

    def joined(found: DataFrame) -> DataFrame:
        return rating_history.join_sessions(found, max_gap)

    _run(rows, "append", change_writer(output, pieces, joined), checkpoint)
    schema = "user_id BIGINT, session_start BIGINT, session_end BIGINT, n_ratings BIGINT, total DOUBLE"
    sessions = combined_changes(spark, output, schema, joined)
    return sessions.select("user_id", "session_start", "session_end", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("avg_rating"))
