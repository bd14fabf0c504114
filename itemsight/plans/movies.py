"""Movie jobs over ``movies`` and ``ratings``.

A catalog row is usable when it has a genre list; each ``|``-separated token
is a genre entry of that row (repeated rows and tokens repeat).  Ratings are
counted per movie before they meet the catalog, so the twenty movies every
user rates cost one partial row per task, not one row per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsight.operators import aggregations as agg
from itemsight.operators import approximate
from itemsight.operators import generators as gen
from itemsight.operators import joins
from itemsight.operators import mining
from itemsight.operators.ranking import collect_sorted as collect_sorted_op
from itemsight.operators.ranking import preview as preview_op
from itemsight.operators.ranking import top_k_per_group as top_k_op
from itemsight.operators.rules import double_rules
from itemsight.session import scratch_path
from itemsight.sinks import text as sink
from itemsight.sources import readers
from itemsight.sources.tables import read_table

# Catalog entries are broadcast to the ratings scan only when counted at or
# below this many rows.
BROADCAST_ENTRY_ROWS = 2_000_000


def entry_order() -> list:
    """Rating count descending, then title (code point order), then movie id."""
    return [F.col("rating_count").desc(), F.col("title").asc(), F.col("movie_id").asc()]


# --------------------------------------------------------------------------
# Building blocks
# --------------------------------------------------------------------------

def genre_entries(movies: DataFrame) -> DataFrame:
    """``(movie_id, title, genre)`` per genre token of each usable catalog row."""
    usable = movies.filter(F.col("genres").isNotNull() & (F.col("genres") != F.lit("")))
    return gen.explode_genres(usable)


def rating_counts(ratings: DataFrame) -> DataFrame:
    """``(movie_id, rating_count)``: ratings rows per movie, any rating value."""
    return agg.count_by_key(ratings.select("movie_id"), "movie_id", "rating_count")


def rating_sums(ratings: DataFrame) -> DataFrame:
    """``(movie_id, _sum, _n)`` over the ratings that have a value."""
    rated = ratings.filter(F.col("rating").isNotNull())
    return rated.groupBy("movie_id").agg(F.sum("rating").alias("_sum"), F.count("rating").alias("_n"))


def counted_entries_of(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(genre, title, movie_id, rating_count)`` for entries of rated movies."""
    return joins.join_genre_counts(genre_entries(movies), rating_counts(ratings))


def genre_averages(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``genre_average_rating`` on read DataFrames (Parquet or parsed text):
    sums and counts per movie are joined to the genre entries and added up,
    so every (entry, rating) pair weighs one without being formed."""
    entries = genre_entries(movies).select("movie_id", "genre")
    return entries.join(rating_sums(ratings), "movie_id").groupBy("genre").agg(
        (F.sum("_sum") / F.sum("_n")).alias("avg_rating"))


def ranked_entries(movies: DataFrame, ratings: DataFrame, k: int = 5) -> DataFrame:
    """``top_k_per_group`` on read DataFrames."""
    ranked = top_k_op(counted_entries_of(movies, ratings), "genre", entry_order(), k)
    return ranked.select("genre", "rank", "movie_id", "title", "rating_count")


def top_lists(movies: DataFrame, ratings: DataFrame, k: int = 5) -> DataFrame:
    """``genre_top_movies`` on read DataFrames."""
    ranked = ranked_entries(movies, ratings, k)
    lists = ranked.groupBy("genre").agg(
        F.array_sort(F.collect_list(F.struct("rank", "title", "rating_count"))).alias("_l"))
    return lists.select("genre", F.transform("_l", lambda e: F.struct(
        e["title"].alias("title"), e["rating_count"].alias("rating_count"))).alias("top_movies"))


def _tables(spark: SparkSession, folder: str):
    return read_table(spark, folder, "movies"), read_table(spark, folder, "ratings")


def counted_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Counted genre entries of the folder's tables."""
    return counted_entries_of(*_tables(spark, folder))


# --------------------------------------------------------------------------
# Readers and per-movie jobs
# --------------------------------------------------------------------------

def read_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows with a genre list."""
    return readers.read_movies(spark, folder)


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """``(movie_id, rating)`` of ratings with a value."""
    return readers.read_ratings(spark, folder)


def read_rating_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The rated movie of every ratings row."""
    return readers.read_rating_keys(spark, folder)


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings as ``(movie_id, user_id, rating)``; values unchanged."""
    return read_table(spark, folder, "ratings").select("movie_id", "user_id", "rating")


def count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings rows per movie."""
    return rating_counts(read_table(spark, folder, "ratings"))


def average_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and number of the ratings with a value, per movie."""
    return agg.average_by_key(readers.read_ratings(spark, folder), "movie_id", "rating", "avg_rating", "n_ratings")


def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    """One ``(movie_id, title, genre)`` row per genre entry."""
    return genre_entries(read_table(spark, folder, "movies"))


def join_genre_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """``(movie_id, genre, rating)`` per genre entry and rating with a value."""
    movie_rows, ratings = _tables(spark, folder)
    return joins.join_genre_ratings(genre_entries(movie_rows), ratings.filter(F.col("rating").isNotNull()))


def join_genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Genre entries of rated movies with the movie's rating count."""
    return counted_entries(spark, folder)


def project_struct(spark: SparkSession, folder: str) -> DataFrame:
    """``(genre, movie={title, rating_count})`` per counted entry."""
    return counted_entries(spark, folder).select(
        "genre", F.struct("title", "rating_count").alias("movie"))


# --------------------------------------------------------------------------
# Genre averages
# --------------------------------------------------------------------------

def genre_average_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre, the mean of every rating of its entries (each pair of entry
    and rating weighs one)."""
    return genre_averages(*_tables(spark, folder))


def preview(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """At most ``n`` genre averages, for display."""
    return preview_op(genre_average_rating(spark, folder), n)


def write_averages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write ``genre,avg_rating`` lines and return them as written."""
    path = output or scratch_path(spark, "genre-averages")
    sink.write_lines(sink.average_lines(genre_average_rating(spark, folder)), path)
    return sink.read_lines(spark, path)


def genre_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre: rating pairs, their mean, and the distinct movies and users
    behind them.

    Counts and means come from per-movie sums joined to the entries.  The
    distinct users need (genre, user) pairs: the ratings meet the catalog's
    (movie, genre) pairs, broadcast when counted small, and one partially
    de-duplicated shuffle counts them.
    """
    movie_rows, ratings = _tables(spark, folder)
    entries = genre_entries(movie_rows).select("movie_id", "genre")
    sums = rating_sums(ratings)
    totals = entries.join(sums, "movie_id").groupBy("genre").agg(
        F.sum("_n").alias("n_ratings"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_rating"),
        F.countDistinct("movie_id").alias("n_movies"),
    )
    genres_of = entries.distinct()
    side = F.broadcast(genres_of) if genres_of.count() <= BROADCAST_ENTRY_ROWS else genres_of
    rated = ratings.filter(F.col("rating").isNotNull()).select("movie_id", "user_id")
    genre_users = rated.join(side, "movie_id").select("genre", "user_id").distinct()
    users = genre_users.groupBy("genre").agg(F.count(F.lit(1)).alias("n_users"))
    return totals.join(users, "genre").select("genre", "n_ratings", "avg_rating", "n_movies", "n_users")


# --------------------------------------------------------------------------
# Most-rated movies per genre
# --------------------------------------------------------------------------

def top_k_per_group(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k most-rated entries of each genre, one row per entry with its
    rank (count descending, then title, then movie id)."""
    return ranked_entries(*_tables(spark, folder), k)


def genre_top_movies(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per genre, the k most-rated entries as ``[(title, rating_count)]`` in
    rank order."""
    return top_lists(*_tables(spark, folder), k)


def genre_top_movies_by_mean(spark: SparkSession, folder: str, k: int = 5, min_ratings: int = 20) -> DataFrame:
    """Per genre, the k entries of highest mean rating among movies with at
    least ``min_ratings`` ratings, one row per entry with its rank (mean
    descending, then title, then movie id).  Null and NaN ratings don't count."""
    movie_rows, ratings = _tables(spark, folder)
    sums = rating_sums(ratings.filter(~F.isnan("rating"))).filter(F.col("_n") >= min_ratings)
    means = sums.select("movie_id", (F.col("_sum") / F.col("_n")).alias("avg_rating"), F.col("_n").alias("rating_count"))
    order = [F.col("avg_rating").desc(), F.col("title").asc(), F.col("movie_id").asc()]
    ranked = top_k_op(genre_entries(movie_rows).join(means, "movie_id"), "genre", order, k)
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "avg_rating", "rating_count")


def write_top_lists(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write ``genre,[title:count, ...]`` lines and return them as written."""
    path = output or scratch_path(spark, "top-lists")
    sink.write_lines(sink.top_list_lines(genre_top_movies(spark, folder)), path)
    return sink.read_lines(spark, path)


def collect_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre, every counted entry as ``(movie_id, title, rating_count)``,
    most-rated first (then title, movie id)."""
    entries = counted_entries(spark, folder)
    key = [(-F.col("rating_count")).alias("c"), F.col("title").alias("t"), F.col("movie_id").alias("m")]
    return collect_sorted_op(entries, "genre", ["movie_id", "title", "rating_count"], key, "movies")


# --------------------------------------------------------------------------
# Movies rated together
# --------------------------------------------------------------------------

def frequent_movie_sets(spark: SparkSession, folder: str, min_support: float = 0.02, max_size: int = 3) -> DataFrame:
    """Sets of up to ``max_size`` movies rated by at least ``min_support`` of
    the users; each user's distinct rated movies form one basket."""
    pairs = read_table(spark, folder, "ratings").select("user_id", "movie_id")
    sets = mining.frequent_itemsets(pairs, tid="user_id", item="movie_id", min_support=min_support, max_size=max_size)
    return sets.orderBy(F.col("support").desc(), F.col("items").asc())


def movie_association_rules(spark: SparkSession, folder: str, min_support: float = 0.02, max_size: int = 3,
                            min_confidence: float = 0.6) -> DataFrame:
    """Rules "users who rated these movies also rated that one" with double
    confidence strictly above ``min_confidence``."""
    return double_rules(frequent_movie_sets(spark, folder, min_support, max_size), min_confidence)


def approx_genre_top_movies(spark: SparkSession, folder: str, k: int = 5, eps: float = 0.001) -> DataFrame:
    """Approximate k most-rated entries per genre with estimated counts.

    Every rating is paired with each genre of its movie (the catalog's
    distinct (genre, movie) pairs are broadcast when counted small) and fed
    into Spark's built-in frequent-items sketch, ``approx_top_k``, one per
    genre.  The sketches are built per task and merged before the shuffle,
    so only bounded summaries move and no per-movie table is formed.  With
    ``sketch_size(eps)`` counters a count is off by at most about
    ``3.5 / counters`` of the genre's total, below ``eps``; the k movies with
    the largest estimates give the genre's k best entries (each movie has at
    least one entry), ranked by estimate, then title, then movie id.
    """
    entries = genre_entries(read_table(spark, folder, "movies")).groupBy("genre", "movie_id", "title").agg(
        F.count(F.lit(1)).alias("mult"))
    pairs = entries.select("genre", "movie_id").distinct()
    side = F.broadcast(pairs) if pairs.count() <= BROADCAST_ENTRY_ROWS else pairs
    rated = readers.read_rating_keys(spark, folder).join(side, "movie_id")
    sketch = f"approx_top_k(movie_id, {int(k)}, {approximate.sketch_size(eps)})"
    tops = rated.groupBy("genre").agg(F.expr(sketch).alias("_top"))
    estimates = tops.select("genre", F.explode("_top").alias("_e")).select(
        "genre", F.col("_e.item").alias("movie_id"), F.col("_e.count").alias("rating_count"))
    per_entry = estimates.join(entries, ["genre", "movie_id"])
    copies = per_entry.select("genre", "movie_id", "title", "rating_count",
                              F.explode(F.array_repeat(F.lit(0), F.least(F.col("mult"), F.lit(k)).cast("int"))).alias("_c"))
    ranked = top_k_op(copies, "genre", entry_order(), k)
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "movie_id", "title",
                         F.col("rating_count").cast("bigint").alias("rating_count"))


# --------------------------------------------------------------------------
# SQL statements of the same results
# --------------------------------------------------------------------------

_ENTRIES = (
    "entries AS (SELECT m.movie_id, m.title, g AS genre FROM movies m, "
    "unnest(list_filter(string_split(m.genres, '|'), lambda t: t <> '')) AS u(g) "
    "WHERE m.genres IS NOT NULL AND m.genres <> '')"
)
_COUNTS = "counts AS (SELECT movie_id, COUNT(*) AS rating_count FROM ratings GROUP BY movie_id)"
_COUNTED = (
    "counted AS (SELECT e.genre, e.title, e.movie_id, CAST(c.rating_count AS BIGINT) AS rating_count "
    "FROM entries e JOIN counts c USING (movie_id))"
)

READ_MOVIES_SQL = "SELECT movie_id, title, genres FROM movies WHERE genres IS NOT NULL AND genres <> ''"
READ_RATINGS_SQL = "SELECT movie_id, rating FROM ratings WHERE rating IS NOT NULL"
READ_RATING_KEYS_SQL = "SELECT movie_id FROM ratings"
PROJECT_COLUMNS_SQL = "SELECT movie_id, user_id, rating FROM ratings"
COUNT_BY_KEY_SQL = "SELECT movie_id, CAST(COUNT(*) AS BIGINT) AS rating_count FROM ratings GROUP BY movie_id"
AVERAGE_BY_KEY_SQL = (
    "SELECT movie_id, AVG(rating) AS avg_rating, CAST(COUNT(rating) AS BIGINT) AS n_ratings FROM ratings "
    "WHERE rating IS NOT NULL GROUP BY movie_id"
)
EXPLODE_GENRES_SQL = "WITH " + _ENTRIES + " SELECT movie_id, title, genre FROM entries"
JOIN_GENRE_RATINGS_SQL = (
    "WITH " + _ENTRIES + " SELECT e.movie_id, e.genre, r.rating FROM entries e JOIN ratings r USING (movie_id) "
    "WHERE r.rating IS NOT NULL"
)
JOIN_GENRE_COUNTS_SQL = "WITH " + ", ".join([_ENTRIES, _COUNTS, _COUNTED]) + " SELECT * FROM counted"
PROJECT_STRUCT_SQL = (
    "WITH " + ", ".join([_ENTRIES, _COUNTS, _COUNTED])
    + " SELECT genre, {'title': title, 'rating_count': rating_count} AS movie FROM counted"
)
GENRE_AVERAGE_RATING_SQL = (
    "WITH " + _ENTRIES + " SELECT e.genre, AVG(r.rating) AS avg_rating FROM entries e JOIN ratings r USING (movie_id) "
    "WHERE r.rating IS NOT NULL GROUP BY e.genre"
)
WRITE_AVERAGES_SQL = (
    "WITH a AS (" + GENRE_AVERAGE_RATING_SQL + ") SELECT genre || ',' || CAST(avg_rating AS VARCHAR) AS line FROM a"
)
GENRE_RATING_STATS_SQL = (
    "WITH " + _ENTRIES + " SELECT e.genre, CAST(COUNT(*) AS BIGINT) AS n_ratings, AVG(r.rating) AS avg_rating, "
    "CAST(COUNT(DISTINCT e.movie_id) AS BIGINT) AS n_movies, CAST(COUNT(DISTINCT r.user_id) AS BIGINT) AS n_users "
    "FROM entries e JOIN ratings r USING (movie_id) WHERE r.rating IS NOT NULL GROUP BY e.genre"
)
_RANKED = (
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY rating_count DESC, title, movie_id) AS rank "
    "FROM counted)"
)
TOP_K_PER_GROUP_SQL = (
    "WITH " + ", ".join([_ENTRIES, _COUNTS, _COUNTED, _RANKED])
    + " SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, rating_count FROM ranked WHERE rank <= 5"
)
GENRE_TOP_MOVIES_BY_MEAN_SQL = (
    "WITH " + _ENTRIES + ", means AS (SELECT movie_id, AVG(rating) AS avg_rating, COUNT(*) AS rating_count FROM ratings "
    "WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY movie_id HAVING COUNT(*) >= 20), "
    "ranked AS (SELECT e.genre, e.movie_id, e.title, avg_rating, rating_count, row_number() OVER "
    "(PARTITION BY e.genre ORDER BY avg_rating DESC, e.title, e.movie_id) AS rank FROM entries e JOIN means USING (movie_id)) "
    "SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, avg_rating, rating_count FROM ranked WHERE rank <= 5"
)
GENRE_TOP_MOVIES_SQL = (
    "WITH " + ", ".join([_ENTRIES, _COUNTS, _COUNTED, _RANKED])
    + " SELECT genre, list({'title': title, 'rating_count': rating_count} ORDER BY rank) AS top_movies "
    "FROM ranked WHERE rank <= 5 GROUP BY genre"
)
COLLECT_SORTED_SQL = (
    "WITH " + ", ".join([_ENTRIES, _COUNTS, _COUNTED])
    + " SELECT genre, list({'movie_id': movie_id, 'title': title, 'rating_count': rating_count} "
    "ORDER BY rating_count DESC, title, movie_id) AS movies FROM counted GROUP BY genre"
)
WRITE_TOP_LISTS_SQL = (
    "WITH " + ", ".join([_ENTRIES, _COUNTS, _COUNTED, _RANKED])
    + " SELECT genre || ',[' || string_agg(title || ':' || CAST(rating_count AS VARCHAR), ', ' ORDER BY rank) || ']' AS line "
    "FROM ranked WHERE rank <= 5 GROUP BY genre"
)


def _movie_sets_sql(min_support: float, max_size: int) -> str:
    thr = f"(SELECT n FROM n) * CAST({min_support} AS DOUBLE)"
    head = (
        "WITH ti AS (SELECT DISTINCT user_id AS tid, movie_id AS g FROM ratings), "
        "n AS (SELECT COUNT(DISTINCT tid) AS n FROM ti), "
        f"f1 AS (SELECT g FROM ti GROUP BY g HAVING COUNT(*) >= {thr}), "
        "t AS (SELECT tid, g FROM ti WHERE g IN (SELECT g FROM f1))"
    )
    sets = []
    for k in range(1, max_size + 1):
        al = [f"t{i}" for i in range(k)]
        frm = " JOIN ".join(
            [f"t {al[0]}"] + [f"t {al[i]} ON {al[i]}.tid = {al[0]}.tid AND {al[i]}.g > {al[i-1]}.g" for i in range(1, k)])
        cols = ", ".join(f"{a}.g" for a in al)
        sets.append(f"SELECT [{cols}] AS items, COUNT(*) AS support FROM {frm} GROUP BY {cols} HAVING COUNT(*) >= {thr}")
    return head + ", sets AS (" + " UNION ALL ".join(sets) + ")"


FREQUENT_MOVIE_SETS_SQL = (
    _movie_sets_sql(0.02, 3) + " SELECT items, CAST(support AS BIGINT) AS support FROM sets ORDER BY support DESC, items"
)

MOVIE_ASSOCIATION_RULES_SQL = (
    _movie_sets_sql(0.02, 3) + ", "
    "split AS (SELECT s.items, s.support, x FROM sets s, unnest(s.items) AS u(x) WHERE len(s.items) >= 2), "
    "r AS (SELECT list_filter(sp.items, lambda y: y <> sp.x) AS antecedent, [sp.x] AS consequent, "
    "CAST(sp.support AS DOUBLE) / a.support AS confidence, CAST(sp.support AS BIGINT) AS support "
    "FROM split sp JOIN sets a ON a.items = list_filter(sp.items, lambda y: y <> sp.x)) "
    "SELECT * FROM r WHERE confidence > 0.6 ORDER BY confidence DESC, antecedent, consequent"
)
