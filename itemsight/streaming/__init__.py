"""Incremental versions of the cohort and rating jobs (Structured Streaming).

Each job reads one table as a stream of files, keeps its progress and state
in a checkpoint folder, and after every micro-batch writes the current result
into a result folder.  Run again with the same ``checkpoint`` and ``output`` it
resumes where it stopped: rows already counted are not read again, and a
batch that is replayed after a failure overwrites its own result.
"""

from itemsight.streaming.jobs import (
    cohort_marker_counts_stream,
    current_ratings,
    genre_average_rating_stream,
    genre_daily_ratings_stream,
    genre_top_movies_stream,
    rating_sessions,
)

__all__ = [
    "cohort_marker_counts_stream",
    "current_ratings",
    "genre_average_rating_stream",
    "genre_daily_ratings_stream",
    "genre_top_movies_stream",
    "rating_sessions",
]
