"""Declared schemas of the input tables and a reader that never infers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# One schema per table; Parquet files are read with these, so a file with
# extra columns or another column order still yields the same DataFrame.
SCHEMAS: dict[str, str] = {
    "gene_expression": "patient_id STRING, gene_id INT, expression_value DOUBLE",
    "patients": "patient_id STRING, age INT, sex STRING, site STRING, diseases STRING, response STRING",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT",
    "itemset_lines": "line STRING",
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
