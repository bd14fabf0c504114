"""Readers: Parquet tables with declared schemas, and the delimited text
files the same data arrives in."""

from itemsight.sources.tables import SCHEMAS, read_table, table_path
from itemsight.sources.readers import (
    CANCERS,
    cancer_pairs,
    classify_itemset_lines,
    parse_expression_lines,
    parse_itemset_lines,
    parse_movie_lines,
    parse_patient_lines,
    parse_rating_lines,
    read_expression,
    read_itemsets,
    read_movies,
    read_patients,
    read_rating_keys,
    read_ratings,
    scan_text,
    valid_patient_rows,
)

__all__ = [
    "CANCERS",
    "SCHEMAS",
    "cancer_pairs",
    "classify_itemset_lines",
    "parse_expression_lines",
    "parse_itemset_lines",
    "parse_movie_lines",
    "parse_patient_lines",
    "parse_rating_lines",
    "read_expression",
    "read_itemsets",
    "read_movies",
    "read_patients",
    "read_rating_keys",
    "read_ratings",
    "read_table",
    "scan_text",
    "table_path",
    "valid_patient_rows",
]
