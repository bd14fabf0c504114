"""Typed readers for the five inputs.

Each input has two forms: a Parquet table (``read_*``) and the delimited text
it was exported from (``parse_*`` over the lines of ``scan_text``).  Both end in
the same typed DataFrame, so every operator downstream works on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsight.functions.text import (
    is_decimal_digits,
    split_dropping_trailing,
    trim_control,
    whitespace_tokens,
)
from itemsight.sources.tables import read_table

# The five cancer types that define the cohort (exact, case-sensitive names).
CANCERS = ("breast-cancer", "prostate-cancer", "pancreatic-cancer", "leukemia", "lymphoma")


# --------------------------------------------------------------------------
# Plain lines
# --------------------------------------------------------------------------

def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder, unchanged, as column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


# --------------------------------------------------------------------------
# Expression measurements
# --------------------------------------------------------------------------

def read_expression(spark: SparkSession, folder: str) -> DataFrame:
    """``gene_expression`` with trimmed patient ids; nothing else is touched.

    Null, NaN and out-of-range values are kept: filters decide later.
    """
    df = read_table(spark, folder, "gene_expression")
    return df.select(
        trim_control("patient_id").alias("patient_id"),
        "gene_id",
        "expression_value",
    )


def parse_expression_lines(lines: DataFrame, header_id: str = "patientid") -> DataFrame:
    """``patient,gene,value`` lines to typed rows.

    The header line (first field ``patientid``) is dropped.  Other lines must
    have a numeric gene and value: a malformed line raises under ANSI casts,
    as silently losing measurements would change every count downstream.
    Extra fields are ignored.
    """
    fields = F.split(F.col("line"), ",")
    first = trim_control(F.get(fields, 0))
    body = lines.filter(first != F.lit(header_id))
    fields = F.split(F.col("line"), ",")
    return body.select(
        trim_control(fields.getItem(0)).alias("patient_id"),
        trim_control(fields.getItem(1)).cast("int").alias("gene_id"),
        trim_control(fields.getItem(2)).cast("double").alias("expression_value"),
    )


# --------------------------------------------------------------------------
# Patient metadata
# --------------------------------------------------------------------------

def valid_patient_rows(patients: DataFrame) -> Column:
    """A metadata row is well formed unless it is the header read as data
    (id ``id``) or its sixth field is missing (``response`` null or empty)."""
    return (
        (trim_control("patient_id") != F.lit("id"))
        & F.col("response").isNotNull()
        & (F.col("response") != F.lit(""))
    )


def read_patients(spark: SparkSession, folder: str, count_dropped: bool = False) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Well-formed metadata rows as ``(patient_id trimmed, diseases)``.

    With ``count_dropped`` also returns a one-row DataFrame with the number of
    dropped rows.
    """
    raw = read_table(spark, folder, "patients")
    return _keep_valid_patients(raw, count_dropped)


def _keep_valid_patients(raw: DataFrame, count_dropped: bool):
    ok = valid_patient_rows(raw)
    kept = raw.filter(ok).select(trim_control("patient_id").alias("patient_id"), "diseases")
    if not count_dropped:
        return kept
    dropped = raw.agg(F.count_if(~F.coalesce(ok, F.lit(False))).alias("dropped"))
    return kept, dropped


def parse_patient_lines(lines: DataFrame, count_dropped: bool = False):
    """Six comma-separated fields per line: id, four unread fields with the
    diseases in field 4, and a sixth field.  Lines without exactly six fields
    (after dropping trailing empty ones) and the ``id`` header are dropped."""
    fields = split_dropping_trailing(F.col("line"), ",")
    shaped = lines.select(
        F.when(F.size(fields) == 6, F.get(fields, 0)).alias("patient_id"),
        F.when(F.size(fields) == 6, F.get(fields, 4)).alias("diseases"),
        F.when(F.size(fields) == 6, F.get(fields, 5)).alias("response"),
    )
    shaped = shaped.fillna({"patient_id": "id"})  # short lines fail the header test
    return _keep_valid_patients(shaped, count_dropped)


def cancer_pairs(patients: DataFrame, diseases=CANCERS) -> DataFrame:
    """``(patient_id, disease)`` for every disease token of a well-formed row
    that names one of ``diseases``; repeated rows and tokens repeat."""
    tokens = patients.select("patient_id", F.explode(whitespace_tokens("diseases")).alias("disease"))
    return tokens.filter(F.col("disease").isin(list(diseases)))


# --------------------------------------------------------------------------
# Movies and ratings
# --------------------------------------------------------------------------

def read_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows that carry a genre list; titles are kept as stored."""
    df = read_table(spark, folder, "movies")
    return df.filter(F.col("genres").isNotNull() & (F.col("genres") != F.lit("")))


def parse_movie_lines(lines: DataFrame, header: bool = False) -> DataFrame:
    """``id,title,genres`` lines where the title may hold unquoted commas.

    The first field is the id, the last the genre list, and everything between
    is joined back with commas as the title (quote marks kept).  Lines with
    fewer than three fields, or an empty genre list, are dropped.  With
    ``header`` a line whose id field is not a number (the column names) is
    skipped; without it such a line fails the id cast.
    """
    fields = split_dropping_trailing(F.col("line"), ",")
    n = F.size(fields)
    rows = lines.select(fields.alias("f"), n.alias("n")).filter(F.col("n") >= 3)
    if header:
        rows = rows.filter(is_decimal_digits(trim_control(F.get(F.col("f"), 0))))
    return rows.select(
        F.get(F.col("f"), 0).cast("bigint").alias("movie_id"),
        F.array_join(F.slice(F.col("f"), 2, F.col("n") - 2), ",").alias("title"),
        F.element_at(F.col("f"), -1).alias("genres"),
    ).filter(F.col("genres") != F.lit(""))


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """``(movie_id, rating)`` of every rating with a value, for averaging."""
    df = read_table(spark, folder, "ratings")
    return df.filter(F.col("rating").isNotNull()).select("movie_id", "rating")


def read_rating_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The rated ``movie_id`` of every rating row, for counting."""
    return read_table(spark, folder, "ratings").select("movie_id")


def parse_rating_lines(lines: DataFrame, movie_field: int = 1, header: bool = False) -> DataFrame:
    """``user,movie,rating,timestamp`` lines to ``(user_id, movie_id, rating, ts)``.

    ``movie_field`` names the field holding the movie id (1 in the usual
    layout).  With ``header`` the first line, recognised by a non-numeric
    rating field, is skipped.
    """
    fields = F.split(F.col("line"), ",")
    user_field = 1 - movie_field if movie_field in (0, 1) else 0
    rows = lines
    if header:
        rows = rows.filter(trim_control(F.get(fields, 2)).rlike(r"^[0-9.eE+-]+$"))
    return rows.select(
        trim_control(F.get(fields, user_field)).cast("bigint").alias("user_id"),
        trim_control(F.get(fields, movie_field)).cast("bigint").alias("movie_id"),
        trim_control(F.get(fields, 2)).cast("double").alias("rating"),
        trim_control(F.get(fields, 3)).cast("bigint").alias("ts"),
    )


# --------------------------------------------------------------------------
# Itemset files: support, then items, tab-separated
# --------------------------------------------------------------------------

def classify_itemset_lines(lines: DataFrame) -> DataFrame:
    """``(line, support, items, valid)`` for every line.

    A line is split on tabs, trailing empty fields are dropped and every field
    is trimmed; it is valid when it has at least two fields and all are
    non-negative decimal integers that fit the column types (support BIGINT,
    items INT).  ``items`` keeps the order of the line.
    """
    fields = F.transform(split_dropping_trailing(F.col("line"), "\t"), lambda f: trim_control(f))
    shaped = lines.select("line", fields.alias("fields"))
    digits_ok = F.forall(F.col("fields"), lambda f: is_decimal_digits(f))
    support = F.get(F.col("fields"), 0).try_cast("bigint")
    items = F.transform(F.slice(F.col("fields"), 2, F.greatest(F.size("fields") - 1, F.lit(1))),
                        lambda f: f.try_cast("int"))
    return shaped.select(
        "line",
        support.alias("support"),
        items.alias("items"),
        (
            (F.size("fields") >= 2)
            & digits_ok
            & support.isNotNull()
            & F.forall(items, lambda x: x.isNotNull())
        ).alias("valid"),
    )


def parse_itemset_lines(lines: DataFrame, with_invalid: bool = False):
    """Valid lines of an itemset file as ``(support BIGINT, items ARRAY<INT>)``
    (see ``classify_itemset_lines``).

    With ``with_invalid`` a second DataFrame holds the rejected lines with
    their text (the quarantine), so nothing is lost silently.
    """
    typed = classify_itemset_lines(lines)
    valid = typed.filter("valid").select("support", "items")
    if not with_invalid:
        return valid
    return valid, typed.filter(~F.col("valid")).select("line")


def read_itemsets(spark: SparkSession, folder: str, with_invalid: bool = False):
    """Itemsets of the ``itemset_lines`` table (see ``parse_itemset_lines``)."""
    return parse_itemset_lines(read_table(spark, folder, "itemset_lines"), with_invalid=with_invalid)
