"""Row filters.  Each keeps rows and columns as they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsight.functions.text import whitespace_tokens
from itemsight.sources.readers import CANCERS

# The marker gene and the over-expression cut-off of the cohort studies.
MARKER_GENE = 42
CUTOFF = 1_250_000.0


def above(c: Column | str, cutoff: float) -> Column:
    """Strictly above ``cutoff``.  NaN fails (Spark orders NaN above every
    number, so ``NaN > x`` alone would pass) and null fails."""
    col = F.col(c) if isinstance(c, str) else c
    return (col > F.lit(float(cutoff))) & ~F.isnan(col)


def filter_marker_gene(expression: DataFrame, gene_id: int = MARKER_GENE, cutoff: float = CUTOFF) -> DataFrame:
    """Measurements of ``gene_id`` strictly above ``cutoff``."""
    return expression.filter((F.col("gene_id") == F.lit(gene_id)) & above("expression_value", cutoff))


def filter_overexpressed(expression: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Measurements of any gene strictly above ``cutoff``."""
    return expression.filter(above("expression_value", cutoff))


def filter_diseases(pairs: DataFrame, diseases=CANCERS, column: str = "disease") -> DataFrame:
    """``(patient, disease)`` pairs whose disease is one of ``diseases``,
    compared exactly and case-sensitively."""
    return pairs.filter(F.col(column).isin(list(diseases)))


def select_cohort(patients: DataFrame, diseases=CANCERS) -> DataFrame:
    """Ids of metadata rows naming at least one of ``diseases``: one row per
    metadata row, however many of its tokens match."""
    wanted = F.array(*[F.lit(d) for d in diseases])
    return patients.filter(F.arrays_overlap(whitespace_tokens("diseases"), wanted)).select("patient_id")


def filter_min_support(itemsets: DataFrame, min_count: float) -> DataFrame:
    """Itemsets with ``support >= min_count``, compared as doubles (equal passes)."""
    return itemsets.filter(F.col("support").cast("double") >= F.lit(float(min_count)))


def filter_itemset_size(itemsets: DataFrame, min_items: int = 2) -> DataFrame:
    """Itemsets holding at least ``min_items`` distinct items."""
    return itemsets.filter(F.size(F.array_distinct("items")) >= F.lit(min_items))


def float32_above(c: Column | str, threshold: float) -> Column:
    """Both sides rounded to 32-bit floats, then compared with ``>``;
    so 3/5 does not pass 0.6."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("float") > F.lit(float(threshold)).cast("float")


def filter_min_confidence(rules: DataFrame, min_confidence: float = 0.6) -> DataFrame:
    """Rules whose confidence, as a 32-bit float, is strictly above the
    threshold; rules without a confidence are dropped."""
    return rules.filter(float32_above("confidence", min_confidence))
