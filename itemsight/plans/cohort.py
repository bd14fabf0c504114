"""Cohort jobs over ``gene_expression`` and ``patients``.

The central question: per cancer type, how many measurements of the marker
gene lie above the over-expression cut-off among patients with that cancer.
Patient ids are compared after trimming; metadata rows that are the header
or miss their sixth field are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsight.operators import filters as flt
from itemsight.operators import generators as gen
from itemsight.operators import joins
from itemsight.operators.ranking import global_rank
from itemsight.plans.cohort_sql import CANCER_PAIRS, COHORT_ROWS, MARKERS, OVER, TOKENS, TRIM, VALID_PATIENTS
from itemsight.sinks import text as sink
from itemsight.session import scratch_path
from itemsight.sources import readers
from itemsight.sources.readers import CANCERS


def read_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Every measurement, typed by the declared schema, ids trimmed."""
    return readers.read_expression(spark, folder)


def read_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed metadata rows: ``(patient_id, diseases)``."""
    return readers.read_patients(spark, folder)


def dropped_patient_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row: how many metadata rows are dropped as the header read as data
    or as lines short of their sixth field."""
    _, dropped = readers.read_patients(spark, folder, count_dropped=True)
    return dropped.select(F.col("dropped").cast("bigint").alias("dropped"))


def filter_marker_gene(spark: SparkSession, folder: str, gene_id: int = flt.MARKER_GENE,
                       cutoff: float = flt.CUTOFF) -> DataFrame:
    """Measurements of the marker gene strictly above the cut-off."""
    return flt.filter_marker_gene(readers.read_expression(spark, folder), gene_id, cutoff)


def filter_overexpressed(spark: SparkSession, folder: str, cutoff: float = flt.CUTOFF) -> DataFrame:
    """Measurements of any gene strictly above the cut-off."""
    return flt.filter_overexpressed(readers.read_expression(spark, folder), cutoff)


def explode_diseases(spark: SparkSession, folder: str) -> DataFrame:
    """One ``(patient_id, disease)`` row per disease token of a metadata row."""
    return gen.explode_diseases(readers.read_patients(spark, folder))


def filter_diseases(spark: SparkSession, folder: str, diseases=CANCERS) -> DataFrame:
    """``(patient_id, disease)`` tokens naming one of the cancers."""
    return flt.filter_diseases(gen.explode_diseases(readers.read_patients(spark, folder)), diseases)


def select_cohort(spark: SparkSession, folder: str, diseases=CANCERS) -> DataFrame:
    """Ids of metadata rows naming at least one cancer, one per row."""
    return flt.select_cohort(readers.read_patients(spark, folder), diseases)


def _pairs_and_markers(spark: SparkSession, folder: str, gene_id: int, cutoff: float, diseases):
    return _split(readers.read_expression(spark, folder), readers.read_patients(spark, folder), gene_id, cutoff, diseases)


def _split(expression: DataFrame, patients: DataFrame, gene_id: int, cutoff: float, diseases):
    pairs = readers.cancer_pairs(patients, diseases)
    markers = flt.filter_marker_gene(expression, gene_id, cutoff).select("patient_id")
    return pairs, markers


def marker_counts(expression: DataFrame, patients: DataFrame, gene_id: int = flt.MARKER_GENE,
                  cutoff: float = flt.CUTOFF, diseases=CANCERS) -> DataFrame:
    """``cohort_marker_counts`` on read DataFrames: ``expression`` as from
    ``read_expression`` or ``parse_expression_lines``, ``patients`` as from
    ``read_patients`` or ``parse_patient_lines``."""
    pairs, markers = _split(expression, patients, gene_id, cutoff, diseases)
    counts = joins.marker_pair_counts(pairs, markers)
    return counts.orderBy(F.col("count").desc(), F.col("disease").asc())


def join_disease_expression(spark: SparkSession, folder: str, gene_id: int = flt.MARKER_GENE,
                            cutoff: float = flt.CUTOFF, diseases=CANCERS) -> DataFrame:
    """``(disease, patient_id)`` per cancer token and marker measurement of the
    same patient (many-to-many)."""
    pairs, markers = _pairs_and_markers(spark, folder, gene_id, cutoff, diseases)
    return joins.join_disease_expression(pairs, markers)


def cohort_marker_counts(spark: SparkSession, folder: str, gene_id: int = flt.MARKER_GENE,
                         cutoff: float = flt.CUTOFF, diseases=CANCERS) -> DataFrame:
    """Per cancer, the number of (cancer token, marker measurement) pairs of
    the same patient; highest count first, then disease.

    The pairs are never formed: tokens and marker rows are counted per
    patient, joined one row to one row, and multiplied.
    """
    return marker_counts(readers.read_expression(spark, folder), readers.read_patients(spark, folder),
                         gene_id, cutoff, diseases)


COHORT_MARKER_COUNTS_SQL = (
    "WITH " + ", ".join([VALID_PATIENTS, TOKENS, CANCER_PAIRS, MARKERS]) + " "
    "SELECT disease, CAST(COUNT(*) AS BIGINT) AS count FROM pairs JOIN markers USING (patient_id) "
    "GROUP BY disease ORDER BY count DESC, disease"
)

JOIN_DISEASE_EXPRESSION_SQL = (
    "WITH " + ", ".join([VALID_PATIENTS, TOKENS, CANCER_PAIRS, MARKERS]) + " "
    "SELECT disease, patient_id FROM pairs JOIN markers USING (patient_id)"
)


def order_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """The marker counts with their 1-based position in one global order
    (count descending, disease ascending)."""
    counts = cohort_marker_counts(spark, folder)
    return global_rank(counts, [("count", True), ("disease", False)])


WRITE_COUNTS_SQL = (
    "WITH counts AS (" + COHORT_MARKER_COUNTS_SQL + ") SELECT disease || chr(9) || CAST(count AS VARCHAR) AS line FROM counts"
)

ORDER_BY_COUNT_SQL = (
    "WITH counts AS (" + COHORT_MARKER_COUNTS_SQL + ") "
    "SELECT disease, count, CAST(row_number() OVER (ORDER BY count DESC, disease) AS INTEGER) AS rank FROM counts"
)


def write_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the marker counts as ``disease<TAB>count`` lines in count order
    to ``output`` (a new folder under the checkpoint folder when not given)
    and return the lines as written."""
    path = output or scratch_path(spark, "marker-counts")
    lines = sink.count_lines(cohort_marker_counts(spark, folder))
    sink.write_lines(lines, path)
    return sink.read_lines(spark, path)


def cohort_marker_patients(spark: SparkSession, folder: str, gene_id: int = flt.MARKER_GENE,
                           cutoff: float = flt.CUTOFF, diseases=CANCERS) -> DataFrame:
    """Per cancer, the number of distinct patients with that cancer and at
    least one marker measurement above the cut-off."""
    pairs, markers = _pairs_and_markers(spark, folder, gene_id, cutoff, diseases)
    positive = markers.distinct()
    has = pairs.distinct()
    joined = has.join(positive, "patient_id")
    out = joined.groupBy("disease").agg(F.count(F.lit(1)).alias("patients"))
    return out.orderBy(F.col("patients").desc(), F.col("disease").asc())


COHORT_MARKER_PATIENTS_SQL = (
    "WITH " + ", ".join([VALID_PATIENTS, TOKENS, CANCER_PAIRS, MARKERS]) + " "
    "SELECT disease, CAST(COUNT(*) AS BIGINT) AS patients FROM (SELECT DISTINCT disease, patient_id FROM pairs) p "
    "JOIN (SELECT DISTINCT patient_id FROM markers) m USING (patient_id) GROUP BY disease ORDER BY patients DESC, disease"
)


def cohort_gene_counts(spark: SparkSession, folder: str, cutoff: float = flt.CUTOFF, diseases=CANCERS) -> DataFrame:
    """For every cancer and gene: ``patients`` = distinct patients with that
    cancer over-expressing the gene, ``cohort`` = distinct patients with that
    cancer and any measurement at all.

    One pass over the measurements gives both the measured patients and
    their over-expressed genes (de-duplicated, then listed per patient); it
    meets the per-patient cancers one row to a few.
    """
    expression = readers.read_expression(spark, folder)
    over = flt.above("expression_value", cutoff)
    # distinct (patient, over-expressed gene or null) first, so a hot
    # patient is spread over the gene hash before its list is assembled
    marked = expression.select("patient_id", F.when(over, F.col("gene_id")).alias("_g")).distinct()
    per_patient = marked.groupBy("patient_id").agg(F.collect_list("_g").alias("_genes"))
    has = readers.cancer_pairs(readers.read_patients(spark, folder), diseases).distinct()
    joined = has.join(per_patient, "patient_id")
    cohort = joined.groupBy("disease").agg(F.count(F.lit(1)).alias("cohort"))
    per_gene = joined.select("disease", F.explode("_genes").alias("gene_id")).groupBy("disease", "gene_id").agg(
        F.count(F.lit(1)).alias("patients"))
    # ``cohort`` has one row per cancer type, a bounded handful.
    return per_gene.join(F.broadcast(cohort), "disease").select("disease", "gene_id", "patients", "cohort")


COHORT_GENE_COUNTS_SQL = (
    "WITH " + ", ".join([VALID_PATIENTS, TOKENS, CANCER_PAIRS, OVER]) + ", "
    "has AS (SELECT DISTINCT patient_id, disease FROM pairs), "
    "measured AS (SELECT DISTINCT " + TRIM.format(c="patient_id") + " AS patient_id FROM gene_expression), "
    "coh AS (SELECT disease, COUNT(*) AS cohort FROM has WHERE patient_id IN (SELECT patient_id FROM measured) GROUP BY disease) "
    "SELECT h.disease, o.gene_id, CAST(COUNT(*) AS BIGINT) AS patients, CAST(MAX(c.cohort) AS BIGINT) AS cohort "
    "FROM has h JOIN over o USING (patient_id) JOIN coh c ON c.disease = h.disease GROUP BY h.disease, o.gene_id"
)

READ_EXPRESSION_SQL = (
    "SELECT " + TRIM.format(c="patient_id") + " AS patient_id, gene_id, expression_value FROM gene_expression"
)

READ_PATIENTS_SQL = "WITH " + VALID_PATIENTS + " SELECT patient_id, diseases FROM valid"

DROPPED_PATIENT_ROWS_SQL = (
    "SELECT CAST(COUNT(*) AS BIGINT) AS dropped FROM patients WHERE NOT COALESCE("
    + TRIM.format(c="patient_id") + " <> 'id' AND response IS NOT NULL AND response <> '', false)"
)

FILTER_MARKER_GENE_SQL = (
    "SELECT " + TRIM.format(c="patient_id") + " AS patient_id, gene_id, expression_value FROM gene_expression "
    "WHERE gene_id = 42 AND expression_value > 1250000 AND NOT isnan(expression_value)"
)

FILTER_OVEREXPRESSED_SQL = (
    "SELECT " + TRIM.format(c="patient_id") + " AS patient_id, gene_id, expression_value FROM gene_expression "
    "WHERE expression_value > 1250000 AND NOT isnan(expression_value)"
)

EXPLODE_DISEASES_SQL = "WITH " + ", ".join([VALID_PATIENTS, TOKENS]) + " SELECT patient_id, disease FROM tokens"

FILTER_DISEASES_SQL = (
    "WITH " + ", ".join([VALID_PATIENTS, TOKENS, CANCER_PAIRS]) + " SELECT patient_id, disease FROM pairs"
)

SELECT_COHORT_SQL = "WITH " + ", ".join([VALID_PATIENTS, COHORT_ROWS]) + " SELECT patient_id FROM cohort"
