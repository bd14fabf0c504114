"""Gene-set jobs: baskets of over-expressed genes, the cancer cohort's
transactions, and frequent gene sets mined from them.

A patient's basket is the set of genes measured strictly above the cut-off.
A transaction is a well-formed metadata row naming at least one cancer,
paired with its patient's basket; a patient listed on two such rows stands
for two transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsight.functions.itemsets import contains_all
from itemsight.operators import aggregations as agg
from itemsight.operators import approximate
from itemsight.operators import filters as flt
from itemsight.operators import generators as gen
from itemsight.operators import joins
from itemsight.operators import mining
from itemsight.operators.rules import association_rules
from itemsight.plans.cohort_sql import CANCER_LIST, COHORT_ROWS, OVER, TRIM, VALID_PATIENTS
from itemsight.session import scratch_path
from itemsight.sinks import text as sink
from itemsight.sources import readers
from itemsight.sources.readers import CANCERS
from itemsight.functions.text import whitespace_tokens

MIN_SUPPORT = 0.3
MAX_SIZE = 4


# --------------------------------------------------------------------------
# Building blocks
# --------------------------------------------------------------------------

def overexpressed_pairs(expression: DataFrame, cutoff: float = flt.CUTOFF) -> DataFrame:
    """Distinct ``(patient_id, gene_id)`` measured above the cut-off."""
    return flt.filter_overexpressed(expression, cutoff).select("patient_id", "gene_id").distinct()


def cohort_weights(patients: DataFrame, diseases=CANCERS) -> DataFrame:
    """``(patient_id, weight)``: the number of well-formed metadata rows of the
    patient that name at least one of ``diseases``."""
    cohort = flt.select_cohort(patients, diseases)
    return cohort.groupBy("patient_id").agg(F.count(F.lit(1)).alias("weight"))


def cancer_weights(patients: DataFrame, diseases=CANCERS) -> DataFrame:
    """``(disease, patient_id, weight)``: per cancer, the number of the
    patient's well-formed rows naming it (once per row)."""
    rows = patients.select("patient_id", F.array_distinct(whitespace_tokens("diseases")).alias("_t"))
    named = rows.select("patient_id", F.explode("_t").alias("disease")).filter(F.col("disease").isin(list(diseases)))
    return named.groupBy("disease", "patient_id").agg(F.count(F.lit(1)).alias("weight"))


def patient_baskets(expression: DataFrame, cutoff: float = flt.CUTOFF) -> DataFrame:
    """``(patient_id, items)``: each patient's over-expressed genes, ascending."""
    return agg.build_baskets(flt.filter_overexpressed(expression, cutoff))


def overexpressed_rows(expression: DataFrame, cutoff: float = flt.CUTOFF) -> DataFrame:
    """``(patient_id, gene_id)`` of every over-expressed measurement, repeats
    kept (the miner's basket step removes them before its shuffle)."""
    return flt.filter_overexpressed(expression, cutoff).select("patient_id", "gene_id")


def mine_gene_sets(expression: DataFrame, patients: DataFrame, min_support: float = MIN_SUPPORT,
                   max_size: int | None = MAX_SIZE, diseases=CANCERS) -> DataFrame:
    """``frequent_gene_sets`` on read DataFrames (Parquet or parsed text)."""
    sets = mining.frequent_itemsets(overexpressed_rows(expression), tid="patient_id", item="gene_id",
                                    min_support=min_support, max_size=max_size,
                                    weights=cohort_weights(patients, diseases))
    return sets.orderBy(F.col("support").desc(), F.col("items").asc())


def _read(spark: SparkSession, folder: str):
    return readers.read_expression(spark, folder), readers.read_patients(spark, folder)


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------

def build_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's distinct over-expressed genes as one sorted list."""
    return patient_baskets(readers.read_expression(spark, folder))


def explode_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """One ``(patient_id, gene_id)`` row per gene of each basket."""
    return overexpressed_pairs(readers.read_expression(spark, folder))


def explode_subsets(spark: SparkSession, folder: str, min_size: int = 1, max_size: int = 3) -> DataFrame:
    """Every subset of each basket with a size from ``min_size`` to ``max_size``."""
    return gen.explode_subsets(patient_baskets(readers.read_expression(spark, folder)), min_size, max_size)


def itemset_contains(spark: SparkSession, folder: str, signature=(7, 9, 42)) -> DataFrame:
    """``(patient_id, contains)`` for every measured patient: whether all genes
    of ``signature`` are over-expressed.  One aggregation per patient collects
    only the signature genes it over-expresses, so no full basket is built
    and the table is scanned once."""
    sig = sorted(set(int(g) for g in signature))
    expression = readers.read_expression(spark, folder)
    hit = flt.above("expression_value", flt.CUTOFF) & F.col("gene_id").isin(sig) if sig else F.lit(False)
    found = expression.groupBy("patient_id").agg(F.collect_set(F.when(hit, F.col("gene_id"))).alias("_genes"))
    wanted = F.array(*[F.lit(g) for g in sig]) if sig else F.array().cast("array<int>")
    return found.select("patient_id", contains_all("_genes", wanted).alias("contains"))


def join_cohort_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """The mining transactions: ``(patient_id, items)`` per cohort row whose
    patient has a basket."""
    cohort = flt.select_cohort(readers.read_patients(spark, folder))
    return joins.join_cohort_baskets(cohort, patient_baskets(readers.read_expression(spark, folder)))


def support_threshold(spark: SparkSession, folder: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """``n_transactions`` and ``min_count = n_transactions * min_support``."""
    expression, patients = _read(spark, folder)
    weights = cohort_weights(patients)
    with_basket = weights.join(overexpressed_rows(expression).select("patient_id").distinct(), "patient_id", "left_semi")
    n = with_basket.agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("n_transactions"))
    return n.select("n_transactions", (F.col("n_transactions").cast("double") * F.lit(float(min_support))).alias("min_count"))


def item_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """``(items=[gene], support)``: cohort transactions containing each gene."""
    expression, patients = _read(spark, folder)
    weighted = overexpressed_pairs(expression).join(cohort_weights(patients), "patient_id")
    counts = weighted.groupBy("gene_id").agg(F.sum("weight").cast("bigint").alias("support"))
    return counts.select(F.array("gene_id").alias("items"), "support")


def frequent_itemsets(spark: SparkSession, folder: str, min_support: float = MIN_SUPPORT,
                      max_size: int = MAX_SIZE) -> DataFrame:
    """Frequent gene sets over every patient's basket (metadata not used)."""
    return mining.frequent_itemsets(overexpressed_rows(readers.read_expression(spark, folder)), tid="patient_id",
                                    item="gene_id", min_support=min_support, max_size=max_size)


def frequent_gene_sets(spark: SparkSession, folder: str, min_support: float = MIN_SUPPORT,
                       max_size: int | None = MAX_SIZE) -> DataFrame:
    """Gene sets of 1 to ``max_size`` genes over-expressed together in at
    least ``min_support`` of the cancer cohort's transactions; highest
    support first, then items."""
    return mine_gene_sets(*_read(spark, folder), min_support=min_support, max_size=max_size)


def frequent_gene_sets_uncapped(spark: SparkSession, folder: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """All frequent gene sets of the cohort, of any size."""
    return frequent_gene_sets(spark, folder, min_support, None)


def frequent_gene_sets_per_cancer(spark: SparkSession, folder: str, min_support: float = MIN_SUPPORT,
                                  max_size: int = MAX_SIZE) -> DataFrame:
    """Frequent gene sets mined separately among each cancer's transactions."""
    expression, patients = _read(spark, folder)
    return mining.frequent_itemsets(overexpressed_rows(expression), tid="patient_id", item="gene_id",
                                    min_support=min_support, max_size=max_size,
                                    weights=cancer_weights(patients), group_by=["disease"])


def _levels(spark: SparkSession, folder: str, k: int):
    sets = frequent_gene_sets(spark, folder, max_size=k)
    singles = sets.filter(F.size("items") == 1).select(F.element_at("items", 1).alias("item"))
    level = sets.filter(F.size("items") == k).select("items")
    return level, singles


def extend_itemsets(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Candidates of size k or k+1: each frequent k-set united with each
    frequent single gene."""
    level, singles = _levels(spark, folder, k)
    return mining.extend_itemsets(level, singles)


def extend_itemsets_broadcast(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """``extend_itemsets`` with the few frequent genes shipped to every task."""
    level, singles = _levels(spark, folder, k)
    return mining.extend_itemsets_broadcast(level, singles)


def count_support(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort transactions containing each candidate of ``extend_itemsets``,
    zero included."""
    return mining.count_support(extend_itemsets(spark, folder), join_cohort_baskets(spark, folder))


def write_itemsets(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the frequent gene sets as ``support<TAB>gene<TAB>...`` lines in
    result order and return the lines as written."""
    path = output or scratch_path(spark, "gene-sets")
    sink.write_lines(sink.itemset_lines(frequent_gene_sets(spark, folder)), path)
    return sink.read_lines(spark, path)


def cohort_gene_rules(spark: SparkSession, folder: str, min_support: float = MIN_SUPPORT,
                      max_size: int = MAX_SIZE, min_confidence: float = 0.6) -> DataFrame:
    """Mine the cohort's frequent gene sets and derive the one-consequent
    rules whose 32-bit float confidence exceeds ``min_confidence``, in one
    job with no intermediate file."""
    sets = frequent_gene_sets(spark, folder, min_support, max_size)
    return association_rules(sets, min_confidence)


def cohort_gene_rules_via_file(spark: SparkSession, folder: str, output: str | None = None,
                               min_confidence: float = 0.6) -> DataFrame:
    """The two-step form of ``cohort_gene_rules``: the frequent gene sets are
    written as an itemset text file (``output``, or a new folder under the
    checkpoint folder), read back with the itemset reader, and turned into
    rules, as when mining and rule derivation run as separate jobs.  The
    result equals ``cohort_gene_rules``."""
    path = output or scratch_path(spark, "gene-set-file")
    sink.write_lines(sink.itemset_lines(frequent_gene_sets(spark, folder)), path)
    itemsets = readers.parse_itemset_lines(sink.read_lines(spark, path))
    return association_rules(itemsets, min_confidence)


def approx_frequent_gene_sets(spark: SparkSession, folder: str, min_support: float = MIN_SUPPORT,
                              max_size: int = MAX_SIZE, eps: float = 0.01, delta: float = 0.01,
                              seed: int = 17, sample_rate: float | None = None) -> DataFrame:
    """Frequent gene sets of the cohort with estimated supports.

    The exact number of transactions N, the largest weight of one patient
    and the number of over-expressed genes are counted first (light
    aggregates, no gene pairs).  They fix the share of patients to keep
    (``approximate.sample_rate_for_itemsets``); the sampled patients are
    mined with the threshold ``min_support * N`` scaled to the sample, and
    supports are scaled back.  Every set with support at least
    ``(min_support + eps) N`` is then returned, none below
    ``(min_support - eps) N``, and every estimate is within ``eps N``, with
    probability ``1 - delta``.  When the bound needs all patients the result
    is exact.  ``sample_rate`` sets the share directly (the bound is then the
    caller's choice).
    """
    expression, patients = _read(spark, folder)
    over_rows = flt.filter_overexpressed(expression)
    weights = cohort_weights(patients)
    with_basket = weights.join(over_rows.select("patient_id").distinct(), "patient_id", "left_semi")
    stats = with_basket.agg(F.sum("weight").alias("n"), F.max("weight").alias("w")).first()
    n, w = (stats["n"] or 0), (stats["w"] or 1)
    n_items = over_rows.select("gene_id").distinct().count()
    rate = sample_rate if sample_rate is not None else approximate.sample_rate_for_itemsets(
        n, w, n_items, max_size, eps, delta)
    pairs = approximate.hash_sample(over_rows.select("patient_id", "gene_id"), "patient_id", rate, seed)
    sampled_weights = approximate.hash_sample(weights, "patient_id", rate, seed)
    sets = mining.frequent_itemsets(pairs, tid="patient_id", item="gene_id", min_support=min_support,
                                    max_size=max_size, weights=sampled_weights,
                                    min_count=float(min_support) * n * rate)
    estimated = sets.select("items", F.round(F.col("support") / F.lit(rate)).cast("bigint").alias("support"))
    return estimated.orderBy(F.col("support").desc(), F.col("items").asc())


# --------------------------------------------------------------------------
# SQL statements of the same results
# --------------------------------------------------------------------------

_TX_ALL = (
    "WITH " + OVER + ", "
    "tx AS (SELECT patient_id, patient_id AS tid FROM over GROUP BY patient_id)"
)

_TX_COHORT = (
    "WITH " + ", ".join([VALID_PATIENTS, COHORT_ROWS, OVER]) + ", "
    "tx AS (SELECT c.patient_id, row_number() OVER () AS tid FROM cohort c "
    "WHERE c.patient_id IN (SELECT patient_id FROM over))"
)


def _mining_sql(prefix: str, min_support: float, max_size: int) -> str:
    thr = f"(SELECT n FROM n) * CAST({min_support} AS DOUBLE)"
    parts = [
        prefix,
        "n AS (SELECT COUNT(*) AS n FROM tx)",
        "ti AS (SELECT tid, gene_id AS g FROM tx JOIN over USING (patient_id))",
        f"f1 AS (SELECT g FROM ti GROUP BY g HAVING COUNT(*) >= {thr})",
        "t AS (SELECT tid, g FROM ti WHERE g IN (SELECT g FROM f1))",
    ]
    sets = []
    for k in range(1, max_size + 1):
        al = [f"t{i}" for i in range(k)]
        frm = " JOIN ".join(
            [f"t {al[0]}"] + [f"t {al[i]} ON {al[i]}.tid = {al[0]}.tid AND {al[i]}.g > {al[i-1]}.g" for i in range(1, k)])
        cols = ", ".join(f"{a}.g" for a in al)
        sets.append(f"SELECT [{cols}] AS items, COUNT(*) AS support FROM {frm} GROUP BY {cols} HAVING COUNT(*) >= {thr}")
    body = ", ".join(parts[1:])
    return f"{parts[0]}, {body}, sets AS ({' UNION ALL '.join(sets)}) "


FREQUENT_GENE_SETS_SQL = (
    _mining_sql(_TX_COHORT, MIN_SUPPORT, MAX_SIZE)
    + "SELECT items, CAST(support AS BIGINT) AS support FROM sets ORDER BY support DESC, items"
)

FREQUENT_ITEMSETS_SQL = (
    _mining_sql(_TX_ALL, MIN_SUPPORT, MAX_SIZE) + "SELECT items, CAST(support AS BIGINT) AS support FROM sets"
)

FREQUENT_GENE_SETS_UNCAPPED_SQL = (
    _mining_sql(_TX_COHORT, MIN_SUPPORT, 8)
    + "SELECT items, CAST(support AS BIGINT) AS support FROM sets ORDER BY support DESC, items"
)

BUILD_BASKETS_SQL = "WITH " + OVER + " SELECT patient_id, list_sort(list(gene_id)) AS items FROM over GROUP BY patient_id"

EXPLODE_BASKETS_SQL = "WITH " + OVER + " SELECT patient_id, gene_id FROM over"

JOIN_COHORT_BASKETS_SQL = (
    _TX_COHORT + " SELECT tx.patient_id, list_sort(list(o.gene_id)) AS items FROM tx JOIN over o USING (patient_id) "
    "GROUP BY tx.tid, tx.patient_id"
)

SUPPORT_THRESHOLD_SQL = (
    _TX_COHORT + " SELECT CAST(COUNT(*) AS BIGINT) AS n_transactions, COUNT(*) * CAST(0.3 AS DOUBLE) AS min_count FROM tx"
)

ITEM_FREQUENCIES_SQL = (
    _TX_COHORT + " SELECT [o.gene_id] AS items, CAST(COUNT(*) AS BIGINT) AS support FROM tx JOIN over o USING (patient_id) "
    "GROUP BY o.gene_id"
)

ITEMSET_CONTAINS_SQL = (
    "WITH " + OVER + ", pts AS (SELECT DISTINCT " + TRIM.format(c="patient_id") + " AS patient_id FROM gene_expression), "
    "hit AS (SELECT patient_id, COUNT(*) AS c FROM over WHERE gene_id IN (7, 9, 42) GROUP BY patient_id) "
    "SELECT p.patient_id, COALESCE(h.c = 3, false) AS contains FROM pts p LEFT JOIN hit h USING (patient_id)"
)

EXPLODE_SUBSETS_SQL = (
    "WITH " + OVER + " "
    "SELECT patient_id, [gene_id] AS subset FROM over UNION ALL "
    "SELECT a.patient_id, [a.gene_id, b.gene_id] FROM over a JOIN over b ON a.patient_id = b.patient_id AND b.gene_id > a.gene_id "
    "UNION ALL SELECT a.patient_id, [a.gene_id, b.gene_id, c.gene_id] FROM over a "
    "JOIN over b ON a.patient_id = b.patient_id AND b.gene_id > a.gene_id "
    "JOIN over c ON a.patient_id = c.patient_id AND c.gene_id > b.gene_id"
)

_FGS = "fgs AS (" + FREQUENT_GENE_SETS_SQL.replace(" ORDER BY support DESC, items", "") + ")"

EXTEND_ITEMSETS_SQL = (
    "WITH " + _FGS + " SELECT DISTINCT list_sort(list_distinct(list_concat(l.items, [f.items[1]]))) AS items "
    "FROM fgs l CROSS JOIN fgs f WHERE len(l.items) = 2 AND len(f.items) = 1"
)

EXTEND_ITEMSETS_BROADCAST_SQL = EXTEND_ITEMSETS_SQL.replace("len(l.items) = 2", "len(l.items) = 3")

COUNT_SUPPORT_SQL = (
    "WITH cands AS (" + EXTEND_ITEMSETS_SQL + "), tx AS (" + JOIN_COHORT_BASKETS_SQL + ") "
    "SELECT c.items, CAST(COUNT(t.items) AS BIGINT) AS support FROM cands c LEFT JOIN tx t "
    "ON list_has_all(t.items, c.items) GROUP BY c.items"
)

WRITE_ITEMSETS_SQL = (
    "WITH " + _FGS + " SELECT CAST(support AS VARCHAR) || chr(9) || array_to_string(items, chr(9)) AS line FROM fgs"
)

COHORT_GENE_RULES_SQL = (
    "WITH " + _FGS + ", "
    "split AS (SELECT s.items, s.support, x FROM fgs s, unnest(s.items) AS u(x) WHERE len(s.items) >= 2), "
    "r AS (SELECT list_filter(sp.items, lambda y: y <> sp.x) AS antecedent, [sp.x] AS consequent, "
    "CAST(CAST(sp.support AS DOUBLE) / a.support AS FLOAT) AS confidence FROM split sp JOIN fgs a "
    "ON a.items = list_filter(sp.items, lambda y: y <> sp.x)) "
    "SELECT antecedent, consequent, confidence FROM r WHERE confidence > CAST(0.6 AS FLOAT) "
    "ORDER BY confidence DESC, antecedent, consequent"
)

_TX_PER_CANCER = (
    "WITH " + ", ".join([VALID_PATIENTS, OVER]) + ", "
    r"rows AS (SELECT patient_id, row_number() OVER () AS rid, list_distinct(list_filter(regexp_split_to_array(diseases, '[ \t\n\x0B\f\r]+'), lambda t: t <> '')) AS toks FROM valid), "
    "tx AS (SELECT r.patient_id, d AS disease, r.rid AS tid FROM rows r, unnest(r.toks) AS u(d) "
    "WHERE d IN (" + CANCER_LIST + ") AND r.patient_id IN (SELECT patient_id FROM over)), "
    "n AS (SELECT disease, COUNT(*) AS n FROM tx GROUP BY disease), "
    "ti AS (SELECT tx.disease, tid, gene_id AS g FROM tx JOIN over USING (patient_id)), "
    "f1 AS (SELECT ti.disease, g FROM ti JOIN n USING (disease) GROUP BY ti.disease, g, n.n HAVING COUNT(*) >= n.n * CAST(0.3 AS DOUBLE)), "
    "t AS (SELECT ti.disease, tid, g FROM ti JOIN f1 USING (disease, g))"
)


def _per_cancer_sql(max_size: int) -> str:
    sets = []
    for k in range(1, max_size + 1):
        al = [f"t{i}" for i in range(k)]
        frm = " JOIN ".join(
            [f"t {al[0]}"] + [f"t {al[i]} ON {al[i]}.tid = {al[0]}.tid AND {al[i]}.disease = {al[0]}.disease "
                              f"AND {al[i]}.g > {al[i-1]}.g" for i in range(1, k)])
        cols = ", ".join(f"{a}.g" for a in al)
        sets.append(f"SELECT t0.disease, [{cols}] AS items, COUNT(*) AS support FROM {frm} GROUP BY t0.disease, {cols}")
    return (_TX_PER_CANCER + ", sets AS (" + " UNION ALL ".join(sets) + ") "
            "SELECT s.disease, s.items, CAST(s.support AS BIGINT) AS support FROM sets s JOIN n USING (disease) "
            "WHERE s.support >= n.n * CAST(0.3 AS DOUBLE)")


FREQUENT_GENE_SETS_PER_CANCER_SQL = _per_cancer_sql(MAX_SIZE)

COHORT_GENE_RULES_VIA_FILE_SQL = COHORT_GENE_RULES_SQL
