"""Jobs over an itemset file (``itemset_lines``): support, then items,
tab-separated, as written by an earlier mining run.  The end product is the
one-consequent association rules whose confidence exceeds a threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsight.functions.itemsets import canonical
from itemsight.operators import aggregations as agg
from itemsight.operators import filters as flt
from itemsight.operators import generators as gen
from itemsight.operators import rules
from itemsight.operators.ranking import global_rank
from itemsight.session import scratch_path
from itemsight.sinks import text as sink
from itemsight.sources import readers
from itemsight.sources.tables import read_table


def scan_text(spark: SparkSession, folder: str) -> DataFrame:
    """The itemset lines exactly as stored."""
    return read_table(spark, folder, "itemset_lines").select("line")


def read_itemsets(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Valid lines as ``(support, items)``, items as listed.  The invalid lines
    are written with their text to ``quarantine``, by default a new folder
    ``quarantined-lines-...`` under the checkpoint folder."""
    valid, invalid = readers.read_itemsets(spark, folder, with_invalid=True)
    sink.write_lines(invalid, quarantine or scratch_path(spark, "quarantined-lines"))
    return valid


def quarantined_itemset_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the itemset file that are not itemsets, with their text
    (blank lines, headers, non-numeric fields, lone numbers)."""
    _, invalid = readers.read_itemsets(spark, folder, with_invalid=True)
    return invalid


def filter_min_support(spark: SparkSession, folder: str, min_count: float = 6000.0) -> DataFrame:
    """Valid lines whose support is at least ``min_count``."""
    return flt.filter_min_support(readers.read_itemsets(spark, folder), min_count)


def filter_itemset_size(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines listing at least two distinct items."""
    return flt.filter_itemset_size(readers.read_itemsets(spark, folder)).select("support", "items")


def itemset_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid line with its items sorted and de-duplicated."""
    sets = readers.read_itemsets(spark, folder).select("support", canonical("items").alias("items"))
    return sets.select("support", "items", F.size("items").alias("n_items"))


def distinct_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct set among the valid lines."""
    return agg.distinct_itemsets(readers.read_itemsets(spark, folder))


def itemset_size_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines, valid lines with two or more distinct items, and invalid
    lines, counted in one pass."""
    typed = readers.classify_itemset_lines(read_table(spark, folder, "itemset_lines"))
    large = F.col("valid") & (F.size(F.array_distinct("items")) >= 2)
    return typed.agg(
        F.count_if(F.col("valid")).alias("n_itemsets"),
        F.count_if(large).alias("n_large"),
        F.count_if(~F.col("valid")).alias("n_invalid"),
    )


def leave_one_out(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid line of two or more distinct items and per item x: the other
    items, ``[x]`` and the line's support."""
    return gen.leave_one_out(readers.read_itemsets(spark, folder))


def lookup_antecedent_support(spark: SparkSession, folder: str) -> DataFrame:
    """``leave_one_out`` rows with the support of their antecedent set (the
    largest over the lines listing it), or null."""
    sets = readers.read_itemsets(spark, folder)
    return rules.lookup_antecedent_support(gen.leave_one_out(sets), sets)


def candidate_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every one-consequent rule of every distinct set, before the filter."""
    return rules.candidate_rules(readers.read_itemsets(spark, folder))


def filter_min_confidence(spark: SparkSession, folder: str, min_confidence: float = 0.6) -> DataFrame:
    """Candidate rules whose 32-bit float confidence exceeds the threshold."""
    kept = flt.filter_min_confidence(rules.candidate_rules(readers.read_itemsets(spark, folder)), min_confidence)
    return kept.select("antecedent", "consequent", F.col("confidence").cast("float").alias("confidence"))


def association_rules(spark: SparkSession, folder: str, min_confidence: float = 0.6,
                      quarantine: str | None = None) -> DataFrame:
    """Rules above ``min_confidence``, highest confidence first.  Lines that are
    not itemsets are written to ``quarantine`` as by ``read_itemsets``."""
    return rules.association_rules(read_itemsets(spark, folder, quarantine), min_confidence)


def order_by_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """The rules with their 1-based position in the global rule order."""
    found = association_rules(spark, folder)
    return global_rank(found, [("confidence", True), ("antecedent", False), ("consequent", False)])


def write_rules(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the rules as ``a b<TAB>c<TAB>confidence`` lines in rule order and
    return the lines as written."""
    path = output or scratch_path(spark, "rules")
    sink.write_lines(sink.rule_lines(association_rules(spark, folder)), path)
    return sink.read_lines(spark, path)


# --------------------------------------------------------------------------
# SQL statements of the same results
# --------------------------------------------------------------------------

_FIELDS = (
    r"parsed AS (SELECT line, list_transform(string_split(regexp_replace(line, '\t+$', ''), chr(9)), "
    r"lambda x: regexp_replace(regexp_replace(x, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '')) AS f FROM itemset_lines), "
    "typed AS (SELECT line, TRY_CAST(f[1] AS BIGINT) AS support, list_transform(f[2:], lambda x: TRY_CAST(x AS INTEGER)) AS items, "
    "len(f) >= 2 AND len(list_filter(f, lambda x: NOT regexp_full_match(x, '[0-9]+'))) = 0 "
    "AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL "
    "AND len(list_filter(list_transform(f[2:], lambda x: TRY_CAST(x AS INTEGER)), lambda y: y IS NULL)) = 0 AS valid FROM parsed), "
    "v AS (SELECT support, items FROM typed WHERE valid)"
)

_SETS = "sets AS (SELECT list_sort(list_distinct(items)) AS items, MAX(support) AS support FROM v GROUP BY 1)"

_SPLITS = (
    "loo AS (SELECT list_filter(s.items, lambda y: y <> x) AS antecedent, [x] AS consequent, s.support "
    "FROM sets s, unnest(s.items) AS u(x) WHERE len(s.items) >= 2)"
)

_CANDIDATES = (
    "cand AS (SELECT l.antecedent, l.consequent, CAST(l.support AS BIGINT) AS support, "
    "CAST(a.support AS BIGINT) AS antecedent_support, "
    "CASE WHEN a.support IS NULL OR a.support = 0 THEN NULL ELSE CAST(l.support AS DOUBLE) / a.support END AS confidence "
    "FROM loo l LEFT JOIN sets a ON a.items = l.antecedent)"
)

_KEPT = (
    "kept AS (SELECT antecedent, consequent, CAST(confidence AS FLOAT) AS confidence FROM cand "
    "WHERE CAST(confidence AS FLOAT) > CAST(0.6 AS FLOAT))"
)

SCAN_TEXT_SQL = "SELECT line FROM itemset_lines"

QUARANTINED_ITEMSET_LINES_SQL = "WITH " + _FIELDS + " SELECT line FROM typed WHERE NOT valid"

READ_ITEMSETS_SQL = "WITH " + _FIELDS + " SELECT support, items FROM v"

FILTER_MIN_SUPPORT_SQL = "WITH " + _FIELDS + " SELECT support, items FROM v WHERE support >= CAST(6000.0 AS DOUBLE)"

FILTER_ITEMSET_SIZE_SQL = "WITH " + _FIELDS + " SELECT support, items FROM v WHERE len(list_distinct(items)) >= 2"

ITEMSET_CANONICAL_SQL = (
    "WITH " + _FIELDS + " SELECT support, list_sort(list_distinct(items)) AS items, "
    "CAST(len(list_distinct(items)) AS INTEGER) AS n_items FROM v"
)

DISTINCT_ITEMSETS_SQL = "WITH " + _FIELDS + " SELECT DISTINCT list_sort(list_distinct(items)) AS items FROM v"

ITEMSET_SIZE_COUNTS_SQL = (
    "WITH " + _FIELDS + " SELECT CAST(COUNT(*) FILTER (WHERE valid) AS BIGINT) AS n_itemsets, "
    "CAST(COUNT(*) FILTER (WHERE valid AND len(list_distinct(items)) >= 2) AS BIGINT) AS n_large, "
    "CAST(COUNT(*) FILTER (WHERE NOT valid) AS BIGINT) AS n_invalid FROM typed"
)

LEAVE_ONE_OUT_SQL = (
    "WITH " + _FIELDS + ", d AS (SELECT support, list_sort(list_distinct(items)) AS items FROM v) "
    "SELECT list_filter(d.items, lambda y: y <> x) AS antecedent, [x] AS consequent, d.support "
    "FROM d, unnest(d.items) AS u(x) WHERE len(d.items) >= 2"
)

LOOKUP_ANTECEDENT_SUPPORT_SQL = (
    "WITH " + _FIELDS + ", " + _SETS + ", d AS (SELECT support, list_sort(list_distinct(items)) AS items FROM v), "
    "l AS (SELECT list_filter(d.items, lambda y: y <> x) AS antecedent, [x] AS consequent, d.support "
    "FROM d, unnest(d.items) AS u(x) WHERE len(d.items) >= 2) "
    "SELECT l.antecedent, l.consequent, l.support, s.support AS antecedent_support "
    "FROM l LEFT JOIN sets s ON s.items = l.antecedent"
)

CANDIDATE_RULES_SQL = (
    "WITH " + ", ".join([_FIELDS, _SETS, _SPLITS, _CANDIDATES]) + " SELECT * FROM cand"
)

FILTER_MIN_CONFIDENCE_SQL = (
    "WITH " + ", ".join([_FIELDS, _SETS, _SPLITS, _CANDIDATES, _KEPT]) + " SELECT * FROM kept"
)

ASSOCIATION_RULES_SQL = (
    "WITH " + ", ".join([_FIELDS, _SETS, _SPLITS, _CANDIDATES, _KEPT])
    + " SELECT * FROM kept ORDER BY confidence DESC, antecedent, consequent"
)

ORDER_BY_CONFIDENCE_SQL = (
    "WITH " + ", ".join([_FIELDS, _SETS, _SPLITS, _CANDIDATES, _KEPT])
    + " SELECT *, CAST(row_number() OVER (ORDER BY confidence DESC, antecedent, consequent) AS INTEGER) AS rank FROM kept"
)

WRITE_RULES_SQL = (
    "WITH " + ", ".join([_FIELDS, _SETS, _SPLITS, _CANDIDATES, _KEPT])
    + " SELECT array_to_string(antecedent, ' ') || chr(9) || array_to_string(consequent, ' ') || chr(9) "
    "|| CAST(confidence AS VARCHAR) AS line FROM kept"
)
