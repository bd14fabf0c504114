"""One-consequent association rules from itemsets with supports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsight.operators.filters import float32_above
from itemsight.operators.generators import leave_one_out


def distinct_supported_sets(itemsets: DataFrame) -> DataFrame:
    """``(items, support)`` per distinct set; a set listed several times keeps
    its largest support."""
    canon = itemsets.select(F.array_sort(F.array_distinct("items")).alias("items"), "support")
    return canon.groupBy("items").agg(F.max("support").alias("support"))


def lookup_antecedent_support(splits: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Attach ``antecedent_support`` (largest support of the set equal to the
    antecedent, or null) to every row of ``splits``; no row is lost or
    repeated, since the looked-up side is distinct per set."""
    lookup = distinct_supported_sets(itemsets).select(
        F.col("items").alias("antecedent"), F.col("support").alias("antecedent_support"))
    return splits.join(lookup, "antecedent", "left")


def candidate_rules(itemsets: DataFrame) -> DataFrame:
    """Every ``S - {x} -> {x}`` of each distinct set S of two or more items,
    with ``support`` = support(S), ``antecedent_support`` (null when S - {x} is
    not listed) and ``confidence = support / antecedent_support`` (null when
    the antecedent is missing or has support 0)."""
    sets = distinct_supported_sets(itemsets)
    splits = leave_one_out(sets)
    joined = lookup_antecedent_support(splits, sets)
    return joined.select(
        "antecedent", "consequent", "support", "antecedent_support",
        F.try_divide(F.col("support").cast("double"), F.col("antecedent_support").cast("double")).alias("confidence"),
    )


def rule_order() -> list:
    """Confidence descending, then antecedent and consequent ascending."""
    return [F.col("confidence").desc(), F.col("antecedent").asc(), F.col("consequent").asc()]


def association_rules(itemsets: DataFrame, min_confidence: float = 0.6) -> DataFrame:
    """Rules whose confidence as a 32-bit float is strictly above
    ``min_confidence`` as a 32-bit float, confidence returned as FLOAT, in
    rule order."""
    rules = candidate_rules(itemsets).filter(float32_above("confidence", min_confidence))
    out = rules.select("antecedent", "consequent", F.col("confidence").cast("float").alias("confidence"))
    return out.orderBy(*rule_order())


def double_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Rules with confidence as a double, kept when strictly above
    ``min_confidence``, with the rule's ``support``; in rule order."""
    rules = candidate_rules(itemsets).filter(F.col("confidence") > F.lit(float(min_confidence)))
    return rules.select("antecedent", "consequent", "confidence", "support").orderBy(*rule_order())
