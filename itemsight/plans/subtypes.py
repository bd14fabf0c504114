"""Subtypes of the cancer cohort by the genes that patients over-express."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsight.plans.genesets import cohort_weights, overexpressed_pairs
from itemsight.session import materialize
from itemsight.sources import readers

#: New starts are tried until the best division has come up so often, or until so many in all.
AGREEING, STARTS = 5, 50


def divide_baskets(baskets: DataFrame, k: int) -> DataFrame:
    """Add ``subtype``, 0 to ``k - 1``, to rows with ``items``, so that the
    squared distances of the items' 0/1 vectors to the means of their subtypes
    add up to as little as possible: the best of several k-means divisions."""
    words = materialize(baskets.withColumn("_words", F.col("items").cast("array<string>")), "baskets")
    n_items = words.select(F.explode("_words")).distinct().count()
    if not n_items:
        return baskets.withColumn("subtype", F.lit(0))
    vectors = CountVectorizer(inputCol="_words", outputCol="_vector", binary=True, vocabSize=n_items).fit(words).transform(words)
    best, lowest, agreeing = None, float("inf"), 0
    for seed in range(STARTS):
        model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="_vector", predictionCol="subtype").fit(vectors)
        cost = model.summary.trainingCost
        agreeing = 1 if cost < lowest * 0.999 else agreeing + (cost <= lowest * 1.001)
        if cost < lowest:
            best, lowest = model, cost
        if agreeing == AGREEING:
            break
    return best.transform(vectors).drop("_words", "_vector")


def patient_subtypes(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """The cancer patients with an over-expressed gene, divided into ``k``
    subtypes that over-express similar genes."""
    cohort = cohort_weights(readers.read_patients(spark, folder))
    genes = overexpressed_pairs(readers.read_expression(spark, folder)).join(cohort, "patient_id", "left_semi")
    baskets = genes.groupBy("patient_id").agg(F.collect_list("gene_id").alias("items"))
    return divide_baskets(baskets, k).select("patient_id", "subtype")
