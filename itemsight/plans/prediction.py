"""How likely patients have cancer, judged by their gene measurements."""

from __future__ import annotations

import logging
import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsight.operators.filters import CUTOFF
from itemsight.plans.genes import highest_values, patient_cancers
from itemsight.session import materialize, scratch_path
from itemsight.sources import readers
from itemsight.sources.readers import CANCERS


def expected_labels(rows: DataFrame, key: str, folds: int = 5) -> DataFrame:
    """Add ``probability``, how likely ``label`` is true by the ``words`` of the
    row, to rows with a true, false or null ``label``.

    The rows are dealt into ``folds`` by ``key``.  Those of one fold are judged
    by a logistic regression on the labels of the others, so that no label
    enters its own estimate.  A first fit chooses the words: its lasso penalty is
    what the best of as many meaningless words would reach by chance.  A second
    one weighs the chosen words without that penalty, which shrinks them too.
    Where the other folds do not hold both labels, their share of true ones
    stands in, drawn towards a half.  Without any label all estimates are null.
    """
    dealt = materialize(rows.withColumn("_fold", F.pmod(F.xxhash64(key), F.lit(folds))), "folds")
    labels = {fold: (n, true) for fold, n, true in dealt.groupBy("_fold").agg(F.count("label"), F.count_if("label")).collect()}
    n_words = dealt.select(F.explode("words")).distinct().count()
    if not n_words or not sum(n for n, _ in labels.values()):
        return rows.withColumn("probability", F.lit(None).cast("double"))
    vectors = CountVectorizer(inputCol="words", outputCol="_vector", binary=True, vocabSize=n_words).fit(dealt).transform(dealt)
    judged = []
    for fold in labels:
        asked = vectors.where(F.col("_fold") == fold)
        n, true = (sum(counts) for counts in zip((0, 0), *(found for other, found in labels.items() if other != fold)))
        if 0 < true < n:
            penalty = math.sqrt(true / n * (1 - true / n) * 2 * math.log(n_words + 1) / n)
            known = vectors.where((F.col("_fold") != fold) & F.col("label").isNotNull()).withColumn("_label", F.col("label").cast("double"))
            fit = LogisticRegression(featuresCol="_vector", labelCol="_label", probabilityCol="_both", elasticNetParam=1.0, regParam=penalty, maxIter=50)
            model = fit.fit(known)
            chosen = [word for word, weight in enumerate(model.coefficients.toArray()) if weight]
            if chosen:
                only = VectorSlicer(inputCol="_vector", outputCol="_chosen", indices=chosen)
                refit = fit.copy({fit.featuresCol: "_chosen", fit.elasticNetParam: 0.0, fit.regParam: 1 / n})
                known, asked = only.transform(known), only.transform(asked)
                model = refit.fit(known)
            asked = model.transform(asked).withColumn("probability", vector_to_array("_both")[1])
        else:
            asked = asked.withColumn("probability", F.lit((true + 1) / (n + 2)))
        judged.append(asked.select(*rows.columns, "probability"))
    return reduce(DataFrame.unionAll, judged)


def cancer_prediction(spark: SparkSession, folder: str, cutoff: float = CUTOFF, diseases=CANCERS, report: str | None = None) -> DataFrame:
    """``patient_id, has_cancer, probability`` of every measured patient:
    whether their metadata names a cancer (null without a well-formed row), and
    how likely that is by the genes they over-express and those they do not.

    The mean squared error where the truth is known is written to ``report`` (a
    new folder under the checkpoint folder when not given) and logged, beside
    that of giving everyone the share of cancer patients.
    """
    level = F.when(F.col("expression_value") > cutoff, "high").otherwise("low")
    genes = highest_values(readers.read_expression(spark, folder)).select("patient_id", F.concat_ws(" ", "gene_id", level).alias("word"))
    known = patient_cancers(readers.read_patients(spark, folder), diseases).select("patient_id", (F.size("cancers") > 0).alias("label"))
    patients = genes.groupBy("patient_id").agg(F.collect_list("word").alias("words")).join(known, "patient_id", "left")
    judged = expected_labels(patients, "patient_id").select("patient_id", F.col("label").alias("has_cancer"), "probability")
    judged = materialize(judged, "predictions")
    truth = F.col("has_cancer").cast("double")
    errors = judged.agg(F.count(truth).alias("n_known"), F.avg(F.pow(F.col("probability") - truth, F.lit(2))).alias("model_error"), F.var_pop(truth).alias("share_error"))
    path = report or scratch_path(spark, "prediction-error")
    errors.write.parquet(path)
    logging.getLogger(__name__).info("mean squared errors, in %s: %s", path, spark.read.parquet(path).first())
    return judged
