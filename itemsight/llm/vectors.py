"""Embedding tables: valid vectors, and one row per distinct vector."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def valid_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, vector`` of the rows that have both an id and a finite vector
    that is not zero."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col(id_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0)).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")
    )


def distinct_vectors(vectors: DataFrame, ids: int) -> DataFrame:
    """``vec_id, copies, ids, vector`` per distinct vector: its smallest id,
    the number of its ids and the ``ids`` smallest of them in order."""
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    first = vectors.distinct().withColumn("rank", rank).where(F.col("rank") <= ids)
    lists = first.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    if ids == 1:
        copies = vectors.groupBy("vector").agg(F.countDistinct("vec_id").alias("copies"), F.min("vec_id").alias("vec_id"))
        return copies.select("vec_id", "copies", "vector")
    return lists.select(F.col("ids")[0].alias("vec_id"), "ids", "vector")


def matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows in double precision."""
    return np.stack(vectors.to_list()).astype(np.float64)
