"""Result folders written from ``foreachBatch``.

*Snapshots*: every batch writes the whole current result to
``<output>/batch_id=<n>``; the newest complete snapshot is the result.
*Totals*: every batch writes what it adds; the result is the sum over all
batches (``all_batches``).
*Changes*: every batch writes its own rows, and every ``MERGE_EVERY``-th one all
rows so far, combined; the result combines the newest such folder with those
after it.  Older folders are no longer read and may be deleted at any time.
In all three, a replayed batch overwrites exactly the folder it wrote before,
so the sink is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsight.session import materialize

#: Batches after which the changes are written combined.
MERGE_EVERY = 16

Combine = Callable[[DataFrame], DataFrame]


def snapshot_writer(output: str, shape: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing ``shape(batch)`` as batch ``n``'s snapshot."""
    def write(batch: DataFrame, batch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
    return write


def all_batches(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """What all batches have written, with their ``batch_id``."""
    try:
        return spark.read.parquet(output)
    except Exception as err:  # no batch has produced output yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], f"{schema}, batch_id INT")
        raise


def latest_snapshot(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The newest snapshot under ``output`` (empty before the first batch)."""
    batches = all_batches(spark, output, schema)
    last = batches.agg(F.max("batch_id")).first()[0]
    if last is None:
        return batches.drop("batch_id")
    return batches.filter(F.col("batch_id") == F.lit(last)).drop("batch_id")


def _changes(spark: SparkSession, output: str, batch_id: int) -> DataFrame | None:
    """The changes up to a batch: since the last folder that combines all
    before it, this folder included; none before the first batch."""
    first = max((batch_id + 1) // MERGE_EVERY * MERGE_EVERY - 1, 0)
    folders = [f"{output}/batch_id={i}" for i in range(first, batch_id + 1)]
    return spark.read.parquet(*folders) if folders else None


def change_writer(output: str, shape: Combine, combine: Combine) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing ``shape(batch)``, from time to time
    combined with all earlier changes.  ``combine`` brings rows of several
    batches together; its result is of the same columns and may be combined again."""
    def write(batch: DataFrame, batch_id: int) -> None:
        changes = shape(batch)
        earlier = _changes(batch.sparkSession, output, batch_id - 1)
        if earlier is not None and (batch_id + 1) % MERGE_EVERY == 0:
            changes = combine(earlier.unionByName(materialize(changes, "changes")))  # written, as combining may read them twice
        changes.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
    return write


def combined_changes(spark: SparkSession, output: str, schema: str, combine: Combine) -> DataFrame:
    """The result of all batches written by ``change_writer``."""
    last = all_batches(spark, output, schema).agg(F.max("batch_id")).first()[0]
    return combine(spark.createDataFrame([], schema) if last is None else _changes(spark, output, last))
