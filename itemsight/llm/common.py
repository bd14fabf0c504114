"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemsight.session import scratch_path


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that the
    environment variable ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the tokenizer folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the checkpoint folder and go on from the copy, so
    that it is computed once and a lost executor re-reads it."""
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    written.stored_at = path
    return written


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``store`` has returned.

    Only for tables that nothing reads any more: all that was made from them
    must have been stored itself, or a lost executor could not recompute it.
    """
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(table.stored_at)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def parts_of_large_groups(df: DataFrame, group: list[str]) -> DataFrame:
    """The groups that exceed an even share of a shuffle partition, their
    columns prefixed with ``_``, and the number of such shares in ``_parts``:
    at most twice as many as there are shuffle partitions."""
    share = max(1, -(-df.count() // shuffle_partitions(df.sparkSession)))
    large = df.groupBy(*group).count().where(F.col("count") > share)
    return large.select(*[F.col(c).alias(f"_{c}") for c in group], F.ceil(F.col("count") / share).cast("int").alias("_parts"))


def number_in_groups(df: DataFrame, group: list[str], order: list[str], spread: Column, name: str) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each group.

    A group may hold any share of the rows.  Groups that exceed an even share
    of a shuffle partition are cut by the hash ``spread`` into parts of about
    that share; each part is numbered on its own and starts where those before
    it end.  There are at most twice as many such parts as shuffle partitions,
    however many rows and groups there are, so their starts are broadcast.
    ``df`` is read three times, twice for the columns of ``group`` and
    ``spread`` only.
    """
    large = parts_of_large_groups(df, group)
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group])
    dealt = df.join(F.broadcast(large), same, "left").withColumn("_part", F.pmod(spread, F.coalesce("_parts", F.lit(1))).cast("int"))
    dealt = dealt.drop(*[f"_{c}" for c in group])
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        dealt.where(F.col("_parts").isNotNull())
        .groupBy(*group, "_part")
        .count()
        .select(*[F.col(c).alias(f"_{c}") for c in group], F.col("_part").alias("_of"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    )
    within = Window.partitionBy(*group, "_part").orderBy(*order)
    return (
        dealt.withColumn("_row", F.row_number().over(within))
        .join(F.broadcast(first), same & (F.col("_part") == F.col("_of")), "left")
        .withColumn(name, F.coalesce("_first", F.lit(0)) + F.col("_row") - 1)
        .drop("_part", "_parts", "_of", "_row", "_first", *[f"_{c}" for c in group])
    )
