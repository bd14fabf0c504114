"""Where jobs keep intermediate tables.

Iterative jobs cut their lineage with ``DataFrame.checkpoint``, which writes to
the folder the session names in ``spark.checkpoint.dir``; that folder must be
shared by all executors.  Jobs that write text outputs without an explicit
destination also put them there.  On a single machine (``local`` master) with
no folder configured, a fresh temporary folder is used.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting it from ``spark.checkpoint.dir``
    when the context has none yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="itemsight-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table below the checkpoint folder and
    continue from the written copy.

    The lineage is cut (a lost executor re-reads the table instead of
    replaying the job), the rows are computed once (``checkpoint`` on an
    unpersisted DataFrame computes them twice), and the next stage plans
    with the table's real size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
