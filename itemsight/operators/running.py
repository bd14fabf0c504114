"""Running totals of groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemsight.operators.skew import tasks_for
from itemsight.session import materialize


def totals_before(rows: DataFrame, group: str, order: str, totals: dict[str, Column]) -> DataFrame:
    """Add, per name of ``totals``, the sum of its column over the rows of the
    same group with a smaller ``order``, and as ``<name>_equal`` that over the
    rows with an equal one, the row itself included.

    The rows are range-partitioned by group and order, so that a large group
    lies in many parts in order.  Sums run within a part and start at what the
    earlier parts of the group add up to: one row per part and group.  The
    number of parts follows that of the rows, which are written first.
    """
    rows = materialize(rows, "rows")
    tasks = tasks_for(rows.sparkSession, rows.count())
    values = [column.alias(f"_{name}") for name, column in totals.items()]
    dealt = rows.select("*", *values).repartitionByRange(tasks, group, order).withColumn("_part", F.spark_partition_id())
    dealt = materialize(dealt, "ranges")
    parts = dealt.groupBy("_part", group).agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in totals])
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", group, *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}_start") for name in totals])
    so_far, equal = Window.partitionBy("_part", group).orderBy(order), Window.partitionBy("_part", group, order)
    found = dealt.repartition(tasks, "_part", group).join(starts, ["_part", group])
    for name in totals:
        found = found.withColumn(f"{name}_equal", F.sum(f"_{name}").over(equal))
        found = found.withColumn(name, F.sum(f"_{name}").over(so_far) + F.col(f"_{name}_start") - F.col(f"{name}_equal"))
    return found.select(*rows.columns, *[column for name in totals for column in (name, f"{name}_equal")])
