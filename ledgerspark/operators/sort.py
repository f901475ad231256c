"""Sorting and positional numbering.

A global ``row_number()`` window with no partition moves every row into one
task.  :func:`sort_with_position` instead range-partitions the sort across
all tasks, checkpoints the sorted rows (fixing which partition each row landed
in), counts rows per partition, and adds each partition's offset.  The only
single-task step handles one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.session import ensure_checkpoint_dir


def sort_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Ascending multi-column sort with nulls last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def sort_with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Sort and number rows 1..n in sort order, without a single-partition window."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__row", F.monotonically_increasing_id()))
    # Cut the lineage so recomputation cannot re-route rows between partitions.
    stable = tagged.checkpoint(eager=True)
    sizes = stable.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    offsets = sizes.withColumn(
        "__offset", F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                               F.lit(0)))
    # One row per partition: a bounded broadcast.
    numbered = stable.join(F.broadcast(offsets.select("__pid", "__offset", "__first")), "__pid")
    pos = F.col("__offset") + (F.col("__row") - F.col("__first")) + 1
    return numbered.withColumn(name, pos.cast("bigint")).drop("__pid", "__row", "__offset", "__first")
