"""Numbering rows in a global order without moving them to one task.

``row_number()`` over a window with no partition key sends every row to a
single task. Here rows are range-partitioned on the sort key, numbered
within their partition, and offset by the row counts of the partitions
before them (one small row per partition, summed on a tiny table).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.workspace import new_folder


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` over the whole DataFrame."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    numbered = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    # Range boundaries are sampled anew by every plan, so rows and partition
    # sizes must come from one run: it is written once and read for both.
    path = new_folder(df.sparkSession, "row_numbers")
    numbered.write.parquet(path)
    local = df.sparkSession.read.schema(numbered.schema).parquet(path)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    # One row per partition: small by construction.
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
            .drop("_part", "_local", "_offset"))
