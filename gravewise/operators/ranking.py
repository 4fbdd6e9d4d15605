"""Distributed global ranking.

``row_number()`` over a window without a partition key pulls every row into
one task.  Here rows are range-partitioned and sorted by the ordering; inside a
partition ``monotonically_increasing_id`` counts rows in sorted order (its high
bits are the partition index), and the offsets of earlier partitions (one row
per partition, a small bounded table) are added back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gravewise.session import checkpoint_dir, materialize


def global_row_number(df: DataFrame, order: list[Column], name: str,
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (which must be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Partition index and in-partition position are materialised together in a
    # reliable checkpoint, so the sizes and the rows they offset always agree,
    # even when a lost task is recomputed.
    checkpoint_dir(spark)
    mid = F.monotonically_increasing_id()
    local = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
             .withColumn("_mid", mid)
             .withColumn("_pid", F.shiftright("_mid", 33))
             .withColumn("_local", F.col("_mid") - F.shiftleft("_pid", 33) + 1)
             .drop("_mid")
             .transform(materialize))
    sizes = local.groupBy("_pid").agg(F.max("_local").alias("_size"))
    offsets = sizes.select(
        "_pid",
        F.sum("_size").over(Window.orderBy("_pid")
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_local") + F.coalesce("_offset", F.lit(0))).cast("long"))
            .drop("_pid", "_local", "_offset"))
