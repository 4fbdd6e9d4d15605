"""Ordered scans (as-of lookups, running max/sum, previous row) split into chunks.

A window ``partitionBy(key).orderBy(t)`` puts every row of a key into one task;
one very busy key (a shared receiver, a kiosk, a big cluster) would then be a
single straggler.  Here each key's rows are also cut into time buckets:

1. the scan runs inside each (key, bucket) window, in parallel;
2. each (key, bucket) is summarised to one row (its last value, max or count);
3. a window over those summaries -- one row per key and bucket, a small table --
   gives the value carried in from all earlier buckets;
4. the carried value is combined with the in-bucket result.

The result equals the plain per-key window exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _frame(keys, order, inclusive: bool):
    w = Window.partitionBy(*keys).orderBy(*order)
    return w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def running(df: DataFrame, keys: list[str], order: list[Column], value: Column,
            bucket: Column, how: str, name: str, inclusive: bool = True) -> DataFrame:
    """Add ``name``: the running last-non-null / max / sum of ``value`` per key.

    ``order`` must be a total order within a key and must sort by ``bucket``
    first (e.g. the timestamp that the bucket truncates).  ``inclusive`` decides
    whether the current row takes part.
    """
    agg_local = {"last": lambda c: F.last(c, ignorenulls=True),
                 "max": F.max, "sum": F.sum}[how]
    x = df.withColumn("_v", value).withColumn("_b", bucket)
    bk = keys + ["_b"]
    local = x.withColumn("_local", agg_local(F.col("_v")).over(_frame(bk, order, inclusive)))
    if how == "last":
        summary = (x.filter(F.col("_v").isNotNull()).groupBy(*bk)
                   .agg(F.max_by("_v", F.struct(*order)).alias("_s")))
    elif how == "max":
        summary = x.groupBy(*bk).agg(F.max("_v").alias("_s"))
    else:
        summary = x.groupBy(*bk).agg(F.sum("_v").alias("_s"))
    buckets = x.select(*bk).distinct().join(summary, bk, "left")
    prior = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry_agg = {"last": lambda c: F.last(c, ignorenulls=True), "max": F.max, "sum": F.sum}[how]
    carried = buckets.select(*bk, carry_agg(F.col("_s")).over(prior).alias("_carry"))
    out = local.join(carried, bk, "left")
    if how == "last":
        combined = F.coalesce(F.col("_local"), F.col("_carry"))
    elif how == "max":
        combined = F.greatest(F.col("_local"), F.col("_carry"))
    else:
        combined = F.when(F.col("_local").isNull() & F.col("_carry").isNull(), None).otherwise(
            F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0)))
    return out.withColumn(name, combined).drop("_v", "_b", "_local", "_carry")


def day_bucket(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("day", c)
