"""Mixing sources to target weights.

Every source gets a budget of words.  Its documents are put in a hash-random
order, and a running sum of their sizes decides which of them the budget
reaches; a source smaller than its budget is repeated whole before the rest is
cut.  A source's order is cut into ranges of the random key, so even a source
with most of the corpus is sorted and summed by many tasks, and only the sums
of the ranges meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gravewise.llm.batches import read_table
from gravewise.operators.ranking import global_row_number
from gravewise.session import materialize

#: A source is used this many times at most.
MAX_EPOCHS = 3
#: Runs of anything but ASCII white space are words.
WORD = r"[^\x20\x09-\x0D]+"


def text_size(text: str) -> F.Column:
    """The number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_budgets(sizes: DataFrame, cycle: tuple[int, ...] = (1, 2, 3),
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sizes`` with the column target: the words that each source gives to the mix.

    ``sizes`` has one row per source, with source and source_size.  Weights follow ``cycle`` in the order of
    the sources' code points, null last, and share the size of all sources.  No
    source gives more than ``max_epochs`` times its size; what is left over is
    shared again by weight among the others, until none gives too much.
    """
    ranked = global_row_number(sizes, [F.col("source").asc_nulls_last()], "rank")
    weight = F.element_at(F.array(*map(F.lit, cycle)), (F.pmod(F.col("rank") - 1, len(cycle)) + 1).cast("int"))
    rows = ranked.select(*sizes.columns, weight.cast("double").alias("weight"),
                         (F.col("source_size") * max_epochs).alias("cap")).transform(materialize)
    # The share of one unit of weight only grows from turn to turn, so this ends.
    share = 0.0
    while True:
        capped = F.col("cap") <= F.col("weight") * share
        total, held, free = rows.agg(F.sum("source_size"), F.sum(F.when(capped, F.col("cap"))),
                                     F.sum(F.when(~capped, F.col("weight")))).first()
        grown = ((total or 0) - (held or 0)) / free if free else share
        if grown <= share:
            break
        share = grown
    return rows.select(*sizes.columns,
                       F.least(F.col("cap").cast("double"), F.col("weight") * share).alias("target"))


def add_taken_words(rows: DataFrame, key: str = "doc_id", source: str = "source",
                    size: str = "size") -> DataFrame:
    """``rows`` with the columns source_size, target and taken.

    ``taken`` is the number of words the mix takes of a row, repeats counted.  A
    source gives whole passes over all its rows and then the rows first in random
    order; the last one reached gives only the words still missing, so a source's
    words add up to its target, rounded down.  The order depends on key and size
    alone, so reruns agree.  Rows without words give 0; a null source is a source.
    """
    spark = rows.sparkSession
    # As many ranges for each source as there are partitions: none outgrows a task.
    bits = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    placed = (rows.withColumn("_source", F.concat(F.when(F.col(source).isNull(), "-").otherwise("+"),
                                                  F.coalesce(source, F.lit(""))))
              .withColumn("_random", F.xxhash64(key, size))
              .withColumn("_range", F.shiftrightunsigned("_random", 64 - bits)))
    ranges = (placed.groupBy("_source", "_range")
              .agg(F.first(source).alias("source"), F.sum(size).alias("words")).transform(materialize))
    budgets = source_budgets(ranges.groupBy("_source").agg(
        F.first("source").alias("source"), F.sum("words").alias("source_size")))
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (ranges.select("_source", "_range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("_before"))
            .join(budgets.drop("source"), "_source"))
    within = Window.partitionBy("_source", "_range").orderBy("_random", key)
    passes = F.when(F.col("source_size") > 0, F.floor(F.floor("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor("target") - passes * F.col("source_size")
    reached = F.greatest(F.lit(0), F.least(F.col(size), rest - F.col("_before") - F.col("_within") + F.col(size)))
    return (placed.withColumn("_within", F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, 0)))
            .join(cuts, ["_source", "_range"])
            .withColumn("taken", (passes * F.col(size) + reached).cast("long"))
            .drop("_source", "_random", "_range", "_within", "_before"))


def mix_documents(docs: DataFrame, text: str = "text", key: str = "doc_id",
                  source: str = "source") -> DataFrame:
    """The rows of the mix, all columns as in ``docs``: each row as often as it is taken.

    The one document of a source that is taken in part stays whole if at least
    half of it is taken, and is left out of that pass otherwise.  Documents
    without words are not part of a mix.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("doc_id"),
                       F.col(source).alias("source"), text_size(text).alias("size"))
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return (add_taken_words(rows).filter("size > 0")
            .withColumn("row", F.explode(F.array_repeat("row", times))).select("row.*"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix weighted 1, 2, 3, ... by source takes of every document."""
    docs = read_table(spark, root, "documents")
    rows = docs.select("doc_id", "source", text_size("text").alias("size")).transform(materialize)
    return add_taken_words(rows).select("doc_id", "size", "source_size", "target", "taken")
