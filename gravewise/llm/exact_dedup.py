"""Exact duplicates of whole texts.

Each input partition packs the 64-bit fingerprints of its texts into a counting
quotient filter: the leading bits (quotient) say where a fingerprint belongs,
and only the rest (remainder) is stored, in order, with its count.  Filters of
the same quotient range merge without loss by merging their sorted remainders.
Only texts whose fingerprint was counted more than once are shuffled and compared
byte for byte; the others are known to be unique and stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravewise.llm.batches import read_table, small_side, split_by_keys
from gravewise.session import materialize, ship_package

#: Bits of a fingerprint that choose a slot within a block of the filter.
SLOT_BITS = 8

_FILTER = "block int, runs binary, remainders binary, counts binary"
_FILTER_ARROW = pa.schema([("block", pa.int32()), ("runs", pa.binary()),
                           ("remainders", pa.binary()), ("counts", pa.binary())])


def pack_filter(fingerprints: np.ndarray, counts: np.ndarray, block_bits: int) -> Iterator[tuple]:
    """(block, runs, remainders, counts) per block of sorted, distinct uint64 fingerprints.

    The first ``block_bits`` bits name the block and the next ``SLOT_BITS`` the
    slot; ``runs`` holds the number of remainders of each slot.
    """
    shift = np.uint64(64 - block_bits - SLOT_BITS)
    quotients = (fingerprints >> shift).astype(np.int64)
    remainders = fingerprints & ((np.uint64(1) << shift) - np.uint64(1))
    blocks = quotients >> SLOT_BITS
    for block, start, size in zip(*np.unique(blocks, return_index=True, return_counts=True)):
        part = slice(start, start + size)
        runs = np.bincount(quotients[part] & ((1 << SLOT_BITS) - 1), minlength=1 << SLOT_BITS)
        yield (int(block), runs.astype("<u4").tobytes(), remainders[part].astype("<u8").tobytes(),
               counts[part].astype("<i8").tobytes())


def unpack_filter(block: int, runs: bytes, remainders: bytes, counts: bytes,
                  block_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints and their counts held in one block."""
    shift = np.uint64(64 - block_bits - SLOT_BITS)
    slots = np.repeat(np.arange(1 << SLOT_BITS), np.frombuffer(runs, "<u4"))
    quotients = (slots + (block << SLOT_BITS)).astype(np.uint64)
    return (quotients << shift) | np.frombuffer(remainders, "<u8"), np.frombuffer(counts, "<i8")


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints in order, with the sum of their counts."""
    values = np.concatenate([p[0] for p in parts] or [np.empty(0, np.uint64)])
    counts = np.concatenate([p[1] for p in parts] or [np.empty(0, np.int64)])
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][:len(values)])
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def repeated_fingerprints(rows: DataFrame, column: str) -> DataFrame:
    """(fingerprint, n): the values of a long column that occur more than once.

    A value held by a large part of all rows reaches the merge as one entry per
    partition.  The number of blocks follows ``spark.sql.shuffle.partitions``.
    """
    spark = rows.sparkSession
    ship_package(spark)
    bits = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = merge_counts([])
        for batch in batches:
            new = batch.column(0).drop_null().to_numpy(zero_copy_only=False).view(np.uint64)
            seen = merge_counts([seen, (new, np.ones(len(new), np.int64))])
        for block in pack_filter(*seen, bits):
            yield pa.record_batch([[x] for x in block], schema=_FILTER_ARROW)

    def merge(key: tuple, group: pa.Table) -> pa.Table:
        parts = [unpack_filter(*row.values(), bits) for row in group.to_pylist()]
        values, counts = merge_counts(parts)
        again = counts > 1
        return pa.table({"fingerprint": values[again].view(np.int64), "n": counts[again]})

    return (rows.select(F.col(column).cast("long")).mapInArrow(build, _FILTER)
            .groupBy("block").applyInArrow(merge, "fingerprint long, n long"))


def split_repeated(docs: DataFrame, text: str) -> tuple[DataFrame, DataFrame]:
    """(maybe, alone): rows whose text may occur again, and rows whose text certainly doesn't.

    Both have the column ``_text``, the text with null as empty.  No text is shuffled.
    """
    rows = docs.withColumn("_text", F.coalesce(text, F.lit("")))
    rows = rows.withColumn("fingerprint_", F.xxhash64("_text"))
    repeated = repeated_fingerprints(rows, "fingerprint_").select(F.col("fingerprint").alias("fingerprint_"))
    maybe, alone = split_by_keys(rows, repeated.transform(materialize), "fingerprint_")
    return maybe.drop("fingerprint_"), alone.drop("fingerprint_")


def text_groups(rows: DataFrame, key: str) -> DataFrame:
    """(text_sha256, keep_id, group_size): one row for each different ``_text``.

    Grouping compares the texts themselves, so an equal fingerprint alone never
    makes a group.  The largest key stays.
    """
    return small_side(
        rows.groupBy("_text").agg(F.max(key).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size"))


def mark_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256): one row per row of ``docs``.

    Rows count as equal when their whole texts have the same bytes; null counts
    as empty.  Rows that repeat both key and text are marked alike.  A row without
    a key is kept only if its text has no row with one.
    """
    maybe, alone = split_repeated(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")), "text")
    sha = F.sha2("_text", 256).alias("text_sha256")
    marked = maybe.select("doc_id", sha).join(text_groups(maybe, "doc_id"), "text_sha256")
    single = alone.select("doc_id", sha, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return marked.unionByName(single).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without repeated texts, all columns as they were.

    Of equal texts the row with the largest key stays; if that row is itself
    repeated, one of its copies stays.
    """
    maybe, alone = split_repeated(docs, text)
    groups = text_groups(maybe, key).select(F.col("text_sha256").alias("_sha"), F.col("keep_id").alias("_keep"))
    rows = maybe.withColumn("_sha", F.sha2("_text", 256))
    kept = rows.join(groups, (rows["_sha"] == groups["_sha"]) & rows[key].eqNullSafe(groups["_keep"]), "left_semi")
    return kept.dropDuplicates([key, "_sha"]).select(docs.columns).unionByName(alone.select(docs.columns))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return mark_duplicates(read_table(spark, root, "documents"))
