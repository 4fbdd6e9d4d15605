"""Shared plumbing of the text operators: table access and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravewise.session import materialize, ship_package

#: Side tables of narrow rows (about 100 bytes) are broadcast up to this many rows.
BROADCAST_ROWS = 200_000
#: Bits of a key bitmap for each key, and at most (128 MB).
KEY_BITS, MOST_BITS = 64, 1 << 30
#: Rows whose results a Python worker holds at a time.
SLICE = 500


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def small_side(table: DataFrame) -> DataFrame:
    """The table, written once; broadcast in joins if it is small, shuffled otherwise."""
    table = table.transform(materialize)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def split_by_keys(rows: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """(maybe, rest): rows whose ``column`` may be among the keys, and rows where it certainly isn't.

    Keys are marked in a bitmap by their hash, which every task gets, so no row is
    shuffled.  Of the other rows about one in 64 counts as maybe, and more once
    there are over 16 million keys, where the bitmap stops growing; callers must
    therefore check the first part exactly.  The table of keys is read twice.
    """
    size = min(MOST_BITS, 1 << (KEY_BITS * keys.count()).bit_length())
    slot = F.pmod(F.xxhash64(column), F.lit(size))
    bitmap = F.broadcast(keys.groupBy(F.bitmap_bucket_number(slot).alias("_bucket"))
                         .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits")))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (F.bitmap_bucket_number(slot) == F.col("_bucket")) & (
        F.getbit(byte, (at % 8).cast("int")) == 1)
    return rows.join(bitmap, marked, "left_semi"), rows.join(bitmap, marked, "left_anti")


def utf8(text: str | None) -> bytes:
    """The text's bytes; none for a missing text."""
    return (text or "").encode("utf-8")


def map_rows(df: DataFrame, make: Callable[[], Callable[..., tuple]], schema: str,
             arrow: pa.Schema) -> DataFrame:
    """One output row per input row, computed in the Python workers.

    ``make()`` runs once per task and returns the function that turns the values
    of one row into the values of the output row, so that a task keeps its own
    lookup tables.  Rows are handled in short runs; nothing outlives them but those
    tables.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = make()
        for batch in (b.slice(at, SLICE) for b in batches for at in range(0, b.num_rows, SLICE)):
            rows = [fn(*values) for values in zip(*(_values(c) for c in batch.columns))]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)],
                                  schema=arrow)

    return df.mapInArrow(run, schema)


def _values(column: pa.Array) -> Iterator:
    """The Python values of a column, made one at a time to keep long texts out of memory."""
    return (v.as_py() for v in column)


class WordMemo(dict):
    """Remembers what a function returned for each word, within a memory bound.

    Most words of a corpus repeat, so per-word results are computed once per
    worker.  ``trim`` empties the memo when it holds more than ``limit`` words;
    results never depend on what is remembered.
    """

    def __init__(self, fn: Callable, limit: int = 300_000):
        super().__init__()
        self.fn = fn
        self.limit = limit

    def __missing__(self, word):
        value = self[word] = self.fn(word)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()
