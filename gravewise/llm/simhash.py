"""Near-duplicate documents by SimHash, compared exactly.

Every text gets a 64-bit fingerprint.  All distinct fingerprints are packed
into tiles, and pairs of tiles are compared in full with exclusive-or and bit
counts.  A tile holds fingerprints with equal bit counts in each of four 16-bit
words; fingerprints within ``radius`` bits can't have counts that differ by more
than ``radius`` in total, so all other tile pairs are skipped unread.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gravewise.llm.batches import map_rows, read_table, utf8
from gravewise.operators.graph import connected_components
from gravewise.session import materialize, ship_package

#: Fingerprints in a tile at most, about; a pair of tiles is compared in one go.
TILE = 2048
WORDS, WORD_BITS = 4, 16
#: Shingles hashed at a time, so that a very long text needs little memory.
CHUNK = 16384


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text over runs of ``shingle`` words, as a signed 64-bit number.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A bit is set if more than half of the XXH64 hashes (seed 42) of all shingles
    have it, repeats included.  A shorter text is one shingle; a text without
    words, or null, gives 0.
    """
    words = utf8(text).lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    stops = list(accumulate(map(len, words), lambda end, size: end + size + 1))
    starts = [0, *(end + 1 for end in stops[:-1])]
    stops = stops[min(shingle, len(words)) - 1:]
    n = len(stops)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        hashes = [xxh64_intdigest(line[a:b], 42)
                  for a, b in zip(starts[at:at + CHUNK], stops[at:at + CHUNK])]
        set_bits += _bits_set(np.array(hashes, "<u8"))
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view("<i8")[0])


def _bits_set(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit, from the lowest."""
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.add.reduce(bits, axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, shingle: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(doc_id, fingerprint long): the SimHash of every row's whole text."""

    def make():
        return lambda doc_id, value: (doc_id, fingerprint(value, shingle))

    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_rows(source, make, "doc_id long, fingerprint long",
                    pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())]))


def _tiles(values: DataFrame) -> DataFrame:
    """(cell, counts, part, members): distinct fingerprints with equal bit counts, in tiles."""
    mask = (1 << WORD_BITS) - 1
    counts = F.array(*(F.bit_count(F.shiftrightunsigned("fingerprint", WORD_BITS * i).bitwiseAND(F.lit(mask)))
                       .cast("int") for i in range(WORDS)))
    cells = values.withColumn("counts", counts)
    # There are at most 17^4 cells, so this table always fits a broadcast.
    sizes = cells.groupBy("counts").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("parts"))
    return (cells.join(F.broadcast(sizes), "counts")
            .groupBy("counts", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int").alias("part"))
            .agg(F.collect_list("fingerprint").alias("members")))


def _near_counts(radius: int) -> list[tuple[int, ...]]:
    """Differences of bit counts within the radius, one of each pair of opposites."""
    near = (d for d in product(range(-radius, radius + 1), repeat=WORDS) if sum(map(abs, d)) <= radius)
    return [d for d in near if d >= (0,) * WORDS]


def links_between(a: np.ndarray, b: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs (from ``a`` and ``b``) within ``radius`` bits: enough of them to connect all such pairs.

    A crowded pair of tiles yields fewer links than it has members.
    """
    links: list[tuple[int, int]] = []
    root = np.arange(len(a) + len(b))  # a group's smallest member
    bits_a, bits_b = a.view(np.uint64), b.view(np.uint64)  # of signed numbers, numpy counts the absolute value
    for at in range(0, len(a), 256):
        x, y = np.nonzero(np.bitwise_count(bits_a[at:at + 256, None] ^ bits_b[None, :]) <= radius)
        x, y = x + at, y + len(a)
        while len(open_ := np.flatnonzero(root[x] != root[y])):
            x, y = x[open_], y[open_]
            # each larger group joins one other; pairs that this connects drop out of the next turn
            high, one = np.unique(np.maximum(root[x], root[y]), return_index=True)
            low = np.minimum(root[x], root[y])[one]
            links += zip(a[x[one]].tolist(), b[y[one] - len(a)].tolist())
            root[high] = low
            while (root != (up := root[root])).any():
                root = up
    return links


def fingerprint_links(values: DataFrame, radius: int) -> DataFrame:
    """(src, dst): links that connect all distinct ``fingerprint`` values within ``radius`` bits."""
    ship_package(values.sparkSession)
    tiles = _tiles(values).transform(materialize)
    shifts = F.array(*(F.array(*map(F.lit, d)) for d in _near_counts(radius)))
    left = (tiles.withColumn("shift", F.explode(shifts))
            .select(F.zip_with("counts", "shift", lambda c, d: c + d).alias("other"),
                    F.col("counts").alias("own"), F.col("part").alias("own_part"),
                    F.col("members").alias("a")))
    right = tiles.select(F.col("counts").alias("other"), "part", F.col("members").alias("b"))
    pairs = (left.join(right, "other")
             .filter((F.col("own") != F.col("other")) | (F.col("own_part") <= F.col("part")))
             .select("a", "b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("src", pa.int64()), ("dst", pa.int64())])
        for batch in batches:
            links = []
            for a, b in zip(*batch.columns):
                links += links_between(a.values.to_numpy(), b.values.to_numpy(), radius)
            src, dst = zip(*links) if links else ((), ())
            yield pa.record_batch([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], schema=schema)

    return pairs.mapInArrow(compare, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int, radius: int, text: str = "text",
                    key: str = "doc_id") -> DataFrame:
    """(doc_id, fingerprint long, component_id): the near-duplicate group of every row.

    Documents link when their fingerprints differ in at most ``radius`` bits, and
    groups are all documents that links connect; ``component_id`` is the group's
    smallest key (null if no row of it has one).  Equal fingerprints, also those
    of texts without words, are one group.  Repeated rows each get their row.
    """
    prints = fingerprints(docs, shingle, text, key).transform(materialize)
    values = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).transform(materialize)
    links = fingerprint_links(values.select("fingerprint"), radius).transform(materialize)
    groups = connected_components(links).select(F.col("node").alias("fingerprint"), "component")
    named = (values.join(groups, "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint")).transform(materialize))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.join(first, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int, radius: int, text: str = "text",
                           key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without near duplicates, all columns as they were.

    The row with the group's smallest key stays.  Rows without a key can't be
    told apart and stay.
    """
    gone = (near_duplicates(docs, shingle, radius, text, key)
            .filter("doc_id != component_id").select(F.col("doc_id").alias(key)).distinct())
    return docs.join(gone, key, "left_anti").select(docs.columns)


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document: runs of 3 words, 3 differing bits."""
    found = near_duplicates(read_table(spark, root, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
