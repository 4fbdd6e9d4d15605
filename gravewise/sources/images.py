"""Headstone photo files: read as binary and encode for the OCR service."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravewise.session import ship_package

#: Bytes of photos that a task holds before it passes them on; one photo may be larger.
HELD_BYTES = 8 << 20


def scan_images(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """(path, file_name, length, encoded) for every non-empty file under ``folder``.

    Folders on disks that all machines mount are listed and read by the tasks
    themselves: a million small files take several times as long through Spark's
    ``binaryFile`` source, which also lists them all on the driver.  That source
    reads any other store.  Empty files are skipped and a missing folder gives an
    empty result.  The content is base64 text, the form the OCR service takes.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    place = hadoop.Path(folder)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [f.getPath() for f in store.globStatus(place) or []]
    if store.getUri().getScheme() == "file":
        name = hadoop.GlobPattern(pattern).compiled().pattern()
        files = mounted_files(spark, [p.toUri().getPath() for p in found], rf"(?s)\A(?:{name})\z")
    elif found:
        files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                 .option("recursiveFileLookup", "true").load(folder))
    else:
        files = spark.createDataFrame([], "path string, length long, content binary")
    return (files.filter(F.col("length") > 0)
            .select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"),
                    "length", F.base64("content").alias("encoded")))


def mounted_files(spark: SparkSession, places: list[str], name: str) -> DataFrame:
    """(path, length, content) of the non-empty files at or below the places whose name fits a regular expression.

    One task lists the places, many list the folders in them, and the files are
    dealt out again before they are read, however they lie in folders.
    """
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    inside = spark.createDataFrame([(p,) for p in places], "path string").mapInArrow(_list_folders, "path string")
    files = inside.repartition(parts, "path").mapInArrow(_list_files, "path string")
    return (files.filter(F.element_at(F.split("path", "/"), -1).rlike(name)).repartition(parts, "path")
            .mapInArrow(_read_files, "path string, length long, content binary"))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (path for b in batches for path in b.column(0).to_pylist())


def _batches(paths: Iterator[str], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held = []
    for path in paths:
        held.append(path)
        if len(held) == size:
            yield pa.record_batch([pa.array(held, pa.string())], ["path"])
            held = []
    yield pa.record_batch([pa.array(held, pa.string())], ["path"])


def _hidden(path: str) -> bool:
    """Whether Spark's readers take a file or folder of this name for hidden or unfinished."""
    name = os.path.basename(path)
    return name.startswith(".") or name.endswith("._COPYING_") or name.startswith("_") and "=" not in name


def _inside(place: str) -> list[str]:
    """What lies in a folder, or a file itself."""
    found = [e.path for e in os.scandir(place)] if os.path.isdir(place) else [place]
    return [path for path in found if not _hidden(path)]


def _below(folder: str) -> Iterator[str]:
    with os.scandir(folder) as entries:
        for e in entries:
            if not _hidden(e.name):
                yield from _below(e.path) if e.is_dir() else [e.path]


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches(path for place in _paths(batches) for path in _inside(place))


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches(path for place in _paths(batches)
                        for path in (_below(place) if os.path.isdir(place) else [place]))


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple[str, int, bytes]]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ([], [], [])
        types = (pa.string(), pa.int64(), pa.binary())
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["path", "length", "content"])

    rows, held = [], 0
    for path in _paths(batches):
        try:
            with open(path, "rb", buffering=0) as file:
                content = file.readall()
        except FileNotFoundError:  # gone since it was listed
            continue
        if content:
            rows.append((f"file:{path}", len(content), content))
            held += len(content) + 200
        if held >= HELD_BYTES:
            yield batch(rows)
            rows, held = [], 0
    yield batch(rows)


def attach_images(media: DataFrame, images: DataFrame) -> DataFrame:
    """Join scanned files to attachments by the last part of their storage key."""
    m = media.select("media_id", "entity_type", "entity_id", "storage_key",
                     F.element_at(F.split("storage_key", "/"), -1).alias("file_name"))
    return m.join(images, "file_name").select("media_id", "entity_type", "entity_id",
                                              "storage_key", "length", "encoded")
