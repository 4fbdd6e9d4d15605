"""Web archives (WARC) as a Spark data source.

Archives are written as one gzip member per record.  Each member names its
compressed length in the ``sl`` (skip length) field of its gzip header, so that
a reader can go from record to record without inflating payloads.  Reading
takes predicates on the record headers: the headers are parsed first, and the
payload of a record that no query row needs is never decoded.

Paths are opened with ``pyarrow.fs``: local folders, HDFS, S3 and GCS.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In,
                                    InputPartition, WriterCommitMessage)

from gravewise.llm.batches import read_table, small_side, split_by_keys
from gravewise.session import scratch_path, ship_package

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
_ARROW = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                    ("refers_to", pa.string()), ("payload_digest", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload", pa.binary())])
#: Columns that come from headers; predicates on them decide whether a payload is read.
HEADER_COLUMNS = ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")

FILE_BYTES = 256 << 20      # an archive file is closed beyond this size
PARTITION_BYTES = 64 << 20  # small files share a read task up to this size
READ_BYTES = 1 << 16
_END = b"\r\n\r\n"
_SKIP = struct.Struct("<2sHII")  # gzip extra field: id, length, compressed and plain size


def _header_value(value: str) -> str:
    """The value on one line: control characters and spaces as in a URL."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), value)


def encode_record(row: dict, date: str) -> bytes:
    """One record as a gzip member.  A revisit has the HTTP headers but no payload."""
    payload = (row["payload"] or b"") if row["record_type"] != "revisit" else b""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{row['record_id']}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if row["target_uri"] is not None:
        lines.append(f"WARC-Target-URI: {_header_value(row['target_uri'])}")
    if row["refers_to"] is not None:
        lines += [f"WARC-Refers-To: <{row['refers_to']}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(http) + len(payload)}"]
    plain = "\r\n".join(lines).encode() + _END + http + payload + _END
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(plain) + deflate.flush()
    total = 12 + _SKIP.size + len(body) + 8
    extra = _SKIP.pack(b"sl", 8, total, len(plain)) if max(total, len(plain)) < 1 << 32 else b""
    return (b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF))


class _Member:
    """One gzip member of a file, inflated no further than it is read."""

    def __init__(self, file, start: int, head: bytes):
        self.file, self.start, self.skip = file, start, None
        if len(head) == 12 + _SKIP.size and head[3] & 4:
            name, size, total, _ = _SKIP.unpack_from(head, 12)
            self.skip = total if (name, size) == (b"sl", 8) else None
        file.seek(start)
        self.inflate = zlib.decompressobj(31)
        self.ready = b""

    def _more(self, size: int) -> bool:
        data = self.inflate.unconsumed_tail or self.file.read(READ_BYTES)
        if self.inflate.eof or not data:
            return False
        self.ready += self.inflate.decompress(data, size)
        return True

    def until_blank_line(self) -> bytes:
        while _END not in self.ready and self._more(1024):
            pass
        block, _, self.ready = self.ready.partition(_END)
        return block

    def take(self, size: int) -> bytes:
        parts, have = [self.ready], len(self.ready)
        self.ready = b""
        while have < size and self._more(max(READ_BYTES, size - have)):
            parts.append(self.ready)
            have += len(self.ready)
            self.ready = b""
        data = b"".join(parts)
        self.ready = data[size:]
        return data[:size]

    def end(self) -> int:
        """Where the next member starts."""
        if self.skip:
            return self.start + self.skip
        while self._more(READ_BYTES):
            self.ready = b""
        return self.file.tell() - len(self.inflate.unused_data)


class _Plain:
    """One record of an archive that isn't compressed."""

    def __init__(self, file, start: int):
        self.file, self.at, self.stop = file, start, start

    def until_blank_line(self) -> bytes:
        self.file.seek(self.at)
        block = b""
        while _END not in block and (data := self.file.read(1024)):
            block += data
        block = block.partition(_END)[0]
        self.at += len(block) + len(_END)
        return block

    def take(self, size: int) -> bytes:
        self.file.seek(self.at)
        self.at += size
        return self.file.read(size)

    def end(self) -> int:
        return self.stop


def _fields(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}


def read_records(file, wanted: dict[str, set], with_payload: bool) -> Iterator[dict]:
    """The records of an open archive whose header columns have a wanted value.

    Other records are passed over after their headers.  Without payloads only the
    headers of any record are read.
    """
    start = 0
    while True:
        file.seek(start)
        head = file.read(12 + _SKIP.size)
        if not head.strip():
            return
        packed = head[:2] == b"\x1f\x8b"
        record = _Member(file, start, head) if packed else _Plain(file, start)
        warc = _fields(record.until_blank_line())
        length = int(warc.get("content-length", 0))
        if not packed:
            record.stop = record.at + length + len(_END)
        kind, digest = warc.get("warc-type"), warc.get("warc-payload-digest", "")
        name, _, digest = digest.partition(":")
        row = {"record_id": warc.get("warc-record-id", "").strip("<>") or None, "record_type": kind,
               "target_uri": warc.get("warc-target-uri"),
               "refers_to": warc.get("warc-refers-to", "").strip("<>") or None,
               "payload_digest": base64.b32decode(digest).hex() if name == "sha1" else None,
               "payload_bytes": None, "payload": None}
        if all(row[c] in values for c, values in wanted.items()):
            before = length
            if warc.get("content-type", "").startswith("application/http"):
                http = record.until_blank_line()
                before -= len(http) + len(_END)
                row["payload_bytes"] = int(_fields(http).get("content-length", before))
            else:
                row["payload_bytes"] = length
            if with_payload and kind != "revisit":
                row["payload"] = record.take(before)
            yield row
        start = record.end()


@dataclass
class ArchiveFiles(InputPartition):
    """Files that one task reads."""

    paths: list[str] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(None)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters):
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) else None
            if column in HEADER_COLUMNS:
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[column] = self.wanted.get(column, values) & values - {None}
            else:
                yield f

    def partitions(self) -> list[ArchiveFiles]:
        store, base = fs.FileSystem.from_uri(self.path)
        infos = store.get_file_info(fs.FileSelector(base, recursive=True, allow_not_found=True))
        tasks, room = [ArchiveFiles()], PARTITION_BYTES
        for f in sorted(infos, key=lambda x: x.path):
            if not re.search(r"/[^/._][^/]*\.warc(\.gz)?$", f.path):
                continue
            if tasks[-1].paths and f.size > room:
                tasks.append(ArchiveFiles())
                room = PARTITION_BYTES
            tasks[-1].paths.append(f.path)
            room -= f.size
        return tasks

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                for row in read_records(file, self.wanted, self.with_payload):
                    rows.append(row)
                    size += len(row["payload"] or b"") + 500
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Tasks write under a hidden name; the files of finished tasks get their own on commit."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        store, base = fs.FileSystem.from_uri(self.path)
        store.create_dir(base, recursive=True)
        names, out = [], None
        try:
            for batch in iterator:
                for row in batch.to_pylist():
                    if out is None or out.tell() > FILE_BYTES:
                        if out:
                            out.close()
                        names.append(f"{os.urandom(12).hex()}.warc.gz")
                        out = store.open_output_stream(f"{base}/.{names[-1]}", compression=None)
                    out.write(encode_record(row, self.date))
        finally:
            if out:
                out.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        store, base = fs.FileSystem.from_uri(self.path)
        for name in (n for m in messages if m for n in m.names):
            store.move(f"{base}/.{name}", f"{base}/{name}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        store, base = fs.FileSystem.from_uri(self.path)
        for name in (n for m in messages if m for n in m.names):
            store.delete_file(f"{base}/.{name}")


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").save(folder)``.

    Rows have the columns of ``SCHEMA``; digests are SHA-1 in hexadecimal.  The
    read option ``payload=false`` returns headers only.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; use mode('append')")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to the session, with predicates handed to its reader."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_records(pages: DataFrame, least_bytes: int = 1000, key: str = "page_id",
                    url: str = "url", payload: str = "html") -> DataFrame:
    """WARC records, one per row of ``pages``, with repeated payloads as revisits.

    Of records with equal payloads of at least ``least_bytes`` the one with the
    largest key holds the payload and the others refer to it.  Smaller payloads,
    null (empty) ones included, are always held.  Repeated rows are archived each.
    """
    body = F.encode(F.coalesce(payload, F.lit("")), "utf-8")
    rows = pages.select(F.col(key).alias("_key"), F.col(url).alias("target_uri"), body.alias("payload"))
    rows = rows.withColumns({"payload_digest": F.sha1("payload"),
                             "payload_bytes": F.octet_length("payload").cast("long")})
    held = small_side(rows.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
                      .agg(F.max("_key").alias("_held"), F.count(F.lit(1)).alias("n"))
                      .filter("n > 1").drop("n"))
    revisit = F.col("_held").isNotNull() & ~F.col("_key").eqNullSafe(F.col("_held"))
    name = lambda c: F.concat(F.lit(f"urn:{key}:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    maybe, single = split_by_keys(rows, held, "payload_digest")  # most payloads aren't shuffled
    return (maybe.join(held, "payload_digest", "left").unionByName(single, allowMissingColumns=True)
            .select(name("_key").alias("record_id"),
                    F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                    "target_uri", F.when(revisit, name("_held")).alias("refers_to"),
                    "payload_digest", "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload")))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and read the archives back: one row per page.

    Size and digest of a response are those of the payload as read; a revisit has
    them in its headers.
    """
    register(spark)
    path = scratch_path(spark, "page-archive")
    archive_records(read_table(spark, root, "pages")).write.format("warc").mode("append").save(path)
    back = spark.read.format("warc").load(path)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("long")
    return back.select(number("record_id").alias("page_id"),
                       F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
                       F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
                       "record_type", number("refers_to").alias("refers_to"), "target_uri")
