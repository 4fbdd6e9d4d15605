import base64
import math
import os

import pytest

from gravewise.operators.enrich import enrich
from gravewise.sources.images import scan_images


def test_scan_skips_empty_and_missing(spark, tmp_path):
    d = tmp_path / "photos"
    d.mkdir()
    (d / "a.jpg").write_bytes(b"\x89stone")
    (d / "b.jpg").write_bytes(b"")
    (d / "c.jpg").write_bytes(b"granite")
    got = {r.file_name: r.encoded for r in scan_images(spark, str(d)).collect()}
    assert got == {"a.jpg": base64.b64encode(b"\x89stone").decode(),
                   "c.jpg": base64.b64encode(b"granite").decode()}
    assert scan_images(spark, str(tmp_path / "nowhere")).count() == 0
    assert os.path.exists(d / "b.jpg")


def test_scan_reads_what_binary_files_do(spark, tmp_path):
    names = ["a.jpg", "b/c.jpg", "b/d e/50% [x] 日.jpg", "b/d e/f.png", "b/_g/h.jpg", ".i/j.jpg", "_k.jpg", "_l=1.jpg", ".m.jpg",
             "n.jpg._COPYING_", "o.jpg/p.jpg", "empty.jpg"]  # made up
    for name in names:
        (tmp_path / "x" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "x" / name).write_bytes(b"" if name == "empty.jpg" else name.encode())
    for folder in ("x", "x/b", "x/a.jpg", "?", "x/*"):
        for pattern in ("*", "*.jpg", "{a,c}.j?g", "[!a].jpg"):
            at = str(tmp_path / folder)
            files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                     .option("pathGlobFilter", pattern).load(at))
            want = sorted((r.path, r.length, base64.b64encode(r.content).decode()) for r in files.collect() if r.length)
            assert sorted((r.path, r.length, r.encoded) for r in scan_images(spark, at, pattern).collect()) == want


def test_scan_needs_no_task_for_every_few_photos(spark, tmp_path):
    for i in range(600):
        (tmp_path / f"{i}.jpg").write_bytes(b"granite")
    found = scan_images(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() <= 8 and found.count() == 600


def test_enrich_retries_and_records_errors(spark):
    df = spark.createDataFrame([(i, f"v{i}") for i in range(25)], "id long, v string")

    class Flaky:
        def __init__(self):
            self.n = 0

        def __call__(self, rows):
            self.n += 1
            if self.n == 1:
                raise TimeoutError("first call fails")
            return [(r["v"].upper(), None) if r["id"] % 5 else (None, "rejected") for r in rows]

    out = {r.id: r for r in enrich(df.coalesce(1), Flaky(), ["id"], ["id", "v"], batch_size=10,
                                   attempts=4, delay_s=0.0).collect()}
    assert len(out) == 25
    assert out[1].result == "V1" and out[1].error is None
    assert out[5].result is None and out[5].error == "rejected"
    assert out[0].attempts == 2 and out[24].attempts == 1

    def broken(rows):
        raise ConnectionError("down")
    res = enrich(df, broken, ["id"], ["id", "v"], attempts=2, delay_s=0.0).collect()
    assert all(r.result is None and "ConnectionError" in r.error and r.attempts == 2 for r in res)
