import re

import numpy as np
import pytest
import xxhash

from gravewise.llm import simhash as sh

from .rows import odd_documents


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, radius):
    """Component number of each value by comparing all pairs."""
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
    label = np.arange(len(values))
    while ((new := np.array([label[row].min() for row in near])) != label).any():
        label = new
    return label


def test_documents_equal_brute_force(spark):
    docs = odd_documents(spark)
    rows = docs.select("doc_id", "text").collect()
    prints = np.array([plain_fingerprint(r.text) for r in rows], np.uint64)
    label = groups(prints, 3)
    first = {g: min((r.doc_id for r, x in zip(rows, label) if x == g and r.doc_id is not None), default=None)
             for g in set(label)}
    want = [(r.doc_id, int(p), first[g]) for r, p, g in zip(rows, prints.view(np.int64), label)]
    got = [tuple(r) for r in sh.near_duplicates(docs, 3, 3).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = sh.keep_one_of_each_group(docs, 3, 3)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {i for i in ids if i is not None} == {x for x in first.values() if x is not None}


@pytest.mark.parametrize("radius", [0, 3])
def test_links_connect_what_brute_force_connects(spark, radius, monkeypatch):
    monkeypatch.setattr(sh, "TILE", 16)  # several tiles for each count of bits
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 2**64, 40, dtype=np.uint64)
    values = [int(c) for c in centres]
    for c in centres[:10]:  # chains and crowds around some of them
        for _ in range(40):
            c = c ^ np.uint64(sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(1, 4))))
            values.append(int(c))
    values += [0, 1, 2**64 - 1, 2**63]
    values = np.unique(np.array(values, np.uint64))
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = sh.fingerprint_links(frame, radius).collect()
    where = {int(v): i for i, v in enumerate(values.view(np.int64))}
    label = np.arange(len(values))
    for a, b in links:
        assert ((a ^ b) & (2**64 - 1)).bit_count() <= radius
        x, y = sorted((label[where[a]], label[where[b]]))
        label[label == y] = x
    want = groups(values, radius)
    assert len(set(label)) == len(set(want)) == len(set(zip(label, want)))


def test_empty_table(spark):
    none = odd_documents(spark).limit(0)
    assert sh.near_duplicates(none, 3, 3).collect() == []
    assert sh.keep_one_of_each_group(none, 3, 3).collect() == []
