"""The jobs that read whole tables, against plain versions of what they return."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from gravewise.llm import mixing, piece_counts, pieces, simhash, url_filter, vectors, warc

from .rows import odd_documents
from .test_mixing import plain_targets
from .test_pieces import greedy
from .test_simhash import groups, plain_fingerprint


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def found(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with small made-up tables, and the rows of its documents."""
    root = str(tmp_path_factory.mktemp("tables"))
    docs = odd_documents(spark).filter("doc_id IS NOT NULL")
    docs.write.parquet(f"{root}/documents.parquet")
    return root, docs.collect()


def test_near_duplicate_groups(spark, tables):
    root, docs = tables
    prints = np.array([plain_fingerprint(r.text) for r in docs], np.uint64)
    label = groups(prints, 3)
    first = {g: min(r.doc_id for r, x in zip(docs, label) if x == g) for g in set(label)}
    want = [(r.doc_id, f"{int(p):016x}", first[g]) for r, p, g in zip(docs, prints, label)]
    assert found(simhash.simhash_groups(spark, root)) == sorted(want)


def test_document_tokens(spark, tables):
    root, docs = tables
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    want = []
    for r in docs:
        ids = library.encode(r.text or "")
        want.append((r.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids) if ids else "")))
    assert found(pieces.document_tokens(spark, root)) == sorted(want)


def test_piece_counts(spark, tables):
    root, docs = tables
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    vocabulary = {model.id_to_piece(i) for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    want = []
    for r in docs:
        counts = [greedy("▁" + w, vocabulary) if len(w) < 100 else None for w in (r.text or "").split()]
        if None not in counts:  # the plain search is too slow for very long words
            unknown = counts.count(piece_counts.UNKNOWN)
            want.append((r.doc_id, len(counts), sum(c for c in counts if c != piece_counts.UNKNOWN) + unknown, unknown))
    got = found(piece_counts.document_piece_counts(spark, root))
    assert len(got) == len(docs) and not Counter(want) - Counter(got)


def test_source_mix(spark, tables):
    root, docs = tables
    size = lambda r: len(re.findall(r"[^\x20\x09-\x0d]+", r.text or ""))
    total = Counter()
    for r in docs:
        total[r.source] += size(r)
    targets, taken = plain_targets(total), Counter()
    source = {r.doc_id: r.source for r in docs}
    rows = mixing.source_mix(spark, root).collect()
    assert sorted((r.doc_id, r["size"]) for r in rows) == sorted((r.doc_id, size(r)) for r in docs)
    for r in rows:
        name = source[r.doc_id]
        assert r.source_size == total[name] and r.target == pytest.approx(targets[name])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[name] += r.taken
    assert all(abs(targets[s] - taken[s]) < 1.001 for s in targets)


def test_embedding_neighbours(spark, tmp_path):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=5).round(2 if i % 3 else 0).tolist()) for i in range(600)]
    rows += [(600, None), (601, [None] * 5), (700, [float("nan")] * 5), *rows[:3]]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int) for i, v in rows[:600]}
    want = []
    for q in range(0, 600, 100):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert found(vectors.embedding_neighbours(spark, str(tmp_path))) == sorted(want)


URLS = {  # url: host, path, written rule
    "http://A.example.org/es/x?y": ("a.example.org", "/es/x", "example.org/es/"),
    "https://example.org/en/12#a": ("example.org", "/en/12", "example.org/en/1"),
    "https://example.org/en/2": ("example.org", "/en/2", "org/"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
    "ftp://shop.com/fr/1": ("shop.com", "/fr/1", "com/fr/"),
    "http://shop.com/de/": ("shop.com", "/de/", "com/de/"),
    "http://shop.com/it/": ("shop.com", "/it/", None),
    "http://org?x": ("org", "", None),
    "shop.com/de/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def test_pages(spark, tmp_path):
    html = [None, "", "short", "short", "é" * 500, "é" * 500, "é" * 499, "é" * 499, "x" * 100_000]
    rows = [(i, url, html[i % len(html)]) for i, url in enumerate([*URLS] * 2)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    blocked = ("example.org/es/", "example.org/en/1", "com/de/")
    want = [(i, *URLS[url], "block" if URLS[url][2] in blocked else "allow") for i, url, _ in rows]
    assert sorted(found(url_filter.page_verdicts(spark, str(tmp_path))), key=str) == sorted(want, key=str)

    held = {h: i for i, _, h in rows}  # the last page of each payload
    want = []
    for i, _, h in rows:
        body = (h or "").encode()
        again = len(body) >= 1000 and held[h] != i
        want.append((i, len(body), hashlib.sha1(body).hexdigest(), "revisit" if again else "response",
                     held[h] if again else None))
    got = warc.page_archive(spark, str(tmp_path)).drop("target_uri")
    assert sorted(map(tuple, got.collect())) == sorted(want)
