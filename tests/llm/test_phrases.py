import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gravewise.llm import phrases

from .rows import odd_documents


def spans(words, size):
    return (tuple(words[i:i + size]) for i in range(len(words) - size + 1))


def expected(rows, longest=4, min_count=30):
    """The phrases of every language, by counting all spans of all texts."""
    counts, sizes = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(spans(words, size))
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        covered = {part for p, a in candidates.items() for size in range(2, len(p)) for part in spans(p, size)
                   if part in candidates and 100 * a >= 80 * candidates[part]}
        ranked = []
        for p, a in candidates.items():
            if p not in covered:
                cuts = [(2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:2000], 1):
            yield lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score


def sample(rng, words, lengths):
    marks = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\r\n", ": ", " ? "]
    return "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.choice(lengths)))


@pytest.mark.parametrize("chunk_words", [1_000_000, 500])
def test_registered_form_equals_counting_all_spans(spark, tmp_path, monkeypatch, chunk_words):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk_words)
    rng = random.Random(8)
    words = ["The", "the", "of", "a", "É", "é", "und", "日本", "x-y", "ZIP", "\x85", "　"]
    rows = [(sample(rng, words[:rng.choice([3, 12])], [0, 1, 5, 60, 400]), rng.choice(["en", "und", None, "fr"]), i, 0)
            for i in range(120)]
    rows += [(None, "en", 1, 0), ("", None, 2, 0), ("new york city hall opens " * 35, "en", 3, 0), ("...", "xx", 4, 0)] * 2
    docs = spark.createDataFrame(rows, "text string, lang string, chunk long, n int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = phrases.document_phrases(spark, str(tmp_path))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = sorted(expected([r[:2] for r in rows]))
    assert len(want) > 50 and sorted(map(tuple, got.collect())) == want


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    found = phrases.collocations(docs, min_count=3).drop("rank")
    want = {(r[0], *r[2:]) for r in expected([(r.text, r.lang) for r in docs.collect()], min_count=3)}
    got = set(map(tuple, found.collect()))
    assert want <= got and want
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_long_texts_are_split_between_phrases(monkeypatch):
    text = b"One two, three\tfour. Five six seven eight\r\nnine !"
    whole = [w for part in phrases.split_words(text) for w in part]
    monkeypatch.setattr(phrases, "TEXT_BYTES", 9)
    parts = list(phrases.split_words(text))
    assert len(parts) > 2
    runs = lambda words: [r for r in b" ".join(words).split(b".") if r.strip()]
    assert [r.split() for r in runs(w for part in parts for w in part)] == [r.split() for r in runs(whole)]
    assert list(phrases.split_words(b"")) == []


def test_tiles_count_every_pair_once():
    rng = np.random.default_rng(4)
    size = 6000
    left, right = (np.minimum(rng.geometric(0.004, 200_000) - 1, size - 1) for _ in range(2))
    right[:100] = size - 1
    a, b, n, number = phrases.tile_pairs(left, right, size)
    assert Counter(zip(left.tolist(), right.tolist())) == dict(zip(zip(a.tolist(), b.tolist()), n.tolist()))
    assert (a[number] == left).all() and (b[number] == right).all()
    assert all(len(part) == 0 for part in phrases.tile_pairs(left[:0], right[:0], 0))


def test_packed_phrases_add_up_and_take_few_bytes():
    rng = np.random.default_rng(5)
    want, packs, size = Counter(), {}, 0
    for _ in range(3):
        words = [np.minimum(rng.zipf(1.3, 50_000), 1 << 33) for _ in range(3)]
        counts = rng.integers(1, 3, 50_000)
        for *phrase, n in zip(*(c.tolist() for c in (*words, counts))):
            want[tuple(phrase)] += n
        for group, pack in zip(*phrases.pack_phrases(words, counts, 7)):
            packs.setdefault(group, []).append(pack)
            size += len(pack)
    got = Counter()
    for group in packs.values():
        found, counts = phrases.add_phrases(pa.chunked_array([pa.array(group, pa.binary())]), 3)
        assert not got.keys() & set(zip(*found.tolist()))
        got.update(dict(zip(zip(*found.tolist()), counts.tolist())))
    assert got == want and len(packs) == 7
    assert size < 10 * 150_000  # plain rows have 40 bytes
    assert phrases.pack_phrases([np.zeros(0, np.int64)] * 2, np.zeros(0, np.int32), 7)[1] == []
