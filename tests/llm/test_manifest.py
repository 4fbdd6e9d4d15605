import hashlib
import zlib

import pytest

from gravewise.llm import manifest

from .rows import odd_documents


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(level, proofs):
    """The top of a row of nodes; ``proofs`` gathers (before, after) for the leaves under each node."""
    below = [[i] for i in range(len(level))]
    while len(level) > 1:
        pairs = [range(at, min(at + 2, len(level))) for at in range(0, len(level), 2)]
        for pair in pairs:
            for i in pair:
                for leaf in below[i]:
                    proofs[leaf].append(("".join(level[j] for j in pair if j < i), "".join(level[j] for j in pair if j > i)))
        below = [sum((below[i] for i in pair), []) for pair in pairs]
        level = [digest(*(level[i] for i in pair)) for pair in pairs]
    return level[0]


def leaf(row, n_chars):
    values = (row["doc_id"], row["source"], row["lang"], n_chars, row["text"])
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def expected(rows):
    """Every row of the manifest, with all trees built in memory."""
    groups = {}
    for r in rows:
        groups.setdefault(r["lang"], []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops, found = [], {}
    for lang in order:
        members = sorted(groups[lang], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["n_chars"])))
        proofs = [[] for _ in members]
        tops.append(climb([leaf(r, r["n_chars"]) for r in members], proofs))
        found[lang] = members, proofs
    above = [[] for _ in tops]
    root = climb(tops, above)
    for lang, top, end in zip(order, tops, above):
        for r, proof in zip(*found[lang]):
            changed = r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0
            size = r["n_chars"] + 1 if changed and r["n_chars"] is not None else r["n_chars"]
            folded = leaf(r, size)
            for before, after in proof + end:
                folded = digest(before, folded, after)
            siblings = digest(*(b + a for b, a in proof + end))
            yield r["doc_id"], leaf(r, r["n_chars"]), top, root, siblings, folded, folded == root


def check(spark, folder, docs):
    docs.write.parquet(str(folder / "documents.parquet"))
    got = manifest.document_manifest(spark, str(folder))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected([r.asDict() for r in docs.collect()]), key=str)


def test_odd_documents(spark, tmp_path):
    check(spark, tmp_path, odd_documents(spark).withColumnRenamed("size", "n_chars"))


@pytest.mark.parametrize("levels", [1, 8])
def test_groups_of_many_sizes(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {None: 1, "": 2, "a": 3, "é": 8, "b": 21} if levels == 1 else {None: 256, "a": 257, "b": 1, "c": 700}
    rows = [(i * 7919 % 100003, f"text {i}", lang, "s", i if i % 5 else None)
            for lang, size in sizes.items() for i in range(size)]
    check(spark, tmp_path, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))


def test_empty_table_and_clashing_names(spark):
    rows = spark.createDataFrame([(1, "x", "a", 5, 6, 7)],
                                 "tree long, digest string, group string, rank long, proof long, block long")
    got = manifest.add_proofs(rows, "digest", "group", "tree")
    assert got.columns == ["tree", "digest", "group", "rank", "block", "proof", "subroot", "root"]
    assert [tuple(r) for r in got.collect()] == [(1, "x", "a", 5, 7, [], "x", "x")]
    assert manifest.add_proofs(rows.limit(0), "digest", "group", "tree").collect() == []
