import regex
import pytest

from gravewise.plans import search

from .conftest import data_dir
from .oracle import duck


def norm(x):
    return " ".join(x.split()).lower()


def grams(x):
    return {x} if len(x) < 3 else {x[i:i + 3] for i in range(len(x) - 2)}


def expected_names(con, query, k):
    rows = con.execute("select person_id, given_names, family_name, maiden_name, aka from persons "
                       "where merge_into_id is null and deleted_at is null").fetchall()
    q = grams(norm(query))
    best = {}
    for pid, g, f, m, aka in rows:
        vs = [(norm((g or "") + " " + (f or "")), 1.0), (norm((g or "") + " " + (m or "")), 1.2)]
        vs += [(norm(a or ""), 1.2) for a in (aka or [])]
        for v, w in vs:
            if not v:
                continue
            gv = grams(v)
            s = len(gv & q) / len(gv | q) * w
            if s > 0 and (pid not in best or s > best[pid] + 1e-15):
                best[pid] = s
    order = sorted(best.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(i + 1, pid, s) for i, (pid, s) in enumerate(order)]


@pytest.mark.parametrize("query", ["Falcor", "hul ros", "Doreskhul-Roslo", "א"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_name_search_ranking(spark, folder, query):
    root = data_dir(folder)
    want = expected_names(duck(root), query, 20)
    got = [(r.rank, r.person_id, r.score) for r in search.name_search(spark, root, query).collect()]
    got.sort()
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert all(abs(a[2] - b[2]) < 1e-12 for a, b in zip(got, want))


def toks(text):
    return [t for t in regex.split(r"[^\p{L}\p{M}\p{N}]+", (text or "").lower()) if t]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_and_search(spark, folder):
    root = data_dir(folder)
    rows = duck(root).execute("select headstone_id, inscription_text from headstones").fetchall()
    want = {}
    for hid, text in rows:
        for tk in toks(text):
            want[(tk, hid)] = want.get((tk, hid), 0) + 1
    got = {(r.token, r.headstone_id): r.tf for r in search.inscription_index(spark, root).collect()}
    assert got == want
    q = sorted(set(toks("Corporal, NAVY")))
    hits = []
    for hid, text in rows:
        t = toks(text)
        if all(x in t for x in q):
            hits.append((hid, sum(t.count(x) for x in q)))
    hits.sort(key=lambda h: (-h[1], h[0]))
    got = [(r.rank, r.headstone_id, r.hits)
           for r in search.inscription_search(spark, root, "Corporal, NAVY").collect()]
    assert sorted(got) == [(i + 1, h, n) for i, (h, n) in enumerate(hits)]


SCRIPT_NAMES = ["Latin", "Cyrillic", "Hebrew", "Arabic", "Devanagari", "Han", "Greek"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scripts(spark, folder):
    root = data_dir(folder)
    rows = duck(root).execute("select headstone_id, inscription_text from headstones").fetchall()
    got = {r.headstone_id: (r.script, r.n_letters, r.mixed)
           for r in search.inscription_scripts(spark, root).collect()}
    for hid, text in rows:
        counts = [len(regex.findall(rf"(?=\p{{L}})\p{{Script={s}}}", text or "")) for s in SCRIPT_NAMES]
        best = max(counts)
        script = "unknown" if best == 0 else SCRIPT_NAMES[counts.index(best)].lower()
        assert got[hid] == (script, sum(counts), sum(1 for c in counts if c) >= 2), hid
