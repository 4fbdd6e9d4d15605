import re

from gravewise.llm.licenses import LICENSE_NAMES, LICENSE_SENTENCES, NoticeFinder, find_notices, license_scan

from ..conftest import data_dir
from .rows import odd_documents


def exact_places(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, n.label) for n in LICENSE_NAMES for i in range(len(words))
              if words[i:i + len(n.phrase.split())] == n.phrase.split()]
    return len(words), sorted(places)


def test_exact_names_equal_word_search(spark):
    more = ["MIT License, mit-license; MIT\nLicense", "limit license mit licenses", "CC BY 4.0 cc by-nc",
            "gnu general public license apache license " * 50]
    docs = odd_documents(spark, more)
    texts = [r.text for r in docs.select("text").collect()]
    found = find_notices(docs, LICENSE_NAMES).collect()
    assert len(found) == len(texts)
    want = sorted(exact_places(t) for t in texts)
    got = sorted((r.n_words, sorted((s.start_word, s.label) for s in r.spans if s.edits == 0)) for r in found)
    assert got == want


def test_misspelt_names_and_sentences():
    finder = NoticeFinder(LICENSE_NAMES + LICENSE_SENTENCES)
    spans = lambda t: [(finder.notices[k].label, t[a:b], n) for k, a, b, n in finder.spans(t)]
    assert spans("under the mit licence here") == [("mit", "mit licence", 1)]
    assert spans("the gnu genral publc license v3") == [("gpl", "gnu genral publc license", 2)]
    assert spans("permission is hereby granted fre of charge to any person obtaining copy") == [
        ("mit", "permission is hereby granted fre of charge to any person obtaining copy", 3)]
    assert spans("submit license forms") == []
    assert spans("a fishing license and a driving permit") == []


def test_letters_inserted_in_front():
    finder = NoticeFinder(LICENSE_NAMES)
    for before in ("", "a ", "under the "):
        assert [(finder.notices[k].label, (before + "nmit license")[a:b], n) for k, a, b, n in
                finder.spans(before + "nmit license")] == [("mit", "nmit license", 1)]


def test_query_on_tables(spark):
    root = data_dir("sf0.001")
    rows = license_scan(spark, root).collect()
    texts = dict(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    assert len(rows) == len(texts)
    for r in rows:
        n, places = exact_places(texts[r.doc_id])
        assert (r.n_words, r.n_base) == (n, len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({p[1] for p in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_empty_table(spark):
    assert find_notices(odd_documents(spark).limit(0), LICENSE_NAMES).collect() == []
