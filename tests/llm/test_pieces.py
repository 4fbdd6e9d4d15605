import random

import pytest
import sentencepiece

from gravewise.llm import piece_counts, pieces

from .rows import odd_documents

PARTS = ["a", "b", " ", "  ", " " * 17, "▁", "é", "日", "本", "\n", "<s>", "🤖", "the", " the", "ing", "!!", "....",
         "==", "0", "1", "\t", "\x00", "�", "한", "http://", "ß"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())


@pytest.fixture(scope="module")
def encoder():
    with open(pieces.default_model(), "rb") as file:
        return pieces.PieceEncoder(file.read())


def test_random_texts_encode_like_the_library(encoder, library):
    rng = random.Random(5)
    for _ in range(4000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 30)))
        assert encoder.encode(text) == library.encode(text), repr(text)


def test_long_texts_without_spaces(encoder, library):
    rng = random.Random(6)
    for text in ("a" * 20000, "=" * 5001, " " * 3000, "".join(rng.choices("thenigor", k=20000))):
        assert encoder.encode(text) == library.encode(text)


def test_documents(spark, library):
    docs = odd_documents(spark)
    want = [(r.doc_id, library.encode(r.text or ""), library.decode(library.encode(r.text or "")))
            for r in docs.collect()]
    got = [(r.doc_id, r.ids, r.decoded) for r in pieces.encode_documents(docs, pieces.default_model()).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert pieces.encode_documents(docs.limit(0), pieces.default_model()).collect() == []


def greedy(word, vocabulary):
    count, at = 0, 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in vocabulary), None)
        if end is None:
            return piece_counts.UNKNOWN
        count, at = count + 1, end
    return count


def test_piece_counts_equal_greedy_search():
    rng = random.Random(7)
    for _ in range(60):
        vocabulary = {"".join(rng.choices("_abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 25))} | {"_"}
        counter = piece_counts.PieceCounter(vocabulary, "_")
        for _ in range(200):
            word = "".join(rng.choices("abcd" if rng.random() < 0.1 else "abc", k=rng.randint(0, 12)))
            assert counter.count(word) == greedy("_" + word, vocabulary)


def test_piece_counts_of_documents(spark):
    docs = odd_documents(spark)
    vocabulary = [*"▁abcdefghijklmnopqrstuvwxyz,", "▁the", "tion", "ing"]
    rows = piece_counts.count_pieces(docs, vocabulary, "▁").collect()
    want = []
    for r in docs.collect():
        counts = [greedy("▁" + w, set(vocabulary)) for w in (r.text or "").split()]
        unknown = counts.count(piece_counts.UNKNOWN)
        want.append((r.doc_id, len(counts), sum(c for c in counts if c != piece_counts.UNKNOWN) + unknown, unknown))
    assert sorted(map(tuple, rows), key=str) == sorted(want, key=str)
    assert piece_counts.count_pieces(docs.limit(0), vocabulary, "▁").collect() == []
