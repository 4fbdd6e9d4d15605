import base64
import hashlib
import random

import pytest
import tiktoken

from gravewise.llm import byte_pairs

from .rows import odd_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", "b", " ", "  ", " " * 17, "é", "日", "本", "\n", "\n\n", "\x1c", "\x85", "　", "<s>", "🤖", "the", " the",
         "ing", "!!", "'", "'s", "'ll", "==", "0", "½", "\t", "\x00", "�", "한", "http://", "ß", "՘", "\U0001246f"]


@pytest.fixture(scope="module")
def encoder():
    with open(byte_pairs.default_ranks(), "rb") as file:
        return byte_pairs.BytePairEncoder(file.read())


@pytest.fixture(scope="module")
def library():
    with open(byte_pairs.default_ranks(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_random_texts_encode_like_the_library(encoder, library):
    rng = random.Random(5)
    for _ in range(20000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 20)))
        ids = encoder.encode(text)
        assert ids == library.encode_ordinary(text), repr(text)
        assert encoder.decode(ids) == text.encode()


def test_long_texts_without_spaces(encoder, library):
    rng = random.Random(6)
    for text in ("a" * 20000, "=" * 5001, " " * 3000, "".join(rng.choices("thenigor", k=20000))):
        assert encoder.encode(text) == library.encode_ordinary(text)


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_every_key_has_a_slot_of_its_own(size):
    keys = [f"key {i}".encode() for i in range(size)]
    table = byte_pairs.PerfectHash(keys)
    assert sorted(table.order) == list(range(size))
    assert [keys[table.order[table.slot(k)]] for k in keys] == keys
    assert 0 <= table.slot(b"another") < size


def test_registered_form_over_whole_documents(spark, library, tmp_path):
    docs = odd_documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    want = []
    for r in docs.collect():
        ids = library.encode_ordinary(r.text or "")
        want.append((r.doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256((r.text or "").encode()).hexdigest()))
    got = byte_pairs.document_byte_tokens(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert byte_pairs.encode_documents(docs.limit(0), byte_pairs.default_ranks()).collect() == []
