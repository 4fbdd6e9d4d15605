"""Small document tables for the tests: made-up texts, with nulls, empty and long ones."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, size long, fingerprint string"

COMMON = "the of and to in for on with as this from by be at or".split()


def odd_documents(spark, more=()):
    """Rows with odd values, and extra columns whose names the operators use themselves."""
    rng = random.Random(3)
    words = lambda n: " ".join(rng.choice(COMMON) + rng.choice(["", "tion", "ing", ","]) for _ in range(n))
    base = words(60)
    texts = [None, "", "   \n\t", base, base, base + " x", "Ünïcödé 日本 🤖 ▁ text", words(30000),
             "a" * 5000, "ONE", "one", words(2), words(3), "123 ... !!", *more]
    rows = [(i, t, "en" if i % 3 else None, [None, "", "b", "a"][i % 4], 7, "x") for i, t in enumerate(texts)]
    rows += [rows[3], (None, base, None, None, None, None), (None, "no key", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)
