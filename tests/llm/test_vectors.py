import numpy as np
import pytest
from pyspark.sql import functions as F

from gravewise.llm import vectors
from gravewise.llm.vectors import nearest, whole_vectors


def plain(rows, queries, k):
    out = []
    for q, v in queries:
        scores = sorted((-int(np.dot(v, w)), i) for i, w in rows if i != q and len(w) == len(v))[:k]
        out += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    return sorted(out)


@pytest.mark.parametrize("slot_values", [1 << 22, 200])
def test_equals_brute_force_with_many_ties(spark, monkeypatch, slot_values):
    monkeypatch.setattr(vectors, "SLOT_VALUES", slot_values)
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-3 if i % 2 else -900, 900 if i % 5 else 2, 6).tolist()) for i in range(900)]
    rows += [(900 + i, [1023] * 6) for i in range(600)]  # one very common vector, which wins often
    rows += [(2000, [5, 5]), (2001, [6, 1]), (2002, [7])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    queries = [r for r in rows if r[0] % 50 == 0 or r[0] > 1999]
    asked = frame.filter("vec_id % 50 = 0 OR vec_id > 1999")
    again = frame.unionByName(frame.limit(9)).withColumn("note", F.rand())
    got = sorted(tuple(r) for r in nearest(again, asked, 10).collect())
    assert got == plain(rows, queries, 10)


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [0.5, -0.0001]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 0.0]),
            (None, [1.0, 1.0]), (6, [0.25, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = whole_vectors(frame, 1024)
    assert sorted(map(tuple, whole.collect())) == [(1, [512, -1]), (6, [256, 1024])]
    assert nearest(whole.limit(0), whole, 3).collect() == []
