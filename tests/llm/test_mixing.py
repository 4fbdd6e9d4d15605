from collections import Counter, defaultdict

from gravewise.llm.mixing import add_taken_words, mix_documents, source_budgets, text_size

from .rows import odd_documents


def plain_targets(sizes, cycle=(1, 2, 3)):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: cycle[i % len(cycle)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), sum(sizes.values())
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * share >= 3 * sizes[s]}
        if not over:
            return target | {s: weight[s] * share for s in free}
        target |= {s: 3 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        free -= over
    return target


def test_budgets_share_out_what_small_sources_leave(spark):
    for sizes in ({"a": 10, "b": 1, "c": 1, None: 1000, "ä": 50, "Z": 0}, {"x": 5}, {"a": 1, "b": 100},
                  {None: 0}):
        frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_budgets(frame).collect()}
        want = plain_targets(sizes)
        assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 for s in want)


def test_each_source_meets_its_target(spark):
    rows = [(i, f"s{i % 7 if i % 3 else 0}" if i % 50 else None, i * 37 % 101) for i in range(1500)] + [(3, "s3", 10)] * 5
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = add_taken_words(frame).collect()
    assert len(found) == len(rows)
    taken, size = Counter(), Counter()
    for r in found:
        taken[r.source] += r.taken
        size[r.source] += r.size
        assert 0 <= r.taken <= 3 * r.size and r.source_size >= r.size
    want = plain_targets(size)
    assert all(0 <= want[s] - taken[s] < 1.001 for s in want)
    again = add_taken_words(frame.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_documents_repeat_as_often_as_taken(spark):
    docs = odd_documents(spark)
    mix = mix_documents(docs)
    assert mix.columns == docs.columns
    words = lambda rows: sum(len((r.text or "").encode().split()) for r in rows)
    before, after = docs.collect(), mix.collect()
    longest = defaultdict(int)
    for r in before:
        longest[r.source] = max(longest[r.source], words([r]))
    assert abs(words(after) - words(before)) <= sum(longest.values())
    assert set(after) <= set(before)


def test_sizes(spark):
    texts = [None, "", " \t\x0b\x0c\r\n", "a", " a b  c\n", "é 日本"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in frame.select(text_size("text")).collect()] == [0, 0, 0, 1, 2, 2]


def test_empty_table(spark):
    assert mix_documents(odd_documents(spark).limit(0)).collect() == []
