from __future__ import annotations

import random

import pytest

from tillroll.llm.ngram_join import one_of_each_class, similar_classes


def brute_force(rows, size, percent):
    sets = []
    for doc_id, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and both * 100 >= len(sets[i] | sets[j]) * percent:
                root[find(i)] = find(j)
    out = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if find(j) == find(i) and rows[j][0] is not None]
        out.append((doc_id, len(sets[i]), min(ids, default=None)))
    return out


def near_copies(seed: int):
    """Made-up texts: unrelated ones, a large family of edited copies, chains of edits, and a shared passage."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [rnd.choice(vocabulary) for _ in range(120)]
    passage = " ".join(rnd.choice(vocabulary) for _ in range(12))
    texts = []
    for _ in range(60):
        copy = list(base)
        for _ in range(rnd.randrange(7)):
            copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
        texts.append(" ".join(copy))
    chain = [rnd.choice(vocabulary) for _ in range(80)]
    for i in range(12):
        chain[i * 6] = f"edit{i}"
        texts.append(" ".join(chain).upper() if i % 2 else " ".join(chain))
    for _ in range(40):
        texts.append(" ".join(rnd.choice(vocabulary) for _ in range(rnd.choice([3, 10, 50, 300]))) + " " + passage)
    texts += ["", None, " \t\n", "one", "One", "one two", "one two", passage, passage, "a b c d", "a b c d e"]
    rnd.shuffle(texts)
    return [(i * 3 % 101 if i % 10 else None, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("size", "percent", "seed"), [(4, 85, 1), (5, 80, 2), (4, 85, 3)])
def test_classes_equal_all_pairs(spark, size, percent, seed):
    rows = near_copies(seed)
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "2 as tokens", "3 as n")
    got = [tuple(r) for r in similar_classes(df, size=size, percent=percent).collect()]
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(got, key=key) == sorted(brute_force(rows, size, percent), key=key)


def test_empty_table(spark):
    assert similar_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_of_each_class_stays(spark):
    rows = near_copies(7)
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as rows")
    got = one_of_each_class(df)
    assert got.columns == df.columns
    classes = brute_force(rows, 5, 80)
    blank = sum(n == 0 for _, n, _ in classes)
    want = {c for _, n, c in classes if n and c is not None}
    stay = [r.doc_id for r in got.collect() if (r.text or "").strip()]
    assert want <= set(stay) and got.count() >= blank + len(want)
    assert one_of_each_class(df.union(df)).where("trim(text) like '%w%'").count() == one_of_each_class(df).where("trim(text) like '%w%'").count()
