from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tillroll.llm.mixing import mixed, mixing_report, source_rates


def shares(sizes):
    """Targets by plain repetition of the sharing rule."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free, rest = {}, set(names), float(sum(sizes.values()))
    while free:
        level = rest / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 3 * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in free}
        target |= {s: 3.0 * sizes[s] for s in full}
        rest -= sum(3 * sizes[s] for s in full)
        free -= full
    return target


SIZES = {"é": 40, "a": 9000, "Z": 10, "b": 300, "": 0, "zz": 700, None: 2500, "c": 100, "\U0001f600": 4000, "￮": 60}


def test_targets(spark):
    df = spark.createDataFrame([(s, n // 2 + i * (n % 2)) for s, n in SIZES.items() for i in (0, 1)], "source string, size long")
    got = {r.source: (r.source_size, r.target) for r in source_rates(df).collect()}
    want = shares(SIZES)
    assert {s: n for s, (n, _) in got.items()} == SIZES
    assert all(got[s][1] == pytest.approx(want[s]) for s in SIZES)
    assert sum(t for _, t in got.values()) == pytest.approx(sum(SIZES.values()))


def test_documents_of_very_different_length(spark, sf0001):
    rows = mixing_report(spark, sf0001).collect()
    taken, longest = defaultdict(int), defaultdict(int)
    for r in rows:
        source = r.target, r.source_size
        taken[source] += r.taken
        longest[source] = max(longest[source], r.size)
        assert r.taken <= 3 * r.size
    assert all(abs(taken[s] - s[0]) <= longest[s] for s in taken)


def test_mix(spark):
    rows = [(i, "w " * (i % 7 + 1), s) for i in range(9000) for s in [("big", "mid", "few")[(i % 10 > 5) + (i % 10 > 8)]]]
    rows += [(None, None, None), (None, "", None), (5, rows[5][1], rows[5][2])]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as size", "2 as copies", "3 as draw", "4 as `row`")
    out = mixed(df)
    assert out.columns == df.columns
    got = [tuple(r) for r in out.collect()]
    assert sorted(map(str, got)) == sorted(str(tuple(r)) for r in mixed(df).collect())
    size, taken = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        size[source] += len((text or "").split())
    for r in got:
        taken[r[2]] += len((r[1] or "").split())
    want = shares(size)
    assert all(abs(taken[s] - want[s]) <= 7 for s in ("big", "mid", "few"))  # the longest document
    assert max(Counter(r[0] for r in got if r[0] != 5).values()) <= 3
    assert mixed(df.limit(0)).count() == 0
