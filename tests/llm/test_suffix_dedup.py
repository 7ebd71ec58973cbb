from __future__ import annotations

import random

import pytest

from tillroll.llm.suffix_dedup import LENGTH, remove_repeats


def brute_force(rows):
    first = {}
    raw = [(i, (t or "").encode()) for i, t in rows]
    for i, b in raw:
        for k in range(len(b) - LENGTH + 1):
            s = b[k : k + LENGTH]
            first[s] = min(first.get(s, float("inf")), float("inf") if i is None else i)
    out = []
    for i, b in raw:
        gone = bytearray(len(b))
        for k in range(len(b) - LENGTH + 1):
            if first[b[k : k + LENGTH]] < (float("inf") if i is None else i):
                gone[k : k + LENGTH] = b"\x01" * LENGTH
        runs = sum(1 for k in range(len(b)) if gone[k] and (k == 0 or not gone[k - 1]))
        out.append((i, len(b), sum(gone), runs, bytes(c for c, g in zip(b, gone) if not g)))
    return out


def texts(seed):
    """Made-up texts with shared passages of all lengths around the limit, runs of one letter, and copies."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdeé ") for _ in range(rnd.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(rnd.choice([8, 10, 12, 40]))) for _ in range(12)]
    out = []
    for _ in range(80):
        parts = [" ".join(word() for _ in range(rnd.randrange(30)))]
        for _ in range(rnd.randrange(4)):
            p = rnd.choice(passages)
            a = rnd.randrange(10)
            parts += [p[a : a + rnd.choice([40, 49, 50, 51, 60, 400])], word()]
        out.append("".join(parts))
    out += out[:15] + ["x" * 49, "x" * 50, "x" * 51, "x" * 300, "y" + "x" * 120, "ab" * 100, "ba" * 60, "", None, None]
    rnd.shuffle(out)
    return [(None if i % 17 == 16 else i * 7 % 97, t) for i, t in enumerate(out)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rows = texts(seed)
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as bucket", "1 as part")
    got = [tuple(r) for r in remove_repeats(df).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(((*r[:4], bytes(r[4])) for r in got), key=key) == sorted(brute_force(rows), key=key)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
