from __future__ import annotations

import random

import pytest

from tillroll.llm.spelling import variants, word_counts, words


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
    return near - {word}


def plain_variants(counts: dict[str, int], ratio: int) -> list[tuple]:
    letters, form, near = "".join(sorted(set("".join(counts)))), {}, {}
    for word, n in counts.items():
        near[word] = [w for w in edits(word, letters) if w in counts]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best is not None and counts[best] >= ratio * n else None
    out = []
    for word, n in counts.items():
        root = word
        while form[root] is not None:
            root = form[root]
        out.append((word, form[word], root, n, len(near[word]), form[word] and counts[form[word]]))
    return sorted(out)


@pytest.mark.parametrize("node_words", [40, 100_000])
def test_equals_plain_search(spark, node_words):
    rnd = random.Random(6)
    counts = {}
    for _ in range(150):
        word = "".join(rnd.choice(["ba", "ab", "n", "é", "Éo", "zz", "ÿ"]) for _ in range(rnd.randrange(2, 8)))
        counts[word] = rnd.choice([2, 3, 40, 500, 9000])
        for _ in range(6):
            word = rnd.choice(sorted(edits(word, "abnzéÉÿ÷")))
            counts[word] = rnd.choice([2, 2, 3, 40, 500])
    counts |= {"a" * 3000: 50, "a" * 2999 + "b": 4, "a" * 3001: 5, "x": 70, "y": 7, "": 3, "\U0001f600x": 2}
    got = variants(spark.createDataFrame(list(counts.items()), "word string, n long"), node_words=node_words)
    assert sorted(map(tuple, got.collect())) == plain_variants(counts, 10)


def test_words(spark):
    text = "Straßen-Bahnen ÉTUDIÉES étudiées straßen short x1abcdefg STRASSEN"
    df = spark.createDataFrame([(1, text), (2, None), (3, ""), (3, text)], "n long, text string")
    found = words(df, ["n"])
    assert [r.word for r in found.where("n = 1").collect()] == ["straßen", "ÉtudiÉes", "étudiées", "straßen", "abcdefg", "strassen"]
    assert {r.word: r.n for r in word_counts(found, times=3).collect()} == {"straßen": 4}
    assert variants(word_counts(found.limit(0))).count() == 0
