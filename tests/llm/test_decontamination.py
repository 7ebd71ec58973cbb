from __future__ import annotations

import random
import re

from tillroll.llm.decontamination import find_items, without_items


def grams(text, n=5):
    w = [x for x in re.split(r"[\x00-/:-@\[-`{-\x7f]+", (text or "").lower()) if x]
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def test_equals_brute_force(spark):
    rnd = random.Random(3)
    words = lambda n: " ".join(rnd.choice(["Ab", "cé", "dd", "e1", "fgh", "i,", "j.", "kk"]) + rnd.choice("xyz") for _ in range(n))
    items = [(i, words(n)) for i, n in enumerate([3, 5, 6, 9, 15, 20, 40, 57, 200])] + [(None, words(12)), (20, None), (21, "")]
    items.append((22, items[4][1]))
    docs = []
    for i in range(300):
        text = words(rnd.choice([0, 10, 400]))
        if i % 3:
            item = (rnd.choice(items)[1] or "").split()
            cut = rnd.choice([0, 0, len(item) // 12, len(item) // 4])
            text = " ".join([text, *item[cut:], words(rnd.choice([0, 5]))]).upper()
        docs.append((i % 290, text))
    docs += [(None, items[6][1]), (7, None), (8, items[0][1]), (9, items[5][1] + " " + words(40000))]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item", "2 as grams")
    got = [tuple(r) for r in find_items(df, spark.createDataFrame(items, "item_id long, text string")).collect()]
    want = [(d, i, len(grams(t) & grams(x)) / len(grams(x))) for d, t in docs for i, x in items if grams(x) and len(grams(t) & grams(x)) >= 0.8 * len(grams(x))]
    assert len(want) > 80 and sorted(map(str, got)) == sorted(map(str, want))
    clean = without_items(df, spark.createDataFrame(items, "item_id long, text string"))
    bad = {t for _, t in docs if any(grams(x) and len(grams(t) & grams(x)) >= 0.8 * len(grams(x)) for _, x in items)}
    assert clean.columns == df.columns and sorted(map(str, (r[:2] for r in clean.collect()))) == sorted(str(r) for r in docs if r[1] not in bad)
    assert find_items(df.limit(0), df.selectExpr("doc_id as item_id", "text")).count() == find_items(df, df.limit(0), item_id="doc_id").count() == 0
