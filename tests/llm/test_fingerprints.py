from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.fingerprints import fingerprints, likeness, text_keys


def test_likeness_follows_weighted_jaccard(spark):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    pairs = [(None, None), ("", " \n"), ("a b", None), ("A b", "b a"), ("x " * 200000, "x " * 100000)]
    for _ in range(400):
        a = [rnd.choice(words) for _ in range(60)]
        b = a[: rnd.randrange(61)]
        pairs.append((" ".join(a), " ".join(b + [rnd.choice(words) for _ in range(60 - len(b))])))
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    found = fingerprints(df.select(F.explode(F.array("a", "b")).alias("text"), F.lit(1).alias("term"), F.lit("").alias("key1")))
    for c in "ab":
        own = found.select("key1", "key2", F.col("fingerprint").alias(f"f{c}"))
        df = df.withColumns(dict(zip(("key1", "key2"), text_keys(F.col(c))))).join(own, ["key1", "key2"], "left").drop("key1", "key2").fillna("", [f"f{c}"])
    got = dict(df.select("i", likeness(F.col("fa"), F.col("fb"))).collect())
    assert got[0] == got[1] == got[3] == 1 and got[2] == 0 and 0.2 < got[4] < 0.8
    exact = []
    for a, b in pairs[5:]:
        x, y = Counter(a.split()), Counter(b.split())
        exact.append(sum((x & y).values()) / sum((x | y).values()))
    error = np.array([got[i + 5] for i in range(400)]) - exact
    assert abs(error.mean()) < 0.015 and error.std() < 0.1
    assert fingerprints(df.select(F.col("a").alias("text")).limit(0)).count() == 0
