from __future__ import annotations

import random

import numpy as np
import pytest

from tillroll.llm import toxicity


def corpus(n: int):
    """Made-up texts; toxic ones hold a few forms of two invented stems somewhere."""
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice(["ba", "ko", "ri", "su", "ten", "mo"]) for _ in range(rnd.randrange(1, 5)))
    docs, labels = [], []
    for i in range(n):
        text = [word() for _ in range(rnd.choice([5, 60, 300]))]
        bad = i % 5 == 0
        for _ in range(3 * bad):
            text.insert(rnd.randrange(len(text)), rnd.choice(["zarg", "vleq"]) + word())
        docs.append((i, " ".join(text)))
        labels.append((i, int(bad)))
    docs += [(None, None), (n, ""), (n + 1, None), (3, docs[3][1]), (n + 2, "ko ba " * 30000), (n + 3, "ko ba " * 30000 + "zargba vleqko zargten")]
    labels += [(None, 1), (n, None), (3, 0), (n + 1, 1)]
    return docs, labels


@pytest.fixture(scope="module")
def scored(spark):
    docs, labels = corpus(800)
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as toxic")
    net = toxicity.fit(frame, spark.createDataFrame(labels, "doc_id long, toxic int"))
    return docs, toxicity.score(frame, net).collect()


def test_held_out_documents(scored):
    docs, rows = scored
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 and r.toxic == "x" for r in rows)
    import zlib

    held = [r for r in rows if r.doc_id is not None and r.doc_id < 800 and zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    right = [(r.score >= toxicity.THRESHOLD) == (r.doc_id % 5 == 0) for r in held]
    assert len(held) > 100 and np.mean(right) > 0.97


def test_empty_and_long_texts(scored):
    by_id = {r.doc_id: r for r in scored[1]}
    assert by_id[800].score == by_id[801].score == by_id[None].score == 0
    assert by_id[802].score < 0.3 <= by_id[803].score  # the last words of a long text count


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    net = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs, net).count() == 2
