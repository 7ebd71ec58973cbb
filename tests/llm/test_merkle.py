from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.llm.merkle import folded, manifest, proof_digest, row_digest

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and each leaf's siblings, level by level."""
    at, paths, nodes = list(range(len(leaves))), [[] for _ in leaves], leaves
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = a // fanout * fanout
            paths[i].append(("".join(nodes[run:a]), "".join(nodes[a + 1 : run + fanout])))
            at[i] = a // fanout
        nodes = [H(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


def plain_manifest(rows, fanout=2):
    groups = defaultdict(list)
    for doc_id, lang in rows:
        leaf = H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, lang)])
        groups[lang].append(((doc_id is not None, doc_id or 0, leaf), leaf, doc_id))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for _, leaf, _ in sorted(groups[g], key=lambda x: x[0])], fanout) for g in names]
    root, above = plain_tree([t[0] for t in trees], fanout)
    out = []
    for g, (subroot, paths), rest in zip(names, trees, above):
        for (_, leaf, doc_id), path in zip(sorted(groups[g], key=lambda x: x[0]), paths):
            out.append((doc_id, leaf, subroot, root, H(*[s for step in path + rest for s in step])))
    return sorted(out, key=str)


@pytest.mark.parametrize("fanout", [2, 3])
def test_equals_plain_tree(spark, fanout):
    rnd = random.Random(2)
    rows = [(i, rnd.choice(["en", "en", "en", "é", "z", "\U0001f600", "￮"])) for i in range(900)]
    rows += [(None, "en"), (None, None), (5, None), (5, None), (5, "en"), (7, "alone")]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "leaf long, path string")  # names that the result has too
    got = manifest(df, row_digest(df["leaf"], df["path"]), "path", "leaf", ["leaf"], fanout).withColumn("again", folded(F.col("leaf"), F.col("path")))
    rows_out = got.select("row.leaf", F.col("leaf").alias("digest"), "subroot", "root", proof_digest(F.col("path")), "again").collect()
    assert sorted([tuple(r)[:5] for r in rows_out], key=str) == plain_manifest(rows, fanout)
    assert all(r.again == r.root for r in rows_out)


def test_small_tables(spark):
    df = spark.createDataFrame([(1, "en")], "doc_id long, lang string")
    one = manifest(df, row_digest(df["doc_id"]), "lang", "doc_id", ["doc_id"]).first()
    assert one.leaf == one.subroot == one.root == H("1:1") and one.path == []
    assert manifest(df.limit(0), row_digest(df["doc_id"]), "lang", "doc_id", ["doc_id"]).count() == 0
