from __future__ import annotations

from collections import Counter

import pytest

from tillroll.llm.sharding import assign_shards, claimed_slots, shard_names


def test_slots_are_even_and_stable():
    before, after = claimed_slots(shard_names(20), 5003), claimed_slots(shard_names(21), 5003)
    sizes = Counter(before).values()
    assert len(sizes) == 20 and max(sizes) - min(sizes) <= 1
    kept = sum(a == b for a, b in zip(before, after))
    assert kept > 0.85 * 5003  # a new shard takes about one slot in 21


@pytest.mark.parametrize(("names", "slots"), [([], 7), (["a", "a"], 7), (["a"], 8), (list("abcd"), 3)])
def test_refuses_bad_tables(names, slots):
    with pytest.raises(ValueError):
        claimed_slots(names, slots)


def test_rows(spark):
    rows = [(i // 2, f"t{i}") for i in range(6000)] + [(None, None), (None, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "9 as shard", "8 as slot")
    out = assign_shards(df, shard_names(8), slots=1009)
    assert out.columns == ["doc_id", "text", "slot", "shard"]
    got = out.collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == sorted((a or 0, b or "") for a, b in rows)
    assert len({(r.doc_id, r.shard) for r in got}) == 3001
    assert max(Counter(r.shard for r in got).values()) < 1.2 * 6002 / 8
    assert assign_shards(df.limit(0), shard_names(8), slots=1009).count() == 0
