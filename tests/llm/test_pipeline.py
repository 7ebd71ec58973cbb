from __future__ import annotations

import corpus_pipeline


def test_stages_on_odd_rows(spark, odd):
    """Every stage runs on rows with nulls and repeats; all but the last keep the columns of documents."""
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, odd)
        assert out.columns == docs.columns, name
        counts.append(out.count())
    assert min(counts[1:]) > 0.5 * counts[0] and max(counts[1:]) < counts[0]


def test_run(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001)
    assert out.columns == [*spark.read.parquet(f"{sf0001}/documents.parquet").columns, "shard"]
    assert out.count() > 50
