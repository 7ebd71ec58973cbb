"""From a table of documents to the shards of a training corpus.

The stages run in order, each on all rows that the one before it kept: toxic
documents go, one of each group of near duplicates stays, documents that hold
benchmark items go, sources are mixed to their target weights, and every
remaining row gets its shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontamination, mixing, ngram_join, sharding, toxicity
from tillroll.llm.frames import table
from tillroll.session import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold of a network trained on the labelled documents of ``folder``."""
    return toxicity.without_toxic(docs, toxicity.fit(table(spark, folder, "documents"), table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more between sets of five-word shingles."""
    return ngram_join.one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.without_items(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned until the sources have their target weights."""
    return mixing.mixed(docs)


def place_on_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the shard that keeps them."""
    return sharding.assign_shards(docs, sharding.shard_names(256))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written below a new run folder."""
    docs, out = table(spark, folder, "documents"), new_run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
