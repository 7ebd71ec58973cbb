"""Benchmark items inside documents: a MinHash containment search with exact verification.

The minimum of an item's shingles under a random order is a random shingle of
it, and a document holds that shingle with a probability equal to the item's
containment, however long the document is. Items are partitioned by size: small
ones are looked up by all their shingles, larger ones by the minima of
``MINIMA`` orders. Documents that hold one of them are candidates, and the share
of an item's shingles that a candidate holds is then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import small, table

MINIMA = 12  # an item with 80 % of its shingles in a document is missed with a probability of 0.2 ** 12
BREAKS = r"[\x00-/:-@\[-`{-\x7f]+"  # all ASCII characters but letters and digits


def shingles(text: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, lower-cased and without punctuation; a shorter text is one run."""
    words = F.filter(F.split(F.lower(text), BREAKS), lambda w: w != "")
    runs = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
    found = lambda w: F.when(F.size(w) >= size, runs(w)).when(F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " "))))
    # the outer transform computes the words once for all uses
    return F.coalesce(F.get(F.transform(F.array(words), found), 0), F.array().cast("array<long>"))


def item_keys(items: DataFrame) -> DataFrame:
    """Rows (item, key): the shingles by which items are looked up, for items with ``item`` and ``grams``."""
    few = items.where(F.size("grams") <= MINIMA).select("item", F.explode("grams").alias("key"))
    order = F.sequence(F.lit(1), F.lit(MINIMA))
    least = lambda k: F.array_min(F.transform("grams", lambda g: F.struct(F.xxhash64(g, k).alias("rank"), g.alias("gram"))))["gram"]
    many = items.where(F.size("grams") > MINIMA).select("item", F.explode(F.array_distinct(F.transform(order, least))).alias("key"))
    return few.union(many)


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id", item_id: str = "item_id", item_text: str = "text", size: int = 5, least: float = 0.8) -> DataFrame:
    """Rows (doc_id, item_id, containment) for each document that holds at least ``least`` of an item's shingles.

    Runs of five words by default. Repeated documents or items give repeated
    rows; null or blank texts match nothing. An item with fewer than ``size``
    words is found in documents that consist of just these words. Other columns
    are not read.
    """
    own = items.select(F.col(item_id).alias("item_id"), F.array_distinct(shingles(F.col(item_text), size)).alias("grams")).where(F.size("grams") > 0)
    own = small(own.withColumn("item", F.xxhash64("grams")), 20_000)
    keys = small(item_keys(own.dropDuplicates(["item"])))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    grams = texts.select("text_key", F.explode(shingles(F.col("text"), size)).alias("key"))
    met = small(grams.join(keys, "key").select("text_key", "item").distinct())
    near = texts.join(met, "text_key").join(own, "item")
    held = F.size(F.array_intersect(shingles(F.col("text"), size), F.col("grams"))) / F.size("grams")
    return near.select("doc_id", "item_id", held.alias("containment")).where(F.col("containment") >= least)


def without_items(docs: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no item, with their columns. The text alone decides; null texts stay."""
    texts = docs.select(F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    numbered = items.select(F.lit(0).alias("item_id"), F.col(item_text).alias("text"))
    found = small(find_items(texts, numbered, doc_id="text_key").select(F.col("doc_id").alias("found")).distinct())
    return docs.join(found, F.xxhash64(docs[text]) == found["found"], "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
