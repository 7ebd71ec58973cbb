"""Mix sources to target weights by repeating or thinning their documents.

Each source gets a share of all words by its weight, at most ``most`` times what
it has; the excess is shared among the others. The share over the source's size
is its repetition rate. A document is taken floor(rate) times, and once more
with a probability equal to the rest of the rate: if a number drawn from a hash of
the document is low enough. Where documents differ much in length, independent
draws would miss the target by far. So the limit of each source is moved from the
rate's rest to where the documents below it have the wanted words. Reruns take the
same documents, and copies with the same id and text are taken alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import small, table
from tillroll.session import materialise

WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def draw(*columns: str, seed: int = 17) -> Column:
    """A number from 0 to 1 that depends on the columns' values alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def source_rates(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most: int = 3) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``, for rows with ``source`` and ``size``.

    Weights repeat over the sources in code-point order, a null source last.
    The order is found per range of sources, never in one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("unnamed", F.col("source").isNull())
    ordered = materialise(
        totals.repartitionByRange("unnamed", "source").sortWithinPartitions("unnamed", "source").withColumn("at", F.monotonically_increasing_id())
    ).withColumn("part", F.shiftright("at", 33))
    before, offsets = 0, []
    for part, n in sorted(ordered.groupBy("part").count().collect()):  # one row for each range
        offsets.append((part, before))
        before += n
    if not offsets:
        return ordered.select("source", "source_size", F.lit(0.0).alias("target"))
    rank = F.broadcast(sizes.sparkSession.createDataFrame(offsets, "part long, before long"))
    place = (F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)) % len(weights)
    ranked = materialise(ordered.join(rank, "part").select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), place.cast("int") + 1).cast("long").alias("weight")))

    level, capped = 0.0, None
    while True:  # the level rises until no further source reaches its cap
        full = F.col("weight") * level > most * F.col("source_size")
        total, held, free, n = ranked.agg(
            F.sum("source_size"), F.coalesce(F.sum(F.when(full, F.col("source_size"))), F.lit(0)),
            F.sum(F.when(~full, F.col("weight"))), F.count(F.when(full, 1))).first()
        if n == capped or not free:
            break
        level, capped = (total - most * held) / free, n
    return ranked.select("source", "source_size", F.least(F.col("weight") * F.lit(level), F.col("source_size") * float(most)).alias("target"))


def draw_limits(rows: DataFrame, rates: DataFrame, bins: int = 4096, rounds: int = 3) -> DataFrame:
    """``of`` (a source) and ``limit``: its documents with a lower ``draw`` have the words that whole copies leave of its target.

    Words are counted per bin of draws; the bin where the target is reached is
    divided again, so no task sorts a source. The last bin counts if most of its
    words are wanted. Sources that want nothing more have no row.
    """
    copies = F.floor(F.col("target") / F.col("source_size"))
    state = rates.where("source_size > 0").select(
        F.col("source").alias("of"), (F.col("target") - copies * F.col("source_size")).alias("wanted"), F.lit(0.0).alias("low"), F.lit(0).cast("long").alias("words"))
    for done in range(rounds):
        width = float(bins) ** -done
        near = rows.join(small(state.drop("words")), F.col("source").eqNullSafe(F.col("of")))
        near = near.where((F.col("draw") >= F.col("low")) & (F.col("draw") < F.col("low") + width))
        counts = near.groupBy("of", "wanted", "low", F.floor((F.col("draw") - F.col("low")) / width * bins).alias("bin")).agg(F.sum("size").alias("words"))
        total = F.sum("words").over(Window.partitionBy("of").orderBy("bin"))
        reached = counts.withColumn("rest", F.col("wanted") - total + F.col("words")).where("rest >= 0 and rest < words")
        state = reached.select("of", F.col("rest").alias("wanted"), (F.col("low") + F.col("bin") * width / bins).alias("low"), "words")
    return state.select("of", (F.col("low") + F.when(F.col("wanted") * 2 > F.col("words"), float(bins) ** -rounds).otherwise(0.0)).alias("limit"))


def copies_taken(rows: DataFrame, rates: DataFrame, sizes: DataFrame) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` to rows with ``source``, ``size`` and ``draw``; ``sizes`` has just these three."""
    limits = draw_limits(sizes, rates)
    known = small(rates.join(limits, F.col("source").eqNullSafe(F.col("of")), "left").select(F.col("source").alias("from"), "source_size", "target", "limit"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    copies = whole + F.coalesce(F.col("draw") < F.col("limit"), F.lit(False)).cast("long")
    return rows.join(known, F.col("source").eqNullSafe(F.col("from"))).withColumn("copies", copies).drop("from", "limit")


def mixed(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", weights: Sequence[int] = WEIGHTS, most: int = 3) -> DataFrame:
    """The rows of ``docs``, each as many times as the mix takes it, with unchanged columns.

    A null or blank text has no words and is taken by its source's rate like
    any other. A source without words gives nothing.
    """
    names = docs.columns
    row = F.struct(*[docs[c] for c in names]).alias("row")
    rows = docs.select(row, docs[source].alias("source"), word_count(text).alias("size"), draw(doc_id, text).alias("draw"))
    sizes = materialise(rows.select("source", "size", "draw"))  # the texts are read twice and never shuffled
    rates = source_rates(sizes, weights, most)
    taken = copies_taken(rows, rates, sizes)
    return taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    docs = table(spark, folder, "documents")
    rows = materialise(docs.select("doc_id", "source", word_count("text").alias("size"), draw("doc_id", "text").alias("draw")))
    taken = copies_taken(rows, source_rates(rows), rows)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
