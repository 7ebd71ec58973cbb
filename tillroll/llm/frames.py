"""Small DataFrame helpers shared by the operators of this subpackage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.textbatch import SLICE_BYTES, slices
from tillroll.session import materialise
from tillroll.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def arrow_slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices with about ``limit`` bytes in the column ``text``."""
    for batch in batches:
        for start, end in slices(batch.column(text), limit):
            yield batch.slice(start, end - start)


def map_slices(df: DataFrame, text: str, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``fn`` to bounded slices of the rows, inside the tasks that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_slices(batches, text):
            yield fn(part)

    return df.mapInArrow(run, schema)


def small(df: DataFrame, most: int = 500_000) -> DataFrame:
    """``df``, marked for a broadcast if it has no more than ``most`` rows; else Spark joins it by a shuffle."""
    df = materialise(df)
    return F.broadcast(df) if df.count() <= most else df


def in_order(df: DataFrame, *columns: str) -> DataFrame:
    """Adds ``place``: the number of each row from 0, in ascending order of ``columns`` with nulls first.

    Rows are sorted within ranges, and only the size of each range reaches the
    driver. Rows equal in all ``columns`` get successive places in any order. The
    result is checkpointed, so every use sees the same places.
    """
    ordered = materialise(df.repartitionByRange(*columns).sortWithinPartitions(*columns).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    before, offsets = 0, []
    for number, n in sorted(ordered.groupBy(part).count().collect()):
        offsets.append((number, before))
        before += n
    starts = F.broadcast(df.sparkSession.createDataFrame(offsets, "part long, before long"))
    rows = ordered.join(starts, part == F.col("part"))
    return rows.select(*[ordered[c] for c in df.columns], (F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)).alias("place"))


def in_buckets(df: DataFrame, text: str, bucket_bytes: int = 8 << 20) -> tuple[DataFrame, int]:
    """Adds ``bucket``: a number from a hash of the row, such that buckets hold about ``bucket_bytes`` of text.

    Also returns the number of buckets, which is at least that of the shuffle partitions.
    """
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(least, total // bucket_bytes + 1)
    return df.withColumn("bucket", F.pmod(F.xxhash64(*df.columns), F.lit(buckets))), buckets


def components(links: DataFrame, rounds: int = 50) -> DataFrame:
    """Connected components of an undirected graph: ``node`` and ``root``, its smallest reachable node.

    ``links`` has the columns ``a`` and ``b``. Every round joins all larger
    neighbours of a node to its smallest neighbour, then all smaller ones; the
    graph turns into stars within a logarithmic number of rounds. Every round
    is checkpointed and nothing but a row count and a checksum reaches the
    driver. Raises an error if the stars are not reached in ``rounds`` rounds.
    """
    pairs = materialise(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    for _ in range(rounds):
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        pairs = materialise(small.where("a <> b").distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
    raise RuntimeError(f"components not found in {rounds} rounds")
