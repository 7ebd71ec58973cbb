"""Placement of rows on shards through a lookup table filled by permutations.

Every shard has its own order of preference over the slots of a prime-sized
table. Shards take turns, each claiming its best free slot, until the table is
full; so all hold the same number of slots to within one, and when a shard is
added or removed few slots change hands. A row's key picks a slot, and the slot
its shard. The table's size depends on the parameters alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import table

SLOTS = 65537


def claimed_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that holds each slot. ``slots`` must be prime and at least the number of shards."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("needs distinct shard names and a prime number of slots, no fewer than the shards")
    place, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        place.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    holder = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while holder[place[shard]] >= 0:
            place[shard] = (place[shard] + step[shard]) % slots
        holder[place[shard]] = shard
    return holder


def slot_of(keys: Sequence[str], slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def assign_shards(docs: DataFrame, shards: Sequence[str], keys: Sequence[str] = ("doc_id",), slots: int = SLOTS) -> DataFrame:
    """Adds ``shard``, the name of the shard that keeps each row; a column of that name is replaced.

    Rows with equal keys share a shard; null keys are keys as well. The lookup
    table has ``slots`` rows whatever the size of ``docs``, so it is broadcast,
    and no row of ``docs`` moves.
    """
    held = [(i, shards[s]) for i, s in enumerate(claimed_slots(shards, slots))]
    lookup = docs.sparkSession.createDataFrame(held, "slot int, shard string")
    rows = docs.drop("shard")
    return rows.join(F.broadcast(lookup), slot_of([rows[k] for k in keys], slots) == lookup["slot"]).select(*[rows[c] for c in rows.columns], lookup["shard"])


def shard_names(count: int) -> list[str]:
    return [f"shard-{i:05d}" for i in range(count)]


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the one of 256 shards that keeps them."""
    return assign_shards(table(spark, folder, "documents"), shard_names(256))
