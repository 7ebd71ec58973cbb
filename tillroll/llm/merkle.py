"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are leaves. Each group of rows (a language, say) has a tree of its own, and
the roots of these trees are the leaves of a last one. Nodes stand in order;
every ``fanout`` consecutive ones have a parent. A parent's children are spread
over ``fanout`` slot columns by conditional aggregates: the digest of all slots
together is the parent, and the slots without a node's own are its siblings,
which its proof consists of.

Trees are built in blocks of ``fanout ** LEVELS`` neighbouring nodes. All levels
of a block are aggregated where its nodes already lie, and the tops of the blocks
are the nodes of the next round, so a round needs one shuffle and no task ever
holds a whole tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import in_order, small
from tillroll.session import materialise

LEVELS = 8
STEP = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or as ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def climb(nodes: DataFrame, fanout: int) -> DataFrame:
    """``top``, the root of its tree, and ``path``, the siblings on the way there, for every node.

    ``nodes`` has the columns ``tree``, ``place`` (from 0 without gaps), ``size``
    (nodes of the tree) and ``top``, the node's digest.
    """
    whole = fanout**LEVELS
    rows = nodes.withColumn("block", F.floor(F.col("place") / whole)).repartition("tree", "block").withColumn("path", F.array().cast(STEP))
    for level in range(LEVELS):
        width = fanout**level
        slot = F.floor(F.col("place") / width) % fanout
        children = Window.partitionBy("tree", "block", F.floor(F.col("place") / (width * fanout)))
        slots = [F.coalesce(F.max(F.when(slot == i, F.col("top"))).over(children), F.lit("")) for i in range(fanout)]
        rows = rows.select("*", slot.alias("slot"), *[s.alias(f"slot{i}") for i, s in enumerate(slots)])
        left, right = (F.concat(*[F.when(F.col("slot") > i if before else F.col("slot") < i, F.col(f"slot{i}")).otherwise("") for i in range(fanout)]) for before in (True, False))
        grows = F.col("size") > width
        rows = rows.select(
            "tree", "place", "size", "block",
            F.when(grows, digest(*[F.col(f"slot{i}") for i in range(fanout)])).otherwise(F.col("top")).alias("top"),
            F.when(grows, F.concat("path", F.array(F.struct(left.alias("left"), right.alias("right"))))).otherwise(F.col("path")).alias("path"))
    rows = materialise(rows)
    if (rows.agg(F.max("size")).first()[0] or 0) <= whole:
        return rows.select("tree", "place", "top", "path")
    tops = rows.where(F.col("place") % whole == 0).select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / whole).alias("size"), "top")
    above = climb(tops, fanout).select("tree", F.col("place").alias("block"), "top", F.col("path").alias("rest"))
    return rows.drop("top").join(above, ["tree", "block"]).select("tree", "place", "top", F.concat("path", "rest").alias("path"))


def manifest(rows: DataFrame, leaf: Column, group: str, order: str, keep: Sequence[str], fanout: int = 2) -> DataFrame:
    """One row per row of ``rows``: its columns ``keep`` as the struct ``row``, then ``leaf``, ``subroot``, ``root`` and ``path``.

    ``leaf`` is a row's digest. Leaves are ordered by ``order`` in the tree of
    their ``group``, trees by their group; nulls are values that come first, and
    rows with equal ``order`` follow each other by digest. ``path`` lists
    the siblings on the way from leaf to root (see ``folded``). The only row of a
    table is its own root. No columns but the named ones are shuffled.
    """
    leaves = in_order(rows.select(rows[group].alias("group"), rows[order].alias("order"), leaf.alias("leaf"), F.struct(*[rows[c] for c in keep]).alias("row")), "group", "order", "leaf")
    trees = small(leaves.groupBy("group").agg(F.min("place").alias("tree"), F.count("*").alias("size")))
    placed = materialise(leaves.join(trees.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of"))).select("row", "leaf", "tree", "size", (F.col("place") - F.col("tree")).alias("place")))
    below = climb(placed.select("tree", "place", "size", F.col("leaf").alias("top")), fanout).withColumnRenamed("top", "subroot")
    subroots = in_order(below.where("place = 0").select("tree", "subroot"), "tree")
    count = F.lit(subroots.count())
    last = climb(subroots.select(F.lit(0).alias("tree"), "place", count.alias("size"), F.col("subroot").alias("top")), fanout)
    above = small(subroots.join(last.drop("tree"), "place").select("tree", F.col("top").alias("root"), F.col("path").alias("rest")))
    return placed.join(below, ["tree", "place"]).join(above, "tree").select("row", "leaf", "subroot", "root", F.concat("path", "rest").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its way lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def proof_digest(path: Column) -> Column:
    """One digest for all siblings of a path, from the leaf up, each level from left to right."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda step: F.concat(step["left"], step["right"]))), 256)
