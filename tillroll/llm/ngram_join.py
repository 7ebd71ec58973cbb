"""Similarity join of documents on their sets of word shingles, with classes of linked documents.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``percent`` / 100. The join finds every link that decides a class:

1. Documents with equal sets become one node. Each node sends a prefix of its
   set (smallest hashes) to the other nodes. Sets of n shingles that are
   similar enough and agree on I of them share ``l`` of the first n - I + l in
   any common order, so a node that shares fewer with all others is alone.
2. The shingles of the nodes left are ordered by rarity. A shingle that no
   other node has can't match, but takes a place in the prefix. For each node
   the prefix is lengthened (a larger ``l``) while that lowers its estimated
   number of candidates; a candidate must then share ``l`` of the shingles, and
   so many that enough can be left behind the prefix that ends first.
3. Each node is first compared with its most likely centres, which joins a
   large group of near copies by a few comparisons for each member. After that
   only classes that share enough are compared, by how their members differ
   from the centre of the larger one.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.frames import components, map_slices, small, table
from tillroll.llm.textbatch import distinct, shingles, words
from tillroll.session import materialise

LEVELS = (1, 2, 4, 8, 16, 32)  # numbers of shared prefix shingles a node may ask for


def least_overlap(n, percent: int):
    """Shingles that a set of n must share with any set similar enough: the ceiling of percent / 100 * n."""
    return (n * percent + 99) // 100


def shingle_sets(docs: DataFrame, text: str, size: int, percent: int, whole: bool) -> DataFrame:
    """Adds ``node`` (hash of the set, null if empty), ``n`` (set size), ``need`` and ``tokens``.

    ``tokens`` is the whole set or only its prefix, of which two similar sets
    share at least ``need`` shingles.
    """
    names = [c for c in docs.columns if c != text]
    schema = docs.drop(text).schema.add("node", "long").add("n", "long").add("need", "long")
    schema = schema.add("tokens", T.ArrayType(T.LongType()))

    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, at = shingles(words(batch.column(text)), size)
        node, need, count, kept = [], [], np.zeros(batch.num_rows, np.int64), []
        for i in range(batch.num_rows):
            own = distinct(hashes[at[i] : at[i + 1]])
            n = count[i] = len(own)
            node.append(int.from_bytes(hashlib.md5(own.tobytes()).digest()[:8], "little", signed=True) if n else None)
            least = least_overlap(n, percent)
            need.append(multi_match(least, percent))  # a similar set may be as small as that
            kept.append(own if whole else own[: n - least + multi_match(n, percent)])
        ends = np.zeros(len(kept) + 1, np.int32)
        np.cumsum([len(x) for x in kept], out=ends[1:])
        flat = np.concatenate(kept).view(np.int64) if kept else np.zeros(0, np.int64)
        columns = [batch.column(c) for c in names]
        columns += [pa.array(node, pa.int64()), pa.array(count), pa.array(need, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))]
        return pa.RecordBatch.from_arrays(columns, schema=pa.schema(
            [batch.schema.field(c) for c in names]
            + [("node", pa.int64()), ("n", pa.int64()), ("need", pa.int64()), ("tokens", pa.list_(pa.int64()))]))

    return map_slices(docs, text, sets, schema)


def multi_match(n: int, percent: int) -> int:
    """How many prefix shingles the first step asks for; grows with the set."""
    return min(1 + n // 20, least_overlap(n, percent))


def labelled_rows(docs: DataFrame, text: str, doc_id: str, size: int, percent: int) -> DataFrame:
    """Rows (doc_id, text_key, node, n, class) for all rows of ``docs``; ``node`` and ``class`` are null without shingles."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    prefixes = shingle_sets(rows, "text", size, percent, whole=False)
    members = materialise(prefixes.drop("tokens"))
    roots = components(similar_links(rows, prefixes, members, size, percent))
    return members.drop("need").join(roots, "node", "left").withColumn("class", F.coalesce("root", "node"))


def similar_classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """The class of every document under links between similar shingle sets.

    One row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id in its class. A null or blank text has no
    shingles and links with nothing. Rows may repeat; rows without an id take
    part, and a class of such rows only has a null ``component_id``. Other
    columns of ``docs`` are not read.
    """
    labelled = labelled_rows(docs, text, doc_id, size, percent)
    least = labelled.where("node is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(least, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def one_of_each_class(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class, the one with the smallest id stays.

    A row without an id stays only if its whole class has none. Of rows that
    repeat id and text one stays. Texts without words have no duplicates and
    all stay. The columns are those of ``docs``.
    """
    labelled = materialise(labelled_rows(docs, text, doc_id, size, percent).withColumn("unnamed", F.col("doc_id").isNull()))
    chosen = labelled.where("node is not null").groupBy("class", "unnamed", "doc_id", "text_key").agg(F.count("*").alias("rows"))
    chosen = chosen.groupBy("class").agg(F.min(F.struct("unnamed", "doc_id", "text_key", "rows")).alias("kept"))
    blank = labelled.where("node is null").select("doc_id", "text_key", F.lit(1).alias("rows")).distinct()
    kept = small(chosen.select("kept.doc_id", "kept.text_key", "kept.rows").union(blank))
    whole = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    rows = docs.select(whole, docs[doc_id].alias("id"), F.xxhash64(text).alias("key"))
    rows = rows.join(kept, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
    repeated = rows.where("rows > 1").dropDuplicates(["id", "key"])
    return rows.where("rows = 1").union(repeated).select("row.*")


def similar_links(rows: DataFrame, prefixes: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes that connect exactly the nodes connected by all similar pairs.

    Prefixes are computed anew for each use: that is cheaper than to store them.
    """
    prefix = prefixes.select("node", F.explode("tokens").alias("token"))
    common = prefix.groupBy("token").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo < hi").select("token")
    nodes = members.groupBy("node").agg(F.first("need").alias("need"), F.min("text_key").alias("text_key"), F.count("*").alias("rows"))
    hits = prefix.join(common, "token").groupBy("node").agg(F.count("*").alias("hits"))
    keys = small(hits.join(nodes, "node").where(F.col("hits") >= F.col("need") * F.col("rows")).select("text_key"))
    texts = rows.join(keys, "text_key", "left_semi").groupBy("text_key").agg(F.min("text").alias("text"))
    sets = materialise(shingle_sets(texts, "text", size, percent, whole=True).select("node", "n", "tokens"))

    entries = materialise(rare_prefixes(sets, percent))
    # centres among all sizes, and among sizes near enough to link, in two overlapping series of ranges
    width = -math.log(percent / 100) / 2
    ranges = [F.floor(F.log("n") / width + x) * 2 + i for i, x in enumerate((0, 0.5))]
    ranged = entries.withColumn("range", F.explode(F.array(F.lit(-1).cast("long"), *ranges)))
    hubs = ranged.groupBy("token", "range").agg(F.min(F.struct("alone", "node")).alias("hub")).select("token", "range", F.col("hub.node").alias("hub"))
    centre = Window.partitionBy("node", "range").orderBy(F.desc("hits"), "hub")
    first = (
        ranged.join(hubs, ["token", "range"]).where("node <> hub").groupBy("node", "range", "hub").agg(F.count("*").alias("hits"))
        .withColumn("rank", F.row_number().over(centre)).where("rank = 1")
        .select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    )
    links = materialise(similar_pairs(first, sets, percent))
    rest = materialise(similar_pairs(candidates(entries, links, sets, percent), sets, percent))
    return links.union(rest)


def rare_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Rows (node, n, alone, need, end, behind, token): the shared shingles in each node's prefix, rarest first.

    ``alone`` is the share of shingles that only this node has, ``need`` the
    number of prefix shingles a candidate must share, ``end`` the last of the
    prefix in the common order and ``behind`` the number of shingles after it.
    """
    tokens = sets.select("node", F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    found = tokens.join(counts, "token").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("found"))
    found = found.join(sets.select("node", "n"), "node")
    least = F.ceil(F.col("n") * percent / 100)
    found = found.withColumn("single", F.col("n") - F.size("found")).where(F.size("found") >= least)

    def length(level: int) -> Column:
        return F.least(F.greatest(F.col("n") - least + level - F.col("single"), F.lit(0)), F.size("found")).cast("int")

    def cost(level: int) -> Column:
        reads = F.aggregate(F.slice("found", 1, length(level)), F.lit(0).cast("long"), lambda s, x: s + x["df"])
        return F.when(least >= level, reads + reads / level * 4)

    best = F.array_min(F.array(*[F.struct(F.coalesce(cost(k), F.lit(float("inf"))).alias("cost"), F.lit(k).alias("need")) for k in LEVELS]))
    chosen = found.withColumn("need", best["need"])
    picked = F.coalesce(*[F.when(F.col("need") == k, length(k)) for k in LEVELS])
    chosen = chosen.withColumn("prefix", F.slice("found", 1, picked)).select(
        "node", "n", "need", (F.col("single") / F.col("n")).alias("alone"), F.get("prefix", F.size("prefix") - 1).alias("end"),
        (F.size("found") - F.size("prefix")).alias("behind"), F.explode("prefix").alias("x"))
    return chosen.select("node", "n", "need", "alone", "end", "behind", F.col("x.token").alias("token"))


def near_classes(entries: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of classes that may hold a similar pair of nodes.

    All shingles that two classes have in common bound what any two of their
    members share, so members needn't meet here.
    """
    known = entries.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = materialise(known.groupBy("token", "root").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.min("alone").alias("alone"), F.min("need").alias("need"),
        F.min("end").alias("first"), F.max("end").alias("last"), F.max("behind").alias("behind")))
    a, b = classes.alias("a"), classes.alias("b")
    # shingles of one side only can't be shared, which bounds the overlap of a pair
    most = F.least(F.col("a.most") * (1 - F.col("a.alone")), F.col("b.most") * (1 - F.col("b.alone"))) + 0.01
    both = F.col("a.least") + F.col("b.least")
    met = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.root") < F.col("b.root")) & (most * (100 + percent) >= both * percent))
    # what the prefix that ends first shares with the other set lies in the other prefix too, so only shingles behind it can add to the hits
    behind = F.when(F.col("a.last") < F.col("b.first"), F.col("a.behind")).when(F.col("b.last") < F.col("a.first"), F.col("b.behind"))
    missing = F.ceil(both * percent / (100 + percent)) - F.coalesce(behind, F.greatest("a.behind", "b.behind"))
    met = met.select(F.col("a.root").alias("a"), F.col("b.root").alias("b"), F.greatest(F.least("a.need", "b.need"), missing).alias("need"))
    return met.groupBy("a", "b").agg(F.count("*").alias("hits"), F.min("need").alias("need")).where("hits >= need").select("a", "b")


def candidates(entries: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes in different classes, among them all similar ones or enough to join their classes.

    Near copies share most shingles, so members of a large class are told apart
    by their changes: the shingles that only they or only the centre of the
    class has. A node of another class is compared with the centre. If it isn't
    similar to that, it can be similar only to members with which it has almost
    half of their changes in common, and those are found by their changes.
    """
    roots = components(links)
    linked = links.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("links"))
    nodes = entries.select("node").distinct().join(roots, "node", "left").join(linked, "node", "left")
    nodes = materialise(nodes.select("node", F.coalesce("root", "node").alias("root"), F.coalesce("links", F.lit(0)).alias("links")))
    centres = nodes.groupBy("root").agg(F.count("*").alias("size"), F.max(F.struct("links", "node"))["node"].alias("centre"))
    a, b = (centres.select(F.col("root").alias(s), F.struct("size", "root", "centre").alias("c" + s)) for s in "ab")
    pairs = near_classes(entries, roots, percent).join(a, "a").join(b, "b")
    pairs = materialise(pairs.select(F.least("ca", "cb")["root"].alias("root"), F.greatest("ca", "cb").alias("large")))
    pairs = pairs.select("root", F.col("large.root").alias("class"), F.col("large.centre").alias("centre"))

    def changes(rows: DataFrame) -> DataFrame:
        own = rows.join(sets, "node")
        base = sets.select(F.col("node").alias("centre"), F.col("n").alias("m"), F.col("tokens").alias("base"))
        changed = F.concat(F.array_except("tokens", "base"), F.array_except("base", "tokens"))
        return own.join(base, "centre").select("class", "centre", "node", "n", "m", changed.alias("changed")).withColumn("size", F.size("changed"))

    apart = (100 - percent) / (100 + percent)  # similar sets differ in at most this share of their summed sizes
    outside = materialise(changes(pairs.join(nodes, "root").select("class", "centre", "node")))
    close = F.col("size") <= (F.col("n") + F.col("m")) * apart + 0.01
    inside = changes(pairs.select("class", "centre").distinct().join(nodes.select(F.col("root").alias("class"), "node"), "class").where("node <> centre"))
    common = F.floor(F.col("size") * (1 - apart) / 2).cast("int") + 1  # changes that a similar node outside shares at least
    inside = inside.withColumn("rest", common - F.ceil(common / 3).cast("int"))
    x = outside.where(~close).select("class", F.col("node").alias("a"), F.col("n").alias("na"), F.col("size").alias("sa"), F.explode("changed").alias("token"))
    y = inside.select("class", F.col("node").alias("b"), F.col("n").alias("nb"), F.col("size").alias("sb"), "rest",
                      F.explode(F.slice("changed", F.lit(1), F.col("size") - F.col("rest"))).alias("token"))
    differ = F.col("sa") + F.col("sb") - 2 * (F.col("hits") + F.col("rest"))
    met = x.join(y, ["class", "token"]).groupBy("a", "b", "na", "nb", "sa", "sb", "rest").agg(F.count("*").alias("hits"))
    met = met.where(differ <= (F.col("na") + F.col("nb")) * apart + 0.01).select("a", "b")
    return outside.where(close).select(F.col("node").alias("a"), F.col("centre").alias("b")).union(met)


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    a = sets.select(F.col("node").alias("a"), F.col("tokens").alias("ta"))
    b = sets.select(F.col("node").alias("b"), F.col("tokens").alias("tb"))
    both = F.size(F.array_intersect("ta", "tb"))
    return pairs.join(b, "b").join(a, "a").where(both * 100 >= (F.size("ta") + F.size("tb") - both) * percent).select("a", "b")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose sets of four-word shingles have a Jaccard similarity of 0.85 or more."""
    return similar_classes(table(spark, folder, "documents"), size=4, percent=85)
