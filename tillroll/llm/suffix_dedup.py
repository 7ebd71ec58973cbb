"""Removal of passages that an earlier document has already, by prefix-free parsing.

A passage is any string of ``LENGTH`` bytes. A rolling hash over ``TRIGGER``
bytes parses every document into phrases: neighbouring passages with the same
smallest hash belong to one phrase, so phrases overlap by LENGTH - 1 bytes, no
passage crosses a phrase's end, and equal passages lie in phrases with equal
triggers. The suffix order of the dictionary (the distinct phrases) to a depth
of LENGTH bytes is therefore the order of the corpus, and the parse only adds
which document holds a phrase first.

Documents are dealt into buckets, once; three steps go over them:

1. each bucket sends its distinct triggers and learns which ones others have;
2. it sends its distinct phrases around those; their suffixes are sorted, and
   equal ones get the smallest id of a document that holds them;
3. it removes what an earlier document has.

A passage in a third of all documents reaches a sort once per bucket, not once
per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import in_buckets, table
from tillroll.llm.textbatch import decoded, distinct, joined, mix, pieces, powers, ranges, run_starts, slices, text_bytes

LENGTH = 50
TRIGGER = 24
SLICE = 256 << 10
NO_ID = np.iinfo(np.int64).max
BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
MANY = np.uint64(1)  # the lowest bit of a trigger's hash says that several documents have it


def prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * powers("up", len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, length) -> np.ndarray:
    return mix((sums[start + length] - sums[start]) * powers("down", len(sums))[start])


def content_hashes(text: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hashes of strings of the given sizes that follow one another in ``text``."""
    return range_hashes(prefix_sums(text), np.cumsum(size) - size, size)


class Phrases:
    """Phrases of a slice of texts: row, trigger hash, first passage, number of passages, content hash."""

    def __init__(self, texts: pa.Array):
        self.data, self.at = text_bytes(texts)
        n = len(self.data)
        self.sums = prefix_sums(self.data)
        size = np.maximum(np.diff(self.at) - LENGTH + 1, 0)
        starts = np.repeat(self.at[:-1] - np.cumsum(size) + size, size) + np.arange(size.sum())
        if not len(starts):
            self.row = self.start = self.count = np.zeros(0, np.int64)
            self.trigger = self.content = np.zeros(0, np.uint64)
            return
        rolling = range_hashes(self.sums, np.arange(n - TRIGGER + 1), TRIGGER)
        # order by hash, then position: the leftmost of equal hashes
        least = (rolling >> np.uint64(32) << np.uint64(32)) | np.arange(len(rolling), dtype=np.uint64)
        width, wanted = 1, LENGTH - TRIGGER + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        owner = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (starts[1:] != starts[:-1] + 1)]))
        self.start = starts[new]
        self.count = np.diff(np.append(new, len(starts)))
        self.trigger = rolling[owner[new]] & ~MANY
        self.row = np.searchsorted(self.at, self.start, "right") - 1
        self.content = range_hashes(self.sums, self.start, self.count + LENGTH - 1)

    def bytes_of(self, chosen: np.ndarray) -> np.ndarray:
        """The bytes of the chosen phrases, one after another."""
        return self.data[ranges(self.start[chosen], self.count[chosen] + LENGTH - 1)]


def ids(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch.column("doc_id").fill_null(int(NO_ID)).to_numpy(zero_copy_only=False)


def parsed(docs: pa.Table) -> Iterator[tuple[pa.RecordBatch, Phrases]]:
    for batch in docs.to_batches():
        for start, end in slices(batch.column("text"), SLICE):
            part = batch.slice(start, end - start)
            yield part, Phrases(part.column("text"))


def trigger_sender(parts: int):
    def send(docs: pa.Table) -> pa.Table:
        seen = []
        for part, p in parsed(docs):
            doc = ids(part)[p.row]
            order = np.lexsort((doc, p.trigger))
            trigger, doc = p.trigger[order], doc[order]
            again = ~run_starts(trigger) & run_starts(doc)
            seen += [distinct(trigger), distinct(trigger[again]) | MANY]
        every = np.sort(joined(seen, np.uint64))
        plain = every & ~MANY
        first = np.flatnonzero(run_starts(plain))
        several = (np.diff(np.append(first, len(plain))) > 1).astype(np.uint64)
        every = plain[first] | several
        bucket = docs.column("bucket")[0].as_py()
        rows = [(part, bucket, every[x].tobytes()) for part, x in pieces(every & ~MANY, parts)]
        return pa.Table.from_pylist(
            [dict(zip(("part", "bucket", "triggers"), r)) for r in rows],
            pa.schema([("part", pa.int64()), ("bucket", pa.int64()), ("triggers", pa.binary())]))

    return send


def shared_triggers(asked: pa.Table) -> pa.Table:
    """For each bucket, those of its triggers that another document has too."""
    own = decoded(asked.column("triggers"), np.uint64)
    every = np.sort(np.concatenate(own))
    plain = every & ~MANY
    shared = distinct(plain[((every & MANY) > 0) | ~run_starts(plain)])
    found = [np.intersect1d(x & ~MANY, shared, assume_unique=True).tobytes() for x in own]
    return pa.table({"bucket": asked.column("bucket"), "shared": pa.array(found, pa.binary())})


def phrase_sender(parts: int):
    def send(docs: pa.Table, replies: pa.Table) -> pa.Table:
        shared = np.sort(joined(decoded(replies.column("shared"), np.uint64), np.uint64))
        names = ("trigger", "content", "count", "least", "most", "text")
        got = {c: [] for c in names}
        for part, p in parsed(docs) if len(shared) else ():
            keep = shared[np.minimum(np.searchsorted(shared, p.trigger), len(shared) - 1)] == p.trigger
            at = np.flatnonzero(keep)
            doc = ids(part)[p.row[at]]
            order = np.lexsort((doc, p.content[at]))
            at, doc = at[order], doc[order]
            if not len(at):
                continue
            first = np.flatnonzero(run_starts(p.content[at]))
            last = np.append(first[1:], len(at)) - 1
            at = at[first]
            for c, x in zip(names, (p.trigger[at], p.content[at], p.count[at], doc[first], doc[last], p.bytes_of(at))):
                got[c].append(x)
        rows = []
        if got["trigger"]:
            trigger, content, count, least, most, text = (np.concatenate(got[c]) for c in names)
            order = np.lexsort((least, content))
            first = np.flatnonzero(run_starts(content[order]))
            most = np.maximum.reduceat(most[order], first)
            at = order[first]
            begin = np.cumsum(count + LENGTH - 1) - (count + LENGTH - 1)
            bucket = docs.column("bucket")[0].as_py()
            for part, x in pieces(trigger[at], parts):
                y = at[x]
                rows.append({"part": part, "bucket": bucket, "count": count[y].astype(np.uint8).tobytes(),
                             "least": least[y].tobytes(), "most": most[x].tobytes(), "text": zstandard.compress(text[ranges(begin[y], count[y] + LENGTH - 1)])})
        blob = [(c, pa.binary()) for c in ("count", "least", "most", "text")]
        return pa.Table.from_pylist(rows, pa.schema([("part", pa.int64()), ("bucket", pa.int64()), *blob]))

    return send


def suffix_groups(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``starts`` sorted by their first LENGTH bytes, and where a new string begins in that order."""
    text = np.append(text, np.zeros(8, np.uint8))
    eights = np.zeros(len(text) - 7, np.uint64)
    for i in range(8):
        eights = (eights << np.uint64(8)) | text[i : len(text) - 7 + i]
    keys = [eights[starts + i] for i in (*range(0, LENGTH - 8, 8), LENGTH - 8)]
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(starts), bool)
    for k in keys:
        new |= run_starts(k[order])
    return order, np.flatnonzero(new)


def first_holders(sent: pa.Table) -> pa.Table:
    """For each bucket's phrases, the smallest id of a document that holds each of their passages."""
    blobs = {c: decoded(sent.column(c), k) for c, k in (("count", np.uint8), ("least", np.int64), ("most", np.int64))}
    count, least = (np.concatenate(blobs[c]) for c in ("count", "least"))
    text = np.frombuffer(b"".join(zstandard.decompress(x.as_py()) for x in sent.column("text")), np.uint8)
    count = count.astype(np.int64)
    content = content_hashes(text, count + LENGTH - 1)
    order = np.lexsort((least, content))
    first = order[run_starts(content[order])]  # the dictionary
    begin = np.cumsum(count + LENGTH - 1) - (count + LENGTH - 1)
    own_phrases = np.split(content, np.cumsum([len(x) for x in blobs["count"]])[:-1])
    at = ranges(begin[first], count[first])
    suffixes, groups = suffix_groups(text, at)
    least = np.repeat(least[first], count[first])[suffixes]
    holder = np.empty(len(at), np.int64)
    holder[suffixes] = np.repeat(np.minimum.reduceat(least, groups), np.diff(np.append(groups, len(at))))
    where = np.cumsum(count[first]) - count[first]
    earliest = np.minimum.reduceat(holder, where)
    rows = []
    for bucket, own, most in zip(sent.column("bucket"), own_phrases, blobs["most"]):
        x = np.searchsorted(content[first], own)
        x, own = x[earliest[x] < most], own[earliest[x] < most]
        if len(x):
            rows.append({"bucket": bucket.as_py(), "content": own.tobytes(), "count": count[first][x].astype(np.uint8).tobytes(),
                         "holder": holder[ranges(where[x], count[first][x])].tobytes()})
    return pa.Table.from_pylist(rows, pa.schema([("bucket", pa.int64()), *((c, pa.binary()) for c in ("content", "count", "holder"))]))


def remover(keep_text: bool):
    def remove(docs: pa.Table, replies: pa.Table) -> pa.Table:
        content, count, holder = (joined(decoded(replies.column(c), k), k) for c, k in (("content", np.uint64), ("count", np.uint8), ("holder", np.int64)))
        count = count.astype(np.int64)
        where = np.cumsum(count) - count
        order = np.argsort(content)
        known = content[order]
        out = {c: [] for c in ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")}
        for part, p in parsed(docs):
            edge = np.zeros(len(p.data) + 1, np.int64)
            if len(known) and len(p.content):
                x = np.minimum(np.searchsorted(known, p.content), len(known) - 1)
                hit = np.flatnonzero(known[x] == p.content)
                x, size = order[x[hit]], p.count[hit]
                gone = holder[ranges(where[x], size)] < np.repeat(ids(part)[p.row[hit]], size)
                start = ranges(p.start[hit], size)[gone]
                np.add.at(edge, start, 1)
                np.add.at(edge, start + LENGTH, -1)
            covered = np.cumsum(edge[:-1]) > 0
            for i, doc_id in enumerate(part.column("doc_id")):
                a, b = p.at[i], p.at[i + 1]
                own = covered[a:b]
                out["doc_id"].append(doc_id.as_py())
                out["n_bytes"].append(int(b - a))
                out["n_removed"].append(int(own.sum()))
                out["n_spans"].append(int(own[:1].sum() + (own[1:] > own[:-1]).sum()))
                out["kept"].append(p.data[a:b][~own].tobytes())
        if not keep_text:
            out["kept"] = [hashlib.sha256(x).hexdigest().encode() for x in out["kept"]]
        return pa.table(out, schema=pa.schema([*((c, pa.int64()) for c in ("doc_id", "n_bytes", "n_removed", "n_spans")), ("kept", pa.binary())]))

    return remove


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep_text: bool = True) -> DataFrame:
    """What is left of every text without the passages that also start in a document with a smaller id.

    One row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes, or the
    hex digits of their SHA-256 if not ``keep_text``. A null text is empty. Rows
    with equal ids don't clean each other; a row without an id counts as later
    than all that have one. Other columns of ``docs`` are not read.
    """
    rows, buckets = in_buckets(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")), "text")
    parts = 2 * buckets  # grows with the text, so a part of the dictionary does not
    triggers = rows.groupBy("bucket").applyInArrow(trigger_sender(parts), "part long, bucket long, triggers binary")
    shared = triggers.groupBy("part").applyInArrow(shared_triggers, "bucket long, shared binary")
    phrases = rows.groupBy("bucket").cogroup(shared.groupBy("bucket")).applyInArrow(
        phrase_sender(parts), "part long, bucket long, count binary, least binary, most binary, text binary")
    holders = phrases.groupBy("part").applyInArrow(first_holders, "bucket long, content binary, count binary, holder binary")
    return rows.groupBy("bucket").cogroup(holders.groupBy("bucket")).applyInArrow(
        remover(keep_text), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeats_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it earlier documents hold already, and a digest of the rest."""
    found = remove_repeats(table(spark, folder, "documents"), keep_text=False)
    return found.withColumn("kept", F.col("kept").cast("string")).withColumnRenamed("kept", "kept_sha256")
