"""Groups of spelling variants: rare words that lie one edit from a much more frequent one.

A word's frequency vector says how often each group of letters occurs in it. One
replaced character adds one to a count and takes one from another; an inserted
one only adds. Words are arranged in a trie by successive counts of their
vectors, and a search follows all branches that need no more than one surplus
and one deficit. The words of the leaves it reaches are compared exactly.

The first levels of the trie count a few coarse groups, and each of their nodes
is a task's work: its own words, and as guests the words of later nodes within
the same budget. There are as many coarse groups as it takes to keep nodes
small, so more words mean more nodes rather than larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialise

LETTERS = 26  # a to z each have a group of their own, all other characters share OTHERS groups
OTHERS = 6
RUN = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NODE_WORDS = 20_000
RATIO = 10


def words(docs: DataFrame, keep: list[str], text: str = "text", least: int = 7) -> DataFrame:
    """One row per run of letters in a text, in lower case (A to Z only), as ``word`` beside the columns ``keep``.

    Runs under ``least`` characters are left out; a null text has none.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"{RUN}{{{least},}}"), F.lit(0))
    return docs.select(*keep, F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def word_counts(found: DataFrame, least: int = 7, times: int = 2) -> DataFrame:
    """``word`` and ``n`` for words of at least ``least`` characters that occur at least ``times`` times."""
    return found.where(F.length("word") >= least).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)


def coarse_counts(word: Column, groups: int) -> list[Column]:
    """How many characters of a word are in each coarse group: letters by turns, all others in the last."""
    taken = [F.length(F.regexp_replace(word, f"[^{LOWER[i::groups]}]", "")) for i in range(groups - 1)]
    return [*taken, F.length(word) - sum(taken, F.lit(0))]


def letter_group(codes: np.ndarray) -> np.ndarray:
    return np.where((codes >= 97) & (codes < 97 + LETTERS), codes - 97, LETTERS + codes % OTHERS)


class Trie:
    """Words by their frequency vectors. ``letters`` holds a word per row, padded with zeros."""

    def __init__(self, letters: np.ndarray, members: np.ndarray):
        at, place = np.nonzero(letters[members])
        groups = LETTERS + OTHERS
        counts = np.bincount(at * groups + letter_group(letters[members][at, place].astype(np.int64)), minlength=len(members) * groups)
        counts = counts.reshape(-1, groups)
        order = np.lexsort(counts.T[::-1])
        self.words, counts = members[order], counts[order]
        changed = np.ones((len(order), groups), bool)
        changed[1:] = np.logical_or.accumulate(counts[1:] != counts[:-1], axis=1)
        self.levels, parent = [], np.zeros(len(order), np.int64)
        self.wide = int(counts.max(initial=0)) + 3
        for level in range(groups):
            first = np.flatnonzero(changed[:, level])
            node = np.cumsum(changed[:, level]) - 1
            children = np.searchsorted(parent[first], np.arange(parent[-1] + 2) if len(order) else np.zeros(1, np.int64))
            self.levels.append((children, counts[first, level], parent[first]))
            parent = node
        self.begin = np.append(first, len(order))


def leaf_pairs(a: Trie, b: Trie, chunk: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of leaves of two tries whose vectors differ by at most one surplus and one deficit.

    Of a trie with itself, each pair comes once, and every leaf with itself.
    The search goes deep first, with up to ``chunk`` pairs of nodes at a time.
    """
    one = np.zeros(1, np.int64)
    keys = [parent * b.wide + count for _, count, parent in b.levels]
    stack = [(0, one, one, one)] if len(a.words) and len(b.words) else []
    while stack:
        level, u, v, spent = stack.pop()
        if len(u) > chunk:
            stack += [(level, u[i : i + chunk], v[i : i + chunk], spent[i : i + chunk]) for i in range(0, len(u), chunk)]
            continue
        if level == len(a.levels):
            yield u, v
            continue
        children, count, _ = a.levels[level]
        size = children[u + 1] - children[u]
        child = np.repeat(children[u] - np.cumsum(size) + size, size) + np.arange(size.sum())
        v, spent, found = np.repeat(v, size), np.repeat(spent, size), []
        for change, cost in ((0, 0), (1, 1), (-1, 2)):
            able = (spent & cost) == 0
            if a is b and change < 0:
                able &= spent > 0  # of two different leaves, the one with more at their first difference comes second
            wanted = count[child] + change
            able &= (wanted >= 0) & (wanted < b.wide)
            node = np.flatnonzero(able)
            key = v[node] * b.wide + wanted[node]
            at = np.minimum(np.searchsorted(keys[level], key), len(keys[level]) - 1)
            hit = keys[level][at] == key
            found.append((child[node[hit]], at[hit], spent[node[hit]] | cost))
        stack.append((level + 1, *(np.concatenate(x) for x in zip(*found))))


def word_pairs(a: Trie, b: Trie, chunk: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of all leaf pairs, in slices of about ``chunk`` pairs of words."""
    for u, v in leaf_pairs(a, b):
        wide = b.begin[v + 1] - b.begin[v]
        left = np.repeat(np.arange(len(u)), a.begin[u + 1] - a.begin[u])
        word = np.arange(len(left)) - np.searchsorted(left, left) + a.begin[u[left]]
        size = wide[left]
        ends = np.cumsum(size)
        start = 0
        while start < len(left):
            done = ends[start] - size[start]
            end = max(start + 1, int(np.searchsorted(ends, done + chunk, "right")))
            part = size[start:end]
            i = np.repeat(word[start:end], part)
            j = np.repeat(b.begin[v[left[start:end]]] - np.cumsum(part) + part, part) + np.arange(part.sum())
            if a is b:
                once = i < j  # inside one leaf; leaves in ascending order keep all
                i, j = i[once], j[once]
            yield a.words[i], b.words[j]
            start = end


def one_edit_apart(letters: np.ndarray, length: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs of words differ by exactly one inserted, deleted or replaced character."""
    near = np.zeros(len(i), bool)
    same = np.flatnonzero(length[i] == length[j])
    near[same] = np.count_nonzero(letters[i[same]] != letters[j[same]], axis=1) == 1
    other = np.flatnonzero(np.abs(length[i] - length[j]) == 1)
    short = np.where(length[i[other]] < length[j[other]], i[other], j[other])
    long = i[other] + j[other] - short
    a, b = letters[short], letters[long]
    apart, shifted = a != b, a[:, :-1] != b[:, 1:]
    near[other] = np.where(shifted.any(axis=1), shifted.shape[1] - 1 - shifted[:, ::-1].argmax(axis=1), -1) < apart.argmax(axis=1)
    return near


def near_words(rows: pa.Table) -> pa.Table:
    """For each word of a node and its guests: how many near words the node finds, and the first by count and spelling."""
    rows = rows.sort_by([("n", "descending"), ("word", "ascending")])
    word, n, guest = rows["word"].combine_chunks(), rows["n"].to_numpy(), rows["guest"].to_numpy(zero_copy_only=False)
    codes = np.frombuffer("".join(word.to_pylist()).encode("utf-32-le"), np.uint32)
    length = pa.compute.utf8_length(word).to_numpy().astype(np.int64)
    letters = np.zeros((len(word), int(length.max()) + 1), np.uint8 if codes.max() < 256 else np.uint32)
    letters[np.repeat(np.arange(len(word)), length), np.arange(len(codes)) - np.repeat(np.cumsum(length) - length, length)] = codes
    own, guests = Trie(letters, np.flatnonzero(~guest)), Trie(letters, np.flatnonzero(guest))
    found, best = np.zeros(len(word), np.int64), np.full(len(word), len(word))
    for other in (own, guests):
        for i, j in word_pairs(own, other):
            near = one_edit_apart(letters, length, i, j)
            i, j = np.append(i[near], j[near]), np.append(j[near], i[near])
            found += np.bincount(i, minlength=len(word))
            np.minimum.at(best, i, j)
    some = np.flatnonzero(found)
    return pa.table({"word": word.take(pa.array(some)), "near": found[some], "form": word.take(pa.array(best[some])), "form_n": n[best[some]]})


def placed(counts: DataFrame, node_words: int) -> DataFrame:
    """Each word at its own node of the coarse trie and, as a guest, at all earlier ones within one surplus and one deficit."""
    groups = 1
    while True:
        groups += 1
        vectors = counts.select("word", "n", F.array(*coarse_counts(F.col("word"), groups)).alias("node"))
        largest = vectors.groupBy("node").count().agg(F.max("count")).first()[0] or 0
        if largest <= node_words or groups == 13:
            break
    shift = lambda more, less: F.array(*[F.get("node", F.lit(k)) + int(k == more) - int(k == less) for k in range(groups)])
    others = [shift(more, less) for more in range(-1, groups) for less in range(-1, groups) if more != less]
    # a guest visits the smaller of two neighbouring nodes
    visited = F.filter(F.array(*others), lambda x: (x < F.col("node")) & F.forall(x, lambda c: c >= 0))
    at = F.concat(F.array(F.struct(F.col("node").alias("node"), F.lit(False).alias("guest"))), F.transform(visited, lambda x: F.struct(x.alias("node"), F.lit(True).alias("guest"))))
    return vectors.select("word", "n", F.explode(at).alias("at")).select("word", "n", "at.*")


def variants(counts: DataFrame, ratio: int = RATIO, node_words: int = NODE_WORDS) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each row of ``counts`` (distinct ``word`` and its ``n``).

    Words are near if one inserted, deleted or replaced character tells them
    apart. ``form`` is the most frequent near word (of equals the first in
    code-point order) if it occurs at least ``ratio`` times as often, else null.
    ``root`` is the last word reached from form to form, the word itself without one.
    """
    counts = materialise(counts.select("word", "n"))
    parts = placed(counts, node_words).groupBy("node").applyInArrow(near_words, "word string, near long, form string, form_n long")
    best = parts.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    linked = F.coalesce(-F.col("best.less") >= ratio * F.col("n"), F.lit(False))
    rows = materialise(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(linked, F.col("best.form")).alias("form"), F.when(linked, -F.col("best.less")).alias("form_n")))
    # every link multiplies the count, so doubling the reach a few times gets to the end of all chains
    reach = materialise(rows.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = reach.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialise(reach.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reach = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            break
    return rows.join(reach, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
