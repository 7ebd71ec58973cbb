"""Toxicity scores from a small bidirectional recurrent network with attention pooling.

Each word enters as the sum of two learned vectors side by side: one of the
word itself and one averaged over its character trigrams, so unseen forms of a
known stem are recognised. A gated recurrent network reads a window of words in
both directions, attention pools its states, and a logistic unit scores the
window. Windows overlap by a quarter and cover the whole text; a document's score is
that of its worst window.

The network is trained in numpy on a bounded sample of labelled documents and
applied in the tasks that hold the texts, without a shuffle. Training runs in a
single task, which sends back the weights alone.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.frames import map_slices, table
from tillroll.llm.textbatch import LOWER, Words, distinct, ranges, run_starts, slices, words, words_by_slice

WINDOW, STRIDE = 32, 24
WIDTH, HIDDEN, POOL = 8, 8, 8
WORD_ROWS, CHAR_ROWS = 1 << 16, 1 << 14
THRESHOLD = 0.3


@dataclass
class Inputs:
    """Distinct words of a slice: rows of their word and trigram vectors, and each text word's place among them."""

    word: np.ndarray
    chars: np.ndarray
    begin: np.ndarray  # of a word's trigrams in ``chars``
    place: np.ndarray


def inputs(w: Words) -> Inputs:
    order = np.argsort(w.hashes)
    new = run_starts(w.hashes[order])
    place = np.empty(len(order), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - 1
    one = order[new]
    starts, ends = w.starts[one].astype(np.int32), w.ends[one].astype(np.int32)
    size = np.maximum(ends - starts - 2, 1)
    begin = np.cumsum(size, dtype=np.int32) - size
    at = np.repeat(starts - begin, size)
    at += np.arange(len(at), dtype=np.int32)
    left = np.repeat(ends, size) - at
    data = np.append(LOWER[w.data], np.zeros(2, np.uint8))
    gram = data[at].astype(np.uint32) << 16
    gram |= np.where(left > 1, data[at + 1], 0).astype(np.uint32) << 8
    gram |= np.where(left > 2, data[at + 2], 0)
    gram[begin] |= np.uint32(1 << 24)  # a word's first trigram is told from the same inside a word
    gram *= np.uint32(2654435761)
    return Inputs((w.hashes[one] >> np.uint64(48)).astype(np.int64), (gram >> np.uint32(18)).astype(np.int32), begin, place)


def windows(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all windows (-1 past a text's end), and the text of each window."""
    count = np.diff(w.first)
    size = np.where(count > 0, np.maximum(-(-(count - WINDOW) // STRIDE), 0) + 1, 0)
    text = np.repeat(np.arange(len(count)), size)
    start = w.first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)) * STRIDE
    at = start.astype(np.int32)[:, None] + np.arange(WINDOW, dtype=np.int32)
    at[at >= w.first[text + 1].astype(np.int32)[:, None]] = -1
    return at, text


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * x.dtype.type(0.5)) * x.dtype.type(0.5) + x.dtype.type(0.5)


class Network:
    """Weights and the two passes, in float32. The last axis of an array runs over windows or words.

    For the second direction a window's words are reversed.
    """

    def __init__(self, seed: int = 1):
        rnd = np.random.default_rng(seed)
        put = lambda *shape, scale=0.3: (rnd.standard_normal(shape) * scale).astype(np.float32)
        self.w = {
            "word": put(WORD_ROWS, WIDTH, scale=0.05), "char": put(CHAR_ROWS, WIDTH, scale=0.05),
            "in": put(2, 3 * HIDDEN, 2 * WIDTH), "bias": np.zeros((2, 3 * HIDDEN, 1), np.float32), "state": put(2, 3 * HIDDEN, HIDDEN),
            "look": put(POOL, 2 * HIDDEN), "ask": put(POOL), "out": put(2 * HIDDEN), "base": np.full(1, -2, np.float32),
            "scale": np.array([1, 0], np.float32),
        }

    def vectors(self, x: Inputs) -> np.ndarray:
        size = np.diff(np.append(x.begin, len(x.chars)))
        chars = np.add.reduceat(self.w["char"][x.chars], x.begin) / np.sqrt(size)[:, None].astype(np.float32)
        return np.concatenate([self.w["word"][x.word], chars], axis=1).T

    def run(self, vectors: np.ndarray, at: np.ndarray, keep: bool = False):
        """Logit of each window; ``at`` holds the columns of its words in ``vectors``, or -1."""
        p = self.w
        from_input = np.ascontiguousarray((p["in"] @ vectors + p["bias"]).transpose(0, 2, 1))
        at = np.ascontiguousarray(at.T)
        held = (at >= 0).astype(np.float32)
        whole = held.all(axis=1)
        h = np.zeros((2, HIDDEN, at.shape[1]), np.float32)
        states = np.empty((WINDOW, 2 * HIDDEN, at.shape[1]), np.float32)
        trace = []
        for t in range(WINDOW):
            x = np.stack([from_input[0].take(at[t], axis=0).T, from_input[1].take(at[-1 - t], axis=0).T])
            u = p["state"] @ h
            gates = sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
            reset, stay = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + reset * u[:, 2 * HIDDEN :])
            change = 1 - stay
            if not (whole[t] and whole[-1 - t]):
                change *= np.stack([held[t], held[-1 - t]])[:, None]
            if keep:
                trace.append((h, u[:, 2 * HIDDEN :], reset, stay, new, change))
            h = h + change * (new - h)
            states[t, :HIDDEN], states[WINDOW - 1 - t, HIDDEN:] = h
        looks = np.tanh(p["look"] @ states)
        weight = np.where(held > 0, p["ask"] @ looks, np.float32(-1e9))
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[:, None] * states).sum(axis=0)
        logit = p["out"] @ pooled + p["base"]
        return (logit, (trace, states, looks, weight, pooled, at)) if keep else logit

    def gradients(self, x: Inputs, at: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        p, g = self.w, {}
        vectors = self.vectors(x)
        logit, (trace, states, looks, weight, pooled, at) = self.run(vectors, at, keep=True)
        d = ((sigmoid(logit) - wanted) / len(wanted)).astype(np.float32)
        g["out"], g["base"] = pooled @ d, d.sum(keepdims=True)
        d_pooled = p["out"][:, None] * d
        d_weight = (states * d_pooled).sum(axis=1)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["ask"] = np.einsum("tw,tpw->p", d_score, looks)
        d_look = d_score[:, None] * p["ask"][:, None] * (1 - looks**2)
        g["look"] = (d_look @ states.transpose(0, 2, 1)).sum(axis=0)
        d_states = weight[:, None] * d_pooled + p["look"].T @ d_look
        d_h = np.zeros((2, HIDDEN, len(wanted)), np.float32)
        g["state"] = np.zeros_like(p["state"])
        d_x = np.empty((2, WINDOW, len(wanted), 3 * HIDDEN), np.float32)
        for t in reversed(range(WINDOW)):
            d_h = d_h + np.stack([d_states[t, :HIDDEN], d_states[WINDOW - 1 - t, HIDDEN:]])
            h, u, reset, stay, new, change = trace[t]
            d_new = d_h * change * (1 - new**2)
            d_stay = d_h * (change > 0) * (h - new) * stay * (1 - stay)
            d_reset = d_new * u * reset * (1 - reset)
            d_u = np.concatenate([d_reset, d_stay, d_new * reset], axis=1)
            full = np.concatenate([d_reset, d_stay, d_new], axis=1).transpose(0, 2, 1)
            d_x[0, t], d_x[1, WINDOW - 1 - t] = full
            g["state"] += d_u @ h.transpose(0, 2, 1)
            d_h = d_h * (1 - change) + p["state"].transpose(0, 2, 1) @ d_u
        order = np.argsort(at, axis=None)
        order = order[np.searchsorted(at.ravel()[order], 0) :]
        begins = np.flatnonzero(run_starts(at.ravel()[order]))
        d_input = np.add.reduceat(d_x.reshape(2, -1, 3 * HIDDEN)[:, order], begins, axis=1)
        g["bias"] = d_input.sum(axis=1)[:, :, None]
        g["in"] = d_input.transpose(0, 2, 1) @ vectors.T
        d_vectors = (d_input @ p["in"]).sum(axis=0)
        g["word"], g["char"] = np.zeros_like(p["word"]), np.zeros_like(p["char"])
        np.add.at(g["word"], x.word, d_vectors[:, :WIDTH])
        size = np.diff(np.append(x.begin, len(x.chars)))
        np.add.at(g["char"], x.chars, np.repeat(d_vectors[:, WIDTH:] / np.sqrt(size)[:, None], size, axis=0))
        return g

    def logits(self, x: Inputs, at: np.ndarray, block: int = 2048) -> np.ndarray:
        """Logits of all windows, a block at a time and each with the vectors of its own words only."""
        vectors, found = self.vectors(x), []
        for i in range(0, len(at), block):
            rows, place = np.unique(at[i : i + block], return_inverse=True)
            few = rows[rows >= 0]
            found.append(self.run(vectors[:, few], place.reshape(-1, WINDOW) - (len(rows) - len(few))))
        return np.concatenate(found)

    def window_logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        w = words(texts)
        at, text = windows(w)
        if not len(text):
            return np.zeros(0, np.float32), text
        x = inputs(w)
        return self.logits(x, np.where(at >= 0, x.place[at], np.int32(-1))), text

    def scores(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1 for each text; 0 for one without words."""
        logit, text = self.window_logits(texts)
        out = np.zeros(len(texts))
        if len(text):
            first = np.flatnonzero(run_starts(text))
            a, b = self.w["scale"]
            out[text[first]] = sigmoid(a * np.maximum.reduceat(logit, first).astype(np.float64) + b)
        return out


def seed_vectors(net: Network, x: Inputs, w: Words, toxic: np.ndarray) -> np.ndarray:
    """Start the first unit of every vector at how far its documents are more toxic than chance; returns that of each text word."""
    doc = np.repeat(np.arange(len(toxic)), np.diff(w.first))
    rate, size = toxic.mean(), np.diff(np.append(x.begin, len(x.chars)))

    def word_rows(place: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x.word[place], docs

    def char_rows(place: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        used = distinct(docs * len(size) + place)
        docs, place = used // len(size), used % len(size)
        return x.chars[ranges(x.begin[place], size[place])], np.repeat(docs, size[place])

    def excess(rows_of, count: int, docs_at_once: int = 250) -> np.ndarray:
        n, bad = np.zeros(count), np.zeros(count)
        for i in range(0, len(toxic), docs_at_once):
            part = slice(w.first[i], w.first[min(i + docs_at_once, len(toxic))])
            rows, docs = rows_of(x.place[part], doc[part])
            pairs = distinct(docs * count + rows)
            n += np.bincount(pairs % count, minlength=count)
            bad += np.bincount(pairs % count, toxic[pairs // count], count)
        return (bad - n * rate) / np.sqrt(n * rate * (1 - rate) + 1)

    by_word, by_char = excess(word_rows, WORD_ROWS), excess(char_rows, CHAR_ROWS)
    net.w["word"][:, 0], net.w["char"][:, 0] = by_word / 4, by_char / 4
    return (by_word[x.word] + np.maximum.reduceat(by_char[x.chars], x.begin)).astype(np.float32)[x.place]


def train(texts: pa.Array, toxic: np.ndarray, rate: float) -> Network:
    """Fit a network to labelled texts. ``rate`` is the share of toxic documents in the whole corpus.

    One text in five is left out of the fit and serves to turn window scores
    into probabilities. With labels of one kind only, all scores are ``rate``.
    """
    order = np.argsort(toxic, kind="stable")
    aside = np.zeros(len(toxic), bool)
    aside[order[4::5]] = True
    logit, label = np.zeros(0), np.zeros(0)
    if len(distinct(toxic[aside])) == 2:
        net = learn(texts.filter(pa.array(~aside)), toxic[~aside])
        rest = texts.filter(pa.array(aside))
        found = [(a, *net.window_logits(rest.slice(a, b - a))) for a, b in slices(rest)]
        logit, text = np.concatenate([x for _, x, _ in found]), np.concatenate([a + t for a, _, t in found])
        first = np.flatnonzero(run_starts(text))
        logit, label = np.maximum.reduceat(logit, first).astype(np.float64), toxic[aside][text[first]]
    if len(distinct(label)) < 2:
        net = Network()
        net.w["scale"][:] = 0, np.log(max(rate, 1e-6) / max(1 - rate, 1e-6))
        return net
    calibrate(net, logit, label, rate)
    return net


def learn(texts: pa.Array, toxic: np.ndarray, steps: int = 150, seed: int = 1) -> Network:
    """Gradient steps over windows, although only whole documents have labels.

    In each round the worst window of a toxic document stands for it; clean
    documents give their worst and a random one.
    """
    rnd, net = np.random.default_rng(seed), Network(seed)
    w = words_by_slice(texts)
    at, text = windows(w)
    x = inputs(w)
    hint = seed_vectors(net, x, w, toxic.astype(np.int64))
    now = np.where(at >= 0, hint[at], np.float32(-99)).max(axis=1)
    at = np.where(at >= 0, x.place[at], np.int32(-1))
    del w, hint
    first = np.flatnonzero(run_starts(text))
    size = np.diff(np.append(first, len(text)))
    label = toxic[text[first]].astype(np.float32)
    m = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.w.items()}
    done = 0
    while done < steps:
        if done:
            now = net.logits(x, at)
        best = np.lexsort((now, text))[first + size - 1]
        other = (first + rnd.random(len(first)) * size).astype(np.int64)[label == 0]
        chosen, wanted = np.append(best, other), np.append(label, np.zeros(len(other), np.float32))
        for part in np.array_split(rnd.permutation(len(chosen)), max(1, len(chosen) // 200)):
            rows, place = np.unique(at[chosen[part]], return_inverse=True)
            few = rows[rows >= 0]
            place = place.reshape(-1, WINDOW) - (len(rows) - len(few))
            end = np.append(x.begin, len(x.chars))
            length = end[few + 1] - end[few]
            begin = np.cumsum(length) - length
            chars = x.chars[np.repeat(x.begin[few] - begin, length) + np.arange(length.sum())]
            done += 1
            for k, g in net.gradients(Inputs(x.word[few], chars, begin, place), place, wanted[part]).items():
                a, b = m[k]
                a += (g - a) * 0.1
                b += (g * g - b) * 0.01
                net.w[k] -= (0.003 if k in ("word", "char") else 0.01) * (a / (1 - 0.9**done)) / (np.sqrt(b / (1 - 0.99**done)) + 1e-6)
    return net


def calibrate(net: Network, logit: np.ndarray, label: np.ndarray, rate: float) -> None:
    """Shift worst-window logits so that probabilities fit the corpus's share of toxic documents."""
    weight = np.where(label > 0, rate / label.mean(), (1 - rate) / (1 - label.mean()))
    low, high = -20.0, 20.0
    for _ in range(40):
        shift = (low + high) / 2
        if weight @ (sigmoid(logit + shift) - label) + 0.05 * shift > 0:
            high = shift
        else:
            low = shift
    net.w["scale"][:] = 1, shift


def fit(docs: DataFrame, labels: DataFrame, toxic_rows: int = 1500, clean_rows: int = 3000, most_bytes: int = 100_000) -> Network:
    """Train on a sample of labelled documents, at most ``toxic_rows`` and ``clean_rows`` of them.

    The sample is drawn by a hash of the id from labels whose crc32(id) mod 4
    isn't 2; texts over ``most_bytes`` bytes are not used for training. Null
    labels and ids don't count, and a repeated id counts once. So the task that
    trains has a fixed size, whatever the corpus.
    """
    known = labels.where("doc_id is not null and toxic is not null and crc32(string(doc_id)) % 4 <> 2").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rate = known.agg(F.avg("toxic")).first()[0] or 0.0
    picked = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for kind, n in ((1, toxic_rows), (0, clean_rows))]
    sample = F.broadcast(picked[0].union(picked[1]))
    short = docs.where(F.octet_length("text") <= most_bytes).select("doc_id", "text")
    rows = short.join(sample, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").cast("int").alias("toxic"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.int32())]))
        net = train(held["text"].combine_chunks(), held["toxic"].to_numpy(), rate)
        yield pa.RecordBatch.from_pydict({"weights": [pickle.dumps(net.w)]})

    found = rows.repartition(1).sortWithinPartitions("doc_id").select("text", "toxic").mapInArrow(run, "weights binary").first()
    if found is None:
        return train(pa.array([], pa.string()), np.zeros(0, np.int32), rate)
    net = Network()
    net.w = pickle.loads(found.weights)
    return net


def score(docs: DataFrame, net: Network, text: str = "text", out: str = "score") -> DataFrame:
    """Adds the column ``out``: how likely each whole text is toxic (0 without words).

    A column that has this name already is replaced; others pass unchanged.
    """
    docs = docs.drop(out)
    weights = docs.sparkSession.sparkContext.broadcast(net)  # about 3 MB, whatever the corpus
    names = docs.columns

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(weights.value.scores(batch.column(text)))], [*names, out])

    return map_slices(docs, text, run, T.StructType([*docs.schema, T.StructField(out, T.DoubleType())]))


def without_toxic(docs: DataFrame, net: Network) -> DataFrame:
    """The rows of ``docs`` below the toxicity threshold, with their columns."""
    return score(docs, net, out="toxicity of the text").where(F.col("toxicity of the text") < THRESHOLD).drop("toxicity of the text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a mark on those that training never saw."""
    docs = table(spark, folder, "documents")
    scored = score(docs.select("doc_id", "text"), fit(docs, table(spark, folder, "labels")))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
