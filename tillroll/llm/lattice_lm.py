"""Probability of texts under a unigram model over all segmentations into subwords.

The pieces and their scores come from an existing vocabulary file. A word's
probability is the sum over all ways to cut it into pieces, computed by a
forward recursion in log space; a text is the product of its words, since no
piece spans two of them. The corpus adds what the vocabulary can't know: the
scores are adapted to it by expected piece counts, and words seen in training
get their own arc through the lattice, weighted by their counts.

Words are counted once over the whole corpus. To score, every bucket of
documents asks for its distinct words only.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.frames import in_buckets, map_slices, table
from tillroll.llm.textbatch import LOWER, decoded, distinct, joined, mix, pieces, powers, ranges, run_starts, words
from tillroll.session import materialise

END = b" "  # the end of a text, as a token; no word is a space
NONE = np.float64(-1e30)
BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(77))
SLOTS = np.uint64(22)  # bits of a slot in the table of pieces


@dataclass
class Lattice:
    """Hashes of pieces (a leading space marks the start of a word), their log probabilities, and a table of slots."""

    keys: np.ndarray
    logp: np.ndarray
    longest: int = 1 << 30  # bytes of the longest piece; where not given, pieces may be as long as any word

    def __post_init__(self):
        order = np.argsort(self.keys)
        self.keys, self.logp = self.keys[order], self.logp[order]
        self.first = np.searchsorted(self.keys >> (np.uint64(64) - SLOTS), np.arange((1 << int(SLOTS)) + 1, dtype=np.uint64)).astype(np.int32)

    def find(self, h: np.ndarray) -> np.ndarray:
        """The number of each hash's piece, or -1."""
        slot = (h >> (np.uint64(64) - SLOTS)).astype(np.int64)
        begin, end = self.first[slot], self.first[slot + 1]
        out = np.full(len(h), -1, np.int64)
        some = np.flatnonzero(begin < end)
        step = 0
        while len(some):
            at = begin[some] + step
            hit = self.keys[at] == h[some]
            out[some[hit]] = at[hit]
            step += 1
            some = some[~hit & (at + 1 < end[some])]
        return out


def hash_prefixes(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * powers("up", len(data)), out=sums[1:])
    return sums


def hash_ranges(sums: np.ndarray, start: np.ndarray, length) -> np.ndarray:
    return mix((sums[start + length] - sums[start]) * powers("down", len(sums))[start])


def read_vocabulary(path: str) -> Lattice:
    """Pieces and scores of a SentencePiece model.

    A byte-pair model scores a piece by minus its rank, which Zipf's law turns
    into a frequency. Pieces that differ by letter case only add up. Every byte
    is a piece too, so any word has a segmentation.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = np.array([model.get_score(i) for i in ids])
    p = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 10.0) if (scores <= 0).all() and (scores == np.round(scores)).all() else np.exp(scores)
    weights: dict[bytes, float] = {bytes([b]): p.min() / 4 for b in range(256)} | {b" " + bytes([b]): p.min() / 16 for b in range(256)}
    for i, x in zip(ids, p):
        piece = model.id_to_piece(i).replace("▁", " ").encode().lower()
        if b" " not in piece[1:] and piece != b" ":
            weights[piece] = weights.get(piece, 0.0) + x
    data = np.frombuffer(b"".join(weights), np.uint8)
    size = np.array([len(w) for w in weights])
    start = np.cumsum(size) - size
    p = np.array(list(weights.values()))
    return Lattice(hash_ranges(hash_prefixes(data), start, size), np.log(p / p.sum()), int(size.max()))


class Words:
    """Arcs of the lattices of many words, each word led by a space."""

    def __init__(self, found: list[bytes], lattice: Lattice):
        self.order = np.argsort([-len(w) for w in found], kind="stable")
        data = np.frombuffer(b"".join(b" " + found[i] for i in self.order), np.uint8)
        self.size = np.array([len(found[i]) + 1 for i in self.order])
        self.start = np.cumsum(self.size) - self.size
        sums = hash_prefixes(data)
        left = np.repeat(self.start + self.size, self.size) - np.arange(len(data))
        self.longest = int(self.size[0]) if len(found) else 0
        self.reach = min(lattice.longest, self.longest)
        self.piece = np.full((self.reach, len(data)), -1, np.int32)  # by length - 1 and first byte
        for k in range(self.reach):
            at = np.flatnonzero(left > k)
            self.piece[k, at] = lattice.find(hash_ranges(sums, at, k + 1))
        self.lattice = lattice
        # how many words (the first ones) are at least so long
        self.alive = np.searchsorted(-self.size, -np.arange(self.longest + 1), "right")

    def weights(self, k: np.ndarray, at: np.ndarray) -> np.ndarray:
        piece = self.piece[k, at]
        return np.where(piece >= 0, self.lattice.logp[piece], NONE)

    def forward(self) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each word, and of each part of a word before a byte."""
        total = np.full(int(self.size.sum()), NONE)
        total[self.start] = 0
        out = np.zeros(len(self.size))
        for j in range(1, self.longest + 1):
            start = self.start[: self.alive[j]]
            k = np.arange(min(j, self.reach))[:, None]
            at = start + j - 1 - k
            paths = total[at] + self.weights(k, at)
            most = paths.max(axis=0)
            now = most + np.log(np.exp(paths - most).sum(axis=0))
            ended = self.size[: len(start)] == j
            out[: len(start)][ended] = now[ended]
            total[start[~ended] + j] = now[~ended]
        return out, total

    def piece_counts(self, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over all segmentations of words that occur ``counts`` times."""
        whole, before = self.forward()
        after = np.full(len(before) + 1, NONE)
        used = np.zeros(len(self.lattice.keys))
        counts = counts[self.order]
        for j in range(1, self.longest + 1):  # j bytes before the end
            alive = self.alive[j]
            at = self.start[:alive] + self.size[:alive] - j
            k = np.arange(min(j, self.reach))[:, None]
            rest = np.where(k + 1 == j, 0.0, after[np.minimum(at + k + 1, len(before))])
            paths = self.weights(k, at[None, :].repeat(len(k), 0)) + rest
            most = paths.max(axis=0)
            after[at] = most + np.log(np.exp(paths - most).sum(axis=0))
            share = np.exp(np.minimum(paths + before[at] - whole[:alive], 0)) * counts[:alive]
            piece = self.piece[k, at]
            used += np.bincount(piece[piece >= 0], share[piece >= 0], len(used))
        return used

    def log10(self) -> np.ndarray:
        out = np.empty(len(self.size))
        out[self.order] = self.forward()[0] / np.log(10)
        return out


def count_words(docs: DataFrame, training: str) -> DataFrame:
    """Rows (word, n): tokens in rows where ``training`` holds, each text's end included; 0 for words elsewhere only."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        w = words(batch.column("text"))
        use = batch.column("use").to_numpy(zero_copy_only=False).astype(np.int64)
        order = np.argsort(w.hashes, kind="stable")
        first = np.flatnonzero(run_starts(w.hashes[order]))
        n = np.add.reduceat(np.repeat(use, np.diff(w.first))[order], first) if len(first) else np.zeros(0, np.int64)
        one = order[first]
        size = w.ends[one] - w.starts[one]
        ends = np.append(0, np.cumsum(size)).astype(np.int32)
        text = LOWER[w.data[ranges(w.starts[one], size)]]
        found = pa.Array.from_buffers(pa.binary(), len(one), [None, pa.py_buffer(ends), pa.py_buffer(text)])
        return pa.RecordBatch.from_arrays([pa.concat_arrays([found, pa.array([END])]), pa.array(np.append(n, use.sum()))], ["word", "n"])

    rows = docs.select("text", F.expr(training).alias("use"))
    return map_slices(rows, "text", count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_hashes(found: pa.Array) -> np.ndarray:
    """The hashes that ``words`` gives to these words."""
    return words(found.cast(pa.string())).hashes


def adapted(lattice: Lattice, counts: DataFrame, rounds: int = 2, prior: float = 2000.0) -> Lattice:
    """Fit the pieces' probabilities to word counts, by expected uses; ``prior`` uses are spread by the old scores.

    Each task adds up its words; only sums for each piece leave it.
    """
    for _ in range(rounds):
        start = counts.sparkSession.sparkContext.broadcast(lattice)

        def use(batches):
            total = np.zeros(len(start.value.keys))
            for batch in batches:
                for i in range(0, batch.num_rows, 20000):
                    part = batch.slice(i, 20000)
                    total += Words(part.column("word").to_pylist(), start.value).piece_counts(part.column("n").to_numpy())
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["piece", "uses"])

        seen = counts.where(F.col("n") > 0).where(F.col("word") != F.lit(END))
        sums = seen.mapInArrow(use, "piece long, uses double").groupBy("piece").agg(F.round(F.sum("uses"), 3).alias("uses")).toArrow()
        uses = np.exp(lattice.logp) * prior
        uses[sums.column("piece").to_numpy()] += sums.column("uses").to_numpy()
        lattice = Lattice(lattice.keys, np.log(uses / uses.sum()), lattice.longest)
    return lattice


def asking(parts: int):
    def ask(docs: pa.Table) -> pa.Table:
        every = distinct(np.concatenate([distinct(w.hashes) for _, w in in_words(docs)]))
        bucket = docs.column("bucket")[0].as_py()
        rows = [{"part": part, "bucket": bucket, "asked": every[x].tobytes()} for part, x in pieces(every, parts)]
        return pa.Table.from_pylist(rows, pa.schema([("part", pa.int64()), ("bucket", pa.int64()), ("asked", pa.binary())]))

    return ask


def in_words(docs: pa.Table):
    from tillroll.llm.frames import arrow_slices

    for part in arrow_slices(docs.to_batches(), "text"):
        yield part, words(part.column("text"))


def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
    """For each bucket, the counts and lattice probabilities of the words that it asked for."""
    hashes = known.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    rows = []
    for bucket, own in zip(asked.column("bucket"), decoded(asked.column("asked"), np.uint64)):
        at = order[np.searchsorted(hashes[order], own)]
        rows.append({"bucket": bucket.as_py(), "hash": own.tobytes(), "n": known.column("n").to_numpy()[at].tobytes(),
                     "logp": known.column("logp").to_numpy()[at].astype(np.float32).tobytes()})
    return pa.Table.from_pylist(rows, pa.schema([("bucket", pa.int64()), ("hash", pa.binary()), ("n", pa.binary()), ("logp", pa.binary())]))


def scoring(tokens: int, kinds: int, once: int, ends: int):
    """Scores of the documents of a bucket. ``once``: how many words occur once, the weight of the lattice."""
    prior = once + 1.0

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        h, n, logp = (joined(decoded(answers.column(c), k), k) for c, k in (("hash", np.uint64), ("n", np.int64), ("logp", np.float32)))
        order = np.argsort(h)
        h, n, logp = h[order], n[order], logp[order].astype(np.float64)
        base = np.log10(n + 1) - np.log10(tokens + kinds + 1)
        full = np.log10(n + prior * 10 ** np.maximum(logp, -300)) - np.log10(tokens + prior)
        full = np.where(n > 0, full, np.log10(prior) + logp - np.log10(tokens + prior))
        end = np.log10(ends + 1) - np.log10(tokens + kinds + 1), np.log10(max(ends, 1)) - np.log10(tokens + prior)
        out = []
        for part, w in in_words(docs):
            at = np.searchsorted(h, w.hashes)
            sums = [np.append(0, np.cumsum(x[at]))[w.first] if len(at) else np.zeros(part.num_rows + 1) for x in (base, full, n > 0)]
            base_score, score_, known = map(np.diff, sums)
            out.append(pa.table({"doc_id": part.column("doc_id"), "held_out": part.column("held_out"), "n_tokens": np.diff(w.first) + 1,
                                 "n_known": known.astype(np.int64) + int(ends > 0), "base_score": base_score + end[0], "score": score_ + end[1]}))
        return pa.concat_tables(out)

    return score


def score_texts(docs: DataFrame, vocabulary: str, text: str = "text", doc_id: str = "doc_id", held_out: str = "false") -> DataFrame:
    """Log10 probabilities of all texts, learned from the rows where the SQL condition ``held_out`` doesn't hold.

    One row per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens`` (words
    and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (words by add-one counts) and ``score``. A null text is
    empty, and consists of its end.
    """
    held = F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"), held)
    counts = materialise(count_words(rows, "not held_out"))
    is_end = F.col("word") == F.lit(END)
    tokens, kinds, once, ends = (x or 0 for x in counts.agg(
        F.sum("n"), F.count(F.when(F.col("n") > 0, 1)), F.count(F.when(F.col("n") == 1, 1)), F.max(F.when(is_end, F.col("n")))).first())
    lattice = counts.sparkSession.sparkContext.broadcast(adapted(read_vocabulary(vocabulary), counts))

    def weigh(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 20000):
                part = batch.slice(i, 20000)
                found = part.column("word")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word_hashes(found).view(np.int64)), part.column("n"), pa.array(Words(found.to_pylist(), lattice.value).log10())], ["hash", "n", "logp"])

    rows, parts = in_buckets(rows, "text")
    # the same part of a hash as ``pieces`` takes
    part = F.expr(f"cast(cast(shiftrightunsigned(hash, 20) as long) % {parts} as long)").alias("part")
    known = counts.where(~is_end).mapInArrow(weigh, "hash long, n long, logp double").select(part, "hash", "n", "logp")
    asked = rows.groupBy("bucket").applyInArrow(asking(parts), "part long, bucket long, asked binary")
    answers = asked.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(answer, "bucket long, hash binary, n binary, logp binary")
    scored = rows.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(
        scoring(tokens, kinds, once, ends), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def text_scores(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Log10 probabilities of all documents, with a seventh of them held out of training.

    ``vocabulary`` defaults to piece_bpe_32k.model in the folder named by TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return score_texts(table(spark, folder, "documents"), path, held_out="crc32(string(doc_id)) % 7 = 2")
