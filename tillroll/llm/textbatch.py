"""Words and word shingles of Arrow text batches as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. Words are represented by 64-bit
hashes, computed for a whole slice of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20  # texts are processed in slices of about this size, a longer text alone

BASE = np.uint64(0x9E3779B97F4A7C13)  # odd, so it has an inverse modulo 2**64
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[run_starts(values)]


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUE = mix(LOWER.astype(np.uint64) + np.uint64(1))  # of a byte, the same for both letter cases

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(kind: str, n: int) -> np.ndarray:
    """The first n powers of BASE ("up") or of its inverse ("down")."""
    have = _powers[kind]
    if len(have) < n:
        step = np.full(max(n, SLICE_BYTES + 1), BASE if kind == "up" else BASE_INVERSE, np.uint64)
        step[0] = 1
        have = _powers[kind] = np.multiply.accumulate(step)
    return have[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the n + 1 offsets of the texts in it (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges (start, end) with about ``limit`` bytes of text each."""
    _, at = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
        yield start, end
        start = end


@dataclass
class Words:
    """Words of a slice of texts: hash, byte range, and for each text the range of its words."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # n + 1 offsets of the texts' words

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes().lower()


def words(texts: pa.Array) -> Words:
    data, at = text_bytes(texts)
    solid = ~IS_SPACE[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    filled = at[:-1] < at[1:]
    begins[at[:-1][filled]] = solid[at[:-1][filled]]
    ends[at[1:][filled] - 1] = solid[at[1:][filled] - 1]
    s, e = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * powers("up", len(data)), out=sums[1:])
    h = mix((sums[e] - sums[s]) * powers("down", len(data) + 1)[s])
    return Words(data, h, s, e, np.searchsorted(s, at))


def words_by_slice(texts: pa.Array) -> Words:
    """The same as ``words``, with working memory for one slice at a time."""
    parts = [words(texts.slice(a, b - a)) for a, b in slices(texts)] or [words(texts)]
    bytes_before = np.cumsum([0, *(len(p.data) for p in parts)])
    words_before = np.cumsum([0, *(len(p.hashes) for p in parts)])
    return Words(
        np.concatenate([p.data for p in parts]), np.concatenate([p.hashes for p in parts]),
        np.concatenate([p.starts + n for p, n in zip(parts, bytes_before)]), np.concatenate([p.ends + n for p, n in zip(parts, bytes_before)]),
        np.concatenate([[0], *(p.first[1:] + n for p, n in zip(parts, words_before))]))


def shingles(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words inside a text, and the offsets of the texts in them.

    A text with fewer words gives its whole word sequence as one shingle, a
    text without words none.
    """
    count = np.diff(w.first)
    size = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    at = np.zeros(len(size) + 1, np.int64)
    np.cumsum(size, out=at[1:])
    begin = np.repeat(w.first[:-1] - at[:-1], size) + np.arange(at[-1])
    length = np.repeat(np.minimum(count, n), size)
    h = length.astype(np.uint64)
    for i in range(n):
        inside = i < length
        part = w.hashes[np.minimum(begin + i, max(len(w.hashes) - 1, 0))] if len(w.hashes) else np.zeros(0, np.uint64)
        h = np.where(inside, mix(h * BASE + part), h)
    return h, at


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... (size[0] numbers), start[1], ..."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def joined(arrays: list[np.ndarray], kind) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, kind)


def decoded(column: pa.ChunkedArray, kind) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def pieces(key: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each part with keys in it: its number and their indexes, in order of the keys."""
    part = (key >> np.uint64(20)) % np.uint64(parts)
    order = np.lexsort((key, part))
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    return ((int(part[x[0]]), x) for x in np.split(order, cuts) if len(x))
