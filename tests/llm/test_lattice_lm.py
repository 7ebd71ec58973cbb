from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest

from tillroll.llm.lattice_lm import Lattice, Words, hash_prefixes, hash_ranges, read_vocabulary, score_texts

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def lattice(pieces: dict[bytes, float]) -> Lattice:
    data, size = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces])
    return Lattice(hash_ranges(hash_prefixes(data), np.cumsum(size) - size, size), np.log(list(pieces.values())))


def cuts(word: bytes):
    yield [word]
    for i in range(1, len(word)):
        for rest in cuts(word[i:]):
            yield [word[:i], *rest]


def test_sums_all_segmentations():
    p = {b" ": 0.1, b" a": 0.2, b"a": 0.1, b"b": 0.05, b"ab": 0.2, b"ba": 0.15, b"bab": 0.1, b" ab": 0.1}
    found = [b"ab", b"b", b"abbab", b"aaaaaa", b"babab"]
    model = Words(found, lattice(p))
    total, uses = [], Counter()
    for n, w in enumerate(found, 1):
        ways = [(math.prod(p[x] for x in c), c) for c in cuts(b" " + w) if all(x in p for x in c)]
        total.append(sum(x for x, _ in ways))
        for x, c in ways:
            for piece in c:
                uses[piece] += n * x / total[-1]
    assert model.log10() == pytest.approx(np.log10(total))
    got = model.piece_counts(np.arange(1, 6))
    assert sorted(got) == pytest.approx(sorted(uses[x] for x in p))


def test_long_pieces_count():
    word = "достопримечательность".encode()
    model = Words([word], lattice({b" " + word: 0.5} | {bytes([b]): 1e-3 for b in {32, *word}}))
    assert model.log10() == pytest.approx([math.log10(0.5)])


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs a vocabulary file")
def test_every_piece_of_the_vocabulary_is_used():
    from sentencepiece import SentencePieceProcessor

    model, known = SentencePieceProcessor(model_file=VOCABULARY), read_vocabulary(VOCABULARY)
    found = [model.id_to_piece(i).replace("▁", " ").encode().lower() for i in range(model.vocab_size())]
    found = [p for p in found if len(p) > 16 and b" " not in p[1:]]
    assert found and known.longest == max(map(len, found))
    assert all(known.find(hash_ranges(hash_prefixes(np.frombuffer(p, np.uint8)), np.array([0]), len(p)))[0] >= 0 for p in found)


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs a vocabulary file")
def test_scores(spark):
    texts = ["The cat sat", "the CAT\tate the fish", "Déjà vu vu", "", None, "zqxj cats sat " * 3, "x" * 5000, "the cat sat"] * 8
    rows = [(i if i % 9 else None, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "'a' as word")
    got = score_texts(df, VOCABULARY, held_out="crc32(string(doc_id)) % 7 = 2").collect()
    split = lambda t: [*(t or "").encode().lower().split(), b" "]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    c = Counter(w for i, t in rows if not held(i) for w in split(t))
    n, v = sum(c.values()), len(c)
    want = [(i, held(i), len(split(t)), sum(c[w] > 0 for w in split(t)), n, round(sum(math.log10((c[w] + 1) / (n + v + 1)) for w in split(t)), 6)) for i, t in rows]
    assert sorted(((*r[:5], round(r[5], 6)) for r in got), key=str) == sorted(want, key=str)
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)
    assert score_texts(df.limit(0), VOCABULARY).count() == 0
