"""Document fingerprints by consistent weighted sampling.

A document is a bag of words, weighted by how often each occurs. Each of
``SAMPLES`` functions draws two gamma variates and a uniform one for every word,
from hashes of the word alone, and keeps the word with the smallest resulting
value. Two documents keep the same word at the same weight level with a
probability equal to their generalised Jaccard similarity: the sum of the
smaller weights over the sum of the larger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
DIGITS = 7  # hex digits of a sample in a fingerprint
SPACE = r"[\x20\x09-\x0D]+"


def term_weights(text: Column) -> Column:
    """An array of (term, weight): hashes of a text's distinct words and their counts, sorted once per text."""
    words = F.filter(F.split(F.lower(text), SPACE), lambda w: w != "")
    hashed = F.sort_array(F.transform(words, lambda w: F.xxhash64(w)))
    # each transform over a one-element array gives a computed value a name
    starts = lambda s: F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: (i == 0) | (F.get(s, i) != F.get(s, i - 1)))
    runs = lambda s, b: F.transform(b, lambda p, i: F.struct(F.get(s, p).alias("term"), (F.coalesce(F.get(b, i + 1), F.size(s)) - p).alias("weight")))
    named = lambda s: F.when(F.size(s) > 0, F.get(F.transform(F.array(starts(s)), lambda b: runs(s, b)), 0))
    return F.get(F.transform(F.array(hashed), named), 0)


def halves(h: Column) -> Column:
    """The product of two uniform numbers between 0 and 1, from the two halves of a hash."""
    return (F.shiftrightunsigned(h, 32) + 0.5) * (h.bitwiseAND(0xFFFFFFFF) + 0.5) / float(1 << 64)


def sample(k: int) -> Column:
    """The value of a word under function ``k`` in the upper bits, and which word and level it is in the lower."""
    first, second, third = (F.xxhash64(F.lit(3 * k + i), "term") for i in range(3))
    r, log_c = -F.log(halves(first)), F.log(-F.log(halves(second)))
    shift = (F.shiftrightunsigned(third, 11) + 0.5) / float(1 << 53)
    level = F.floor(F.log("weight") / r + shift)
    value = log_c - r * (level - shift + 1)
    scaled = F.least(F.greatest(value + 100, F.lit(0.0)), F.lit(127.0)) * float(1 << 28)
    return F.shiftleft(scaled.cast("long"), 28).bitwiseOR(third.bitwiseXOR(F.shiftleft(level, 5)).bitwiseAND((1 << 28) - 1))


def text_keys(text: Column) -> list[Column]:
    """Two independent hashes that together stand for a text."""
    return [F.xxhash64(F.lit(1), text).alias("key1"), F.xxhash64(F.lit(2), text).alias("key2")]


def fingerprints(texts: DataFrame, text: str = "text") -> DataFrame:
    """One row per distinct text with words: ``key1`` and ``key2`` (see ``text_keys``) and its ``fingerprint``.

    Equal texts have equal fingerprints and meet in one row; a null, empty or
    blank text has none. Only one row per task and text is shuffled, so neither
    a long text nor a text with many copies burdens a task. Other columns are
    not read.
    """
    terms = texts.select(*text_keys(F.col(text)), F.explode(term_weights(F.col(text))).alias("x")).select("key1", "key2", "x.*")
    least = terms.groupBy("key1", "key2").agg(*[F.min(sample(k)).alias(f"s{k}") for k in range(SAMPLES)])
    digits = [F.lpad(F.lower(F.hex(F.col(f"s{k}").bitwiseAND((1 << 28) - 1))), DIGITS, "0") for k in range(SAMPLES)]
    return least.select("key1", "key2", F.concat(*digits).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples of two fingerprints, 0 to 1. Two empty fingerprints are alike, an empty and another not."""
    equal = [(F.substring(a, 1 + DIGITS * k, DIGITS) == F.substring(b, 1 + DIGITS * k, DIGITS)).cast("int") for k in range(SAMPLES)]
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(sum(equal[1:], equal[0]) / float(SAMPLES))
