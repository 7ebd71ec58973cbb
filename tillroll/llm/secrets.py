"""Secrets in texts: credential patterns, and literals assigned to names that promise a secret.

Assignments are read from the text wherever a line looks like source code or
configuration: ``name = literal``, ``name: literal``, ``"name": "literal"``,
``NAME=literal``, ``name: type = literal``, ``name = name = literal``,
``names["name"] = literal``, ``name = [literal, literal]``, sums of strings, and
XML elements and entries. Constants are carried along, so a
literal that reaches a sensitive name through other names is found where it is
written. A literal's score weighs how sensitive the name is against how much
the value looks like a placeholder or plain language.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.frames import map_slices, table

FLAGS = re.ASCII | re.IGNORECASE
# Kinds of spans in the order in which spans with equal starts are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", FLAGS)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

NAME = r"[A-Za-z_][A-Za-z0-9_.-]*+"
BLOCK = r"""\"{3}(?:[^"\\]++|\\[\s\S]|"(?!""))*+\"{3}|'{3}(?:[^'\\]++|\\[\s\S]|'(?!''))*+'{3}"""
LITERAL = BLOCK + r"""|"(?:[^"\\\n]++|\\.)*+"|'(?:[^'\\\n]++|\\.)*+'"""
PART = re.compile(rf"{LITERAL}|[A-Za-z0-9_./=$%!@#^&*~-][A-Za-z0-9_.+/=$%!@#^&*~-]*+", re.ASCII)
PLUS = re.compile(r"[\x20\t]*+\+[\x20\t]*+")
TARGET = re.compile(rf"""(?<![A-Za-z0-9_.-])({NAME})["']?\]?[\x20\t]*(:=|=>|[:=])[\x20\t]*""", re.ASCII)
OPEN = re.compile(r"[\[({]\s*+")
QUOTED = re.compile(LITERAL)
COMMA = re.compile(r"\s*+,\s*+")
KEYED = re.compile(r"\s*+(?:=>|[:=])")  # behind the first string in brackets: a mapping, whose pairs are read one by one
# <name>value</name>, and elements whose key or name is an attribute.
ELEMENT = re.compile(rf"""(?:<|\b(?:key|name|id)=["'])({NAME})(?:["']\s++value=["']([^"'<>\n]++)["']|["']?>([^<>\s]++)</)""", re.ASCII)
# What can stand between a name and the "=" before its value: a type, or another name. No type goes past a single
# colon or "=", so that each part of a text is read for one name only.
WORD = r"[A-Za-z_$][A-Za-z0-9_.$-]*+(?:::[A-Za-z0-9_]++)*+"
BRACKETS = r"[\[<](?:(?:[^=:\n\]>]++|::)*+[\]>])++"
TYPE = rf"""(?:&(?:'[a-z_]++\x20)?(?:mut\x20)?|readonly\x20)?(?:["']?{WORD}["']?(?:{BRACKETS})?+|{BRACKETS})[?!*]*+"""
LINK = re.compile(rf"""({TYPE}(?:[\x20\t]*+[|&][\x20\t]*+{TYPE})*+)(?:[\x20\t]++=(?![=>~])[\x20\t]*+|=(?=["'])|(=[\x20\t]++)(?=["']))""", re.ASCII)
# Behind an unquoted value: a sign that it is a name itself.
ASSIGNED = re.compile(r"""[\x20\t]*[:=]|(?<==)[\x20\t]*["']""")
STATEMENTS = {"else", "try", "finally", "default"}  # a name behind their colon is no type
WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
# How much a word in a name promises a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.8, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "auth": 0.5, "private": 0.5, "access": 0.4, "api": 0.4, "key": 0.4, "signing": 0.4,
}
PLACEHOLDER = r"x{3,}|\*{3,}|\.{3,}|change_?me|example|placeholder|your[_-]|dummy|null|none|true|false|undefined|<[^<>]*+>|\$\{[^{}]*+\}|\{\{[^{}]*+\}\}|%\([^()]*+\)"
PLACEHOLDERS = re.compile(PLACEHOLDER, FLAGS)
# with the words around it, as in "your-password-here"
PHRASES = re.compile(rf"[a-z_.\x20-]{{0,16}}(?:{PLACEHOLDER})[a-z_.\x20-]{{0,16}}", FLAGS)
MOST_COUNTED = 1e12


class Span(NamedTuple):
    start: int
    kind: str
    end: int


def name_weight(name: str) -> float:
    return min(1.0, sum(SENSITIVE.get(w.lower(), 0.0) for w in WORDS.findall(name)))


@dataclass(eq=False)
class Value:
    """What is known of a value: its characters' counts (by code point modulo 256) and kinds, and where it is written.

    A sum refers to its parts, so that it takes no more room however long it is.
    """

    counts: dict[int, float]
    kinds: int  # bits: digits, lower case, upper case, others
    placeholders: float  # characters in placeholders
    span: tuple[int, int] | None = None
    parts: tuple[Value, ...] = ()


def written(text: str, span: tuple[int, int] | None = None) -> Value:
    counts: dict[int, float] = {}
    kinds = 0
    for c, n in Counter(text).items():
        counts[ord(c) % 256] = counts.get(ord(c) % 256, 0) + n
        kinds |= c.isdigit() | c.islower() << 1 | c.isupper() << 2 | (not c.isalnum()) << 3
    hidden = sum(len(m[0]) for m in PHRASES.finditer(text)) if PLACEHOLDERS.search(text) else 0
    return Value(counts, kinds, hidden, span)


def added(parts: list[Value]) -> Value:
    if len(parts) == 1:
        return parts[0]
    counts: dict[int, float] = {}
    kinds, hidden = 0, 0.0
    for part in parts:
        for c, n in part.counts.items():
            counts[c] = counts.get(c, 0) + n
        kinds |= part.kinds
        hidden += part.placeholders
    # a constant that doubles itself again and again keeps its shares, not its length
    scale = max(1.0, sum(counts.values()) / MOST_COUNTED)
    return Value({c: n / scale for c, n in counts.items()}, kinds, hidden / scale, None, tuple(dict.fromkeys(parts)))


def value_weight(value: Value) -> float:
    """From 0 for short or plain words, and values that are mostly placeholders, to 1 for values that look random."""
    size = sum(value.counts.values())
    if size < 6 or value.placeholders >= size / 2:
        return 0.0
    entropy = -sum(n / size * math.log2(n / size) for n in value.counts.values())
    return min(1.0, entropy / 4) * (0.5 if value.kinds.bit_count() < 2 else 1.0)


def quoted(match: re.Match[str]) -> Value:
    """The value of a string, without its quotes."""
    marks = 3 if len(match[0]) >= 6 and match[0][:3] in ('"""', "'''") else 1
    return written(match[0][marks:-marks], (match.start() + marks, match.end() - marks))


def element_values(text: str, least: float) -> set[Value]:
    """Values of XML elements and entries with a sensitive name."""
    found = set()
    for m in ELEMENT.finditer(text):
        if name_weight(m[1]) >= least:
            part = 2 if m[2] else 3
            value = written(m[part], m.span(part))
            if name_weight(m[1]) * value_weight(value) >= least:
                found.add(value)
    return found


def assigned_literals(text: str, least: float = 0.5) -> list[Span]:
    """Literals whose value reaches a sensitive name, directly or through earlier constants."""
    constants: dict[str, Value] = {}
    found = element_values(text, least)
    at = 0
    while target := TARGET.search(text, at):
        at, names, known = target.end(), [target[1]], [target[1]]
        chained = target[2] != ":" or target[1] in STATEMENTS
        while link := LINK.match(text, at):
            if link[2] and target[2] != ":":
                break  # an unquoted value that ends in "=", and a string behind it
            at = link.end()
            names.append(link[1])
            known += [link[1]] if chained else []
            chained = True
        if opened := OPEN.match(text, at):
            at = opened.end()
            item = QUOTED.match(text, at)
            if item and KEYED.match(text, item.end()):
                continue
            while item:
                value, at = quoted(item), item.end()
                if max(map(name_weight, names)) * value_weight(value) >= least:
                    found.add(value)
                comma = COMMA.match(text, at)
                item = comma and QUOTED.match(text, comma.end())
            continue
        parts: list[Value] = []
        more = None
        while part := PART.match(text, more.end() if more else at):
            raw, start, at = part[0], part.start(), part.end()
            if raw[0] in "\"'":
                parts.append(quoted(part))
            else:
                parts.append(constants.get(raw) or written(raw, (start, at)))
            more = PLUS.match(text, at)
            if not more:
                break
        if not parts:
            continue
        value = added(parts)
        constants.update(dict.fromkeys(known, value))
        if max(map(name_weight, names)) * value_weight(value) >= least:
            found.add(value)
        if raw[0] not in "\"'" and ASSIGNED.match(text, at):
            at = start + raw.rstrip("=").rfind("=") + 1
    todo = list(found)
    while todo:
        new = [v for v in todo.pop().parts if v not in found]
        found.update(new)
        todo += new
    return [Span(a, "literal", b) for a, b in {v.span for v in found if v.span} if b > a]


def secrets(text: str) -> list[Span]:
    """All spans of a text in code points, by start, then kind."""
    spans = [Span(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [Span(m.start(), "access", m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [Span(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    return sorted(spans + assigned_literals(text), key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def find_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans``, an array of (kind, start, end).

    Positions are code points, ends exclusive. A null text has no spans. Other
    columns of ``docs`` are not read.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[(s.kind, s.start, s.end) for s in secrets(t or "")] for t in batch.column(text).to_pylist()]
        rows = [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found]
        return pa.RecordBatch.from_arrays([batch.column(doc_id), pa.array(rows, kind)], ["doc_id", "spans"])

    schema = f"doc_id {docs.schema[doc_id].dataType.simpleString()}, spans array<struct<kind: string, start: long, end: long>>"
    return map_slices(docs.select(doc_id, text), text, scan, schema)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of credential patterns, a digest of their spans, and all spans as text."""
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    count = "cast(size(filter(spans, s -> s.kind = '{0}')) as long) as n_{0}"
    return find_secrets(table(spark, folder, "documents")).selectExpr(
        "doc_id", *(count.format(k) for k in ("assign", "access", "hex")),
        f"sha2({joined.format('''filter(spans, s -> s.kind <> 'literal')''')}, 256) as base_sha256", f"{joined.format('spans')} as spans",
        count.format("literal"))
