"""URL filter: explicit rules first, and for all other pages the standing of their host in the link graph.

Pages that a rule allows or blocks are seeds. Trust starts at the hosts of allowed
pages and follows links; distrust starts at the hosts of blocked pages and goes
against them, to the hosts that link there. Both are personalised PageRanks over
links between hosts. A host with more distrust than trust is blocked.

One host may send or receive a third of all links. Links are counted per pair of
hosts first. Hosts with more than one in WIDE pairs are few, so their values are
broadcast; the others' values are joined by a shuffle in which no host is large.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import small
from tillroll.session import materialise

WIDE = 1000
PART_ROWS = 1_000_000  # rows in a part of the tables that every round reads or writes
FOLLOW = 0.85  # the rest of each host's score comes from the seeds
ROUNDS = 32  # leaves out less than FOLLOW ** ROUNDS, about half a hundredth
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(https?://[^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Decides for a host with all its subdomains, where a page's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def first_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Name and verdict of the longest rule that fits, else null. Rules are tried one by one: a list is for hundreds, not millions."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """``source`` and ``target``, the hosts of each page and of the absolute addresses it links to."""
    links = pages.select(host_of(F.col("url")).alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("url"))
    return links.select("source", host_of(F.col("url")).alias("target"))


def host_scores(seeds: DataFrame, links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` for all hosts that either reaches; each adds up to 1 over all hosts.

    ``seeds`` has ``host``, ``kind`` (trust or distrust) and ``weight``; ``links``
    has ``source`` and ``target``, repeated links count as often as they occur.
    Links within a host and those with a null or empty end don't count. What a
    host without links onwards would pass on goes back to the seeds.
    """
    pairs = links.where("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.count("*").alias("links"))
    ways = F.array(F.struct(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to")),
                   F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to")))
    steps = materialise(pairs.select("links", F.explode(ways).alias("way")).select("way.*", "links"))
    seeds = materialise(seeds.groupBy("kind", "host").agg(F.sum("weight").alias("score")))
    count = steps.count()
    most, files = F.lit(count / 2 / WIDE), (count + seeds.count()) // PART_ROWS + 1
    starts = materialise(steps.groupBy("kind", "host").agg(F.sum("links").alias("all"), (F.count("*") > most).alias("is_wide")))
    wide = F.broadcast(starts.where("is_wide").select("kind", "host"))  # fewer than WIDE of each kind

    def joined(values: DataFrame, wide_steps: DataFrame, other_steps: DataFrame) -> DataFrame:
        few = F.broadcast(values.join(wide, ["kind", "host"], "left_semi"))
        return other_steps.join(values, ["kind", "host"]).unionByName(wide_steps.join(few, ["kind", "host"]))

    parts = joined(starts, steps.join(wide, ["kind", "host"], "left_semi"), steps.join(wide, ["kind", "host"], "left_anti"))
    parts = materialise(parts.select("kind", "host", "to", "is_wide", (F.col("links") / F.col("all") * FOLLOW).alias("part")).coalesce(files))
    scores = seeds = seeds.coalesce(files)
    for _ in range(rounds):
        passed = joined(scores, parts.where("is_wide"), parts.where("not is_wide"))
        passed = passed.select("kind", F.col("to").alias("host"), (F.col("score") * F.col("part")).alias("score"))
        scores = materialise(passed.unionByName(seeds).groupBy("kind", "host").agg(F.sum("score").alias("score")).coalesce(files))
    total = {r.kind: r.total for r in scores.groupBy("kind").agg(F.sum("score").alias("total")).collect()}  # two rows
    of = lambda kind: (F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)) / total.get(kind, 1.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judged(pages: DataFrame, links: DataFrame, rules: Sequence[Rule] = RULES, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    A null address or one without ``://`` has an empty host and path. A page that
    no rule fits is blocked if its host has more distrust than trust; so pages
    without a host and hosts without any links to or from seeds are allowed.
    ``links`` has the columns ``source`` and ``target`` (see ``page_links``).
    """
    rows = pages.select(pages[page_id].alias("page_id"), host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path"))
    rows = rows.withColumn("found", first_rule(F.col("host"), F.col("path"), rules))
    kind = F.when(F.col("found.verdict") == "allow", "trust").otherwise("distrust").alias("kind")
    seeds = rows.where("found is not null and host <> ''").groupBy("host", kind).agg(F.count("*").cast("double").alias("weight"))
    bad = small(host_scores(seeds, links).where("distrust > trust").select(F.col("host").alias("bad")))
    verdict = F.coalesce(F.col("found.verdict"), F.when(F.col("bad").isNotNull(), "block").otherwise("allow"))
    return rows.join(bad, F.col("host") == F.col("bad"), "left").select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
