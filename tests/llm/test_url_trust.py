from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tillroll.llm import url_trust
from tillroll.llm.url_trust import host_scores, judged, page_links


def plain_scores(seeds: dict[str, float], links: list[tuple[str, str]], rounds: int) -> dict[str, float]:
    """Personalised PageRank by plain rounds."""
    out = defaultdict(list)
    for a, b in links:
        if a and b and a != b:
            out[a].append(b)
    score = dict(seeds)
    for _ in range(rounds):
        new = defaultdict(float, seeds)
        for a, s in score.items():
            for b in out[a]:
                new[b] += url_trust.FOLLOW * s / len(out[a])
        score = new
    return {h: s / sum(score.values()) for h, s in score.items()}


@pytest.mark.parametrize("wide", [3, 1000])
def test_scores_equal_plain_rounds(spark, monkeypatch, wide):
    monkeypatch.setattr(url_trust, "WIDE", wide)
    rnd = random.Random(3)
    links = [("hub" if rnd.random() < 0.4 else f"h{rnd.randrange(30)}", f"h{int(rnd.random() ** 2 * 30)}") for _ in range(300)]
    links += [("", "h1"), ("h2", None), ("h3", "h3"), ("h4", "end")]
    seeds = [("h1", "trust", 3.0), ("hub", "trust", 1.0), ("h5", "distrust", 2.0), ("end", "distrust", 2.0), ("lonely", "distrust", 1.0)]
    got = host_scores(spark.createDataFrame(seeds, "host string, kind string, weight double"), spark.createDataFrame(links, "source string, target string"), 9)
    got = {r.host: (r.trust, r.distrust) for r in got.collect()}
    trust = plain_scores({h: w for h, k, w in seeds if k == "trust"}, links, 9)
    distrust = plain_scores({h: w for h, k, w in seeds if k == "distrust"}, [(b, a) for a, b in links], 9)
    assert set(got) == {h for h, s in [*trust.items(), *distrust.items()] if s > 0}
    assert all(got[h] == pytest.approx((trust.get(h, 0), distrust.get(h, 0)), abs=1e-9) for h in got)


ADDRESSES = [
    None, "", "no host/en/", "http://A.Example.NET/en/1?x=/de/", "x://example.net/EN/", "http://net/en/", "http://www.net", "http://badexample.com/de/",
    "http://m.example.com/de/#a", "https://shop.org?/fr/", "https://shop.org/fr/x", "https://good.org/", "https://spam.com/a\nb", "https://far.com/http://b.net/", "http:///fr/",
]
LINKS = [("good.org", "shop.org"), ("shop.org", "good.org"), ("spam.com", "www.net"), ("far.com", "spam.com"), ("badexample.com", "shop.org")]


def test_verdicts(spark):
    pages = spark.createDataFrame([(i % 14, u, "x") for i, u in enumerate(ADDRESSES)], "page_id int, url string, host string")
    got = judged(pages, spark.createDataFrame(LINKS, "source string, target string")).collect()
    assert len(got) == len(ADDRESSES)
    found = {(r.host, r.path): (r.rule, r.verdict) for r in got}
    assert found == {
        ("", ""): (None, "allow"), ("a.example.net", "/en/1"): ("example.net/en/", "allow"), ("example.net", "/EN/"): ("net/", "block"),
        ("net", "/en/"): ("net/", "block"), ("www.net", ""): (None, "allow"), ("badexample.com", "/de/"): (None, "allow"),
        ("m.example.com", "/de/"): ("example.com/de/", "block"), ("shop.org", ""): (None, "allow"), ("shop.org", "/fr/x"): ("org/fr/", "allow"),
        ("good.org", "/"): (None, "allow"), ("spam.com", "/a\nb"): (None, "allow"), ("far.com", "/http://b.net/"): (None, "allow"), ("", "/fr/"): (None, "allow"),
    }
    worse = [(a, "net" if b == "www.net" else b) for a, b in LINKS]
    bad = {r.host for r in judged(pages, spark.createDataFrame(worse, "source string, target string")).where("rule is null and verdict = 'block'").collect()}
    assert bad == {"spam.com", "far.com"}  # both lead to a blocked host
    assert judged(pages.limit(0), spark.createDataFrame([], "source string, target string")).count() == 0


def test_page_links(spark):
    html = '<a href="http://B.com/x">b</a> <A class=k HREF=\'https://c.org?q\'> <a href=/local> <img src="http://d.net"> <a href=http://e.net>'
    pages = spark.createDataFrame([("http://a.com/", html), (None, html), ("http://a.com", None)], "url string, html string")
    assert Counter(map(tuple, page_links(pages).collect())) == Counter((s, t) for s in ("a.com", "") for t in ("b.com", "c.org", "e.net"))
