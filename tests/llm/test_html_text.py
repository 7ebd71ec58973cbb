from __future__ import annotations

import time

import pytest

from tillroll.llm.html_text import extract_text, visible_text

CASES = {
    "<p>One<p>Two <b>bold</b>  text<br>next": "One\n\nTwo bold text\nnext",
    "<title>no</title><h1>Head</h1>text<div>a</div><div>b</div>": "Head\n\ntext\na\nb",
    "<ul><li>a<li>b<ol><li>x<li>y</ol><li>c</ul>": "- a\n- b\n  1. x\n  2. y\n- c",
    "<table><tr><th>Name<th>Qty<tr><td>Cup<td>12<tr><td>Saucer<td>3</table>after": "Name    Qty\nCup     12\nSaucer  3\n\nafter",
    "<table><tr><td colspan=2>wide<td>z<tr><td>a<td>b<td>c</table>": "wide     z\na     b  c",
    "a<script>if (a < b) x('</p>')</script><style>.q, #r {display: none}</style><i class='p q'>no</i><i id=r>no</i>b": "ab",
    "<div hidden>no</div><div style='visibility:hidden'>no <i style='visibility: visible'>yes</i></div><!-- no --><!-- no": "yes",
    "<pre>a\n  b\n</pre>": "a\n  b",
    "x &lt; y &amp;&copy; 1 < 2 <3": "x < y &© 1 < 2 <3",
    "<a title=\"a > b\" href='x'>link</a>": "link",
    "<details><summary>S</summary>no</details><td>cell": "S\n\ncell",
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g</table>": "a  b  c\n   d  e\nf  g",
    "<style>/* { */ .m{display:none} .n{display:none;color:red}/*</style><b class=m>no</b><b class=n>no</b>x": "x",
    "<style>.m{display:none} .m{display:block}</style><b class=m>yes</b>": "yes",
    "<style>@media print{.m{display:none}} @media (max-width: 600px){.m,.n{display:none}} .k{x:y}</style><b class=m>yes</b>": "yes",
    "<style>@import 'a';@media screen and (min-width:40em){.m{display:none}}.n{display:none}</style><b class=m>no</b><b class=n>no</b>x": "x",
    "<style media=print>b{display:none}</style><b>yes</b>": "yes",
    "": "", "<div": "<div", "</p></b>x": "x",
}


@pytest.mark.parametrize("page", CASES)
def test_layout(page):
    assert visible_text(page) == CASES[page]


def test_deep_and_long_pages():
    assert visible_text("<div>" * 20000 + "x" + "</div>" * 20000) == "x"
    assert visible_text("<table><tr><td>" * 300 + "x").strip() == "x"
    assert visible_text("<p>a" * 50000).count("a") == 50000
    assert len(visible_text('<a b="' * 3000 + "x")) < 20000


def test_long_style_sheets():
    start = time.perf_counter()
    many = ",".join(f".c{i}" for i in range(20000))
    assert visible_text(f"<style>{many}{{display:none}}</style><b class=c19999>no</b>x") == "x"
    for unclosed in (".a,", "{", "/* ", "@media (", "a{display", "display "):
        assert visible_text(f"<style>{unclosed * 60000}</style>x") == "x"
    assert time.perf_counter() - start < 5


def test_end_tags_find_their_element_at_any_depth():
    assert visible_text("<svg>" + "<path d='M0 0'/>" * 300 + "</svg>x") == "x"
    assert visible_text("<div hidden>" + "<b>no" * 300 + "</div>x") == "x"
    assert visible_text("<ul><li>a" + "<b>" * 300 + "<li>b") == "- a\n- b"


def test_self_closed_shapes():
    assert visible_text("<svg/>a<svg><title/><svg/><path d=M0/></path></svg>b") == "ab"


def test_tags_of_any_length():
    image = "data:image/png;base64," + "iVBORw0KGgo>" * 20000
    assert visible_text(f'a<img src="{image}">b') == "ab"
    assert visible_text(f"<div data-x='{image}' hidden>no</div>b") == "b"
    assert visible_text("<div" + " data-x='>'" * 5000 + " hidden>no</div>b") == "b"
    assert visible_text("<!DOCTYPE " + "x" * 30000 + ">b") == "b"


def test_quotes_that_open_no_value():
    assert visible_text("<p title=it's>it's <b class=\"x\"\">so</b>, isn't it?") == "it's so, isn't it?"


def test_unclosed_quotes_take_linear_time():
    for piece in ("<a b=\"", "<a b='>\" ", "<a b=\">\" ", "<a b=\">\" c='>' ", "<a", "<a ", "<!", "<a b=\">'<a b='"):
        start = time.process_time()
        visible_text(piece * 50000 + "\"")
        assert time.process_time() - start < 5


def test_rows(spark):
    df = spark.createDataFrame([(1, "<p>a"), (1, "<p>a"), (None, None)], "page_id long, html string").selectExpr("*", "5 as text", "6 as n")
    assert sorted(map(tuple, extract_text(df).collect()), key=str) == [(1, 6, "a"), (1, 6, "a"), (None, 6, "")]
    assert extract_text(df.limit(0)).columns == ["page_id", "n", "text"]
