"""Visible text of web pages, laid out as a browser would show it.

A page becomes a tree, with the tags that HTML lets authors leave out put back.
Elements that aren't shown are skipped. Blocks stand on lines of their own,
paragraphs and headings apart from others, list items are marked and indented,
and table cells are aligned in columns.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.frames import map_slices, table

MARKUP = re.compile(r"<!--|<[!?]|<(/?)([A-Za-z][^\s/>]{0,99})")
# A tag up to its end or into its next quoted value. Only a quote that follows "=" opens one.
UNQUOTED = re.compile(r"""(?:[^=>]++|=\s*+(?!["'])[^\s>]*+)*+(?:=\s*+(["']))?""")
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
STYLE_PART = re.compile(r"([^{}]*)([{}]|\Z)")
DISPLAY = re.compile(r"(?:^|[;\s])display\s*:\s*([a-z-]+)")
MEDIA_FEATURE = re.compile(r"\(([^()]*)\)")
WIDTH_LIMIT = re.compile(r"\s*(min|max)-width\s*:\s*(\d{1,6}(?:\.\d{1,6})?)(px|r?em)\s*")
SCREEN_WIDTH = 1280  # pixels of the screen that pages are laid out for
SPACES = re.compile(r"[ \t\r\n\f]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title iframe noembed noframes xmp".split())
HIDDEN = set("head script style template noscript iframe object datalist title noembed noframes audio video canvas svg".split())
BLOCK = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary table ul caption".split())
APART = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
# An opening tag ends the open elements of the second set, up to the first of the third.
IMPLIED_ENDS = {
    "li": ({"li", "p"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr", "td", "th"}, {"table"}),
    **{t: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"}) for t in ("thead", "tbody", "tfoot")},
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    **{t: ({"p"}, {"td", "th", "li", "table", "button"}) for t in BLOCK - {"li", "dt", "dd", "option", "optgroup", "html", "body", "caption", "legend", "summary"}},
    "body": ({"head"}, {"html"}),
}
IMPLIED_PARENTS = {"td": ("tr", {"tr"}), "th": ("tr", {"tr"}), "tr": ("table", {"table", "thead", "tbody", "tfoot"}), "li": ("ul", {"ul", "ol", "menu"})}
MOST_NESTED = 20  # tables inside tables deeper than this are laid out as plain blocks


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def attributes(raw: str) -> dict[str, str]:
    return {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(raw)} if raw.strip(" /\t\n") else {}


def self_closed(raw: str) -> bool:
    """Whether a tag ends in a slash that isn't part of an unquoted value."""
    return raw.endswith("/") and all(m.end() < len(raw) for m in ATTRIBUTE.finditer(raw))


def on_screen(media: str) -> bool:
    """Whether one of the comma-separated media queries holds for a screen of the usual width."""

    def holds(query: str) -> bool:
        if set(MEDIA_FEATURE.sub(" ", query).split()) - {"all", "screen", "only", "and"}:
            return False
        limits = [WIDTH_LIMIT.fullmatch(f) for f in MEDIA_FEATURE.findall(query)]
        pixels = [m and float(m[2]) * (1 if m[3] == "px" else 16) for m in limits]
        return all(m and (n <= SCREEN_WIDTH if m[1] == "min" else n >= SCREEN_WIDTH) for m, n in zip(limits, pixels))

    return any(holds(q) for q in media.lower().split(","))


def read_styles(sheet: str, hidden: set[str]) -> None:
    """Bring ``hidden`` up to date with a style sheet's rules for screens; of rules for one selector the last counts."""
    blocks, names = [True], ""
    for text, mark in STYLE_PART.findall(COMMENT.sub(" ", sheet.lower())):
        if mark == "{":
            names = text.rpartition(";")[2].strip()
            kind, _, rest = names.partition(" ")
            applies = on_screen(rest) if kind == "@media" else kind in ("@supports", "@layer") or not kind.startswith("@")
            blocks.append(blocks[-1] and applies)
            continue
        if names and blocks[-1] and (display := DISPLAY.findall(text)):
            simple = {s.strip() for s in names.split(",") if re.fullmatch(r"\s*[.#]?[\w-]+\s*", s)}
            hidden.difference_update(simple)
            hidden.update(simple if display[-1] == "none" else ())
        names = ""
        if len(blocks) > 1:
            blocks.pop()


def tag_end(page: str, at: int, astray: set[int]) -> int:
    """Where the ``>`` of a tag is whose name ends at ``at``; some ``>`` must follow.

    If quotes that are never closed leave none, it is the next one. ``astray``
    keeps the values behind which a search found no end, for later tags of the
    page not to search there again.
    """
    name_end, values = at, []
    while True:
        m = UNQUOTED.match(page, at)
        at = m.end()
        if not m[1] and at < len(page):
            return at
        if not m[1] or at in astray:
            break
        values.append(at)
        at = page.find(m[1], at) + 1
        if not at:
            break
    astray.update(values)
    return page.find(">", name_end)


def parse(page: str) -> tuple[Element, set[str]]:
    """The page's tree, and the selectors (tag, .class, #id) that its style sheets hide."""
    root = Element("html")
    stack, hidden, at = [root], set(), 0
    look, last, astray = 0, page.rfind(">"), set()
    depths: dict[str, list[int]] = defaultdict(list)  # by tag, where its open elements are in the stack

    def add(text: str) -> None:
        if text:
            stack[-1].children.append(text)

    def push(element: Element) -> None:
        stack[-1].children.append(element)
        depths[element.tag].append(len(stack))
        stack.append(element)

    def innermost(tags: set[str]) -> int:
        return max((depths[t][-1] for t in tags if depths[t]), default=0)

    def cut(depth: int) -> None:
        for element in stack[depth:]:
            depths[element.tag].pop()
        del stack[depth:]

    def close(tags: set[str], limits: set[str]) -> None:
        limit = innermost(limits)
        while (depth := innermost(tags)) > limit:
            cut(depth)

    while m := MARKUP.search(page, max(at, look)):
        look = m.start() + 1
        if m[0] == "<!--":
            end = page.find("-->", m.end())
            end = len(page) if end < 0 else end + 2
        elif m.end() > last:
            continue
        else:
            end = tag_end(page, m.end(), astray) if m[2] else page.find(">", m.end())
        add(html.unescape(page[at : m.start()]))
        at = end + 1
        tag = (m[2] or "").lower()
        if not tag or tag == "html":
            continue
        if m[1]:
            if depths[tag]:
                cut(depths[tag][-1])
            continue
        if tag in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[tag])
        if tag in IMPLIED_PARENTS and stack[-1].tag not in IMPLIED_PARENTS[tag][1]:
            parent = IMPLIED_PARENTS[tag][0]
            if tag in ("td", "th") and stack[-1].tag not in ("table", "thead", "tbody", "tfoot"):
                push(Element("table"))
            push(Element(parent))
        raw = page[m.end() : end]
        element = Element(tag, attributes(raw))
        if (tag == "svg" or depths["svg"]) and self_closed(raw):
            stack[-1].children.append(element)
        elif tag in RAW:
            stack[-1].children.append(element)
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
            inside = page[at : end.start() if end else len(page)]
            at = end.end() if end else len(page)
            if tag == "style":
                if on_screen(element.attributes.get("media", "")):
                    read_styles(inside, hidden)
            elif tag == "textarea":
                element.children.append(html.unescape(inside))
        elif tag in VOID:
            stack[-1].children.append(element)
        else:
            push(element)
    add(html.unescape(page[at:]))
    return root, hidden


class Page:
    """Lines of text, with the white space between blocks settled as text arrives."""

    def __init__(self):
        self.lines: list[str] = []
        self.line = ""
        self.gap = 0  # blank lines owed before the next text
        self.indent: list[str] = []
        self.mark = ""

    def text(self, text: str) -> None:
        text = SPACES.sub(" ", text)
        if not self.line or self.line[-1] == " ":
            text = text.lstrip(" ")
        if text:
            if not self.line:
                self.start()
            self.line += text

    def start(self) -> None:
        if self.lines:
            self.lines += [""] * self.gap
        self.gap = 0
        self.line = "".join(self.indent[:-1]) + self.mark if self.mark else "".join(self.indent)
        self.mark = ""

    def end(self, gap: int = 0) -> None:
        if self.line.strip():
            self.lines.append(self.line.rstrip(" "))
        self.line = ""
        self.gap = max(self.gap, gap)

    def exact(self, lines: list[str]) -> None:
        for line in lines:
            self.end()
            self.start()
            self.lines.append((self.line + line).rstrip())
            self.line = ""


def shown(e: Element, hidden: set[str], visible: bool) -> tuple[bool, bool]:
    """Whether the element takes part in the layout, and whether its own text is visible."""
    a = e.attributes
    if e.tag in HIDDEN:
        return False, False
    if not a and not hidden:
        return True, visible
    style = a.get("style", "").lower()
    names = {e.tag, "#" + a.get("id", "").lower(), *("." + c.lower() for c in a.get("class", "").split())}
    off = "hidden" in a or re.search(r"display\s*:\s*none", style) or names & hidden
    if m := re.search(r"visibility\s*:\s*(\w+)", style):
        visible = m[1] == "visible"
    return not off and not (e.tag == "input" and a.get("type", "").lower() == "hidden"), visible


def render(root: Element, hidden: set[str], nested: int = 0, visible: bool = True) -> list[str]:
    page, numbers = Page(), []
    todo: list[tuple[str, Element | str, bool]] = [("open", c, visible) for c in reversed(root.children)]
    while todo:
        step, e, visible = todo.pop()
        if isinstance(e, str):
            if visible:
                page.text(e)
            continue
        if step == "open":
            there, visible = shown(e, hidden, visible)
            if not there:
                continue
            if e.tag == "br":
                if page.line:
                    page.end()
                else:
                    page.gap = max(page.gap, 1)
                continue
            if e.tag == "input":
                if visible and e.attributes.get("type", "").lower() in ("submit", "button", "reset"):
                    page.text(e.attributes.get("value", ""))
                continue
            inside = any(i for i in numbers)
            if e.tag in BLOCK:
                page.end(int(e.tag in APART and not (inside and e.tag in ("ul", "ol", "p"))))
            if e.tag == "pre":
                page.exact(plain(e, hidden, visible).strip("\n").split("\n"))
                page.end(1)
                continue
            if e.tag == "table" and nested < MOST_NESTED:
                page.exact(aligned(e, hidden, nested + 1, visible))
                page.end(1)
                continue
            if e.tag in ("ul", "ol", "menu"):
                numbers.append([e.tag == "ol", 0])
                page.indent.append("  ")
            elif e.tag == "li" and numbers:
                numbers[-1][1] += 1
                page.mark = f"{numbers[-1][1]}. " if numbers[-1][0] else "- "
            todo.append(("close", e, visible))
            children = e.children
            if e.tag == "details" and "open" not in e.attributes:
                children = [c for c in children if isinstance(c, Element) and c.tag == "summary"]
            todo += [("open", c, visible) for c in reversed(children)]
        else:
            if e.tag in ("td", "th"):
                page.text(" ")
            if e.tag in ("ul", "ol", "menu"):
                numbers.pop()
                page.indent.pop()
            if e.tag in BLOCK or e.tag == "tr":
                page.end(int(e.tag in APART and not (numbers and e.tag in ("ul", "ol", "p"))))
            if e.tag == "li":
                page.mark = ""
    page.end()
    return page.lines


def plain(e: Element, hidden: set[str], visible: bool) -> str:
    """Text of an element with its own white space."""
    out, todo = [], [(c, visible) for c in reversed(e.children)]
    while todo:
        c, visible = todo.pop()
        if isinstance(c, str):
            out.append(c if visible else "")
        else:
            there, visible = shown(c, hidden, visible)
            if c.tag == "br":
                out.append("\n")
            todo += [(x, visible) for x in reversed(c.children)] if there else []
    return "".join(out)


def spanned(cell: Element, way: str, most: int) -> int:
    """How many columns or rows a table cell covers."""
    n = cell.attributes.get(way, "1")
    return max(1, min(int(n), most)) if n.isdecimal() and n.isascii() and len(n) < 9 else 1


def aligned(e: Element, hidden: set[str], nested: int, visible: bool) -> list[str]:
    """A table's caption, and its rows with the cells of each column below one another."""
    before, rows, todo = [], [], [(c, visible) for c in reversed(e.children)]
    covered: dict[int, int] = {}  # columns that cells of earlier rows reach into, and for how many rows
    while todo:
        c, see = todo.pop()
        if isinstance(c, str):
            before += [SPACES.sub(" ", c).strip()] if c.strip() and see else []
            continue
        there, see = shown(c, hidden, see)
        if not there:
            continue
        if c.tag in ("thead", "tbody", "tfoot", "form"):
            todo += [(x, see) for x in reversed(c.children)]
        elif c.tag == "tr":
            row = []
            for cell in c.children:
                if isinstance(cell, str):
                    row += [[SPACES.sub(" ", cell).strip()]] if cell.strip() and see else []
                    continue
                there, look = shown(cell, hidden, see)
                if there:
                    while covered.get(len(row)):
                        row.append([])
                    wide, high = spanned(cell, "colspan", 50), spanned(cell, "rowspan", 65534)
                    covered |= {len(row) + i: high for i in range(wide) if high > 1}
                    row += [render(cell, hidden, nested, look)] + [[]] * (wide - 1)
            covered = {column: high - 1 for column, high in covered.items() if high > 1}
            rows.append(row)
        else:
            before += render(Element("div", children=[c]), hidden, nested, see)
    widths: list[int] = []
    for row in rows:
        for i, cell in enumerate(row):
            widths += [0] * (i + 1 - len(widths))
            widths[i] = max(widths[i], *map(len, cell), 0) if cell else widths[i]
    # a wide cell stands alone rather than push every row's padding out
    widths = [min(w, 60) for w in widths]
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            before.append("  ".join((cell[k] if k < len(cell) else "").ljust(w) for cell, w in zip(row, widths)).rstrip())
    return before


def visible_text(page: str) -> str:
    return "\n".join(render(*parse(page)))


def extract_text(pages: DataFrame, source: str = "html", out: str = "text") -> DataFrame:
    """Replaces the column ``source`` by ``out``, the visible text of each page.

    A null or empty page gives an empty text. Markup that is never closed hides
    no text but for comments, scripts and styles. A column that has the name
    ``out`` already is replaced; all others pass unchanged.
    """
    kept = [c for c in pages.columns if c not in (source, out)]
    schema = pages.select(*kept).schema.add(out, "string")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [visible_text(p or "") for p in batch.column(source).to_pylist()]
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, out])

    return map_slices(pages.select(*kept, source), source, run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(table(spark, folder, "pages"))
