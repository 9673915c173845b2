"""Main text of web pages by line-block distribution.

A page is stripped to lines: one per text block, empty ones where markup that
never holds an article stood (menus, adverts, forms, comments and so on). Text
lengths are summed over a sliding window of lines. A region starts where the
sum surges from zero and ends where it dives back to zero. The page's main text
is in the regions inside its article element. Without one, it runs from the
first to the last region with dense text, and on to regions beside these in the
same container; regions that are mostly links are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3  # lines summed; so many empty lines separate regions
DENSE = 0.2  # without an article element: least share of the longest region's text

# Elements that hold no article text, whatever is in them.
DROPPED = frozenset({
    "aside", "audio", "button", "canvas", "dialog", "footer", "form", "iframe", "menu", "nav", "noscript", "object",
    "script", "select", "style", "svg", "template", "textarea", "title", "video",
})
# Inline elements do not end a block.
INLINE = frozenset({
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
})
VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"})
# Elements that hold text but do not set it apart from what stands beside them.
TEXTUAL = frozenset({"blockquote", "dd", "dl", "dt", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ol", "p", "pre", "ul"})
TABLE = frozenset({"caption", "table", "tbody", "td", "tfoot", "th", "thead", "tr"})
# Block elements that may stand in a paragraph without ending it.
IN_PARAGRAPH = frozenset({
    "audio", "button", "canvas", "iframe", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title", "video",
})
# Start tags that end an open element without its end tag: the elements that they end, and those that shield it.
_ROWS = frozenset({"table", "template"})
ENDS = {
    "li": ({"li"}, frozenset({"ul", "ol", "menu"})), "dt": ({"dt", "dd"}, frozenset({"dl"})), "dd": ({"dt", "dd"}, frozenset({"dl"})),
    "td": ({"td", "th"}, _ROWS), "th": ({"td", "th"}, _ROWS), "tr": ({"tr"}, _ROWS),
    **dict.fromkeys(("tbody", "tfoot", "thead"), ({"tbody", "tfoot", "thead"}, _ROWS)),
}
SHIELDS = frozenset({"button", "caption", "object", "table", "td", "template", "th"})
# Words in class, id or role that mark a container as no part of the article.
_MARKS = (r"ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|nav\w*|newsletter|notice|"
          r"popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget")
_ASIDE = re.compile(rf"(?:^|[\s_-])(?:{_MARKS})(?:$|[\s_-])", re.I)
# An id often repeats a title, as in related-work: it marks a container only if all its words are such words or these.
_LAYOUT = (r"area|articles|bar|block|bottom|box|container|content|div|form|google|gpt|inner|left|links?|list|main|outer|page|post|posts|"
           r"primary|right|secondary|section|site|slot|thread|top|unit|wrap|wrapper|\d+")
_ASIDE_ID = re.compile(rf"(?:(?:{_MARKS}|{_LAYOUT})(?:[\s_-]+|$))+", re.I)
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})


def _marked(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether class, role or id tell that an element is no part of the article; the id of a heading never does."""
    values = {k: v.strip() for k, v in attrs if v and k in ("class", "id", "role")}
    name = values.pop("id", "")
    by_id = tag not in HEADINGS and _ASIDE.search(name) and _ASIDE_ID.fullmatch(name)
    return bool(by_id or _ASIDE.search(" ".join(values.values())))


@dataclass
class Line:
    text: str
    linked: int = 0  # characters inside links
    article: bool = False
    box: int = 0  # the container that the block stands in


@dataclass
class _Block:
    parts: list[str] = field(default_factory=list)
    linked: int = 0


class _Lines(HTMLParser):
    """Collects a page's lines. ``rescue``: a marked container is read after all from the first article element in it."""

    def __init__(self, rescue: bool = False) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.block = _Block()
        self.open: list[tuple[str, int]] = [("", 0)]  # open elements and the container that their text stands in
        self.counts: Counter[str] = Counter()  # of the open elements, by name
        self.dropped = 0  # position of the dropped element among the open ones
        self.articles = self.links = self.boxes = 0
        self.rescue, self.found, self.hidden = rescue, False, False

    def end_block(self) -> None:
        text = " ".join("".join(self.block.parts).split())
        if text:
            self.lines.append(Line(text, self.block.linked, self.articles > 0, self.open[-1][1]))
        self.block = _Block()

    def gap(self) -> None:
        self.end_block()
        self.lines += [Line("")] * WINDOW

    def close_element(self, tags: set[str], shields: frozenset[str]) -> None:
        """Ends the innermost open element named in ``tags``, and all in it, unless a shielding element stands between."""
        if not any(self.counts[t] for t in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.open[i][0]
            if tag in tags:
                if not self.dropped and tag not in INLINE:
                    self.end_block()
                self.articles -= sum(t in ("article", "main") for t, _ in self.open[i:self.dropped or None])
                self.counts.subtract(t for t, _ in self.open[i:])
                del self.open[i:]
                if i <= self.dropped:
                    self.dropped = 0
                return
            if tag in shields or tags <= INLINE and tag not in INLINE:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ENDS:
            self.close_element(*ENDS[tag])
        if tag not in INLINE and tag not in VOID and tag not in IN_PARAGRAPH or tag == "hr":
            self.close_element({"p"}, SHIELDS)
        article = tag in ("article", "main")
        marked = tag not in VOID and tag not in ("html", "body") and _marked(tag, attrs)
        if article and (self.dropped or marked) and not self.found and not any(t in DROPPED for t, _ in self.open[self.dropped:]):
            self.hidden = True
            if self.rescue:
                self.dropped, marked = 0, False
        if not self.dropped:
            if tag in DROPPED or marked or tag == "header" and not self.articles:
                if tag in INLINE:
                    self.block.parts.append(" ")
                else:
                    self.gap()
                self.dropped = len(self.open)
            elif tag == "br":
                self.block.parts.append("\n")
            elif tag == "a":
                self.links = 1
            elif tag not in INLINE:
                self.end_block()
                self.articles += article
                self.found |= article
        if tag not in VOID:
            self.boxes += 1
            self.counts[tag] += 1
            self.open.append((tag, self.open[-1][1] if tag in INLINE or tag in TEXTUAL else self.boxes))

    def handle_endtag(self, tag: str) -> None:
        if not self.dropped:
            if tag == "a":
                self.links = 0
            elif tag not in INLINE:
                self.end_block()
        self.close_element({tag}, _ROWS if tag in TABLE else SHIELDS)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag == "svg":  # elsewhere in HTML, a slash closes nothing
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.block.parts.append(data)
            self.block.linked += len(data) * self.links


def page_lines(html: str) -> list[Line]:
    """The lines of a page: text blocks in page order, and empty lines where other content was cut out."""
    for rescue in (False, True):
        parser = _Lines(rescue)
        parser.feed(html)
        parser.close()
        parser.end_block()
        if parser.found or not parser.hidden:
            break
    return parser.lines


def regions(lengths: list[int], window: int = WINDOW) -> list[tuple[int, int]]:
    """(surge, dive) line ranges, end exclusive, between which every window of lines holds text."""
    found, start, total = [], None, 0
    for i, n in enumerate([*lengths, *[0] * window]):
        total += n - (lengths[i - window] if i >= window else 0)
        if total and start is None:
            start = i
        elif not total and start is not None:
            found.append((start, i - window + 1))
            start = None
    return found


def main_text(html: str | None) -> str:
    """The main text of one page, blocks joined by a line feed; empty for null, empty and textless pages."""
    lines = page_lines(html or "")
    spans = regions([len(x.text) for x in lines])
    if any(x.article for x in lines):
        kept = [x for a, b in spans for x in lines[a:b] if x.article]
    else:
        size = {(a, b): sum(len(x.text) for x in lines[a:b]) for a, b in spans}
        plain = [s for s, n in size.items() if 2 * sum(x.linked for x in lines[slice(*s)]) <= n]
        longest = max((size[s] for s in plain), default=0)
        dense = [i for i, s in enumerate(plain) if size[s] >= DENSE * longest]
        first, last = (dense[0], dense[-1]) if dense else (0, -1)
        while first > 0 and lines[plain[first - 1][1] - 1].box == lines[plain[first][0]].box:
            first -= 1
        while 0 <= last < len(plain) - 1 and lines[plain[last][1] - 1].box == lines[plain[last + 1][0]].box:
            last += 1
        kept = [x for s in plain[first:last + 1] for x in lines[slice(*s)]]
    return "\n".join(x.text for x in kept if x.text)


def extract_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with ``out``: the main text of each whole page. Other columns are kept; ``out`` is replaced if it exists."""

    @F.arrow_udf("string")
    def text(bodies: pa.Array) -> pa.Array:
        return pa.array([main_text(b.as_py()) for b in bodies], pa.string())

    return pages.withColumn(out, text(F.col(html)))
