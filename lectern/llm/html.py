"""Main text of web pages by line-block distribution.

Markup is stripped to a list of lines (text blocks), and page furniture is left
out. The lengths of the text outside links are summed over a sliding window. The
article starts where these sums first surge and ends where they dive to nothing
and no surge follows; all text in between is kept, however short. Lines inside
an article or main element weigh more if it holds most of the text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, elements whose content is never text, and tags.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|math|iframe|object|textarea|select)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][\w:-]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.S | re.I)
#: Elements that are page furniture as a whole.
FURNITURE = {"head", "nav", "header", "footer", "aside", "form", "menu", "button", "dialog"}
#: An attribute and its value, or a quoted text that belongs to none.
ATTRIBUTE = re.compile(r"""(?<![^\s"'/])([^\s"'=<>/]++)\s*+=\s*+("[^"]*"|'[^']*'|[^\s"'>]++)|"[^"]*"|'[^']*'""")
#: Words in class, id or role that mark furniture, but for what a page says it has or has not, as in ``has-sidebar``.
FURNITURE_WORD = re.compile(
    r"""(?<![a-z])(?<!\bno[-_])(?<!\bhas[-_])(?<!\bwith[-_])"""
    r"""(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert"""
    r"""|popup|modal|nav\w*|menu\w*|breadcrumbs?|side-?bar|footer|masthead|toolbar|share|sharing|social|related|recommended"""
    r"""|newsletter|subscribe|signup|login|comments?|replies|disqus|pagination|complementary|contentinfo|search)(?![a-z])""", re.I)
ARTICLE = {"article", "main"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset",
                  "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main",
                  "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "ul"}
#: Elements whose start ends open ones of the same list or table, and what begins a list or table of its own.
ENDS_SIBLING = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
                "td": (("td", "th"), ("table", "tr")), "th": (("td", "th"), ("table", "tr")), "tr": (("tr",), ("table",)),
                "thead": (("thead", "tbody", "tfoot"), ("table",)), "tbody": (("thead", "tbody", "tfoot"), ("table",)),
                "tfoot": (("thead", "tbody", "tfoot"), ("table",))}
#: Lines in a window, and the part of the page's largest window sum that makes a surge.
WINDOW, SURGE = 3, 0.1
#: How much more a line counts inside the article or main element that holds most of the text.
WEIGHT = 4


class _Mark:
    """The page, or an element in it that looks like furniture, and what it holds."""

    def __init__(self, around: _Mark | None = None, by_word: bool = True):
        self.around, self.by_word = around, by_word
        self.size = self.own = 0  # characters outside links: all, and those in no mark within
        self.article = self.titled = self.framed = self.furniture = False


def _looks_like_furniture(attributes: str) -> bool:
    return any(a[1] and a[1].lower() in ("class", "id", "role") and FURNITURE_WORD.search(a[2]) for a in ATTRIBUTE.finditer(attributes))


class _Lines:
    """Lines of a page without its furniture: text, characters outside links, whether inside an article."""

    def __init__(self, html: str):
        self.found: list[tuple[str, int, bool, _Mark]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.mark = _Mark()  # the innermost one
        marks = [self.mark]
        self.stack: list[tuple[str, _Mark]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(lambda: [-1])  # of open elements in the stack, by name
        self.article = self.link = at = 0
        for m in TOKEN.finditer(html):
            self._text(html[at:m.start()])
            at = m.end()
            name = (m[3] or "").lower()
            if not name or name in VOID:
                if name in ("br", "hr"):
                    self._end()
                if name == "hr":
                    self._close(self.places["p"][-1])
                continue
            if name not in INLINE:
                self._end()
            if m[2]:
                self._close(self.places[name][-1])  # elements left open end with the one around them
                continue
            if name in ENDS_PARAGRAPH:
                self._close(self.places["p"][-1])
            if name in ENDS_SIBLING:
                siblings, shields = ENDS_SIBLING[name]
                sibling = max(self.places[s][-1] for s in siblings)
                if sibling > max(self.places[s][-1] for s in shields):
                    self._close(sibling)
            self.places[name].append(len(self.stack))
            self.stack.append((name, self.mark))
            if name in FURNITURE or name not in ("html", "body", *ARTICLE) and _looks_like_furniture(m[4]):
                self.mark = _Mark(self.mark, name not in FURNITURE or name == "form")
                marks.append(self.mark)
            mark = self.mark
            mark.article |= name == "article"
            mark.titled |= name in ("article", "h1")
            mark.framed |= name == "main" or name == "h1" and mark.article and mark.by_word
            self.article, self.link = self.article + (name in ARTICLE), self.link + (name == "a")
        self._text(html[at:])
        self._end()
        _judge(marks)
        self.lines = [(text, size, inside) for text, size, inside, mark in self.found if not mark.furniture]

    def _close(self, place: int) -> None:
        """End the open element at ``place`` in the stack and all inside it; -1 stands for none."""
        while -1 < place < len(self.stack):
            name, self.mark = self.stack.pop()
            self.places[name].pop()
            self.article, self.link = self.article - (name in ARTICLE), self.link - (name == "a")

    def _text(self, text: str) -> None:
        if text:
            self.parts.append(text)
            self.linked += len(text) * (self.link > 0)

    def _end(self) -> None:
        if self.parts:
            raw = "".join(self.parts)
            text = " ".join(unescape(raw).split())
            if text:
                size = len(text) * (self.linked * 2 < len(raw))
                self.mark.own += size
                self.found.append((text, size, self.article > 0, self.mark))
            self.parts, self.linked = [], 0


def _judge(marks: list[_Mark]) -> None:
    """Tell furniture from elements that look like it but frame the page; outer ones come first.

    A frame holds the main element, a titled article or most of the text. Long
    comments hold most of it too, but leave a title and its story outside.
    """
    for mark in reversed(marks):
        mark.size += mark.own
        if mark.around:
            mark.around.framed |= mark.framed
            mark.around.size += mark.size * (mark.by_word or mark.framed)
    for mark in marks[1:]:
        around = mark.around
        large = mark.by_word and mark.size * 2 > marks[0].size and not (around.titled and around.own * 4 > mark.size)
        mark.furniture = around.furniture or not (mark.framed or large)


def _stretches(sizes: list[int], inside: list[bool]) -> list[tuple[int, int, int]]:
    """``first, last, peak`` of each stretch of text: its lines and its largest window sum.

    A stretch ends at a dive, and where an article element begins or ends.
    """
    found: list[tuple[int, int, int]] = []
    for i, size in enumerate(sizes):
        if size:
            first, last, peak = found[-1] if found else (i, i, 0)
            if i - last > WINDOW or inside[i] != inside[last]:  # a whole window without text is a dive
                first, peak = i, 0
            elif found:
                found.pop()
            found.append((first, i, max(peak, sum(sizes[max(first, i - WINDOW + 1):i + 1]))))
    return found


def main_text(html: str) -> str:
    """The article of a page: character references decoded, white space collapsed, blocks joined by a space."""
    lines = _Lines(html).lines
    # Article elements that hold less than half of the text are teasers or cards, and count like any other.
    marked = sum(size for _, size, inside in lines if inside) * 2 >= sum(size for _, size, _ in lines)
    inside = [marked and line[2] for line in lines]
    # Inside a marked article links are text as well.
    sizes = [len(line[0]) * WEIGHT if own else line[1] for line, own in zip(lines, inside, strict=True)]
    stretches = _stretches(sizes, inside)
    least = max((peak for *_, peak in stretches), default=0) * SURGE
    surges = [(first, last) for first, last, peak in stretches if peak >= least]
    return " ".join(text for text, *_ in lines[surges[0][0]:surges[-1][1] + 1]) if surges else ""


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id, text``: the main text of each page, one row per row of ``pages``.

    A null or empty page, or one without an article, gives an empty text.
    Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(h.as_py() or "") for h in batch.column(1)), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["id", "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html")).mapInArrow(run, f"id {kind}, text string")
