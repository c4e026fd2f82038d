"""Visible text of web pages, laid out like the page: paragraphs, lists and aligned tables."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import zip_longest

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Never shown, whatever their attributes say.
UNSEEN = set(
    "head script style template noscript title iframe object audio video canvas datalist noframes".split()
)
#: Parts of drawings and formulas that aren't displayed.
UNSEEN_IN = {
    "svg": set("defs metadata desc symbol clippath mask pattern marker lineargradient radialgradient filter".split()),
    "math": set("annotation annotation-xml mphantom".split()),
}
#: Elements of drawings and formulas that hold ordinary text or HTML.
HOLDS_TEXT = set("text foreignobject mi mn mo ms mtext".split())
#: Parts of these stand above, below or beside each other.
STACKED = set("mfrac msub msup msubsup munder mover munderover mroot mmultiscripts mtable mtr".split())
#: HTML that ends a drawing or formula in which it can't stand.
BREAKS_OUT = set(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta "
    "nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
#: Blocks with an empty line around them, and blocks that only begin a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol menu dl table pre blockquote figure fieldset".split())
BLOCKS = SPACED | set(
    "html body div section article aside header footer nav main address form figcaption details summary dialog "
    "center legend hr search hgroup dt dd".split()
)
#: A start tag ends these open elements, unless one of the boundaries stands between them.
ENDS = {
    **{tag: ({"p"}, {"td", "th", "table", "caption", "button"}) for tag in BLOCKS - {"html", "body"}},
    "li": ({"li", "p"}, {"ul", "ol", "menu", "table", "td", "th"}),
    "dt": ({"dt", "dd", "p"}, {"dl", "table", "td", "th"}),
    "dd": ({"dt", "dd", "p"}, {"dl", "table", "td", "th"}),
    "td": ({"td", "th", "caption"}, {"table"}),
    "th": ({"td", "th", "caption"}, {"table"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    **{tag: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}) for tag in ("thead", "tbody", "tfoot")},
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
#: Columns wider than this aren't filled up with spaces.
WIDEST = 60
_SPACE = re.compile(r"[ \t\n\r\f]+")
_NONE = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.I)


class Flow:
    """Lines of a page, a list item or a table cell."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def write(self, text: str, as_is: bool) -> None:
        if as_is:
            first, *rest = text.replace("\r\n", "\n").split("\n")
            self.line.append(first)
            for more in rest:
                self.end_line(keep_empty=True)
                self.line.append(more)
            return
        text = _SPACE.sub(" ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self.line.append(text)

    def end_line(self, keep_empty: bool = False) -> None:
        line = "".join(self.line).rstrip(" ")
        self.line = []
        if line or keep_empty:
            self.add([line])

    def add(self, lines: list[str]) -> None:
        if lines and self.gap and self.lines:
            self.lines.append("")
        self.gap = self.gap and not lines
        self.lines += lines

    def block(self, spaced: bool) -> None:
        self.end_line()
        self.gap |= spaced


class Table:
    """Rows of cells; cells that span further rows or columns leave empty ones there."""

    def __init__(self) -> None:
        self.rows: list[list[list[str]]] = []
        self.reserved: Counter[int] = Counter()

    def begin_row(self) -> None:
        self.rows.append([])

    def add(self, lines: list[str], columns: int, rows: int) -> None:
        row = self.rows[-1]
        while self.reserved[len(row)] > 0:
            self.reserved[len(row)] -= 1
            row.append([])
        for at in range(columns):
            self.reserved[len(row)] = rows - 1
            row.append([] if at else lines)

    def lines(self) -> list[str]:
        widths: Counter[int] = Counter()
        # Columns that are empty in all rows come from cells wider than the table.
        used = sorted({at for row in self.rows for at, cell in enumerate(row) if any(cell)})
        for row in self.rows:
            for at, cell in enumerate(row):
                widths[at] = max(widths[at], *(len(x) for x in cell if len(x) <= WIDEST), 0)
        return [
            "  ".join(text.ljust(widths[at]) for at, text in zip(used, line)).rstrip(" ")
            for row in self.rows
            for line in zip_longest(*(row[at] for at in used if at < len(row)), fillvalue="")
        ]


class PageText(HTMLParser):
    """Keeps the tree's open elements and writes visible text as they open and close."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # tag, never shown, visible, what the element itself needs when it ends
        self.open: list[tuple[str, bool, bool, object]] = [("", False, True, None)]
        # for each open element: svg or math, or what holds text in them, or nothing outside of them
        self.within = [""]
        self.count: Counter[str] = Counter()
        self.flows = [Flow()]
        self.tables: list[Table] = []
        self.lists: list[int | None] = []

    def render(self, html: str) -> str:
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._end()
        self.flows[0].end_line()
        return "\n".join(self.flows[0].lines)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in BREAKS_OUT and self.within[-1] in ("svg", "math"):
            self._end()
        within = self.within[-1]
        ended, until = ENDS.get(tag, (set(), set()))
        if any(self.count[t] for t in ended):
            self._close_implied(ended, until)
        if tag in ("td", "th") and self.tables and self.open[-1][0] != "tr":
            self.handle_starttag("tr", [])
        values = dict(attrs)
        style = values.get("style") or ""
        _, gone, visible, _ = self.open[-1]
        gone = gone or tag in UNSEEN or "hidden" in values or bool(_NONE.search(style))
        gone |= tag == "dialog" and "open" not in values or tag in UNSEEN_IN.get(within, ())
        if not gone and (within == "svg" and tag == "text" or self.open[-1][0] in STACKED):
            self.flows[-1].write(" ", False)
        if said := _VISIBILITY.search(style):
            visible = said[1].lower() == "visible"
        if tag in VOID:
            if not gone and tag in ("br", "hr"):
                self.flows[-1].end_line(keep_empty=tag == "br" and bool(self.flows[-1].line))
            return
        self.count[tag] += 1
        self.within.append(tag if tag in ("svg", "math") or within and tag in HOLDS_TEXT else within)
        self.open.append((tag, gone, visible, None if gone else self._begin(tag, values)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # A slash closes nothing in HTML, but it does in drawings and formulas.
        if self.open[-1][0] == tag and (self.within[-1] not in ("", "foreignobject") or tag == "foreignobject"):
            self._end()

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        if not self.count[tag]:
            return
        # An end tag doesn't reach out of a table's cell, but a table's own parts end the cell.
        if tag not in ("table", "tr", "td", "th", "thead", "tbody", "tfoot", "body", "html"):
            inner = next(t for t, *_ in reversed(self.open) if t in (tag, "td", "th", "table"))
            if inner != tag:
                return
        while self._end() != tag:
            pass

    def handle_data(self, data: str) -> None:
        _, gone, visible, _ = self.open[-1]
        if visible and not gone and self.within[-1] != "svg":
            self.flows[-1].write(data, self.count["pre"] > 0 or self.count["textarea"] > 0)

    def _close_implied(self, ended: set[str], until: set[str]) -> None:
        last = 0
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in until or self.within[at] == "foreignobject" != self.within[at - 1]:
                break
            if self.open[at][0] in ended:
                last = at
        while last and len(self.open) > last:
            self._end()

    def _begin(self, tag: str, values: dict[str, str | None]) -> object:
        if tag in BLOCKS:
            # Lists within lists follow their item's text directly.
            self.flows[-1].block(tag in SPACED and not (tag in ("ul", "ol", "menu") and self.lists))
        if tag in ("ul", "ol", "menu"):
            self.lists.append(_number(values.get("start"), 1, 10**9) if tag == "ol" else None)
            return "list"
        if tag == "table":
            self.tables.append(Table())
            return "table"
        if tag == "tr" and self.tables:
            self.tables[-1].begin_row()
        if tag in ("td", "th") and self.tables:
            self.flows.append(Flow())
            return _number(values.get("colspan"), 1, 1000), _number(values.get("rowspan"), 1, 65534)
        if tag == "li":
            self.flows[-1].end_line()
            self.flows.append(Flow())
            number = self.lists[-1] if self.lists else None
            if number is not None:
                self.lists[-1] = number + 1
            return "- " if number is None else f"{number}. "
        return None

    def _end(self) -> str:
        tag, gone, _, own = self.open.pop()
        self.within.pop()
        self.count[tag] -= 1
        if gone:
            return tag
        if own == "list":
            self.lists.pop()
        elif own == "table":
            self.flows[-1].end_line()
            self.flows[-1].add(self.tables.pop().lines())
        elif own is not None:
            inner = self.flows.pop()
            inner.end_line()
            if tag == "li":
                self.flows[-1].add([(own if not i else " " * len(own)) + x for i, x in enumerate(inner.lines)])
            else:
                self.tables[-1].add(inner.lines, *own)
        if tag in BLOCKS:
            self.flows[-1].block(tag in SPACED and not (tag in ("ul", "ol", "menu") and self.lists))
        return tag


def _number(text: str | None, otherwise: int, most: int) -> int:
    digits = re.match(r"\s*(\d{1,9})", text or "")
    return min(max(int(digits[1]), 1), most) if digits else otherwise


def visible_text(html: Column) -> Column:
    """The text a reader of the page sees, in lines.

    Missing tags are implied as browsers do: a block ends an open paragraph, an
    item the one before it, a cell stands in a row. Elements with ``hidden``,
    ``display: none`` or ``visibility: hidden`` of their own or around them are
    left out, as are scripts, styles and the head; style sheets aren't read.
    Formulas and the labels of drawings are text too, with a space between labels
    and between the parts of fractions, powers and the like.
    Paragraphs, lists and tables have an empty line around them, items a dash or
    number, and a table's cells begin in the same column. White space is kept in
    ``pre`` only. Null and empty pages give an empty text; text without tags is
    a page too.
    """

    @F.pandas_udf("string")
    def render(pages: pd.Series) -> pd.Series:
        return pd.Series([PageText().render(p or "") for p in pages], dtype=object)

    return render(html)
