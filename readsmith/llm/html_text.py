"""Render web pages as plain text, laid out as a reader sees them.

A tree builder reads the tags with the implied ones of HTML (an open paragraph ends
where a block begins, a list item where the next begins, and so on) and leaves out what a
browser does not show.  Elements are rendered when they close: blocks stand
on lines of their own, paragraphs apart, list items get their bullet or number, and the
cells of a table are aligned in columns.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from readsmith.llm.words import slices

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++[^\s/>=][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+))?)*+)[\s/]*+>""")
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text a browser with scripts does not show.
UNSEEN = frozenset("head title script style template noscript iframe object audio video canvas datalist noembed noframes".split())
#: Elements whose content is text up to their end tag.
RAW = frozenset("script style title textarea iframe noscript noembed noframes xmp".split())
_RAW_END = {name: re.compile(f"</(?ai:{name})") for name in RAW}
IN_HEAD = frozenset("head title meta link base style script template noscript html".split())
#: Blocks and the empty lines they keep from their neighbours.
BLOCKS = dict.fromkeys("address article aside body center dd details dialog div dt fieldset figcaption figure footer form header hgroup html "
                       "legend li main nav option optgroup search section select summary tbody tfoot thead tr td th caption".split(), 0) \
    | dict.fromkeys("blockquote dl h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul xmp".split(), 1)
#: Open elements that a start tag ends, and the ancestors beyond which it does not look.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
        "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
        **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "tr", "td", "th", "caption"}, {"table"}))}
#: List items and cells inside so many others are no longer indented; items keep their marks.
DEPTH = 30
#: Longer cells don't widen their column.  What follows them in the row stands in its own column, but lower.
COLUMN = 40
#: Columns that would begin further right follow the cell before them.
WIDTH = 400
_VISIBILITY = re.compile(r"(?:^|;)visibility:(\w+)")


class Flow:
    """Text of one block, with white space collapsed and spacing between blocks."""

    def __init__(self):
        self.parts: list[str] = []
        self.lines, self.space, self.mark = 0, False, ""  # line feeds, the blank and the list marks still to come

    def text(self, text: str, keep_space: bool) -> None:
        if not keep_space:
            text = _SPACE.sub(" ", text)
            if text[:1] == " ":
                self.space, text = True, text[1:]
        if text:
            self._settle()
            if not keep_space and text[-1] == " ":
                self.space, text = True, text[:-1]
            self.parts.append(text)

    def _settle(self) -> None:
        if self.parts:
            self.parts.append("\n" * self.lines or " " * self.space)
        if self.mark:
            self.parts.append(self.mark)
        self.lines, self.space, self.mark = 0, False, ""

    def line(self, empty: int = 0) -> None:
        self.lines = max(self.lines, 1 + empty)

    def block(self, text: str) -> None:
        """A rendered block on lines of its own."""
        if text:
            self.line()
            self._settle()
            self.parts.append(text)
            self.line()

    def render(self) -> str:
        return "".join(self.parts)


class Element:
    """An open element: ``shown`` if it takes part in the layout, ``seen`` if text directly inside it can be read."""

    __slots__ = ("tag", "shown", "visible", "seen", "closed", "pre", "flow", "rows", "number", "deep", "mark", "span")

    def __init__(self, tag: str, parent: Element | None, attributes: dict[str, str]):
        style = _SPACE.sub("", attributes.get("style", "").lower())
        self.tag, self.mark, self.span = tag, "", (1, 1)
        self.shown = (parent is None or parent.shown) and tag not in UNSEEN and "hidden" not in attributes and "display:none" not in style \
            and not (tag == "dialog" and "open" not in attributes)
        if parent is not None and parent.closed:  # closed details show their first summary alone
            self.shown = self.shown and tag == "summary" and parent.closed == "details"
            if tag == "summary":
                parent.closed = "summarised"
        self.closed = "details" if tag == "details" and "open" not in attributes else ""
        said = _VISIBILITY.findall(style)
        self.visible = parent is None or parent.visible
        if said and said[-1] != "inherit":
            self.visible = said[-1] not in ("hidden", "collapse")
        self.seen = self.shown and self.visible and not self.closed
        self.pre = tag in ("pre", "textarea", "xmp") or parent is not None and parent.pre
        self.flow, self.rows, self.number, self.deep = parent.flow if parent else Flow(), None, None, parent.deep if parent else 0


def _span(attributes: dict[str, str], name: str, most: int) -> int:
    """How many columns or rows a cell spans, at most as many as browsers allow."""
    said = re.match(r"\s*\+?([0-9]{1,9})", attributes.get(name, ""))
    return min(int(said[1]), most) if said else 1


class Renderer:
    """The open branch of the tree; ``counts`` has the open tags of each table cell or page."""

    def __init__(self):
        self.open = [Element("#page", None, {})]
        self.counts = [Counter()]

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if self.counts[-1]["head"] and tag not in IN_HEAD:
            self.end("head")
        if tag in ENDS:
            self._imply(*ENDS[tag])
        if tag in BLOCKS and self.counts[-1]["p"]:
            self.end("p")
        top = self.open[-1]
        if tag == "br":
            if top.seen:
                top.flow.lines += 1
            return
        if tag in VOID:
            if tag == "hr" and top.seen:
                top.flow.line(1)
            return
        new = Element(tag, top, attributes)
        if new.shown and tag in BLOCKS:
            top.flow.line(BLOCKS[tag] if not (tag in ("ul", "ol") and self.counts[-1]["li"]) else 0)
        if tag == "ol":
            first = attributes.get("start", "")
            new.number = int(first) if re.fullmatch(r"-?[0-9]{1,9}", first) else 1
        nested = tag == "li" or tag == "table" or tag in ("td", "th", "caption") and any(e.rows is not None for e in self.open[-4:])
        if nested and top.deep >= DEPTH and tag == "li" and new.shown:
            new.mark = self._mark()
            top.flow.mark += new.mark
        elif nested and top.deep < DEPTH and new.shown:
            new.deep = top.deep + (tag != "table")
            if tag == "table":
                new.rows = []
            else:
                new.flow = Flow()
                new.span = max(1, _span(attributes, "colspan", 1000)), _span(attributes, "rowspan", 65534)
        if tag in ("tr", "tbody", "thead", "tfoot") and (table := self._table()):
            table.rows.append([] if tag == "tr" else None)
        self.open.append(new)
        self.counts[-1][tag] += 1
        if tag in ("td", "th", "caption"):
            self.counts.append(Counter())

    def _mark(self) -> str:
        """The bullet or number of the next item of the innermost list."""
        owner = next((e for e in reversed(self.open) if e.tag in ("ol", "ul", "menu")), None)
        if owner is None or owner.number is None:
            return "- "
        owner.number += 1
        return f"{owner.number - 1}. "

    def _table(self) -> Element | None:
        return next((e for e in reversed(self.open[-4:]) if e.rows is not None), None)

    def _imply(self, ended: set[str], within: set[str]) -> None:
        """End the open elements among ``ended`` that are nearer than any of ``within``."""
        while True:
            if self.open[-1].tag not in ended and not any(self.counts[-1][t] for t in ended | within):
                if len(self.counts) > 1 and (cell := self._cell()) in ended:
                    self._close_cell(cell)
                    continue
                return
            at = len(self.open) - 1
            while self.open[at].tag not in ended and self.open[at].tag not in within and at:
                at -= 1
            if self.open[at].tag not in ended:
                return
            while len(self.open) > at:
                self._pop()

    def _cell(self) -> str:
        return next(e.tag for e in reversed(self.open) if e.tag in ("td", "th", "caption"))

    def _close_cell(self, tag: str) -> None:
        while self._pop() not in ("td", "th", "caption"):
            pass

    def end(self, tag: str) -> None:
        if tag in ("table", "tr", "tbody", "thead", "tfoot", "td", "th", "caption"):
            depth = len(self.counts)
            while depth > 1 and not self.counts[depth - 1][tag]:
                depth -= 1
                if tag in ("td", "th", "caption"):
                    break
            if not self.counts[depth - 1][tag]:
                return
        elif not self.counts[-1][tag]:
            return
        while self._pop() != tag:
            pass

    def _pop(self) -> str:
        e = self.open.pop()
        if e.tag in ("td", "th", "caption"):
            self.counts.pop()
        self.counts[-1][e.tag] -= 1
        flow = self.open[-1].flow
        if not e.shown:
            return e.tag
        if e.mark:  # still to come if the item has no text
            flow.mark = flow.mark[:-len(e.mark)]
        if e.rows is not None:
            flow.line(1)
            flow.block(_aligned(e.rows))
            flow.line(1)
        elif e.flow is not flow:
            text = e.flow.render()
            if e.tag == "li":
                mark = self._mark()
                flow.block(mark + text.replace("\n", "\n" + " " * len(mark)) if text else "")
            elif (table := self._table()) is not None and e.tag != "caption":
                if not table.rows or table.rows[-1] is None:
                    table.rows.append([])
                table.rows[-1].append((text, *e.span))
            else:
                flow.block(text)
        elif e.tag in BLOCKS:
            flow.line(BLOCKS[e.tag] if not (e.tag in ("ul", "ol") and self.counts[-1]["li"]) else 0)
        return e.tag

    def finish(self) -> str:
        while len(self.open) > 1:
            self._pop()
        return self.open[0].flow.render()


def _placed(rows: list[list[tuple[str, int, int]] | None]) -> list[list[tuple[int, int, list[str]]]]:
    """Each row's cells as first column, column after the last, and lines.  Cells step aside for those that reach down from above."""
    out, busy = [], []  # columns taken from above: first, after the last, and the row that ends them
    for row in rows:
        if row is None:  # a new section, which no cell reaches into
            busy = []
            continue
        at, taken, here = 0, 0, []
        busy = [b for b in busy if b[2] > len(out)]
        new = []
        for text, wide, high in row:
            while taken < len(busy) and busy[taken][0] <= at:
                at, taken = max(at, busy[taken][1]), taken + 1
            here.append((at, at + wide, text.split("\n")))
            if high != 1:
                end = len(out) + high if high else len(rows)
                if new and new[-1][1:] == (at, end):
                    new[-1] = new[-1][0], at + wide, end
                else:
                    new.append((at, at + wide, end))
            at += wide
        out.append(here)
        if new:
            busy = sorted(busy + new)
    return out


def _aligned(rows: list[list[tuple[str, int, int]] | None]) -> str:
    """The rows of a table, with the cells of each column below one another and two blanks between columns."""
    placed = _placed(rows)
    begun = sorted({cell[0] for row in placed for cell in row})
    ending: dict[int, dict[int, int]] = {}  # by the column that follows: the longest cell from each first column
    for row in placed:
        for first, after, lines in row:
            following = bisect_left(begun, after)
            longest = max(map(len, lines))
            if following < len(begun):
                cells = ending.setdefault(begun[following], {})
                cells[first] = max(cells.get(first, 0), longest if longest <= COLUMN else 0)
    left, last = {}, 0
    for column in begun:
        last = left[column] = max([last, *(left[first] + longest + 2 for first, longest in ending.get(column, {}).items())])
    out = []
    for row in placed:
        block, top = [], 0  # lines of this row, and the one where the next cell begins
        for first, _, lines in row:
            if lines == [""]:
                continue
            at = left[first]
            if at > WIDTH:
                at = len(block[top]) + 2 if block else 0
            if any(len(line) + 2 > at for line in block[top:top + len(lines)]):
                top = len(block)
            block += [""] * (top + len(lines) - len(block))
            for i, line in enumerate(lines, top):
                if line:
                    block[i] = block[i].ljust(at) + line
        out += block
    return "\n".join(line.rstrip() for line in out if line.strip())


def page_text(source: str) -> str:
    """All visible text of a page."""
    page, at = Renderer(), 0
    while True:
        tag = source.find("<", at)
        text = source[at:tag if tag >= 0 else len(source)]
        if text:
            top = page.open[-1]
            if top.tag == "head" and text.strip():
                page.end("head")
                top = page.open[-1]
            if top.seen and top.tag not in ("table", "tr", "tbody", "thead", "tfoot") or text.strip() and top.seen:
                top.flow.text(html.unescape(text), top.pre)
        if tag < 0:
            return page.finish()
        found = _TAG.match(source, tag)
        if found:
            closing, name, at = found[1], found[2].lower(), found.end()
            attributes = found[3]
        elif source.startswith("<!--", tag):
            end = source.find("-->", tag + 4)
            at = end + 3 if end >= 0 else len(source)
            continue
        elif tag + 1 < len(source) and (source[tag + 1] in "!?/" or source[tag + 1].isalpha()):
            end = source.find(">", tag)  # a declaration, or a tag with a stray quote
            at = end + 1 if end >= 0 else len(source)
            name = re.match(r"[a-zA-Z0-9]*", source[tag + 1:tag + 40])[0].lower()
            if not name:
                continue
            closing, attributes = "", ""
        else:
            page.open[-1].seen and page.open[-1].flow.text("<", page.open[-1].pre)
            at = tag + 1
            continue
        if closing:
            page.end(name)
            continue
        page.start(name, {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes else {})
        if name in RAW:
            end_tag = _RAW_END[name].search(source, at)
            end = end_tag.start() if end_tag else len(source)
            if page.open[-1].seen:
                page.open[-1].flow.text(html.unescape(source[at:end]), True)
            at = end
            if at == len(source):
                return page.finish()


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the visible ``text`` in place of ``html``.

    A null page has a null text; one that shows nothing has an empty one.  A column named ``text`` is replaced.
    Only the page itself counts: hidden elements are known by their tag, ``hidden`` or inline style, not by style sheets.
    """
    source = pages.select(*(c for c in pages.columns if c.lower() not in ("html", "text")), "html")
    schema = T.StructType(source.schema.fields[:-1]).add("text", T.StringType())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [None if x is None else page_text(x) for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return source.mapInArrow(scan, schema)
