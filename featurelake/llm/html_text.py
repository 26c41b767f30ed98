"""Visible text of web pages, laid out as a reader sees it.

A tree is built from the tags, with the ones that HTML lets authors leave out
put in. The tree is then written as text: blocks on lines of their own, blank
lines around paragraphs, list items with their marks, table cells in columns.
What a browser would not show is left out; nothing else is.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript title datalist iframe object desc defs metadata symbol audio video canvas "
                   "link meta base".split())
#: Blocks with a blank line around them, and those that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr fieldset".split())
BLOCKS = SPACED | frozenset("html body div section article main header footer nav aside address li dt dd tr "
                            "caption form details summary figcaption legend option center dialog text".split())
CELLS = frozenset(("td", "th"))
ROWS_OF = frozenset(("thead", "tbody", "tfoot"))
#: An opening tag ends these open elements, unless one of the second set is nearer.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "thead": (ROWS_OF, {"table"}), "tbody": (ROWS_OF, {"table"}), "tfoot": (ROWS_OF, {"table"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"optgroup"}, {"select"}), "body": ({"head"}, set()),
}
ENDS_PARAGRAPH = ({"p"}, CELLS | {"table", "li", "div", "body", "button"})
NOT_DISPLAYED = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(\w+)", re.I)
WHITE = re.compile(r"[ \t\n\f\r]+")
WIDEST_ALIGNED = 40


class Node:
    """An element; ``children`` holds its texts and elements in order."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None] | None = None):
        self.tag, self.attributes, self.children = tag, attributes or {}, []

    @property
    def displayed(self) -> bool:
        a = self.attributes
        return not (self.tag in HIDDEN or "hidden" in a or self.tag == "input" or self.tag == "dialog" and "open" not in a
                    or NOT_DISPLAYED.search(a.get("style") or ""))

    def shows_text(self, inherited: bool) -> bool:
        """Whether texts in the element can be seen. Parts of an invisible
        element may be visible again."""
        own = VISIBILITY.findall(self.attributes.get("style") or "")
        return own[-1].lower() not in ("hidden", "collapse") if own else inherited

    def number(self, name: str, least: int, most: int, default: int) -> int:
        """An attribute that holds a whole number, within bounds."""
        value = (self.attributes.get(name) or "").strip()
        return max(least, min(most, int(value))) if re.fullmatch(r"-?[0-9]{1,9}", value) else default


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, however broken its markup is."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.tags_open: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in BLOCKS:
            self._end(*ENDS_PARAGRAPH)
        if tag in IMPLIED_END:
            self._end(*IMPLIED_END[tag])
        if tag in CELLS and self.open[-1].tag in ROWS_OF | {"table"}:
            self.handle_starttag("tr", [])
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)
            self.tags_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, {"table"} if tag != "table" else set())

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)

    # A page is read at once, so what is not closed now never will be. As in a
    # browser, an unclosed tag or comment takes the rest of the page.

    def parse_starttag(self, i: int) -> int:
        return self._to_end(super().parse_starttag(i))

    def parse_endtag(self, i: int) -> int:
        return self._to_end(super().parse_endtag(i))

    def parse_html_declaration(self, i: int) -> int:
        if self.rawdata.startswith("<![", i):
            return self._to_end(self.parse_bogus_comment(i))
        return self._to_end(super().parse_html_declaration(i))

    def parse_comment(self, i: int, report: bool = True) -> int:
        return self._to_end(super().parse_comment(i, report))

    def parse_pi(self, i: int) -> int:
        return self._to_end(super().parse_pi(i))

    def _to_end(self, end: int) -> int:
        return len(self.rawdata) if end < 0 else end

    def _end(self, tags: set[str], scope: set[str]) -> None:
        """Close the nearest open element among ``tags``, and all inside it,
        unless one of ``scope`` is nearer."""
        if not any(self.tags_open[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                self.tags_open.subtract(node.tag for node in self.open[i:])
                del self.open[i:]
                return
            if self.open[i].tag in scope:
                return


class Page:
    """Text under way: finished lines, the current line, and blank lines owed."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False
        self.indent = ""
        self.mark = ""

    def text(self, data: str, kept: bool = False) -> None:
        if kept:
            first, *more = data.split("\n")
            self._put(first)
            for line in more:
                self.end_line(True)
                self._put(line)
            return
        data = WHITE.sub(" ", data)
        if not self.line or self.line[-1].endswith(" "):
            data = data.removeprefix(" ")
        self._put(data)

    def _put(self, data: str) -> None:
        if data:
            if not self.line:
                if self.gap and self.lines:
                    self.lines.append("")
                self.gap = False
                self.line.append(self.indent + self.mark)
                self.indent, self.mark = self.indent + " " * len(self.mark), ""
            self.line.append(data)

    def end_line(self, forced: bool = False) -> None:
        if self.line:
            self.lines.append("".join(self.line).rstrip())
            self.line = []
        elif forced and self.lines:
            self.lines.append("")

    def done(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


def render(root: Node) -> str:
    """The visible text below a node. Nesting may be as deep as it likes: the
    walk keeps its own stack."""
    pages = [Page()]
    tables: list[list[list[tuple[str, int]]]] = []
    todo: list[tuple] = [("node", root, False, True)]
    while todo:
        step, *given = todo.pop()
        page = pages[-1]
        if step == "text":
            page.text(*given)
        elif step == "mark":
            page.mark, = given
        elif step == "end":
            tag, indent = given
            page.end_line()
            page.indent, page.mark = indent, ""
            page.gap |= tag in SPACED and not indent
        elif step == "end cell":
            pages.pop()
            tables[-1][-1].append((page.done(), *given))
        elif step == "end table":
            for line in aligned(tables.pop()):
                page.text(line, True)
                page.end_line()
        else:
            node, kept, seen = given
            if not node.displayed:
                continue
            tag, seen = node.tag, node.shows_text(seen)
            if tag == "br":
                page.end_line(True)
                continue
            if tag in CELLS and tables:
                pages.append(Page())
                todo.append(("end cell", node.number("colspan", 1, 1000, 1)))
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in BLOCKS:
                page.end_line()
                page.gap |= tag in SPACED and not page.indent
                todo.append(("end", tag, page.indent))
                if tag == "table":
                    tables.append([])
                    todo.append(("end table",))
            kept = kept or tag in ("pre", "textarea")
            number = node.number("start", -10**9, 10**9, 1) - 1
            steps = []
            for child in node.children:
                if isinstance(child, str):
                    if seen and (tag not in ROWS_OF | {"table", "tr"} or child.strip()):
                        steps.append(("text", child, kept))
                else:
                    if child.tag == "li" and child.displayed:
                        number = child.number("value", -10**9, 10**9, number + 1)
                        steps.append(("mark", f"{number}. " if tag == "ol" else "- "))
                    steps.append(("node", child, kept, seen))
            todo += reversed(steps)
    return pages[0].done()


def aligned(rows: list[list[tuple[str, int]]]) -> list[str]:
    """Table rows, given as cells' texts and the numbers of columns they span,
    as text lines with their cells in columns. A column is as wide as the
    longest line of at most 40 characters in cells of its own; longer lines are
    whole and push the cells after them to the right."""
    widths: dict[int, int] = {}
    placed = []
    for row in rows:
        at, cells = 0, []
        for text, span in row:
            lines = text.split("\n")
            cells.append((at, span, lines))
            if span == 1:
                widths[at] = max(widths.get(at, 0), *(len(line) for line in lines if len(line) <= WIDEST_ALIGNED), 0)
            at += span
        placed.append(cells)
    gap = 2
    starts, at = {}, 0
    for column in range(max(widths, default=-1) + 2):
        starts[column] = at
        at += widths[column] + gap if column in widths else 0
    result = []
    for cells in placed:
        for n in range(max((len(lines) for _, _, lines in cells), default=0)):
            line = ""
            for i, (column, _, lines) in enumerate(cells):
                behind = starts.get(column, at)
                line = line.ljust(behind) if len(line) + gap <= behind or not i else line + " " * gap
                line += lines[n] if n < len(lines) else ""
            result.append(line.rstrip())
    return result


def visible_text(html: str | None) -> str:
    """The visible text of a page; empty for a null or empty one."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return render(builder.root)


def page_text(html: Column) -> Column:
    """Visible text of a column of pages. Style sheets are not applied, only
    what an element says of itself; closed ``details`` are shown."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([visible_text(page.as_py()) for page in pages], pa.string())

    return extract(html)
