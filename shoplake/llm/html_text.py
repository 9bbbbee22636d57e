"""The visible text of web pages, laid out as a browser would show it.

``parse`` builds a tree from HTML of any quality: end tags that HTML lets
authors leave out are implied (``</p>`` before a block, ``</li>`` before the
next item, ``</td>`` before the next cell), and stray end tags are ignored.
``render`` walks the tree and writes all visible text: paragraphs and headings
stand apart by a blank line, other blocks start a new line, list items get
their bullets or numbers and are indented, preformatted text keeps its spaces,
and the cells of a table are aligned in columns.  Cells of columns with long
lines, as in tables that only lay out a page, are written one below the other.

Time and memory grow with the length of a page, whatever it holds: a tag that
never ends is text, and a table is aligned only if padding makes it at most
``PADDING`` times longer.

Results for odd rows: a NULL page gives NULL, an empty one or one without
visible text gives an empty text; repeated rows give equal texts; an empty
table gives an empty result.  Only ``page_id`` and ``html`` are read.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set(
    "head title script style template noscript iframe object canvas audio video datalist rp "
    "desc defs metadata symbol annotation annotation-xml".split()  # the last six: in drawings and formulas
)
RAW = set("script style title textarea iframe noscript".split())
KEPT = {"pre", "textarea"}  # elements that keep their spaces and line breaks
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = APART | set(
    "html body div section article aside header footer nav main address form fieldset legend figcaption details summary "
    "li dt dd hr tr caption thead tbody tfoot center option optgroup".split()
)
# A start tag closes the nearest open element of the first set, unless one of the second set is nearer.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, set()),
}
SCOPE = {"table", "td", "th", "caption", "html"}  # an end tag does not close elements outside of these

MAX_COLSPAN, MAX_ROWSPAN = 1000, 65534  # as browsers have it
COLUMN = 60  # the longest line in a column that is aligned
PADDING = 4
DEEP = 12  # lists are indented, and nested tables aligned, up to this depth

START = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*+))")
# A quote opens a value only right after an equals sign.
REST = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)>""")
UNQUOTED_REST = re.compile(r"([^>]*+)>")
ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
USED = re.compile(r"(?i)hidden|style|start|span")  # most tags have none of these attributes
SHOWN = re.compile(r"(?i)(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)")
NUMBER = re.compile(r"\s*(\d{1,5})")
SPACES = re.compile(r"[ \t\n\r\f]+")


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []


def parse(html: str) -> Node:
    """The tree of a page; text is kept as strings between the elements."""
    root = Node("")
    open_ = [root]
    places: defaultdict[str, list[int]] = defaultdict(list)  # where the open elements of each tag are

    def nearest(tags: set[str]) -> int:
        return max((places[t][-1] for t in tags if places[t]), default=0)

    def close(tags: set[str], within: set[str]) -> None:
        at = nearest(tags)
        if at > nearest(within):
            for node in open_[at:]:
                places[node.tag].pop()
            del open_[at:]

    at, rest = 0, REST
    while found := START.search(html, at):
        attributes = None
        if found[3]:
            attributes = rest.match(html, found.end())
            if attributes is None and rest is REST:  # a value is never closed: from here on quotes mean nothing
                rest = UNQUOTED_REST
                attributes = rest.match(html, found.end())
            if attributes is None:  # nor is any tag
                break
        if found.start() > at:
            open_[-1].children.append(html[at : found.start()])
        if attributes is None:  # a comment, which may begin and end with the same dashes, or a declaration
            mark, start = ("-->", found.start() + 2) if found[1] else (">", found.end())
            end = html.find(mark, start)
            at = len(html) if end < 0 else end + len(mark)
            continue
        at, tag = attributes.end(), found[3].lower()
        if found[2]:
            close({tag}, set() if tag in SCOPE else SCOPE)
            continue
        if tag in IMPLIED:
            close(*IMPLIED[tag])
        if tag in BLOCKS:
            close({"p"}, SCOPE | {"button"})
        node = Node(tag, attributes[1])
        open_[-1].children.append(node)
        if tag in RAW:
            end_tag = re.compile(rf"(?i)</{tag}\s*+>").search(html, at)
            node.children.append(html[at : end_tag.start() if end_tag else len(html)])
            at = end_tag.end() if end_tag else len(html)
        elif tag not in VOID:  # a slash at the end of a tag closes nothing else
            places[tag].append(len(open_))
            open_.append(node)
    open_[-1].children.append(html[at:])
    return root


def attributes_of(node: Node) -> dict[str, str]:
    """The attributes of an element by lower-case name; of repeated ones the first counts."""
    found: dict[str, str] = {}
    if USED.search(node.attributes):
        for name, *values in ATTRIBUTE.findall(node.attributes):
            found.setdefault(name.lower(), unescape("".join(values)))
    return found


def shown(attributes: dict[str, str], inherited: bool) -> bool | None:
    """Whether an element's own text is visible; None if nothing below it is.  Of repeated styles the last counts."""
    style = {k.lower(): v.lower() for k, v in SHOWN.findall(attributes.get("style", ""))}
    if style.get("display") == "none" or attributes.get("hidden", "until-found").lower() != "until-found":
        return None
    visibility = style.get("visibility", "inherit")
    return inherited if visibility == "inherit" else visibility not in ("hidden", "collapse")


def number(attributes: dict[str, str], name: str, most: int) -> int:
    found = NUMBER.match(attributes.get(name, ""))
    return min(int(found[1]), most) if found else 1


class Page:
    """Text with pending white space: breaks appear only once more text follows."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.indent = 0, False, ""

    def block(self, lines: int) -> None:
        self.breaks, self.space = max(self.breaks, lines), False

    def write(self, text: str) -> None:
        if self.breaks:
            if self.parts:
                self.parts.append("\n" * self.breaks)
            self.parts.append(self.indent)
        elif self.space and self.parts:
            self.parts.append(" ")
        self.breaks, self.space = 0, False
        self.parts.append(text)

    def flow(self, text: str) -> None:
        words = SPACES.sub(" ", text)
        if words.strip(" "):
            self.space |= words[0] == " "
            self.write(words.strip(" "))
        self.space |= words[-1:] == " "

    def text(self) -> str:
        return "".join(self.parts)


class Table:
    """Cells by row and column; a cell may span several of both."""

    def __init__(self) -> None:
        self.rows: list[dict[int, tuple[str, int]]] = []
        self.column = 0
        self.reach: dict[int, tuple[int, int]] = {}  # by first column: next column and last row of cells from rows above

    def row(self) -> None:
        self.rows.append({})
        self.column = 0

    def cell(self, text: str, columns: int, rows: int) -> None:
        if not self.rows:
            self.row()
        here = len(self.rows) - 1
        while self.column in self.reach and self.reach[self.column][1] >= here:
            self.column = self.reach[self.column][0]
        self.rows[-1][self.column] = text, columns
        if rows != 1:  # 0 means all rows that follow
            self.reach[self.column] = self.column + columns, here + (rows or MAX_ROWSPAN) - 1
        self.column += columns

    def text(self) -> str:
        widths: dict[int, int] = {}
        for row in self.rows:
            for k, (text, columns) in row.items():
                widths[k] = max(widths.get(k, 0), max(map(len, text.split("\n"))) if columns == 1 else 0)
        starts, width = {}, 0
        for k in sorted(widths):
            if widths[k] <= COLUMN:
                starts[k] = width
                width += widths[k] + 2 if widths[k] else 0
        lines = sum(max((t.count("\n") for t, _ in row.values()), default=0) + 1 for row in self.rows)
        size = sum(len(t) + len("<td></td>") for row in self.rows for t, _ in row.values())
        if width * lines > max(1000, PADDING * size):
            starts = {}
        return "\n".join(line.rstrip() for row in self.rows for line in self.lines(row, starts))

    @staticmethod
    def lines(row: dict[int, tuple[str, int]], starts: dict[int, int]) -> Iterator[str]:
        """Aligned cells side by side, each other cell on lines of its own."""
        beside: list[str] = []
        for k, (text, _) in row.items():
            if not text:
                continue
            if k not in starts:
                yield from beside
                yield text
                beside = []
                continue
            for i, line in enumerate(text.split("\n")):
                before = beside[i] + "  " if i < len(beside) and beside[i] else ""
                beside[i : i + 1] = [before.ljust(starts[k]) + line]
        yield from beside


def render(root: Node) -> str:
    """All visible text below a node.  Deep trees need no deep recursion."""
    pages, lists, tables, kept = [Page()], [], [], 0
    steps: list[tuple[Node | str, bool, bool]] = [(root, True, True)]
    while steps:
        node, enter, visible = steps.pop()
        page = pages[-1]
        if isinstance(node, str):
            text = unescape(node) if visible else ""
            if not kept:
                page.flow(text)
            elif text:
                page.write(text.removeprefix("\n") if page.breaks else text)
            continue
        tag = node.tag
        if enter and tag in UNSEEN:
            continue
        attributes = attributes_of(node) if node.attributes else {}
        table = tables[-1] if tables else None
        apart = 2 if tag in APART and not (lists and tag in ("ul", "ol", "p")) else 1
        if enter:
            seen = shown(attributes, visible) if attributes else visible
            if seen is None:
                continue
            if tag == "br":
                page.breaks, page.space = page.breaks + 1, False
                continue
            if tag in BLOCKS:
                page.block(apart)
            if tag in ("ul", "ol"):
                lists.append([tag, number(attributes, "start", 99999), page.indent])
                page.indent += "  " if 1 < len(lists) <= DEEP else ""
            elif tag == "li":
                kind = lists[-1] if lists else ["ul", 1, ""]
                if seen:
                    page.write("- " if kind[0] == "ul" else f"{kind[1]}. ")
                kind[1] += 1
            elif tag in KEPT:
                kept += 1
            elif tag == "table":
                tables.append(Table() if len(tables) < DEEP else None)
            elif tag == "tr" and table:
                table.row()
            elif tag in ("td", "th"):
                if table:
                    pages.append(Page())
                else:
                    page.block(1)
            steps.append((node, False, seen))
            steps.extend((c, True, seen) for c in reversed(node.children))
            continue
        if tag in ("ul", "ol"):
            page.indent = lists.pop()[2]
        elif tag in KEPT:
            kept -= 1
        elif tag in ("td", "th") and table:
            columns = max(number(attributes, "colspan", MAX_COLSPAN), 1)
            table.cell(pages.pop().text(), columns, number(attributes, "rowspan", MAX_ROWSPAN))
        elif tag == "table":
            body = tables.pop()
            if body and (text := body.text()):
                page.block(2)
                page.write(text.replace("\n", "\n" + page.indent))
        if tag in BLOCKS:
            page.block(apart)
    return pages[0].text().rstrip()


def visible_text(html: str | None) -> str | None:
    return None if html is None else render(parse(html))


def rendered(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``text`` of every page."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html in batches:
            yield pa.array([visible_text(h.as_py()) for h in html], pa.string())

    return pages.select("page_id", F.arrow_udf(run, "string")("html").alias("text"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return rendered(spark.read.parquet(f"{source_dir}/pages.parquet"))
