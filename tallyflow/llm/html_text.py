"""Visible text of web pages, laid out as a browser would show it.

The page's elements are opened and closed as the HTML rules imply, even where
tags are missing. Each block renders its own lines when it closes and hands them
to the block around it: paragraphs are set apart by an empty line, list items
get a bullet or their number, and table cells are aligned in columns.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyflow.llm.batches import id_type, map_texts

# A comment, another declaration, or a tag with its attributes.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|"
    r"<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^=>]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)>",
    re.S,
)
# Without one of these words no attribute matters to what is shown.
_MAY_MATTER = re.compile(r"hidden|none|visible|colspan", re.I)
# A name and, if there is one, its value: in double quotes, in single quotes or bare.
_ATTRIBUTE = re.compile(r"([^\s/][^\s/=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|(\S*+)))?")
# Parts of a style that may hold a semicolon or colon of their own.
_STYLE_ASIDES = re.compile(r"/\*.*?(?:\*/|\Z)|\"[^\"]*+\"|'[^']*+'|\([^()]*+\)", re.S)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head title script style template noscript iframe object audio video canvas datalist".split())
# Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title iframe noscript".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
BLOCKS = SPACED | frozenset(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header html li main "
    "menu nav section summary tbody td tfoot th thead tr".split()
)
# An opening tag ends open elements of these kinds, looking no further out than the limits.
_CELLS, _ROWS = frozenset(["td", "th"]), frozenset(["td", "th", "tr"])
_PARTS = _ROWS | {"tbody", "thead", "tfoot", "caption"}
_TABLE = frozenset(["table"])
IMPLIED_ENDS = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "option": (frozenset(["option"]), frozenset(["select"])),
    "td": (_CELLS, _TABLE), "th": (_CELLS, _TABLE), "tr": (_ROWS, _TABLE),
    "tbody": (_PARTS, _TABLE), "thead": (_PARTS, _TABLE), "tfoot": (_PARTS, _TABLE),
}
_PARAGRAPH = (frozenset(["p"]), _ROWS | {"table", "li", "button", "object"})
# What may stand in a page's head. Anything else, text included, ends the head.
HEAD_PARTS = frozenset("base link meta title script style template noscript noframes".split())

# A column is padded to its widest cell, but not beyond this.
WIDEST_PADDING = 40
MOST_COLUMNS = 1000

# A line that the page itself leaves empty. Empty text is the space between blocks, of which one line is enough.
_EMPTY = "\0"


def _attributes(text: str) -> dict[str, str]:
    """A tag's attributes, if any of them may matter."""
    values: dict[str, str] = {}
    if _MAY_MATTER.search(text):
        for name, *value in _ATTRIBUTE.findall(text):
            values.setdefault(name.lower(), "".join(value))
    return values


def _shown(values: dict[str, str]) -> tuple[bool, str | None]:
    """Whether attributes take an element from the page, and the visibility they give to it and what is in it."""
    style = _STYLE_ASIDES.sub(" ", html.unescape(values.get("style", ""))).lower()
    # The last rule for a property holds, but important ones come before all others.
    rules = [rule.partition(":") for rule in sorted(style.split(";"), key=lambda rule: "!" in rule)]
    holds = {name.strip(): value.partition("!")[0].strip() for name, _, value in rules if value.strip()}
    return "hidden" in values or holds.get("display") == "none", holds.get("visibility")


class _Element:
    """An open element. Inline elements write into the lines of the block around them."""

    __slots__ = ("tag", "hidden", "invisible", "kept", "block", "lines", "inline", "rows", "items", "columns")

    def __init__(self, tag: str, around: _Element | None, attributes: str = "") -> None:
        self.tag = tag
        values = _attributes(attributes)
        hidden, visibility = _shown(values) if values else (False, None)
        self.hidden = hidden or tag in HIDDEN or around is not None and around.hidden
        self.invisible = visibility == "hidden" if visibility else around is not None and around.invisible
        self.kept = tag == "pre" or around is not None and around.kept
        self.block = self if around is None or tag in BLOCKS else around.block
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.rows: list[list[tuple[str, int]]] = []
        self.items = 0
        span = values.get("colspan", "").strip()
        self.columns = min(max(int(span), 1), MOST_COLUMNS) if re.fullmatch("[0-9]{1,9}", span) else 1

    def end_line(self, broken: bool = False) -> None:
        """End the current line; a line break also ends an empty one."""
        text = "".join(self.inline)
        if self.kept:
            self.lines += [line or _EMPTY for line in text.removeprefix("\n").removesuffix("\n").split("\n")] if text or broken else []
        elif text := " ".join(text.split()):
            self.lines.append(text)
        elif broken:
            self.lines.append(_EMPTY)
        self.inline = []


def _aligned(rows: list[list[tuple[str, int]]]) -> list[str]:
    """Table rows of cells and the columns they span, padded to columns."""
    widths = [0] * max(sum(span for _, span in row) for row in rows)
    for row in rows:
        column = 0
        for cell, span in row:
            if span == 1:
                widths[column] = max(widths[column], min(len(cell), WIDEST_PADDING))
            column += span
    lines = []
    for row in rows:
        column, parts = 0, []
        for cell, span in row:
            parts.append(cell.ljust(sum(widths[column : column + span]) + 2 * (span - 1)))
            column += span
        lines.append("  ".join(parts).rstrip())
    return lines


def _close(element: _Element, around: _Element) -> None:
    """Hand a block's lines to the block around it."""
    if element.block is not element or element.hidden:
        return
    element.end_line()
    tag, outer = element.tag, around.block
    if tag in _CELLS:
        outer.rows.append([(" ".join(x for x in element.lines if x not in ("", _EMPTY)), element.columns)])
        return
    if tag == "tr":
        outer.rows.append([cell for row in element.rows for cell in row])
        outer.lines += element.lines
        return
    if tag in ("tbody", "thead", "tfoot"):
        outer.rows += element.rows
        outer.lines += element.lines
        return
    outer.end_line()
    lines = element.lines + _aligned(element.rows) if element.rows else element.lines
    if tag == "li":
        while lines and not lines[-1]:
            lines.pop()
        lines = lines[next((k for k, line in enumerate(lines) if line), 0) :]
        if lines:
            outer.items += 1
            mark = f"{outer.items}. " if outer.tag == "ol" else "- "
            lines = [mark + lines[0].strip(_EMPTY), *("  " + x if x and x != _EMPTY else x for x in lines[1:])]
    if lines and tag in SPACED:
        outer.lines += ["", *lines, ""]
    elif outer.lines:
        outer.lines += lines
    else:
        outer.lines = lines


class _Open:
    """The open elements, outermost first, and the places of each tag among them."""

    def __init__(self) -> None:
        self.stack = [_Element("", None)]
        self.places: dict[str, list[int]] = {}

    def push(self, element: _Element) -> None:
        self.places.setdefault(element.tag, []).append(len(self.stack))
        self.stack.append(element)

    def pop(self) -> None:
        element = self.stack.pop()
        self.places[element.tag].pop()
        _close(element, self.stack[-1])

    def end(self, tags: frozenset[str], limits: frozenset[str], innermost: bool = False) -> None:
        """Close an open element of the kinds in ``tags`` this side of a limit, with all inside it."""
        opened = [places for tag in tags if (places := self.places.get(tag))]
        if not opened:
            return
        limit = max((places[-1] for tag in limits - tags if (places := self.places.get(tag))), default=0)
        inside = [places for places in opened if places[-1] > limit]
        if inside:
            place = max(places[-1] for places in inside) if innermost else min(places[bisect_right(places, limit)] for places in inside)
            while len(self.stack) > place:
                self.pop()


def page_text(page: str) -> str:
    """The visible text of one HTML page."""
    elements = _Open()
    stack = elements.stack

    def text(part: str) -> None:
        if stack[-1].tag == "head" and part.strip():
            elements.pop()
        if part and not stack[-1].hidden and not stack[-1].invisible:
            stack[-1].block.inline.append(html.unescape(part) if "&" in part else part)

    # The last sign ends whatever tag the page leaves open, so no tag is looked for twice.
    at, closed = 0, page + ">"
    while found := _MARKUP.search(closed, at):
        text(page[at : found.start()])
        at = found.end()
        if not (tag := (found["tag"] or "").lower()):
            continue
        if found["close"]:
            elements.end(frozenset([tag]), frozenset() if tag in ("table", "html", "body") else _TABLE, innermost=True)
            continue
        if stack[-1].tag == "head" and tag not in HEAD_PARTS:
            elements.pop()
        if tag in BLOCKS:
            elements.end(*_PARAGRAPH)
        if tag in IMPLIED_ENDS:
            elements.end(*IMPLIED_ENDS[tag])
        if tag in ("br", "hr"):
            if not stack[-1].hidden:
                stack[-1].block.end_line(broken=tag == "br")
        if tag in VOID:
            continue
        element = _Element(tag, stack[-1], found["attributes"])
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            elements.push(element)
            text(page[at : end.start() if end else len(page)])
            elements.pop()
            at = end.end() if end else len(page)
            continue
        elements.push(element)
    text(page[at:])
    while len(stack) > 1:
        elements.pop()
    root = stack[0]
    root.end_line()
    lines = root.lines + (_aligned(root.rows) if root.rows else [])
    spaced = [line for k, line in enumerate(lines) if line or k and lines[k - 1]]
    return "\n".join(spaced).replace(_EMPTY, "").strip("\n")


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """The visible text of every page, as ``text`` beside its id.

    A null or empty page has empty text. Every row gives one row, null and
    repeated ids included. Broken markup never fails: what cannot be read as
    a tag is text.
    """

    def work(ids: pa.Array, texts: list[str | None]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([page_text(x) if x else "" for x in texts], pa.string())], names=[id_column, "text"]
        )

    return map_texts(pages, work, f"`{id_column}` {id_type(pages, id_column)}, text string", id_column, html_column)
