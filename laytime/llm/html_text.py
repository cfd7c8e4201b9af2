"""Extract all visible text from web pages, laid out as in a text browser.

Blocks start a new line, and paragraphs, headings, lists and tables are separated by a blank line. List items
get markers and hanging indents, table cells are padded into columns, and preformatted text keeps its whitespace.
Visibility is determined by tags, attributes and the page's own styles; external style sheets are not loaded.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from laytime.llm.frames import limit_arrow_batches, with_struct_fields
from laytime.llm.html_style import DECLARATION, inline_style_sheets
from laytime.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
)

# Wider cells overflow their column, so one long cell cannot widen every row. Row and column spans are also capped.
MAX_COLUMN_WIDTH = 60
MAX_SPAN = 64
CELL_GAP = "  "

# Elements whose content browsers do not render.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc head iframe noembed noframes noscript rp script style template title video".split()
)
_PARAGRAPH_BREAK_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "tr"}
_PREFORMATTED_TAGS = frozenset({"pre", "textarea", "xmp"})
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add each page's ``title`` and visible ``text``, in one pass without a shuffle.

    Null HTML yields nulls. ``text`` is empty if nothing is visible, and ``title`` is null if the page has none.
    Malformed markup never raises, long pages are not truncated, and duplicate rows are preserved.
    """

    def render_batch(html_batch: pa.Array) -> pa.Array:
        raw_pages = (value.as_py() for value in html_batch.cast(pa.large_binary()))
        results = [
            (None, None) if page is None else render(page.decode(errors="replace"))
            for page in raw_pages
        ]
        return pa.array(results, pa.struct({"title": pa.string(), "text": pa.string()}))

    limit_arrow_batches(pages.sparkSession)
    render_udf = arrow_udf(
        render_batch, "title string, text string"
    ).asNondeterministic()
    return with_struct_fields(pages, render_udf(html), ["title", "text"])


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    root = parse(
        html.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    inline_style_sheets(root)
    builder = _TextBuilder()
    builder.place(root, visible=True, verbatim=False)
    return _find_title(root), "\n".join(builder.lines())


class _TextBuilder:
    """Accumulates rendered text. Line breaks and spaces are deferred until the next write so that they collapse."""

    def __init__(self, in_list: bool = False) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False
        self.in_list = in_list
        self.number: int | None = None
        self.step = 1

    def lines(self) -> list[str]:
        text = "".join(self.parts).strip("\n")
        return text.split("\n") if text else []

    def place(self, element: Element, visible: bool, verbatim: bool) -> None:
        """Render an element, given its inherited visibility and whitespace mode."""
        if (style := _resolve_style(element, visible, verbatim)) is None:
            return
        display, visible, verbatim = style
        tag = element.tag
        margin = (
            2
            if tag in _PARAGRAPH_BREAK_TAGS and not (self.in_list and tag in LIST_TAGS)
            else int(tag in _LINE_BREAK_TAGS)
        )
        if display:
            margin = (
                0
                if display.startswith("inline") or display == "contents"
                else max(1, margin)
            )
        self.breaks = max(self.breaks, margin)
        if tag == "br":
            self.breaks += 1
        elif tag == "table":
            self._table(element, visible, verbatim)
        elif tag in LIST_TAGS:
            self._list(element, visible, verbatim)
        elif margin and tag in ("blockquote", "dd", "li"):
            self._indented(element, visible, verbatim)
        elif tag == "input":
            if visible and element.attributes.get("type", "text").lower() in (
                "button",
                "reset",
                "submit",
                "text",
            ):
                self._text(f" {element.attributes.get('value', '')} ", False)
        else:
            self._children(element, visible, verbatim)
        self.breaks = max(self.breaks, margin)

    def _children(self, element: Element, visible: bool, verbatim: bool) -> None:
        children = element.children
        if element.tag == "details" and "open" not in element.attributes:
            children = [
                child
                for child in children
                if isinstance(child, Element) and child.tag == "summary"
            ][:1]
        for index, child in enumerate(children):
            if isinstance(child, Element):
                self.place(child, visible, verbatim)
            elif visible:
                self._text(
                    (
                        child.removeprefix("\n")
                        if index == 0 and element.tag in _PREFORMATTED_TAGS
                        else child
                    ),
                    verbatim,
                )

    def _text(self, text: str, verbatim: bool) -> None:
        if verbatim:
            body = text.rstrip("\n")
            self._write(body)
            self.breaks += len(text) - len(body)
        elif text := _COLLAPSIBLE_WHITESPACE.sub(" ", text):
            self.space |= text[0] == " "
            self._write(text.strip(" ").replace("\xa0", " "))
            self.space |= text[-1] == " "

    def _write(self, text: str) -> None:
        if text:
            if self.parts:
                self.parts.append("\n" * self.breaks or " " * self.space)
            self.parts.append(text)
            self.breaks, self.space = 0, False

    def _list(self, element: Element, visible: bool, verbatim: bool) -> None:
        outer_numbering = self.number, self.step
        is_reversed = "reversed" in element.attributes
        default_start = (
            sum(
                isinstance(child, Element) and child.tag == "li"
                for child in element.children
            )
            if is_reversed
            else 1
        )
        self.number = (
            _get_int_attribute(element, "start", default_start)
            if element.tag == "ol"
            else None
        )
        self.step = -1 if is_reversed else 1
        self._children(element, visible, verbatim)
        self.number, self.step = outer_numbering

    def _indented(self, element: Element, visible: bool, verbatim: bool) -> None:
        marker = "- " if element.tag == "li" else "  "
        if element.tag == "li" and self.number is not None:
            number = _get_int_attribute(element, "value", self.number)
            marker, self.number = f"{number}. ", number + self.step
        if lines := _render_children(element, visible, verbatim):
            continuation_lines = (
                " " * len(marker) + line if line else line for line in lines[1:]
            )
            self._write("\n".join([marker + lines[0], *continuation_lines]))

    def _table(self, table: Element, visible: bool, verbatim: bool) -> None:
        """Render a table as a grid, preceded by its captions and any content outside its cells."""
        rows: list[list[tuple[int, int, list[str]]]] = []
        occupied_until: dict[int, int] = {}
        for row, *row_style in self._parts(table, {"tr"}, visible, verbatim):
            cells, column = [], 0
            for cell, *cell_style in self._parts(row, CELL_TAGS, *row_style):
                while occupied_until.get(column, 0) > len(rows):
                    column += 1
                colspan, rowspan = (
                    min(MAX_SPAN, max(1, _get_int_attribute(cell, name, 1)))
                    for name in ("colspan", "rowspan")
                )
                occupied_until.update(
                    dict.fromkeys(range(column, column + colspan), len(rows) + rowspan)
                )
                cells.append(
                    (column, column + colspan, _render_children(cell, *cell_style))
                )
                column += colspan
            rows.append(cells)
        self.breaks = max(self.breaks, 1)
        self._write("\n".join(_format_grid(rows)))

    def _parts(
        self, parent: Element, tags: set[str], visible: bool, verbatim: bool
    ) -> Iterator[tuple]:
        """Yield a table's rows or a row's cells with their styles, rendering other content as a side effect."""
        for child in parent.children:
            if isinstance(child, str):
                self._text(child if visible else "", False)
            elif (
                child.tag not in tags
                and child.tag not in ROW_GROUP_TAGS
                and child.tag != "form"
            ):
                self.place(child, visible, verbatim)
            elif style := _resolve_style(child, visible, verbatim):
                yield from (
                    [(child, *style[1:])]
                    if child.tag in tags
                    else self._parts(child, tags, *style[1:])
                )


def _resolve_style(
    element: Element, visible: bool, verbatim: bool
) -> tuple[str | None, bool, bool] | None:
    """Return an element's declared display, visibility and preserve-whitespace flag, or None if not rendered."""
    attributes = element.attributes
    if (
        element.tag in _NON_RENDERED_TAGS
        or element.tag == "dialog"
        and "open" not in attributes
    ):
        return None
    style = {
        name: value
        for name, value, _ in DECLARATION.findall(attributes.get("style", "").lower())
    }
    if (display := style.get("display", "revert")) == "revert":
        display = "none" if "hidden" in attributes else None
    if display == "none":
        return None
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        visible = style["visibility"] == "visible"
    if "white-space" in style:
        return (
            display,
            visible,
            style["white-space"] in ("break-spaces", "pre", "pre-line", "pre-wrap"),
        )
    return display, visible, verbatim or element.tag in _PREFORMATTED_TAGS


def _render_children(element: Element, visible: bool, verbatim: bool) -> list[str]:
    """Render an element's children in a separate builder and return the lines."""
    builder = _TextBuilder(in_list=element.tag == "li")
    builder.place(Element("div", children=element.children), visible, verbatim)
    return builder.lines()


def _format_grid(rows: list[list[tuple[int, int, list[str]]]]) -> Iterator[str]:
    """Yield the lines of a grid. Each cell is ``(start_col, end_col, lines)``, with ``end_col`` exclusive."""
    offsets = [0]
    for start_col, end_col, lines in sorted(
        (cell for cells in rows for cell in cells), key=lambda cell: cell[1]
    ):
        offsets += [offsets[-1]] * (end_col + 1 - len(offsets))
        if lines:
            width = min(MAX_COLUMN_WIDTH, max(map(_display_width, lines)))
            offsets[end_col] = max(
                offsets[end_col], offsets[start_col] + width + len(CELL_GAP)
            )
    for cells in rows:
        for segments in zip_longest(*(lines for _, _, lines in cells), fillvalue=""):
            line, line_width = [], 0
            for (start_col, _, _), segment in zip(cells, segments, strict=True):
                if segment:
                    padding = max(
                        offsets[start_col] - line_width, len(CELL_GAP) if line else 0
                    )
                    line.append(" " * padding + segment)
                    line_width += padding + _display_width(segment)
            yield "".join(line)


def _display_width(text: str) -> int:
    """Return the number of columns ``text`` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _find_title(element: Element) -> str | None:
    if element.tag == "title":
        return _COLLAPSIBLE_WHITESPACE.sub(" ", element.children[0]).strip(" ")
    titles = (
        _find_title(child)
        for child in element.children
        if isinstance(child, Element) and child.tag != "svg"
    )
    return next((title for title in titles if title is not None), None)
