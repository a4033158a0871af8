"""Rendering a page's tree as plain text that keeps its layout: block spacing, list markers and table columns."""

import re
import textwrap
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

from lowtide.llm.html_styles import apply_styles
from lowtide.llm.html_tree import BLOCKS, CELLS, HEADINGS, ROW_GROUPS, Element, Page

INDENT = "  "
BULLET = "* "
COLUMN_GAP = 2
# Cells that end before a table's last column are wrapped at this width.
WRAPPED_WIDTH = 80
# Padding and indentation are capped at this width, and tables nested this deep have their cells stacked vertically.
# These limits keep whitespace from inflating the output and do not affect which content is visible.
MAX_ALIGNED_WIDTH = 1000
MAX_ALIGNED_TABLES = 32

# Default browser styles, by tag.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template title video".split()
)
_LIST_TAGS = frozenset(["dir", "menu", "ol", "ul"])
_LINE_BREAK_TAGS = BLOCKS | {"caption", "optgroup", "option", "textarea"}
_BLANK_LINE_TAGS = (
    HEADINGS
    | _LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_INDENTED_TAGS = frozenset(["blockquote", "dd"])
_PREFORMATTED_TAGS = frozenset(["listing", "pre", "textarea", "xmp"])

# Lookup tables for list markers: CSS list style to HTML ``type`` attribute, and Roman numeral to value.
_LIST_TYPES = {
    "none": "none",
    "decimal": "1",
    "lower-roman": "i",
    "upper-roman": "I",
    **dict.fromkeys(["lower-alpha", "lower-latin"], "a"),
    **dict.fromkeys(["upper-alpha", "upper-latin"], "A"),
    **dict.fromkeys(["disc", "circle", "square"], "disc"),
}
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

# Maximum ``colspan`` allowed by the HTML standard.
_MAX_COLUMN_SPAN = 1000
_SPACES = re.compile(r"[\t\n\f ]+")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")

_Steps = Iterator["_Steps"]


def render(page: Page) -> str:
    """Return the visible text of a page."""
    apply_styles(page)
    renderer = _TextRenderer()
    # Trampoline: generators yield sub-generators to run before resuming, which avoids Python's recursion limit.
    stack = [renderer.fill(page.body, is_visible=True)]
    while stack:
        if subgenerator := next(stack[-1], None):
            stack.append(subgenerator)
        else:
            stack.pop()
    return "\n".join(renderer.lines)


def collapse_spaces(text: str) -> str:
    return _SPACES.sub(" ", text) if "  " in text or not text.isprintable() else text


def _is_displayed(element: Element) -> bool:
    tag, attributes = element.tag, element.attributes
    is_hidden = "hidden" in attributes or tag == "dialog" and "open" not in attributes
    return (
        tag not in _NON_RENDERED_TAGS
        and element.style.get("display", "none" if is_hidden else "") != "none"
    )


def _get_list_type(element: Element, default: str) -> str:
    """Return the marker type of a list or list item from its style, falling back to its ``type`` attribute."""
    candidates = [
        *map(_LIST_TYPES.get, element.style.get("list-style", "").split()),
        element.attributes.get("type"),
    ]
    return next(
        (list_type for list_type in candidates if list_type in _LIST_TYPES.values()),
        default,
    )


def _format_list_number(number: int, list_type: str) -> str:
    """Format a number as letters or Roman numerals, falling back to decimal for other types or out-of-range values."""
    formatted, remainder = "", number
    if list_type in "aA":
        while remainder > 0:
            remainder, letter_index = divmod(remainder - 1, 26)
            formatted = chr(ord("a") + letter_index) + formatted
    elif list_type in "iI" and 0 < number < 4000:
        for numeral, value in _ROMAN_NUMERALS.items():
            count, remainder = divmod(remainder, value)
            formatted += numeral * count
    return (formatted.upper() if list_type.isupper() else formatted) or str(number)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    return (
        int(match[1])
        if (match := _INTEGER.match(element.attributes.get(attribute, "")))
        else default
    )


def _display_width(text: str) -> int:
    """Return the width in terminal columns, counting combining marks as 0 and wide East Asian characters as 2."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


@dataclass(frozen=True)
class _Cell:
    column: int
    span: int
    lines: list[str]
    align: str


@dataclass
class _ListState:
    kind: str
    next_number: int = 1
    step: int = 1


class _TextRenderer:
    """Renders elements as lines of text, from top to bottom."""

    def __init__(self, table_depth: int = 0):
        self._n_outer_tables = table_depth
        self.lines: list[str] = []
        self._line: list[str] = []
        self._owes_space = self._owes_blank_line = False
        # ``_lead`` prefixes the next line and includes any pending list markers; ``_indent`` prefixes subsequent lines.
        self._lead = self._indent = ""
        self._open_lists: list[_ListState] = []

    def fill(self, element: Element, is_visible: bool) -> _Steps:
        yield self._element(element, is_visible, is_verbatim=False)
        self._end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()

    def _element(self, element: Element, is_visible: bool, is_verbatim: bool) -> _Steps:
        if not _is_displayed(element):
            return
        tag, style = element.tag, element.style
        is_visible = _is_visible(style, is_visible)
        white_space = style.get(
            "white-space",
            "pre" if is_verbatim or tag in _PREFORMATTED_TAGS else "normal",
        )
        is_verbatim = white_space.startswith(("pre", "break-spaces"))
        display = style.get("display", "block" if tag in _LINE_BREAK_TAGS else "inline")
        if tag == "br":
            self._end_line(even_if_empty=True)
        elif display.startswith(("inline", "contents")) and tag != "table":
            yield from self._children(element, is_visible, is_verbatim)
        else:
            yield from self._block(element, is_visible, is_verbatim)

    def _block(self, element: Element, is_visible: bool, is_verbatim: bool) -> _Steps:
        tag, outer_indent = element.tag, self._indent
        needs_blank_line = tag in _BLANK_LINE_TAGS and not (
            tag in _LIST_TAGS and self._open_lists
        )
        self._end_line()
        self._owes_blank_line |= needs_blank_line
        marker = (
            self._marker(element)
            if tag == "li"
            else INDENT if tag in _INDENTED_TAGS else ""
        )
        self._lead, self._indent = (
            self._lead + marker,
            (self._indent + " " * len(marker))[:MAX_ALIGNED_WIDTH],
        )
        if tag == "table":
            yield from self._table(element, is_visible)
        elif tag in _LIST_TAGS:
            step = -1 if "reversed" in element.attributes else 1
            start = _get_int_attribute(
                element,
                "start",
                len(list(self._parts(element, {"li"}, True))) if step < 0 else 1,
            )
            self._open_lists.append(
                _ListState(
                    _get_list_type(element, "1" if tag == "ol" else "disc"), start, step
                )
            )
            yield from self._children(element, is_visible, is_verbatim)
            self._open_lists.pop()
        else:
            yield from self._children(element, is_visible, is_verbatim)
        self._end_line()
        self._owes_blank_line |= needs_blank_line
        self._lead, self._indent = self._lead[: len(outer_indent)], outer_indent

    def _marker(self, item: Element) -> str:
        list_state = self._open_lists[-1] if self._open_lists else _ListState("disc")
        number = _get_int_attribute(item, "value", list_state.next_number)
        list_type = _get_list_type(item, list_state.kind)
        list_state.next_number = number + list_state.step
        return (
            ""
            if list_type == "none"
            else (
                BULLET
                if list_type == "disc"
                else f"{_format_list_number(number, list_type)}. "
            )
        )

    def _children(
        self, element: Element, is_visible: bool, is_verbatim: bool
    ) -> _Steps:
        children = element.children
        if element.tag == "details" and "open" not in element.attributes:
            children = [
                summary for summary, _ in self._parts(element, {"summary"}, is_visible)
            ][:1]
        for index, child in enumerate(children):
            if isinstance(child, Element):
                yield self._element(child, is_visible, is_verbatim)
            elif not is_visible:
                self._owes_space = True
            elif is_verbatim:
                self._write_verbatim(
                    child.removeprefix("\n")
                    if index == 0 and element.tag in _PREFORMATTED_TAGS
                    else child
                )
            elif text := collapse_spaces(child):
                self._owes_space |= text[0] == " "
                self._write(text.strip(" "))
                self._owes_space |= text[-1] == " "

    def _write_verbatim(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            if index:
                self._end_line(even_if_empty=True)
            self._write(line)

    def _write(self, text: str) -> None:
        if not text:
            return
        if not self._line:
            if self._owes_blank_line and self.lines and self.lines[-1]:
                self.lines.append("")
            self._line, self._lead = [self._lead], self._indent
        elif self._owes_space:
            self._line.append(" ")
        self._line.append(text)
        self._owes_space = self._owes_blank_line = False

    def _end_line(self, even_if_empty: bool = False) -> None:
        if self._line or even_if_empty and self.lines:
            self.lines.append(
                "".join(self._line).replace("\N{NO-BREAK SPACE}", " ").rstrip(" ")
            )
            self._line = []

    def _parts(
        self, parent: Element, tags: set[str], is_visible: bool
    ) -> Iterator[tuple[Element, bool]]:
        """Yield ``(child, is_visible)`` for each displayed child whose tag is in ``tags``."""
        for child in parent.children:
            if (
                isinstance(child, Element)
                and child.tag in tags
                and _is_displayed(child)
            ):
                yield child, _is_visible(child.style, is_visible)

    def _table(self, table: Element, is_visible: bool) -> _Steps:
        for caption, _ in self._parts(table, {"caption"}, is_visible):
            yield self._element(caption, is_visible, is_verbatim=False)
        row_groups = self._parts(table, ROW_GROUPS, is_visible)
        rows = []
        for row_group in sorted(
            row_groups,
            key=lambda group: ("thead", "tbody", "tfoot").index(group[0].tag),
        ):
            yield from self._add_rows(rows, *row_group)
        for line in _align_table_rows(rows):
            self._write(line)
            self._end_line(even_if_empty=True)

    def _add_rows(
        self, rows: list[list[_Cell]], row_group: Element, is_visible: bool
    ) -> _Steps:
        """Append each row's cells to ``rows``, skipping columns occupied by a ``rowspan`` from an earlier row."""
        rowspan_end_by_column: dict[int, int] = {}
        for row_index, (row, is_row_visible) in enumerate(
            self._parts(row_group, {"tr"}, is_visible)
        ):
            cells, column = [], 0
            for cell, _ in self._parts(row, CELLS, is_row_visible):
                if self._n_outer_tables >= MAX_ALIGNED_TABLES:
                    yield self._element(cell, is_row_visible, is_verbatim=False)
                    self._end_line()
                    continue
                while rowspan_end_by_column.get(column, 0) > row_index:
                    column += 1
                colspan = min(
                    max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMN_SPAN
                )
                if (
                    rowspan := _get_int_attribute(cell, "rowspan", 1)
                    or len(row_group.children)
                ) > 1:
                    rowspan_end_by_column |= dict.fromkeys(
                        range(column, min(column + colspan, MAX_ALIGNED_WIDTH)),
                        row_index + rowspan,
                    )
                cell_renderer = _TextRenderer(self._n_outer_tables + 1)
                yield cell_renderer.fill(cell, is_row_visible)
                align = cell.style.get(
                    "text-align", cell.attributes.get("align", "").lower()
                )
                cells.append(_Cell(column, colspan, cell_renderer.lines, align))
                column += colspan
            rows.append([cell for cell in cells if cell.lines])


def _is_visible(style: dict[str, str], is_parent_visible: bool) -> bool:
    return {"visible": True, "hidden": False, "collapse": False}.get(
        style.get("visibility"), is_parent_visible
    )


def _wrap_cell(cell: _Cell) -> _Cell:
    """Wrap a cell's lines at word boundaries, skipping lines whose repeated spaces indicate existing alignment."""

    def wrap_line(line: str) -> list[str]:
        if len(line) <= WRAPPED_WIDTH or "  " in line.lstrip(" "):
            return [line]
        return textwrap.wrap(
            line, WRAPPED_WIDTH, break_long_words=False, break_on_hyphens=False
        ) or [line]

    return replace(
        cell,
        lines=[wrapped_line for line in cell.lines for wrapped_line in wrap_line(line)],
    )


def _align_table_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table, padded so that each column starts just after the widest cell ending before it."""
    last_column = max((cell.column for row in rows for cell in row), default=0)
    rows = [
        [
            _wrap_cell(cell) if cell.column + cell.span <= last_column else cell
            for cell in row
        ]
        for row in rows
    ]
    spans_by_end_column = defaultdict(list)
    for cell in (cell for row in rows for cell in row):
        spans_by_end_column[cell.column + cell.span].append(
            (cell.column, max(map(_display_width, cell.lines)))
        )
    column_offsets, offset = {}, 0
    for column in sorted(
        {*spans_by_end_column, *(cell.column for row in rows for cell in row)}
    ):
        required_offsets = (
            column_offsets[start_column] + width + COLUMN_GAP
            for start_column, width in spans_by_end_column[column]
        )
        column_offsets[column] = offset = min(
            max([offset, *required_offsets]), MAX_ALIGNED_WIDTH
        )

    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        lines = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in row:
            cell_width = (
                column_offsets[cell.column + cell.span]
                - column_offsets[cell.column]
                - COLUMN_GAP
            )
            for line_index, text in enumerate(cell.lines):
                if not text:
                    continue
                unused_width = max(cell_width - _display_width(text), 0)
                start = column_offsets[cell.column] + {
                    "right": unused_width,
                    "center": unused_width // 2,
                }.get(cell.align, 0)
                padding = max(
                    start - line_widths[line_index],
                    COLUMN_GAP if line_widths[line_index] else 0,
                )
                lines[line_index].append(" " * padding + text)
                line_widths[line_index] += padding + _display_width(text)
        yield from map("".join, lines)
