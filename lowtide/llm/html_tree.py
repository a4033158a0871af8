"""Lenient HTML parser that builds an element tree from real-world pages, inferring omitted optional tags.

Follows the HTML standard's tree construction algorithm wherever it affects the visible text or its layout. Runs in
time linear in the page size, regardless of the markup.
"""

import html
import re
from bisect import bisect
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import pairwise

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELLS = frozenset(["td", "th"])
ROW_GROUPS = frozenset(["thead", "tbody", "tfoot"])
BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_FOREIGN_TAGS = frozenset(["svg", "math"])
_TABLE_STRUCTURE_TAGS = ROW_GROUPS | {"table", "tr"}
_TABLE_PARTS = CELLS | ROW_GROUPS | {"tr", "caption"}

# Scope boundaries: tags that stop a search of the stack of open elements.
_TABLE_SCOPE = frozenset(["table", "template"])
_SCOPE = _TABLE_SCOPE | CELLS | {"applet", "button", "caption", "marquee", "object"}
_ITEM_SCOPE = _SCOPE | BLOCKS - {"address", "div", "p"}
_INLINE_SCOPE = _SCOPE | BLOCKS

# Per the standard's adoption agency algorithm, a formatting end tag can cross at most this many open blocks.
_MAX_ADOPTED_BLOCKS = 7

# Maps a start tag to the open elements it implicitly closes and the scope in which to search for them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE),
    "a": ({"a"}, _INLINE_SCOPE),
    "option": ({"option"}, _INLINE_SCOPE),
    "optgroup": ({"optgroup"}, _INLINE_SCOPE),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _ITEM_SCOPE)),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, _INLINE_SCOPE)),
    **dict.fromkeys(HEADINGS, (HEADINGS, _INLINE_SCOPE)),
}

# Every alternative matches to the end of the input if unterminated, which avoids backtracking.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# A numeric character reference with more digits than any valid code point.
_OVERLONG_REFERENCE = re.compile(r"&#\d{20,};?")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    style: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Page:
    body: Element
    title: str | None
    style_sheets: list[str]


def parse(source: str) -> Page:
    """Parse HTML without ever raising. The tree has only a body, since head elements are hidden wherever they occur."""
    builder = _TreeBuilder()
    titles = []
    style_sheets = []
    position = 0
    source = (
        source.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\0", "")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    while markup := _MARKUP.search(source, position):
        if markup.start() > position:
            builder.add_text(_unescape(source[position : markup.start()]))
        is_end_tag, tag, raw_attrs = markup.groups()
        position, tag = markup.end(), tag and tag.lower()
        if tag == "body" and not is_end_tag:
            for name, value in _parse_attributes(raw_attrs).items():
                builder.body.attributes.setdefault(name, value)
        if not tag or tag in ("html", "head", "body"):
            continue
        if is_end_tag:
            builder.close(tag)
            continue
        element = builder.open(tag, _parse_attributes(raw_attrs) if raw_attrs else {})
        if (
            tag in _VOID_TAGS
            or raw_attrs.endswith("/")
            and builder.is_in_foreign_content()
        ):
            builder.pop()
        elif tag in _RAW_TEXT_TAGS:
            end = (
                end_tag.start()
                if (end_tag := _RAW_TEXT_ENDS[tag].search(source, position))
                else len(source)
            )
            text, position = source[position:end], end
            element.children.append(
                _unescape(text) if tag in ("textarea", "title") else text
            )
            if tag == "title" and not builder.is_in_foreign_content():
                titles += element.children
            elif tag == "style":
                media = element.attributes.get("media")
                style_sheets.append(f"@media {media} {{{text}}}" if media else text)
    builder.add_text(_unescape(source[position:]))
    return Page(builder.body, next(iter(titles), None), style_sheets)


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of any duplicate."""
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(source))
    }


def _unescape(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


class _TreeBuilder:
    def __init__(self):
        self.body = Element("body")
        self._open = [self.body]
        # Stack depths of the open elements, by tag and for all blocks, so that lookups never scan the whole stack.
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths: list[int] = []
        # Formatting elements implicitly closed by the end of a block. They are reopened before the next text.
        self._interrupted: dict[str, Element] = {}

    def add_text(self, text: str) -> None:
        if text.strip(" \t\n\f"):
            self._resume_formatting()
        elif self._open[-1].tag in _TABLE_STRUCTURE_TAGS:
            return
        self._insert(text)

    def open(self, tag: str, attributes: dict[str, str]) -> Element:
        if tag in _TABLE_PARTS and not self._prepare_table_for(tag):
            return Element(tag)
        if tag == "table" and self._open[-1].tag in _TABLE_STRUCTURE_TAGS:
            self.close("table")
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._end({"p"}, _SCOPE)
        elif tag not in _TABLE_PARTS:
            self._interrupted.pop(tag, None)
            self._resume_formatting()
        return self._push(Element(tag, attributes))

    def close(self, tag: str) -> None:
        if self._open[-1].tag == tag:
            self.pop()
        elif tag == "br":
            self._insert(Element("br"))
        elif tag in _TABLE_PARTS or tag == "table":
            self._end({tag}, _TABLE_SCOPE)
        elif tag in _INLINE_SCOPE:
            scope = (
                _SCOPE | {"ol", "ul"}
                if tag == "li"
                else frozenset() if tag == "template" else _SCOPE
            )
            if (
                not self._end(HEADINGS if tag in HEADINGS else {tag}, scope)
                and tag == "p"
            ):
                self._insert(Element("p"))
        elif (
            not (self._interrupted.pop(tag, None) or self._end({tag}, _INLINE_SCOPE))
            and tag in _FORMATTING_TAGS
        ):
            self._end_around_blocks(tag)

    def pop(self) -> None:
        tag = self._open.pop().tag
        self._depths[tag].pop()
        if not self._depths[tag]:
            del self._depths[tag]
        if tag in BLOCKS:
            self._block_depths.pop()
        if tag in _SCOPE:
            self._interrupted.clear()

    def is_in_foreign_content(self) -> bool:
        return self._depth_of(_FOREIGN_TAGS, _INLINE_SCOPE) > 0

    def _depth_of(self, tags: set[str], scope: frozenset[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none is in scope."""
        depth = self._innermost(tags)
        return depth if depth and depth >= self._innermost(scope) else 0

    def _innermost(self, tags: set[str] | frozenset[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if tag in self._depths), default=0
        )

    def _end_around_blocks(self, tag: str) -> None:
        """Close a formatting element that contains open blocks (the adoption agency algorithm).

        The blocks are moved out of the element, and their existing children are wrapped in a clone of it.
        """
        depth = self._depth_of({tag}, _SCOPE)
        if (
            not depth
            or len(self._block_depths) - bisect(self._block_depths, depth)
            > _MAX_ADOPTED_BLOCKS
        ):
            return
        formatting_element, *descendants = self._open[depth:]
        self._unwind(depth)
        for parent, element in pairwise([formatting_element, *descendants]):
            if element.tag in BLOCKS:
                parent.children.pop()
        for element in descendants:
            if element.tag in _FORMATTING_TAGS:
                self._interrupted[element.tag] = element
            elif element.tag in BLOCKS:
                self._resume_formatting()
                self._push(element).children = [
                    Element(tag, formatting_element.attributes, element.children)
                ]

    def _end(self, tags: set[str], scope: frozenset[str]) -> bool:
        if depth := self._depth_of(tags, scope):
            self._interrupted |= {
                inner.tag: inner
                for inner in self._open[depth + 1 :]
                if inner.tag in _FORMATTING_TAGS
            }
            self._unwind(depth)
        return depth > 0

    def _unwind(self, depth: int) -> None:
        while len(self._open) > depth:
            self.pop()

    def _resume_formatting(self) -> None:
        for element in self._interrupted.values():
            self._push(Element(element.tag, element.attributes))
        self._interrupted.clear()

    def _prepare_table_for(self, tag: str) -> bool:
        """Unwind to a valid ancestor for ``tag`` and open any implied tbody or tr. Return False outside a table."""
        ancestor_tags = (
            _TABLE_STRUCTURE_TAGS
            if tag in CELLS
            else ROW_GROUPS | {"table"} if tag == "tr" else {"table"}
        )
        if not (depth := self._depth_of(ancestor_tags, _TABLE_SCOPE)):
            return False
        self._unwind(depth + 1)
        if self._open[-1].tag == "table" and (tag in CELLS or tag == "tr"):
            self._push(Element("tbody"))
        if self._open[-1].tag != "tr" and tag in CELLS:
            self._push(Element("tr"))
        return True

    def _push(self, element: Element) -> Element:
        if element.tag in _TABLE_PARTS:
            self._open[-1].children.append(element)
        else:
            self._insert(element)
        self._depths[element.tag].append(len(self._open))
        if element.tag in BLOCKS:
            self._block_depths.append(len(self._open))
        self._open.append(element)
        return element

    def _insert(self, node: Element | str) -> None:
        """Insert a node. Content inside a table but outside its cells goes before the table (foster parenting)."""
        if self._open[-1].tag in _TABLE_STRUCTURE_TAGS:
            depth = self._depth_of({"table"}, frozenset())
            while self._open[depth].tag in _TABLE_STRUCTURE_TAGS:
                depth -= 1
            self._open[depth].children.insert(-1, node)
        else:
            self._open[-1].children.append(node)
