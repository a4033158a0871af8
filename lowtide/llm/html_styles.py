"""CSS cascade over a page's embedded style sheets and inline styles, limited to properties that affect its text.

Supports type, class, ID and attribute selectors and structural pseudo-classes, with descendant, child and sibling
combinators. Assumes a desktop viewport with no user interaction: rules for other media, dynamic pseudo-classes such as
``:hover`` and logical pseudo-classes such as ``:not`` are ignored. Each element is visited once.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat
from typing import NamedTuple

from lowtide.llm.html_tree import Element, Page

VIEWPORT_WIDTH_PX = 1280

_PIXELS_PER_UNIT = {"px": 1, "em": 16, "rem": 16}
_WIDTH_MEDIA_QUERY = re.compile(
    r"\(\s*(min|max)-width\s*:\s*(\d{1,9}(?:\.\d+)?)(px|r?em)\s*\)"
)
_COMBINATORS = (">", "+", "~")
_SUPPORTED_PROPERTIES = frozenset(
    ["display", "list-style", "text-align", "visibility", "white-space"]
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_SIMPLE_SELECTOR = re.compile(
    r"""[.#]?[\w-]++|\*|:[a-z-]++(?:\(\w++\))?|\[[\w-]++(?:=["']?[\w-]++["']?)?\]"""
)
_COMPOUND_SELECTOR = re.compile(rf"(?:{_SIMPLE_SELECTOR.pattern})++")
# Inline styles have higher specificity than any selector.
_INLINE_SPECIFICITY = (1, 0, 0, 0)


class _Declaration(NamedTuple):
    """A CSS declaration. For a given property, the declaration that sorts last takes precedence."""

    is_important: bool
    specificity: tuple[int, ...]
    position: tuple[int, int]
    name: str
    value: str


@dataclass(eq=False)
class _Step:
    """A compound selector in a selector chain. The element related by ``combinator`` must match the ``outer`` step."""

    features: frozenset[str]
    outer: "_Step | None"
    combinator: str
    declarations: list[_Declaration] = field(default_factory=list)


def apply_styles(page: Page) -> None:
    """Set each element's ``style``. The body is forced visible, since pages that hide it reveal it with a script."""
    step_index = _index_selector_steps(page.style_sheets)
    stack = [([Element("html", children=[page.body])], set(), {None})]
    while stack:
        children, parent_matches, ancestor_matches = stack.pop()
        siblings = [child for child in children if isinstance(child, Element)]
        matches_by_combinator = {
            ">": parent_matches,
            " ": ancestor_matches,
            "+": set(),
            "~": set(),
        }
        for element, pseudo_classes in zip(
            siblings,
            _get_positional_pseudo_classes(siblings) if step_index else repeat(None),
        ):
            features = (
                _get_simple_selectors(element) | pseudo_classes if step_index else ()
            )
            candidates = (
                step
                for feature in features
                for step in step_index.get(feature, ())
                if step.features <= features
            )
            matches = {
                step
                for step in candidates
                if step.outer in matches_by_combinator[step.combinator]
            }
            declarations = [
                declaration for step in matches for declaration in step.declarations
            ]
            if "style" in element.attributes:
                declarations += _parse_declarations(
                    element.attributes["style"], _INLINE_SPECIFICITY, 0
                )
            element.style = {
                declaration.name: declaration.value
                for declaration in sorted(declarations)
            }
            stack.append(
                (
                    element.children,
                    matches,
                    ancestor_matches | matches if matches else ancestor_matches,
                )
            )
            matches_by_combinator["+"] = matches
            matches_by_combinator["~"] |= matches
    page.body.style |= {"display": "block", "visibility": "visible"}


def _get_positional_pseudo_classes(siblings: list[Element]) -> Iterator[set[str]]:
    """Yield the structural pseudo-classes that each sibling matches, such as ``:first-child`` or ``:last-of-type``."""
    tag_counts = Counter(element.tag for element in siblings)
    running_counts = Counter()
    for child_position, element in enumerate(siblings, 1):
        running_counts[element.tag] += 1
        pseudo_classes = {":root"} if element.tag == "html" else set()
        positions = {
            "child": (child_position, len(siblings)),
            "of-type": (running_counts[element.tag], tag_counts[element.tag]),
        }
        for suffix, (position, count) in positions.items():
            conditions = {
                "first": position == 1,
                "last": position == count,
                "only": count == 1,
            }
            pseudo_classes.update(
                f":{prefix}-{suffix}"
                for prefix, is_match in conditions.items()
                if is_match
            )
            pseudo_classes.update(
                f":nth-{suffix}({argument})"
                for argument in (position, "odd" if position % 2 else "even")
            )
        yield pseudo_classes


def _get_simple_selectors(element: Element) -> set[str]:
    """Return the universal, type, ID, class and attribute selectors that match an element."""
    attributes = element.attributes
    selectors = {"*", element.tag, f"#{attributes.get('id', '')}"}
    selectors.update(f".{name}" for name in attributes.get("class", "").split())
    for name, value in attributes.items():
        selectors.update([f"[{name}]", f"[{name}={value}]"])
    return selectors


def _index_selector_steps(style_sheets: list[str]) -> dict[str, list[_Step]]:
    """Build an index of selector steps, keyed by each step's most specific simple selector."""
    step_index = defaultdict(list)
    for rule_number, (selector, declaration_block) in enumerate(
        _iter_css_rules(style_sheets)
    ):
        chain = _parse_selector(selector)
        ranks = [
            _specificity_rank(feature) for step in chain for feature in step.features
        ]
        if chain and (
            declarations := _parse_declarations(
                declaration_block, (0, *map(ranks.count, (3, 2, 1))), rule_number
            )
        ):
            chain[-1].declarations = declarations
            for step in chain:
                step_index[max(step.features, key=_specificity_rank)].append(step)
    return step_index


def _iter_css_rules(style_sheets: list[str]) -> Iterator[tuple[str, str]]:
    """Yield ``(selector, declaration block)`` for each selector whose enclosing at-rules apply."""
    for style_sheet in style_sheets:
        # The stack stores each open block's prelude and whether the rules nested in it apply.
        tokens = re.split(r"([{}])", _COMMENT.sub("", style_sheet))
        block_stack = [("", True)]
        for text, brace in zip(tokens[::2], tokens[1::2]):
            if brace == "{":
                prelude = text.rpartition(";")[2].strip()
                block_stack.append(
                    (prelude, block_stack[-1][1] and _at_rule_applies(prelude.lower()))
                )
            elif (
                len(block_stack) > 1
                and not (prelude := block_stack.pop()[0]).startswith("@")
                and block_stack[-1][1]
            ):
                # Commas inside parentheses, as in ``:not(a, b, c)``, do not separate selectors.
                yield from (
                    (selector, text)
                    for selector in re.sub(
                        r"\([^(),]*+,[^()]*+\)", "()", prelude
                    ).split(",")
                )


def _at_rule_applies(prelude: str) -> bool:
    if prelude.startswith("@media"):
        return any(map(_matches_media_query, prelude.removeprefix("@media").split(",")))
    return prelude.startswith(("@layer", "@supports")) and not prelude.startswith(
        "@supports not"
    )


def _matches_media_query(query: str) -> bool:
    def matches_condition(condition: str) -> bool:
        if not (width_match := _WIDTH_MEDIA_QUERY.fullmatch(condition)):
            return condition in ("all", "screen")
        pixels = float(width_match[2]) * _PIXELS_PER_UNIT[width_match[3]]
        return (
            pixels <= VIEWPORT_WIDTH_PX
            if width_match[1] == "min"
            else pixels >= VIEWPORT_WIDTH_PX
        )

    query = " ".join(query.split()).removeprefix("only ")
    return query.startswith("not ") != all(
        map(matches_condition, query.removeprefix("not ").split(" and "))
    )


def _parse_selector(selector: str) -> list[_Step]:
    """Parse a selector into steps from left to right, returning an empty list if its syntax is unsupported."""
    chain = []
    tokens = re.sub("[>+~]", r" \g<0> ", selector).split()
    for prev_token, token in zip(["", *tokens], tokens):
        if _COMPOUND_SELECTOR.fullmatch(token):
            unquoted_features = (
                re.sub("[\"']", "", feature)
                for feature in _SIMPLE_SELECTOR.findall(token)
            )
            features = frozenset(
                feature.lower() if feature[0].isalpha() else feature
                for feature in unquoted_features
            )
            chain.append(
                _Step(
                    features,
                    chain[-1] if chain else None,
                    prev_token if prev_token in _COMBINATORS else " ",
                )
            )
        elif (
            token not in _COMBINATORS
            or prev_token in _COMBINATORS
            or tokens[-1] in _COMBINATORS
        ):
            return []
    return chain


def _specificity_rank(feature: str) -> int:
    """Return a simple selector's specificity tier: ID > class, attribute or pseudo-class > type > universal."""
    return {"#": 3, ".": 2, "[": 2, ":": 2, "*": 0}.get(feature[0], 1)


def _parse_declarations(
    text: str, specificity: tuple[int, ...], rule_number: int
) -> list[_Declaration]:
    declarations = []
    for index, declaration in enumerate(text.lower().split(";")):
        name, _, raw_value = declaration.partition(":")
        value, is_important, _ = raw_value.partition("!")
        if (name := name.strip().removesuffix("-type")) in _SUPPORTED_PROPERTIES:
            declarations.append(
                _Declaration(
                    bool(is_important),
                    specificity,
                    (rule_number, index),
                    name,
                    value.strip(),
                )
            )
    return declarations
