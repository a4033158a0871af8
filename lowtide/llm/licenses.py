"""Detect licenses by compiling their templates into a word-level nondeterministic finite automaton (NFA).

Required text compiles to a chain of transitions, and an optional region adds an epsilon transition that skips it.
A variable region compiles to an alternation, a wildcard self-loop, or a word sequence checked against its own regex.
Case and punctuation are ignored, but a single missing, inserted or changed word in required text prevents a match.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from lowtide.llm import tasks
from lowtide.llm.license_templates import TEMPLATES, LicenseTemplate
from lowtide.llm.tables import text_or_empty, with_struct_fields
from lowtide.llm.words import EncodedWords

# Match length, in words, that scores 0.5.
HALF_SCORE_WORDS = 4

# Symbol for out-of-vocabulary words, also used as the label of wildcard transitions.
_ANY_WORD = 0
_REGION = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>(?!>)", re.DOTALL)
_MATCH_ATTRIBUTE = re.compile(r';\s*match="(.*)"', re.DOTALL)
_LITERAL_ALTERNATIVES = re.compile(r"(?:[\w\s,/'|-]|(?<=\w)\.)+")
_WILDCARD = re.compile(r"\.(?:[*+]|\{\d*,\d*\})")
# Syntax allowed in a word-level pattern: letters, digits, spaces, character classes, groups and quantifiers.
_WORD_LEVEL_PATTERN = re.compile(
    r"(?:[^\W_]|\\[dDsSw]|\[[^\]]*\]|\{\d*,?\d*\}|\(\?:|[ .()|?*+])+"
)
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Find all license template matches in the full text of each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Adds ``n_words``;
    ``license_matches``, ordered by position, with the template's ``label`` and ``kind`` and the zero-based ``start``
    and ``length`` in words of its shortest match at that position; the sorted distinct ``labels``; and a ``score``
    that is 0 when nothing matches and approaches 1 as the longest match grows.

    All overlapping matches are reported, with ties in template order. Null or empty text has no words and no matches.
    Rows are processed independently without a shuffle, so ids and duplicate rows do not affect the result. Existing
    columns with the four output names are overwritten.
    """
    automaton = TemplateAutomaton(templates)

    def scan_batch(texts: pa.Array) -> tasks.Columns:
        normalized = [
            text.translate(_NORMALIZATION_TABLE)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        words = EncodedWords.of(pa.array(normalized, pa.binary()).view(pa.string()))
        matches = [[] for _ in normalized]
        for row, start, length, template in automaton.find(words):
            matches[row].append((template.label, template.kind, start, length))
        max_lengths = np.array(
            [
                max((length for *_, length in row_matches), default=0)
                for row_matches in matches
            ]
        )
        return {
            "n_words": words.counts,
            "license_matches": matches,
            "labels": [
                sorted({label for label, *_ in row_matches}) for row_matches in matches
            ],
            "score": max_lengths / (max_lengths + HALF_SCORE_WORDS),
        }

    match_type = "struct<label: string, kind: string, start: long, length: long>"
    schema = f"n_words long, license_matches array<{match_type}>, labels array<string>, score double"
    return with_struct_fields(docs, tasks.per_text(scan_batch, schema, text_or_empty()))


class TemplateAutomaton:
    """A single NFA for a list of templates, all sharing start state 0.

    A region's ``match`` pattern is applied to its words joined by single spaces. Patterns that require punctuation are
    rejected, because normalization strips it before matching.
    """

    def __init__(self, templates: Sequence[LicenseTemplate]):
        self._symbols: dict[bytes, int] = {b" ": _ANY_WORD}
        self._moves: list[dict[int, list[int]]] = [defaultdict(list)]
        self._jumps: list[list[int]] = [[]]
        self._tests: dict[int, tuple[regex.Pattern, int]] = {}
        self._accepting: dict[int, LicenseTemplate] = {}
        for template in templates:
            self._accepting[
                self._compile(_trim_optional_regions(_parse_markup(template.markup)), 0)
            ] = template

        # Almost all start positions fail within two words, so collect the valid bigrams for a vectorized prefilter.
        start_bigrams = []
        for first in self._moves[0]:
            states = self._step({0}, first)
            next_symbols = {second for state in states for second in self._moves[state]}
            allows_any_word = _ANY_WORD in next_symbols or states & {
                *self._accepting,
                *self._tests,
            }
            start_bigrams += [
                first << 32 | second
                for second in (
                    self._symbols.values() if allows_any_word else next_symbols
                )
            ]
        self._openings = np.array(start_bigrams, np.int64)

    def find(
        self, words: EncodedWords
    ) -> Iterator[tuple[int, int, int, LicenseTemplate]]:
        """Yield the row index, start, length and template of every match."""
        template_words = pa.array(list(self._symbols), pa.binary()).view(pa.string())
        symbols = np.pad(
            pc.index_in(words.vocabulary, template_words)
            .fill_null(_ANY_WORD)
            .to_numpy()[words.codes],
            (0, 1),
        )
        starts = np.flatnonzero(symbols)
        starts = starts[
            np.isin(
                symbols[starts].astype(np.int64) << 32 | symbols[starts + 1],
                self._openings,
            )
        ]
        for start, row in zip(
            starts.tolist(),
            (np.searchsorted(words.bounds, starts, "right") - 1).tolist(),
        ):
            states, active_regions, lengths = {0}, [], {}
            for position in range(start, words.bounds[row + 1]):
                active_regions += (
                    (*self._tests[state], "") for state in states & self._tests.keys()
                )
                states = self._step(states, int(symbols[position]))
                if active_regions:
                    active_regions, exit_states = _advance_pattern_regions(
                        active_regions, words.vocabulary[words.codes[position]].as_py()
                    )
                    states |= self._with_jumps(exit_states)
                if not (states or active_regions):
                    break
                lengths = (
                    dict.fromkeys(states & self._accepting.keys(), position - start + 1)
                    | lengths
                )
            for state in sorted(lengths):
                yield row, start - int(words.bounds[row]), lengths[
                    state
                ], self._accepting[state]

    def _step(self, states: set[int], symbol: int) -> set[int]:
        transitions = (
            self._moves[state].get(label, ())
            for state in states
            for label in {symbol, _ANY_WORD}
        )
        return self._with_jumps(
            [target for targets in transitions for target in targets]
        )

    def _with_jumps(self, stack: list[int]) -> set[int]:
        closure = set()
        while stack:
            if (state := stack.pop()) not in closure:
                closure.add(state)
                stack += self._jumps[state]
        return closure

    def _compile(self, regions: list[tuple], state: int) -> int:
        """Add transitions for ``regions`` starting from ``state`` and return the end state."""
        for kind, content in regions:
            if kind == "word":
                state = self._move(
                    state, self._symbols.setdefault(content, len(self._symbols))
                )
            elif kind == "choice":
                state = self._meet([self._compile(branch, state) for branch in content])
            elif content in (".*", ".+"):
                state = (
                    self._move(state, _ANY_WORD)
                    if content == ".+"
                    else self._meet([state])
                )
                self._moves[state][_ANY_WORD].append(state)
                state = self._meet([state])
            else:
                pattern = regex.compile(content, regex.IGNORECASE)
                entry_state = self._meet([state])
                state = self._meet([entry_state] if pattern.fullmatch("") else [])
                self._tests[entry_state] = pattern, state
        return state

    def _move(self, state: int, symbol: int) -> int:
        target = self._meet([])
        self._moves[state][symbol].append(target)
        return target

    def _meet(self, states: list[int]) -> int:
        """Add and return a new state with an epsilon transition from each of ``states``."""
        self._moves.append(defaultdict(list))
        self._jumps.append([])
        for state in states:
            self._jumps[state].append(len(self._jumps) - 1)
        return len(self._jumps) - 1


def _advance_pattern_regions(
    active_regions: list[tuple], word: str
) -> tuple[list[tuple], list[int]]:
    """Consume one word and return the regions that can still match, plus the exit states of those that fully match."""
    extended = (
        (pattern, exit_state, f"{text} {word}".lstrip(" "))
        for pattern, exit_state, text in active_regions
    )
    matches = {
        region: match
        for region in extended
        if (match := region[0].fullmatch(region[2], partial=True))
    }
    return list(matches), [
        exit_state for (_, exit_state, _), match in matches.items() if not match.partial
    ]


def _parse_markup(markup: str) -> list[tuple]:
    """Parse SPDX markup into regions of kind ``word``, ``choice`` (between region lists), ``anything`` or ``pattern``."""
    parts = _REGION.split(markup)
    stack = [_parse_literal_words(parts[0])]
    for tag, attributes, text in zip(parts[1::3], parts[2::3], parts[3::3]):
        if tag == "beginOptional":
            stack.append([])
        elif tag == "var":
            stack[-1].append(
                _parse_variable_region(
                    match[1] if (match := _MATCH_ATTRIBUTE.search(attributes)) else ".*"
                )
            )
        elif len(stack) > 1:
            optional = stack.pop()
            stack[-1].append(("choice", [optional, []]))
        else:
            raise ValueError(f"An optional region ends that never began: {markup[:60]}")
        stack[-1] += _parse_literal_words(text)
    if len(stack) > 1:
        raise ValueError(f"An optional region never ends: {markup[:60]}")
    return stack[0]


def _parse_literal_words(text: str) -> list[tuple]:
    return [
        ("word", word) for word in text.encode().translate(_NORMALIZATION_TABLE).split()
    ]


def _parse_variable_region(pattern: str) -> tuple:
    if _LITERAL_ALTERNATIVES.fullmatch(pattern):
        return "choice", [
            _parse_literal_words(alternative) for alternative in pattern.split("|")
        ]
    if not _WORD_LEVEL_PATTERN.fullmatch(pattern):
        raise ValueError(
            f"The pattern {pattern} cannot be tested on words without their punctuation"
        )
    return "anything" if _WILDCARD.fullmatch(pattern) else "pattern", pattern


def _trim_optional_regions(regions: list[tuple]) -> list[tuple]:
    """Drop leading and trailing optional or wildcard regions, which cannot affect whether a template matches."""
    required_indices = [
        i
        for i, (kind, content) in enumerate(regions)
        if kind != "anything" and all(content)
    ]
    if not required_indices or regions[required_indices[0]][0] == "pattern":
        raise ValueError("A template needs some mandatory wording before any pattern")
    return regions[required_indices[0] : required_indices[-1] + 1]
