"""Chat template formatting with round-trip validation, using only DataFrame functions.

Formatted text follows the grammar ``(opener body closer separator)*``. Like a tokenizer, the parser recognizes a
control string at any position. Each turn is first rendered unescaped and parsed back. If it does not round-trip, its
body is escaped with progressively broader patterns. The assembled text is then validated with a final round trip.

Escaping inserts a backslash after the first character of a control string, as in ``<\\/s>``, so that the control string
no longer appears in the text. Backslashes anywhere else are literal.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowtide.llm.expressions import evaluate_once
from lowtide.llm.turns import TURN_ORDER, normalize_turns, split_by_size

# Long conversations are split into parts of about PART_BYTES. Each turn adds TURN_BYTES of overhead to its text size.
PART_BYTES = 1 << 19
TURN_BYTES = 256


class TurnDelimiters(NamedTuple):
    opener: str
    closer: str


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters for a chat format. Roles not in ``own`` use ``named``, with the role name on the first line.

    ``reserved`` lists the model's other special tokens, which must not appear in the text either.
    """

    named: TurnDelimiters
    own: Mapping[str, TurnDelimiters] = field(default_factory=dict)
    separator: str = ""
    reserved: Sequence[str] = ()

    def __post_init__(self):
        if any(
            len(control) < 2 or re.search(r"[\s\\]", control)
            for control in self.controls
        ):
            raise ValueError(
                "A control string needs two characters or more, without white space or backslashes"
            )
        if any(inner in outer for inner, outer in permutations(self.controls, 2)):
            raise ValueError("No control string may contain another")
        if (
            len({delimiters.opener for delimiters in self.frames}) < len(self.frames)
            or self.separator.strip()
        ):
            raise ValueError(
                "Each frame needs an opener of its own, and the separator may only be white space"
            )

    @property
    def frames(self) -> list[TurnDelimiters]:
        return [self.named, *self.own.values()]

    @property
    def controls(self) -> list[str]:
        return sorted({*chain(*self.frames), *self.reserved})

    @property
    def lead_pattern(self) -> str:
        """Regex that matches the first character of any control string."""
        return f"[{_escape_regex_chars(control[0] for control in self.controls)}]"

    @property
    def control_pattern(self) -> str:
        return f"(?={self.lead_pattern})(?:{'|'.join(map(_escape_regex_chars, self.controls))})"

    @property
    def conflict_patterns(self) -> list[str]:
        """Patterns to escape, narrowest first. The last guarantees that no control string starts inside a body."""
        return [
            rf"{self.lead_pattern}(?=\\)|(?={self.control_pattern}).",
            self.lead_pattern,
        ]


# Templates for two common chat model families.
INSTRUCT = ChatTemplate(
    named=TurnDelimiters("[ROLE]", "[/ROLE]"),
    own={
        "system": TurnDelimiters("<<SYS>>", "<</SYS>>"),
        "user": TurnDelimiters("[INST]", "[/INST]"),
        "assistant": TurnDelimiters("[ANSWER]", "</s>"),
    },
    reserved=("<s>",),
)
CHATML = ChatTemplate(
    named=TurnDelimiters("<|im_start|>", "<|im_end|>"),
    separator="\n",
    reserved=("<|endoftext|>",),
)
TEMPLATES = {"instruct": INSTRUCT, "chatml": CHATML}


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    loss_roles: Sequence[str] = ("assistant",),
    closers_bear_loss: bool = False,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as formatted conversations with a loss mask.

    Returns one row per conversation with ``conv_id``; the formatted ``text``; ``loss_spans``, the zero-based ``start``
    and ``length`` in code points of each turn's text for ``loss_roles``; ``n_turns``; ``n_escaped``, the number of
    turns that needed escaping; and ``round_trips``, whether ``parse_turns`` reproduces the input exactly. Conversations
    larger than ``PART_BYTES`` are flagged ``is_split`` and split into multiple rows at turn boundaries; concatenating
    them in ``part_no`` order gives the full text. A single turn is never split, regardless of length.

    A null role or text is treated as empty, and invalid UTF-8 bytes become the replacement character. Rows with a null
    id form one conversation. Null turn numbers sort first, ties are broken by role and text, and duplicate rows are
    kept as separate turns. All other columns are dropped, and empty input produces empty output.
    """
    rendered = F.col("rendered")
    delimiters = _get_role_delimiters(template)
    running_window = (
        Window.partitionBy("part")
        .orderBy(*TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    head_len = F.when(
        _has_role_delimiters(template), F.length(delimiters["opener"])
    ).otherwise(F.instr(rendered, "\n"))
    tail_len = len(template.separator) + (
        0 if closers_bear_loss else F.length(delimiters["closer"])
    )
    span = F.struct(
        (F.col("start") + head_len).alias("start"),
        (F.length(rendered) - head_len - tail_len).alias("length"),
    )
    loss_span = F.when(F.col("role").isin(*loss_roles), span).alias("loss_span")
    piece = F.struct(
        "start", rendered, _source_turn_struct().alias("source"), loss_span
    )
    pieces = F.col("pieces")
    return (
        # Render after the shuffle so that each text is shuffled only once.
        _split_into_parts(normalize_turns(turns))
        .repartition("part")
        .select("*", F.inline(F.array(_render_turn(template))))
        .withColumn(
            "start",
            (F.sum(F.length(rendered)).over(running_window) - F.length(rendered)).cast(
                "int"
            ),
        )
        .groupBy("part")
        .agg(
            F.sort_array(F.collect_list(piece)).alias("pieces"),
            F.count_if("is_escaped").alias("n_escaped"),
        )
        .withColumn("text", F.array_join(pieces["rendered"], ""))
        .select(
            "part.*",
            "text",
            F.array_compact(pieces["loss_span"]).alias("loss_spans"),
            F.size(pieces).cast("long").alias("n_turns"),
            "n_escaped",
            parse_turns(F.col("text"), template)
            .eqNullSafe(pieces["source"])
            .alias("round_trips"),
        )
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse formatted text into an array of turns with ``role`` and unescaped ``text``. Returns null if malformed."""
    closer_by_opener = _create_literal_map(dict(template.frames))
    role_by_opener = _create_literal_map(
        {delimiters.opener: role for role, delimiters in template.own.items()}
    )

    def parse_named_turn(body: Column) -> Column:
        name_end = F.instr(body, "\n")
        role = F.try_url_decode(F.left(body, name_end - 1))
        return F.when(
            (name_end > 0) & role.isNotNull(),
            _turn_struct(role, F.substr(body, name_end + 1)),
        )

    def parse_turn(markers: Column, segments: Column, i: Column) -> Column:
        opener, closer = markers[i], F.get(markers, i + 1)
        is_valid = (F.try_element_at(closer_by_opener, opener) == closer) & (
            F.get(segments, i + 2) == template.separator
        )

        def with_role(body: Column) -> Column:
            role_turn = _turn_struct(F.try_element_at(role_by_opener, opener), body)
            return F.when(
                opener == template.named.opener, parse_named_turn(body)
            ).otherwise(role_turn)

        return F.when(
            is_valid, evaluate_once(unescape(segments[i + 1], template), with_role)
        )

    def parse_tokens(tokens: Column) -> Column:
        markers = tokens["markers"]
        segments = tokens["gaps"]
        opener_indices = F.filter(
            F.transform(markers, lambda _, i: i), lambda i: i % 2 == 0
        )
        turns = F.transform(opener_indices, lambda i: parse_turn(markers, segments, i))
        return evaluate_once(
            turns,
            lambda parsed: F.when(
                (segments[0] == "") & F.forall(parsed, F.isnotnull), parsed
            ),
        )

    markers = F.regexp_extract_all(text, F.lit(template.control_pattern), 0).alias(
        "markers"
    )
    return evaluate_once(
        F.struct(markers, F.split(text, template.control_pattern).alias("gaps")),
        parse_tokens,
    )


def extract_loss_span_texts(
    text: Column, loss_spans: Column, template: ChatTemplate = INSTRUCT
) -> Column:
    """Return the unescaped substring of the formatted text for each of the ``loss_spans``."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substr(text, span["start"] + 1, span["length"]), template
        ),
    )


def unescape(body: Column, template: ChatTemplate = INSTRUCT) -> Column:
    return F.when(
        body.contains("\\"),
        F.regexp_replace(body, rf"({template.lead_pattern})\\", "$1"),
    ).otherwise(body)


def _split_into_parts(turns: DataFrame) -> DataFrame:
    def with_part(df: DataFrame, part_no: Column, is_split: bool) -> DataFrame:
        part = F.struct(
            "conversation.conv_id",
            part_no.alias("part_no"),
            F.lit(is_split).alias("is_split"),
        )
        return df.select(part.alias("part"), *TURN_ORDER)

    short_df, long_df = split_by_size(
        turns, F.octet_length("role") + F.octet_length("text") + TURN_BYTES, PART_BYTES
    )
    unsplit = with_part(short_df, F.lit(0).cast("long"), False)
    return (
        unsplit
        if long_df is None
        else unsplit.union(with_part(long_df, F.expr(f"before div {PART_BYTES}"), True))
    )


def _render_turn(template: ChatTemplate) -> Column:
    """Render a turn with the lowest escaping level that round-trips, as ``struct(rendered, is_escaped)``."""
    delimiters = _get_role_delimiters(template)
    named_body = F.concat(F.url_encode("role"), F.lit("\n"), "text")
    body = F.when(_has_role_delimiters(template), F.col("text")).otherwise(named_body)

    def render(content: Column, is_escaped: bool) -> Column:
        rendered = F.concat(
            delimiters["opener"],
            content,
            delimiters["closer"],
            F.lit(template.separator),
        )
        return F.struct(
            rendered.alias("rendered"), F.lit(is_escaped).alias("is_escaped")
        )

    def escape_if_needed(candidate: Column, pattern: Column) -> Column:
        round_trips = parse_turns(candidate["rendered"], template).eqNullSafe(
            F.array(_source_turn_struct())
        )
        return F.when(round_trips, candidate).otherwise(
            render(F.regexp_replace(body, pattern, F.lit(r"$0\\")), True)
        )

    return F.aggregate(
        F.lit(template.conflict_patterns), render(body, False), escape_if_needed
    )


def _get_role_delimiters(template: ChatTemplate) -> Column:
    def get_delimiter(name: str) -> Column:
        by_role = _create_literal_map(
            {
                role: getattr(delimiters, name)
                for role, delimiters in template.own.items()
            }
        )
        return F.coalesce(
            F.try_element_at(by_role, "role"), F.lit(getattr(template.named, name))
        ).alias(name)

    return F.struct(*map(get_delimiter, TurnDelimiters._fields))


def _has_role_delimiters(template: ChatTemplate) -> Column:
    return F.col("role").isin(*template.own)


def _source_turn_struct() -> Column:
    return _turn_struct(F.col("role"), F.col("text"))


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _create_literal_map(values: Mapping[str, str]) -> Column:
    return F.create_map(*map(F.lit, chain(*values.items()))).cast("map<string, string>")


def _escape_regex_chars(characters: Iterable[str]) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in characters)
