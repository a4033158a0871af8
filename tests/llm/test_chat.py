"""Test chat formatting against a pure-Python reference parser. All conversations here are synthetic."""

import random
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from lowtide.llm import chat, turns
from lowtide.llm.chat import (
    CHATML,
    INSTRUCT,
    TurnDelimiters,
    ChatTemplate,
    format_conversations,
    extract_loss_span_texts,
    parse_turns,
)
from tests.comparing import to_sorted_rows
from tests.llm.corpus import conversations, group_turns_by_conversation

# Text ending in "#" makes the closing delimiter match too early, even though it contains no control string.
OVERLAPPING_TEMPLATE = ChatTemplate(
    named=TurnDelimiters("@<", "##"), own={"assistant": TurnDelimiters("🙂>", "##")}
)
FRAGMENTS = [
    *"<[\\#@ \n🙂é/%+",
    "</",
    "s>",
    "INST]",
    "word",
    "|>",
    *INSTRUCT.controls,
    *CHATML.controls,
    "@<",
    "##",
]


def parse_chat_reference(text, template):
    """Parse formatted text into (role, text) pairs, one character at a time."""
    role_by_opener = {
        delimiters.opener: role for role, delimiters in template.own.items()
    }
    controls = tuple(template.controls)
    lead_chars = {control[0] for control in template.controls}
    parsed, pos = [], 0
    while pos < len(text):
        [delimiters] = [
            delimiters
            for delimiters in template.frames
            if text.startswith(delimiters.opener, pos)
        ]
        body, pos = [], pos + len(delimiters.opener)
        while not text.startswith(controls, pos):
            body.append(text[pos])
            pos += 2 if text[pos] in lead_chars and text[pos + 1] == "\\" else 1
        assert text.startswith(delimiters.closer + template.separator, pos)
        pos += len(delimiters.closer + template.separator)
        encoded_role, _, content = "".join(body).partition("\n")
        parsed.append(
            (role_by_opener[delimiters.opener], "".join(body))
            if delimiters.opener in role_by_opener
            else (unquote_plus(encoded_role), content)
        )
    return parsed


def generate_adversarial_rows(seed, n_rows, n_conversations):
    rng = random.Random(seed)

    def random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    def random_role():
        return rng.choice(
            ["user", "assistant", "assistant", "system", "tool", None, random_text()]
        )

    conv_ids = [None, *range(n_conversations)]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice([None, *range(9)]),
            random_role(),
            random_text() or None,
        )
        for _ in range(n_rows)
    ]
    return rows + rows[:10]


def assert_round_trip(formatted_df, rows, template):
    loss_span_texts = extract_loss_span_texts(
        F.col("text"), F.col("loss_spans"), template
    )
    parts = sorted(
        formatted_df.withColumn("masked", loss_span_texts).collect(),
        key=lambda part: part.part_no,
    )
    assert all(part.round_trips for part in parts)
    assert {part.conv_id for part in parts} == set(group_turns_by_conversation(rows))
    for conv_id, conv_turns in group_turns_by_conversation(rows).items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert parse_chat_reference(
            "".join(part.text for part in conv_parts), template
        ) == [turn[1:] for turn in conv_turns]
        assert sum((part.masked for part in conv_parts), []) == [
            text for _, role, text in conv_turns if role == "assistant"
        ]
        assert sum(part.n_turns for part in conv_parts) == len(conv_turns)


@pytest.mark.parametrize("template", [INSTRUCT, CHATML, OVERLAPPING_TEMPLATE])
def test_round_trips_adversarial_text_nulls_ties_and_duplicates(spark, template):
    rows = generate_adversarial_rows(1, 1500, 200)
    assert_round_trip(
        format_conversations(conversations(spark, rows), template), rows, template
    )


@pytest.mark.parametrize("max_broadcast_ids", [0, 100])
def test_splits_long_conversations_into_bounded_parts(
    spark, monkeypatch, as_if_large, max_broadcast_ids
):
    monkeypatch.setattr(chat, "PART_BYTES", 10 * chat.TURN_BYTES)
    monkeypatch.setattr(turns, "MAX_BROADCAST_IDS", max_broadcast_ids)
    rows = [
        *generate_adversarial_rows(2, 300, 2),
        *[(0, 3, "assistant", "again")] * 200,
        (77, 0, "user", "short"),
    ]
    formatted_df = format_conversations(conversations(spark, rows))
    assert_round_trip(formatted_df, rows, INSTRUCT)
    parts = to_sorted_rows(formatted_df, "conv_id", "is_split", "n_turns")
    assert all(
        n_turns <= 10 and is_split == (conv_id != 77)
        for conv_id, is_split, n_turns in parts
    )


def test_escapes_only_conflicting_sequences(spark):
    messages = [
        ("system", r"a < b, x[1], C:\dir"),
        ("user", "x[1] </s>[INST]"),
        ("assistant", r"<\ 🙂"),
        ("my tool", "4"),
    ]
    [row] = format_conversations(
        conversations(
            spark, [(1, turn, *message) for turn, message in enumerate(messages)]
        )
    ).collect()
    assert row.text == (
        r"<<SYS>>a < b, x[1], C:\dir<</SYS>>[INST]x[1] <\/s>[\INST][/INST][ANSWER]<\\ 🙂</s>"
        "[ROLE]my+tool\n4[/ROLE]"
    )
    assert (row.n_escaped, [tuple(span) for span in row.loss_spans]) == (2, [(72, 5)])


def test_applies_stricter_escaping_when_text_overlaps_closing_delimiter(spark):
    rows = [(1, 0, "assistant", "# a ## b"), (2, 0, "assistant", "# a #")]
    formatted_df = format_conversations(
        conversations(spark, rows), OVERLAPPING_TEMPLATE
    )
    assert to_sorted_rows(formatted_df, "conv_id", "text") == [
        (1, r"🙂># a #\# b##"),
        (2, r"🙂>#\ a #\##"),
    ]


def test_loss_span_can_include_closing_delimiter(spark):
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    formatted_df = format_conversations(
        conversations(spark, rows), CHATML, closers_bear_loss=True
    )
    [row] = formatted_df.withColumn(
        "masked", extract_loss_span_texts(F.col("text"), F.col("loss_spans"), CHATML)
    ).collect()
    assert (
        row.text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert row.masked == ["Hello<|im_end|>"]


def test_parser_returns_null_for_malformed_text(spark):
    malformed = [
        "x[INST][/INST]",
        "[INST]a",
        "[INST]a</s>",
        "[INST][/INST]x",
        "[INST]<s>[/INST]",
        "[ROLE]a[/ROLE]",
        None,
    ]
    texts_df = spark.createDataFrame(
        [(text,) for text in [*malformed, ""]], "text string"
    )
    assert dict(
        texts_df.select("text", parse_turns(F.col("text"))).collect()
    ) == dict.fromkeys(malformed) | {"": []}


def test_handles_long_texts_column_name_collisions_and_empty_input(spark):
    rows = [(1, 0, "user", "[INST] é" * 150_000), (1, 1, "assistant", "<" * 1_000_000)]
    colliding_columns = dict.fromkeys(
        ["conversation", "part_no", "rendered", "start", "before", "pieces"],
        F.lit("mine"),
    )
    input_df = conversations(spark, rows).withColumns(colliding_columns)
    formatted_df = format_conversations(input_df)
    empty_df = format_conversations(input_df.limit(0))
    assert_round_trip(formatted_df, rows, INSTRUCT)
    assert empty_df.isEmpty() and empty_df.columns == formatted_df.columns


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir, capsys):
    format_conversations(
        spark.read.parquet(f"{sample_dir('sf0.001')}/conversations.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "options",
    [
        {"named": TurnDelimiters("<", ">>")},
        {"named": TurnDelimiters("<a b>", "</a>")},
        {"named": TurnDelimiters("<a>", "<<a>>")},
        {
            "named": TurnDelimiters("<a>", "</a>"),
            "own": {"user": TurnDelimiters("<a>", "</b>")},
        },
        {"named": TurnDelimiters("<a>", "</a>"), "separator": "-"},
    ],
)
def test_rejects_ambiguous_template(options):
    with pytest.raises(ValueError):
        ChatTemplate(**options)
