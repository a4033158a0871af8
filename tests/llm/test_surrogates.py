"""Tests that PII surrogates preserve the Unicode script of the original. All names and email addresses are synthetic."""

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from lowtide.llm.pii import replace_personal_data
from lowtide.llm.surrogates import ATTEMPTS_PER_FORMAT, generate_surrogate
from tests.llm.corpus import documents, collect_by_doc_id

KEY = b"made up for the test"


@pytest.mark.parametrize(
    ("script", "mailbox"),
    [
        ("Arabic", "مستخدم"),
        ("Hebrew", "משתמש"),
        ("Han", "测试用户"),
        ("Hangul", "사용자"),
        ("Katakana", "テスト"),
    ],
)
def test_email_surrogate_preserves_script_and_length(script, mailbox):
    surrogate_mailbox, domain = generate_surrogate(
        KEY, "email", f"{mailbox}@example.org", 0
    ).split("@")
    assert surrogate_mailbox != mailbox and regex.fullmatch(
        rf"\p{{{script}}}{{{len(mailbox)}}}", surrogate_mailbox
    )
    assert regex.fullmatch(r"[a-z]{7}\.org", domain)


def test_accented_vowels_are_replaced_with_vowels():
    assert regex.match(
        r"[aeiou]{4}@", generate_surrogate(KEY, "email", "éüáô@example.org", 0)
    )


@settings(deadline=None)
@given(st.text(st.characters(categories=["L"]), min_size=1, max_size=8))
def test_unicode_letters_are_replaced_with_letters(mailbox):
    assert (
        generate_surrogate(KEY, "email", f"{mailbox}@example.org", 0)
        .partition("@")[0]
        .isalpha()
    )


def test_short_name_surrogate_lengthens_when_format_attempts_are_exhausted():
    assert [
        len(generate_surrogate(KEY, "family_name", "աբ", n * ATTEMPTS_PER_FORMAT))
        for n in range(3)
    ] == [2, 3, 4]


def test_name_in_script_without_name_list_gets_consistent_same_script_surrogate(spark):
    [text] = collect_by_doc_id(
        replace_personal_data(
            documents(spark, ["Dr. Փորձյան wrote, and Փորձյան left."]), KEY
        ),
        "text",
    )
    match = regex.fullmatch(r"Dr\. (\p{Armenian}{7}) wrote, and \1 left\.", text)
    assert match and match[1].istitle() and match[1] != "Փորձյան"
