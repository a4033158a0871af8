"""Test license template matching against equivalent regular expressions and real license text."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lowtide.llm.license_templates import TEMPLATES, LicenseTemplate
from lowtide.llm.licenses import TemplateAutomaton, scan_licenses
from lowtide.llm.words import EncodedWords
from tests.llm.corpus import documents, collect_by_doc_id

# The copyright holder is fictional.
BSD_LICENSE_TEXT = """Copyright (c) 2031 Tern & Heron Ltd.
 * Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
 * following conditions are met:
 *  - Redistributions of source code must retain the above copyright notice, this list of conditions and the following
 *    disclaimer.
 *  - Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *    following disclaimer in the documentation and/or other materials provided with the distribution.
 *  - Neither the name of Tern & Heron Ltd. nor the names of its contributors may be used to endorse or promote
 *    products derived from this software without specific prior written permission.
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
 * INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
 * DISCLAIMED. IN NO EVENT SHALL TERN & HERON LTD. BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY,
 * OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
 * DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
 * STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE,
 * EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

MARKUP_TO_REGEX = {
    "a <<beginOptional>>b <<beginOptional;name=inner>>c<<endOptional>><<endOptional>> a": "a(bc??)??a",
    'b <<var;name="x";original="x";match=".+">> c c': "b.+?cc",
    '<<var;name="x";original="c";match="c|a b">> <<var;name="y";original="";match=".*">> b': "(c|ab).*?b",
    '<<beginOptional>>a<<endOptional>> c <<var;name="x";original="x";match=".+">>': "c",
    'd <<var;name="x";original="x";match=".{0,3}">> d': "d.{0,2}?d",
    'a d <<var;name="x";original="x";match="[AB]( c)*">> d <<var;name="y";match="[bc]+">>': "ad[ab]c*?d[bc]",
}
MARKUP_AUTOMATON = TemplateAutomaton(
    [
        LicenseTemplate(pattern, "terms", markup)
        for markup, pattern in MARKUP_TO_REGEX.items()
    ]
)
BUILT_IN_AUTOMATON = TemplateAutomaton(TEMPLATES)


def detect_license_labels(text):
    return {
        template.label
        for *_, template in BUILT_IN_AUTOMATON.find(
            EncodedWords.of(pa.array([re.sub(r"\W", " ", text.lower())]))
        )
    }


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abcd", max_size=12), min_size=1, max_size=3))
def test_automaton_matches_equivalent_regexes(texts):
    matches = MARKUP_AUTOMATON.find(
        EncodedWords.of(pa.array(list(map(" ".join, texts))))
    )
    assert [
        (row, start, length, template.label) for row, start, length, template in matches
    ] == [
        (row, start, len(match[0]), pattern)
        for row, text in enumerate(texts)
        for start in range(len(text))
        for pattern in MARKUP_TO_REGEX.values()
        if (match := re.match(pattern, text[start:]))
    ]


@pytest.mark.parametrize(
    "template", TEMPLATES, ids=lambda template: f"{template.label} {template.kind}"
)
def test_template_matches_own_text_with_and_without_optional_sections(template):
    filled_markup = re.sub(r'<<var;.*?original="(.*?)".*?>>', r"\1", template.markup)
    assert template.label in detect_license_labels(
        re.sub(r"<<.*?>>", " ", filled_markup)
    )
    assert template.label in detect_license_labels(
        re.sub(r"<<beginOptional>>.*?<<endOptional>>", " ", filled_markup)
    )


def test_required_text_must_match_exactly():
    assert detect_license_labels(BSD_LICENSE_TEXT) == {"bsd-3-clause"}
    for modified_text in (
        BSD_LICENSE_TEXT.replace("must retain", "may retain"),
        BSD_LICENSE_TEXT.replace("are permitted", "are not permitted"),
    ):
        assert detect_license_labels(modified_text) == set()
    for modified_text in (
        BSD_LICENSE_TEXT.replace("SUCH DAMAGE", "RAIN"),
        BSD_LICENSE_TEXT.replace("IN NO", "Pay 100 euros. IN NO"),
    ):
        assert detect_license_labels(modified_text) == set()


def test_template_variable_enforces_length_limit_and_pattern_from_markup():
    assert detect_license_labels(
        BSD_LICENSE_TEXT.replace("Ltd. nor", "and Tern " * 100 + "nor")
    ) == {"bsd-3-clause"}
    assert (
        detect_license_labels(
            BSD_LICENSE_TEXT.replace("Ltd. nor", "and Tern " * 120 + "nor")
        )
        == set()
    )
    automaton = TemplateAutomaton(
        [
            LicenseTemplate(
                "dated", "notice", 'made in <<var;name="year";match="[0-9]+">> by hand'
            )
        ]
    )
    texts = [
        "made in 2031 by hand",
        "made in banana split forever by hand",
        "made in by hand",
    ]
    assert [row for row, *_ in automaton.find(EncodedWords.of(pa.array(texts)))] == [0]


def test_detects_licenses_from_spdx_identifier():
    assert detect_license_labels("// SPDX-License-Identifier: LGPL-2.1-or-later") == {
        "lgpl-2.1"
    }
    assert detect_license_labels("# SPDX-License-Identifier: (MIT OR Apache-2.0)") == {
        "mit",
        "apache-2.0",
    }
    assert (
        detect_license_labels(
            "SPDX-License-Identifier: NONE. Runs on Apache 2.0 with zlib."
        )
        == set()
    )


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        '<<var;name="x";match=".+">>',
        r'a <<var;match="\w+@\w+">> b',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton([LicenseTemplate("faulty", "terms", markup)])


def test_scan_returns_match_positions_labels_and_score(spark):
    texts = [
        "Größe: Licensed under CC BY-NC 4.0; cc_by.",
        BSD_LICENSE_TEXT,
        "the MIT",
        "License of GNU",
        "mitlicense ÉMIT license",
    ]
    results = collect_by_doc_id(
        scan_licenses(documents(spark, texts)), "license_matches", "labels", "score"
    )
    matches = [tuple(match.values()) for match in results[0][0]]
    assert matches == [
        ("cc-by-nc-4.0", "notice", 1, 7),
        ("cc-by", "name", 3, 2),
        ("cc-by", "name", 8, 2),
    ]
    assert (
        results[0][1] == ["cc-by", "cc-by-nc-4.0"]
        and 0.5 < results[0][2] < 0.95 < results[1][2] < 1
    )
    assert results[2:] == [([], [], 0.0)] * 3
