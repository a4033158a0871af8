"""Test HTML text extraction with hand-computed examples and property-based tests."""

import html
import re
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lowtide.llm.html_layout import render
from lowtide.llm.html_tree import parse
from lowtide.llm.jobs import page_texts, read_corpus_table
from tests.comparing import to_sorted_rows

EXTRACTION_CASES = {
    "white space": (
        "  a \n <b> b</b><i>c</i> <u> </u> d&nbsp;&amp;&#233; ",
        "a bc d &é",
    ),
    "block spacing": (
        "<h1>T</h1><p>a<p>b<div>c</div><div>d<br>e<br><br>f</div>",
        "T\n\na\n\nb\n\nc\nd\ne\n\nf",
    ),
    "nested lists": (
        "<ul><li>a<br>b<li>c<ol start=9><li>d<li>e</ol><li></ul>f",
        "* a\n  b\n* c\n  9. d\n  10. e\n\nf",
    ),
    "list numbers": (
        "<ol reversed><li>a<li>b</ol><ol><li value=5><p>c<li>d</ol>",
        "2. a\n1. b\n\n5. c\n\n6. d",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c<dd>d</dl><blockquote>e</blockquote>",
        "a\n  b\nc\n  d\n\n  e",
    ),
    "preformatted": ("<pre>\n  a  <b>b</b>\r\n\n\tc</pre>d  e", "  a  b\n\n\tc\n\nd e"),
    "implied rows": (
        "<table><th>Name<th>Qty<tr><td>Apricots<td align=right>7</table>",
        "Name      Qty\nApricots    7",
    ),
    "spans": (
        "<table><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>y</table>",
        "a  wide cell  z\n   b  c       y",
    ),
    "tall and wide cells": (
        "<table><td>日本<br>b<td>c<tr><td>d<td><ul><li>e</table>",
        "日本  c\nb\nd     * e",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
        "a  b   c  f\n   dd  e",
    ),
    "misplaced content": (
        "<table>x<caption>C</caption><tfoot><td>f<tbody><td>b</td>y</table>",
        "xy\n\nC\nb\nf",
    ),
    "raw text": (
        '<script>"</p><p>"</script><style>p{}</style><textarea>a <b></textarea><!-- <p>c -->',
        "a <b>",
    ),
    "hidden": (
        "<p hidden>a<p style='DISPLAY: none !important'>b<p>c<template><p>d</template><dialog>e</dialog>",
        "c",
    ),
    "visible again": (
        "<div style=visibility:hidden>a<b style=visibility:visible>b</b>c</div>",
        "b",
    ),
    "style sheet": (
        "<style>/* } */ .ad, #x {display:none} @media print {p {display:none}} span.own {display:block}</style>"
        "<p class='big ad'>a<p id=x>b<p>c<span class=own>d</span>",
        "c\nd",
    ),
    "later rule": (
        "<style>.a {display:none} .b {display:block}</style><p class='b a'>a<p class=a>b",
        "a",
    ),
    "specific rule": (
        "<style>P#x {display:block} .a.b {display:block} .a {display:none}</style>"
        "<p class=a id=x>a<p class='a b'>b<p class=a>c",
        "a\n\nb",
    ),
    "important rule": (
        "<style>.a {display:none !important} .b {display:none}</style>"
        "<p class=a style=display:block>a<p class=b style=display:block>b",
        "b",
    ),
    "descendants": (
        "<style>html .home nav b, div>i {display:none}</style><body class=home>"
        "<nav><u><b>a</b>b</u></nav><b>c</b><div><i>d</i><u><i>e</i></u></div>",
        "b\nc\ne",
    ),
    "attribute rule": (
        "<style>[data-x], p[role='tab'] {display:none}</style><p data-x>a<p role=tab>b<p role=x>c",
        "c",
    ),
    "rules left out": (
        "<style>p:hover, b + p, i:not(a, p, b), > p, p > {display:none}</style><p>a",
        "a",
    ),
    "hidden body": ("<style>body {display:none !important}</style><body hidden>a", "a"),
    "list types": (
        "<ol type=a start=26><li>a<li>b<li type=I value=1994>c<li value=0>d</ol>"
        "<ul style='list-style: inside none'><li>e<li style=list-style-type:lower-roman>f</ul>",
        "z. a\naa. b\nMCMXCIV. c\n0. d\n\ne\nii. f",
    ),
    "details": (
        "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details>",
        "a\nc\nd",
    ),
    "formatting goes on": ("<p>a<b hidden>b<p>c</b>d", "a\n\nd"),
    "misnested formatting": (
        "<b hidden><p>a</b>b</p><p>c</p><i hidden><u><div>d<p>e</i>f</u>g",
        "b\n\nc\n\nfg",
    ),
    "formatting outside a cell": ("<b hidden><table><td>a</b>b</table>c</b>d", "d"),
    "screen rules": (
        "<style>.a {display:none} @media screen {.a {display:block} @media (min-width: 40em) {.b {display:none}}}"
        "@media (max-width:600px), not screen {p {display:none}}</style><style media=print>p {display:none}</style>"
        "<p class=a>a<p class=b>b<p>c",
        "a\n\nc",
    ),
    "places and siblings": (
        "<style>li, i + b, u ~ s, s:last-of-type {display:none} li:first-child, li:nth-child(3) {display:block}</style>"
        "<ul><li>a<li>b<li>c<li>d</ul><s>e</s><u>f</u><i>g</i><b>h</b><b>i</b><s>j</s><s>k</s>",
        "* a\n* c\n\nefgi",
    ),
    "very deep": (
        "<font>" * 5000 + "<p hidden><b>a</b></p><ol><li>b<li>c</ol>",
        "1. b\n2. c",
    ),
    "wrapped cell": (
        f"<table><td>{'word ' * 20}<td>a<tr><td>b<td>{'last ' * 20}</table>",
        f"{'word ' * 16} a\n{'word ' * 3}word\n{'b':81}{'last ' * 19}last",
    ),
    "unbreakable cell": (
        f"<table><td>{'x' * 100}<td>a<tr><td>b<td>c</table>",
        f"{'x' * 100}  a\n{'b':102}c",
    ),
    "stray tags": (
        "a</div></span><td>b < c <3</p>d<svg><title>e</title><defs/></svg>f",
        "ab < c <3\n\ndf",
    ),
    "quotes": ('<a title=\'>\' href="<p>">a</a><a title="never closed>b', "a"),
}


@pytest.mark.parametrize("name", EXTRACTION_CASES)
def test_renders_expected_text(name):
    source, expected = EXTRACTION_CASES[name]
    assert render(parse(source)) == expected


def test_uses_first_non_svg_title():
    assert (
        parse(
            "<svg><title>icon</title></svg><title>A &lt;b></title><title>C</title>"
        ).title
        == "A <b>"
    )


TAGS = "p div b a ul ol li dl dd table caption tbody tr td th h1 h2 pre br span button select option".split()
HTML_FRAGMENTS = [
    "word",
    "word",
    *(f"<{end}{tag}>" for tag in TAGS for end in ("", "/")),
]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60))
def test_arbitrary_nesting_does_not_drop_or_duplicate_words(fragments):
    source = "".join(f"{fragment}[{index}]" for index, fragment in enumerate(fragments))
    assert sorted(re.findall(r"\[\d+]", render(parse(source)))) == sorted(
        re.findall(r"\[\d+]", source)
    )


class VisibleTextParser(HTMLParser):
    """Collect visible words with the standard library parser.

    It does not infer omitted tags, so the markup must be well-formed.
    """

    def __init__(self):
        super().__init__()
        self.words, self._open = [], [(True, True)]

    def handle_starttag(self, tag, attributes):
        (is_displayed, is_visible), style = self._open[-1], dict(attributes).get(
            "style", ""
        )
        is_displayed &= (
            "hidden" not in dict(attributes)
            and style != "display:none"
            and tag != "template"
        )
        self._open.append(
            (
                is_displayed,
                (
                    style.endswith("visible")
                    if style.startswith("visibility")
                    else is_visible
                ),
            )
        )

    def handle_endtag(self, tag):
        self._open.pop()

    def handle_data(self, text):
        self.words += text.split() * all(self._open[-1])


def nested(tags, attribute, contents):
    opening = "".join(f"<{tag} {attribute}>" for tag in tags)
    closing = "".join(f"</{tag}>" for tag in reversed(tags))
    return f"{opening}{' '.join(contents)}{closing}"


WRAPPER_TAGS = st.sampled_from(
    [
        ["div"],
        ["b"],
        ["span"],
        ["template"],
        ["pre"],
        ["ol", "li"],
        ["table", "tr", "td"],
    ]
)
STYLES = ["display:none", "visibility:hidden", "visibility:visible"]
ATTRIBUTES = st.sampled_from(
    ["", "", "hidden", *(f"style={style}" for style in STYLES)]
)
WELL_FORMED_HTML = st.recursive(
    st.integers(0, 99).map("w{}".format),
    lambda inner: st.builds(nested, WRAPPER_TAGS, ATTRIBUTES, st.lists(inner)),
)


@settings(deadline=None, max_examples=300)
@given(WELL_FORMED_HTML)
def test_visible_words_match_reference_parser(source):
    reference_parser = VisibleTextParser()
    reference_parser.feed(f"<div>{source}</div>")
    assert re.findall(r"w\d+", render(parse(source))) == reference_parser.words


@settings(deadline=None)
@given(st.text("<>/!-=\"'& #;ap\n\0"))
def test_renders_arbitrary_input_without_error(source):
    render(parse(source))


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<table><caption>", "<td colspan=99>"],
)
def test_extreme_nesting_preserves_all_text(opening):
    assert (
        render(parse("<table>" + f"{opening}x" * 2000 + "&#" + "9" * 5000)).count("x")
        == 2000
    )


def test_extracts_only_visible_words_from_sample_pages(spark, sample_dir):
    data_dir = sample_dir("sf0.001")
    texts = dict(to_sorted_rows(page_texts(spark, data_dir), "page_id", "text"))
    for page_id, source in to_sorted_rows(
        read_corpus_table(spark, data_dir, "pages"), "page_id", "html"
    ):
        visible_text = html.unescape(
            re.sub(r"(?s)<head>.*?</head>|<[^>]*>", " ", source.replace("<li>", " * "))
        )
        assert texts.pop(page_id).split() == visible_text.split()
    assert not texts
