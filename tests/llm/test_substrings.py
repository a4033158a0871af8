"""Tests for substring deduplication against a brute-force sliding-window reference."""

import pickle
import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lowtide.llm.substrings import remove_repeated_spans
from lowtide.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    collect_by_doc_id,
    generate_words,
)


def deduplicate_substrings_brute_force(texts, window_size):
    seen, results = set(), []
    for text in texts:
        words = (text or "").encode().split()
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        removed_indices = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        results.append(
            (
                [
                    word
                    for index, word in enumerate(words)
                    if index not in removed_indices
                ],
                len(words),
                len(removed_indices),
            )
        )
        seen.update(windows)
    return results


def generate_edge_case_corpus():
    """Generate exact and near duplicates, excerpts near the length threshold, boilerplate below it, and periodic texts."""
    rng = random.Random(8)
    source = generate_words(rng, 300)
    boilerplate = generate_words(rng, 40)
    long_text = generate_words(rng, 9000)
    texts = [apply_random_edits(rng, source, rng.randint(0, 8)) for _ in range(25)] + [
        source
    ] * 10
    for _ in range(60):
        start = rng.randrange(200)
        texts.append(
            generate_words(rng, 30)
            + source[start : start + rng.randint(47, 53)]
            + generate_words(rng, 5)
        )
    texts += [
        generate_words(rng, 6, 3) + boilerplate + generate_words(rng, 6, 3)
        for _ in range(60)
    ]
    for rare_text in (generate_words(rng, 150) for _ in range(10)):
        texts += [
            rare_text,
            apply_random_edits(rng, rare_text, 2),
            rare_text[40:] + rare_text[:70],
        ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 40),
        ["la"] * 49,
        ["la"] * 50,
        ["la"] * 300,
        ["la", "di"] * 90,
    ]
    rng.shuffle(texts)
    return [None, "", *map(" ".join, texts)]


def assert_matches_brute_force(spark, texts):
    result = collect_by_doc_id(
        remove_repeated_spans(documents(spark, texts)), "text", "n_words", "n_removed"
    )
    assert [
        ((text or "").encode().split(), *counts) for text, *counts in result
    ] == deduplicate_substrings_brute_force(texts, 50)


def test_matches_brute_force_with_broadcast_automata(spark):
    assert_matches_brute_force(spark, generate_edge_case_corpus())


@pytest.mark.usefixtures("tiny_blocks")
def test_matches_brute_force_with_many_shards_and_skewed_anchors(spark):
    assert_matches_brute_force(spark, generate_edge_case_corpus())


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    texts = ["a b c d  a b c", "x y z", "\n keep\ta b c d\nx y z  this\n\nA b c a b c"]
    result = collect_by_doc_id(
        remove_repeated_spans(documents(spark, texts), min_words=3),
        "text",
        "removed_spans",
    )
    expected_spans = [{"start": 1, "length": 7}, {"start": 12, "length": 3}]
    assert result == [
        (texts[0], []),
        (texts[1], []),
        ("\n keep\tthis\n\nA b c ", expected_spans),
    ]


binary_word_sequences = st.text("ab", max_size=14)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(-2, 2), binary_word_sequences), max_size=5),
    binary_word_sequences,
    st.integers(-2, 3),
)
def test_matching_statistics_equal_naive_search(passages, query, before_doc_id):
    earlier_text = "|".join(
        words for doc_id, words in passages if doc_id < before_doc_id
    )
    end_positions = range(1, len(query) + 1)
    expected = [
        max(end - start for start in range(end + 1) if query[start:end] in earlier_text)
        for end in end_positions
    ]
    automaton = SuffixAutomaton.from_bytes(SuffixAutomaton(passages).to_bytes())
    assert list(automaton.matching_statistics(query, before_doc_id)) == expected


def test_automaton_deserialization_rejects_pickled_callables():
    # Synthetic payload: a pickle that references a function.
    with pytest.raises(pickle.UnpicklingError, match="plain data"):
        SuffixAutomaton.from_bytes(zlib.compress(pickle.dumps(print)))
