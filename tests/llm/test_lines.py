"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lowtide.llm import line_prefixes
from lowtide.llm.lines import remove_similar_lines
from lowtide.llm.stars import deal
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    collect_by_doc_id,
    generate_words,
)


def tokens(line):
    return set(line.encode().lower().split())


def is_similar(first, second, threshold):
    return bool(first) and len(first & second) >= threshold * len(first | second)


def deduplicate_lines_brute_force(texts, threshold):
    seen_token_sets, results = [], []
    for text in texts:
        kept_lines, removed_indices = [], []
        for index, line in enumerate(text.split("\n") if text else []):
            if any(
                is_similar(tokens(line), seen_tokens, threshold)
                for seen_tokens in seen_token_sets
            ):
                removed_indices.append(index)
            else:
                kept_lines.append(line)
            seen_token_sets.append(tokens(line))
        results.append(
            (
                text and "\n".join(kept_lines),
                len(kept_lines) + len(removed_indices),
                removed_indices,
            )
        )
    return results


def generate_edge_case_lines(seed):
    """Generate groups of line variants, from very short to long, with similarities above and below the threshold."""
    rng, lines = random.Random(seed), []
    for n_words, n_variants in (
        (2, 20),
        (5, 30),
        (9, 60),
        (20, 70),
        (45, 25),
        (90, 12),
        (400, 8),
        (12, 2),
        (150, 2),
    ):
        base = generate_words(rng, n_words, 3000)
        lines += [
            apply_random_edits(rng, base, rng.randint(0, 1 + n_words // 3))
            for _ in range(n_variants)
        ]
    lines += [generate_words(rng, rng.randint(1, 8), 12) for _ in range(150)]
    lines += [generate_words(rng, rng.randint(10, 200), 3000) for _ in range(60)]
    return rng.sample([" ".join(words) for words in lines], len(lines))


@pytest.mark.usefixtures("tiny_blocks")
def test_removed_lines_match_brute_force(spark):
    lines = (
        generate_edge_case_lines(1) + ["", " \t", "Subscribe to our newsletter"] * 30
    )
    random.Random(2).shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    texts += [None, "", "\n", "p q r s\r\nS R Q P T\nÉ\né"]
    result = collect_by_doc_id(
        remove_similar_lines(documents(spark, texts)),
        "text",
        "n_lines",
        "removed_lines",
    )
    assert result == deduplicate_lines_brute_force(texts, Fraction(4, 5))
    # Sharing four of five words is exactly at the threshold, and only ASCII letters are lowercased.
    assert result[-1] == ("p q r s\r\nÉ\né", 4, [1])


def test_later_lines_are_compared_against_removed_lines(spark):
    texts = ["a b c\nother", "a b c d e", "c d e f\nother words here"]
    result_df = remove_similar_lines(documents(spark, texts), threshold=0.5)
    assert collect_by_doc_id(result_df, "text") == [
        "a b c\nother",
        "",
        "other words here",
    ]


def run_candidate_filters(
    lines, threshold, max_partners=8, max_postings=65_536, other_counts=0
):
    """Return each line's digest and candidate groups (stars), and the number of rows the filters emitted."""
    texts = pa.array(lines)
    token_sets = line_prefixes.LineTokenSets.of(texts)
    counts = (
        np.bincount(
            line_prefixes.get_sketch_indices(token_sets.tokens),
            minlength=line_prefixes.FREQUENCY_SKETCH_SIZE,
        )
        + other_counts
    )
    entries = line_prefixes.build_prefix_entries(
        texts,
        line_prefixes.compute_frequency_levels(counts),
        threshold,
        1,
        max_postings,
    )
    first_pass = pa.table(
        line_prefixes.screen_postings(pa.table(entries), threshold, max_partners)
    )
    second_pass = pa.table(
        line_prefixes.screen_held(
            first_pass.filter(first_pass["star"].is_null()), threshold, max_partners
        )
    )
    rows = (
        first_pass.select(second_pass.column_names).drop_null().to_pylist()
        + second_pass.to_pylist()
    )
    row_counts = Counter(tuple(row.values()) for row in rows)
    groups_by_line = defaultdict(set)
    for (group_id, line, min_count), count in row_counts.items():
        if count >= min_count:
            groups_by_line[line].add(group_id)
            groups_by_line[group_id].add(group_id)
    return {
        row: (digest, groups_by_line[digest])
        for row, digest in zip(token_sets.rows, token_sets.digests().view(np.int64))
    }, row_counts.total()


@pytest.mark.parametrize(
    "threshold",
    [Fraction(1, 10), Fraction(1, 2), Fraction(4, 5), Fraction(19, 20)],
    ids=str,
)
@pytest.mark.parametrize(
    "limits",
    [(10_000, 65_536), (0, 40), (10_000, 10), (10_000, 1, 10**6)],
    ids=["pairs", "stars", "split lists", "full counters"],
)
def test_filters_have_no_false_negatives(threshold, limits):
    lines = generate_edge_case_lines(threshold.denominator)
    token_sets, (candidates, _) = list(map(tokens, lines)), run_candidate_filters(
        lines, threshold, *limits
    )
    similar_pairs = [
        (candidates[a], candidates[b])
        for a, b in combinations(candidates, 2)
        if is_similar(token_sets[a], token_sets[b], threshold)
    ]
    assert len(similar_pairs) > 100
    assert all(
        digest_a == digest_b or groups_a & groups_b
        for (digest_a, groups_a), (digest_b, groups_b) in similar_pairs
    )


def test_filters_have_few_false_positives():
    rng = random.Random(5)
    candidates, _ = run_candidate_filters(
        [
            " ".join(generate_words(rng, rng.randint(15, 500), 20_000))
            for _ in range(2000)
        ],
        Fraction(4, 5),
    )
    assert sum(bool(groups) for _, groups in candidates.values()) < 40


def test_large_near_duplicate_cluster_avoids_quadratic_output():
    lines = [
        " ".join([*(f"w{position}" for position in range(30)), f"own{index}"])
        for index in range(2000)
    ]
    candidates, n_rows = run_candidate_filters(lines, Fraction(4, 5))
    assert all(groups for _, groups in candidates.values()) and n_rows < 10 * len(lines)


@pytest.mark.parametrize(
    "max_postings", [65_536, 1], ids=["usual lists", "every list split"]
)
def test_filters_stay_selective_when_frequency_sketch_is_saturated(max_postings):
    rng = random.Random(6)
    lines = [
        " ".join(generate_words(rng, rng.randint(5, 150), 20_000)) for _ in range(2000)
    ]
    candidates, _ = run_candidate_filters(
        lines, Fraction(4, 5), max_postings=max_postings, other_counts=10**6
    )
    assert sum(bool(groups) for _, groups in candidates.values()) < 40


def test_entry_count_is_linear_for_long_line_of_common_tokens():
    levels = np.full(line_prefixes.FREQUENCY_SKETCH_SIZE, 255, np.uint8)
    text = pa.array([" ".join(f"w{index}" for index in range(5000))])
    entries = line_prefixes.build_prefix_entries(text, levels, Fraction(4, 5), 1, 100)
    assert (
        len(line_prefixes.screen_postings(pa.table(entries), Fraction(4, 5), 8)["line"])
        < 2500
    )


@pytest.mark.usefixtures("tiny_blocks")
def test_lines_sharing_only_common_tokens_skip_verification(spark, monkeypatch):
    rng, verified_counts = random.Random(7), []

    def deal_spy(members_df, workspace):
        verified_counts.append(members_df.select("member").distinct().count())
        return deal(members_df, workspace)

    monkeypatch.setattr("lowtide.llm.lines.deal", deal_spy)
    texts = [f"posted by user{index} on monday" for index in range(400)]
    texts += [
        " ".join(f"w{word}" for word in rng.sample(range(60), 7)) for _ in range(800)
    ]
    texts += [
        f"all rights to this page are reserved by the owner{index}"
        for index in range(100)
    ]
    result = collect_by_doc_id(
        remove_similar_lines(documents(spark, texts)),
        "text",
        "n_lines",
        "removed_lines",
    )
    assert result == deduplicate_lines_brute_force(texts, Fraction(4, 5))
    assert 100 <= verified_counts[0] < 130
