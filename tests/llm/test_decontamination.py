"""Test benchmark contamination detection against a brute-force sliding-window reference."""

import random
import re

import pytest

from lowtide.llm.decontamination import find_contamination
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    collect_by_doc_id,
    generate_words,
)


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_containment(span, window):
    ngram_size = min(len(window), 3)
    offsets = range(len(window) - ngram_size + 1)
    return sum(
        span[i : i + ngram_size] == window[i : i + ngram_size] for i in offsets
    ) / len(offsets)


def decontaminate_by_sliding_window(texts, items, min_containment):
    tokenized_items = [
        (str(i), words) for i, words in enumerate(map(words_of, items)) if words
    ]
    windows = [
        (item_id, words[start : start + 13])
        for item_id, words in tokenized_items
        for start in range(max(len(words) - 12, 1))
    ]
    for words in map(words_of, texts):
        hits = [
            (item_id, range(start, start + len(window)))
            for item_id, window in windows
            for start in range(len(words) - len(window) + 1)
            if compute_containment(words[start : start + len(window)], window)
            >= min_containment
        ]
        n_hit = len({pos for _, positions in hits for pos in positions})
        yield len(words), n_hit, sorted(
            {item_id for item_id, _ in hits}
        ), n_hit > 0 and 20 * n_hit >= len(words)


def generate_edge_case_inputs():
    rng = random.Random(4)
    long_items = [generate_words(rng, n_words, 40) for n_words in (12, 13, 14, 20, 30)]
    items = [
        *map(" ".join, long_items),
        "Zebra",
        "Éclair, please!",
        None,
        "?!",
        "la " * 15,
        " ".join(long_items[3]),
    ]
    texts = [
        None,
        "",
        "ZEBRA",
        "zebras",
        "éclair please",
        "Éclair_PLEASE",
        "la " * 12,
        "la-" * 20,
    ]
    texts += ["zebra" + " x" * 19, "zebra" + " x" * 20]
    for _ in range(70):
        excerpt = apply_random_edits(rng, rng.choice(long_items), rng.randint(0, 2))[
            rng.randint(0, 1) :
        ]
        words = (
            generate_words(rng, rng.randint(0, 9), 40)
            + excerpt
            + generate_words(rng, rng.randint(0, 9), 40)
        )
        texts.append(
            rng.choice([" ", ",\n", "-"]).join(
                rng.choice([word, word.upper()]) for word in words
            )
        )
    return texts, items


def assert_matches_sliding_window_reference(spark, min_containment):
    texts, items = generate_edge_case_inputs()
    benchmark_df = documents(spark, items, "item_id")
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, min_containment=min_containment
    )
    rows = collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids", "contaminated")
    assert rows == list(decontaminate_by_sliding_window(texts, items, min_containment))
    return rows


def test_detects_exact_matches(spark):
    rows = assert_matches_sliding_window_reference(spark, 1.0)
    assert rows[8:10] == [(20, 1, ["5"], True), (21, 1, ["5"], False)]
    assert ["10", "3"] in [item_ids for _, _, item_ids, _ in rows]


@pytest.mark.usefixtures("tiny_blocks")
def test_detects_fuzzy_matches_when_benchmark_exceeds_filter_capacity(spark):
    assert_matches_sliding_window_reference(spark, 0.6)


def test_handles_null_ids_and_duplicate_items_without_python_udfs(spark, capsys):
    benchmark_df = spark.sql(
        "VALUES (null, 'red fox'), (7, 'blue jay'), (7, 'blue jay') AS items(item_id, text)"
    )
    result_df = find_contamination(
        documents(spark, ["a red fox and a blue jay"]), benchmark_df
    )
    expected_spans = [{"start": 1, "length": 2}, {"start": 5, "length": 2}]
    assert collect_by_doc_id(result_df, "hit_spans", "item_ids") == [
        (expected_spans, ["7"])
    ]
    result_df.explain()
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        documents(spark, ["some words"]), documents(spark, [], "item_id")
    )
    assert collect_by_doc_id(result_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]


def test_document_containing_entire_benchmark_with_shared_instruction(spark):
    instruction = " ".join(f"say{i}" for i in range(40))
    items = [f"{instruction} question{i} answer{i}" for i in range(1500)]
    texts = [
        " and ".join(items),
        f"{instruction} question7 or not",
        "nothing of the kind",
    ]
    result_df = find_contamination(
        documents(spark, texts), documents(spark, items, "item_id")
    )
    all_item_ids = sorted(map(str, range(1500)))
    expected = [
        (1500 * 43 - 1, 1500 * 42, all_item_ids),
        (43, 41, all_item_ids),
        (4, 0, []),
    ]
    assert collect_by_doc_id(result_df, "n_words", "n_hit", "item_ids") == expected
