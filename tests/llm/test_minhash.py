"""Test MinHash near-duplicate detection against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lowtide.llm.minhash import (
    find_near_duplicates,
    one_permutation_signatures,
    shingle_hashes,
)
from lowtide.llm.stars import threshold_to_fraction, make_jaccard_predicate
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    collect_by_doc_id,
    generate_words,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def cluster_by_brute_force(texts):
    shingle_sets, cluster_ids = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 75 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (len(shingle_sets[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def generate_edge_case_corpus():
    """Generate texts that cover near-duplicate edge cases.

    Includes many variants above and below the threshold, a transitive chain of overlapping texts, shared boilerplate,
    exact duplicates and very short texts.
    """
    rng = random.Random(3)
    base = generate_words(rng, 120)
    boilerplate = generate_words(rng, 70)
    long_text = generate_words(rng, 400)
    texts = [apply_random_edits(rng, base, rng.randint(0, 7)) for _ in range(90)]
    texts += [long_text[start : start + 100] for start in range(0, 300, 11)]
    texts += [boilerplate + generate_words(rng, rng.randint(5, 30)) for _ in range(60)]
    texts += [generate_words(rng, rng.randint(1, 7), 4) for _ in range(40)] + [
        long_text
    ] * 30
    texts = [" ".join(words) for words in texts]
    rng.shuffle(texts)
    return [
        *texts,
        None,
        "",
        " \n",
        "Ä B",
        "ä b",
        "Ä\tb ",
        "a b c d e f g",
        "A B C D E F G H",
    ]


@pytest.mark.usefixtures("tiny_blocks")
def test_clusters_match_brute_force(spark):
    texts = generate_edge_case_corpus()
    expected = cluster_by_brute_force(texts)
    assert (
        collect_by_doc_id(
            find_near_duplicates(documents(spark, texts)),
            "n_shingles",
            "component_id",
            "kept",
        )
        == expected
    )
    # The last two texts share exactly three of four shingles.
    assert expected[-1] == (4, len(texts) - 2, False)


@pytest.mark.usefixtures("tiny_blocks")
def test_finds_pairs_when_bucket_representative_has_no_match(spark):
    # With a single band of one bin, nearly all texts land in the same LSH bucket, but each is similar only to its
    # own truncated copy or original.
    rng = random.Random(1)
    shared_prefix = generate_words(rng, 100)
    originals = [shared_prefix + generate_words(rng, 25) for _ in range(40)]
    texts = [
        " ".join(words)
        for words in (*originals, *(words[:-1] for words in originals[1:]))
    ]
    min_hashes = one_permutation_signatures(*shingle_hashes(pa.array(texts), 5), 1)[
        :, 0
    ]
    assert (
        np.unique(min_hashes, return_counts=True)[1].max() > 30
        and (min_hashes[1:40] == min_hashes[40:]).all()
    )
    cluster_ids = collect_by_doc_id(
        find_near_duplicates(documents(spark, texts), bands=1, band_bins=1),
        "component_id",
    )
    assert cluster_ids == [*range(40), *range(1, 40)]


@pytest.mark.parametrize(
    "n_words", [12, 60, 2000], ids=["mostly borrowed", "half empty", "all filled"]
)
def test_bin_match_rate_estimates_jaccard_similarity(n_words):
    rng = random.Random(n_words)
    originals = [generate_words(rng, n_words) for _ in range(300)]
    pairs = [
        (
            " ".join(words),
            " ".join(words[: -n_words // 4] + generate_words(rng, n_words // 4)),
        )
        for words in originals
    ]
    signatures_a, signatures_b = (
        one_permutation_signatures(*shingle_hashes(pa.array(texts), 5), 160)
        for texts in zip(*pairs)
    )
    mean_jaccard = np.mean(
        [
            len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
            for a, b in pairs
        ]
    )
    assert signatures_a.all() and (
        signatures_a == signatures_b
    ).mean() == pytest.approx(mean_jaccard, abs=0.015)


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=2, max_size=12),
    st.sampled_from([0.5, 0.75, 1.0]),
)
def test_jaccard_predicate_is_exact(sets, threshold):
    is_similar = make_jaccard_predicate(sets, threshold_to_fraction(threshold))
    for (i, set_a), (j, set_b) in combinations(enumerate(sets), 2):
        assert is_similar(i, j) == (
            Fraction(len(set_a & set_b), len(set_a | set_b)) >= threshold
        )
