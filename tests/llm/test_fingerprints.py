"""Test weighted MinHash against a reference implementation and the exact weighted Jaccard similarity."""

import hashlib
import math
import random
import re
import statistics
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from lowtide.llm.fingerprints import (
    SAMPLES_PER_BAND,
    NUM_SAMPLES,
    fingerprint_documents,
    estimate_jaccard_similarity,
    weighted_signatures,
)
from tests.llm.corpus import documents, collect_by_doc_id, generate_words


def hash_long(value, seed=42):
    return xxhash.xxh64_intdigest((value % 2**64).to_bytes(8, "little"), seed)


def compute_reference_samples(text):
    """Return the selected (word, step) for each sample, using the published consistent weighted sampling formulas.

    The random numbers are the same as in the implementation under test.
    """

    def salted_hash(term, salt):
        return hash_long(
            term ^ int.from_bytes(hashlib.sha256(salt.encode()).digest()[:7])
        )

    def score_word(sample_index, word, weight):
        band, sample = divmod(sample_index, SAMPLES_PER_BAND)
        term = hash_long(band, hash_long(xxhash.xxh64_intdigest(word.encode(), 42)))
        halves = (
            half
            for salt in ("step", "bid")
            for half in divmod(salted_hash(term, f"{salt} {sample}"), 2**32)
        )
        u1, u2, u3, u4 = ((half + 0.5) / 2**32 for half in halves)
        r = -math.log(u1 * u2)
        c = -math.log(u3 * u4)
        beta = math.log(u1) / math.log(u1 * u2)
        t = math.floor(math.log(weight) / r + beta)
        return c / (math.exp(r * (t - beta)) * math.exp(r)), (word, t)

    counts = Counter(text.lower().split())
    return [
        min(score_word(sample, *entry) for entry in counts.items())[1]
        for sample in range(NUM_SAMPLES)
    ]


def generalised_jaccard(first, second):
    return (Counter(first) & Counter(second)).total() / (
        Counter(first) | Counter(second)
    ).total()


def estimate_similarity(first, second):
    return statistics.mean(
        first[start : start + 4] == second[start : start + 4]
        for start in range(0, len(first), 4)
    )


def test_fingerprints_match_reference_implementation(spark, capsys):
    rng = random.Random(6)
    texts = [
        " ".join(generate_words(rng, n_words, 20)) for n_words in (1, 3, 30, 2500) * 25
    ]
    texts += [" ".join(generate_words(rng, 1500, 600)) for _ in range(4)] + [
        "Éa  éA\nb",
        "b éa éa",
        "b " * 5000,
    ]
    result_df = fingerprint_documents(documents(spark, [*texts, None, " \n"]))
    *fingerprints, null_fingerprint, blank_fingerprint = collect_by_doc_id(
        result_df, "fingerprint"
    )
    # Each reference sample must always map to the same hash, and collisions between samples must be rare.
    sample_hashes = {
        (index, sample, fingerprint[4 * index : 4 * index + 4])
        for text, fingerprint in zip(texts, fingerprints)
        for index, sample in enumerate(compute_reference_samples(text))
    }
    assert (
        len(sample_hashes)
        == len({entry[:2] for entry in sample_hashes})
        <= len({entry[::2] for entry in sample_hashes}) + 3
    )
    assert null_fingerprint == blank_fingerprint == "0" * 4 * NUM_SAMPLES
    result_df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def test_sample_match_rate_estimates_weighted_jaccard(spark):
    # Both texts in a pair share the same small vocabulary, so they differ only in term frequencies.
    rng = random.Random(7)
    pair_ids = [*range(300)] * 2
    texts = [
        [f"{pair_id}-{word}" for word in "abcdef" for _ in range(rng.randint(1, 20))]
        for pair_id in pair_ids
    ]
    fingerprints = collect_by_doc_id(
        fingerprint_documents(documents(spark, map(" ".join, texts))), "fingerprint"
    )
    exact = list(map(generalised_jaccard, texts[:300], texts[300:]))
    errors = [
        estimate_similarity(*pair) - value
        for *pair, value in zip(fingerprints[:300], fingerprints[300:], exact)
    ]
    binomial_stdev = math.sqrt(
        statistics.mean(value * (1 - value) for value in exact) / NUM_SAMPLES
    )
    assert abs(statistics.mean(errors)) < 0.01
    assert statistics.stdev(errors) == pytest.approx(binomial_stdev, rel=0.15)


def test_supports_fractional_weights(spark):
    weights_df = spark.range(400).selectExpr(
        "id div 2 AS term", "if(id % 2 = 0, 0.03d, 0.12d) AS weight"
    )
    signatures_df = weighted_signatures(
        weights_df, F.array(F.struct("term", "weight")), ["term", "weight"], samples=16
    )
    pairs_df = signatures_df.groupBy("term").agg(
        F.min("fingerprint").alias("one"), F.max("fingerprint").alias("other")
    )
    assert pairs_df.agg(
        F.avg(estimate_jaccard_similarity(F.col("one"), F.col("other")))
    ).first()[0] == pytest.approx(0.25, abs=0.025)
