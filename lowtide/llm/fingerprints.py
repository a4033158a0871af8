"""Document fingerprints by consistent weighted sampling (Ioffe, 2010), in DataFrame functions only.

For each sample, every term draws ``r`` and ``c`` from Gamma(2, 1) and ``beta`` from Uniform(0, 1), seeded by the term.
A term of weight ``w`` stands on step ``t = floor(ln w / r + beta)`` and bids ``c / exp(r * (t - beta + 1))``. The
sample is the term with the lowest bid together with its step, and since the two decide the bid, the bid can stand for
them. Two weighted sets give the same sample with probability ``sum(min(w, w')) / sum(max(w, w'))``, their generalised
Jaccard similarity.

All terms of a row are drawn and reduced inside one stage, so only finished samples are shuffled.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.llm.expressions import WHITE_SPACE, evaluate_once, split_words
from lowtide.llm.tables import text_or_empty

NUM_SAMPLES = 64
# Samples are drawn in bands of this many. Generated code for many more at once is too long for the JVM to compile.
SAMPLES_PER_BAND = 8

# A sample is kept as a hash of this many hex digits, so different samples agree once in 65,536 times.
_DIGITS_PER_SAMPLE = 4
# The winning bid is exponential with the total weight as its rate. It exceeds this many means once in 10^17 times,
# so a term whose bid is sure to be higher is spared its logarithms.
_PRUNING_CUTOFF_MEANS = 40.0


def fingerprint_documents(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = NUM_SAMPLES
) -> DataFrame:
    """The ``keys`` and the ``fingerprint`` of every document, whose terms are its words, weighted by their counts.

    Words are split at ASCII white space and lower-cased; the whole text counts. Null, empty and blank texts share the
    fingerprint of all zeros. Rows equal in keys and text give one row, rows that only share their keys give one each,
    and null keys are kept. Other columns are left out, and a key named ``fingerprint`` is replaced.
    """
    return weighted_signatures(
        docs, word_counts(text_or_empty()), keys, samples, F.xxhash64(text_or_empty())
    )


def word_counts(text: Column) -> Column:
    """An array with the hash of each distinct word as ``term``, and the number of its occurrences as ``weight``."""

    def count_runs(terms: Column) -> Column:
        def counted(ends: Column) -> Column:
            def entry(end: Column, run: Column) -> Column:
                count = end - F.coalesce(F.get(ends, run - 1), F.lit(0))
                return F.struct(
                    F.get(terms, end - 1).alias("term"),
                    count.cast("double").alias("weight"),
                )

            return F.transform(ends, entry)

        ends = F.filter(
            F.sequence(F.lit(1), F.size(terms)),
            lambda n: ~F.get(terms, n).eqNullSafe(F.get(terms, n - 1)),
        )
        return evaluate_once(ends, counted)

    hashes = F.transform(
        split_words(F.lower(text), WHITE_SPACE), lambda word: F.xxhash64(word)
    )
    return evaluate_once(F.sort_array(hashes), count_runs)


def weighted_signatures(
    rows: DataFrame,
    entries: Column,
    keys: Sequence[str],
    samples: int = NUM_SAMPLES,
    version: Column | None = None,
) -> DataFrame:
    """The ``keys`` and a ``fingerprint`` for any weighted sets, given as arrays of a distinct ``term`` and ``weight``.

    Weights have to be positive. Rows that are equal in their keys, and in ``version`` if that is given, form one set,
    in which each term has the highest of its weights.
    """
    if samples < 1 or samples % SAMPLES_PER_BAND:
        raise ValueError(
            f"The number of samples must be a positive multiple of {SAMPLES_PER_BAND}"
        )
    aliases = [f"key_{number}" for number in range(len(keys) + 1)]
    key_values = [*map(F.col, keys), F.lit(0) if version is None else version]
    sets = rows.select(
        *map(Column.alias, key_values, aliases), entries.alias("entries")
    )
    sets = sets.withColumn(
        "total",
        F.aggregate(
            "entries", F.lit(0.0), lambda so_far, entry: so_far + entry["weight"]
        ),
    )
    terms = (
        sets.withColumn(
            "band", F.explode(F.lit(list(range(samples // SAMPLES_PER_BAND))))
        )
        .select(*aliases, "band", "total", F.inline_outer("entries"))
        .withColumn("term", F.xxhash64("term", F.col("band").cast("long")))
    )

    winners = (F.min(_compute_sample_key(sample)) for sample in range(SAMPLES_PER_BAND))
    hashes = (
        F.when(winner.isNull(), 0).otherwise(
            F.pmod(F.xxhash64(winner), 16**_DIGITS_PER_SAMPLE)
        )
        for winner in winners
    )
    tags = F.concat(
        *(F.lpad(F.hex(value), _DIGITS_PER_SAMPLE, "0") for value in hashes)
    )
    bands = terms.groupBy(*aliases, "band").agg(F.lower(tags).alias("tags"))
    fingerprint = F.array_join(
        F.sort_array(F.collect_list(F.struct("band", "tags")))["tags"], ""
    )
    kept_keys = (
        F.col(alias).alias(key)
        for alias, key in zip(aliases, keys)
        if key != "fingerprint"
    )
    return (
        bands.groupBy(*aliases)
        .agg(fingerprint.alias("fingerprint"))
        .select(*kept_keys, "fingerprint")
    )


def estimate_jaccard_similarity(first: Column, second: Column) -> Column:
    """The share of samples in which two fingerprints agree, which estimates generalised Jaccard similarity."""

    def agreeing(pair: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(pair[0]), F.lit(_DIGITS_PER_SAMPLE))
        same = F.filter(
            starts,
            lambda at: F.substring(pair[0], at, _DIGITS_PER_SAMPLE)
            == F.substring(pair[1], at, _DIGITS_PER_SAMPLE),
        )
        return F.size(same) / F.size(starts)

    return evaluate_once(F.array(first.cast("binary"), second.cast("binary")), agreeing)


def _compute_sample_key(sample: int) -> Column:
    """A term's bid, or null if it cannot win.

    With uniform ``u1`` to ``u4``: ``r = -ln(u1 u2)``, ``beta = ln u1 / ln(u1 u2)``, which is uniform and independent of
    ``r``, and ``c = -ln(u3 u4)``. The bid is then ``c u2 (u1 u2)^t``, with the last ``t`` that keeps ``w (u1 u2)^t`` at
    or above ``u1``. Most terms stand on one of the first steps, which are found without a logarithm.
    """
    (u1, u2), (u3, u4) = _hash_to_uniforms(f"step {sample}"), _hash_to_uniforms(
        f"bid {sample}"
    )
    weight = F.col("weight")
    per_step = u1 * u2
    product = u3 * u4
    on_step_zero = (weight >= u1) & (weight * u2 < 1)
    on_any_step = F.pow(per_step, F.floor(F.ln(u1 / weight) / F.ln(per_step)))
    discount = (
        F.when(on_step_zero, 1.0)
        .when((weight < u1) | (weight * u2 * per_step * per_step >= 1), on_any_step)
        .when(weight * u2 * per_step < 1, per_step)
        .otherwise(per_step * per_step)
    )
    at_least = (
        2
        * (1 - product)
        / (1 + product)
        * u2
        * F.when(on_step_zero, 1.0).otherwise(u1 / weight)
    )
    return F.when(
        at_least * F.col("total") <= _PRUNING_CUTOFF_MEANS,
        -F.ln(product) * u2 * discount,
    )


def _hash_to_uniforms(purpose: str) -> tuple[Column, Column]:
    """Two numbers strictly between 0 and 1, from the halves of one hash of the term."""
    bits = F.xxhash64(
        F.col("term").bitwiseXOR(
            int.from_bytes(hashlib.sha256(purpose.encode()).digest()[:7])
        )
    )
    return (F.shiftrightunsigned(bits, 32) + 0.5) * 2.0**-32, (
        bits.bitwiseAND(2**32 - 1) + 0.5
    ) * 2.0**-32
