"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over hashed character n-grams, which assigns a likelihood to every word.
Each document is modelled as a mixture of languages, chosen by greedy forward selection: start from the best single
language, add the candidate with the highest potential gain, and re-estimate the mixture weights with
expectation-maximisation (EM). The candidate is accepted if the log-likelihood gain exceeds a complexity penalty.

Text written without spaces is split into roughly word-length spans, each of which is treated as a word.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowtide.llm import tasks
from lowtide.llm.tables import text_or_empty, with_struct_fields
from lowtide.llm.words import EncodedWords, counts_to_offsets, concat_ranges

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
HASH_BUCKET_BITS = 17
# Bounds the size of the model that is collected and broadcast, at about 0.5 MB per language.
MAX_LANGUAGES = 256

_NUM_HASH_BUCKETS = 1 << HASH_BUCKET_BITS
_SMOOTHING = 0.1
# Caps a single word's log-likelihood ratio against a language, so a name or typo cannot dominate the prediction.
_MAX_WORD_NATS = 8.0
# Complexity penalty coefficients for ln(1 + n_words) and n_words. An additional language must gain more than the sum.
_PENALTY_PER_LOG_WORD = 3.0
_PENALTY_PER_WORD = 0.02
_EM_TOLERANCE = 1e-3
# Match roughly one word in scripts written without spaces, and a run too long to be a word in any other script.
_UNSPACED_SPAN = r"[\p{Han}\p{Hiragana}\p{Katakana}]{1,2}|[\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]{1,5}"
_OVERLONG_SPAN = r"\S{40}"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram model. ``log_likelihoods`` has one row per language and is 0 for buckets unseen in training."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def train_language_model(docs_df: DataFrame) -> LanguageModel:
    """Train on n-gram counts from the full text of every row with a non-null ``lang``. Rows are not deduplicated."""
    labelled_df = docs_df.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang is not null")
    n_docs = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(n_docs) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values"
        )
    partial_counts_df = tasks.map_texts(
        labelled_df, _count_ngrams, "lang string, cell int, count long"
    )
    bucket_counts = (
        partial_counts_df.groupBy("lang", "cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(bucket_counts["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), _NUM_HASH_BUCKETS + 1))
    lang_indices = pc.index_in(
        bucket_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[lang_indices, bucket_counts["cell"].to_numpy()] = bucket_counts[
        "count"
    ].to_numpy()
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + _SMOOTHING
    log_likelihoods = np.zeros(counts.shape, np.float32)
    # Each character appears in n-grams of every length, so scale down to avoid overcounting it.
    log_likelihoods[:, seen] = (
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)) / MAX_NGRAM_LENGTH
    )
    return LanguageModel(
        tuple(languages),
        np.log([n_docs[language] for language in languages]),
        log_likelihoods,
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's languages from its full text, using no other columns.

    Adds three columns, replacing any input columns with the same names:

    - ``languages``: each selected ``lang`` and its ``share`` of the words, in descending order of share.
    - ``lang_pred``: the top language.
    - ``score``: a confidence from 0 to 1. It is the product of the top language's share, its probability relative to
      the unselected languages, and the fraction of words with at least one n-gram known to the model.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Ties are
    broken in favour of the language with more training documents, then by name. Rows are scored independently, so IDs
    and duplicates do not affect the result.
    """
    model_broadcast = docs_df.sparkSession.sparkContext.broadcast(model)
    # Intermediate arrays have one entry per word and language, so use smaller chunks when there are more languages.
    chunk_bytes = tasks.CHUNK_BYTES * 8 // max(len(model.languages), 1)

    def predict(texts: pa.Array) -> tasks.Columns:
        predictions = [
            row
            for part in tasks.slice_by_bytes(texts, chunk_bytes)
            for row in _predict(texts[part], model_broadcast.value)
        ]
        return dict(zip(("lang_pred", "score", "languages"), zip(*predictions)))

    schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return with_struct_fields(docs_df, tasks.per_text(predict, schema, text_or_empty()))


def _count_ngrams(chunks: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    totals = defaultdict(lambda: np.zeros(_NUM_HASH_BUCKETS + 1))
    for chunk in chunks:
        for language in chunk["lang"].unique().to_pylist():
            words = _tokenize_spans(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            )
            vocab_chars = _VocabularyChars(words)
            weights = np.bincount(words.codes, minlength=len(words.vocabulary)).repeat(
                vocab_chars.lengths
            )
            for buckets in vocab_chars.ngram_cells():
                totals[language] += np.bincount(buckets, weights, _NUM_HASH_BUCKETS + 1)
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts[:_NUM_HASH_BUCKETS])
        yield {
            "lang": [language] * len(buckets),
            "cell": buckets,
            "count": counts[buckets].astype(np.int64),
        }


def _tokenize_spans(texts: pa.Array) -> EncodedWords:
    """Tokenize texts into words, splitting unspaced and overlong runs. The regexes only scan the vocabulary."""
    words = EncodedWords.of(texts)
    spaced = pc.replace_substring_regex(words.vocabulary, _UNSPACED_SPAN, r" \0 ")
    if (spaced := pc.replace_substring_regex(spaced, _OVERLONG_SPAN, r"\0 ")).equals(
        words.vocabulary
    ):
        return words
    spans = EncodedWords.of(spaced)
    counts = spans.counts[words.codes]
    codes = spans.codes[concat_ranges(spans.bounds[words.codes], counts)]
    return EncodedWords(
        spans.vocabulary, codes, counts_to_offsets(counts)[words.bounds]
    )


class _VocabularyChars:
    """A vocabulary's lowercased code points, with a space before each word. All but letters and marks act as spaces."""

    def __init__(self, words: EncodedWords):
        text = b" ".join([b"", *words.spellings()]).decode().lower()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        unique_points = np.flatnonzero(np.bincount(code_points))
        category_lookup = np.zeros(sys.maxunicode + 1, np.uint8)
        category_lookup[unique_points] = [
            ord(unicodedata.category(chr(point))[0]) for point in unique_points
        ]
        category = category_lookup[code_points]
        self.starts = np.flatnonzero(code_points == ord(" "))
        self.lengths = np.diff(self.starts, append=len(code_points))
        self.has_letter = np.logical_or.reduceat(category == ord("L"), self.starts)
        self._points = np.pad(
            code_points * ((category == ord("L")) | (category == ord("M"))),
            (0, MAX_NGRAM_LENGTH),
        )

    def ngram_cells(self) -> Iterator[np.ndarray]:
        """Yield the hash bucket at each position, per n-gram length. N-grams spanning words get a sentinel bucket."""
        size = len(self._points) - MAX_NGRAM_LENGTH
        hashes = np.zeros(size, np.uint32)
        has_content = np.zeros(size, bool)
        is_within_word = np.ones(size, bool)
        for offset in range(MAX_NGRAM_LENGTH):
            last_char = self._points[offset : offset + size]
            hashes = ((hashes ^ (hashes >> 15)) + last_char + np.uint32(1)) * np.uint32(
                0x9E3779B1
            )
            has_content |= last_char > 0
            yield np.where(
                has_content & is_within_word,
                hashes >> (32 - HASH_BUCKET_BITS),
                _NUM_HASH_BUCKETS,
            )
            if offset:
                is_within_word &= last_char > 0


def _predict(texts: pa.Array, model: LanguageModel) -> list[tuple]:
    results = [(UNDETERMINED, 0.0, [])] * len(texts)
    words = _tokenize_spans(texts)
    vocab_chars = _VocabularyChars(words)
    has_letter = vocab_chars.has_letter[words.codes]
    if not model.languages or not has_letter.any():
        return results
    n_words = np.diff(counts_to_offsets(has_letter)[words.bounds])
    codes = words.codes[has_letter]
    rows = np.flatnonzero(n_words)
    counts = n_words[n_words > 0]

    char_log_probs = sum(
        model.log_likelihoods.take(buckets, axis=1)
        for buckets in vocab_chars.ngram_cells()
    )
    vocab_log_probs = np.add.reduceat(char_log_probs, vocab_chars.starts, axis=1)
    log_probs = np.maximum(
        vocab_log_probs - vocab_log_probs.max(axis=0), -_MAX_WORD_NATS
    ).take(codes, axis=1)
    monolingual_scores = (
        _sum_per_document(log_probs, counts) + model.log_priors[:, None]
    )
    shares = _select_mixtures(log_probs, counts, monolingual_scores.argmax(axis=0))

    top_index = shares.argmax(axis=0), np.arange(len(rows))
    unselected_scores = np.logaddexp.reduce(
        np.where(shares > 0, -np.inf, monolingual_scores), axis=0
    )
    posterior = np.exp(
        monolingual_scores[top_index]
        - np.logaddexp(monolingual_scores[top_index], unselected_scores)
    )
    coverage = _sum_per_document(vocab_log_probs.any(axis=0)[codes], counts) / counts
    scores = np.clip(shares[top_index] * posterior * coverage, 0, 1)
    for row, score, mixture in zip(rows.tolist(), scores.tolist(), shares.T.tolist()):
        selected = sorted(
            (pair for pair in zip(model.languages, mixture) if pair[1]),
            key=lambda pair: -pair[1],
        )
        results[row] = selected[0][0], score, selected
    return results


def _select_mixtures(
    log_probs: np.ndarray, counts: np.ndarray, initial_langs: np.ndarray
) -> np.ndarray:
    """Greedily select mixture weights (language by document) from log-likelihoods (language by word)."""
    shares = np.eye(len(log_probs))[:, initial_langs]
    mixture_ll = log_probs[initial_langs.repeat(counts), np.arange(log_probs.shape[1])]
    active_docs = np.arange(len(counts))

    def filter_active_docs(doc_mask: np.ndarray) -> None:
        nonlocal log_probs, mixture_ll, counts, active_docs
        word_mask = doc_mask.repeat(counts)
        log_probs, mixture_ll, counts, active_docs = (
            log_probs.compress(word_mask, axis=1),
            mixture_ll[word_mask],
            counts[doc_mask],
            active_docs[doc_mask],
        )

    while len(active_docs):
        # Upper bound on a language's gain: assign it exactly the words it scores higher than the current mixture does.
        max_gain = np.where(
            shares[:, active_docs] > 0,
            0,
            _sum_per_document(np.maximum(log_probs - mixture_ll, 0), counts),
        )
        can_improve = max_gain.max(axis=0) > _complexity_penalty(counts)
        if not can_improve.any():
            break
        filter_active_docs(can_improve)
        initial_shares = (
            shares[:, active_docs]
            + np.eye(len(log_probs))[:, max_gain.argmax(axis=0)[can_improve]]
        )
        candidate_shares, candidate_ll = _expectation_maximisation(
            np.exp(log_probs), counts, initial_shares / 2
        )
        is_better = _sum_per_document(
            candidate_ll - mixture_ll, counts
        ) > _complexity_penalty(counts)
        shares[:, active_docs[is_better]], mixture_ll = (
            candidate_shares[:, is_better],
            candidate_ll,
        )
        filter_active_docs(is_better)
    return shares


def _expectation_maximisation(
    likelihoods: np.ndarray, counts: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return maximum-likelihood mixture weights and each word's log-likelihood under them.

    Only languages with a non-zero initial share receive weight. Convergence is checked per document, so a result does
    not depend on the other documents in the chunk. The loop terminates because every step that changes a document's
    weights increases its likelihood, which is bounded.
    """
    is_active = np.ones(len(counts), bool)
    while is_active.any():
        joint = shares.astype(np.float32).repeat(counts, axis=1) * likelihoods
        updated = np.where(
            is_active,
            _sum_per_document(joint / joint.sum(axis=0), counts) / counts,
            shares,
        )
        is_active = np.abs(updated - shares).max(axis=0) > _EM_TOLERANCE
        shares = updated
    return shares, np.log(
        (shares.astype(np.float32).repeat(counts, axis=1) * likelihoods).sum(axis=0)
    )


def _complexity_penalty(n_words: np.ndarray) -> np.ndarray:
    return _PENALTY_PER_LOG_WORD * np.log1p(n_words) + _PENALTY_PER_WORD * n_words


def _sum_per_document(word_values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(
        word_values, counts_to_offsets(counts)[:-1], axis=-1, dtype=np.float64
    )
