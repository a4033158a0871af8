"""Vectorized steps of the line set-similarity join: token sets, frequency ordering, prefixes and posting list filters.

Under a global token order, two sets with an overlap of ``o`` tokens have their first ``k`` shared tokens within the
first ``size - o + k`` of each (the prefix and positional filters of PPJoin; Xiao et al., 2008). Long lines can share a
rare token by chance, so ``k`` grows with set size. A bitmap filter is also applied: each token toggles one of 64 bits,
and two sets differ in at least as many tokens as bits. None of the filters produces false negatives.

The posting list of a token estimated to be frequent is partitioned by line size and, for short lines, by a second
token. Its entries are deferred until the partitions have been counted, which shows whether each fits in one task.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lowtide.llm import tasks
from lowtide.llm.words import (
    EncodedWords,
    mix64,
    counts_to_group_ids,
    concat_ranges,
    run_start_mask,
)

# Number of hashed counters for token frequencies. Collisions can degrade the token order but never affect correctness.
FREQUENCY_SKETCH_SIZE = 1 << 22
# Maximum posting list length filtered by one task. A token is treated as frequent if its sketch count is higher.
MAX_POSTINGS = 65_536
# Lines with more than MAX_PARTNERS + size // 8 candidates under one token are emitted as a star instead of as pairs.
MAX_PARTNERS = 8

CANDIDATE_SCHEMA = "star long, line long, needed int"
# Columns of a deferred posting, in addition to ``line``.
DEFERRED_POSTING_SCHEMA = (
    "token int, bits long, size int, place int, longest_partner long"
)

_ENTRY_DTYPE = np.dtype(
    [
        ("line", "i8"),
        ("bits", "u8"),
        ("token", "i4"),
        ("size", "i4"),
        ("place", "i4"),
        ("is_common", "?"),
    ]
)
_LEVELS_PER_DOUBLING = 6
_TOKENS_PER_EXTRA_MATCH = 32
_PAIR_BATCH_SIZE = 1 << 17
# A line is indexed by token pairs only if at most this many tokens may go unmatched, which bounds its posting count.
_PAIRED_SLACK = 8


def compute_frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Quantize sketch counts to one-byte, log-scale frequency levels. Only counts of 0 or 1 map to level 0.

    In a very large corpus, rare tokens add a uniform noise floor to every counter. It is subtracted first because it
    would otherwise mask the differences in frequency.
    """
    return _quantize_counts(counts - max(int(counts.min()) - 2, 0))


def _quantize_counts(counts: np.ndarray | int) -> np.ndarray:
    return np.minimum(
        np.log2(np.maximum(counts, 1)) * _LEVELS_PER_DOUBLING, 255
    ).astype(np.uint8)


@dataclass(frozen=True)
class LineTokenSets:
    """Token sets of a batch's non-blank lines. Line ``i`` has ``sizes[i]`` hashes starting at ``tokens[starts[i]]``."""

    rows: np.ndarray
    line_numbers: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, levels: np.ndarray | None = None) -> Self:
        """Tokenize each line. If the sketch's frequency ``levels`` are given, sort its tokens rarest first."""
        lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
        words = EncodedWords.of(lines.flatten())
        hashes = words.vocabulary_hashes()
        codes = words.codes
        if levels is not None:
            hash_order = np.argsort(hashes)
            order = hash_order[
                np.argsort(
                    levels[get_sketch_indices(hashes[hash_order])], kind="stable"
                )
            ]
            ranks = np.empty_like(order)
            ranks[order] = np.arange(len(order))
            hashes, codes = hashes[order], ranks[codes]
        line_keys = np.arange(len(words.counts) + 1) << 32
        keys = line_keys[:-1].repeat(words.counts) | codes
        keys.sort()
        keys = keys[run_start_mask(keys)]
        offsets = np.searchsorted(keys, line_keys)
        n_lines = np.diff(lines.offsets.to_numpy())
        columns = (
            counts_to_group_ids(n_lines),
            concat_ranges(0, n_lines),
            offsets[:-1],
            np.diff(offsets),
        )
        return cls(
            *(column[words.counts > 0] for column in columns), hashes[keys & 0xFFFFFFFF]
        )

    def digests(self) -> np.ndarray:
        """Return a hash of each line's token set, used as the line's id in the join."""
        return np.add.reduceat(self.tokens, self.starts)

    def second_digests(self) -> np.ndarray:
        return np.add.reduceat(mix64(self.tokens), self.starts)


def get_sketch_indices(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & (FREQUENCY_SKETCH_SIZE - 1)


def build_prefix_entries(
    texts: pa.Array,
    levels: np.ndarray,
    threshold: Fraction,
    n_buckets: int,
    max_postings: int,
) -> tasks.Columns:
    """Build packed postings for the prefix tokens of each distinct line, skipping tokens that occur in only one line."""
    token_sets = LineTokenSets.of(texts, levels)
    digests, unique_indices = np.unique(token_sets.digests(), return_index=True)
    bitmaps = np.bitwise_xor.reduceat(
        np.uint64(1) << (token_sets.tokens >> 58), token_sets.starts
    )[unique_indices]
    sizes = token_sets.sizes[unique_indices]
    min_overlap = _min_overlap(sizes, threshold)
    prefix_lengths = np.minimum(sizes - min_overlap + _required_matches(sizes), sizes)

    line_indices = counts_to_group_ids(prefix_lengths)
    positions = concat_ranges(0, prefix_lengths)
    starts = token_sets.starts[unique_indices]
    postings = _PostingAssignments(
        line_indices, positions, token_sets.tokens[starts[line_indices] + positions]
    )
    token_levels = levels[get_sketch_indices(postings.keys)]
    cutoff_level = _quantize_counts(max_postings)
    rare = postings.take((token_levels > 0) & (token_levels <= cutoff_level))
    frequent = postings.take(token_levels > cutoff_level)
    partitioned = _partition_by_size_band(
        _partition_by_second_token(
            frequent, token_sets.tokens, starts, sizes, threshold
        ),
        sizes,
        threshold,
    )

    line_indices, positions, keys = _PostingAssignments.joined(rare, partitioned)
    is_frequent = np.arange(len(keys)) >= len(rare.keys)
    return tasks.pack_records(
        np.where(is_frequent, digests[line_indices], keys) % np.uint64(n_buckets),
        _ENTRY_DTYPE,
        token=keys >> 24,
        line=digests[line_indices],
        bits=bitmaps[line_indices],
        size=sizes[line_indices],
        place=positions,
        is_common=is_frequent,
    )


class _PostingAssignments(NamedTuple):
    """Assigns line ``owners[i]`` to posting list ``keys[i]``. A line first matched there lacks ``places[i]`` of its tokens."""

    owners: np.ndarray
    places: np.ndarray
    keys: np.ndarray

    @classmethod
    def joined(cls, *parts: Self) -> Self:
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, selection: np.ndarray) -> Self:
        return self._make(column[selection] for column in self)


def _partition_by_second_token(
    postings: _PostingAssignments,
    tokens: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
) -> _PostingAssignments:
    """Key pairs that include a short line on their first two shared tokens, extending the prefix by one for the second.

    Single-token postings are kept for pairs in which neither line is short, and for lines that need only one shared token.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_short_size = min(
        _TOKENS_PER_EXTRA_MATCH - 1,
        _PAIRED_SLACK * numerator // max(denominator - numerator, 1),
    )
    line_sizes = sizes[postings.owners]
    min_overlap = _min_overlap(line_sizes, threshold)
    last_position = np.minimum(line_sizes - min_overlap + 1, line_sizes - 1)
    n_second_tokens = np.where(
        min_overlap <= max_short_size, last_position - postings.places, 0
    ).clip(0)
    first_postings = postings.take(counts_to_group_ids(n_second_tokens))
    second_positions = concat_ranges(postings.places + 1, n_second_tokens)
    pair_postings = _PostingAssignments(
        first_postings.owners,
        second_positions - 1,
        mix64(first_postings.keys)
        + tokens[starts[first_postings.owners] + second_positions],
    )
    return _PostingAssignments.joined(
        pair_postings, postings.take((line_sizes > max_short_size) | (min_overlap == 1))
    )


def _partition_by_size_band(
    postings: _PostingAssignments, sizes: np.ndarray, threshold: Fraction
) -> _PostingAssignments:
    """Partition postings into power-of-two size bands, so that each pair is compared in the shorter line's band."""
    line_sizes = sizes[postings.owners]
    max_sizes = np.minimum(
        line_sizes, _max_partner_size(line_sizes, postings.places, threshold)
    )
    min_band = np.frexp(_min_overlap(line_sizes, threshold))[1]
    max_band = np.frexp(max_sizes)[1]
    n_bands = (max_band - min_band + 1).clip(0)
    banded = postings.take(counts_to_group_ids(n_bands))
    return banded._replace(
        keys=mix64(banded.keys + concat_ranges(min_band, n_bands).astype(np.uint64))
    )


def screen_postings(
    packed: pa.Table, threshold: Fraction, max_partners: int
) -> tasks.Columns:
    """Return the candidates from one bucket's rare tokens, plus its deferred postings as rows with a null ``star``."""
    entries = tasks.unpack_records(packed, _ENTRY_DTYPE)
    frequent = np.unique(
        entries[entries["is_common"]].view(f"V{_ENTRY_DTYPE.itemsize}")
    ).view(_ENTRY_DTYPE)
    deferred = {
        name: frequent[name].astype(np.int64)
        for name in ("line", "token", "bits", "size", "place")
    }
    deferred["longest_partner"] = _max_partner_size(
        deferred["size"], deferred["place"], threshold
    )
    candidates = _generate_candidates(
        {name: entries[name][~entries["is_common"]] for name in _ENTRY_DTYPE.names},
        threshold,
        max_partners,
    )
    result = pa.concat_tables(
        [pa.table(candidates), pa.table(deferred)], promote_options="default"
    )
    return dict(zip(result.column_names, result.columns))


def screen_held(
    held: pa.Table, threshold: Fraction, max_partners: int
) -> tasks.Columns:
    """Generate candidates from complete lists of deferred postings."""
    return _generate_candidates(
        {name: held[name].to_numpy() for name in held.column_names},
        threshold,
        max_partners,
    )


def _generate_candidates(
    entries: Mapping[str, np.ndarray], threshold: Fraction, max_partners: int
) -> tasks.Columns:
    """Generate candidates from complete posting lists. A ``line`` joins a ``star`` if emitted at least ``needed`` times.

    A star's id is its smallest line digest. Output size is linear in the number of entries, however similar the lines.
    """
    tokens = entries["token"].astype(np.int64)
    sizes = entries["size"].astype(np.int64)
    digests = entries["line"]
    bitmaps = entries["bits"].view(np.uint64)
    positions = entries["place"]
    sort_keys = tokens << 32 | sizes
    order = np.lexsort((digests, sort_keys))
    order = order[run_start_mask(sort_keys[order], digests[order], positions[order])]
    postings = _SortedPostings(
        sort_keys[order], sizes[order], positions[order], bitmaps[order]
    )

    max_degrees = max_partners + postings.sizes // 8
    degrees = np.zeros(len(order), np.int64)
    pair_batches = []
    for pairs in postings.plausible_pairs(threshold):
        np.add.at(degrees, pairs.ravel(), 1)
        pair_batches.append(
            pairs[:, (degrees[pairs] <= max_degrees[pairs]).any(axis=0)]
        )
    is_high_degree = degrees > max_degrees
    pairs = np.hstack(pair_batches)
    pairs = order[pairs[:, ~is_high_degree[pairs].all(axis=0)]]

    high_degree = order[is_high_degree]
    list_starts = np.flatnonzero(run_start_mask(tokens[high_degree]))
    star_ids = np.minimum.reduceat(digests[high_degree], list_starts).repeat(
        np.diff(list_starts, append=len(high_degree))
    )
    return {
        "star": np.concatenate([digests[pairs].min(axis=0), star_ids]),
        "line": np.concatenate([digests[pairs].max(axis=0), digests[high_degree]]),
        "needed": np.pad(
            _required_matches(sizes[pairs[0]]), (0, len(high_degree)), constant_values=1
        ),
    }


@dataclass(frozen=True)
class _SortedPostings:
    """Postings sorted by ``keys``, which pack the token into the high 32 bits and the line size into the low 32."""

    keys: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    bits: np.ndarray

    def plausible_pairs(self, threshold: Fraction) -> Iterator[np.ndarray]:
        """Yield batches of same-token posting pairs that pass all filters, as index arrays of ``[shorter, longer]``."""
        numerator = threshold.numerator
        denominator = threshold.denominator
        extra_matches = _required_matches(self.sizes) - 1
        max_sizes = _max_partner_size(self.sizes, self.places, threshold)
        ends = np.searchsorted(self.keys, self.keys - self.sizes + max_sizes, "right")
        indices = np.arange(len(self.keys))
        pair_counts = np.maximum(ends - indices - 1, 0)
        for batch in tasks.slice_by_budget(pair_counts, _PAIR_BATCH_SIZE):
            shorter = indices[batch].repeat(pair_counts[batch])
            longer = concat_ranges(indices[batch] + 1, pair_counts[batch])
            size_sums = self.sizes[shorter] + self.sizes[longer]
            hamming_distances = np.bitwise_count(
                self.bits[shorter] ^ self.bits[longer]
            ).astype(np.int64)
            bitmap_matches = np.flatnonzero(
                hamming_distances * (denominator + numerator)
                <= size_sums * (denominator - numerator)
            )
            shorter = shorter[bitmap_matches]
            longer = longer[bitmap_matches]
            size_sums = size_sums[bitmap_matches]
            passes_positional = (
                self.sizes[longer] - self.places[longer] + extra_matches[shorter]
            ) * (denominator + numerator) >= size_sums * numerator
            yield np.stack([shorter[passes_positional], longer[passes_positional]])


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum token overlap with any similar line, which is also the minimum size of such a line."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def _max_partner_size(
    sizes: np.ndarray, positions: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the largest line size each posting can be paired with under the length and positional filters."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    positional_bound = (sizes - positions + _required_matches(sizes) - 1) * (
        denominator + numerator
    ) // numerator - sizes
    return np.minimum(sizes * denominator // numerator, positional_bound)


def _required_matches(sizes: np.ndarray) -> np.ndarray:
    return 1 + sizes // _TOKENS_PER_EXTRA_MATCH
