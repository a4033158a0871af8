"""Dictionary-encoded words for a chunk of texts, with vectorized hashing and array helpers.

Per-word computations run once per entry in the chunk's vocabulary rather than once per occurrence.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. Text ``i`` consists of the ``vocabulary`` entries at ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace and dictionary-encode the words. Null texts are treated as empty."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        # Leading or trailing whitespace produces empty strings, which must be dropped.
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spellings(self) -> list[bytes]:
        """Return the vocabulary as UTF-8 bytes."""
        return self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()

    def vocabulary_hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spellings()),
            np.uint64,
            len(self.vocabulary),
        )

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a position-independent 64-bit rolling hash of each word n-gram, in constant time per n-gram."""
        size = len(self.codes) + 1
        prefix_sums = np.zeros(size, np.uint64)
        np.cumsum(
            self.vocabulary_hashes()[self.codes] * _powers(_HASH_BASE, size - 1),
            out=prefix_sums[1:],
        )
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * _powers(pow(_HASH_BASE, -1, 1 << 64), size)[starts]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each item, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and every row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for values in columns:
        mask[1:] |= values[1:] != values[:-1]
    return mask


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
