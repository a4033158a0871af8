"""Encode texts as token ids using a tokenizer definition file from the ``tokenizers`` library.

Ids are stored as little-endian uint32 bytes, the format that training data loaders memory-map.
"""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lowtide.llm.words import EncodedWords

TOKEN_ID = np.dtype("<u4")
# Per-worker token id cache limits: the number of words (about 150 MB when full) and the longest cacheable word.
CACHED_WORDS = 1_000_000
CACHED_WORD_BYTES = 64

_WORDS_PER_CALL = 256
_SEPARATOR = "~"

# Tokenizer pipeline steps that never cross whitespace, and steps that split on whitespace and discard it.
_WORDWISE_NORMALIZERS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents"}
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORDWISE_PRE_TOKENIZERS = {"ByteLevel", "Digits", "Punctuation"}
_WHITESPACE_PRE_TOKENIZERS = {"Whitespace", "WhitespaceSplit", "BertPreTokenizer"}
_NON_WHITESPACE_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether encoding word by word gives the same ids as encoding the whole text. False for any unrecognized step."""
    normalizers = _flatten_steps(definition.get("normalizer"), "normalizers")
    pre_tokenizers = _flatten_steps(definition.get("pre_tokenizer"), "pretokenizers")
    return (
        bool(pre_tokenizers)
        and (
            pre_tokenizers[0]["type"] in _WHITESPACE_PRE_TOKENIZERS
            or pre_tokenizers[0] == _NON_WHITESPACE_PRE_TOKENIZER
        )
        and all(step["type"] in _WORDWISE_PRE_TOKENIZERS for step in pre_tokenizers[1:])
        and all(
            step["type"] in _WORDWISE_NORMALIZERS
            or step == _COLLAPSE_WHITESPACE_NORMALIZER
            for step in normalizers
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in definition.get("added_tokens", [])
        )
        and not definition["model"].get("dropout")
    )


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    if step is None:
        return []
    return (
        [
            leaf
            for child in step[children_key]
            for leaf in _flatten_steps(child, children_key)
        ]
        if step["type"] == "Sequence"
        else [step]
    )


class Encoder:
    """Text encoder. If the tokenizer discards whitespace, each distinct word is encoded once and cached."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        [self._separator] = self._encode_each([_SEPARATOR])
        self._goes_by_word = (
            supports_wordwise_encoding(json.loads(definition))
            and len(self._separator) == TOKEN_ID.itemsize
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, without adding special tokens. Null texts are treated as empty."""
        if not self._goes_by_word:
            return self._encode_each(texts.fill_null("").to_pylist())
        words = EncodedWords.of(texts)
        _, word_offsets, ids = (
            pa.array(self._look_up(words.spellings()), pa.large_binary())
            .take(words.codes)
            .buffers()
        )
        text_offsets = np.frombuffer(word_offsets, np.int64)[words.bounds].tolist()
        return [
            ids[start:end].to_pybytes()
            for start, end in zip(text_offsets, text_offsets[1:])
        ]

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        ids = list(map(self._known.get, words))
        cache_misses = [index for index, word_ids in enumerate(ids) if word_ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            if len(self._known) >= CACHED_WORDS:
                self._known.clear()
            for index, word_ids in zip(
                indices,
                self._encode_words([words[index].decode() for index in indices]),
            ):
                ids[index] = word_ids
                if len(words[index]) <= CACHED_WORD_BYTES:
                    self._known[words[index]] = word_ids
        return ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words as one joined string, which halves the cost. Encode them separately if any contains the separator."""
        [joined_ids] = self._encode_each([f" {_SEPARATOR} ".join(words)])
        separator_indices = np.flatnonzero(
            np.frombuffer(joined_ids, TOKEN_ID)
            == np.frombuffer(self._separator, TOKEN_ID)
        )
        if len(separator_indices) != len(words) - 1:
            return self._encode_each(words)
        ends = [*(separator_indices * TOKEN_ID.itemsize).tolist(), len(joined_ids)]
        return [
            joined_ids[prev_end + TOKEN_ID.itemsize : end]
            for prev_end, end in zip([-TOKEN_ID.itemsize, *ends], ends)
        ]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN_ID).tobytes() for encoding in encodings]


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the encoder for a JSON tokenizer definition, cached per worker across tasks."""
    return Encoder(definition)
