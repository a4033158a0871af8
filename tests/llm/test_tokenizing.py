"""Tests that word-by-word encoding produces the same token IDs as full-text encoding."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from lowtide.llm.tokenizing import TOKEN_ID, Encoder, supports_wordwise_encoding

TEXTS = [
    "new york is new",
    " york\tnew\r\n\nnew  york ",
    "",
    "~ a~b ~",
    "One's 3rd: naïve\x0bŒuvre e \u0301 ΟΔΟΣ\xa0x",
]


def assert_same_token_ids(tokenizer):
    encoded = Encoder(tokenizer.to_str()).encode(pa.array(TEXTS))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in TEXTS]
    assert [np.frombuffer(ids, TOKEN_ID).tolist() for ids in encoded] == expected


def test_uses_wordwise_encoding_when_tokenizer_drops_whitespace(tokenizer_file):
    assert supports_wordwise_encoding(
        json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    assert_same_token_ids(Tokenizer.from_file(tokenizer_file))


@pytest.mark.parametrize("step", ["added token", "normalizer", "pre-tokenizer"])
def test_falls_back_to_full_text_encoding_when_tokenizer_spans_whitespace(step):
    vocab = ["?", "~", "new", "york", "is", "new_york"]
    tokenizer = Tokenizer(
        models.WordLevel({word: token_id for token_id, word in enumerate(vocab)}, "?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    if step == "added token":
        tokenizer.add_tokens(["new york"])
    elif step == "normalizer":
        tokenizer.normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Replace("new york", "new_york")]
        )
    else:
        tokenizer.pre_tokenizer = pre_tokenizers.Split(" ", "removed")
    assert not supports_wordwise_encoding(json.loads(tokenizer.to_str()))
    assert_same_token_ids(tokenizer)
