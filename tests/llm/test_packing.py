"""Tests that sequence packing is lossless and respects the token, segment and loss-token limits."""

import math
import operator
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lowtide.llm import packing, tokenizing
from lowtide.llm.jobs import (
    packed_conversations,
    packed_documents,
    build_packing_manifest,
    read_corpus_table,
)
from lowtide.llm.packing import SequenceLimits
from tests.comparing import to_sorted_rows
from tests.llm.corpus import conversations, documents, generate_words


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        packing.EOS_TOKEN_ID,
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(
    tokenizer_file, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 50)
    tokenizer_json = Path(tokenizer_file).with_name(name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = tokenizing.Encoder(tokenizer_json)
    edge_cases = st.sampled_from(
        [
            *" \t\n\v\x1c\x85\xa0~'s.Σİ7e\N{COMBINING ACUTE ACCENT}",
            "<|endoftext|>",
            "word",
        ]
    )

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.none() | st.lists(edge_cases | st.text(max_size=3)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts, pa.string()))
        ]
        assert actual == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


def test_sample_tokens_are_packed_exactly_once_with_low_padding(
    spark, sample_dir, encode
):
    data_dir = sample_dir("sf0.001")
    ids_by_doc = {
        doc_id: encode(text)
        for doc_id, text in to_sorted_rows(
            read_corpus_table(spark, data_dir), "doc_id", "text"
        )
    }
    pieces = to_sorted_rows(packed_documents(spark, data_dir))
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, _, _ in sorted(pieces):
        assert (start, doc_tokens) == (doc_lengths[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids_by_doc[doc_id][start : start + length], "<u4").tobytes()
        )
        doc_lengths[doc_id] += length
    for _, _, length, _, _, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[-1]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in ids_by_doc.items()}
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.97 * 2048 * len(sequence_lengths)


@pytest.mark.usefixtures("tiny_blocks")
def test_conversation_packing_round_trips_within_limits(spark, tokenizer_file, encode):
    # These chat turns are synthetic test data.
    rng = random.Random(3)
    limits = SequenceLimits(tokens=96, segments=4, loss_tokens=50)
    turns = [
        (
            conv_id,
            turn,
            ["user", "assistant"][turn % 2],
            " ".join(generate_words(rng, rng.randint(0, 12), 50)),
        )
        for conv_id in range(200)
        for turn in range(rng.randint(1, 4) if conv_id else 300)
    ]
    turns += [(200, None, None, "hello"), (200, 1, "assistant", None)]
    turns_df = spark.createDataFrame(
        [*turns, *turns[:9]], "conv_id long, turn long, role string, text string"
    )
    pieces_df = packing.split_conversations_into_pieces(
        turns_df, tokenizer_file, limits
    )
    packed_df = packing.pack_examples(pieces_df, packing.CONVERSATION_PIECE_KEY, limits)
    sequences = {
        row[0]: row[1:]
        for row in to_sorted_rows(packing.assemble_sequences(packed_df, limits))
    }
    for ids, segments, mask in sequences.values():
        n_tokens = np.count_nonzero(segments)
        assert (
            len(ids) == (n_tokens if int(n_tokens).bit_count() == 1 else 96)
            and max(segments) <= 4
            and sum(mask) <= 50
        )

    reconstructed = defaultdict(list)
    expected = defaultdict(list)
    placements = to_sorted_rows(
        packed_df, *packing.CONVERSATION_PIECE_KEY, "sequence_id", "offset", "length"
    )
    for conv_id, _, _, sequence_id, offset, length in sorted(placements):
        ids, _, mask = sequences[sequence_id]
        reconstructed[conv_id] += list(zip(ids, mask))[offset : offset + length]
    for conv_id, _, role, text in turns:
        expected[conv_id] += [(token, role == "assistant") for token in encode(text)]
    assert reconstructed == expected


def test_loss_mask_covers_exactly_the_assistant_tokens(spark, sample_dir, encode):
    turns = to_sorted_rows(
        read_corpus_table(spark, sample_dir("sf0.001"), "conversations"), "role", "text"
    )
    sequences = to_sorted_rows(
        packed_conversations(spark, sample_dir("sf0.001")), "input_ids", "loss_mask"
    )
    loss_token_counts = Counter(
        token
        for ids, mask in sequences
        for token, is_loss_token in zip(ids, mask)
        if is_loss_token
    )
    assert loss_token_counts == Counter(
        token for role, text in turns if role == "assistant" for token in encode(text)
    )


def test_dot_product_heuristic_pairs_long_responses_with_long_prompts():
    # Packing by length alone would pair the prompts with each other, and every response would need its own sequence.
    demands = np.array([[50, 1, 45]] * 10 + [[50, 1, 5]] * 10)
    bins, offsets = packing.place_by_dot_product(demands, np.array([100, 8, 50]))
    assert (
        bins.tolist() == [*range(10), *range(10)]
        and offsets.tolist() == [0] * 10 + [50] * 10
    )


def test_packing_is_independent_of_partitioning_and_keeps_unpackable_examples(spark):
    examples_df = documents(spark, "x" * 300).selectExpr(
        "doc_id", "nullif(doc_id % 12, 0) AS length", "0 AS loss_tokens"
    )
    baseline, repartitioned = (
        to_sorted_rows(
            packing.pack_examples(df, ["doc_id"], SequenceLimits(tokens=10)),
            "doc_id",
            "length",
            "sequence_id",
            "offset",
        )
        for df in (examples_df, examples_df.union(examples_df).repartition(5))
    )
    assert baseline == repartitioned and len(baseline) == 300
    assert {
        length for _, length, sequence_id, _ in baseline if sequence_id is None
    } == {None, 11}


def pack_bins_reference(demands, capacity):
    """Run the dot-product heuristic without grouping equal demands, and return each bin as a list of demands."""
    weights = [
        sum(column) / len(demands) / limit**3
        for column, limit in zip(zip(*demands), capacity)
    ]
    pending, bins, remaining_capacity = sorted(demands), [], [-1] * 3
    while pending:
        if not (
            candidates := [
                demand
                for demand in pending
                if all(map(operator.le, demand, remaining_capacity))
            ]
        ):
            bins, remaining_capacity = [*bins, []], capacity
            continue
        best = max(
            candidates,
            key=lambda demand: sum(
                map(math.prod, zip(weights, remaining_capacity, demand))
            ),
        )
        pending.remove(best)
        bins[-1].append(best)
        remaining_capacity = list(map(operator.sub, remaining_capacity, best))
    return bins


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 32), st.just(1), st.integers(0, 16)),
        min_size=32,
        max_size=32,
    )
)
def test_placement_matches_reference_implementation(demands):
    # Powers of two keep every floating-point score exact, so both implementations see the same ties.
    bins, offsets = packing.place_by_dot_product(
        np.array(demands), np.array([32, 4, 16])
    )
    actual = [[] for _ in range(bins.max() + 1)]
    for bin_index, _, demand in sorted(zip(bins, offsets, demands)):
        actual[bin_index].append(demand)
    assert actual == pack_bins_reference(demands, [32, 4, 16])


@pytest.mark.parametrize(
    ("demand", "per_sequence"), [([50, 1, 1], 2), ([1, 1, 1], 8), ([20, 1, 15], 3)]
)
def test_each_sequence_limit_is_enforced(demand, per_sequence):
    bins, _ = packing.place_by_dot_product(
        np.array([demand] * 24), np.array([100, 8, 50])
    )
    assert set(np.bincount(bins)) == {per_sequence}


def test_very_short_documents_are_packed_with_low_padding(spark):
    rng = random.Random(5)
    docs_df = documents(
        spark, (" ".join(["word"] * rng.randint(5, 15)) for _ in range(8000))
    )
    sequence_ids, lengths = zip(
        *to_sorted_rows(build_packing_manifest(docs_df), "sequence_id", "length")
    )
    assert sum(lengths) > 0.97 * 2048 * len(set(sequence_ids))


def test_conversation_within_limits_is_not_split_regardless_of_turn_numbers(
    spark, tokenizer_file
):
    # These chat turns are synthetic test data.
    turns_df = conversations(
        spark,
        [
            (1, 255, "user", "why"),
            (1, 256, "assistant", "so"),
            (1, 10**12, "user", "ok"),
        ],
    )
    conflicting_columns = dict.fromkeys(
        ["conversation", "part_no", "said", "pieces", "before"], F.lit("mine")
    )
    for input_df, expected in (
        (turns_df, [[False, False, True, True, False, False]]),
        (turns_df.limit(0), []),
    ):
        pieces_df = packing.split_conversations_into_pieces(
            input_df.withColumns(conflicting_columns), tokenizer_file
        )
        packed_df = packing.pack_examples(
            pieces_df, packing.CONVERSATION_PIECE_KEY
        ).withColumns(conflicting_columns)
        sequences = to_sorted_rows(
            packing.assemble_sequences(packed_df), "segment_ids", "loss_mask"
        )
        assert [mask[: segments.count(1)] for segments, mask in sequences] == expected
