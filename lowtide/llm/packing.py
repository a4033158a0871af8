"""Pack examples into training sequences using the dot-product heuristic for vector bin packing (Panigrahy et al.).

Each example has a demand vector of tokens, one segment and loss tokens, and a sequence has a limit for each. Sequences
are filled one at a time. Among the examples that fit, the next one chosen has the largest weighted dot product between
its demand and the remaining capacity, so prompt-heavy sequences are completed with response-heavy examples and vice
versa.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lowtide.llm import tasks
from lowtide.llm.tables import document_key_columns, temp_column_name, text_or_empty
from lowtide.llm.tokenizing import TOKEN_ID, worker_encoder
from lowtide.llm.turns import TURN_ORDER, normalize_turns, split_by_size
from lowtide.llm.words import counts_to_offsets, counts_to_group_ids, concat_ranges
from lowtide.session import checkpointed

EOS_TOKEN_ID = 1
# Examples are hash-partitioned into shards that are packed independently, each leaving one partial sequence. A shard
# holds about SHARD_EXAMPLES examples, or more if that many would fill fewer than SHARD_SEQUENCES sequences.
SHARD_EXAMPLES = 4096
SHARD_SEQUENCES = 128
# Conversations are aggregated in parts of this many bytes times the token limit, i.e. dozens of sequences per part.
PART_BYTES_PER_TOKEN = 256

DOCUMENT_PIECE_KEY = ("doc_id", "checksum", "start")
CONVERSATION_PIECE_KEY = ("conv_id", "part_no", "start")


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence capacity limits. Omitted limits default to the token limit, so they add no constraint."""

    tokens: int = 2048
    segments: int | None = None
    loss_tokens: int | None = None

    def __post_init__(self):
        for name in ("segments", "loss_tokens"):
            if getattr(self, name) is None:
                object.__setattr__(self, name, self.tokens)
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


def split_documents_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits = SequenceLimits(),
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each and split them into pieces that fit in a sequence.

    Returns ``doc_id``, a ``checksum`` of the text, ``start``, ``length``, ``loss_tokens``, ``doc_tokens``, ``ids`` and
    a null ``loss_mask``, since all tokens contribute to the loss. A null or empty text yields one piece containing only
    the EOS token. Each row is split independently, regardless of its id. Other columns are dropped.
    """
    tokenizer_broadcast = _broadcast_tokenizer_file(docs, tokenizer_file)
    eos_bytes = np.array([eos_id], TOKEN_ID).tobytes()
    max_length = min(limits.tokens, limits.loss_tokens)
    id_size = TOKEN_ID.itemsize

    def tokenize_and_split(chunks: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for chunk in chunks:
            ids = [
                encoded + eos_bytes
                for encoded in worker_encoder(tokenizer_broadcast.value).encode(
                    chunk["text"]
                )
            ]
            doc_tokens = np.array(
                [len(encoded) // id_size for encoded in ids], np.int64
            )
            n_pieces = -(-doc_tokens // max_length)
            rows, starts = (
                counts_to_group_ids(n_pieces),
                concat_ranges(0, n_pieces) * max_length,
            )
            lengths = np.minimum(doc_tokens[rows] - starts, max_length)
            yield {
                "doc_id": chunk["doc_id"].take(rows),
                "checksum": chunk["checksum"].take(rows),
                "start": starts,
                "length": lengths,
                "loss_tokens": lengths,
                "doc_tokens": doc_tokens[rows],
                "ids": [
                    ids[row][start * id_size : (start + max_length) * id_size]
                    for row, start in zip(rows, starts)
                ],
            }

    texts = docs.select(
        *(value.alias(name) for name, value in document_key_columns().items()),
        text_or_empty().alias("text"),
    )
    piece_schema = "start long, length long, loss_tokens long, doc_tokens long, ids binary, loss_mask binary"
    return tasks.map_texts(
        texts, tokenize_and_split, f"doc_id long, checksum int, {piece_schema}"
    )


def split_conversations_into_pieces(
    turns: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits = SequenceLimits(),
    eos_id: int = EOS_TOKEN_ID,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Tokenize conversations (``conv_id``, ``turn``, ``role``, ``text``) into pieces that fit in a sequence.

    Appends ``eos_id`` to every turn. Only turns from ``loss_roles`` contribute to the loss. A conversation is split
    only where a limit requires it, except that very large ones are processed in parts, each starting a new piece at a
    turn boundary. Returns ``conv_id``, ``part_no``, ``start``, ``length``, ``loss_tokens``, ``ids`` and ``loss_mask``
    (one byte per token).

    Rows are deduplicated, ties on turn are broken by role and text, and null turns sort first. A null role is excluded
    from the loss and a null text is treated as empty. Other columns are dropped, regardless of name, and empty input
    returns an empty result.
    """
    tokenizer_broadcast = _broadcast_tokenizer_file(turns, tokenizer_file)
    eos_bytes = np.array([eos_id], TOKEN_ID).tobytes()
    id_size = TOKEN_ID.itemsize

    def tokenize_and_split(
        conv_id: int, part_no: int, said: list[dict]
    ) -> Iterator[tuple]:
        encoded = worker_encoder(tokenizer_broadcast.value).encode(
            pa.array([turn["text"] for turn in said], pa.string())
        )
        ids = eos_bytes.join(encoded) + eos_bytes
        mask = np.repeat(
            [turn["role"] in loss_roles for turn in said],
            [len(turn) // id_size + 1 for turn in encoded],
        )
        loss_prefix_sums = counts_to_offsets(mask)
        start = 0
        while start < len(mask):
            loss_limit_end = (
                np.searchsorted(
                    loss_prefix_sums,
                    loss_prefix_sums[start] + limits.loss_tokens,
                    "right",
                )
                - 1
            )
            end = min(start + limits.tokens, int(loss_limit_end))
            token_counts = end - start, int(
                loss_prefix_sums[end] - loss_prefix_sums[start]
            )
            yield conv_id, part_no, start, *token_counts, ids[
                start * id_size : end * id_size
            ], mask[start:end].tobytes()
            start = end

    part_bytes = PART_BYTES_PER_TOKEN * limits.tokens
    short_conversations, long_conversations = split_by_size(
        normalize_turns(turns).distinct(), F.octet_length("text") + id_size, part_bytes
    )
    with_part_no = short_conversations.withColumn("part_no", F.lit(0).cast("long"))
    if long_conversations is not None:
        with_part_no = with_part_no.unionByName(
            long_conversations.withColumn(
                "part_no", F.expr(f"before div {part_bytes}")
            ).drop("before")
        )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*TURN_ORDER))).alias("said")
    parts = with_part_no.groupBy("conversation.conv_id", "part_no").agg(sorted_turns)
    piece_schema = (
        "start long, length long, loss_tokens long, ids binary, loss_mask binary"
    )
    return tasks.map_rows(
        parts, tokenize_and_split, f"conv_id long, part_no long, {piece_schema}"
    )


def pack_examples(
    examples: DataFrame, keys: Sequence[str], limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Assign each example a ``sequence_id`` and an ``offset`` within it, based on its ``length`` and ``loss_tokens``.

    Offsets are contiguous from 0. The result is independent of row order and partitioning: rows are deduplicated on
    ``keys``, which also break ties. An example that exceeds a limit on its own, or has a null or negative demand, is
    returned with a null ``sequence_id``. Existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    examples = checkpointed(
        examples.drop("sequence_id", "offset").dropDuplicates(list(keys))
    )
    shard_col = temp_column_name()
    n_shards = _count_shards(examples, limits)
    capacity = np.array(astuple(limits))
    columns = examples.columns

    def pack_shard(rows: pa.Table) -> tasks.Columns:
        rows = rows.sort_by([(key, "ascending") for key in keys])
        tokens, loss_tokens = (
            rows[name].cast(pa.int64()).fill_null(-1).to_numpy()
            for name in ("length", "loss_tokens")
        )
        demands = np.column_stack([tokens, np.ones_like(tokens), loss_tokens])
        fits = ((demands >= 0) & (demands <= capacity)).all(axis=1)
        sequences, offsets = np.zeros((2, len(rows)), np.int64)
        if fits.any():
            sequences[fits], offsets[fits] = place_by_dot_product(
                demands[fits], capacity
            )
        assignments = {
            "sequence_id": sequences * n_shards + rows[shard_col][0].as_py(),
            "offset": offsets,
        }
        return {name: rows[name] for name in columns} | {
            name: pa.array(assignments[name], mask=~fits) for name in assignments
        }

    schema = (
        StructType(list(examples.schema.toNullable()))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return tasks.map_groups(
        examples.withColumn(shard_col, F.pmod(F.xxhash64(*keys), n_shards)),
        shard_col,
        pack_shard,
        schema,
    )


def _count_shards(examples: DataFrame, limits: SequenceLimits) -> int:
    tokens, count, loss_tokens = examples.agg(
        F.sum("length"), F.count("*"), F.sum("loss_tokens")
    ).first()
    n_sequences = max(
        (demand or 0) / limit
        for demand, limit in zip((tokens, count, loss_tokens), astuple(limits))
    )
    return max(1, math.ceil(min(count / SHARD_EXAMPLES, n_sequences / SHARD_SEQUENCES)))


def place_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin for each row of ``demands`` and its offset in that bin, measured in the first resource.

    Demands and remaining capacity are normalized by ``capacity``, and each resource is weighted by its mean demand.
    """
    unique_demands, demand_ids, pending_counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    sorted_items = np.argsort(demand_ids, kind="stable")
    group_offsets = counts_to_offsets(pending_counts)
    demand_matrix = np.ascontiguousarray(unique_demands.T, np.float64)
    weights = demands.mean(axis=0) / capacity.astype(np.float64) ** 3
    bins, offsets = np.zeros((2, len(demands)), np.int64)
    current_bin = 0
    remaining_capacity = capacity.copy()
    for _ in range(len(demands)):
        fits = (demand_matrix <= remaining_capacity[:, None]).all(axis=0) & (
            pending_counts > 0
        )
        if not fits.any():
            current_bin = current_bin + 1
            remaining_capacity = capacity.copy()
            fits = pending_counts > 0
        best_demand_id = np.where(
            fits, (weights * remaining_capacity) @ demand_matrix, -1
        ).argmax()
        item = sorted_items[
            group_offsets[best_demand_id + 1] - pending_counts[best_demand_id]
        ]
        bins[item], offsets[item] = current_bin, capacity[0] - remaining_capacity[0]
        pending_counts[best_demand_id] -= 1
        remaining_capacity -= unique_demands[best_demand_id]
    return bins, offsets


def assemble_sequences(
    packed_pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Build ``input_ids``, ``segment_ids`` (1-based; 0 is padding) and ``loss_mask`` for each ``sequence_id``.

    Expects packed pieces with ``ids`` and ``loss_mask`` columns. A sequence is padded to the token limit unless its
    length is a power of two, which can be batched as is. Pieces with a null ``sequence_id`` are dropped, as are other
    columns, regardless of name. A null mask means all tokens contribute to the loss. Empty input returns an empty
    result.
    """

    def assemble(sequence_id: int, pieces: list[dict]) -> Iterator[tuple]:
        ids = np.frombuffer(
            b"".join(piece["ids"] for piece in pieces), TOKEN_ID
        ).astype(np.int32)
        lengths = [len(piece["ids"]) // TOKEN_ID.itemsize for piece in pieces]
        mask_bytes = b"".join(
            piece["loss_mask"] or b"\1" * length
            for piece, length in zip(pieces, lengths)
        )
        padding = (0, 0 if len(ids).bit_count() == 1 else limits.tokens - len(ids))
        segment_ids = np.pad(counts_to_group_ids(lengths).astype(np.int32) + 1, padding)
        loss_mask = np.pad(np.frombuffer(mask_bytes, bool), padding)
        yield sequence_id, np.pad(
            ids, padding, constant_values=pad_id
        ), segment_ids, loss_mask

    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids", "loss_mask"))).alias(
        "pieces"
    )
    sequences = (
        packed_pieces.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces)
    )
    schema = "sequence_id long, input_ids array<int>, segment_ids array<int>, loss_mask array<boolean>"
    return tasks.map_rows(sequences, assemble, schema)


def _broadcast_tokenizer_file(df: DataFrame, tokenizer_file: str) -> Broadcast:
    """Broadcast the tokenizer file so executors need no local copy. It is only a few MB, regardless of corpus size."""
    return df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
