"""Propagate names detected in one document to the rest of the corpus, where they may appear without context cues."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowtide.llm import tasks
from lowtide.llm.entities import CAPITALISED_WORD, find_mentions
from lowtide.llm.tables import Workspace, join_group_stats
from lowtide.llm.words import EncodedWords, counts_to_group_ids, concat_ranges

# Size of the Bloom filter that prefilters words before the join with names. Bounds the data collected and broadcast.
BLOOM_FILTER_BITS = 1 << 26

_WORD_SEPARATOR = r"[^\pL\pM'’-]+|['’]s?$"


def find_additional_name_mentions(
    texts_df: DataFrame,
    mentions_df: DataFrame,
    row_key: Sequence[str],
    workspace: Workspace,
) -> DataFrame:
    """Find other capitalised occurrences of the names in ``mentions_df``, labelled with each name's most common kind.

    A name that appears in lowercase at least as often in the corpus, such as Will or Bush, is treated as a common word.
    """
    kind_counts_df = (
        mentions_df.filter(F.col("kind").endswith("_name"))
        .groupBy("value", "kind")
        .count()
    )
    if kind_counts_df.isEmpty():
        return mentions_df.limit(0)
    most_common_kind = F.max(F.struct("count", "kind"))["kind"].alias("kind")
    names_df = workspace.table(
        kind_counts_df.groupBy("value").agg(
            most_common_kind, F.sum("count").alias("n_named")
        )
    )
    bloom_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(names_df)
    )

    def find_occurrences(chunks: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        return (
            batch
            for chunk in chunks
            for batch in _find_word_occurrences(chunk, row_key, bloom_broadcast.value)
        )

    key_schema = ", ".join(
        " ".join(field) for field in texts_df.select(*row_key).dtypes
    )
    schema = f"value string, n_small long, start int, end int, {key_schema}"
    matches_df = workspace.table(tasks.map_texts(texts_df, find_occurrences, schema))
    counts_df = matches_df.groupBy("value").agg(
        F.count("start").alias("n_rows"), F.sum("n_small").alias("n_small")
    )
    is_name = F.col("n_named") + F.col("n_rows") > F.zeroifnull("n_small")
    stats_df = workspace.table(
        counts_df.join(names_df, "value")
        .filter(is_name)
        .select("value", "kind", "n_rows")
    )
    return workspace.table(
        join_group_stats(
            matches_df.filter(F.isnotnull("start")), stats_df, ["value"]
        ).select(*mentions_df.columns)
    )


def _build_bloom_filter(names_df: DataFrame) -> np.ndarray:
    def hash_names(chunks: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        return (
            dict(zip(("cell", "bit"), _get_bloom_filter_bits(chunk["text"])))
            for chunk in chunks
        )

    hashed_df = tasks.map_texts(
        names_df.select(F.col("value").alias("text")), hash_names, "cell long, bit long"
    )
    indices, bitmasks = hashed_df.groupBy("cell").agg(F.bit_or("bit")).toArrow().columns
    bloom_filter = np.zeros(BLOOM_FILTER_BITS // 64, np.uint64)
    bloom_filter[indices.to_numpy()] = bitmasks.to_numpy().view(np.uint64)
    return bloom_filter


def _get_bloom_filter_bits(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    encoded = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    indices, offsets = np.divmod(
        np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64)
        % BLOOM_FILTER_BITS,
        64,
    )
    return indices, np.uint64(1) << offsets


def _find_word_occurrences(
    chunk: pa.RecordBatch, row_key: Sequence[str], bloom_filter: np.ndarray
) -> Iterator[tasks.Columns]:
    """For words that pass the Bloom filter, yield lowercase counts and capitalised spans outside existing mentions."""
    tokens = EncodedWords.of(chunk["text"])
    words = EncodedWords.of(
        pc.replace_substring_regex(tokens.vocabulary, _WORD_SEPARATOR, " ")
    )
    values = pa.array(
        [word.lower() for word in words.vocabulary.to_numpy(zero_copy_only=False)],
        pa.string(),
    )
    indices, bitmasks = _get_bloom_filter_bits(values)
    is_candidate = bloom_filter[indices] & bitmasks > 0
    is_lowercase = pc.equal(values, words.vocabulary).to_numpy(zero_copy_only=False)

    n_parts = words.counts[tokens.codes]
    codes, rows = words.codes[
        concat_ranges(words.bounds[tokens.codes], n_parts)
    ], counts_to_group_ids(tokens.counts).repeat(n_parts)
    lowercase_codes = np.flatnonzero(is_candidate & is_lowercase)
    yield {
        "value": values.take(lowercase_codes),
        "n_small": np.bincount(codes, minlength=len(values))[lowercase_codes],
    }

    candidate_words, rows = set(values.filter(is_candidate).to_pylist()), np.unique(
        rows[(is_candidate & ~is_lowercase)[codes]]
    )
    candidate_texts = chunk["text"].take(rows)
    texts = candidate_texts.to_pylist()
    mention_masks = [bytearray(len(text)) for text in texts]
    for text_index, (start, end, *_) in find_mentions(candidate_texts):
        mention_masks[text_index][start:end] = b"\1" * (end - start)
    matches = [
        (row, match[0].lower(), *match.span())
        for row, text, mention_mask in zip(rows.tolist(), texts, mention_masks)
        for match in CAPITALISED_WORD.finditer(text)
        if match[0].lower() in candidate_words
        and not any(mention_mask[match.start() : match.end()])
    ]
    if matches:
        rows, *columns = map(list, zip(*matches))
        yield dict(zip(("value", "start", "end"), columns)) | {
            name: chunk[name].take(rows) for name in row_key
        }
