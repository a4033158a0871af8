"""Remove near-duplicate lines across the corpus using an exact set-similarity join.

1. The first pass counts tokens and hashes every line. Lines with identical token sets are deduplicated immediately,
   keeping the first occurrence.
2. The second pass indexes each line by its rarest tokens, and ``line_prefixes`` filters the posting lists. Lists for
   frequent tokens are partitioned and counted first.
3. The few remaining candidates are joined to their text and verified on their words, in bounded tiles (see ``stars``).
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.llm import line_prefixes, tasks
from lowtide.llm.expressions import evaluate_once
from lowtide.llm.line_prefixes import (
    CANDIDATE_SCHEMA,
    DEFERRED_POSTING_SCHEMA,
    FREQUENCY_SKETCH_SIZE,
    LineTokenSets,
)
from lowtide.llm.stars import (
    StarClusters,
    threshold_to_fraction,
    deal,
    make_jaccard_predicate,
)
from lowtide.llm.tables import (
    DOCUMENT_KEY,
    Workspace,
    hint_shuffle_hash,
    document_key_columns,
    join_group_stats,
    select_keyed_texts,
    text_or_empty,
    total,
    join_findings,
)

# Target number of prefix entries per bucket of posting lists.
ENTRIES_PER_BUCKET = 50_000

_LINE_KEY = [*DOCUMENT_KEY, "line_no"]
_TOKEN_SET_KEY = ["line", "second_digest"]
# Each task's token counts are split into this many stripes so they can be summed in parallel.
_NUM_STRIPES = 64


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove every line whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line's.

    Lines are split on line feeds and ordered by ``doc_id``, then position, so duplicates within a document are removed
    too. Comparisons use the original input: an earlier line counts even if it is itself removed. Words are split on
    ASCII whitespace, with A-Z lowercased. Replaces ``text`` with the remaining lines and adds ``n_lines``, the line
    count before removal, and ``removed_lines``, the zero-based numbers of the removed lines.

    Blank lines are always kept. Null or empty text is unchanged and has no lines. Duplicate rows are treated as one
    document and get the same result; different texts with the same id are ordered by checksum. Rows with a null id are
    excluded from comparison and pass through unchanged. Texts and lines are never truncated. Existing columns with the
    output names are overwritten.
    """
    exact_threshold = threshold_to_fraction(threshold)
    texts = select_keyed_texts(docs)
    line_key = F.struct(*_LINE_KEY)
    with Workspace(docs.sparkSession) as workspace:
        lines, levels = _count_tokens(texts, workspace)
        aggregations = (
            F.min(line_key).alias("member"),
            F.max("size").alias("size"),
            F.count("*").alias("n_rows"),
        )
        first_occurrences = workspace.table(
            lines.groupBy(*_TOKEN_SET_KEY).agg(*aggregations)
        )
        exact_duplicates = join_group_stats(
            lines.drop("size"), first_occurrences.filter("n_rows > 1"), _TOKEN_SET_KEY
        ).filter(line_key > F.col("member"))

        candidates = workspace.table(
            _find_candidates(
                texts, levels, exact_threshold, total(lines, "size"), workspace
            )
        )
        assignments = deal(
            workspace.table(
                candidates.join(first_occurrences, "line").select(
                    "star", "member", "size"
                )
            ),
            workspace,
        )
        clusters = StarClusters(
            assignments, workspace.table(_fetch_line_texts(texts, assignments))
        )
        verify_tile = partial(_find_duplicates_in_tile, threshold=exact_threshold)
        schema = "doc_id long, checksum int, line_no int"
        near_duplicates = workspace.table(
            tasks.map_rows(clusters.centre_tiles(), verify_tile, schema)
        )

        multi_block_members = assignments.filter(
            (F.col("n_blocks") > 1) & (F.col("member") != F.col("centre"))
        )
        if not multi_block_members.isEmpty():
            unmatched = multi_block_members.join(
                near_duplicates.select(line_key.alias("member")), "member", "left_anti"
            )
            near_duplicates = near_duplicates.union(
                tasks.map_rows(
                    clusters.stray_tiles(unmatched, workspace), verify_tile, schema
                )
            )
        by_document = (
            exact_duplicates.select(*_LINE_KEY)
            .union(near_duplicates)
            .groupBy(*DOCUMENT_KEY)
        )
        removed_lines = workspace.result(
            by_document.agg(F.sort_array(F.collect_set("line_no")).alias("numbers"))
        )
    return join_findings(
        docs,
        removed_lines,
        document_key_columns(),
        lambda findings: _drop_removed_lines(findings["numbers"]),
    )


def _count_tokens(
    texts: DataFrame, workspace: Workspace
) -> tuple[DataFrame, np.ndarray]:
    """Return a DataFrame of line sizes and digests, and the corpus-wide frequency level of each sketch counter."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        counts = np.zeros(FREQUENCY_SKETCH_SIZE, np.uint32)
        for batch in batches:
            token_sets = LineTokenSets.of(batch["text"])
            np.add.at(
                counts,
                line_prefixes.get_sketch_indices(token_sets.tokens),
                np.uint32(1),
            )
            keys = {key: batch[key].take(token_sets.rows) for key in DOCUMENT_KEY} | {
                "line_no": token_sets.line_numbers
            }
            yield keys | {
                "size": token_sets.sizes,
                "line": token_sets.digests(),
                "second_digest": token_sets.second_digests(),
            }
        if counts.any():
            yield {
                "stripe": range(_NUM_STRIPES),
                "counts": [
                    zlib.compress(stripe_counts, 1)
                    for stripe_counts in np.split(counts, _NUM_STRIPES)
                ],
            }

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        totals = defaultdict(
            lambda: np.zeros(FREQUENCY_SKETCH_SIZE // _NUM_STRIPES, np.int64)
        )
        for batch in batches:
            for row in batch.to_pylist():
                totals[row["stripe"]] += np.frombuffer(
                    zlib.decompress(row["counts"]), np.uint32
                )
        yield {
            "stripe": list(totals),
            "levels": [
                line_prefixes.compute_frequency_levels(stripe_counts).tobytes()
                for stripe_counts in totals.values()
            ],
        }

    line_schema = "doc_id long, checksum int, line_no int, size int, line long, second_digest long"
    lines_and_counts = workspace.table(
        tasks.map_texts(
            texts, count_partition, f"{line_schema}, stripe int, counts binary"
        )
    )
    stripes = (
        lines_and_counts.filter("stripe is not null")
        .select("stripe", "counts")
        .repartition("stripe")
    )
    levels = np.zeros((_NUM_STRIPES, FREQUENCY_SKETCH_SIZE // _NUM_STRIPES), np.uint8)
    for stripe, stripe_levels in tasks.map_batches(
        stripes, merge_stripes, "stripe int, levels binary"
    ).collect():
        levels[stripe] = np.frombuffer(stripe_levels, np.uint8)
    return (
        lines_and_counts.filter("stripe is null").drop("stripe", "counts"),
        levels.ravel(),
    )


def _find_candidates(
    texts: DataFrame,
    levels: np.ndarray,
    threshold: Fraction,
    n_tokens: int,
    workspace: Workspace,
) -> DataFrame:
    """Return ``(star, line)`` rows such that every pair of similar lines shares at least one star."""
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(levels)
    n_buckets = max(1, math.ceil(n_tokens * (1.05 - threshold) / ENTRIES_PER_BUCKET))
    prefix_args = threshold, n_buckets, line_prefixes.MAX_POSTINGS

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        return (
            line_prefixes.build_prefix_entries(
                batch["text"], broadcast_levels.value, *prefix_args
            )
            for batch in batches
        )

    postings = tasks.map_texts(
        texts.select("text"), build_postings, tasks.PACKED_RECORDS_SCHEMA
    )
    filter_bucket = partial(
        line_prefixes.screen_postings,
        threshold=threshold,
        max_partners=line_prefixes.MAX_PARTNERS,
    )
    filtered = workspace.table(
        tasks.map_groups(
            postings,
            "bucket",
            filter_bucket,
            f"{CANDIDATE_SCHEMA}, {DEFERRED_POSTING_SCHEMA}",
        )
    )
    prefix_matches = filtered.filter("star is not null").select(
        "star", "line", "needed"
    )
    deferred = filtered.filter("star is null").drop("star", "needed")
    if n_deferred := deferred.count():
        prefix_matches = prefix_matches.unionByName(
            _find_deferred_candidates(deferred, n_deferred, threshold, workspace)
        )
    candidates = (
        prefix_matches.groupBy("star", "line")
        .agg((F.count("*") >= F.min("needed")).alias("passes"))
        .filter("passes")
    )
    return candidates.select(
        "star", F.explode(F.array("star", "line")).alias("line")
    ).distinct()


def _find_deferred_candidates(
    deferred: DataFrame, n_deferred: int, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Count the distinct lines in each deferred posting list, and filter the list as usual if it fits in one task.

    An oversized list is a hot key: many lines share their rarest tokens. It becomes a single star, limited to postings
    whose length and positional filters admit the shortest line that can be the shorter side of a pair.
    """
    min_size = F.min(F.when(F.col("longest_partner") >= F.col("size"), F.col("size")))
    aggregations = (
        F.count("*").alias("n_rows"),
        F.min("line").alias("star"),
        min_size.alias("shortest"),
    )
    list_stats = workspace.table(deferred.groupBy("token").agg(*aggregations))
    postings = join_group_stats(
        deferred, list_stats.filter("n_rows > 1"), ["token"]
    ).filter("longest_partner >= shortest")
    is_oversized = F.col("n_rows") > line_prefixes.MAX_POSTINGS

    bucket = F.pmod("token", F.lit(math.ceil(n_deferred / ENTRIES_PER_BUCKET))).alias(
        "bucket"
    )
    bucketed_postings = postings.filter(~is_oversized).select(
        bucket, "line", "token", "bits", "size", "place"
    )
    filter_bucket = partial(
        line_prefixes.screen_held,
        threshold=threshold,
        max_partners=line_prefixes.MAX_PARTNERS,
    )
    oversized_candidates = postings.filter(is_oversized).select(
        "star", "line", F.lit(1).alias("needed")
    )
    return tasks.map_groups(
        bucketed_postings, "bucket", filter_bucket, CANDIDATE_SCHEMA
    ).unionByName(oversized_candidates)


def _fetch_line_texts(texts: DataFrame, assignments: DataFrame) -> DataFrame:
    line_numbers = (
        assignments.select("member.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("line_no").alias("numbers"))
    )
    split_texts = texts.join(hint_shuffle_hash(line_numbers), DOCUMENT_KEY).withColumn(
        "lines", F.split("text", "\n")
    )
    exploded = split_texts.select(
        *DOCUMENT_KEY, "lines", F.explode("numbers").alias("line_no")
    )
    line_texts = exploded.select(
        *_LINE_KEY, F.get("lines", "line_no").alias("text")
    ).distinct()
    return line_texts.select(F.struct(*_LINE_KEY).alias("member"), "text")


def _find_duplicates_in_tile(
    members: list[dict], threshold: Fraction, strays: Iterable[dict] = ()
) -> Iterator[tuple]:
    """Yield the keys of lines similar to an earlier member, checking ``strays`` (unmatched lines) if any, else ``members``."""
    entries = [*members, *strays]
    keys = [tuple(entry["member"].values()) for entry in entries]
    is_similar = make_jaccard_predicate(
        [set(entry["text"].encode().lower().split()) for entry in entries], threshold
    )
    for later in range(len(members) if strays else 1, len(entries)):
        for earlier in range(len(members)):
            if keys[earlier] >= keys[later]:
                break
            if is_similar(earlier, later):
                yield keys[later]
                break


def _drop_removed_lines(removed_lines: Column) -> Column:
    def build_result(lines: Column) -> Column:
        remaining_lines = F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed_lines),
            lambda i: F.get(lines, i),
        )
        return F.struct(
            F.when(removed_lines.isNull(), F.col("text").cast("string"))
            .otherwise(F.array_join(remaining_lines, "\n"))
            .alias("text"),
            F.when(text_or_empty() == "", 0)
            .otherwise(F.size(lines))
            .cast("long")
            .alias("n_lines"),
            F.coalesce(removed_lines, F.array()).alias("removed_lines"),
        )

    return evaluate_once(F.split(text_or_empty(), "\n"), build_result)
