"""Near-duplicate detection using one-permutation MinHash with optimal densification (Shrivastava, 2017).

Each shingle is hashed once. The hash range is split into bins that each keep their minimum value, and an empty bin
copies the first non-empty bin in its own random probe order. Documents that match on every bin of a band share an LSH
bucket. Instead of all pairs, a bucket yields a star graph: one candidate edge from each document to the one with the
minimum id. These stars (see the ``stars`` module) are verified against the full shingle sets, including edges between
documents that are not similar to the star's centre.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.llm import tasks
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
    total,
    join_findings,
)
from lowtide.llm.words import (
    EncodedWords,
    counts_to_offsets,
    mix64,
    counts_to_group_ids,
    concat_ranges,
    run_start_mask,
)
from lowtide.operators.components import find_connected_components

# Target number of edges a task contracts, and of shingles it counts, at a time.
LINKS_PER_GROUP = 250_000
SHINGLES_PER_GROUP = 250_000

_EDGE_SCHEMA = "node long, other long"
_SHINGLE_DTYPE = np.dtype(
    [("shingle", "u8"), ("doc_id", "i8"), ("checksum", "i4"), ("is_single", "?")]
)
_PROBE_BATCH_SIZE = 8


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    bands: int = 40,
    band_bins: int = 4,
) -> DataFrame:
    """Cluster documents whose shingle sets have Jaccard similarity of at least ``threshold``, directly or transitively.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words is
    a single shingle. Adds ``n_shingles``, the shingle set size; ``component_id``, the minimum ``doc_id`` in the
    cluster; and ``kept``, true for that document. There are no false positives. A pair exactly at the threshold shares
    no bucket with probability ``(1 - threshold ** band_bins) ** bands``, about 2e-7 by default and far lower for more
    similar pairs.

    Null or blank texts have no shingles and match nothing. Texts are compared in full, regardless of length. Rows that
    share an id, whether or not they are duplicates, are treated as one node and get the same cluster. A row with a null
    id is kept, with the other two output columns null. Input columns with the same three names are overwritten.
    """
    exact_threshold = threshold_to_fraction(threshold)
    texts = select_keyed_texts(docs)
    compute_buckets = partial(
        _compute_lsh_buckets,
        shingle_words=shingle_words,
        bands=bands,
        band_bins=band_bins,
    )
    schema = "doc_id long, checksum int, size long, digest long, second_digest long, buckets array<long>"
    with Workspace(docs.sparkSession) as workspace:
        signatures = workspace.table(tasks.map_texts(texts, compute_buckets, schema))
        with_canonical_id = _with_group_min_id(
            signatures.filter("size > 0"),
            ["digest", "second_digest"],
            workspace,
            min_rows=1,
        )
        duplicate_edges = with_canonical_id.filter("doc_id > least").select(
            "doc_id", "least"
        )

        member = F.struct(*DOCUMENT_KEY).alias("member")
        canonical_docs = with_canonical_id.filter("doc_id = least")
        bucketed = canonical_docs.select(
            "doc_id", "checksum", "size", F.explode("buckets").alias("bucket")
        )
        candidates = _with_group_min_id(
            workspace.table(bucketed), ["bucket"], workspace, min_rows=2
        )
        memberships = deal(
            workspace.table(
                candidates.select(
                    F.col("least").alias("star"), member, "size"
                ).distinct()
            ),
            workspace,
        )
        candidate_texts = texts.join(
            hint_shuffle_hash(memberships.select("member.*").distinct()),
            DOCUMENT_KEY,
            "left_semi",
        )
        stars = StarClusters(
            memberships,
            workspace.table(candidate_texts.distinct().select(member, "text")),
        )

        find_edges = partial(
            _find_tile_edges, threshold=exact_threshold, shingle_words=shingle_words
        )
        roots = _find_component_roots(
            duplicate_edges.union(
                tasks.map_rows(stars.centre_tiles(), find_edges, _EDGE_SCHEMA)
            ),
            workspace,
        )
        if not memberships.filter("n_blocks > 1").isEmpty():
            large_stars = StarClusters(
                _prune_unmatchable_members(
                    stars, exact_threshold, shingle_words, workspace
                ),
                stars.texts,
            )
            tiles = large_stars.stray_tiles(
                _find_members_outside_largest_component(
                    large_stars.seats, roots, workspace
                ),
                workspace,
            )
            roots = _find_component_roots(
                roots.union(tasks.map_rows(tiles, find_edges, _EDGE_SCHEMA)), workspace
            )

        sizes = signatures.select(*DOCUMENT_KEY, "size").distinct()
        components = workspace.result(
            sizes.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        )

    def build_output_columns(result: Column) -> Column:
        component = F.coalesce(result["root"], result["doc_id"]).alias("component_id")
        return F.struct(
            result["size"].alias("n_shingles"),
            component,
            result["root"].isNull().alias("kept"),
        )

    return join_findings(docs, components, document_key_columns(), build_output_columns)


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated into one array, and the count per text."""
    words = EncodedWords.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    hashes = words.run_hashes(
        concat_ranges(words.bounds[:-1], counts), widths.repeat(counts)
    )
    for text_hashes in np.split(hashes, counts_to_offsets(counts)[1:-1]):
        text_hashes.sort()
    text_indices = counts_to_group_ids(counts)
    is_first = run_start_mask(hashes, text_indices)
    return hashes[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def one_permutation_signatures(
    hashes: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a signature of ``n_bins`` values for each set from ``shingle_hashes``. Empty sets get all zeros."""
    set_indices = counts_to_group_ids(sizes)
    bins = ((hashes >> 32) * np.uint64(n_bins) >> 32).astype(np.int64)
    is_bin_min = run_start_mask(bins, set_indices)
    signatures = np.zeros((len(sizes), n_bins), np.uint64)
    is_filled = np.zeros((len(sizes), n_bins), bool)
    filled_indices = set_indices[is_bin_min], bins[is_bin_min]
    signatures[filled_indices], is_filled[filled_indices] = hashes[is_bin_min], True

    rows, empty_bins = np.nonzero(~is_filled & (sizes > 0)[:, None])
    for batch_start in range(0, n_bins, _PROBE_BATCH_SIZE):
        probed_bins = _probe_orders(n_bins)[
            empty_bins, batch_start : batch_start + _PROBE_BATCH_SIZE
        ]
        hits = is_filled[rows[:, None], probed_bins]
        has_hit = hits.any(axis=1)
        signatures[rows[has_hit], empty_bins[has_hit]] = signatures[
            rows[has_hit], probed_bins[has_hit, hits[has_hit].argmax(axis=1)]
        ]
        rows = rows[~has_hit]
        empty_bins = empty_bins[~has_hit]
    return signatures


@cache
def _probe_orders(n_bins: int) -> np.ndarray:
    """Return each bin's probe order for densification, shared by all documents and independent between bins."""
    return np.argsort(
        mix64(np.arange(1, n_bins**2 + 1, dtype=np.uint64)).reshape(n_bins, n_bins),
        axis=1,
    )


def _compute_lsh_buckets(
    chunks: Iterator[pa.RecordBatch], shingle_words: int, bands: int, band_bins: int
) -> Iterator[tasks.Columns]:
    """Compute each document's LSH buckets and a 128-bit digest used to deduplicate identical sets before bucketing."""
    for chunk in chunks:
        hashes, sizes = shingle_hashes(chunk["text"], shingle_words)
        signatures = one_permutation_signatures(
            hashes, sizes, bands * band_bins
        ).reshape(-1, bands, band_bins)
        buckets = np.arange(bands, dtype=np.uint64)
        for bin_index in range(band_bins):
            buckets = mix64(buckets + signatures[:, :, bin_index])
        yield {
            "doc_id": chunk["doc_id"],
            "checksum": chunk["checksum"],
            "size": sizes,
            "digest": np.add.reduceat(
                np.pad(hashes, (0, 1)), counts_to_offsets(sizes)[:-1]
            ),
            "second_digest": np.add.reduceat(
                np.pad(mix64(hashes), (0, 1)), counts_to_offsets(sizes)[:-1]
            ),
            "buckets": pa.FixedSizeListArray.from_arrays(
                buckets.view(np.int64).ravel(), bands
            ),
        }


def _with_group_min_id(
    df: DataFrame, keys: list[str], workspace: Workspace, min_rows: int
) -> DataFrame:
    """Keep groups with at least ``min_rows`` rows and add each group's minimum ``doc_id`` as ``least``."""
    group_stats = df.groupBy(*keys).agg(
        F.min("doc_id").alias("least"), F.count("*").alias("n_rows")
    )
    return join_group_stats(
        df, workspace.table(group_stats.filter(F.col("n_rows") >= min_rows)), keys
    )


def _find_tile_edges(
    members: list[dict],
    threshold: Fraction,
    shingle_words: int,
    strays: Sequence[dict] = (),
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of a tile's similarity graph.

    Compares ``strays`` against ``members`` if any are given, otherwise ``members`` with each other, centre first.
    """
    entries = [*members, *strays]
    is_similar = make_jaccard_predicate(
        [_build_shingle_set(entry["text"], shingle_words) for entry in entries],
        threshold,
    )
    labels = list(range(len(entries)))
    for i in range(len(members) if strays else 1, len(entries)):
        for j in range(min(i, len(members))):
            if labels[j] != labels[i] and is_similar(j, i):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
                yield entries[i]["member"]["doc_id"], entries[j]["member"]["doc_id"]


def _build_shingle_set(text: str, shingle_words: int) -> set[bytes]:
    words = text.encode().lower().split()
    return set(
        map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
    )


def _prune_unmatchable_members(
    stars: StarClusters, threshold: Fraction, shingle_words: int, workspace: Workspace
) -> DataFrame:
    """Return the memberships of multi-block stars, excluding documents with too few shared shingles to match.

    Boilerplate fills large buckets with unrelated documents. Counting shingles prunes them in linear time.
    """
    memberships = stars.seats.filter("n_blocks > 1")
    members = workspace.table(memberships.select("member", "size").distinct())
    n_groups = math.ceil(total(members, "size") / SHINGLES_PER_GROUP)

    def partition_shingles(chunks: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for chunk in chunks:
            hashes, sizes = shingle_hashes(chunk["text"], shingle_words)
            distinct_hashes, first_indices, counts = np.unique(
                hashes, return_index=True, return_counts=True
            )
            doc_keys = {
                key: chunk[key].to_numpy()[counts_to_group_ids(sizes)[first_indices]]
                for key in DOCUMENT_KEY
            }
            yield tasks.pack_records(
                distinct_hashes % n_groups,
                _SHINGLE_DTYPE,
                shingle=distinct_hashes,
                is_single=counts == 1,
                **doc_keys,
            )

    def count_unshared_shingles(packed: pa.Table) -> tasks.Columns:
        records = tasks.unpack_records(packed, _SHINGLE_DTYPE)
        _, first_indices, counts = np.unique(
            records["shingle"], return_index=True, return_counts=True
        )
        unshared_indices = first_indices[
            (counts == 1) & records["is_single"][first_indices]
        ]
        doc_keys = pa.table(
            {key: records[key][unshared_indices] for key in DOCUMENT_KEY}
        )
        return (
            doc_keys.group_by(DOCUMENT_KEY, use_threads=False)
            .aggregate([([], "count_all")])
            .to_pydict()
        )

    texts = stars.texts.join(members, "member", "left_semi").select("member.*", "text")
    records = tasks.map_texts(texts, partition_shingles, tasks.PACKED_RECORDS_SCHEMA)
    counts = tasks.map_groups(
        records,
        "bucket",
        count_unshared_shingles,
        "doc_id long, checksum int, count_all long",
    )
    unshared_counts = counts.groupBy(F.struct(*DOCUMENT_KEY).alias("member")).agg(
        F.sum("count_all").alias("n_private")
    )
    n_shared = F.col("size") - F.coalesce("n_private", F.lit(0))
    can_match = n_shared * threshold.denominator >= F.col("size") * threshold.numerator
    return workspace.table(
        memberships.join(unshared_counts, "member", "left")
        .filter(can_match)
        .drop("n_private")
    )


def _find_members_outside_largest_component(
    memberships: DataFrame, roots: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the members outside their star's largest component. Every undiscovered edge involves one of them."""
    joined = memberships.join(roots, F.col("member.doc_id") == F.col("node"), "left")
    labelled = workspace.table(
        joined.select(
            *memberships.columns, F.coalesce("root", "member.doc_id").alias("component")
        )
    )
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    star_stats = (
        labelled.groupBy("star", "component")
        .count()
        .groupBy("star")
        .agg(largest, F.sum("count").alias("n_rows"))
    )
    return join_group_stats(labelled, workspace.table(star_stats), ["star"]).filter(
        "component != largest"
    )


def _find_component_roots(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum id in its connected component.

    Edges are first contracted to stars in bounded-size groups, which saves iterations of the distributed algorithm.
    """
    oriented_edges = links.select(
        F.greatest(*links.columns), F.least(*links.columns)
    ).toDF("node", "other")
    links = workspace.table(oriented_edges.distinct())
    n_groups = max(1, math.ceil(links.count() / LINKS_PER_GROUP))
    partitioned_edges = links.withColumn(
        "group", F.pmod(F.xxhash64("node", "other"), n_groups)
    )
    return find_connected_components(
        tasks.map_groups(partitioned_edges, "group", _contract_edges, _EDGE_SCHEMA)
    )


def _contract_edges(links: pa.Table) -> tasks.Columns:
    nodes, endpoints = np.unique(
        np.stack([links["node"].to_numpy(), links["other"].to_numpy()]),
        return_inverse=True,
    )
    parents = np.arange(len(nodes))
    while ((roots := parents[endpoints])[0] != roots[1]).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return {"node": nodes, "other": nodes[parents]}
