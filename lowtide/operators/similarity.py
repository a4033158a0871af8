"""Similarity search for highly correlated series without a full cross join.

Each series is mean-centered and L2-normalized, so the correlation of two series is their dot product. Identical series
are deduplicated to one representative. Candidates are grouped into tiles of bounded size. Each task processes a tile
with a matrix multiplication and emits only the pairs that meet the threshold.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lowtide.operators.skew import salted_join
from lowtide.session import checkpointed

# Pickle the tile functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of series per block. A tile compares two blocks.
BLOCK_ROWS = 2048
# Target number of series per LSH bucket.
BUCKET_ROWS = 512
# A large group is partitioned with one pivot per block, up to this limit.
MAX_PIVOTS = 512
_MIN_HASH_BITS = 2
_HYPERPLANE_SEED = 7
_ROUNDING_TOLERANCE = 1e-6


def build_unit_vectors(points_df: DataFrame, length: int, min_points: int) -> DataFrame:
    """Build one mean-centered unit ``vector`` per ticker from rows of zero-based ``index`` and ``value``.

    Missing values are treated as 0. Tickers with too few points or a constant series are dropped.
    """
    collected_df = points_df.groupBy("ticker").agg(
        F.collect_list(F.struct("index", "value")).alias("points")
    )
    series_df = collected_df.filter(F.size("points") >= min_points).select(
        "ticker", "points.index", "points.value"
    )

    def normalize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.zeros((len(batch), length))
            row_idx = np.repeat(np.arange(len(batch)), batch["index"].value_lengths())
            values[row_idx, batch["index"].flatten()] = batch["value"].flatten()
            is_valid = np.isfinite(values).all(axis=1) & (
                values.min(axis=1) < values.max(axis=1)
            )
            centered = values[is_valid] - values[is_valid].mean(axis=1, keepdims=True)
            centered /= np.abs(centered).max(axis=1, keepdims=True)
            normalized = centered / np.linalg.norm(centered, axis=1, keepdims=True)
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"].filter(is_valid),
                    "vector": _to_list_array(normalized),
                }
            )

    return series_df.mapInArrow(
        normalize_batches, "ticker string, vector array<double>"
    )


def choose_lsh_params(
    n_vectors: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the bits per hash and number of hash tables that keep misses at the threshold within ``miss_rate``."""
    n_bits = max(_MIN_HASH_BITS, math.ceil(math.log2(max(n_vectors, 1) / BUCKET_ROWS)))
    collision_prob = (1 - math.acos(min(threshold, 0.999)) / math.pi) ** n_bits
    return n_bits, math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def find_correlated_pairs(
    vectors_df: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    """Return the ticker pairs whose correlation meets the threshold, with their exact correlation.

    Candidates come from random-hyperplane LSH (Charikar, 2002): tickers that share a bucket in any hash table. Hash
    length grows with the number of tickers, so the cost stays well below that of a cross join. There are no false
    positives, and a pair is missed with probability at most ``miss_rate``. Seeded hyperplanes make runs deterministic.
    """
    vectors_df = checkpointed(vectors_df)
    distinct_df, duplicates_df = _deduplicate_vectors(vectors_df, [])
    n_bits, n_tables = choose_lsh_params(distinct_df.count(), threshold, miss_rate)

    def add_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["vector"])
            hyperplanes = np.random.default_rng(_HYPERPLANE_SEED).standard_normal(
                (matrix.shape[1], n_tables * n_bits)
            )
            hash_bits = (matrix @ hyperplanes > 0).reshape(len(batch), n_tables, n_bits)
            yield batch.append_column(
                "hashes", _to_list_array(hash_bits @ (1 << np.arange(n_bits)))
            )

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        tile, src, dst, correlation = _links(tile, threshold)
        tickers = {
            "ticker_a": tile["ticker"].take(src),
            "ticker_b": tile["ticker"].take(dst),
        }
        return pa.table(tickers | {"correlation": np.minimum(correlation, 1.0)})

    pair_schema = "ticker_a string, ticker_b string, correlation double"
    hashed_schema = "ticker string, vector array<double>, hashes array<long>"
    hashed_df = checkpointed(
        distinct_df.select("ticker", "vector").mapInArrow(add_hashes, hashed_schema)
    )
    bucketed_df = hashed_df.select(
        "ticker", "vector", F.posexplode("hashes").alias("table_no", "bucket")
    )
    matches_df = _group_by_tile(bucketed_df, ["table_no", "bucket"]).applyInArrow(
        find_tile_pairs, pair_schema
    )
    pairs_df = checkpointed(
        matches_df.groupBy("ticker_a", "ticker_b").agg(
            F.max("correlation").alias("correlation")
        )
    )

    for key in ("ticker_a", "ticker_b"):
        lookup_df = duplicates_df.select(F.col("original").alias(key), "ticker")
        pairs_df = (
            pairs_df.join(lookup_df, key, "left")
            .withColumn(key, F.coalesce("ticker", key))
            .drop("ticker")
        )
    ordered_df = pairs_df.select(
        F.least("ticker_a", "ticker_b"),
        F.greatest("ticker_a", "ticker_b"),
        "correlation",
    )
    return (
        _group_by_tile(duplicates_df, ["original"])
        .applyInArrow(find_tile_pairs, pair_schema)
        .union(ordered_df)
    )


def summarize_links(vectors_df: DataFrame, within: str, threshold: float) -> DataFrame:
    """Summarize the graph of correlations that meet the threshold within each ``within`` group.

    The result is exact. Each linked ticker has a few rows, each with a partial ``n_links`` count and a ``root`` it is
    connected to. Summing the counts and following the roots gives the same degrees and connected components as the
    full edge list, which can be quadratic in the group size. ``vectors_df`` is read twice.
    """

    def summarize_tile(tile: pa.Table) -> pa.Table:
        tile, src, dst, _ = _links(tile, threshold)
        neighbor_weights = tile["n_copies"].to_numpy()[np.concatenate([dst, src])]
        n_links = np.bincount(
            np.concatenate([src, dst]), neighbor_weights, len(tile)
        ).astype(np.int64)
        roots = np.arange(len(tile))
        while (roots[src] != roots[dst]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[src], roots[dst]),
                np.minimum(roots[src], roots[dst]),
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        summary = pa.table(
            {
                "ticker": tile["ticker"],
                "root": tile["ticker"].take(roots),
                "n_links": n_links,
            }
        )
        return summary.filter(n_links > 0)

    distinct_df, duplicates_df = _deduplicate_vectors(vectors_df, [within])
    tiles = assign_tiles_by_pivot(distinct_df, within, threshold).groupBy(
        within, "low_block", "high_block"
    )
    summaries_df = checkpointed(
        tiles.applyInArrow(summarize_tile, "ticker string, root string, n_links long")
    )
    totals_df = summaries_df.groupBy(F.col("ticker").alias("original")).agg(
        F.sum("n_links").alias("n_outside")
    )
    inherited_links = F.when(F.col("ticker") != F.col("original"), F.col("n_outside"))
    n_links = F.col("n_copies") - 1 + F.coalesce(inherited_links, F.lit(0))
    dup_links_df = salted_join(
        duplicates_df, totals_df, ["original"], "ticker", "left"
    ).select("ticker", "original", n_links)
    return summaries_df.union(dup_links_df)


def assign_tiles_by_pivot(
    vectors_df: DataFrame, within: str, threshold: float
) -> DataFrame:
    """Return one row per vector and assigned tile, so that each correlated pair is compared exactly once.

    Each vector belongs to the Voronoi cell of its nearest pivot. Correlated vectors are close together, so a vector is
    replicated to another cell only if it is near the hyperplane that bisects the two pivots. Well-separated clusters
    are never compared.
    """
    max_distance = math.sqrt(2 - 2 * min(threshold, 1.0))

    def assign_cells(members: pa.Table, pivots: pa.Table) -> pa.Table:
        matrix = _to_matrix(pivots.sort_by("cell")["pivot"])
        similarity = (
            pc.list_flatten(members["vector"]).to_numpy().reshape(-1, matrix.shape[1])
            @ matrix.T
        )
        nearest_pivot = similarity.argmax(axis=1)
        pivot_dist = np.sqrt(np.maximum(2 - 2 * matrix @ matrix.T, 0))[nearest_pivot]
        is_close = (
            similarity.max(axis=1, keepdims=True) - similarity
            <= max_distance * pivot_dist + _ROUNDING_TOLERANCE
        )
        cells = pa.array(list(map(np.flatnonzero, is_close)), pa.list_(pa.int64()))
        passthrough_cols = {
            name: members[name] for name in (within, "ticker", "vector", "n_copies")
        }
        return pa.table(passthrough_cols | {"home": nearest_pivot, "cells": cells})

    sizes_df = checkpointed(
        vectors_df.groupBy(within).agg(
            F.ceil(F.count("*") / BLOCK_ROWS).alias("n_parts")
        )
    )
    sample_rank = F.row_number().over(
        Window.partitionBy(within).orderBy(F.hash("ticker"), "ticker")
    )
    sampled_df = vectors_df.select(within, "vector", sample_rank.alias("cell")).filter(
        F.col("cell") <= MAX_PIVOTS
    )
    pivots_df = sampled_df.join(sizes_df, within).filter("cell <= n_parts")
    replicas_df = pivots_df.select(
        within, _explode_range("n_parts"), "cell", "vector"
    ).toDF("group", "part", "cell", "pivot")
    parts_df = salted_join(vectors_df, sizes_df, [within], "ticker").withColumn(
        "part", F.pmod(F.xxhash64("ticker"), "n_parts")
    )
    schema = f"{within} string, ticker string, vector array<double>, n_copies long, home long, cells array<long>"
    cogrouped = parts_df.groupBy(within, "part").cogroup(
        replicas_df.groupBy("group", "part")
    )
    assigned_df = checkpointed(cogrouped.applyInArrow(assign_cells, schema))

    n_blocks = F.ceil(F.count("*") / (2 * BLOCK_ROWS)).alias("n_blocks")
    cells_df = checkpointed(assigned_df.groupBy(within, "home").agg(n_blocks))
    block_id = F.col("home") + F.pmod(F.xxhash64("ticker"), "n_blocks") * MAX_PIVOTS
    blocks_df = (
        salted_join(assigned_df, cells_df, [within, "home"], "ticker")
        .withColumn("block", block_id)
        .drop("n_blocks")
    )
    probes_df = salted_join(
        blocks_df.withColumn("home", F.explode("cells")).drop("cells"),
        cells_df,
        [within, "home"],
        "ticker",
    )
    return _with_tile(
        probes_df.withColumn("step", _explode_range("n_blocks")),
        F.col("home") + F.col("step") * MAX_PIVOTS,
    )


def _deduplicate_vectors(
    vectors_df: DataFrame, within: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct vectors (lowest ticker and ``n_copies``) and the tickers that share an ``original``."""
    dedup_keys = [*within, "vector"]
    aggregates = F.min("ticker").alias("ticker"), F.count("*").alias("n_copies")
    distinct_df = checkpointed(vectors_df.groupBy(*dedup_keys).agg(*aggregates))
    duplicated_df = distinct_df.filter("n_copies > 1").withColumnRenamed(
        "ticker", "original"
    )
    return distinct_df, checkpointed(
        salted_join(vectors_df, duplicated_df, dedup_keys, "ticker")
    )


def _group_by_tile(vectors_df: DataFrame, group_cols: Sequence[str]) -> GroupedData:
    """Split each group into blocks and group by unordered block pair, including each block paired with itself."""
    n_blocks = F.ceil(F.count("*") / BLOCK_ROWS).alias("n_blocks")
    large_groups_df = (
        vectors_df.groupBy(*group_cols).agg(n_blocks).filter(F.col("n_blocks") > 1)
    )
    replicated_df = (
        salted_join(vectors_df, large_groups_df, group_cols, "ticker", "left")
        .fillna({"n_blocks": 1})
        .withColumn("block", F.pmod(F.xxhash64("ticker"), "n_blocks"))
        .withColumn("partner", _explode_range("n_blocks"))
    )
    return _with_tile(replicated_df, F.col("partner")).groupBy(
        *group_cols, "low_block", "high_block"
    )


def _with_tile(df: DataFrame, other_block: Column) -> DataFrame:
    return df.withColumns(
        {
            "low_block": F.least("block", other_block),
            "high_block": F.greatest("block", other_block),
        }
    )


def _explode_range(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _links(
    tile: pa.Table, threshold: float
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile sorted by ticker, and its edges as arrays of lower row index, higher row index and correlation."""
    tile = tile.sort_by("ticker")
    matrix = _to_matrix(tile["vector"])
    block_ids = tile["block"].to_numpy()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    left_idx = np.flatnonzero(block_ids == low_block)
    right_idx = np.flatnonzero(block_ids == high_block)
    correlations = matrix[left_idx] @ matrix[right_idx].T
    meets_threshold = correlations >= threshold
    row_idx, col_idx = np.nonzero(
        np.triu(meets_threshold, 1) if low_block == high_block else meets_threshold
    )
    endpoints = left_idx[row_idx], right_idx[col_idx]
    return (
        tile,
        np.minimum(*endpoints),
        np.maximum(*endpoints),
        correlations[row_idx, col_idx],
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
