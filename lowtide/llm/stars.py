"""Verify candidate groups for a similarity join without materializing their pairs.

A star is a group of potentially similar members, with the smallest member as its centre. Large stars are
hash-partitioned into blocks of bounded size. Each block is first compared with the centre, which resolves a group of
near-duplicates in linear time. Only the members left unresolved (``strays``) are then compared with the other blocks
of their star. Pairs are compared within a tile, a single row holding the members to compare, and never become rows.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.llm.tables import Workspace, join_group_stats
from lowtide.operators.skew import salted_join

# Target number of set elements per block, and approximate maximum number of members per block.
BLOCK_ELEMENTS = 100_000
BLOCK_MEMBERS = 128

# Below this many sets, direct comparison is cheaper than precomputing their shared elements.
_SMALL_GROUP_MAX_SETS = 8


@dataclass(frozen=True)
class StarClusters:
    """Candidate groups: ``seats`` holds the block assignments from ``deal``, ``texts`` each ``member``'s ``text``."""

    seats: DataFrame
    texts: DataFrame

    def centre_tiles(self) -> DataFrame:
        """Return one row per block with its sorted ``members`` and their texts, starting with the star's centre."""
        block_members = self.seats.select(
            "star", "block", F.explode(F.array("centre", "member")).alias("member")
        ).distinct()
        return self._gathered(block_members, ["star", "block"]).select("members")

    def stray_tiles(self, unresolved: DataFrame, workspace: Workspace) -> DataFrame:
        """Pair each block of ``unresolved``, a subset of ``seats``, with the ``members`` of every block in its star."""
        unresolved = workspace.table(
            unresolved.select(
                "star", "member", "size", F.col("n_blocks").alias("n_met")
            )
        )
        assignments = deal(unresolved, workspace)
        unresolved_blocks = self._gathered(
            assignments, ["star", "block", "n_met"]
        ).select(
            "star",
            F.col("block").alias("pack"),
            F.col("members").alias("strays"),
            _explode_range("n_met").alias("block"),
        )
        block_counts = assignments.select(
            "star", F.col("n_blocks").alias("n_packs")
        ).distinct()
        candidates = salted_join(self.seats, block_counts, ["star"], "block")
        blocks = self._gathered(candidates, ["star", "block", "n_packs"]).withColumn(
            "pack", _explode_range("n_packs")
        )
        # Force a sort-merge join so the shuffle distributes each star's tiles across all tasks.
        return unresolved_blocks.join(
            blocks.hint("merge"), ["star", "pack", "block"]
        ).select("strays", "members")

    def _gathered(self, assignments: DataFrame, keys: list[str]) -> DataFrame:
        members = F.sort_array(F.collect_list(F.struct("member", "text"))).alias(
            "members"
        )
        return (
            salted_join(assignments, self.texts, ["member"], "block")
            .groupBy(*keys)
            .agg(members)
        )


def deal(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Hash-partition the members of each star into blocks, adding ``centre``, ``block`` and ``n_blocks``.

    ``members`` must be a materialized table of ``star``, ``member`` and ``size``.
    """
    blocks_needed = F.sum(
        F.greatest(F.col("size") / BLOCK_ELEMENTS, F.lit(1 / BLOCK_MEMBERS))
    )
    star_stats = members.groupBy("star").agg(
        F.count("*").alias("n_rows"),
        F.min("member").alias("centre"),
        F.least(F.ceil(blocks_needed), F.ceil(F.count("*") / 2)).alias("n_blocks"),
    )
    joined = join_group_stats(members, workspace.table(star_stats), ["star"])
    return workspace.table(
        joined.withColumn(
            "block", F.pmod(F.xxhash64("star", "member"), "n_blocks")
        ).drop("n_rows")
    )


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a Jaccard threshold to a fraction, so pairs exactly at the threshold are not lost to rounding."""
    if not 0.1 <= threshold <= 1:
        raise ValueError("The similarity threshold must be between 0.1 and 1")
    return Fraction(threshold).limit_denominator(10_000)


def make_jaccard_predicate(
    sets: Sequence[set], threshold: Fraction
) -> Callable[[int, int], bool]:
    """Return an exact predicate for whether the sets at two indices meet the Jaccard similarity threshold.

    The symmetric difference of two sets consists of elements found in no other set, plus shared elements on which
    exactly one of the two differs from the majority. The former only need counting, and the latter are rare among
    near-duplicates and texts that share boilerplate.
    """
    sizes, unique_counts, deltas = (
        [len(elements) for elements in sets],
        [0] * len(sets),
        sets,
    )
    if len(sets) >= _SMALL_GROUP_MAX_SETS:
        counts = Counter(chain.from_iterable(sets))
        shared = {element for element, count in counts.items() if count > 1}
        majority = {element for element in shared if 2 * counts[element] > len(sets)}
        shared_subsets = [elements & shared for elements in sets]
        unique_counts = [
            size - len(elements) for size, elements in zip(sizes, shared_subsets)
        ]
        deltas = [elements ^ majority for elements in shared_subsets]
    diff_numerator = threshold.denominator - threshold.numerator
    diff_denominator = threshold.denominator + threshold.numerator

    def is_similar(i: int, j: int) -> bool:
        max_diff = (
            (sizes[i] + sizes[j]) * diff_numerator // diff_denominator
            - unique_counts[i]
            - unique_counts[j]
        )
        return max_diff >= 0 and len(deltas[i] ^ deltas[j]) <= max_diff

    return is_similar


def _explode_range(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
