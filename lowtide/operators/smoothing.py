"""Exponential moving averages (EMAs) in linear time, using only built-in window functions.

The recurrence ``y[t] = d * y[t-1] + (1 - d) * x[t]`` depends on its own previous output, which a window function
cannot express. In closed form it is ``d^t`` times a running sum of terms weighted by ``d^-t``. Those weights overflow
after a few thousand bars, so the series is split into blocks that each reset the weights and add the carry-over from
the preceding blocks. The full history is used, with no truncation.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MAX_WEIGHT = 1e100
# Keeps weighted terms smaller than their inputs to prevent overflow. Scaling by a power of two loses no precision.
_SCALE = 2.0**-350


class ExponentialMean(NamedTuple):
    """An EMA of the non-null column ``value`` with smoothing factor ``alpha``, seeded with the first value."""

    value: Column
    alpha: float


def span_alpha(span: int) -> float:
    return 2 / (span + 1)


def wilder_alpha(window: int) -> float:
    return 1 / window


def with_exponential_means(
    df: DataFrame, position_col: str = "bar_no", **means: ExponentialMean
) -> DataFrame:
    """Add a per-ticker EMA column for each named entry of ``means``.

    ``position_col`` must number each ticker's rows from 1 without gaps. All EMAs are computed in one pass, and input
    that is already partitioned by ticker is not shuffled.
    """
    if not all(0 < mean.alpha < 1 for mean in means.values()):
        raise ValueError(
            "Each alpha must lie strictly between 0 and 1, so windows need at least two bars."
        )
    block_length = int(
        math.log(_MAX_WEIGHT) / -math.log1p(-max(mean.alpha for mean in means.values()))
    )
    index = F.col(position_col) - 1
    offset = index % block_length
    block_window = (
        Window.partitionBy("ticker", "block")
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_blocks_window = (
        Window.partitionBy("ticker")
        .orderBy("block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    weights = {}
    partial_means = {}
    block_ends = {}
    results = {}
    for name, (value, alpha) in means.items():
        decay = 1 - alpha
        weight_col = f"{name}_weight"
        partial_col = f"{name}_in_block"
        ends_col = f"{name}_block_ends"
        term = F.when(index == 0, value).otherwise(value * alpha)
        scaled_weight = F.col(weight_col) * _SCALE
        weights[weight_col] = F.pow(F.lit(decay), -offset)
        partial_means[partial_col] = (
            F.sum(term * scaled_weight).over(block_window) / scaled_weight
        )
        block_ends[ends_col] = F.collect_list(
            F.when(offset == block_length - 1, F.col(partial_col))
        ).over(prior_blocks_window)
        results[name] = F.col(partial_col) + _fold_block_means(
            ends_col, decay**block_length
        ) * decay / F.col(weight_col)

    return (
        df.withColumns({"block": F.floor(index / block_length), **weights})
        .withColumns(partial_means)
        .withColumns(block_ends)
        .withColumns(results)
        .drop("block", *weights, *partial_means, *block_ends)
    )


def _fold_block_means(block_ends_col: str, decay_per_block: float) -> Column:
    """Combine the partial EMAs of all preceding blocks into the full EMA at the end of the previous block."""
    return F.aggregate(
        block_ends_col,
        F.lit(0.0),
        lambda acc, block_end: acc * decay_per_block + block_end,
    )
