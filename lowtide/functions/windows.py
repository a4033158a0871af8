"""Window functions over price bars, partitioned by ticker.

Clean bars have one row per ticker and day, so a window partition is limited to about 250 rows per year no matter how
often the ticker was ingested. Window frames are measured in bars, not calendar days.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Spark rescans a sliding frame for every row; beyond this length two short passes are cheaper.
_MAX_SINGLE_PASS_BARS = 32


def by_ticker() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("trade_date")


def earlier(value: Column | str, bars: int = 1) -> Column:
    """Lag ``value`` by the given number of bars."""
    return F.lag(value, bars).over(by_ticker())


def later(value: Column | str, bars: int = 1) -> Column:
    """Lead ``value`` by the given number of bars."""
    return F.lead(value, bars).over(by_ticker())


def rolling_aggregate(aggregate: Column, bars: int) -> Column:
    """Aggregate over a trailing window of up to ``bars`` rows, including the current row."""
    return aggregate.over(by_ticker().rowsBetween(1 - bars, Window.currentRow))


def cumulative_aggregate(aggregate: Column) -> Column:
    """Aggregate over all rows up to and including the current row."""
    return aggregate.over(
        by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def rolling(aggregate: Column, bars: int) -> Column:
    """Aggregate over a trailing window of exactly ``bars`` rows. Returns null until ``bar_no`` reaches ``bars``."""
    return F.when(F.col("bar_no") >= bars, rolling_aggregate(aggregate, bars))


def rolling_max(value: Column | str, bars: int) -> Column:
    """Return the maximum over exactly ``bars`` rows. Long windows are split into short, possibly overlapping blocks."""
    if bars <= _MAX_SINGLE_PASS_BARS:
        return rolling(F.max(value), bars)
    block_size = math.isqrt(2 * bars)
    block_max = rolling_aggregate(F.max(value), block_size)
    offsets = [*range(block_size, bars - block_size, block_size), bars - block_size]
    return F.when(
        F.col("bar_no") >= bars,
        F.greatest(block_max, *(earlier(block_max, offset) for offset in offsets)),
    )


def rolling_apply(
    value: Column | str, bars: int, function: Callable[[Column], Column]
) -> Column:
    """Apply an array expression to the last ``bars`` values, oldest first, when no built-in aggregate applies."""
    return F.when(
        F.col("bar_no") >= bars,
        function(rolling_aggregate(F.collect_list(value), bars)),
    )
