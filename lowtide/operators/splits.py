"""Stock splits: collect recorded splits, compute adjustment factors and detect splits in unadjusted prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowtide.functions.formulas import is_at_most
from lowtide.functions.validity import is_finite
from lowtide.functions.windows import rolling_aggregate
from lowtide.settings import HIGH_WINDOW

# Common split ratios (new shares per old share), and the relative tolerance for matching a price drop to one.
COMMON_SPLIT_RATIOS = (2, 3, 4, 5, 10, 20)
RATIO_TOLERANCE = 0.05


def unusable_actions(actions_df: DataFrame) -> DataFrame:
    """Return the corporate actions that have a split ratio but whose date is missing or whose ratio is invalid."""
    return actions_df.filter(F.col("split_ratio").isNotNull() & ~_is_valid_split())


def collect_recorded_splits(actions_df: DataFrame) -> DataFrame:
    """Collect each ticker's ``splits``, sorted by ``ex_date``.

    Only the latest entry for each date is kept, and a ``ratio`` of 1 cancels the split.
    """
    latest_ratio = F.max_by("split_ratio", "action_id").alias("ratio")
    splits_df = (
        actions_df.filter(_is_valid_split())
        .groupBy("ticker", "ex_date")
        .agg(latest_ratio)
        .filter(F.col("ratio") != 1)
    )
    return splits_df.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("ex_date", "ratio"))).alias("splits")
    )


def with_split_factor(bars_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Add the ticker's ``splits`` and the ``split_factor`` by which each bar's prices still need to be divided.

    A bar fetched after a split's ex-date is already adjusted for it, and a split after the ticker's latest bar has not
    taken effect yet. The result is partitioned by ticker.
    """

    def is_applicable(split: Column) -> Column:
        ex_date = split["ex_date"]
        return (
            (F.col("trade_date") < ex_date)
            & (F.col("fetched_at").cast("date") <= ex_date)
            & (ex_date <= F.col("last_date"))
        )

    with_last_date_df = bars_df.withColumn(
        "last_date", F.max("trade_date").over(Window.partitionBy("ticker"))
    )
    factor = F.coalesce(combined_ratio(F.filter("splits", is_applicable)), F.lit(1.0))
    return (
        with_last_date_df.join(splits_df, "ticker", "left")
        .withColumn("split_factor", factor)
        .drop("last_date")
    )


def combined_ratio(splits: Column) -> Column:
    """Return the product of the ratios in an array of splits, or null if there are none."""
    null_ratio = F.lit(None).cast("double")
    return F.aggregate(
        splits,
        null_ratio,
        lambda acc, split: F.coalesce(acc, F.lit(1.0)) * split["ratio"],
    )


def looks_like_split(price_before: Column, price_after: Column) -> Column:
    """Return whether a price drop matches a common split ratio within tolerance. Never null."""
    price_ratio = F.try_divide(price_before, price_after)
    return is_at_most(
        F.least(*(F.abs(price_ratio / ratio - 1) for ratio in COMMON_SPLIT_RATIOS)),
        RATIO_TOLERANCE,
    )


def has_split_in_window() -> Column:
    """Return whether any close-to-close change in a bar's drawdown window looks like a split."""
    return rolling_aggregate(
        F.bool_or(looks_like_split(F.col("prev_close"), F.col("close_price"))),
        HIGH_WINDOW - 1,
    )


def _is_valid_split() -> Column:
    ratio = F.col("split_ratio")
    return F.col("ex_date").isNotNull() & is_finite(ratio) & (ratio > 0)
