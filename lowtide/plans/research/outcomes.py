"""Outcome analysis for historical signals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.functions.dates import month_start
from lowtide.functions.formulas import in_dip, is_screenable
from lowtide.operators.episodes import find_recoveries, find_streaks
from lowtide.operators.indicators import forward_return
from lowtide.operators.ordering import compute_exact_medians
from lowtide.plans.inputs import Inputs
from lowtide.session import checkpointed
from lowtide.settings import OFFICIAL_LIMITS, WATCHLIST_LIMITS

# Histogram buckets per unit of return, used to locate the median. Returns above 100% fall into the last bucket.
_RETURN_BUCKETS = 256


def dip_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive official signals into episodes so that each dip is counted once."""
    return find_streaks(
        Inputs(spark, data_dir).indicators(),
        in_dip(*OFFICIAL_LIMITS),
        F.min_by("close_price", "trade_date").alias("entry_price"),
        F.min("close_price").alias("trough_price"),
        F.min_by("trade_date", F.struct("close_price", "trade_date")).alias(
            "trough_date"
        ),
        F.min("drawdown").alias("worst_drawdown"),
    )


def dip_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dip's time to recover its prior high, and its trough during that period."""
    return find_recoveries(Inputs(spark, data_dir).indicators())


def watchlist_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly conversion rate from watchlist streaks to official signals.

    A streak is direct if it starts with an official signal and converted if one occurs later. Otherwise it is pending
    if still open, or faded if it has ended.
    """
    signal_delay = F.min(F.when(in_dip(*OFFICIAL_LIMITS), F.col("bar_no"))) - F.min(
        "bar_no"
    )
    streaks = find_streaks(
        Inputs(spark, data_dir).indicators(),
        in_dip(*WATCHLIST_LIMITS),
        signal_delay.alias("bars_to_signal"),
    )
    bars_to_signal = F.col("bars_to_signal")
    n_converted = F.count_if(bars_to_signal > 0)
    n_faded = F.count_if(bars_to_signal.isNull() & ~F.col("is_open"))
    return streaks.groupBy(month_start("start_date").alias("month_start")).agg(
        F.count_if(bars_to_signal == 0).alias("n_direct"),
        n_converted.alias("n_converted"),
        F.count_if(bars_to_signal.isNull() & F.col("is_open")).alias("n_pending"),
        n_faded.alias("n_faded"),
        F.try_divide(n_converted, n_converted + n_faded).alias("conversion_share"),
        F.avg(F.when(bars_to_signal > 0, bars_to_signal)).alias("mean_bars_to_signal"),
    )


def signal_forward_returns(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (5, 10, 20)
) -> DataFrame:
    """Compare forward returns after official, watchlist-only and no-signal days, by month and horizon."""
    signal_kind = (
        F.when(in_dip(*OFFICIAL_LIMITS), "official")
        .when(in_dip(*WATCHLIST_LIMITS), "watch_only")
        .otherwise("none")
    )
    bars_with_returns = (
        Inputs(spark, data_dir)
        .indicators()
        .withColumn("returns", F.array(*map(forward_return, horizons)))
    )
    screenable_bars = bars_with_returns.filter(is_screenable()).select(
        month_start("trade_date").alias("month_start"),
        signal_kind.alias("signal_kind"),
        "returns",
    )
    returns = (
        checkpointed(screenable_bars)
        .select("*", F.posexplode("returns").alias("index", "outcome"))
        .withColumn("horizon", F.get(F.lit(list(horizons)), F.col("index")))
        .filter(F.col("outcome").isNotNull())
    )
    group_keys = ["month_start", "signal_kind", "horizon"]
    outcome = F.col("outcome")
    medians = compute_exact_medians(
        returns,
        group_keys,
        "outcome",
        F.floor(F.least(outcome, F.lit(1.0)) * _RETURN_BUCKETS),
    )
    summary = returns.groupBy(*group_keys).agg(
        F.count("*").alias("n_bars"),
        F.avg(outcome).alias("mean_return"),
        (F.count_if(outcome > 0) / F.count("*")).alias("win_share"),
    )
    return summary.join(medians, group_keys).select(
        *group_keys,
        "n_bars",
        "mean_return",
        F.col("median").alias("median_return"),
        "win_share"
    )
