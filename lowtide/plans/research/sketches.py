"""Monthly market-wide estimates from mergeable sketches, which shuffle a few kilobytes per task and month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.functions.dates import month_start
from lowtide.functions.formulas import is_screenable
from lowtide.operators import indicators
from lowtide.operators.lists import join_portfolio_runs
from lowtide.plans.inputs import Inputs

# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
# Distinct counts are exact up to 2 ** _LOG_SKETCH_ENTRIES, with a standard error of 0.8% above that.
_LOG_SKETCH_ENTRIES = 14


def approx_indicator_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate monthly quantiles of drawdown, RSI and relative volume, to show how extreme the dip thresholds are."""

    def summarize_quantiles(name: str) -> Column:
        estimates = F.percentile_approx(
            name, [pct / 100 for pct in percentiles], _RANK_ACCURACY
        )
        return F.struct(
            F.lit(name).alias("indicator"),
            F.count(name).alias("n_values"),
            estimates.alias("estimates"),
        )

    indicator_bars = (
        indicators.with_history_columns(
            Inputs(spark, data_dir).series(("close_price", "volume"))
        )
        .transform(indicators.with_drawdown)
        .transform(indicators.with_relative_volume)
        .transform(indicators.with_wilder_rsi)
    )
    percentile_estimates = F.arrays_zip(
        F.lit(list(percentiles)).alias("pct"), F.col("estimates").alias("estimate")
    )
    return (
        indicator_bars.filter(is_screenable())
        .groupBy(month_start("trade_date").alias("month_start"))
        .agg(
            F.array(*map(summarize_quantiles, ("drawdown", "rsi", "rvol"))).alias(
                "spreads"
            )
        )
        .select("month_start", F.inline("spreads"))
        .select("*", F.inline(percentile_estimates))
        .select("month_start", "indicator", "pct", "n_values", "estimate")
    )


def approx_signal_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct counts of portfolios, tickers and portfolio-ticker pairs with an official signal.

    Theta sketches retain the smallest hashes, so estimates are independent of row order and partitioning.
    """

    def estimate_distinct_count(*columns: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_sketch_agg(F.xxhash64(*columns), _LOG_SKETCH_ENTRIES)
        )

    inputs = Inputs(spark, data_dir)
    run_signals = join_portfolio_runs(
        inputs.listed_official_signals(), inputs.listings(), inputs.table("runs")
    )
    return run_signals.groupBy(month_start("run_date").alias("month_start")).agg(
        F.count("*").alias("n_signals"),
        estimate_distinct_count("portfolio_id").alias("approx_portfolios"),
        estimate_distinct_count("ticker").alias("approx_tickers"),
        estimate_distinct_count("portfolio_id", "ticker").alias("approx_pairs"),
    )
