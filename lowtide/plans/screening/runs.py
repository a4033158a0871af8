"""Signals for each logged portfolio run, restricted to the portfolio's ticker list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.functions.formulas import in_dip
from lowtide.operators.lists import join_portfolio_runs, build_week_to_date_log
from lowtide.operators.skew import join_by_portfolio
from lowtide.operators.strategy import RUN_KEY, Measure
from lowtide.plans.inputs import Inputs
from lowtide.settings import OFFICIAL_LIMITS


def run_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's signals and watchlist entries for its portfolio's tickers on the run date."""
    inputs = Inputs(spark, data_dir)
    signals = join_portfolio_runs(
        inputs.listed_signals(), inputs.listings(), inputs.table("runs")
    )
    return signals.select(
        *RUN_KEY, "ticker", "list_position", "price", "rsi", "drawdown", "is_official"
    )


def custom_limit_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each run with its portfolio's custom limits. A null or NaN limit defaults to the official one."""
    inputs = Inputs(spark, data_dir)
    default_limits = {
        "drawdown_limit": F.lit(OFFICIAL_LIMITS.drawdown),
        "rsi_limit": F.lit(OFFICIAL_LIMITS.rsi),
    }
    limits = {
        name: F.coalesce(F.nanvl(name, default), default)
        for name, default in default_limits.items()
    }
    portfolio_limits = inputs.table("portfolios").select("portfolio_id", *limits)
    listings = join_by_portfolio(
        inputs.listings(), portfolio_limits, "left"
    ).withColumns(limits)
    loosest_limits = portfolio_limits.agg(
        *(
            F.greatest(F.max(limit), default_limits[name])
            for name, limit in limits.items()
        )
    ).first()
    candidates = inputs.listed_indicators().filter(in_dip(*loosest_limits))
    signals = join_portfolio_runs(candidates, listings, inputs.table("runs")).filter(
        in_dip(*map(F.col, limits))
    )
    return signals.select(
        *RUN_KEY,
        "ticker",
        F.col("close_price").alias("price"),
        "rsi",
        "drawdown",
        *limits
    )


def best_signal_of_day(
    spark: SparkSession, data_dir: str, best_by: Measure = "price"
) -> DataFrame:
    """Count each run's signals and select the official one with the lowest ``best_by`` (price, rsi or drawdown)."""
    inputs = Inputs(spark, data_dir)
    summaries = inputs.run_summaries(inputs.listed_signals(), inputs.runs(), best_by)
    return summaries.select(*RUN_KEY, "n_signals", "n_watchlist", "candidate.*").drop(
        "date"
    )


def weekly_signal_log(
    spark: SparkSession, data_dir: str, today_only: bool = False
) -> DataFrame:
    """Return each run's week-to-date official signals, including those from days when the portfolio had no run."""
    inputs = Inputs(spark, data_dir)
    entries = build_week_to_date_log(
        inputs.listed_official_signals(),
        inputs.listings(),
        inputs.table("runs"),
        today_only,
    )
    return entries.select(*RUN_KEY, "signal_date", "ticker", "entry_no", "price", "rsi")
