"""Jobs that each compute one indicator for every ticker and bar. Output column names do not change with ``window``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lowtide.functions.formulas import is_screenable, rebase_to_100
from lowtide.operators import indicators, sectors
from lowtide.operators.bars import BAR_KEY
from lowtide.operators.smoothing import with_exponential_means
from lowtide.plans.inputs import Inputs
from lowtide.settings import (
    ATR_WINDOW,
    HIGH_WINDOW,
    RSI_WINDOW,
    SECTOR_FUND,
    VOLUME_WINDOW,
)


def rolling_drawdown(
    spark: SparkSession, data_dir: str, window: int = HIGH_WINDOW
) -> DataFrame:
    """Compute the 20-bar rolling high of the close and the fractional drawdown from that high."""
    return indicators.with_drawdown(
        _load_history(spark, data_dir, "close_price"), window
    ).select(
        *BAR_KEY,
        "close_price",
        F.col("rolling_high").alias("rolling_high_20"),
        F.col("drawdown").alias("drawdown_20")
    )


def wilder_rsi(
    spark: SparkSession, data_dir: str, window: int = RSI_WINDOW
) -> DataFrame:
    """Compute the 14-bar Wilder relative strength index used by the dip screen, smoothed over the full history."""
    return indicators.with_wilder_rsi(
        _load_history(spark, data_dir, "close_price"), window
    ).select(
        *BAR_KEY,
        indicators.gain().alias("gain"),
        indicators.loss().alias("loss"),
        "avg_gain",
        "avg_loss",
        "rsi"
    )


def span_rsi(spark: SparkSession, data_dir: str, window: int = RSI_WINDOW) -> DataFrame:
    """Compute the faster-reacting, span-smoothed relative strength index used in the metrics table."""
    rsi_df = indicators.with_span_rsi(
        _load_history(spark, data_dir, "close_price"), window
    )
    return rsi_df.select(*BAR_KEY, "avg_gain", "avg_loss", F.col("rsi").alias("rsi_14"))


def average_true_range(
    spark: SparkSession, data_dir: str, window: int = ATR_WINDOW
) -> DataFrame:
    """Compute each bar's true range and its span-smoothed 14-bar average, a measure of volatility."""
    history_df = _load_history(
        spark, data_dir, "high_price", "low_price", "close_price"
    )
    atr_df = with_exponential_means(
        history_df, atr_14=indicators.average_true_range(window)
    )
    return atr_df.select(
        *BAR_KEY, indicators.true_range().alias("true_range"), "atr_14"
    )


def relative_volume(
    spark: SparkSession, data_dir: str, window: int = VOLUME_WINDOW
) -> DataFrame:
    """Compute each bar's volume relative to its 20-bar moving average."""
    rvol_df = indicators.with_relative_volume(
        _load_history(spark, data_dir, "close_price", "volume"), window
    )
    return rvol_df.select(
        *BAR_KEY,
        "volume",
        F.col("avg_volume").alias("avg_volume_20"),
        F.col("rvol").alias("rvol_20")
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's return and drop from the previous bar, regardless of the number of days between them."""
    returns_df = indicators.with_returns(_load_history(spark, data_dir, "close_price"))
    return returns_df.select(
        *BAR_KEY, "close_price", "prev_close", "stock_return", "daily_pct_drop"
    )


def sector_relative_returns(
    spark: SparkSession, data_dir: str, default_fund: str = SECTOR_FUND
) -> DataFrame:
    """As-of join each tracked ticker to its sector fund's close and compute its excess return over the fund."""
    inputs = Inputs(spark, data_dir)
    entries_df = sectors.get_tracked_entries(
        inputs.table("tracked_tickers"), default_fund
    )
    fund_closes_df = inputs.closes().join(
        sectors.get_distinct_funds(entries_df), "ticker", "left_semi"
    )
    aligned_df = sectors.with_sector_close(inputs.closes(), entries_df, fund_closes_df)
    return sectors.with_relative_returns(
        indicators.with_history_columns(aligned_df)
    ).select(
        *BAR_KEY,
        "sector_ticker",
        "sector_close",
        "stock_return",
        "sector_return",
        "rel_return"
    )


def dip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each screenable bar as moving toward a dip, away from one, or neither."""
    trends_df = indicators.with_trend(Inputs(spark, data_dir).indicators()).filter(
        is_screenable()
    )
    return trends_df.select(
        *BAR_KEY,
        "drawdown",
        "prev_drawdown",
        "rsi",
        "prev_rsi",
        "drawdown_trend",
        "rsi_trend",
        "trend"
    )


def weekly_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each ticker to weekly closes labeled by Friday, rebased to 100 at its first week."""
    weekly_df = indicators.resample_weekly(Inputs(spark, data_dir).closes())
    first_close = F.min_by("close_price", "week_end").over(Window.partitionBy("ticker"))
    return weekly_df.withColumn(
        "close_index", rebase_to_100(F.col("close_price"), first_close)
    )


def _load_history(spark: SparkSession, data_dir: str, *values: str) -> DataFrame:
    return indicators.with_history_columns(Inputs(spark, data_dir).series(values))
