"""Dip screening: signal detection, latest scores per ticker, and chart series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lowtide.functions.formulas import (
    is_at_most,
    is_official,
    is_screenable,
    is_on_watchlist,
)
from lowtide.operators.indicators import (
    is_in_last_bars,
    compute_screen_indicators,
    with_trend,
)
from lowtide.operators.skew import join_by_ticker
from lowtide.settings import CHART_BARS, DEFAULT_RULES, ScreenRules


def signals(indicators: DataFrame, rules: ScreenRules = DEFAULT_RULES) -> DataFrame:
    """Return the bars on the watchlist. These include all official signals, which are flagged by ``is_official``."""
    return indicators.filter(is_on_watchlist(rules)).select(
        "ticker",
        "trade_date",
        F.col("close_price").alias("price"),
        "rsi",
        "drawdown",
        is_official(rules).alias("is_official"),
    )


def get_latest_scores(
    indicators: DataFrame, rules: ScreenRules = DEFAULT_RULES
) -> DataFrame:
    """Return each ticker's latest bar with ``drawdown``, ``rsi`` and ``trend``, all null if its history is too short."""
    latest = with_trend(indicators.filter(is_in_last_bars(2))).filter(
        is_in_last_bars(1)
    )
    has_history = is_screenable(rules.min_bars)
    return latest.withColumns(
        {
            name: F.when(has_history, F.col(name))
            for name in ("drawdown", "rsi", "trend")
        }
    )


def build_scorecard(
    listings: DataFrame, indicators: DataFrame, rules: ScreenRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per portfolio and listed ticker, including tickers without bars. Each ticker is scored once."""
    meets_drawdown = is_at_most(F.col("drawdown"), rules.drawdown_limit)
    meets_rsi = is_at_most(F.col("rsi"), rules.rsi_limit)
    return join_by_ticker(
        listings, get_latest_scores(indicators, rules), "left"
    ).select(
        "portfolio_id",
        "ticker",
        "list_position",
        "trade_date",
        "drawdown",
        "rsi",
        meets_drawdown.alias("meets_drawdown"),
        meets_rsi.alias("meets_rsi"),
        "trend",
        (meets_drawdown & meets_rsi).alias("is_signal"),
    )


def chart_series(
    indicators: DataFrame, rules: ScreenRules = DEFAULT_RULES, n_bars: int = CHART_BARS
) -> DataFrame:
    """Return drawdown and RSI over the last ``n_bars`` bars of each ticker whose latest bar is an official signal.

    Both are recomputed from those bars alone, so the chart's last RSI can differ slightly from the screen's.
    """
    ends_in_dip = F.bool_or(is_in_last_bars(1) & is_official(rules)).over(
        Window.partitionBy("ticker")
    )
    flagged = (
        indicators.filter(is_in_last_bars(n_bars))
        .withColumn("ends_in_dip", ends_in_dip)
        .filter("ends_in_dip")
    )
    series = compute_screen_indicators(
        flagged.select("ticker", "trade_date", "close_price"), rules
    )
    return series.filter(F.col("drawdown").isNotNull()).select(
        "ticker", "trade_date", "close_price", "drawdown", "rsi"
    )
