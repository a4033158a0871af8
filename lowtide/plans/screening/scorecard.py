"""Indicators and signals for each portfolio's listed tickers as of a given day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.operators import screening
from lowtide.operators.skew import join_by_ticker
from lowtide.plans.inputs import Inputs
from lowtide.settings import CHART_BARS, DEFAULT_DAY, DEFAULT_RULES, ScreenRules


def dip_scorecard(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    rules: ScreenRules = DEFAULT_RULES,
    price_store: str | None = None,
) -> DataFrame:
    """Return drawdown, RSI, trend and buy flag per portfolio and listed ticker at its latest bar, even if stale."""
    inputs = Inputs(spark, data_dir, through=day, rules=rules, price_store=price_store)
    return screening.build_scorecard(
        inputs.listings(), inputs.listed_indicators(), rules
    )


def todays_signals(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    rules: ScreenRules = DEFAULT_RULES,
    price_store: str | None = None,
) -> DataFrame:
    """Return each portfolio's actionable signals for ``day``. Unlike the scorecard, this requires a bar on that date."""
    inputs = Inputs(spark, data_dir, through=day, rules=rules, price_store=price_store)
    portfolio_signals = join_by_ticker(
        inputs.listings(), inputs.listed_signals().filter(F.col("trade_date") == day)
    )
    return portfolio_signals.select(
        "portfolio_id",
        "ticker",
        "list_position",
        "trade_date",
        "price",
        "rsi",
        "drawdown",
        "is_official",
    )


def trailing_indicator_series(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    chart_bars: int = CHART_BARS,
    rules: ScreenRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the drawdown and RSI chart series for each ticker flagged on any portfolio's scorecard."""
    inputs = Inputs(spark, data_dir, through=day, rules=rules)
    return screening.chart_series(inputs.listed_indicators(), rules, chart_bars)
