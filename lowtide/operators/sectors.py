"""Join tickers to their sector funds and build the daily metrics table that compares them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowtide.functions.formulas import simple_return
from lowtide.functions.windows import earlier
from lowtide.operators import indicators
from lowtide.operators.asof import forward_fill_daily, join_series_as_of, lookup_as_of
from lowtide.operators.skew import salted_join
from lowtide.session import checkpointed

# Maps each column of the metrics table, in output order, to its source indicator.
METRICS = {
    "close_price": "close_price",
    "rolling_high_20": "rolling_high",
    "drawdown_20": "drawdown",
    "atr_14": "atr",
    "daily_pct_drop": "daily_pct_drop",
    "rsi_14": "rsi",
    "avg_volume_20": "avg_volume",
    "rvol_20": "rvol",
    "sector_close": "sector_close",
    "stock_return": "stock_return",
    "sector_return": "sector_return",
    "rel_return": "rel_return",
}
SECTOR_METRICS = ("sector_close", "sector_return", "rel_return")


def get_tracked_entries(
    tracked_tickers: DataFrame, default_fund: str | None
) -> DataFrame:
    """Return each tracked ticker's first ``entry_id`` and its ``sector_ticker``, falling back to ``default_fund``."""
    return tracked_tickers.groupBy("ticker").agg(
        F.min("entry_id").alias("entry_id"),
        F.coalesce(F.min_by("sector_ticker", "entry_id"), F.lit(default_fund)).alias(
            "sector_ticker"
        ),
    )


def get_distinct_funds(df: DataFrame) -> DataFrame:
    """Return the distinct ``sector_ticker`` values as a ``ticker`` column."""
    return df.select(F.col("sector_ticker").alias("ticker")).distinct()


def join_sector_funds(df: DataFrame, fund_series: DataFrame) -> DataFrame:
    """Add the ``fund_series`` values for each row's ``sector_ticker`` as of its trade date.

    Joining on both fund and date avoids skew when many tickers share a fund. ``df`` is read twice.
    """
    sector_series = fund_series.withColumnRenamed("ticker", "sector_ticker")
    lookup = lookup_as_of(df, sector_series, ["sector_ticker"], "trade_date")
    return df.join(lookup, ["sector_ticker", "trade_date"], "left")


def with_sector_close(
    closes: DataFrame, entries: DataFrame, fund_closes: DataFrame
) -> DataFrame:
    """Return the closes of the tickers in ``entries``, with the fund's close as of each date in ``sector_close``.

    Only the funds are forward-filled, and their last dates are joined to ``entries``, so ``closes`` is read once.
    """
    sector_closes = checkpointed(
        fund_closes.toDF("sector_ticker", "trade_date", "sector_close")
    )
    last_dates = sector_closes.groupBy("sector_ticker").agg(
        F.max("trade_date").alias("last_day")
    )
    tracked_closes = closes.join(
        salted_join(entries, last_dates, ["sector_ticker"], "ticker", "left"), "ticker"
    )
    keyed_closes = tracked_closes.withColumn("as_of", F.least("trade_date", "last_day"))
    lookup = forward_fill_daily(sector_closes, ["sector_ticker"], "trade_date")
    return keyed_closes.join(lookup, ["sector_ticker", "as_of"], "left").drop(
        "as_of", "last_day"
    )


def with_relative_returns(history: DataFrame) -> DataFrame:
    """Add the ticker's returns, ``sector_return`` from an aligned ``sector_close``, and their difference.

    The sector return is computed after alignment, so it covers the same days as the ticker's. It is zero on a day
    when only the ticker traded, and spans the whole gap when the ticker did not trade.
    """
    returns = indicators.with_returns(history)
    returns = returns.withColumn(
        "sector_return", simple_return(F.col("sector_close"), earlier("sector_close"))
    )
    return returns.withColumn(
        "rel_return", F.col("stock_return") - F.col("sector_return")
    )


def compute_daily_metrics(
    bars: DataFrame, fund_closes: DataFrame, require_sector: bool = True
) -> DataFrame:
    """Compute the twelve ``METRICS`` against a single fund, dropping bars with any missing metric.

    If ``require_sector`` is false, bars without a fund price are kept, with nulls in the three sector columns.
    """
    aligned = join_series_as_of(
        bars,
        fund_closes.select("trade_date", F.col("close_price").alias("sector_close")),
    )
    enriched = (
        indicators.with_history_columns(aligned)
        .transform(with_relative_returns)
        .transform(indicators.with_drawdown)
        .transform(indicators.with_relative_volume)
        .transform(indicators.with_span_rsi, atr=indicators.average_true_range())
    )
    metrics = enriched.select(
        "trade_date",
        "ticker",
        *(F.col(source).alias(name) for name, source in METRICS.items())
    )
    return metrics.dropna(
        subset=[
            name for name in METRICS if require_sector or name not in SECTOR_METRICS
        ]
    )
