"""Tests that compare indicators with hand-calculated values and sequential reference implementations."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lowtide.functions.windows import rolling_apply, rolling_max
from lowtide.operators import bars, indicators, screening
from lowtide.operators.smoothing import ExponentialMean, with_exponential_means
from lowtide.plans.indicators.series import sector_relative_returns, weekly_closes
from lowtide.settings import DEFAULT_DAY, DEFAULT_RULES
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.tables import make_raw_bar, create_input_df, make_price_history

# Each case holds the input closes, then the expected values at the last bar: drawdown, screen RSI, span RSI,
# average true range, trend, and the official signal flag (None if the ticker is not on the watchlist).
INDICATOR_CASES = {
    "flat": ([100] * 21, 0, 100, 0, 2, "Stable/Mixed", None),
    "on_limit": ([100] * 20 + [93], -0.07, 0, 0, 2.8, "Towards Dip", True),
    "watch_only": ([100] * 20 + [95], -0.05, 0, 0, 2.533333, "Towards Dip", False),
    "up_down": (
        [100] * 19 + [110, 100],
        -0.090909,
        48.148148,
        46.428571,
        4.24,
        "Towards Dip",
        True,
    ),
    "rsi_blocks": (
        [100] * 19 + [150, 135],
        -0.1,
        75.581395,
        74.285714,
        9.528889,
        "Towards Dip",
        None,
    ),
    "rebound": (
        [100] * 19 + [90, 95],
        -0.05,
        35,
        36.585366,
        3.573333,
        "Away from Dip",
        False,
    ),
    "unchanged": (
        [100] * 19 + [110, 100, 100],
        -0.090909,
        48.148148,
        46.428571,
        3.941333,
        "Stable/Mixed",
        True,
    ),
    "one_bar_short": ([100] * 19 + [90], -0.1, 0, 0, 3.2, "Stable/Mixed", None),
}


def build_history_df(spark, **closes):
    rows = [
        row
        for ticker, series in closes.items()
        for row in make_price_history(ticker, list(map(float, series)))
    ]
    return indicators.with_history_columns(
        bars.deduplicate(create_input_df(spark, "raw_bars", rows))
    )


def column(df, name):
    return df.orderBy("trade_date").toArrow()[name].to_numpy()


def generate_random_walk(length):
    return 100 * np.exp(np.random.default_rng(3).normal(0, 0.02, length).cumsum())


def test_last_bar_indicators_match_expected_values(spark):
    history_df = build_history_df(
        spark, **{name: case[0] for name, case in INDICATOR_CASES.items()}
    )
    screened_df = indicators.compute_screen_indicators(history_df)
    trend_df = indicators.with_trend(screened_df).where(indicators.is_in_last_bars(1))
    metrics_df = indicators.with_span_rsi(
        history_df, atr=indicators.average_true_range()
    ).where(indicators.is_in_last_bars(1))
    joined_df = trend_df.join(
        metrics_df.select("ticker", F.col("rsi").alias("span_rsi"), "atr"), "ticker"
    )
    official_flags = dict(
        to_sorted_rows(
            screening.signals(screened_df.where(indicators.is_in_last_bars(1))),
            "ticker",
            "is_official",
        )
    )
    results = to_sorted_rows(
        joined_df, "ticker", "drawdown", "rsi", "span_rsi", "atr", "trend"
    )
    assert len(results) == len(INDICATOR_CASES)
    for ticker, *values in results:
        assert (*values, official_flags.get(ticker)) == pytest.approx(
            INDICATOR_CASES[ticker][1:], abs=1e-6
        ), ticker


def test_exponential_means_match_pandas_across_many_blocks(spark):
    closes = generate_random_walk(20_000)
    alphas = {"slow": 1 / 250, "wilder": 1 / 14, "span": 2 / 15, "jumpy": 0.9}
    means = {
        name: ExponentialMean(F.col("close_price"), alpha)
        for name, alpha in alphas.items()
    }
    smoothed_pdf = (
        with_exponential_means(build_history_df(spark, LONG=closes), **means)
        .orderBy("trade_date")
        .toPandas()
    )
    for name, alpha in alphas.items():
        np.testing.assert_allclose(
            smoothed_pdf[name],
            pd.Series(closes).ewm(alpha=alpha, adjust=False).mean(),
            rtol=1e-12,
        )


def test_rsi_is_preserved_across_thousands_of_flat_bars(spark):
    smoothed_df = indicators.with_span_rsi(
        build_history_df(spark, PEGGED=[100, 110] + [100] * 4000)
    )
    np.testing.assert_allclose(column(smoothed_df, "rsi")[2:], 100 * 13 / 28)


@pytest.mark.parametrize("scale", [1e-150, 1e300])
def test_exponential_means_are_accurate_at_extreme_magnitudes(spark, scale):
    closes = generate_random_walk(2000) * scale
    smoothed_df = with_exponential_means(
        build_history_df(spark, ODD=closes),
        mean=ExponentialMean(F.col("close_price"), 2 / 15),
    )
    expected = pd.Series(closes).ewm(span=14, adjust=False).mean()
    np.testing.assert_allclose(column(smoothed_df, "mean"), expected, rtol=1e-12)


def test_rsi_rejects_single_bar_window(spark):
    with pytest.raises(ValueError, match="at least two bars"):
        indicators.with_wilder_rsi(build_history_df(spark, A=[1, 2]), window=1)


def test_tiled_rolling_max_matches_pandas(spark):
    closes = generate_random_walk(700)
    window_sizes = (1, 20, 33, 50, 97, 250)
    max_columns = {
        f"high_{size}": rolling_max("close_price", size) for size in window_sizes
    }
    highs_pdf = (
        build_history_df(spark, A=closes)
        .withColumns(max_columns)
        .orderBy("trade_date")
        .toPandas()
    )
    for size in window_sizes:
        np.testing.assert_array_equal(
            highs_pdf[f"high_{size}"], pd.Series(closes).rolling(size).max()
        )


def test_rolling_apply_passes_window_values_oldest_first(spark):
    change = rolling_apply("close_price", 3, lambda closes: closes[2] - closes[0])
    result_df = build_history_df(spark, A=[1, 2, 4, 8, 7]).withColumn("change", change)
    np.testing.assert_array_equal(
        column(result_df, "change"), [np.nan, np.nan, 3, 6, 3]
    )


def test_incremental_indicators_match_full_recomputation(spark):
    existing_bar_counts = (0, 1, 14, 19, 20, 150, 200)
    full_df = indicators.compute_screen_indicators(
        build_history_df(
            spark,
            **{str(count): generate_random_walk(200) for count in existing_bar_counts},
        )
    )
    is_existing = F.col("bar_no") <= F.col("ticker").cast("int")
    tails_df = bars.get_latest_bars(full_df.where(is_existing), DEFAULT_RULES.tail_bars)
    incremental_df = indicators.extend_screen_indicators(
        tails_df, full_df.where(~is_existing)
    )
    assert_rows_equal(
        to_sorted_rows(incremental_df),
        to_sorted_rows(full_df.where(~is_existing), *indicators.SCREEN_COLUMNS),
    )


def test_indicators_have_no_lookahead_bias(spark):
    history_df = build_history_df(spark, A=generate_random_walk(120))
    is_early = F.col("trade_date") <= DEFAULT_DAY - timedelta(days=40)
    columns = ("trade_date", "drawdown", "rsi", "atr", "rvol")
    prefiltered_df = indicators.compute_dip_profile(history_df.where(is_early))
    postfiltered_df = indicators.compute_dip_profile(history_df).where(is_early)
    assert to_sorted_rows(prefiltered_df, *columns) == to_sorted_rows(
        postfiltered_df, *columns
    )


def test_chart_series_uses_only_bars_in_chart_window(spark):
    closes = [*generate_random_walk(400), 1.0]
    screened_df = indicators.compute_screen_indicators(
        build_history_df(spark, LONG=closes, SHORT=closes[-120:], CALM=[5] * 130)
    )
    series = to_sorted_rows(screening.chart_series(screened_df))
    assert [row[0] for row in series] == ["LONG"] * 101 + ["SHORT"] * 101
    assert [row[1:] for row in series[:101]] == [row[1:] for row in series[101:]]


def test_sector_return_is_computed_after_date_alignment(spark, tables):
    monday = date(2024, 1, 8)
    fund_bars = [
        make_raw_bar("SECTOR0", date(2024, 1, 5), 50),
        make_raw_bar("SECTOR0", monday, 55),
    ]
    data_dir = tables(
        raw_bars=make_price_history("COIN", [10] * 5, monday) + fund_bars,
        tracked_tickers=[(1, "COIN", None)],
    )
    aligned_rows = to_sorted_rows(
        sector_relative_returns(spark, data_dir),
        "trade_date",
        "sector_close",
        "sector_return",
    )
    assert [row[1] for row in aligned_rows] == [None, 50, 50, 50, 55]
    assert [row[2] for row in aligned_rows] == [None, None, 0, 0, pytest.approx(0.1)]


def test_weekend_bar_is_assigned_to_week_ending_next_friday(spark, tables):
    data_dir = tables(
        raw_bars=[
            make_raw_bar("A", date(2024, 1, day), close)
            for day, close in ((4, 10), (6, 11), (9, 12))
        ]
    )
    weekly_rows = to_sorted_rows(
        weekly_closes(spark, data_dir), "week_end", "n_bars", "close_index"
    )
    assert_rows_equal(
        weekly_rows, [(date(2024, 1, 5), 1, 100.0), (date(2024, 1, 12), 2, 120.0)]
    )
