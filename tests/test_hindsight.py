"""Tests that compare point-in-time screening with a full recomputation over the data available at that time."""

import random
from datetime import timedelta

import pytest

from lowtide.plans.screening.market import restated_signals
from lowtide.settings import DEFAULT_DAY, DEFAULT_RULES
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.tables import make_raw_bar, make_dip_history, evening, make_price_history


def get_closes_as_of(rows, ticker, as_of=None):
    versions = sorted(
        (row[-1], row[5], row[1])
        for row in rows
        if row[0] == ticker and row[-1] <= (as_of or row[-1])
    )
    return dict(sorted({day: close for _, close, day in versions}.items()))


def compute_reference_signals(closes, rules):
    """Return the close, RSI, drawdown and official flag for each watchlist day, computed sequentially in Python."""
    prices, avg_gain, avg_loss, signals = list(closes.values()), 0.0, 0.0, {}
    for i, (day, close) in enumerate(closes.items()):
        change = close - prices[max(i - 1, 0)]
        avg_gain, avg_loss = (
            mean + (max(delta, 0) - mean) / rules.rsi_window
            for mean, delta in ((avg_gain, change), (avg_loss, -change))
        )
        if i + 1 >= rules.min_bars and (
            high := max(prices[i + 1 - rules.high_window : i + 1])
        ):
            drawdown = (close - high) / high
            rsi = 100 - 100 / (1 + avg_gain / avg_loss) if avg_loss else 100.0
            if drawdown <= rules.watch_drawdown_limit and rsi <= rules.watch_rsi_limit:
                signals[day] = (
                    close,
                    rsi,
                    drawdown,
                    drawdown <= rules.drawdown_limit and rsi <= rules.rsi_limit,
                )
    return signals


def generate_out_of_order_feed(n_bars):
    """Generate early, late and reverse-order bars, plus corrections of any age, some with tied fetch timestamps."""
    rng, rows = random.Random(7), []
    for days_ago in range(n_bars):
        day = DEFAULT_DAY - timedelta(days=days_ago)
        rows.append(
            make_raw_bar(
                "BACKWARDS", day, rng.uniform(50, 60), evening(DEFAULT_DAY, days_ago)
            )
        )
        for _ in range(rng.choice([1, 1, 2, 3])):
            fetched_at = evening(
                day, rng.choice([0, 0, 0, 0, -2, 1, 9, rng.randrange(n_bars)])
            )
            rows.append(
                make_raw_bar(
                    "MIXED",
                    day,
                    rng.uniform(50, 60) * (rng.random() > 0.05),
                    fetched_at,
                )
            )
    return rows


def test_restated_signals_match_reference_for_out_of_order_feed(spark, tables):
    rows = generate_out_of_order_feed(150)
    expected = []
    for ticker in ("BACKWARDS", "MIXED"):
        for day, close in (latest_closes := get_closes_as_of(rows, ticker)).items():
            as_of_closes = get_closes_as_of(rows, ticker, evening(day))
            flags = [
                compute_reference_signals(closes, DEFAULT_RULES).get(day, [False])[-1]
                for closes in (as_of_closes, latest_closes)
            ]
            expected += [(ticker, day, *flags, as_of_closes.get(day), close)] * (
                flags[0] != flags[1]
            )
    assert len(expected) > 50
    assert_rows_equal(
        to_sorted_rows(restated_signals(spark, tables(raw_bars=rows))), expected
    )


def test_handles_full_restatement_of_long_history(spark, tables):
    # Recomputing the full history for each day would take 200 million steps on this input.
    closes = [100.0] * 20_000 + [90.0]
    corrections = [
        make_raw_bar("A", row[1], 50.0, evening(DEFAULT_DAY, 1))
        for row in make_price_history("A", closes)
    ]
    restated_df = restated_signals(
        spark, tables(raw_bars=make_price_history("A", closes) + corrections)
    )
    assert to_sorted_rows(restated_df) == [("A", DEFAULT_DAY, True, False, 90, 50)]


def test_corrected_extreme_outlier_does_not_affect_signals(spark, tables):
    outlier_day = DEFAULT_DAY - timedelta(days=10)
    outlier = make_raw_bar("A", outlier_day, 1e300, evening(outlier_day, hour=18))
    correction = make_raw_bar("A", DEFAULT_DAY, 100, evening(DEFAULT_DAY, 1))
    rows = [
        (*row[:-1], evening(outlier_day, 5)) if row[1] == outlier_day else row
        for row in make_dip_history("A", DEFAULT_DAY, 50)
    ]
    restated_df = restated_signals(spark, tables(raw_bars=[*rows, outlier, correction]))
    assert to_sorted_rows(restated_df, "signal_then", "signal_now") == [(True, False)]
