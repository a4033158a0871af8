"""Tests with hand-computed expected results for jobs that would otherwise be checked only against their reference SQL."""

import math
from datetime import date, timedelta
from typing import NamedTuple

import pytest

from lowtide.catalog import jobs
from lowtide.settings import DEFAULT_DAY, ScreenRules
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.tables import (
    make_raw_bar,
    make_dip_history,
    evening,
    make_price_history,
    listing,
    make_open_portfolios,
    make_runs,
    write_tables,
)


class JobCase(NamedTuple):
    tables: dict[str, list[tuple]]
    columns: str
    expected: list[tuple]
    options: dict = {}


def day(offset: int) -> date:
    """Days from Friday, June 20."""
    return DEFAULT_DAY + timedelta(days=offset)


def make_daily_bars(ticker: str, closes: dict[int, float]) -> list[tuple]:
    return [
        make_raw_bar(ticker, day(offset), close) for offset, close in closes.items()
    ]


def make_friday_bars(ticker: str, closes: list[float]) -> list[tuple]:
    return make_daily_bars(
        ticker,
        {-7 * weeks_ago: close for weeks_ago, close in enumerate(reversed(closes))},
    )


# B has no bar on the last day, the two lots of A are summed, and C has no price data.
HOLDING_GAP_TABLES = {
    "raw_bars": make_daily_bars("A", {-7: 10, -1: 11, 0: 12})
    + make_daily_bars("B", {-7: 20, -1: 25})
    + make_friday_bars("BENCH0", [50, 55]),
    "holdings": [(1, "A", 1), (1, "A", 2), (1, "B", 1), (1, "C", 9)],
    "portfolios": make_open_portfolios(1),
    "runs": make_runs(1, day(-14), day(-7), day(-1), day(0)),
}

# The month's first signal is FIRST (entry 50, last close 100). Its best signal is BEST (entry 20, last close 10).
TWO_ENTRY_TABLES = {
    "raw_bars": [
        *make_dip_history("FIRST", day(-3), 50),
        *make_dip_history("BEST", day(-2), 20),
        *make_daily_bars("FIRST", {5: 100}),
        *make_daily_bars("BEST", {5: 10}),
        *make_daily_bars("BENCH0", {-9: 100, -2: 120, 5: 150}),
    ],
    "universe": listing(1, "FIRST", "BEST"),
    "portfolios": make_open_portfolios(1),
    "runs": make_runs(1, day(-3), day(-2)),
}

TWO_DIP_TABLES = {
    "raw_bars": make_price_history("A", [100] * 20 + [90, 80, 80, 100, 70])
}

# Thursday and the previous week's Friday are market holidays.
TRADING_DAY_ROWS = [(day(offset),) for offset in (-8, -4, -3, -2, 0)]

# DEEP triggers an official signal, SLIGHT is watchlist-only, and FLAT is neither.
MIXED_DRAWDOWN_BARS = [
    *make_dip_history("DEEP", day(0), 50),
    *make_price_history("SLIGHT", [100] * 20 + [94]),
    *make_price_history("FLAT", [100] * 21),
]


def make_wide_frame(headers: str, cells: dict[int, list]) -> list[tuple]:
    parsed_headers = [tuple(header.split(":")) for header in headers.split()]
    return [
        (
            1,
            evening(day(0)),
            parsed_headers,
            [(day(offset), values) for offset, values in cells.items()],
        )
    ]


CASES = {
    "missing_tickers": JobCase(
        {
            "raw_bars": [
                row
                for ticker in ("A", "BENCH0", "MEGA01", "MEGA02")
                for row in make_daily_bars(ticker, {0: 1})
            ]
            + make_daily_bars("INVALID", {0: -1}),
            "universe": listing(1, "A", "a", "a") + listing(2, "a", "INVALID"),
            "holdings": [(1, "a", 0), (1, "a", 5), (3, "HELD", None), (3, None, 1)],
            "tracked_tickers": [(1, "A", "FUND"), (2, "INVALID", None)],
        },
        "ticker n_listing n_holding is_tracked",
        [
            ("a", 2, 1, False),
            ("INVALID", 1, 0, True),
            ("HELD", 0, 1, False),
            ("FUND", 0, 0, True),
            ("SECTOR0", 0, 0, False),
        ],
    ),
    "session_bars": JobCase(
        {
            "raw_bars": make_daily_bars("COIN", {-9: 1, -4: 2, -1: 3, 0: 4, 1: 5}),
            "trading_sessions": TRADING_DAY_ROWS,
        },
        "trade_date close_price session_no",
        [(day(-4), 2.0, 2), (day(0), 4.0, 5)],
    ),
    "run_gates": JobCase(
        {
            "runs": [
                *make_runs(1, day(-7), day(-4), day(0), day(0), day(2)),
                (1, day(0), evening(day(3))),
            ],
            "trading_sessions": TRADING_DAY_ROWS,
        },
        "run_date n_starts week_start report_due strategy_due weekly_due",
        [
            (day(-7), 1, day(-11), True, False, False),
            (day(-4), 1, day(-4), True, True, False),
            (day(0), 2, day(-4), True, True, True),
            (day(2), 1, day(-4), False, False, False),
        ],
    ),
    "fetch_list_coverage": JobCase(
        {
            "raw_bars": make_price_history("BENCH0", [1] * 21)
            + make_price_history("MEGA01", [1] * 20, day(-3))
            + make_daily_bars("MEGA02", {-1: 1}),
            "universe": listing(1, "MEGA01", "MEGA01") + listing(2, "mega01"),
        },
        "portfolio_id n_requested n_with_bars n_screenable n_bars stalest_date is_complete",
        [(1, 3, 3, 1, 42, day(-3), True), (2, 4, 3, 1, 42, day(-3), False)],
    ),
    "flatten_wide_frames": JobCase(
        # B is missing three fields. A has no Open column, and its duplicate Close column is ignored.
        {
            "wide_frames": make_wide_frame(
                "Close:B Volume:A Close:A High:A Low:A Close:A",
                {
                    -2: [9, 100, 5, 6, 4, 77],
                    -1: [9, math.nan, -5],
                    0: [9, math.nan, None, math.nan, math.nan, 77],
                },
            )
        },
        "ticker trade_date open_price high_price low_price close_price volume",
        [
            ("A", day(-2), None, 6.0, 4.0, 5.0, 100.0),
            ("A", day(-1), None, None, None, -5.0, None),
        ],
    ),
    "feed_reconciliation": JobCase(
        {
            "raw_bars": make_daily_bars("A", {-4: 0, -3: 1000, -2: 100, -1: 200}),
            "wide_frames": make_wide_frame(
                "Close:A High:A Low:A Volume:A",
                {
                    offset: [close, 1, 1, 1]
                    for offset, close in {
                        -4: 5,
                        -3: 1004,
                        -2: 90,
                        -1: 220,
                        0: 7,
                    }.items()
                },
            ),
        },
        "n_second n_shared n_differing max_gap max_gap_date",
        [(5, 4, 2, 0.1, day(-2))],
    ),
    "feed_file_audit": JobCase(
        # The first file is intentionally truncated.
        {
            "feed_files": [
                (1, "A", evening(day(-2)), "head\n2025-06-17,1,1,1,1,1\n2025-06-18,1"),
                *[
                    (
                        2,
                        "A",
                        evening(day(-1)),
                        "head\n2025-06-19,1,1,1,1,1\n\n2025-06-18,1,1,1,1,1\n",
                    )
                ]
                * 2,
                (3, "A", evening(day(0)), "try again later"),
            ]
        },
        "file_id n_deliveries status n_lines n_bad_lines first_date needs_refetch",
        [
            (1, 1, "failed", 2, 1, None, False),
            (2, 2, "ok", 2, 0, day(-2), False),
            (3, 1, "empty", 0, 0, None, True),
        ],
    ),
    "latest_bars": JobCase(
        {
            "raw_bars": make_daily_bars("A", {-9: 1, -5: 2, 0: 3})
            + make_daily_bars("ENDED", {-300: 4})
        },
        "ticker close_price recency n_bars",
        [("A", 3.0, 1, 3), ("A", 2.0, 2, 3), ("ENDED", 4.0, 1, 1)],
        {"count": 2},
    ),
    "position_values": JobCase(
        {
            "raw_bars": make_daily_bars("A", {0: 10, 1: 99})
            + make_daily_bars("SHORTED", {-30: 5}),
            "holdings": [
                (1, "A", 1),
                (1, "A", 2),
                (1, "A", math.nan),
                (1, "SHORTED", -2),
                (1, "NEW", 1),
            ],
        },
        "ticker shares price_date position_value weight",
        [
            ("A", 3.0, day(0), 30.0, 0.75),
            ("SHORTED", -2.0, day(-30), -10.0, -0.25),
            ("NEW", 1.0, None, None, None),
        ],
    ),
    "benchmark_beta": JobCase(
        # Returns alternate between 1 and -1/2 for the benchmark, and between 3 and -3/4 for WILD.
        {
            "raw_bars": make_price_history("BENCH0", [1, 2] * 10 + [1])
            + make_price_history("WILD", [1, 4] * 10 + [1])
            + make_price_history("FLAT", [5] * 21)
            + make_price_history("YOUNG", [4, 1] * 10)
        },
        "ticker n_returns beta alpha r_squared",
        [("WILD", 20, 2.5, 0.5, 1.0), ("FLAT", 20, 0.0, 0.0, None)],
    ),
    "watchlist_conversion": JobCase(
        {
            "raw_bars": make_price_history(
                "A", [100] * 20 + [90, 96, 94, 96, 94, 94, 90, 96, 94]
            )
        },
        "n_direct n_faded n_converted n_pending conversion_share mean_bars_to_signal",
        [(1, 1, 1, 1, 0.5, 2.0)],
    ),
    "signal_forward_returns": JobCase(
        {
            "raw_bars": make_price_history(
                "A", [100] * 20 + [94, 80, 50, 40, 100, 94, 40, 75, 120, 110]
            )
        },
        "signal_kind horizon n_bars mean_return median_return win_share",
        [
            ("watch_only", 5, 1, 0.0, 0.0, 0.0),
            ("official", 5, 3, 2 / 3, 0.5, 2 / 3),
            ("none", 5, 1, 0.1, 0.1, 1.0),
        ],
    ),
    "window_sweep": JobCase(
        # The price drops on bar 21 of 31, and the prior high stays in a 10-bar rolling window for nine bars.
        {"raw_bars": make_price_history("A", [100] * 20 + [50] * 10 + [51])},
        "high_window rsi_window n_screened n_signals n_judged mean_return",
        [
            *(
                (10, 7, 21, 9, 1, 0.02),
                (10, 14, 17, 9, 1, 0.02),
                (10, 21, 10, 8, 0, None),
            ),
            *(
                (20, 7, 11, 11, 1, 0.02),
                (20, 14, 11, 11, 1, 0.02),
                (20, 21, 10, 10, 0, None),
            ),
            *(
                (high_window, rsi_window, 0, 0, 0, None)
                for high_window in (50, 250)
                for rsi_window in (7, 14, 21)
            ),
        ],
    ),
    "deepest_dips": JobCase(
        {
            "raw_bars": [
                *MIXED_DRAWDOWN_BARS,
                *make_dip_history("DEAR", day(0), 60),
                *make_dip_history("TIED", day(0), 50),
                *make_price_history("Z", [9] * 20 + [1]),
            ]
        },
        "dip_rank ticker",
        [(1, "Z"), (2, "DEEP"), (3, "TIED")],
        {"count": 3},
    ),
    "market_breadth": JobCase(
        {
            "raw_bars": MIXED_DRAWDOWN_BARS + make_dip_history("UNTRACKED", day(0), 5),
            "tracked_tickers": [
                (1, "DEEP", "FUND"),
                (2, "SLIGHT", "FUND"),
                (3, "FLAT", None),
            ],
        },
        "sector_ticker n_screened n_watchlist n_signals signal_share overall_share",
        [("FUND", 2, 2, 1, 0.5, 1 / 3), ("SECTOR0", 1, 0, 0, 0.0, 1 / 3)],
    ),
    "signal_context": JobCase(
        # Twenty true ranges of 2 followed by one of 51 give an ATR of 128 / 15.
        {
            "raw_bars": MIXED_DRAWDOWN_BARS
            + make_dip_history("SECTOR0", day(-2), 50)
            + make_dip_history("ALONE", day(0), 50),
            "tracked_tickers": [(1, "ALONE", "FLAT")],
        },
        "ticker rvol_20 depth_in_atr sector_ticker sector_drawdown is_sector_wide",
        [
            ("DEEP", 1.0, 50 * 15 / 128, "SECTOR0", -0.5, True),
            ("SECTOR0", 1.0, 50 * 15 / 128, "SECTOR0", -0.5, True),
            ("ALONE", 1.0, 50 * 15 / 128, "FLAT", 0.0, False),
        ],
    ),
    "portfolio_daily_value": JobCase(
        HOLDING_GAP_TABLES,
        "trade_date total_value n_priced n_positions",
        [(day(-7), 50.0, 2, 3), (day(-1), 58.0, 2, 3), (day(0), 36.0, 1, 3)],
    ),
    "benchmark_comparison": JobCase(
        HOLDING_GAP_TABLES,
        "week_end portfolio_value portfolio_index benchmark_index",
        [(day(-7), 50.0, 100.0, 100.0), (day(0), 36.0, 72.0, 110.0)],
    ),
    "benchmark_comparison of an earlier day": JobCase(
        HOLDING_GAP_TABLES, "week_end", [(day(-7),)], {"day": day(-1)}
    ),
    "weekly_report_comparisons": JobCase(
        HOLDING_GAP_TABLES,
        "run_date week_end portfolio_index benchmark_index",
        [
            (day(-7), day(-7), 100.0, 100.0),
            (day(0), day(-7), 100.0, 100.0),
            (day(0), day(0), 72.0, 110.0),
        ],
    ),
    "performance_ranking": JobCase(
        {
            "raw_bars": [
                *make_price_history("UP", [1, 100, 101, 102, 103, 110]),
                *make_price_history("FLAT", [5] * 5),
                *make_price_history("TIED", [7] * 5),
                *make_price_history("SHORT", [1, 2, 3, 4]),
                *make_price_history("ZERO", [0, 1, 1, 1, 1]),
            ],
            "universe": listing(1, "TIED", "SHORT", "FLAT", "ZERO", "UP"),
        },
        "ticker change_pct performance_rank is_gain",
        [("UP", 10.0, 1, True), ("TIED", 0.0, 2, False), ("FLAT", 0.0, 3, False)],
    ),
    "portfolio_leaderboard": JobCase(
        {
            "raw_bars": [
                *make_friday_bars("BENCH0", [100] * 11 + [110]),
                *make_friday_bars("UP", [10] * 11 + [15]),
                *make_friday_bars("DOWN", [10] * 11 + [9]),
                *make_friday_bars("YOUNG", [1] * 10 + [99]),
            ],
            "holdings": [
                (1, "UP", 1),
                (2, "UP", 7),
                (3, "DOWN", 1),
                (4, "YOUNG", 1),
                (5, "UP", -1),
            ],
        },
        "portfolio_id excess_points leader_rank top_fraction",
        [(1, 40.0, 1, 1 / 3), (2, 40.0, 1, 1 / 3), (3, -20.0, 3, 1.0)],
    ),
    "portfolio_drawdown": JobCase(
        {
            "raw_bars": make_price_history("A", [40] * 19 + [20])
            + make_daily_bars("STALE", {-30: 10}),
            "holdings": [(1, "A", 1), (1, "STALE", 1)],
            "trading_sessions": [(day(offset),) for offset in range(-25, 3)],
        },
        "session_date carried_value n_stale ratio_to_high",
        [
            *((day(offset), 50.0, 1, None) for offset in range(-19, 0)),
            (day(0), 30.0, 1, 0.6),
        ],
    ),
    "dip_exposure": JobCase(
        {
            "raw_bars": make_dip_history("A", day(0), 5)
            + make_dip_history("SHORTED", day(0), 5)
            + make_daily_bars("B", {0: 30}),
            "holdings": [(1, "A", 2), (1, "B", 1), (1, "SHORTED", -4)],
        },
        "trade_date long_value n_dipping dip_share",
        [
            *((day(offset), 20.0, 0, 0.0) for offset in range(-20, 0)),
            (day(0), 40.0, 1, 0.25),
        ],
    ),
    "restated_signals": JobCase(
        {
            "raw_bars": [
                *make_price_history("CREATED", [100] * 21),
                make_raw_bar("CREATED", day(0), 50, evening(day(2))),
                *make_dip_history("REMOVED", day(0), 50),
                make_raw_bar("REMOVED", day(0), 100, evening(day(2))),
                *make_price_history("LATE", [100] * 20, day(-1)),
                make_raw_bar("LATE", day(0), 50, evening(day(1))),
                # Before it was corrected, the erroneous high made the last close look like a dip.
                *make_price_history("MISPRINT", [100] * 18 + [200, 100, 100]),
                make_raw_bar("MISPRINT", day(-2), 100, evening(day(1))),
                # Before the backfill, the history was one bar too short to be screened.
                *make_dip_history("FILLED", day(0), 50)[1:],
                make_raw_bar("FILLED", day(-20), 100, evening(day(1))),
                *make_dip_history("REFETCHED", day(0), 50),
                make_raw_bar("REFETCHED", day(-5), 101, evening(day(1))),
            ]
        },
        "ticker signal_then signal_now close_then close_now",
        [
            ("CREATED", False, True, 100.0, 50.0),
            ("REMOVED", True, False, 50.0, 100.0),
            ("LATE", False, True, None, 50.0),
            ("MISPRINT", True, False, 100.0, 100.0),
            ("FILLED", False, True, 50.0, 50.0),
        ],
    ),
    "bar_revisions": JobCase(
        {
            "raw_bars": [
                make_raw_bar("A", day(0), close, evening(day(offset)))
                for offset, close in enumerate([1, 1, 2, -5, 1])
            ]
        },
        "version_no close_price valid_from valid_to",
        [
            (1, 1.0, evening(day(0)), evening(day(2))),
            (2, 2.0, evening(day(2)), evening(day(4))),
            (3, 1.0, evening(day(4)), None),
        ],
    ),
    "session_gaps": JobCase(
        {
            # The bar on day -6 falls on a Saturday, so it does not split the surrounding gap.
            "raw_bars": make_daily_bars("A", dict.fromkeys([-9, -6, -3, 0], 1)),
            "trading_sessions": [
                (day(offset),) for offset in (-10, -9, -8, -7, -4, -3, -2, 0, 3)
            ],
        },
        "gap_start gap_end n_sessions",
        [(day(-8), day(-4), 3), (day(-2), day(-2), 1)],
    ),
    "dip_episodes": JobCase(
        TWO_DIP_TABLES,
        "start_date end_date n_bars entry_price trough_date worst_drawdown is_open",
        [
            (day(-4), day(-2), 3, 90.0, day(-3), -0.2, False),
            (day(0), day(0), 1, 70.0, day(0), -0.3, True),
        ],
    ),
    "dip_recovery": JobCase(
        TWO_DIP_TABLES,
        "start_date target_price recovery_date bars_to_recover lowest_close",
        [(day(-4), 100.0, day(-1), 3, 80.0), (day(0), 100.0, None, None, 70.0)],
    ),
    "dip_signals with other rules": JobCase(
        # The average gain is 0 until the last bar, where it is half the average loss.
        {"raw_bars": make_price_history("A", [99, 99, 59, 59, 64])},
        "trade_date rsi is_official",
        [(day(-1), 0.0, True), (day(0), 100 / 3, False)],
        {"rules": ScreenRules(watch_drawdown_limit=0, high_window=3, rsi_window=2)},
    ),
    "rolling_drawdown with another window": JobCase(
        {"raw_bars": make_price_history("A", [9, 4, 2])},
        "trade_date drawdown_20",
        [(day(-2), None), (day(-1), -5 / 9), (day(0), -0.5)],
        {"window": 2},
    ),
    "walk_forward_limits": JobCase(
        # Every bar from bar 21 on meets all thresholds. 41 bars precede June, so 11 signals have a forward return.
        {"raw_bars": make_price_history("A", [0.5**step for step in range(61)])},
        "month_start drawdown_limit rsi_limit n_train train_return n_signals",
        [(date(2025, 6, 1), -0.15, 30.0, 11, -0.99902344, 20)],
    ),
    "custom_limit_signals": JobCase(
        {
            "raw_bars": make_price_history("SLIGHT", [100] * 20 + [98])
            + make_price_history("DEEP", [100] * 20 + [90]),
            "universe": [
                row
                for portfolio_id in (1, 2, 3)
                for row in listing(portfolio_id, "SLIGHT", "DEEP")
            ],
            "portfolios": [(1, None, -0.01, None), (2, None, -0.2, 99)],
            "runs": [
                run
                for portfolio_id in (1, 2, 3)
                for run in make_runs(portfolio_id, day(0))
            ],
        },
        "portfolio_id ticker drawdown_limit rsi_limit",
        [
            (1, "SLIGHT", -0.01, 50.0),
            (1, "DEEP", -0.01, 50.0),
            (3, "DEEP", -0.07, 50.0),
        ],
    ),
    "monthly_best_outcomes": JobCase(
        TWO_ENTRY_TABLES, "entry_value benchmark_value n_gains", [(500.0, 1250.0, 0)]
    ),
    "first_signal_outcomes": JobCase(
        TWO_ENTRY_TABLES, "entry_value benchmark_value n_gains", [(2000.0, 1500.0, 1)]
    ),
    "todays_signals": JobCase(
        {
            "raw_bars": make_price_history("WATCHED", [100] * 20 + [95])
            + make_dip_history("A", day(0), 5)
            + make_dip_history("UNLISTED", day(0), 5),
            "universe": listing(1, "A", "WATCHED", "A"),
        },
        "ticker list_position drawdown is_official",
        [("A", 1, -0.5, True), ("WATCHED", 2, -0.05, False)],
    ),
    "suspect_signals": JobCase(
        {
            "raw_bars": [
                *make_price_history("SOUND", [100] * 20 + [90]),
                *make_price_history("SPLIT", [100] * 20 + [33]),
                *make_price_history("SPIKE", [100] * 18 + [140, 100, 100]),
                *make_price_history("PAUSED", [100] * 20, day(-40)),
                make_raw_bar("PAUSED", day(0), 90),
                *make_price_history("UNTRADED", [100] * 20 + [90], volume=0),
            ]
        },
        "ticker has_split high_is_spike spans_pause is_untraded",
        [
            ("SPLIT", True, False, False, False),
            ("SPIKE", False, True, False, False),
            ("PAUSED", False, False, True, False),
            ("UNTRADED", False, False, False, True),
        ],
    ),
    "monthly_best_signal": JobCase(
        TWO_ENTRY_TABLES
        | {"runs": make_runs(1, day(-3), day(-2), day(-2), day(0), day(11))},
        "period_no first_run last_run n_runs n_new_best best_date best_ticker best_price best_drawdown",
        [
            (1, day(-3), day(0), 3, 2, day(-2), "BEST", 20.0, -0.5),
            (2, day(11), day(11), 1, 0, None, None, None, None),
        ],
    ),
    "ticker_corrections": JobCase(
        {
            "raw_bars": make_daily_bars("AB.C", {-1: 1})
            + make_daily_bars("AB-C", {0: 1}),
            "universe": listing(1, " abc", "AB.C", "XYZ") + listing(2, " abc"),
        },
        "ticker suggested_ticker n_candidates n_listing",
        [(" abc", "AB-C", 2, 2)],
    ),
}


class TestByHand:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, spark, side_by_side, tmp_path_factory):
        base_dir = tmp_path_factory.mktemp("by_hand")

        def run_case(name):
            data_dir = write_tables(
                base_dir / name.replace(" ", "_"), **CASES[name].tables
            )
            return jobs()[name.split()[0]](
                spark, data_dir, **CASES[name].options
            ).toArrow()

        return side_by_side(run_case)

    @pytest.mark.parametrize("name", CASES)
    def test_job_returns_expected_rows(self, results, name):
        assert_rows_equal(
            to_sorted_rows(results[name].result(), *CASES[name].columns.split()),
            CASES[name].expected,
        )
