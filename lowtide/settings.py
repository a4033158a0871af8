"""Parameters and ticker symbols that define the dip strategy. Jobs use them as defaults."""

from datetime import date, timedelta
from typing import NamedTuple


class DipLimits(NamedTuple):
    """Dip thresholds. A bar is in a dip when both its drawdown and its RSI are at or below these values."""

    drawdown: float
    rsi: float


# Thresholds for official dip signals, and looser ones for the watchlist.
OFFICIAL_LIMITS = DipLimits(drawdown=-0.07, rsi=50.0)
WATCHLIST_LIMITS = DipLimits(drawdown=-0.05, rsi=55.0)

# Window lengths, in bars.
HIGH_WINDOW = 20
RSI_WINDOW = 14
ATR_WINDOW = 14
VOLUME_WINDOW = 20
CHART_BARS = 120
PERFORMANCE_BARS = 5
OUTCOME_BARS = 10


class ScreenRules(NamedTuple):
    """The limits and window lengths of the dip screen."""

    drawdown_limit: float = OFFICIAL_LIMITS.drawdown
    rsi_limit: float = OFFICIAL_LIMITS.rsi
    watch_drawdown_limit: float = WATCHLIST_LIMITS.drawdown
    watch_rsi_limit: float = WATCHLIST_LIMITS.rsi
    high_window: int = HIGH_WINDOW
    rsi_window: int = RSI_WINDOW

    @property
    def min_bars(self) -> int:
        """Minimum number of bars required for screening: a full warm-up window for both indicators, plus the current bar."""
        return max(self.high_window, self.rsi_window) + 1

    @property
    def tail_bars(self) -> int:
        """Number of trailing screened bars per ticker needed to resume screening incrementally."""
        return max(self.high_window - 1, 1)

    @property
    def windows(self) -> list[int]:
        return [self.high_window, self.rsi_window]


DEFAULT_RULES = ScreenRules()
MIN_SCREEN_BARS = DEFAULT_RULES.min_bars

# Lookback periods for the metrics export and the benchmark comparison.
LOOKBACK_DAYS = 180
COMPARISON_WEEKS = 12

# Cash that a portfolio receives on its first run of a month.
MONTHLY_FUNDING = 1000.0

# A price row is late when it arrives more than this many days after its trade date.
GRACE_DAYS = 3

# Reference tickers for comparisons, and tickers fetched for every portfolio in addition to its own list.
BENCHMARK = "BENCH0"
SECTOR_FUND = "SECTOR0"
ALWAYS_FETCHED = (BENCHMARK, "MEGA01", "MEGA02")

# Jobs never read the system clock, so runs are reproducible. Schedulers pass the dates; these are the defaults.
DEFAULT_DAY = date(2025, 6, 20)
DEFAULT_MONTH_START = DEFAULT_DAY.replace(day=1)
DEFAULT_WEEK_START = DEFAULT_DAY - timedelta(days=DEFAULT_DAY.weekday())
