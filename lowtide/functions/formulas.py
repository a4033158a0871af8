"""Row-level indicator formulas. Division by zero returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lowtide.settings import MIN_SCREEN_BARS, DEFAULT_RULES, ScreenRules

# Trend labels.
TOWARDS_DIP = "Towards Dip"
AWAY_FROM_DIP = "Away from Dip"
STABLE = "Stable"
MIXED = "Stable/Mixed"

# Epsilon that replaces an average loss of zero in the span-smoothed RSI.
_MIN_AVG_LOSS = 1e-9


def relative_change(value: Column, base: Column) -> Column:
    """Compute ``(value - base) / base``. Use this form for threshold comparisons.

    In floating point, ``(93 - 100) / 100`` meets a threshold of -0.07, while ``93 / 100 - 1`` does not.
    """
    return F.try_divide(value - base, base)


def simple_return(value: Column, base: Column) -> Column:
    return F.try_divide(value, base) - 1


def rebase_to_100(value: Column, base: Column) -> Column:
    """Express ``value`` as an index where ``base`` equals 100."""
    return F.try_divide(value, base) * 100


def positive_change(value: Column, base: Column) -> Column:
    """Return ``value - base``, or 0 if the difference is negative or either input is null."""
    return F.greatest(value - base, F.lit(0.0))


def true_range(high: Column, low: Column, prev_close: Column) -> Column:
    """Compute a bar's high-low range, extended to include the previous close if there is one."""
    return F.greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close))


def wilder_rsi(avg_gain: Column, avg_loss: Column) -> Column:
    """Compute the RSI used by the screen. Returns 100 for a series with no losses, including a flat one."""
    return F.coalesce(_rsi_from_averages(avg_gain, avg_loss), F.lit(100.0))


def span_rsi(avg_gain: Column, avg_loss: Column) -> Column:
    """Compute the RSI used by the metrics table. Returns 0 for a flat series."""
    return _rsi_from_averages(
        avg_gain, F.when(avg_loss == 0, _MIN_AVG_LOSS).otherwise(avg_loss)
    )


def _rsi_from_averages(avg_gain: Column, avg_loss: Column) -> Column:
    return 100 - 100 / (1 + F.try_divide(avg_gain, avg_loss))


def is_at_most(value: Column, limit: Column | float) -> Column:
    """Check ``value <= limit``, returning false if either is null."""
    return F.coalesce(value <= limit, F.lit(False))


def is_screenable(min_bars: int = MIN_SCREEN_BARS) -> Column:
    """Check whether a bar has enough history to be screened."""
    return F.col("bar_no") >= min_bars


def in_dip(
    drawdown_limit: Column | float,
    rsi_limit: Column | float,
    min_bars: int = MIN_SCREEN_BARS,
) -> Column:
    """Check whether a bar is screenable and its ``drawdown`` and ``rsi`` meet their thresholds. Never null."""
    return (
        is_screenable(min_bars)
        & is_at_most(F.col("drawdown"), drawdown_limit)
        & is_at_most(F.col("rsi"), rsi_limit)
    )


def is_official(rules: ScreenRules = DEFAULT_RULES) -> Column:
    return in_dip(rules.drawdown_limit, rules.rsi_limit, rules.min_bars)


def is_on_watchlist(rules: ScreenRules = DEFAULT_RULES) -> Column:
    """Check whether a bar is on the watchlist, which includes all official signals."""
    return in_dip(
        rules.watch_drawdown_limit, rules.watch_rsi_limit, rules.min_bars
    ) | is_official(rules)


def trend_direction(current: Column, previous: Column) -> Column:
    """Return the trend label for one indicator. Both drawdown and RSI decrease when approaching a dip."""
    return (
        F.when(current < previous, TOWARDS_DIP)
        .when(current > previous, AWAY_FROM_DIP)
        .otherwise(STABLE)
    )


def combined_trend_direction(first: Column, second: Column) -> Column:
    """Return the direction shared by two trend labels, or ``MIXED`` if they differ or are stable."""
    return F.when((first == second) & (first != STABLE), first).otherwise(MIXED)
