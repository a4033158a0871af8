"""Technical indicators over deduplicated bars. All are backward-looking, so later bars never change earlier values.

All windows are partitioned by ticker, so any chain of these operators needs only one shuffle. Start each chain with
``with_history_columns``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowtide import settings
from lowtide.functions import formulas
from lowtide.functions.dates import week_end
from lowtide.functions.windows import (
    by_ticker,
    earlier,
    later,
    rolling,
    rolling_max,
    cumulative_aggregate,
)
from lowtide.operators.sizing import repartition_by_row_count
from lowtide.operators.smoothing import (
    ExponentialMean,
    span_alpha,
    wilder_alpha,
    with_exponential_means,
)
from lowtide.settings import DEFAULT_RULES, ScreenRules

# Per-bar state stored so that the screen can be updated incrementally.
SCREEN_COLUMNS = {
    "ticker": "string",
    "trade_date": "date",
    "close_price": "double",
    "bar_no": "int",
    "avg_gain": "double",
    "avg_loss": "double",
    "drawdown": "double",
    "rsi": "double",
}


def with_history_columns(bars: DataFrame) -> DataFrame:
    """Add the 1-based ``bar_no``, the ticker's total ``n_bars``, and ``prev_close``."""
    unbounded_window = by_ticker().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bars.withColumns(
        {
            "bar_no": F.row_number().over(by_ticker()),
            "n_bars": F.count("*").over(unbounded_window),
            "prev_close": earlier("close_price"),
        }
    )


def is_in_last_bars(bars: int) -> Column:
    """Return whether a row is among its ticker's last ``bars`` bars. Requires no additional sort."""
    return F.col("bar_no") > F.col("n_bars") - bars


def with_returns(history: DataFrame) -> DataFrame:
    """Add ``stock_return`` and ``daily_pct_drop``, both as fractions of the previous close."""
    close = F.col("close_price")
    prev_close = F.col("prev_close")
    return history.withColumns(
        {
            "stock_return": formulas.simple_return(close, prev_close),
            "daily_pct_drop": F.try_divide(prev_close - close, prev_close),
        }
    )


def forward_return(bars: int = settings.OUTCOME_BARS) -> Column:
    """Compute the close-to-close return over the next ``bars`` bars. Looks ahead, so use it only to evaluate signals."""
    return formulas.simple_return(later("close_price", bars), F.col("close_price"))


def with_drawdown(history: DataFrame, window: int = settings.HIGH_WINDOW) -> DataFrame:
    """Add ``rolling_high``, the highest close in the last ``window`` bars, and the ``drawdown`` from it."""
    with_high = history.withColumn("rolling_high", rolling_max("close_price", window))
    return with_high.withColumn(
        "drawdown",
        formulas.relative_change(F.col("close_price"), F.col("rolling_high")),
    )


def with_relative_volume(
    history: DataFrame, window: int = settings.VOLUME_WINDOW
) -> DataFrame:
    """Add ``avg_volume`` over the last ``window`` bars, and ``rvol``, the ratio of volume to that average."""
    with_avg_volume = history.withColumn("avg_volume", rolling(F.avg("volume"), window))
    return with_avg_volume.withColumn("rvol", F.try_divide("volume", "avg_volume"))


def gain() -> Column:
    return formulas.positive_change(F.col("close_price"), F.col("prev_close"))


def loss() -> Column:
    return formulas.positive_change(F.col("prev_close"), F.col("close_price"))


def true_range() -> Column:
    return formulas.true_range(
        F.col("high_price"), F.col("low_price"), F.col("prev_close")
    )


def average_true_range(span: int = settings.ATR_WINDOW) -> ExponentialMean:
    return ExponentialMean(true_range(), span_alpha(span))


def with_wilder_rsi(
    history: DataFrame,
    window: int = settings.RSI_WINDOW,
    **other_means: ExponentialMean
) -> DataFrame:
    """Add the screen's Wilder ``rsi``, ``avg_gain`` and ``avg_loss``, computing ``other_means`` in the same pass.

    The averages are seeded with 0 on the first bar rather than the standard simple average of the first bars. The RSI
    is null until ``window`` price changes have been observed.
    """
    smoothed = _with_avg_gain_loss(history, wilder_alpha(window), other_means)
    return smoothed.withColumn("rsi", _rsi_after_warmup(window))


def with_span_rsi(
    history: DataFrame, span: int = settings.RSI_WINDOW, **other_means: ExponentialMean
) -> DataFrame:
    """Like ``with_wilder_rsi``, for the metrics table's span-based RSI, which reacts faster and has no warm-up period."""
    smoothed = _with_avg_gain_loss(history, span_alpha(span), other_means)
    return smoothed.withColumn(
        "rsi", formulas.span_rsi(F.col("avg_gain"), F.col("avg_loss"))
    )


def compute_screen_indicators(
    closes: DataFrame, rules: ScreenRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the ``drawdown`` and ``rsi`` used by the dip screen for every bar."""
    return with_wilder_rsi(
        with_drawdown(with_history_columns(closes), rules.high_window), rules.rsi_window
    )


def compute_dip_profile(bars: DataFrame) -> DataFrame:
    """Compute the screen indicators plus ``rvol``, ``atr`` and ``depth_in_atr``, the drop from the high in ATR multiples."""
    indicators = with_wilder_rsi(
        with_relative_volume(with_drawdown(with_history_columns(bars))),
        atr=average_true_range(),
    )
    drop_from_high = F.col("rolling_high") - F.col("close_price")
    return indicators.withColumn(
        "depth_in_atr", F.when(F.col("atr") > 0, drop_from_high / F.col("atr"))
    )


def extend_screen_indicators(
    state: DataFrame,
    closes: DataFrame,
    rules: ScreenRules = DEFAULT_RULES,
    n_rows: int = 0,
) -> DataFrame:
    """Incrementally compute ``SCREEN_COLUMNS`` for new bars, without reading the full history.

    ``state`` holds those columns for each ticker's last ``rules.high_window - 1`` bars before ``closes``. A ticker with
    no state starts at its first bar. ``n_rows``, the combined row count of both inputs, is used to size the partitions.
    """
    alpha = wilder_alpha(rules.rsi_window)

    def seed_from_state(avg_col: str, change: Column) -> Column:
        """Seed the first new bar from the stored average. Later bars have no stored predecessor and use ``change`` as is."""
        return F.coalesce(earlier(avg_col) * (1 - alpha) + change * alpha, change)

    new_closes = closes.select("ticker", "trade_date", "close_price")
    series = state.select(*SCREEN_COLUMNS).unionByName(
        new_closes, allowMissingColumns=True
    )
    seeded = (
        repartition_by_row_count(series, ["ticker"], n_rows)
        .withColumns(
            {
                "new_no": cumulative_aggregate(F.count_if(F.col("bar_no").isNull())),
                "bars_before": F.coalesce(
                    cumulative_aggregate(F.max("bar_no")), F.lit(0)
                ),
                "prev_close": earlier("close_price"),
            }
        )
        .withColumns(
            {
                "bar_no": (F.col("bars_before") + F.col("new_no")).cast("int"),
                "gain": seed_from_state("avg_gain", gain()),
                "loss": seed_from_state("avg_loss", loss()),
            }
        )
    )
    new_bars = with_drawdown(seeded, rules.high_window).filter(F.col("new_no") > 0)
    smoothed = with_exponential_means(
        new_bars,
        "new_no",
        avg_gain=ExponentialMean(F.col("gain"), alpha),
        avg_loss=ExponentialMean(F.col("loss"), alpha),
    )
    return smoothed.withColumn("rsi", _rsi_after_warmup(rules.rsi_window)).select(
        *SCREEN_COLUMNS
    )


def with_trend(indicators: DataFrame) -> DataFrame:
    """Add the previous bar's drawdown and RSI, the trend direction of each, and their combined ``trend``."""
    # An unchanged close decays both averages by the same factor, so any RSI change on that bar is floating-point error.
    rsi_trend = F.when(
        F.col("close_price") == F.col("prev_close"), formulas.STABLE
    ).otherwise(formulas.trend_direction(F.col("rsi"), F.col("prev_rsi")))
    drawdown_trend = formulas.trend_direction(F.col("drawdown"), F.col("prev_drawdown"))
    return (
        indicators.withColumns(
            {
                "prev_close": earlier("close_price"),
                "prev_drawdown": earlier("drawdown"),
                "prev_rsi": earlier("rsi"),
            }
        )
        .withColumns({"drawdown_trend": drawdown_trend, "rsi_trend": rsi_trend})
        .withColumn(
            "trend",
            formulas.combined_trend_direction(
                F.col("drawdown_trend"), F.col("rsi_trend")
            ),
        )
    )


def resample_weekly(closes: DataFrame) -> DataFrame:
    """Return the bar count, ``last_date`` and last close per ticker and week ending Friday. Weeks without bars are omitted.

    The result is partitioned by ticker, so downstream windows over the weeks need no additional shuffle.
    """
    by_week = closes.repartition("ticker").groupBy(
        "ticker", week_end("trade_date").alias("week_end")
    )
    return by_week.agg(
        F.max("trade_date").alias("last_date"),
        F.count("*").alias("n_bars"),
        F.max_by("close_price", "trade_date").alias("close_price"),
    )


def _with_avg_gain_loss(
    history: DataFrame, alpha: float, other_means: dict[str, ExponentialMean]
) -> DataFrame:
    return with_exponential_means(
        history,
        avg_gain=ExponentialMean(gain(), alpha),
        avg_loss=ExponentialMean(loss(), alpha),
        **other_means
    )


def _rsi_after_warmup(window: int) -> Column:
    return F.when(
        F.col("bar_no") > window,
        formulas.wilder_rsi(F.col("avg_gain"), F.col("avg_loss")),
    )
