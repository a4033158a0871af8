"""Parameter sweeps over dip limits and window lengths. A signal's outcome is its 10-bar forward return."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lowtide.functions.dates import month_start
from lowtide.functions.formulas import is_at_most, relative_change, in_dip, wilder_rsi
from lowtide.functions.windows import earlier, later, rolling_max
from lowtide.operators.bars import CLOSE
from lowtide.operators.indicators import (
    forward_return,
    gain,
    loss,
    with_history_columns,
)
from lowtide.operators.smoothing import (
    ExponentialMean,
    wilder_alpha,
    with_exponential_means,
)
from lowtide.plans.inputs import Inputs
from lowtide.settings import OFFICIAL_LIMITS, OUTCOME_BARS
from lowtide.sources.tables import build_parameter_grid

# Default parameter grids.
DRAWDOWN_LIMITS = (-0.03, -0.05, -0.07, -0.1, -0.15)
RSI_LIMITS = (30.0, 40.0, 50.0, 55.0, 60.0)
HIGH_WINDOWS = (10, 20, 50, 250)
RSI_WINDOWS = (7, 14, 21)

_LIMIT_COLUMNS = ("drawdown_limit", "rsi_limit")


def limit_sweep(
    spark: SparkSession,
    data_dir: str,
    drawdown_limits: Sequence[float] = DRAWDOWN_LIMITS,
    rsi_limits: Sequence[float] = RSI_LIMITS,
) -> DataFrame:
    """Compute signal counts and outcomes over the full history for each pair of drawdown and RSI limits."""
    outcomes_df = (
        Inputs(spark, data_dir).indicators().withColumn("outcome", forward_return())
    )
    aggregates = {"n_signals": F.count("*"), **_outcome_aggregates(F.col("outcome"))}
    by_bucket = (
        outcomes_df.filter(in_dip(max(drawdown_limits), max(rsi_limits)))
        .groupBy("ticker", *_bucket_by_tightest_limits(drawdown_limits, rsi_limits))
        .agg(*_alias_columns(aggregates))
    )
    by_ticker = (
        _explode_limit_pairs(by_bucket, drawdown_limits, rsi_limits)
        .groupBy("ticker", *_LIMIT_COLUMNS)
        .agg(*_sum_columns(aggregates))
    )
    totals = by_ticker.groupBy(*_LIMIT_COLUMNS).agg(
        *_sum_columns(aggregates), F.count("*").alias("n_tickers")
    )
    grid = build_parameter_grid(
        spark, drawdown_limit=drawdown_limits, rsi_limit=rsi_limits
    )
    grid_totals = grid.join(totals, list(_LIMIT_COLUMNS), "left").fillna(0)
    return grid_totals.select(
        *_LIMIT_COLUMNS, "n_signals", "n_tickers", *_outcome_summary()
    )


def window_sweep(
    spark: SparkSession,
    data_dir: str,
    high_windows: Sequence[int] = HIGH_WINDOWS,
    rsi_windows: Sequence[int] = RSI_WINDOWS,
) -> DataFrame:
    """Compute signal counts and outcomes for each pair of rolling-high and RSI windows, using the official limits."""

    def check_drawdown(window: int) -> Column:
        meets_limit = is_at_most(
            relative_change(F.col("close_price"), F.col(f"high_{window}")),
            OFFICIAL_LIMITS.drawdown,
        )
        return F.struct(
            F.lit(window).alias("high_window"), meets_limit.alias("meets_drawdown")
        )

    def check_rsi(window: int) -> Column:
        meets_limit = is_at_most(
            wilder_rsi(F.col(f"gain_{window}"), F.col(f"loss_{window}")),
            OFFICIAL_LIMITS.rsi,
        )
        return F.struct(
            F.lit(window).alias("rsi_window"), meets_limit.alias("meets_rsi")
        )

    rolling_highs = {
        f"high_{window}": rolling_max("close_price", window) for window in high_windows
    }
    price_changes = [("gain", gain()), ("loss", loss())]
    means = {
        f"{name}_{window}": ExponentialMean(change, wilder_alpha(window))
        for window in rsi_windows
        for name, change in price_changes
    }
    history = with_history_columns(Inputs(spark, data_dir).series(CLOSE)).withColumns(
        {"outcome": forward_return(), **rolling_highs}
    )

    window_cols = ["high_window", "rsi_window"]
    is_signal = F.col("meets_drawdown") & F.col("meets_rsi")
    counts = {"n_screened": F.count("*"), "n_signals": F.count_if(is_signal)}
    totals = (
        with_exponential_means(history, **means)
        .withColumn("by_rsi_window", F.array(*map(check_rsi, rsi_windows)))
        .select(
            "bar_no",
            "outcome",
            "by_rsi_window",
            F.inline(F.array(*map(check_drawdown, high_windows))),
        )
        .select("*", F.inline_outer("by_rsi_window"))
        .filter(F.col("bar_no") > F.greatest(*window_cols))
        .groupBy(*window_cols)
        .agg(
            *_alias_columns(
                counts | _outcome_aggregates(F.when(is_signal, F.col("outcome")))
            )
        )
    )
    grid = build_parameter_grid(spark, high_window=high_windows, rsi_window=rsi_windows)
    return (
        grid.join(totals, window_cols, "left")
        .fillna(0)
        .select(*window_cols, *counts, *_outcome_summary())
    )


def walk_forward_limits(
    spark: SparkSession,
    data_dir: str,
    drawdown_limits: Sequence[float] = DRAWDOWN_LIMITS,
    rsi_limits: Sequence[float] = RSI_LIMITS,
    min_evidence: int = 10,
) -> DataFrame:
    """Select each ticker's best limits per month from its prior history, and count the out-of-sample signals.

    To avoid look-ahead bias, a signal enters the training data only in the month after its outcome is known. All
    aggregations and windows are keyed by ticker, so no shuffle is needed after the indicators are computed.
    """

    def build_event(
        day: Column,
        bucket_cols: Sequence[Column],
        n_signals: int = 0,
        outcome: Column | None = None,
    ) -> Column:
        metric_cols = F.lit(n_signals).alias("n_signals"), F.lit(outcome).cast(
            "double"
        ).alias("outcome")
        return F.struct(
            month_start(day).alias("month_start"), *bucket_cols, *metric_cols
        )

    day = F.col("trade_date")
    bucket_cols = _bucket_by_tightest_limits(drawdown_limits, rsi_limits)
    tightest_bucket = F.lit(float(min(drawdown_limits))).alias("drawdown"), F.lit(
        float(min(rsi_limits))
    ).alias("rsi")
    is_signal = in_dip(max(drawdown_limits), max(rsi_limits))
    events = F.array(
        F.when(is_signal, build_event(day, bucket_cols, n_signals=1)),
        F.when(
            is_signal,
            build_event(F.col("judged_on"), bucket_cols, outcome=F.col("outcome")),
        ),
        # A placeholder event gives every limit pair a row in each month that has bars, even if it has no signals.
        F.when(F.col("opens_month"), build_event(day, tightest_bucket)),
    )
    aggregates = {
        "n_signals": F.sum("n_signals"),
        "n_judged": F.count("outcome"),
        "total_return": F.sum("outcome"),
    }
    by_bucket = (
        Inputs(spark, data_dir)
        .indicators()
        .withColumns(
            {
                "outcome": forward_return(),
                "judged_on": later(day, OUTCOME_BARS),
                "opens_month": ~month_start(day).eqNullSafe(month_start(earlier(day))),
            }
        )
        .select("ticker", F.inline(events))
        .filter(F.col("month_start").isNotNull())
        .groupBy("ticker", "month_start", "drawdown", "rsi")
        .agg(*_alias_columns(aggregates))
    )

    train_window = (
        Window.partitionBy("ticker", *_LIMIT_COLUMNS)
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate = F.struct(
        (-F.col("train_return")).alias("shortfall"),
        *_LIMIT_COLUMNS,
        "n_train",
        "train_return",
        "n_signals",
    )
    return (
        _explode_limit_pairs(by_bucket, drawdown_limits, rsi_limits)
        .groupBy("ticker", *_LIMIT_COLUMNS, "month_start")
        .agg(*_sum_columns(aggregates))
        .withColumns(
            {
                "n_train": F.sum("n_judged").over(train_window),
                "train_total": F.sum("total_return").over(train_window),
            }
        )
        .filter(F.col("n_train") >= min_evidence)
        .withColumn("train_return", F.round(F.col("train_total") / F.col("n_train"), 8))
        .groupBy("ticker", "month_start")
        .agg(F.min(candidate).alias("choice"))
        .select("ticker", "month_start", "choice.*")
        .drop("shortfall")
    )


def _bucket_by_tightest_limits(
    drawdown_limits: Sequence[float], rsi_limits: Sequence[float]
) -> list[Column]:
    """Return columns that round a bar's drawdown and RSI up to the tightest limit each one meets.

    Bars in the same bucket meet the same limit pairs, so they can be pre-aggregated before exploding by pair.
    """
    return [
        F.coalesce(
            *(F.when(F.col(name) <= limit, float(limit)) for limit in sorted(limits))
        ).alias(name)
        for name, limits in (("drawdown", drawdown_limits), ("rsi", rsi_limits))
    ]


def _explode_limit_pairs(
    buckets_df: DataFrame, drawdown_limits: Sequence[float], rsi_limits: Sequence[float]
) -> DataFrame:
    return (
        buckets_df.withColumn("drawdown_limit", F.explode(F.lit(list(drawdown_limits))))
        .filter(F.col("drawdown") <= F.col("drawdown_limit"))
        .withColumn("rsi_limit", F.explode(F.lit(list(rsi_limits))))
        .filter(F.col("rsi") <= F.col("rsi_limit"))
    )


def _outcome_aggregates(outcome: Column) -> dict[str, Column]:
    return {
        "n_judged": F.count(outcome),
        "total_return": F.sum(outcome),
        "n_wins": F.count_if(outcome > 0),
    }


def _outcome_summary() -> list[Column]:
    ratios = {
        "mean_return": F.try_divide("total_return", "n_judged"),
        "win_share": F.try_divide("n_wins", "n_judged"),
    }
    return [F.col("n_judged"), *_alias_columns(ratios)]


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _sum_columns(aggregates: dict[str, Column]) -> list[Column]:
    return [F.sum(name).alias(name) for name in aggregates]
