"""Portfolio valuation. Holdings have no history, so current share counts are applied to every date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowtide.functions.formulas import relative_change, rebase_to_100
from lowtide.functions.validity import is_finite
from lowtide.functions.windows import earlier
from lowtide.operators.bars import get_latest_bars
from lowtide.operators.indicators import resample_weekly
from lowtide.operators.skew import join_by_ticker, join_series
from lowtide.settings import COMPARISON_WEEKS, PERFORMANCE_BARS


def positions(holdings_df: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate ``shares`` and ``n_lots`` per portfolio and ticker, ignoring rows without a ticker or finite shares."""
    valid_df = holdings_df.filter(
        F.col("ticker").isNotNull() & is_finite(F.col("shares"))
    )
    return valid_df.groupBy("portfolio_id", "ticker", *extra_group_cols).agg(
        F.sum("shares").alias("shares"), F.count("*").alias("n_lots")
    )


def position_value() -> Column:
    return F.col("shares") * F.col("close_price")


def with_recent_change(
    closes_df: DataFrame, n_bars: int = PERFORMANCE_BARS
) -> DataFrame:
    """Add ``start_price``, the first of the trailing ``n_bars`` closes, and the percent change since, ``change_pct``."""
    lagged_df = closes_df.withColumn("start_price", earlier("close_price", n_bars - 1))
    return lagged_df.withColumn(
        "change_pct", relative_change(F.col("close_price"), F.col("start_price")) * 100
    )


def get_latest_changes(closes_df: DataFrame) -> DataFrame:
    """Return each ticker's latest bar, dropping those with a null ``change_pct``."""
    changes_df = with_recent_change(get_latest_bars(closes_df, PERFORMANCE_BARS))
    return changes_df.filter((F.col("recency") == 1) & F.col("change_pct").isNotNull())


def compare_to_benchmark(
    positions_df: DataFrame,
    closes_df: DataFrame,
    benchmark_df: DataFrame,
    n_weeks: int = COMPARISON_WEEKS,
) -> DataFrame:
    """Return each portfolio's value and the benchmark close for their latest common weeks, raw and rebased to 100.

    A week is valued on the portfolio's last priced day in that week, and positions without a bar on that day
    contribute zero. ``weeks_back`` ranks the benchmark's own weeks, latest first.

    Only a ticker's last bar of the week can fall on that day, and only its own latest common weeks can be among the
    portfolio's. Each position is therefore joined to at most ``n_weeks`` rows instead of the full daily history.
    """
    benchmark_weeks_df = _get_weekly_benchmark_closes(benchmark_df)
    ticker_weeks_df = (
        resample_weekly(closes_df)
        .join(F.broadcast(benchmark_weeks_df), "week_end")
        .withColumn("place", _week_recency_rank("ticker"))
        .filter(F.col("place") <= n_weeks)
    )
    common_weeks_df = (
        _compute_weekly_values(
            join_by_ticker(positions_df, ticker_weeks_df), benchmark_weeks_df.columns
        )
        .withColumn("place", _week_recency_rank("portfolio_id"))
        .filter(F.col("place") <= n_weeks)
    )

    def rebase(value_col: str) -> Column:
        return rebase_to_100(
            F.col(value_col),
            F.min_by(value_col, "week_end").over(Window.partitionBy("portfolio_id")),
        )

    return common_weeks_df.select(
        "portfolio_id",
        "week_end",
        "portfolio_value",
        "benchmark_close",
        rebase("portfolio_value").alias("portfolio_index"),
        rebase("benchmark_close").alias("benchmark_index"),
        "weeks_back",
    )


def compare_to_benchmark_as_of(
    reports_df: DataFrame,
    positions_df: DataFrame,
    closes_df: DataFrame,
    benchmark_df: DataFrame,
    n_weeks: int = COMPARISON_WEEKS,
) -> DataFrame:
    """Compute a point-in-time ``compare_to_benchmark`` for each portfolio and Friday ``run_date`` in ``reports_df``.

    A week is complete by its Friday, so it is valued once and reused across reports. Each report slices its weeks from
    a per-portfolio array whose size is bounded by the calendar.
    """
    ticker_weeks_df = resample_weekly(closes_df).select(
        "ticker", "week_end", "last_date", "close_price"
    )
    week_struct = F.struct("week_end", "portfolio_value", "benchmark_close")
    histories_df = (
        _compute_weekly_values(join_series(positions_df, ticker_weeks_df), ["week_end"])
        .join(F.broadcast(_get_weekly_benchmark_closes(benchmark_df)), "week_end")
        .groupBy("portfolio_id")
        .agg(F.sort_array(F.collect_list(week_struct), asc=False).alias("latest_first"))
    )
    recent_weeks = F.slice(
        F.filter("latest_first", lambda week: week["week_end"] <= F.col("run_date")),
        1,
        n_weeks,
    )
    return (
        reports_df.join(histories_df, "portfolio_id")
        .withColumn("kept", recent_weeks)
        .select(
            "portfolio_id",
            "run_date",
            F.try_element_at("kept", F.lit(-1)).alias("first"),
            F.inline_outer("kept"),
        )
        .filter(F.col("week_end").isNotNull())
        .withColumn(
            "portfolio_index",
            rebase_to_100(F.col("portfolio_value"), F.col("first.portfolio_value")),
        )
        .withColumn(
            "benchmark_index",
            rebase_to_100(F.col("benchmark_close"), F.col("first.benchmark_close")),
        )
        .drop("first")
    )


def _get_weekly_benchmark_closes(benchmark_df: DataFrame) -> DataFrame:
    return resample_weekly(benchmark_df).select(
        "week_end",
        F.col("close_price").alias("benchmark_close"),
        _week_recency_rank("ticker").alias("weeks_back"),
    )


def _compute_weekly_values(
    position_weeks_df: DataFrame, week_cols: list[str]
) -> DataFrame:
    """Compute each week's ``portfolio_value`` from the positions with a bar on the portfolio's last priced day."""
    return (
        position_weeks_df.groupBy("portfolio_id", *week_cols, "last_date")
        .agg(F.sum(position_value()).alias("day_value"))
        .repartition("portfolio_id")
        .groupBy("portfolio_id", *week_cols)
        .agg(F.max_by("day_value", "last_date").alias("portfolio_value"))
    )


def _week_recency_rank(partition_col: str) -> Column:
    return F.row_number().over(
        Window.partitionBy(partition_col).orderBy(F.desc("week_end"))
    )
