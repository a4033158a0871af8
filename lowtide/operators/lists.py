"""Build portfolio ticker lists and join them to the signals of each run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.functions.dates import (
    day_of_month_bitmask,
    is_weekday,
    month_start,
    week_start,
)
from lowtide.operators.ordering import with_list_rank
from lowtide.operators.skew import find_hot_keys, salted_join

# A (ticker, day) pair is sorted at most once, so several pairs use as much memory as one row in a chain of windows.
_LISTED_DAYS_PER_ROW = 4


def listings(universe: DataFrame) -> DataFrame:
    """Deduplicate the universe by portfolio and ticker, keeping the first ``list_position``."""
    return universe.groupBy("portfolio_id", "ticker").agg(
        F.min("list_position").alias("list_position")
    )


def build_fetch_lists(universe: DataFrame, shared_tickers: Sequence[str]) -> DataFrame:
    """Return the distinct tickers each portfolio needs prices for: its own plus ``shared_tickers``."""
    shared_ticker = F.explode(F.lit(list(shared_tickers)).cast("array<string>")).alias(
        "ticker"
    )
    shared_df = (
        universe.select("portfolio_id").distinct().select("portfolio_id", shared_ticker)
    )
    return universe.select("portfolio_id", "ticker").union(shared_df).distinct()


def join_portfolio_periods(
    df: DataFrame, listings_df: DataFrame, periods: DataFrame, n_rows: int = 0
) -> DataFrame:
    """Join each portfolio and ``period`` in ``periods`` to the rows of ``df`` for that period and its listed tickers.

    Both joins fan out, so their tasks are sized by ``n_rows``, which scales with the ticker-days of all portfolios.
    """
    ticker_periods = salted_join(
        listings_df, periods, ["portfolio_id"], "ticker", n_rows=n_rows
    )
    hot_keys = find_hot_keys(listings_df, ["ticker"])
    return salted_join(
        ticker_periods,
        df,
        ["ticker", "period"],
        "portfolio_id",
        hot=hot_keys,
        n_rows=n_rows,
    )


def estimate_run_rows(listings_df: DataFrame, runs: DataFrame) -> int:
    """Estimate the row count used to size the tasks that compute or sort the result of ``join_portfolio_runs``."""
    return _estimate_period_rows(
        listings_df, _build_run_day_masks(runs), F.bit_count("run_days")
    )


def join_portfolio_runs(
    df: DataFrame, listings_df: DataFrame, runs: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Join each run to the rows of ``df``, such as signals, for its portfolio's tickers on its ``run_date``.

    ``runs`` may contain duplicates. Each month's run dates are encoded as a bitmask, so listings are joined to months
    rather than to twenty times as many days. Pass ``n_rows`` if ``estimate_run_rows`` has already been computed.
    """
    n_rows = estimate_run_rows(listings_df, runs) if n_rows is None else n_rows
    by_month = df.withColumn("period", month_start("trade_date"))
    joined = join_portfolio_periods(
        by_month, listings_df, _build_run_day_masks(runs), n_rows
    )
    run_day_rows = joined.filter(
        F.col("run_days").bitwiseAND(day_of_month_bitmask("trade_date")) != 0
    )
    return run_day_rows.drop("period", "run_days").withColumnRenamed(
        "trade_date", "run_date"
    )


def build_week_to_date_log(
    signals: DataFrame,
    listings_df: DataFrame,
    runs: DataFrame,
    today_only: bool = False,
) -> DataFrame:
    """Return each run's weekday signals for its listed tickers from Monday to the run date, numbered by ``entry_no``.

    Each run's log is a prefix of its week's log, so a week is ranked once and then exploded to its runs. With
    ``today_only``, a log contains only the signals of the run date.
    """
    to_period = F.col if today_only else week_start
    periods = runs.groupBy("portfolio_id", to_period("run_date").alias("period")).agg(
        F.collect_set("run_date").alias("run_dates")
    )
    weekday_signals = signals.filter(is_weekday("trade_date")).withColumn(
        "period", to_period("trade_date")
    )
    joined = join_portfolio_periods(
        weekday_signals,
        listings_df,
        periods,
        _estimate_period_rows(listings_df, periods, F.lit(1 if today_only else 5)),
    )
    return (
        with_list_rank(
            joined,
            listings_df,
            ["trade_date", "list_position"],
            "entry_no",
            within=["period"],
        )
        .withColumn("run_date", F.explode("run_dates"))
        .filter(F.col("trade_date") <= F.col("run_date"))
        .drop("period", "run_dates")
        .withColumnRenamed("trade_date", "signal_date")
    )


def collect_in_list_order(value: Column, *sort_keys: Column) -> Column:
    """Collect the non-null values into an array, ordered by ``sort_keys`` and then ``list_position``.

    The array grows with the ticker list, so use this only for reports that need a single record per portfolio.
    """
    entry = F.when(
        value.isNotNull(), F.struct(*sort_keys, "list_position", value.alias("value"))
    )
    return F.sort_array(F.collect_list(entry))["value"]


def _build_run_day_masks(runs: DataFrame) -> DataFrame:
    by_month = runs.groupBy("portfolio_id", month_start("run_date").alias("period"))
    return by_month.agg(F.bit_or(day_of_month_bitmask("run_date")).alias("run_days"))


def _estimate_period_rows(
    listings_df: DataFrame, periods: DataFrame, n_days: Column
) -> int:
    """Count the (ticker, day) pairs of all portfolios and convert them to a row count with equivalent memory use."""
    list_sizes = listings_df.groupBy("portfolio_id").agg(F.count("*").alias("n_listed"))
    day_counts = periods.groupBy("portfolio_id").agg(F.sum(n_days).alias("n_days"))
    n_pairs = (
        list_sizes.join(day_counts, "portfolio_id")
        .agg(F.sum(F.col("n_listed") * F.col("n_days")))
        .first()[0]
        or 0
    )
    return n_pairs // _LISTED_DAYS_PER_ROW
