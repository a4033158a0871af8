"""Market-wide signals, independent of portfolio ticker lists."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lowtide.functions.formulas import is_at_most, in_dip, is_screenable
from lowtide.functions.validity import REQUIRED_VALUE_COLUMNS
from lowtide.functions.windows import earlier, rolling_apply
from lowtide.operators import bars, indicators, sectors
from lowtide.operators.bars import BAR_KEY
from lowtide.operators.hindsight import restatements
from lowtide.operators.splits import has_split_in_window
from lowtide.plans.inputs import Inputs
from lowtide.session import checkpointed
from lowtide.settings import (
    HIGH_WINDOW,
    OFFICIAL_LIMITS,
    DEFAULT_RULES,
    SECTOR_FUND,
    WATCHLIST_LIMITS,
    ScreenRules,
)
from lowtide.sources.tables import build_parameter_grid


def dip_signals(
    spark: SparkSession,
    data_dir: str,
    rules: ScreenRules = DEFAULT_RULES,
    price_store: str | None = None,
) -> DataFrame:
    """Return watchlist entries for all tickers and dates, flagging those that are official dip signals."""
    return Inputs(spark, data_dir, rules=rules, price_store=price_store).signals()


def deepest_dips(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Rank the ``count`` deepest official dips per day. Each task applies the top-N limit before the shuffle."""
    rank_window = Window.partitionBy("trade_date").orderBy(
        "drawdown", "price", "ticker"
    )
    official_df = Inputs(spark, data_dir).signals().filter("is_official")
    ranked_df = official_df.withColumn("dip_rank", F.row_number().over(rank_window))
    top_df = ranked_df.filter(F.col("dip_rank") <= count)
    return top_df.select("trade_date", "dip_rank", "ticker", "price", "rsi", "drawdown")


def market_breadth(
    spark: SparkSession, data_dir: str, default_fund: str = SECTOR_FUND
) -> DataFrame:
    """Compute the share of tracked tickers in a dip per day and sector, along with the day's overall share."""
    inputs = Inputs(spark, data_dir)
    tracked_tickers = sectors.get_tracked_entries(
        inputs.table("tracked_tickers"), default_fund
    )
    screened_df = (
        inputs.indicators().filter(is_screenable()).join(tracked_tickers, "ticker")
    )
    by_sector = checkpointed(
        screened_df.groupBy("trade_date", "sector_ticker").agg(
            F.count("*").alias("n_screened"),
            F.count_if(in_dip(*WATCHLIST_LIMITS)).alias("n_watchlist"),
            F.count_if(in_dip(*OFFICIAL_LIMITS)).alias("n_signals"),
        )
    )
    by_day = by_sector.groupBy("trade_date").agg(
        (F.sum("n_signals") / F.sum("n_screened")).alias("overall_share")
    )
    sector_breadth = by_sector.withColumn(
        "signal_share", F.col("n_signals") / F.col("n_screened")
    )
    return sector_breadth.join(F.broadcast(by_day), "trade_date")


def signal_context(
    spark: SparkSession, data_dir: str, default_fund: str = SECTOR_FUND
) -> DataFrame:
    """Enrich official signals with volume, volatility and sector data to separate isolated from sector-wide dips."""
    inputs = Inputs(spark, data_dir)
    tracked_tickers = sectors.get_tracked_entries(
        inputs.table("tracked_tickers"), default_fund
    )
    dips = indicators.compute_dip_profile(inputs.series(REQUIRED_VALUE_COLUMNS)).filter(
        in_dip(*OFFICIAL_LIMITS)
    )
    signals = checkpointed(
        dips.join(tracked_tickers, "ticker", "left")
        .select(
            *BAR_KEY,
            "drawdown",
            F.col("rvol").alias("rvol_20"),
            "depth_in_atr",
            "sector_ticker"
        )
        .fillna({"sector_ticker": default_fund})
    )
    funds = sectors.get_distinct_funds(tracked_tickers).union(
        build_parameter_grid(spark, ticker=[default_fund])
    )
    fund_history = indicators.with_history_columns(
        inputs.closes().join(funds, "ticker", "left_semi")
    )
    fund_drawdowns = indicators.with_drawdown(fund_history).select(
        *BAR_KEY, F.col("drawdown").alias("sector_drawdown")
    )
    is_sector_wide = is_at_most(
        F.col("sector_drawdown"), OFFICIAL_LIMITS.drawdown
    ).alias("is_sector_wide")
    return sectors.join_sector_funds(signals, fund_drawdowns).select(
        *signals.columns, "sector_drawdown", is_sector_wide
    )


def suspect_signals(
    spark: SparkSession,
    data_dir: str,
    spike_ratio: float = 1.25,
    longest_window_days: int = 45,
    with_archive: bool = False,
) -> DataFrame:
    """Return official signals that may be caused by data quality issues and should be reviewed before buying.

    Prices are unadjusted, so a split within the window looks like a crash. A single erroneous close can also set the
    rolling high, a trading gap can leave the high months out of date, and a zero-volume price is not tradable.
    """
    second_highest_close = rolling_apply(
        "close_price", HIGH_WINDOW, lambda closes: F.sort_array(closes, asc=False)[1]
    )
    quality_flags = {
        "has_split": has_split_in_window(),
        "high_is_spike": F.col("rolling_high") > second_highest_close * spike_ratio,
        "spans_pause": F.datediff("trade_date", earlier("trade_date", HIGH_WINDOW - 1))
        > longest_window_days,
        "is_untraded": F.col("volume") == 0,
    }
    inputs = Inputs(spark, data_dir)
    raw_bars = inputs.deliveries_with_archive() if with_archive else inputs.deliveries()
    flagged_df = indicators.compute_screen_indicators(
        bars.deduplicate(raw_bars, ("close_price", "volume"))
    ).withColumns(quality_flags)
    suspect_df = flagged_df.filter(
        in_dip(*OFFICIAL_LIMITS) & F.greatest(*quality_flags)
    )
    return suspect_df.select(
        *BAR_KEY, F.col("close_price").alias("price"), "drawdown", *quality_flags
    )


def restated_signals(
    spark: SparkSession, data_dir: str, rules: ScreenRules = DEFAULT_RULES
) -> DataFrame:
    """Find signals that were added or removed by late-arriving or corrected prices after the day they were actionable."""
    return restatements(Inputs(spark, data_dir).deliveries(), rules)
