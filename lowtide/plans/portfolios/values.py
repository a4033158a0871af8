"""Current and historical portfolio valuation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lowtide.functions.formulas import in_dip
from lowtide.operators.bars import summarize_histories
from lowtide.operators.sessions import forward_fill_sessions, with_session_counts
from lowtide.operators.skew import join_by_portfolio, join_by_ticker, join_series
from lowtide.operators.valuation import position_value
from lowtide.plans.inputs import Inputs
from lowtide.session import checkpointed
from lowtide.settings import DEFAULT_DAY, HIGH_WINDOW, OFFICIAL_LIMITS


def position_values(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Value each position at its latest close and compute its weight in the portfolio's gross value."""
    inputs = Inputs(spark, data_dir, through=day)
    latest_closes = inputs.latest_closes().withColumnRenamed("trade_date", "price_date")
    valued_positions = checkpointed(
        join_by_ticker(inputs.positions(), latest_closes, "left").select(
            "portfolio_id",
            "ticker",
            "shares",
            "price_date",
            "close_price",
            position_value().alias("position_value"),
        )
    )
    gross_values = valued_positions.groupBy("portfolio_id").agg(
        F.sum(F.abs("position_value")).alias("gross_value")
    )
    weight = F.try_divide("position_value", "gross_value")
    return join_by_portfolio(valued_positions, gross_values).select(
        *valued_positions.columns, weight.alias("weight")
    )


def portfolio_daily_value(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Compute each portfolio's daily value and number of priced positions, using current share counts.

    Positions with no bar on a day are excluded from its total, so a drop in ``n_priced`` explains a sudden drop in value.
    """
    inputs = Inputs(spark, data_dir, since=since)
    positions = inputs.positions()
    return (
        join_series(positions, inputs.closes())
        .groupBy("portfolio_id", "trade_date")
        .agg(
            F.sum(position_value()).alias("total_value"), F.count("*").alias("n_priced")
        )
        .join(
            positions.groupBy("portfolio_id").agg(F.count("*").alias("n_positions")),
            "portfolio_id",
        )
    )


def dip_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's daily long exposure to tickers with an official dip signal."""
    inputs = Inputs(spark, data_dir)
    flagged = inputs.indicators().select(
        "ticker", "trade_date", "close_price", in_dip(*OFFICIAL_LIMITS).alias("in_dip")
    )
    return (
        join_series(inputs.positions().filter(F.col("shares") > 0), flagged)
        .groupBy("portfolio_id", "trade_date")
        .agg(
            F.sum(position_value()).alias("long_value"),
            F.sum(F.when(F.col("in_dip"), position_value()).otherwise(0.0)).alias(
                "dip_value"
            ),
            F.count_if("in_dip").alias("n_dipping"),
        )
        .withColumn("dip_share", F.try_divide("dip_value", "long_value"))
    )


def portfolio_drawdown(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Compute each portfolio's value relative to its rolling 20-session high.

    Closes are forward-filled, and a portfolio's series starts only once all of its priced positions have a close.
    This prevents missing bars and newly listed tickers from appearing as changes in value.
    """
    inputs = Inputs(spark, data_dir, through=day)
    closes = inputs.closes()
    calendar = checkpointed(inputs.calendar().filter(F.col("session_date") <= day))
    first_bars = checkpointed(
        summarize_histories(closes).select(
            "ticker", F.col("first_date").alias("trade_date")
        )
    )
    priced_positions = checkpointed(
        join_by_ticker(inputs.positions(), with_session_counts(first_bars, calendar))
    )
    start_sessions = priced_positions.groupBy("portfolio_id").agg(
        (F.max("sessions_before") + 1).alias("first_session_no")
    )
    values = (
        join_series(
            join_by_portfolio(priced_positions, start_sessions),
            forward_fill_sessions(closes, calendar),
        )
        .filter(F.col("session_no") >= F.col("first_session_no"))
        .groupBy("portfolio_id", "session_no")
        .agg(
            F.sum(position_value()).alias("carried_value"),
            F.count_if("is_stale").alias("n_stale"),
        )
    )
    portfolio_window = Window.partitionBy("portfolio_id").orderBy("session_no")
    rolling_high = F.max("carried_value").over(
        portfolio_window.rowsBetween(1 - HIGH_WINDOW, 0)
    )
    return (
        values.withColumn(
            "high_20",
            F.when(F.row_number().over(portfolio_window) >= HIGH_WINDOW, rolling_high),
        )
        .withColumn(
            "ratio_to_high",
            F.when(F.col("high_20") > 0, F.col("carried_value") / F.col("high_20")),
        )
        .join(F.broadcast(calendar), "session_no")
        .select(
            "portfolio_id",
            "session_date",
            "carried_value",
            "n_stale",
            "high_20",
            "ratio_to_high",
        )
    )
