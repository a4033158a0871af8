"""Detect dip episodes (runs of consecutive bars in a dip) and their recoveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.functions.formulas import in_dip
from lowtide.functions.windows import by_ticker
from lowtide.operators.indicators import is_in_last_bars
from lowtide.settings import OFFICIAL_LIMITS, DipLimits


def find_streaks(
    indicators: DataFrame, condition: Column, *aggregates: Column
) -> DataFrame:
    """Return one row per maximal run of a ticker's consecutive bars matching ``condition``. Days without a bar are ignored.

    The output has ``start_date``, ``end_date``, ``n_bars``, ``is_open`` (the run includes the ticker's latest bar) and
    any extra ``aggregates``. Uses the gaps-and-islands technique: the difference between ``bar_no`` and the row number
    among matching bars is constant within a run, so it identifies the run.
    """
    matching_bars = indicators.filter(condition).withColumn(
        "streak", F.col("bar_no") - F.row_number().over(by_ticker())
    )
    streaks = matching_bars.groupBy("ticker", "streak").agg(
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.count("*").alias("n_bars"),
        *aggregates,
        F.bool_or(is_in_last_bars(1)).alias("is_open"),
    )
    return streaks.drop("streak")


def find_recoveries(
    indicators: DataFrame, limits: DipLimits = OFFICIAL_LIMITS
) -> DataFrame:
    """For each dip start, find the first later bar that recovers to the rolling high, and the lowest close until then.

    Each ticker's closes are searched as one array, bounded by the number of days, to avoid joining every dip to every
    later bar. Dip starts are also filtered from an array, because a window would sort each task's bars again.
    """

    def is_dip_start(bar: Column, index: Column) -> Column:
        return ~F.get("in_dips", index - 1)["bar_no"].eqNullSafe(bar["bar_no"] - 1)

    start_candidate = F.struct(
        "bar_no",
        F.col("trade_date").alias("start_date"),
        F.col("rolling_high").alias("target_price"),
    )
    series = indicators.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("trade_date", "close_price"))).alias(
            "bars"
        ),
        F.sort_array(F.collect_list(F.when(in_dip(*limits), start_candidate))).alias(
            "in_dips"
        ),
    )

    bar_no = F.col("bar_no")
    bars_to_recover = F.col("bars_to_recover")
    n_closes = F.size("closes")
    recovery_flags = F.transform(
        F.slice("closes", bar_no + 1, n_closes),
        lambda close: close >= F.col("target_price"),
    )
    return (
        series.withColumns(
            {"dates": F.col("bars.trade_date"), "closes": F.col("bars.close_price")}
        )
        .select(
            "ticker", "dates", "closes", F.inline(F.filter("in_dips", is_dip_start))
        )
        .withColumn(
            "bars_to_recover",
            F.nullif(F.array_position(recovery_flags, True), F.lit(0)),
        )
        .select(
            "ticker",
            "start_date",
            "target_price",
            F.element_at("dates", (bar_no + bars_to_recover).cast("int")).alias(
                "recovery_date"
            ),
            "bars_to_recover",
            F.array_min(
                F.slice(
                    "closes",
                    bar_no,
                    F.coalesce(bars_to_recover + 1, n_closes).cast("int"),
                )
            ).alias("lowest_close"),
        )
    )
