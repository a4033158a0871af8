"""Jobs that measure the recent performance of listed tickers and portfolios."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.operators.ordering import with_list_rank, with_running_total
from lowtide.operators.skew import join_by_ticker, salted_join
from lowtide.operators.valuation import compare_to_benchmark, get_latest_changes
from lowtide.plans.inputs import Inputs
from lowtide.session import checkpointed
from lowtide.settings import BENCHMARK, COMPARISON_WEEKS, DEFAULT_DAY
from lowtide.sources.store import publish


def performance_ranking(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Rank each portfolio's listed tickers by percent change over their latest five bars."""
    inputs = Inputs(spark, data_dir, through=day)
    changes_df = get_latest_changes(inputs.closes())
    listings_df = inputs.listings()
    order_by = [F.desc("change_pct"), "list_position"]
    return with_list_rank(
        join_by_ticker(listings_df, changes_df),
        listings_df,
        order_by,
        "performance_rank",
    ).select(
        "portfolio_id",
        "ticker",
        "start_price",
        F.col("close_price").alias("end_price"),
        "change_pct",
        "performance_rank",
        (F.col("change_pct") > 0).alias("is_gain"),
    )


def benchmark_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    benchmark: str = BENCHMARK,
    weeks: int = COMPARISON_WEEKS,
    day: date | None = None,
) -> DataFrame:
    """Compare each portfolio's weekly value with the benchmark over their latest common weeks, both rebased to 100.

    Publishes the series for the weekly report's chart as ``comparison``. If ``day`` is set, later bars are excluded.
    """
    comparison_df = _build_benchmark_comparison(
        Inputs(spark, data_dir, through=day), benchmark, weeks
    ).drop("weeks_back")
    return publish(spark, output, comparison=comparison_df).read("comparison")


def portfolio_leaderboard(
    spark: SparkSession,
    data_dir: str,
    benchmark: str = BENCHMARK,
    weeks: int = COMPARISON_WEEKS,
) -> DataFrame:
    """Rank portfolios by excess return over the benchmark. Ties share a rank.

    To keep results comparable, a portfolio is eligible only if it has a value in each of the benchmark's latest weeks
    and a positive value in the first.
    """
    is_first_week = F.col("weeks_back") == weeks
    starts_positive = F.bool_or(
        is_first_week & (F.least("portfolio_value", "benchmark_close") > 0)
    )
    results_df = checkpointed(
        _build_benchmark_comparison(Inputs(spark, data_dir), benchmark, weeks)
        .groupBy("portfolio_id")
        .agg(
            F.max_by("portfolio_index", "week_end").alias("portfolio_index"),
            F.max_by("benchmark_index", "week_end").alias("benchmark_index"),
            (
                (F.count_if(F.col("weeks_back") <= weeks) == weeks) & starts_positive
            ).alias("takes_part"),
        )
        .filter("takes_part")
        .drop("takes_part")
        .withColumn(
            "excess_points",
            F.round(F.col("portfolio_index") - F.col("benchmark_index"), 4),
        )
    )
    tie_counts_df = results_df.groupBy("excess_points").agg(
        F.count("*").alias("n_tied")
    )
    ranks_df = with_running_total(
        tie_counts_df, [], [F.desc("excess_points")], F.col("n_tied"), "n_through"
    )
    rank = F.col("n_through") - F.col("n_tied") + 1
    return salted_join(results_df, ranks_df, ["excess_points"], "portfolio_id").select(
        *results_df.columns,
        rank.alias("leader_rank"),
        (rank / results_df.agg(F.count("*")).scalar()).alias("top_fraction")
    )


def _build_benchmark_comparison(
    inputs: Inputs, benchmark: str, weeks: int
) -> DataFrame:
    return compare_to_benchmark(
        inputs.positions(), inputs.closes(), inputs.closes(benchmark), weeks
    )
