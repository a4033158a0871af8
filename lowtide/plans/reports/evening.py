"""End-of-day job that runs the strategy and builds the resulting reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.functions.dates import FRIDAY
from lowtide.operators.lists import collect_in_list_order
from lowtide.operators.skew import join_by_ticker
from lowtide.operators.strategy import RUN_KEY, Measure
from lowtide.operators.valuation import compare_to_benchmark, get_latest_changes
from lowtide.plans.inputs import Inputs
from lowtide.plans.reports.daily import briefing_texts
from lowtide.plans.reports.weekly import log_text, plan_text
from lowtide.plans.strategy.state import advance_one_day
from lowtide.settings import (
    BENCHMARK,
    COMPARISON_WEEKS,
    DEFAULT_DAY,
    MONTHLY_FUNDING,
    DEFAULT_RULES,
    ScreenRules,
)
from lowtide.sources.store import Store


def evening_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = DEFAULT_DAY,
    funding: float = MONTHLY_FUNDING,
    best_by: Measure = "price",
    benchmark: str = BENCHMARK,
    weeks: int = COMPARISON_WEEKS,
    rules: ScreenRules = DEFAULT_RULES,
    price_store: str | None = None,
) -> DataFrame:
    """Update each portfolio's state for ``day``, then build its briefing and, on Fridays, its weekly summary.

    ``output`` is the ``daily_strategy_run`` state store, from which the job resumes without replaying earlier days.
    The day's records are upserted into ``reports``, and portfolios with no weekly summary because they have no holdings
    into ``skipped_weekly``, in the same commit as the new state. Rerunning a day is idempotent. No reports are sent.
    """
    inputs = Inputs(spark, data_dir, through=day, rules=rules, price_store=price_store)
    store = Store(spark, output)
    briefings, watchlists = advance_one_day(inputs, store, day, funding, best_by)
    signal_struct = F.struct("ticker", "price", "rsi", "drawdown", "is_official")
    signals = watchlists.groupBy("portfolio_id").agg(
        collect_in_list_order(signal_struct).alias("signals")
    )

    is_friday = F.lit(day.weekday() == FRIDAY)
    has_weekly = F.col("performance").isNotNull()
    reports = (
        briefings.join(signals, "portfolio_id", "left")
        .join(
            _build_weekly_summaries(inputs, benchmark, weeks).filter(is_friday),
            "portfolio_id",
            "left",
        )
        .select(
            *RUN_KEY,
            *briefing_texts(),
            has_weekly.alias("has_weekly"),
            F.when(has_weekly, plan_text()).alias("plan_text"),
            F.when(
                has_weekly,
                log_text(F.filter("signals", lambda signal: signal.is_official)),
            ).alias("log_text"),
            "performance",
            "comparison",
        )
    )
    upserted = store.upsert("reports", reports, RUN_KEY)
    store.upsert(
        "skipped_weekly",
        upserted.filter(is_friday & ~F.col("has_weekly")).select(*RUN_KEY),
        RUN_KEY,
    )
    store.commit()
    return upserted.drop("run_date", "day_text")


def _build_weekly_summaries(inputs: Inputs, benchmark: str, weeks: int) -> DataFrame:
    """Return ticker ``performance`` and the benchmark ``comparison`` for each portfolio with holdings."""
    changes = join_by_ticker(
        inputs.listings(), get_latest_changes(inputs.of_listed_tickers(inputs.closes()))
    )
    ranked_changes = collect_in_list_order(
        F.struct("ticker", "change_pct"), -F.col("change_pct")
    )
    series = compare_to_benchmark(
        inputs.positions(), inputs.closes(), inputs.closes(benchmark), weeks
    )
    sorted_points = F.sort_array(
        F.collect_list(F.struct("week_end", "portfolio_index", "benchmark_index"))
    )
    return (
        inputs.holders()
        .join(
            changes.groupBy("portfolio_id").agg(ranked_changes.alias("performance")),
            "portfolio_id",
            "left",
        )
        .join(
            series.groupBy("portfolio_id").agg(sorted_points.alias("comparison")),
            "portfolio_id",
            "left",
        )
        .withColumns(
            {
                name: F.coalesce(name, F.array())
                for name in ("performance", "comparison")
            }
        )
    )
