"""Jobs that replay the strategy over the full run log in date order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lowtide.operators import strategy
from lowtide.operators.asof import join_series_as_of
from lowtide.operators.skew import join_by_ticker
from lowtide.operators.strategy import RUN_KEY, flatten_best_signal
from lowtide.plans.inputs import Inputs
from lowtide.session import checkpointed, run_concurrently
from lowtide.settings import BENCHMARK, MONTHLY_FUNDING, DEFAULT_RULES, ScreenRules
from lowtide.sources.state_json import is_corrupt
from lowtide.sources.store import Store


def cash_ledger(
    spark: SparkSession, data_dir: str, funding: float = MONTHLY_FUNDING
) -> DataFrame:
    """Track each portfolio's cash balance across its runs, adding ``funding`` once whenever the month changes."""
    inputs = Inputs(spark, data_dir)
    ledger = strategy.with_funding(
        inputs.table("runs").select(*RUN_KEY).distinct(), inputs.sound_states(), funding
    )
    return ledger.select(*RUN_KEY, "was_funded", "period_no", "cash")


def daily_briefing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    funding: float = MONTHLY_FUNDING,
    rules: ScreenRules = DEFAULT_RULES,
) -> DataFrame:
    """Build a briefing for each logged run: cash, the month's best signal and the watchlist.

    Briefings always reflect the latest price data. If the store already has ``briefings``, each portfolio resumes from
    the state recorded there, starting at its first run that is new or whose signals changed after a price correction.
    Runs of unknown portfolios and of portfolios with corrupt state are written to ``skipped_runs``.
    """
    inputs = Inputs(spark, data_dir, rules=rules)
    store = Store(spark, output)
    runs = inputs.runs()

    def load_states() -> DataFrame:
        states = checkpointed(inputs.states())
        store.overwrite("skipped_runs", strategy.find_runs_without_state(runs, states))
        return states.filter(~is_corrupt())

    summaries = inputs.run_summaries(
        inputs.listed_signals(), runs, listed=F.col("ticker")
    )
    hashed_summaries = summaries.withColumn(
        "signals_hash", F.xxhash64("n_signals", "candidate", "signals")
    )
    summaries, opening_states = run_concurrently(
        spark, partial(checkpointed, hashed_summaries), load_states
    )
    if "briefings" in store:
        state_cols = {
            "last_funded_month": F.month("run_date"),
            "best": strategy.best_signal_struct(),
        }
        unchanged_briefings = store.read("briefings").join(
            summaries, [*RUN_KEY, "signals_hash"], "left_semi"
        )
        pending_runs, opening_states = map(
            checkpointed,
            strategy.plan_resume(
                runs, opening_states, unchanged_briefings.withColumns(state_cols)
            ),
        )
        summaries = summaries.join(pending_runs, list(RUN_KEY), "left_semi")
    briefings = strategy.apply_listing_runs(summaries, opening_states, funding).select(
        *RUN_KEY,
        "cash",
        "is_new_best",
        *flatten_best_signal(),
        "n_signals",
        F.col("signals").alias("watchlist"),
        "signals_hash"
    )
    store.upsert("briefings", briefings, RUN_KEY)
    store.commit()
    return store.read("briefings").drop("signals_hash")


def monthly_best_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's best entry at the end of each funding period, and the number of times it improved."""
    return (
        _summarize_funding_periods(Inputs(spark, data_dir))
        .select("*", *flatten_best_signal())
        .drop("best")
    )


def monthly_best_outcomes(
    spark: SparkSession,
    data_dir: str,
    benchmark: str = BENCHMARK,
    stake: float = MONTHLY_FUNDING,
) -> DataFrame:
    """Value a stake in each period's best entry at the latest prices, against an equal stake in the benchmark.

    The best entry is only known at the end of the period, so the result has look-ahead bias and is not tradable.
    """
    inputs = Inputs(spark, data_dir)
    return _compute_stake_values(
        inputs,
        _summarize_funding_periods(inputs).select("portfolio_id", "best.*"),
        benchmark,
        stake,
    )


def first_signal_outcomes(
    spark: SparkSession,
    data_dir: str,
    benchmark: str = BENCHMARK,
    stake: float = MONTHLY_FUNDING,
) -> DataFrame:
    """Value a stake in the first best signal of each period, against an equal stake in the benchmark.

    These purchases need no look-ahead, so this is the tradable counterpart of ``monthly_best_outcomes``.
    """
    inputs = Inputs(spark, data_dir)
    new_best_runs = inputs.replayed_runs(inputs.listed_official_signals()).filter(
        "is_new_best"
    )
    first_signals = new_best_runs.groupBy("portfolio_id", "period_no").agg(
        F.min_by("best", "run_date").alias("first")
    )
    return _compute_stake_values(
        inputs, first_signals.select("portfolio_id", "first.*"), benchmark, stake
    )


def _summarize_funding_periods(inputs: Inputs) -> DataFrame:
    by_period = inputs.replayed_runs(inputs.listed_official_signals()).groupBy(
        "portfolio_id", "period_no"
    )
    return by_period.agg(
        F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"),
        F.count("*").alias("n_runs"),
        F.count_if("is_new_best").alias("n_new_best"),
        F.max_by("best", "run_date").alias("best"),
    )


def _compute_stake_values(
    inputs: Inputs, signals: DataFrame, benchmark: str, stake: float
) -> DataFrame:
    """Sum, per portfolio, the current value of a stake in each signal and of a same-day stake in the benchmark."""
    entries = checkpointed(signals.filter(F.col("price") > 0))
    benchmark_closes = inputs.closes(benchmark).select(
        F.col("trade_date").alias("date"),
        F.col("close_price").alias("benchmark_then"),
        F.max_by("close_price", "trade_date")
        .over(Window.partitionBy("ticker"))
        .alias("benchmark_now"),
    )
    entries_with_benchmark = join_series_as_of(
        entries, benchmark_closes, "date"
    ).filter(F.col("benchmark_then") > 0)
    return (
        join_by_ticker(entries_with_benchmark, inputs.latest_closes())
        .groupBy("portfolio_id")
        .agg(
            F.count("*").alias("n_entries"),
            F.sum(stake * F.col("close_price") / F.col("price")).alias("entry_value"),
            F.sum(stake * F.col("benchmark_now") / F.col("benchmark_then")).alias(
                "benchmark_value"
            ),
            F.count_if(F.col("close_price") > F.col("price")).alias("n_gains"),
        )
    )
