"""The patient strategy: deposit a fixed amount each month and track the month's best entry signal.

A run whose month number differs from the last funded month deposits the amount and resets the best signal. A signal
replaces the current best only if it is strictly better. Cash is never spent.

The logic is a sequential state update, implemented here as window functions over each portfolio's distinct run dates
(bounded by the calendar). The same code therefore handles a single day, a micro-batch or a full history. A ``key``
that extends ``RUN_KEY`` distinguishes and orders multiple runs on the same day.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowtide.operators.lists import collect_in_list_order
from lowtide.operators.sizing import (
    fits_one_wave,
    repartition_by_row_count,
    join_sized_by_row_count,
)
from lowtide.settings import MONTHLY_FUNDING
from lowtide.sources.state_json import SIGNAL_FIELDS, is_corrupt

RUN_KEY = ("portfolio_id", "run_date")
START_KEY = (*RUN_KEY, "started_at")
STATE_COLUMNS = ("cash", "last_funded_month", "best")

# The metric used to rank signals. Lower is better.
Measure = Literal["price", "rsi", "drawdown"]


def summarise_runs(
    runs: DataFrame,
    signals_df: DataFrame,
    best_by: Measure = "price",
    listed: Column | None = None,
    key: Sequence[str] = RUN_KEY,
    n_rows: int = 0,
) -> DataFrame:
    """Aggregate signals to one row per distinct run, including runs without signals.

    ``n_watchlist`` counts all of a run's signals and ``n_signals`` the official ones. ``candidate`` is the official
    signal with the lowest ``best_by``, with ties broken by list position. For reports that show every signal,
    ``listed`` is the expression to collect into the ``signals`` array.

    ``n_rows`` sizes the partitions for a large run log. A run's signals are spread over many ticker partitions, so
    map-side aggregation would reduce little. They are sorted only after the shuffle.
    """
    if not fits_one_wave(runs.sparkSession, n_rows):
        runs = repartition_by_row_count(runs, key, n_rows)
        signals_df = repartition_by_row_count(signals_df, key, n_rows)
    is_official = F.col("is_official")
    fields = SIGNAL_FIELDS[1:]
    min_signal = F.min(
        F.when(
            is_official,
            F.struct(F.col(best_by).alias("measure"), "list_position", *fields),
        )
    )
    aggregates = [
        F.count_if(is_official).alias("n_signals"),
        F.count("*").alias("n_watchlist"),
        min_signal.alias("lowest"),
    ]
    defaults = {"n_signals": F.lit(0), "n_watchlist": F.lit(0)}
    if listed is not None:
        aggregates.append(collect_in_list_order(listed).alias("signals"))
        defaults["signals"] = F.array()
    candidate = F.struct(
        F.col("run_date").alias("date"),
        *(F.col("lowest")[name].alias(name) for name in fields),
    )
    return (
        runs.select(*key)
        .distinct()
        .join(signals_df.groupBy(*key).agg(*aggregates), list(key), "left")
        .withColumns(
            {name: F.coalesce(name, default) for name, default in defaults.items()}
        )
        .withColumn("candidate", F.when(F.col("lowest").isNotNull(), candidate))
        .drop("lowest")
    )


def with_funding(
    runs: DataFrame,
    opening: DataFrame,
    amount: float = MONTHLY_FUNDING,
    key: Sequence[str] = RUN_KEY,
    n_runs: int = 0,
) -> DataFrame:
    """Add ``was_funded``, the running deposit count ``period_no``, and the ``cash`` and funded month after each run.

    ``runs`` has one row per portfolio and date. ``opening`` has the ``STATE_COLUMNS`` before the first run; portfolios
    without an opening state are dropped. Only month numbers are compared, so a gap of exactly one year triggers no
    deposit. ``n_runs`` is an upper bound on the number of runs, used to size the partitions for a large run log.
    """
    run_window = Window.partitionBy("portfolio_id").orderBy(*key[1:])
    month = F.month("run_date")
    prev_month = F.coalesce(
        F.month(F.lag("run_date").over(run_window)), "last_funded_month"
    )
    # Spark removes a repartition that matches the join's shuffle, so the join has to be sized as well.
    joined_df = join_sized_by_row_count(
        runs,
        opening.select("portfolio_id", *STATE_COLUMNS),
        ["portfolio_id"],
        "inner",
        n_runs,
    )
    return (
        repartition_by_row_count(joined_df, ["portfolio_id"], n_runs)
        .withColumn("was_funded", month != prev_month)
        .withColumn(
            "period_no",
            F.count_if("was_funded").over(
                run_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumns(
            {
                "cash": F.col("cash") + F.col("period_no") * amount,
                "last_funded_month": month,
            }
        )
    )


def apply_runs(
    summaries: DataFrame,
    opening: DataFrame,
    amount: float = MONTHLY_FUNDING,
    best_by: Measure = "price",
    key: Sequence[str] = RUN_KEY,
    n_runs: int = 0,
) -> DataFrame:
    """Add the ``STATE_COLUMNS`` after each summarized run, and flag the runs that found a new best signal."""

    def is_better(signal: Column, current: Column) -> Column:
        return signal.isNotNull() & (
            current.isNull() | (signal[best_by] < current[best_by])
        )

    def select_better(signal: Column, current: Column) -> Column:
        return F.when(is_better(signal, current), signal).otherwise(current)

    period_window = Window.partitionBy("portfolio_id", "period_no").orderBy(*key[1:])
    candidate = F.col("candidate")
    prev_best = F.col("held")
    sort_key = F.when(candidate.isNotNull(), F.struct(candidate[best_by], *key[1:]))
    best_prior_candidate = F.min_by(candidate, sort_key).over(
        period_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_best = F.when(F.col("period_no") == 0, F.col("best"))
    return (
        with_funding(summaries, opening, amount, key, n_runs)
        .withColumn("best_earlier", best_prior_candidate)
        .withColumn("held", select_better(F.col("best_earlier"), opening_best))
        .withColumns(
            {
                "is_new_best": is_better(candidate, prev_best),
                "best": select_better(candidate, prev_best),
            }
        )
        .drop("best_earlier", "held", "candidate")
    )


def apply_listing_runs(
    summaries: DataFrame, opening: DataFrame, amount: float = MONTHLY_FUNDING
) -> DataFrame:
    """Call ``apply_runs`` on summaries that include a ``signals`` array and are cheap to re-read.

    The arrays are dropped and joined back afterwards, so that a portfolio's arrays do not all end up in one task.
    """
    n_runs = summaries.count()
    applied_df = apply_runs(summaries.drop("signals"), opening, amount, n_runs=n_runs)
    return join_sized_by_row_count(
        applied_df, summaries.select(*RUN_KEY, "signals"), RUN_KEY, "inner", n_runs
    )


def flatten_best_signal(fields: Sequence[str] = SIGNAL_FIELDS) -> list[Column]:
    """Flatten the ``best`` struct into best_date, best_ticker, best_price, best_rsi and best_drawdown."""
    return [F.col("best")[field].alias(f"best_{field}") for field in fields]


def best_signal_struct() -> Column:
    """Rebuild the ``best`` struct from the columns produced by ``flatten_best_signal``."""
    fields = (F.col(f"best_{field}").alias(field) for field in SIGNAL_FIELDS)
    return F.when(F.col("best_date").isNotNull(), F.struct(*fields))


def find_runs_without_state(runs: DataFrame, states_df: DataFrame) -> DataFrame:
    """Return the distinct runs that cannot be applied, with a ``reason`` of unknown_portfolio or corrupt_state."""
    reason = F.when(F.col("status").isNull(), "unknown_portfolio").when(
        is_corrupt(), "corrupt_state"
    )
    return (
        runs.select(*RUN_KEY)
        .distinct()
        .join(states_df.select("portfolio_id", "status"), "portfolio_id", "left")
        .select(*RUN_KEY, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def get_closing_state(opening: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Return the state of each portfolio in ``opening`` after its latest applied run, with its ``last_run_date``."""
    initial_df = opening.select(
        "portfolio_id", *STATE_COLUMNS, F.lit(None).cast("date").alias("run_date")
    )
    latest_df = (
        initial_df.unionByName(applied_df.select(*initial_df.columns))
        .groupBy("portfolio_id")
        .agg(
            F.max(F.struct("run_date", *STATE_COLUMNS)).alias("latest"),
            F.bool_or(F.isnull("run_date")).alias("is_open"),
        )
    )
    return (
        latest_df.filter("is_open")
        .select("portfolio_id", "latest.*")
        .withColumnRenamed("run_date", "last_run_date")
    )


def plan_resume(
    runs: DataFrame, opening: DataFrame, completed_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the pending runs and the state to resume from, given the state after each run in ``completed_df``.

    A portfolio resumes at its earliest new run. If that run backfills an old date, the later runs are reprocessed.
    """
    runs = runs.select(*RUN_KEY).distinct()
    new_runs_df = runs.join(completed_df, list(RUN_KEY), "left_anti")
    resume_dates_df = new_runs_df.groupBy("portfolio_id").agg(
        F.min("run_date").alias("resume_from")
    )
    is_pending = F.col("run_date") >= F.col("resume_from")
    pending_df = (
        runs.join(resume_dates_df, "portfolio_id").filter(is_pending).select(*RUN_KEY)
    )
    return pending_df, get_closing_state(
        opening, completed_df.join(resume_dates_df, "portfolio_id").filter(~is_pending)
    )
