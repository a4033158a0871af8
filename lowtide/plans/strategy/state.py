"""Jobs that load, update and save each portfolio's JSON state.

A state store contains the ``state_files`` table, with ``portfolio_id``, ``last_run_date``, the JSON ``body``, and
``opening_body``, the state at the start of that day. Bodies that are corrupt or belong to a closed portfolio are
retained unchanged. Corrupt bodies are also written to ``corrupt_states``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.operators.skew import join_by_ticker
from lowtide.operators.strategy import (
    RUN_KEY,
    Measure,
    apply_runs,
    flatten_best_signal,
    get_closing_state,
    summarise_runs,
)
from lowtide.plans.inputs import Inputs
from lowtide.session import checkpointed
from lowtide.settings import DEFAULT_DAY, MONTHLY_FUNDING, DEFAULT_RULES, ScreenRules
from lowtide.sources.state_json import is_corrupt, parse_state, serialize_state
from lowtide.sources.store import Store, publish


def load_strategy_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each portfolio's saved state into typed columns, using defaults where the state is missing.

    Publishes unparseable files, with their raw text, to ``corrupt_states``.
    """
    states = Inputs(spark, data_dir).states()
    publish(spark, output, corrupt_states=_filter_corrupt_states(states))
    return states.select(
        "portfolio_id", "status", "cash", "last_funded_month", *flatten_best_signal()
    )


def daily_strategy_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = DEFAULT_DAY,
    funding: float = MONTHLY_FUNDING,
    best_by: Measure = "price",
    rules: ScreenRules = DEFAULT_RULES,
    price_store: str | None = None,
) -> DataFrame:
    """Run one day for every portfolio: load its state, apply monthly funding, screen, update the best signal, and save.

    ``output`` is the state store; if it is empty, state is initialized from the input tables. A single commit upserts
    ``briefings``, overwrites ``watchlists`` with each portfolio's signals for the day, and saves the state. Rerunning a
    day restarts from that day's opening state, and portfolios that have already run for a later day are skipped.
    """
    inputs = Inputs(spark, data_dir, through=day, rules=rules, price_store=price_store)
    store = Store(spark, output)
    briefings, _ = advance_one_day(inputs, store, day, funding, best_by)
    store.commit()
    summary_cols = (
        "was_funded",
        "cash",
        "last_funded_month",
        "n_signals",
        "n_watchlist",
        "is_new_best",
    )
    return briefings.select("portfolio_id", *summary_cols, *flatten_best_signal())


def advance_one_day(
    inputs: Inputs, store: Store, day: date, funding: float, best_by: Measure
) -> tuple[DataFrame, DataFrame]:
    """Write a day's run to a state store without committing, and return the day's briefings and watchlist rows."""
    saved_states = (
        store.read("state_files")
        if "state_files" in store
        else _load_initial_state(inputs)
    )
    body = F.when(F.col("last_run_date") == day, F.col("opening_body")).otherwise(
        F.col("body")
    )
    states = checkpointed(inputs.states(saved_states.withColumn("body", body)))
    pending_states = states.filter(
        ~is_corrupt() & F.coalesce(F.col("last_run_date") <= day, F.lit(True))
    )

    signals = (
        inputs.listed_signals()
        .filter(F.col("trade_date") == day)
        .withColumnRenamed("trade_date", "run_date")
    )
    watchlists = store.overwrite(
        "watchlists", join_by_ticker(inputs.listings(), signals)
    )

    runs = pending_states.select("portfolio_id", F.lit(day).alias("run_date"))
    run_results = apply_runs(
        summarise_runs(runs, watchlists, best_by), pending_states, funding, best_by
    )
    briefings = store.upsert("briefings", run_results.drop("period_no"), RUN_KEY)
    opening_bodies = pending_states.select(
        "portfolio_id", F.col("body").alias("opening_body")
    )
    updated_states = briefings.withColumnRenamed("run_date", "last_run_date").join(
        opening_bodies, "portfolio_id"
    )
    _save_state(
        store,
        updated_states,
        saved_states.join(pending_states, "portfolio_id", "left_anti"),
        _filter_corrupt_states(states),
    )
    return briefings, watchlists


def save_strategy_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    funding: float = MONTHLY_FUNDING,
) -> DataFrame:
    """Save each portfolio's state as of its last logged run to a store that ``daily_strategy_run`` can resume from.

    Returns the values parsed back from the saved JSON.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output)
    states = checkpointed(inputs.states())
    opening_states = states.filter(~is_corrupt())
    run_results = inputs.replayed_runs(
        inputs.listed_official_signals(), opening=opening_states, funding=funding
    )
    unchanged_states = _load_initial_state(inputs).join(
        opening_states, "portfolio_id", "left_anti"
    )
    closing_states = get_closing_state(opening_states, run_results).withColumn(
        "opening_body", serialize_state()
    )
    saved_states = _save_state(
        store, closing_states, unchanged_states, _filter_corrupt_states(states)
    )
    store.commit()
    reloaded_states = parse_state(
        saved_states.join(opening_states, "portfolio_id", "left_semi")
    )
    return reloaded_states.select(
        "portfolio_id",
        "last_run_date",
        "cash",
        "last_funded_month",
        *flatten_best_signal(),
        F.col("body").alias("state_json")
    )


def _load_initial_state(inputs: Inputs) -> DataFrame:
    null_run_cols = {
        "last_run_date": F.lit(None).cast("date"),
        "opening_body": F.lit(None).cast("string"),
    }
    return inputs.table("state_files").withColumns(null_run_cols)


def _save_state(
    store: Store,
    updated_states: DataFrame,
    unchanged_states: DataFrame,
    corrupt_states: DataFrame,
) -> DataFrame:
    serialized_states = updated_states.select(
        "portfolio_id", "last_run_date", serialize_state().alias("body"), "opening_body"
    )
    store.overwrite("corrupt_states", corrupt_states)
    return store.overwrite(
        "state_files", serialized_states.unionByName(unchanged_states)
    )


def _filter_corrupt_states(states: DataFrame) -> DataFrame:
    return states.filter(is_corrupt()).select("portfolio_id", "body")
