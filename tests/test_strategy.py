"""Tests for the strategy rules and state persistence across runs, interrupted commits and reruns."""

import json
from datetime import date

from pyspark.sql import functions as F

from lowtide.plans.screening.runs import best_signal_of_day, weekly_signal_log
from lowtide.plans.screening.scorecard import dip_scorecard, todays_signals
from lowtide.plans.strategy.history import daily_briefing
from lowtide.plans.strategy.state import (
    daily_strategy_run,
    load_strategy_state,
    save_strategy_state,
)
from lowtide.settings import DEFAULT_DAY, ScreenRules
from lowtide.sources.store import Store
from tests.awkward_market import generate_edge_case_tables
from tests.comparing import assert_matches_reference_sql, to_sorted_rows
from tests.tables import (
    make_raw_bar,
    make_dip_history,
    evening,
    make_price_history,
    listing,
    make_open_portfolios,
    make_runs,
    make_saved_signal,
    make_state_json,
)

# Intentionally truncated JSON that simulates a corrupt state file.
TRUNCATED_STATE_JSON = '{"cash_on_hand": 70'


def test_daily_briefing_applies_strategy_rules_across_runs(spark, tables):
    run_dates = [
        date(2024, 1, 2),
        date(2024, 1, 3),
        date(2024, 1, 4),
        date(2024, 1, 5),
        date(2024, 3, 1),
        date(2025, 3, 3),
    ]
    data_dir = tables(
        raw_bars=[
            *make_dip_history("B", run_dates[1], 50),
            *make_dip_history("A", run_dates[1], 50),
            *make_price_history("C", [160] * 20 + [80, 50, 40], run_dates[3]),
            *make_dip_history("D", run_dates[4], 90),
        ],
        universe=listing(1, "B", "A", "C", "D"),
        portfolios=make_open_portfolios(1),
        runs=make_runs(1, *run_dates),
    )
    briefings_df = daily_briefing(spark, data_dir)
    assert to_sorted_rows(
        briefings_df,
        "run_date",
        "cash",
        "best_ticker",
        "best_price",
        "is_new_best",
        "watchlist",
    ) == [
        (run_dates[0], 1000, None, None, False, []),
        (
            run_dates[1],
            1000,
            "B",
            50,
            True,
            ["B", "A", "C"],
        ),  # Ties are broken by universe order.
        (
            run_dates[2],
            1000,
            "B",
            50,
            False,
            ["C"],
        ),  # An equal price does not replace the best signal.
        (run_dates[3], 1000, "C", 40, True, ["C"]),
        (
            run_dates[4],
            2000,
            "D",
            90,
            True,
            ["D"],
        ),  # February has no run, so it is not funded.
        (
            run_dates[5],
            2000,
            "D",
            90,
            False,
            [],
        ),  # Same month number a year later, so no funding or reset.
    ]


def test_stale_dip_is_scored_but_excluded_from_todays_signals(spark, tables):
    data_dir = tables(
        raw_bars=make_dip_history("STALE", date(2025, 6, 19), 5)
        + make_dip_history("FRESH", DEFAULT_DAY, 5)
        + make_dip_history("LATER", date(2025, 6, 21), 5),
        universe=listing(1, "STALE", "FRESH", "LATER", "ABSENT"),
    )
    is_signal_by_ticker = dict(
        to_sorted_rows(dip_scorecard(spark, data_dir), "ticker", "is_signal")
    )
    assert is_signal_by_ticker == {
        "STALE": True,
        "FRESH": True,
        "LATER": False,
        "ABSENT": False,
    }
    assert (
        dip_scorecard(spark, data_dir, rules=ScreenRules(drawdown_limit=-0.6))
        .filter("is_signal")
        .isEmpty()
    )
    assert to_sorted_rows(todays_signals(spark, data_dir), "ticker") == [("FRESH",)]


def test_best_signal_can_be_selected_by_drawdown(spark, tables):
    data_dir = tables(
        raw_bars=make_price_history("CHEAP", [10] * 20 + [9])
        + make_price_history("DEEP", [100] * 20 + [50]),
        universe=listing(1, "CHEAP", "DEEP"),
        runs=make_runs(1, DEFAULT_DAY),
        portfolios=make_open_portfolios(1),
        state_files=[(1, make_state_json(month=6, best=make_saved_signal(price=1)))],
    )
    assert to_sorted_rows(
        daily_strategy_run(spark, data_dir, best_by="drawdown"), "best_ticker"
    ) == [("DEEP",)]
    assert to_sorted_rows(best_signal_of_day(spark, data_dir), "ticker") == [("CHEAP",)]
    assert to_sorted_rows(
        best_signal_of_day(spark, data_dir, best_by="drawdown"), "ticker"
    ) == [("DEEP",)]


def test_weekly_signal_log_can_be_filtered_to_run_date(spark, tables):
    saturday = date(2025, 6, 21)
    data_dir = tables(
        raw_bars=make_dip_history("TUE", date(2025, 6, 17), 5)
        + make_dip_history("FRI", DEFAULT_DAY, 5)
        + make_dip_history("SAT", saturday, 5),
        universe=listing(1, "SAT", "FRI", "TUE"),
        runs=make_runs(1, DEFAULT_DAY, saturday),
    )
    columns = ("run_date", "entry_no", "ticker")
    expected_weekly_rows = [
        (run_date, *entry)
        for run_date in (DEFAULT_DAY, saturday)
        for entry in ((1, "TUE"), (2, "FRI"))
    ]
    assert (
        to_sorted_rows(weekly_signal_log(spark, data_dir), *columns)
        == expected_weekly_rows
    )
    assert to_sorted_rows(
        weekly_signal_log(spark, data_dir, today_only=True), *columns
    ) == [(DEFAULT_DAY, 1, "FRI")]


def test_daily_run_funds_idempotently_and_preserves_corrupt_state(
    spark, tables, output, stop_at_commit
):
    def run_strategy(run_date):
        columns = ("portfolio_id", "cash", "best_ticker", "was_funded", "is_new_best")
        return to_sorted_rows(
            daily_strategy_run(spark, data_dir, output, run_date), *columns
        )

    data_dir = tables(
        raw_bars=make_dip_history("A", DEFAULT_DAY, 5),
        universe=listing(1, "A"),
        portfolios=make_open_portfolios(1, 2, 3),
        state_files=[
            (1, make_state_json(500, 5)),
            (3, TRUNCATED_STATE_JSON),
            (4, make_state_json(9)),
        ],
    )
    with stop_at_commit(output):
        run_strategy(DEFAULT_DAY)
    assert (
        run_strategy(DEFAULT_DAY)
        == run_strategy(DEFAULT_DAY)
        == [(1, 1500, "A", True, True), (2, 1000, None, True, False)]
    )
    assert to_sorted_rows(
        Store(spark, output).read("watchlists"), "portfolio_id", "ticker"
    ) == [(1, "A")]
    assert run_strategy(date(2025, 7, 1)) == [
        (1, 2500, None, True, False),
        (2, 2000, None, True, False),
    ]
    assert run_strategy(DEFAULT_DAY) == []

    store = Store(spark, output)
    state_by_portfolio = dict(
        to_sorted_rows(store.read("state_files"), "portfolio_id", "body")
    )
    assert json.loads(state_by_portfolio[1]) == json.loads(make_state_json(2500, 7))
    assert (state_by_portfolio[3], state_by_portfolio[4]) == (
        TRUNCATED_STATE_JSON,
        make_state_json(9),
    )
    assert to_sorted_rows(store.read("corrupt_states")) == [(3, TRUNCATED_STATE_JSON)]
    assert store.read("briefings").count() == 4


def test_load_strategy_state_quarantines_corrupt_files(spark, tables, output):
    load_strategy_state(
        spark,
        tables(
            portfolios=make_open_portfolios(1, 2),
            state_files=[(1, TRUNCATED_STATE_JSON), (9, "")],
        ),
        output,
    )
    assert to_sorted_rows(Store(spark, output).read("corrupt_states")) == [
        (1, TRUNCATED_STATE_JSON)
    ]


def test_next_run_resumes_from_saved_state(spark, awkward_dir, output):
    saved_state_df = save_strategy_state(spark, awkward_dir, output)
    assert_matches_reference_sql(
        saved_state_df.drop("state_json"), awkward_dir, "closing_states"
    )
    for row in saved_state_df.collect():
        best_signal = row.best_date and {
            "date": row.best_date.isoformat(),
            **{
                field: row[f"best_{field}"]
                for field in ("ticker", "price", "rsi", "drawdown")
            },
        }
        assert json.loads(row.state_json) == json.loads(
            make_state_json(row.cash, row.last_funded_month, best_signal)
        )

    next_run_df = daily_strategy_run(spark, awkward_dir, output, date(2025, 12, 1))
    assert to_sorted_rows(next_run_df, "portfolio_id", "cash") == to_sorted_rows(
        saved_state_df.select("portfolio_id", F.col("cash") + 1000)
    )
    assert to_sorted_rows(
        Store(spark, output).read("corrupt_states"), "portfolio_id"
    ) == [(5,), (7,)]


def test_briefings_resume_from_store_and_include_backfilled_runs(
    spark, tables, output, stop_at_commit
):
    input_tables = generate_edge_case_tables()
    initial_runs = [
        run
        for run in input_tables["runs"]
        if run[1] < date(2025, 4, 15) and run[:2] != (1, date(2025, 2, 1))
    ]
    daily_briefing(spark, tables(**input_tables | {"runs": initial_runs}), output)
    data_dir = tables(runs=input_tables["runs"])
    with stop_at_commit(output):
        daily_briefing(spark, data_dir, output)
    assert_matches_reference_sql(
        daily_briefing(spark, data_dir, output), data_dir, "daily_briefing"
    )

    store = Store(spark, output)
    rewritten_df = spark.read.parquet(store.folders("briefings")[-1])
    assert rewritten_df.agg(F.min("run_date")).first()[0] == date(2025, 2, 1)
    skip_reasons = set(
        to_sorted_rows(store.read("skipped_runs"), "portfolio_id", "reason")
    )
    assert skip_reasons == {(5, "corrupt_state"), (11, "unknown_portfolio")}


def test_resumed_briefings_are_recomputed_after_price_correction(spark, tables, output):
    run_dates = [date(2025, 6, 19), DEFAULT_DAY, date(2025, 6, 21)]
    bars = make_dip_history("A", DEFAULT_DAY, 5)
    data_dir = tables(
        raw_bars=bars,
        universe=listing(1, "A"),
        portfolios=make_open_portfolios(1),
        runs=make_runs(1, *run_dates),
    )
    assert to_sorted_rows(daily_briefing(spark, data_dir, output), "best_ticker") == [
        ("A",),
        ("A",),
        (None,),
    ]
    tables(
        raw_bars=[*bars, make_raw_bar("A", DEFAULT_DAY, 10, evening(DEFAULT_DAY, 9))]
    )
    assert (
        to_sorted_rows(daily_briefing(spark, data_dir, output), "cash", "best_ticker")
        == [(1000, None)] * 3
    )
    rewritten_df = spark.read.parquet(Store(spark, output).folders("briefings")[-1])
    assert to_sorted_rows(rewritten_df, "run_date") == [
        (run_date,) for run_date in run_dates[1:]
    ]
