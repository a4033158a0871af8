"""Tests that large tables are sorted only in partitions sized by row count, with the same results as the small-table path."""

import re
from datetime import timedelta

import pytest

from lowtide.catalog import jobs
from lowtide.operators import bars, sizing, strategy
from lowtide.plans import inputs
from lowtide.plans.inputs import Inputs
from lowtide.settings import DEFAULT_DAY
from tests.comparing import assert_matches_reference_sql
from tests.tables import (
    make_raw_bar,
    make_dip_history,
    evening,
    make_price_history,
    listing,
    make_open_portfolios,
    make_runs,
    write_tables,
)

ROWS_PER_TASK = 20
WEEK_DATES = [DEFAULT_DAY - timedelta(days=offset) for offset in range(5)]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write price and run tables that each need slightly more tasks than there are cores."""
    n_cores = spark.sparkContext.defaultParallelism
    tickers = [f"T{i}" for i in range(n_cores + 4)]
    portfolio_ids = range(4 * n_cores + 1)
    prices = [
        row
        for i, ticker in enumerate(tickers)
        for row in make_dip_history(ticker, WEEK_DATES[i % 3], 50 + i)
    ]
    corrections = [
        make_raw_bar("T0", DEFAULT_DAY, close, evening(DEFAULT_DAY, 1))
        for close in (40, 41, 41, -1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("waves"),
        raw_bars=[*prices, *corrections, *make_dip_history("BENCH0", DEFAULT_DAY, 50)],
        universe=[
            entry
            for portfolio_id in portfolio_ids
            for entry in listing(portfolio_id, *tickers[portfolio_id % n_cores :][:4])
        ],
        portfolios=make_open_portfolios(*portfolio_ids),
        runs=[
            run
            for portfolio_id in (*portfolio_ids, -1)
            for run in make_runs(portfolio_id, *WEEK_DATES, DEFAULT_DAY)
        ],
    )


@pytest.fixture
def plans_of(monkeypatch, capsys):
    """Return a helper that spies on a function and records the physical plan of each DataFrame it returns."""

    def spy_on(target, name):
        original, plans = getattr(target, name), []

        def wrapper(*args, **kwargs):
            df = original(*args, **kwargs)
            df.explain()
            plans.append(capsys.readouterr().out)
            return df

        monkeypatch.setattr(target, name, wrapper)
        return plans

    return spy_on


def find_run_key_shuffles(plan):
    return re.findall(
        r"Exchange hashpartitioning\(portfolio_id#\w+, run_date#\w+, \d+\), (\w+)", plan
    )


@pytest.mark.parametrize("broadcast_tickers", [1_000, 0])
@pytest.mark.parametrize("values", [bars.CLOSE, bars.VALUES])
def test_large_input_path_returns_same_bars(
    spark, awkward_dir, monkeypatch, values, broadcast_tickers
):
    job_inputs = Inputs(spark, awkward_dir)
    ticker_row_counts = sorted(
        row["count"]
        for row in job_inputs.deliveries().groupBy("ticker").count().collect()
    )
    monkeypatch.setattr(
        bars, "LONGEST_HISTORY", ticker_row_counts[len(ticker_row_counts) // 2]
    )
    monkeypatch.setattr(
        sizing,
        "ROWS_PER_TASK",
        job_inputs.n_prices // (2 * spark.sparkContext.defaultParallelism),
    )
    monkeypatch.setattr(inputs, "MAX_BROADCAST_TICKERS", broadcast_tickers)
    expected_df = job_inputs.of_listed_tickers(job_inputs.bars(values))
    assert sorted(
        job_inputs.series(values, only=job_inputs.table("universe")).collect()
    ) == sorted(expected_df.collect())


def test_only_skewed_tickers_are_pre_deduplicated(spark, tables, monkeypatch):
    monkeypatch.setattr(bars, "LONGEST_HISTORY", 3)
    fetch_counts = {"HOT": 9, None: 9, "CALM": 2}
    rows = [
        make_raw_bar(ticker, DEFAULT_DAY, n, evening(DEFAULT_DAY, n))
        for ticker in fetch_counts
        for n in range(fetch_counts[ticker])
    ]
    result_df = bars.thinned(Inputs(spark, tables(raw_bars=rows)).deliveries()).select(
        "ticker", "close_price"
    )
    assert sorted(result_df.collect()) == [("CALM", 0), ("CALM", 1), ("HOT", 8)]


@pytest.mark.parametrize("name", ["run_signals", "custom_limit_signals"])
def test_raw_bars_are_repartitioned_by_row_count_before_first_sort(
    spark, data_dir, plans_of, name
):
    plans = plans_of(Inputs, "listed_closes")
    assert_matches_reference_sql(jobs()[name](spark, data_dir), data_dir, name)
    plan_above_scan = plans[0].partition("FileScan")[0]
    assert re.findall(
        r"Sort\b|REPARTITION_BY_NUM|ENSURE_REQUIREMENTS", plan_above_scan
    ) == ["Sort", "REPARTITION_BY_NUM"]


AGGREGATION_JOBS = [
    "best_signal_of_day",
    "daily_briefing",
    "monthly_best_signal",
    "first_signal_outcomes",
    "monthly_best_outcomes",
    "save_strategy_state",
]


def test_watchlist_to_run_join_is_repartitioned_by_row_count(spark, data_dir, plans_of):
    plans = plans_of(strategy, "apply_listing_runs")
    jobs()["daily_briefing"](spark, data_dir)
    assert find_run_key_shuffles(plans[0]) == ["REPARTITION_BY_NUM"] * 2


@pytest.mark.parametrize(("last_days", "n_sorted"), [(3, 4), (2, 6), (1, 10)])
def test_latest_closes_sort_only_last_trade_dates(
    spark, tables, monkeypatch, last_days, n_sorted
):
    monkeypatch.setattr(bars, "MAX_LAST_DAYS", last_days)
    end_dates = {
        "ENDED": WEEK_DATES[4],
        "PAUSED": WEEK_DATES[2],
        "TRADED": WEEK_DATES[0],
    }
    prices = [
        row
        for ticker, end_date in end_dates.items()
        for row in make_price_history(ticker, range(1, 31), end_date)
    ]
    candidates_df = bars.prune_to_latest_candidates(
        Inputs(
            spark, tables(raw_bars=[*prices, make_raw_bar("ENDED", DEFAULT_DAY, -1)])
        ).deliveries()
    )
    assert candidates_df.count() == n_sorted
    assert sorted(bars.latest_closes(candidates_df).collect()) == [
        (ticker, end_date, 30) for ticker, end_date in end_dates.items()
    ]


def test_pruning_large_input_preserves_latest_closes(
    spark, awkward_dir, monkeypatch, plans_of
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1)
    job_inputs = Inputs(spark, awkward_dir)
    plans = plans_of(Inputs, "latest_closes")
    assert sorted(job_inputs.latest_closes().collect()) == sorted(
        bars.latest_closes(job_inputs.deliveries()).collect()
    )
    assert "last_day" in plans[0].rpartition("Sort ")[2]
