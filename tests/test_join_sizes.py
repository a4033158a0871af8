"""Tests that fan-out joins and their downstream windows use more partitions as the input grows."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lowtide.operators import lists, sizing, strategy, trading
from lowtide.settings import DEFAULT_DAY
from tests.tables import create_input_df, make_price_history, listing, make_runs

ROWS_PER_TASK = 10
TICKERS = ["A", "B", "C", "D"]
WEEK_DATES = [DEFAULT_DAY - timedelta(days=days) for days in range(4, -1, -1)]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def n_tasks(spark):
    return 2 * spark.sparkContext.defaultParallelism


@pytest.fixture
def owners(n_tasks):
    """Return enough portfolio IDs for one week of runs to fill n_tasks partitions."""
    return range(n_tasks * ROWS_PER_TASK // len(WEEK_DATES))


@pytest.fixture
def runs(spark, owners):
    return create_input_df(
        spark,
        "runs",
        [
            run
            for portfolio_id in owners
            for run in make_runs(portfolio_id, *WEEK_DATES)
        ],
    )


@pytest.fixture
def listed(spark, owners):
    return create_input_df(
        spark,
        "universe",
        [entry for portfolio_id in owners for entry in listing(portfolio_id, *TICKERS)],
    )


@pytest.fixture
def closes(spark):
    prices_df = create_input_df(
        spark,
        "raw_bars",
        [row for ticker in TICKERS for row in make_price_history(ticker, [10] * 8)],
    )
    return prices_df.select("ticker", "trade_date", "close_price")


@pytest.mark.parametrize("rows_per_slice", [5_000, 3])
def test_portfolio_runs_join_partitions_scale_with_portfolios_and_days(
    closes, listed, runs, owners, n_tasks, monkeypatch, rows_per_slice
):
    monkeypatch.setattr("lowtide.operators.skew.ROWS_PER_SLICE", rows_per_slice)
    joined_df = lists.join_portfolio_runs(closes, listed, runs.union(runs)).select(
        "portfolio_id", "run_date", "ticker"
    )
    assert sorted(joined_df.collect()) == [
        (portfolio_id, day, ticker)
        for portfolio_id in owners
        for day in WEEK_DATES
        for ticker in TICKERS
    ]
    assert joined_df.rdd.getNumPartitions() == n_tasks


def test_funding_keeps_partition_count_when_equal_to_shuffle_partitions(
    spark, runs, owners, n_tasks
):
    state_columns = {
        "cash": F.lit(5.0),
        "last_funded_month": F.lit(0),
        "best": F.lit(None),
    }
    initial_state_df = (
        runs.select("portfolio_id").distinct().withColumns(state_columns).hint("merge")
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", n_tasks)
    try:
        funded_df = strategy.with_funding(
            runs, initial_state_df, 1000, n_runs=runs.count()
        ).select(*strategy.RUN_KEY, "cash")
        assert sorted(funded_df.collect()) == [
            (portfolio_id, day, 1005) for portfolio_id in owners for day in WEEK_DATES
        ]
        assert funded_df.rdd.getNumPartitions() == n_tasks
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_both_weekly_log_joins_scale_partitions_with_portfolios_and_weeks(
    closes, listed, runs, owners, n_tasks, capsys
):
    log_df = lists.build_week_to_date_log(closes, listed, runs)
    log_df.explain()
    partition_keys = re.findall(
        rf"hashpartitioning\((\w+)#.*, {n_tasks}\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    assert set(partition_keys) == {"portfolio_id", "ticker"}
    assert log_df.count() == len(owners) * len(TICKERS) * (1 + 2 + 3 + 4 + 5)


def test_buy_candidate_and_account_partitions_scale_with_row_count(
    closes, runs, owners, n_tasks
):
    best_signal = F.struct(F.lit("A").alias("ticker"), F.lit(10.0).alias("price"))
    briefing_columns = {
        "cash": F.lit(100.0),
        "is_new_best": F.col("run_date") == WEEK_DATES[0],
        "best": best_signal,
    }
    briefings_df = runs.withColumns(briefing_columns).localCheckpoint()
    candidates_df = trading.find_buy_candidates(
        briefings_df, closes, briefings_df.count()
    ).localCheckpoint()
    accounts_df = trading.accounts(
        briefings_df, trading.simulate_purchases(candidates_df)
    ).select("free_cash", "open_value")
    assert accounts_df.collect() == [(0, 100)] * len(owners) * len(WEEK_DATES)
    assert (
        min(candidates_df.rdd.getNumPartitions(), accounts_df.rdd.getNumPartitions())
        >= n_tasks
    )
