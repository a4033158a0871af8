"""Tests that scans whose tasks sort or shuffle their entire input get more partitions as the table grows."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lowtide.catalog import jobs
from lowtide.operators import bars, sizing, strategy
from lowtide.settings import DEFAULT_DAY
from tests.comparing import assert_matches_reference_sql
from tests.tables import (
    LandingZone,
    make_dip_history,
    listing,
    make_open_portfolios,
    make_runs,
)

ROWS_PER_TASK = 6
ROWS_PER_SCAN = 24
DAYS = [DEFAULT_DAY - timedelta(days=offset) for offset in range(21)]
MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write three price files and three run files per core, each near a scan task's row limit but tiny in bytes."""
    tickers = [
        "BENCH0",
        *(f"T{i}" for i in range(1, 3 * spark.sparkContext.defaultParallelism)),
    ]
    landing_zone = LandingZone(
        tmp_path_factory.mktemp("files"),
        ["raw_bars", "runs"],
        universe=[
            entry
            for portfolio_id, ticker in enumerate(tickers)
            for entry in listing(portfolio_id, ticker, "T1")
        ],
        portfolios=make_open_portfolios(*range(len(tickers))),
    )
    for portfolio_id, ticker in enumerate(tickers):
        landing_zone.deliver(
            "raw_bars",
            make_dip_history(ticker, DAYS[portfolio_id % 3], 50 + portfolio_id),
        )
        landing_zone.deliver("runs", make_runs(portfolio_id, *DAYS))
    return landing_zone.data_dir


@pytest.fixture
def inputs_of(monkeypatch):
    """Return a helper that spies on a function and records the first argument of each call."""

    def spy_on(target, name):
        original, captured_dfs = getattr(target, name), []

        def wrapper(df, *args, **kwargs):
            captured_dfs.append(df)
            return original(df, *args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return captured_dfs

    return spy_on


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_price_scan_is_sized_by_row_count_before_window_shuffle(
    spark, data_dir, inputs_of
):
    raw_bars_dfs = inputs_of(bars, "thinned")
    assert_matches_reference_sql(
        jobs()["custom_limit_signals"](spark, data_dir),
        data_dir,
        "custom_limit_signals",
    )
    assert get_max_partition_rows(raw_bars_dfs[0]) <= ROWS_PER_SCAN


@pytest.mark.parametrize("name", ["save_strategy_state", "best_signal_of_day"])
def test_run_scan_is_sized_by_row_count_before_summary_shuffle(
    spark, data_dir, inputs_of, name
):
    runs_dfs = inputs_of(strategy, "summarise_runs")
    assert_matches_reference_sql(jobs()[name](spark, data_dir), data_dir, name)
    assert get_max_partition_rows(runs_dfs[0]) <= ROWS_PER_SCAN


def test_sized_scan_inherits_caller_config_without_modifying_it(spark, data_dir):
    caller_session = spark.newSession()
    reader_sessions = []
    # One dummy filesystem key and one built-in Spark key.
    custom_conf = {
        "fs.example.account.key": "made up",
        "spark.sql.files.ignoreMissingFiles": "true",
    }
    for key, value in custom_conf.items():
        caller_session.conf.set(key, value)
    original_conf = caller_session.conf.getAll

    def read_raw_bars(session):
        reader_sessions.append(session)
        return session.read.parquet(f"{data_dir}/raw_bars.parquet")

    df = read_raw_bars(caller_session)
    sized_df = sizing.scan_sized_by_row_count(df, read_raw_bars, df.count())
    assert get_max_partition_rows(sized_df) <= ROWS_PER_SCAN
    assert sorted(sized_df.collect()) == sorted(df.collect())
    assert {key: reader_sessions[1].conf.get(key) for key in custom_conf} == custom_conf
    assert (
        sized_df.sparkSession is caller_session
        and caller_session.conf.getAll == original_conf
    )


def test_sized_scan_respects_caller_min_partition_num(spark, data_dir):
    caller_session = spark.newSession()
    caller_session.conf.set(MIN_PARTITION_NUM_KEY, 100_000)
    df = caller_session.read.parquet(f"{data_dir}/raw_bars.parquet")
    assert sizing.scan_sized_by_row_count(df, pytest.fail, df.count()) is df
