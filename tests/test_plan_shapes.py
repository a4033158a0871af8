"""Tests for the physical plan properties that the jobs rely on to run at scale."""

import re

import pytest

from lowtide.plans.feeds.calendar import session_gaps
from lowtide.plans.indicators.series import (
    dip_trend,
    rolling_drawdown,
    sector_relative_returns,
)
from lowtide.plans.portfolios.values import portfolio_daily_value
from lowtide.plans.research.comovement import benchmark_beta
from lowtide.plans.research.outcomes import dip_episodes, dip_recovery
from lowtide.plans.research.sweeps import walk_forward_limits
from lowtide.plans.screening.market import deepest_dips, dip_signals, restated_signals
from lowtide.plans.screening.scorecard import dip_scorecard
from lowtide.plans.strategy.history import monthly_best_signal


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain(job):
        job(spark, sample_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "job",
    [
        dip_signals,
        dip_trend,
        dip_episodes,
        dip_recovery,
        walk_forward_limits,
        restated_signals,
    ],
)
def test_chained_indicators_use_one_scan_and_two_shuffles(plan, job):
    plan_text = plan(job)
    assert (
        operators(plan_text).count("Scan"),
        operators(plan_text).count("Exchange"),
    ) == (1, 2)


@pytest.mark.parametrize("job", [benchmark_beta, session_gaps, sector_relative_returns])
def test_as_of_join_scans_raw_bars_once(plan, job):
    assert plan(job).count("raw_bars.parquet") == 1


def test_ticker_semi_join_runs_before_window_functions(plan):
    plan_text = plan(dip_scorecard)
    assert plan_text.index("Window") < plan_text.index("LeftSemi")


def test_deduplication_partially_aggregates_before_shuffle_and_open_price_is_pruned(
    plan,
):
    plan_text = plan(rolling_drawdown)
    assert plan_text.index("partial_max") < plan_text.index("hashpartitioning(ticker")
    assert "open_price" not in plan_text


def test_date_filter_is_pushed_down_to_scan(plan):
    assert "LessThanOrEqual(trade_date,2025-06-20)" in plan(dip_scorecard)


def test_daily_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan(deepest_dips))


@pytest.mark.parametrize(
    "job",
    [
        dip_scorecard,
        benchmark_beta,
        portfolio_daily_value,
        monthly_best_signal,
        restated_signals,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(plan, job):
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan(job)
    )
