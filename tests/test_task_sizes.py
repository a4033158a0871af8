"""Task counts for chained window functions must scale with input size, even if the session has few shuffle partitions."""

import time

import pytest

from lowtide.catalog import jobs
from lowtide.operators import sizing
from lowtide.operators.indicators import SCREEN_COLUMNS, extend_screen_indicators
from lowtide.settings import DEFAULT_DAY
from lowtide.sources.tables import empty_table
from tests.tables import (
    make_dip_history,
    create_input_df,
    listing,
    make_open_portfolios,
    make_runs,
    write_tables,
)

ROWS_PER_TASK = 20
TICKERS = [f"T{number}" for number in range(20)]
PRICE_ROWS = [
    row for ticker in TICKERS for row in make_dip_history(ticker, DEFAULT_DAY, 50)
]


@pytest.fixture(scope="module", autouse=True)
def small_tasks():
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
        yield


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("dips"),
        raw_bars=PRICE_ROWS + make_dip_history("BENCH0", DEFAULT_DAY, 50),
        universe=listing(1, *TICKERS),
        portfolios=make_open_portfolios(1),
        holdings=[(1, TICKERS[0], 1.0)],
        runs=make_runs(1, DEFAULT_DAY),
    )


def test_incremental_indicator_partitions_scale_with_row_count(spark):
    tails_df = empty_table(spark, SCREEN_COLUMNS)
    closes_df = create_input_df(spark, "raw_bars", PRICE_ROWS)
    indicators_df = extend_screen_indicators(
        tails_df, closes_df, n_rows=len(PRICE_ROWS)
    )
    assert indicators_df.rdd.getNumPartitions() >= len(PRICE_ROWS) / ROWS_PER_TASK


TASK_SIZE_JOBS = [
    "walk_forward_limits",
    "restated_signals",
    "dip_report",
    "weekly_report_narrative",
    "weekly_summary",
    "approx_signal_reach",
    "backtest_returns",
    "best_signal_of_day",
    "briefing_messages",
    "custom_limit_signals",
    "daily_briefing",
    "first_signal_outcomes",
    "monthly_best_outcomes",
    "monthly_best_signal",
    "weekly_signal_log",
    "run_signals",
    "save_strategy_state",
    "strategy_backtest",
    "dip_recovery",
]


@pytest.fixture(scope="class")
def widest_stages(spark, data_dir, side_by_side):
    def measure_max_stage_tasks(job_name):
        job_group = f"task sizes of {job_name}"
        tracker = spark.sparkContext.statusTracker()
        spark.sparkContext.setJobGroup(job_group, job_group)
        jobs()[job_name](spark, data_dir).collect()
        # The status tracker is updated asynchronously, so wait for it to record the job.
        time.sleep(1)
        job_infos = filter(
            None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        )
        stage_infos = filter(
            None,
            (
                tracker.getStageInfo(stage_id)
                for job in job_infos
                for stage_id in job.stageIds
            ),
        )
        return max(stage.numTasks for stage in stage_infos)

    return side_by_side(measure_max_stage_tasks)


class TestJobs:
    @pytest.mark.parametrize("name", TASK_SIZE_JOBS)
    def test_task_count_scales_with_price_row_count(self, widest_stages, name):
        assert widest_stages[name].result() >= len(PRICE_ROWS) / ROWS_PER_TASK
