"""Tests for report text and the side tables written with each report."""

from datetime import date
from pathlib import Path

import pytest

from lowtide.plans.reports.daily import briefing_messages, dip_report
from lowtide.plans.reports.evening import evening_reports
from lowtide.plans.reports.weekly import weekly_report_narrative, weekly_summary
from lowtide.plans.strategy.state import daily_strategy_run
from lowtide.settings import DEFAULT_DAY, ScreenRules
from lowtide.sources.store import Store
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.tables import (
    make_price_history,
    listing,
    make_open_portfolios,
    make_runs,
    make_state_json,
)

# Stub language model: omits one chart placeholder, and times out if the prompt contains no signal.
FAKE_MODEL_SOURCE = """
def reply(prompt):
    if "€93.00" not in prompt:
        raise TimeoutError
    return "A quiet week.\\n\\n[CHART_PORTFOLIO_HEALTH]"
"""


@pytest.fixture
def data_dir(tables):
    return tables(
        raw_bars=make_price_history("DIP", [100] * 20 + [93])
        + make_price_history("UP", [10] * 19 + [12, 11.9999]),
        universe=listing(1, "UP", "DIP", "NONE") + listing(2, "UP"),
        portfolios=make_open_portfolios(1, 2, 3),
        state_files=[(1, make_state_json(11_000, 5))],
        holdings=[(1, "DIP", 1), (2, None, None)],
        runs=[
            run
            for portfolio_id in (1, 2, 3)
            for run in make_runs(portfolio_id, DEFAULT_DAY)
        ],
    )


def test_dip_report_formats_rows_and_writes_chart_series(spark, data_dir, output):
    first, second = to_sorted_rows(
        dip_report(spark, data_dir, output, link_template="q/{ticker}?6M")
    )
    assert first[2:] == (
        "Daily Portfolio Dip Report: 2025-06-20 - 1 Opportunities Found!",
        [
            "UP|-0.00%|99.99|No|No|Towards Dip|No|q/UP?6M",
            "DIP|-7.00%|0.00|Yes|Yes|Towards Dip|Yes|q/DIP?6M",
            "NONE|N/A|N/A|No|No|N/A|No|q/NONE?6M",
        ],
    )
    assert second[2].endswith(
        "No immediate dip buying opportunities were identified today."
    )
    assert (
        to_sorted_rows(Store(spark, output).read("chart_series"), "ticker")
        == [("DIP",)] * 2
    )


def test_dip_report_is_empty_on_weekends(spark, data_dir, output):
    assert dip_report(spark, data_dir, output, day=date(2025, 6, 21)).isEmpty()
    assert not Path(output).exists()


def test_briefing_message_formats_fields(spark, data_dir):
    assert to_sorted_rows(briefing_messages(spark, data_dir))[0][2:] == (
        "Daily Briefing: June 20, 2025",
        "Friday, June 20",
        "Actionable Update",
        "€12,000.00",
        "DIP €93.00 (as of 2025-06-20)",
        "- **DIP:** RSI: 0.00, Drawdown: -7.00%",
    )


def test_weekly_summary_skips_portfolios_without_holdings(spark, data_dir, output):
    plans = to_sorted_rows(
        weekly_summary(spark, data_dir, output), "portfolio_id", "plan"
    )
    assert plans == [(1, "wait_for_lower_price"), (2, "wait_for_signal")]
    assert to_sorted_rows(Store(spark, output).read("skipped_portfolios")) == [(3,)]


def test_narrative_uses_template_without_model(spark, data_dir):
    first, second = to_sorted_rows(
        weekly_report_narrative(spark, data_dir),
        "portfolio_id",
        "written_by",
        "report_markdown",
    )
    assert first[1] == second[1] == "template"
    assert {
        "- Cash ready to deploy: €12,000.00",
        "- 2025-06-20: DIP at €93.00 (RSI: 0.00)",
        "- UP: 20.00%",
        "[CHART_PORTFOLIO_HEALTH]",
        "[CHART_PERFORMANCE_COMPARISON]",
        "Continue to hold our €12,000.00 cash, looking for an entry in DIP below €93.00.",
    } <= set(first[2].splitlines())
    assert second[2].endswith(
        "Continue to hold our €1,000.00 cash and wait for a compelling dip signal to emerge."
    )


def test_model_narrative_restores_placeholders_and_falls_back_to_template_on_error(
    spark, data_dir, tmp_path
):
    (tmp_path / "fake_model.py").write_text(FAKE_MODEL_SOURCE, encoding="utf-8")
    spark.sparkContext.addPyFile(str(tmp_path / "fake_model.py"))
    reports_df = weekly_report_narrative(spark, data_dir, model="fake_model:reply")
    first, second = to_sorted_rows(
        reports_df, "portfolio_id", "written_by", "report_markdown"
    )
    assert first[1:] == (
        "model",
        "A quiet week.\n\n[CHART_PORTFOLIO_HEALTH]\n\n[CHART_PERFORMANCE_COMPARISON]",
    )
    assert second[1] == "template" and second[2].startswith(
        "# Weekly Report: June 20, 2025"
    )


def test_reports_can_be_filtered_by_day(spark, data_dir, tables):
    tables(runs=make_runs(1, date(2025, 5, 30), DEFAULT_DAY, date(2025, 7, 4)))
    messages_df = briefing_messages(spark, data_dir, day=DEFAULT_DAY)
    assert to_sorted_rows(messages_df, "run_date", "cash_text") == [
        (DEFAULT_DAY, "€12,000.00")
    ]
    summaries_df = weekly_summary(spark, data_dir, day=DEFAULT_DAY)
    assert to_sorted_rows(summaries_df, "run_date", "signal_log") == [
        (DEFAULT_DAY, ["DIP"])
    ]


def test_evening_reports_resume_from_daily_run_state_and_are_idempotent(
    spark, data_dir, tables, output, stop_at_commit
):
    closes = {"DIP": [100] * 20 + [93], "UP": [10] * 20 + [12], "BENCH0": [4] * 7 + [5]}
    tables(
        raw_bars=[
            row for series in closes.items() for row in make_price_history(*series)
        ]
    )
    daily_strategy_run(spark, data_dir, output, date(2025, 6, 19))
    tables(state_files=[])
    with stop_at_commit(output):
        evening_reports(spark, data_dir, output)
    first, second, third = reports = to_sorted_rows(
        evening_reports(spark, data_dir, output)
    )
    assert to_sorted_rows(evening_reports(spark, data_dir, output)) == reports

    weeks = [(date(2025, 6, 13), 100.0, 100.0), (DEFAULT_DAY, 93.0, 125.0)]
    expected = (
        "Actionable Update",
        "€12,000.00",
        "DIP €93.00 (as of 2025-06-20)",
        "- **DIP:** RSI: 0.00, Drawdown: -7.00%",
        True,
        "Continue to hold our €12,000.00 cash, looking for an entry in DIP below €93.00.",
        "The following dip signals were observed this week:\n- 2025-06-20: DIP at €93.00 (RSI: 0.00)",
        [{"ticker": "UP", "change_pct": 20.0}, {"ticker": "DIP", "change_pct": -7.0}],
        [
            dict(zip(("week_end", "portfolio_index", "benchmark_index"), week))
            for week in weeks
        ],
    )
    assert_rows_equal([first], [(1, "Daily Briefing: June 20, 2025", *expected)])
    assert second[8:] == (
        "No official dip signals were identified this week.",
        expected[-2][:1],
        [],
    )
    assert third[2:] == (
        "Holding",
        "€1,000.00",
        None,
        None,
        False,
        None,
        None,
        None,
        None,
    )

    saturday_df = evening_reports(
        spark, data_dir, output, date(2025, 6, 21), rules=ScreenRules(rsi_limit=40)
    )
    assert (
        to_sorted_rows(saturday_df, "status", "has_weekly", "comparison")
        == [("Holding", False, None)] * 3
    )
    store = Store(spark, output)
    assert store.read("reports").count() == 6 and to_sorted_rows(
        store.read("skipped_weekly")
    ) == [(3, DEFAULT_DAY)]
