"""Tests for the command-line interface."""

from datetime import date

import pytest

from lowtide.catalog import jobs
from lowtide.cli import main
from lowtide.sources.store import Store
from tests.comparing import to_sorted_rows
from tests.tables import make_dip_history, listing


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("lowtide.cli.build_session", lambda name: spark)


def test_job_applies_options_and_writes_output(spark, tables, output, capsys):
    data_dir = tables(
        raw_bars=make_dip_history("A", date(2025, 7, 4), 5), universe=listing(1, "A")
    )
    options = ["--day", "2025-07-04", "--drawdown-limit", "-0.6"]
    main(["dip_scorecard", "--data-dir", data_dir, "--output", output, *options])
    assert to_sorted_rows(
        Store(spark, output).read("dip_scorecard"), "drawdown", "is_signal"
    ) == [(-0.5, False)]
    assert "Towards Dip" in capsys.readouterr().out


def test_option_accepts_multiple_values(spark, tables, output):
    options = ["--drawdown-limits", "-0.4", "-0.6", "--rsi-limits", "50"]
    main(
        [
            "limit_sweep",
            "--data-dir",
            tables(raw_bars=make_dip_history("A", date(2025, 7, 4), 5)),
            "--output",
            output,
            *options,
        ]
    )
    assert dict(
        to_sorted_rows(
            Store(spark, output).read("limit_sweep"), "drawdown_limit", "n_signals"
        )
    ) == {-0.4: 1, -0.6: 0}


def test_missing_table_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["clean_bars", "--data-dir", str(tmp_path)])
    assert "has no table raw_bars" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["best_signal_of_day", "--best-by", "depth"], "invalid choice: 'depth'"),
        (["dip_report", "--link-template", "x/{symbol}"], "may only name ticker"),
    ],
)
def test_invalid_option_exits_with_error_message(tables, capsys, command, message):
    with pytest.raises(SystemExit):
        main([*command, "--data-dir", tables()])
    assert message in capsys.readouterr().err


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert set(jobs()) <= set(capsys.readouterr().out.split())
