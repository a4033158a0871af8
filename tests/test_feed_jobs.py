"""Tests for the stored output of the price and holdings jobs, including failure recovery and idempotency."""

import csv
import re
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lowtide.catalog import jobs
from lowtide.operators.ledger import StaleStoreError
from lowtide.plans.feeds.coverage import market_snapshot
from lowtide.plans.feeds.downloads import ingest_feed_files, merge_feeds
from lowtide.plans.feeds.landed import clean_bars, upsert_bars
from lowtide.plans.indicators.tables import (
    daily_metrics_export,
    metrics_backfill,
    refresh_indicators,
)
from lowtide.plans.portfolios.holdings import read_holding_files, replace_holdings
from lowtide.plans.screening.market import dip_signals
from lowtide.plans.strategy.state import daily_strategy_run
from lowtide.settings import DEFAULT_DAY
from lowtide.sources.store import Store
from tests.comparing import (
    assert_matches_reference_sql,
    assert_rows_equal,
    run_reference_sql,
    to_sorted_rows,
)
from tests.tables import make_raw_bar, evening, make_price_history, listing


def test_invalid_row_is_quarantined_and_does_not_overwrite_valid_row(
    spark, tables, output
):
    day = DEFAULT_DAY
    raw_bars = [
        make_raw_bar("A", day, 30, evening(day, 0)),
        make_raw_bar("A", day, 11, evening(day, 1)),
        make_raw_bar("A", day, 12, evening(day, 1), open_price=-1),
        make_raw_bar("A", day, 13, evening(day, 2), open_price=-1, volume=-5),
    ]
    data_dir = tables(raw_bars=raw_bars)
    assert to_sorted_rows(
        clean_bars(spark, data_dir, output), "open_price", "close_price"
    ) == [(None, 12)]
    source_metadata = (f"file:{data_dir}/raw_bars.parquet", None)
    assert to_sorted_rows(Store(spark, output).read("quarantine")) == [
        (*raw_bars[3], *source_metadata, "volume", "negative")
    ]


def test_merge_feeds_quarantines_by_source(spark, awkward_dir, output):
    merge_feeds(spark, awkward_dir, output)
    assert set(to_sorted_rows(Store(spark, output).read("quarantine"), "source")) == {
        ("landed",),
        ("file",),
        ("wide",),
    }


class TestStoppedAndRepeated:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(
        cls, spark, awkward_dir, stop_at_commit, side_by_side, tmp_path_factory
    ):
        base_dir = tmp_path_factory.mktemp("repeated")

        def interrupt_and_rerun(name):
            job, output = jobs()[name], str(base_dir / name)
            for after_commit in (True, False):
                with stop_at_commit(output, after_commit):
                    job(spark, awkward_dir, output)
            job(spark, awkward_dir, output)
            return job(spark, awkward_dir, output), Store(spark, output)

        return side_by_side(interrupt_and_rerun)

    @pytest.mark.parametrize(
        "name",
        [
            "upsert_bars",
            "refresh_indicators",
            "ingest_feed_files",
            "replace_holdings",
            "metrics_backfill",
        ],
    )
    def test_no_rows_are_lost_or_duplicated(self, outcomes, awkward_dir, name):
        result_df, store = outcomes[name].result()
        assert_matches_reference_sql(result_df, awkward_dir, name)
        if name in ("upsert_bars", "refresh_indicators"):
            assert store.read("quarantine").count() == len(
                run_reference_sql(awkward_dir, "rejected_bars")
            )

    @pytest.mark.parametrize(
        ("name", "job"),
        [
            ("upsert_bars", daily_metrics_export),
            ("refresh_indicators", daily_strategy_run),
        ],
    )
    def test_downstream_jobs_can_read_from_store(
        self, spark, outcomes, awkward_dir, name, job
    ):
        _, store = outcomes[name].result()
        assert_matches_reference_sql(
            job(spark, awkward_dir, price_store=store.location),
            awkward_dir,
            job.__name__,
        )


def test_refresh_writes_only_affected_rows(spark, tables, output):
    last_day = date(2025, 6, 10)
    correction = make_raw_bar(
        "A", last_day - timedelta(days=2), 5, evening(DEFAULT_DAY)
    )
    refetch = make_raw_bar("B", last_day - timedelta(days=9), 10, evening(DEFAULT_DAY))
    raw_bars = [
        *make_price_history("A", [10] * 40, last_day),
        *make_price_history("B", [10] * 40, last_day),
        correction,
        refetch,
    ]
    refresh_indicators(spark, tables(raw_bars=raw_bars), output)
    written_df = spark.read.parquet(Store(spark, output).folders("indicators")[-1])
    assert to_sorted_rows(written_df, "ticker", "bar_no") == [
        ("A", 38),
        ("A", 39),
        ("A", 40),
    ]


def test_price_store_is_opt_in_and_raises_when_stale(spark, tables):
    *earlier_bars, last_bar = make_price_history("A", [100] * 20 + [50])
    data_dir = tables(raw_bars=earlier_bars)
    upsert_bars(spark, data_dir, f"{data_dir}/bars")
    tables(raw_bars=[*earlier_bars, last_bar])
    assert to_sorted_rows(dip_signals(spark, data_dir), "price") == [(50,)]
    with pytest.raises(StaleStoreError):
        dip_signals(spark, data_dir, price_store=f"{data_dir}/bars")

    # The upsert ingests rows missing from the store even when fetched_from is later than their fetch time.
    upsert_bars(spark, data_dir, f"{data_dir}/bars", fetched_from=date(2026, 1, 1))
    assert to_sorted_rows(
        dip_signals(spark, tables(raw_bars=[]), price_store=f"{data_dir}/bars"), "price"
    ) == [(50,)]


def test_daily_refresh_prunes_old_partitions_and_applies_late_corrections(
    spark, tables, output
):
    *existing_bars, latest_bar = make_price_history(
        "A", [10 + i % 7 for i in range(800)]
    )
    paused_bars = make_price_history("PAUSED", range(10, 40), date(2024, 12, 31))
    refresh_indicators(
        spark,
        tables(raw_bars=existing_bars + paused_bars),
        output,
        fetched_from=DEFAULT_DAY,
    )

    # Deliberately corrupt the files in older partitions so that reading any of them would fail.
    old_files = {
        path: path.read_bytes()
        for path in Path(output).glob("*/*/month=202[34]*/*.parquet")
    }
    for path, content in old_files.items():
        path.write_bytes(bytes(len(content)))
    refresh_indicators(
        spark,
        tables(raw_bars=[*existing_bars, *paused_bars, latest_bar]),
        output,
        fetched_from=DEFAULT_DAY,
    )
    for path, content in old_files.items():
        path.write_bytes(content)

    tomorrow = DEFAULT_DAY + timedelta(days=1)
    late_bars = [
        make_raw_bar("A", date(2023, 9, 1), 99, evening(tomorrow)),
        make_raw_bar("PAUSED", tomorrow, 5),
    ]
    for count in (1, 2):
        data_dir = tables(
            raw_bars=[*existing_bars, *paused_bars, latest_bar, *late_bars[-count:]]
        )
        columns = ("ticker", "trade_date", "close_price", "drawdown", "rsi")
        refreshed_df = refresh_indicators(
            spark, data_dir, output, fetched_from=tomorrow
        )
        assert_rows_equal(
            to_sorted_rows(refreshed_df, *columns),
            to_sorted_rows(run_reference_sql(data_dir, "screened_bars"), *columns),
        )
    assert len(old_files) > 30


def test_upsert_outcomes_are_relative_to_initial_load(spark, tables, output):
    initial_day = date(2025, 5, 30)
    first_merge_day = date(2025, 6, 2)
    second_merge_day = date(2025, 6, 3)
    closes = {
        "NEW": (None, 1, 1),
        "BACK": (1, 2, 1),
        "MOVED": (1, 2, 2),
        "SAME": (1, 1, None),
    }
    raw_bars = []
    for batch_no, fetched_on in enumerate(
        (initial_day, first_merge_day, second_merge_day)
    ):
        batch_closes = {
            ticker: versions[batch_no]
            for ticker, versions in closes.items()
            if versions[batch_no]
        }
        raw_bars += [
            make_raw_bar(ticker, initial_day, close, evening(fetched_on))
            for ticker, close in batch_closes.items()
        ]
        if batch_no:
            merged_df = upsert_bars(
                spark, tables(raw_bars=raw_bars), output, fetched_from=fetched_on
            )
    expected = {
        "NEW": "inserted",
        "BACK": "unchanged",
        "MOVED": "updated",
        "SAME": "unchanged",
    }
    assert dict(to_sorted_rows(merged_df, "ticker", "outcome")) == expected


def test_rejected_downloads_are_stored_with_raw_body(spark, tables, output):
    # The second file is deliberately truncated.
    bodies = [
        "head\n2025-06-20,1,1,1,1,1",
        "head\n2025-06-20,1,1,1,1,1\n2025-06-19,1,",
        "try again later",
    ]
    data_dir = tables(
        feed_files=[
            (file_id, "A", evening(DEFAULT_DAY), body)
            for file_id, body in enumerate(bodies)
        ]
    )
    assert to_sorted_rows(ingest_feed_files(spark, data_dir, output), "file_id") == [
        (0,)
    ]
    rejected_rows = to_sorted_rows(
        Store(spark, output).read("rejected_files"), "file_id", "status", "body"
    )
    assert rejected_rows == [(1, "failed", bodies[1]), (2, "empty", bodies[2])]


def test_export_is_sorted_and_overwritten_only_by_non_empty_results(
    spark, tables, output
):
    def read_export():
        [folder] = Store(spark, output).folders("metrics")
        parts = [
            list(csv.reader(part.read_text().splitlines()))
            for part in sorted(Path(folder).glob("*.csv"))
        ]
        assert all(part[0] == result_df.columns for part in parts)
        return [row for part in parts for row in part[1:]]

    tickers = ["Z", ' A,"1"', "SECTOR0"]
    tracked_tickers = [*tickers[:2], "YOUNG", "ABSENT", "Z"]
    data_dir = tables(
        raw_bars=[
            row
            for ticker in tickers
            for row in make_price_history(ticker, range(10, 40))
        ]
        + make_price_history("YOUNG", [1] * 19),
        tracked_tickers=[(i, ticker, None) for i, ticker in enumerate(tracked_tickers)],
    )
    result_df = daily_metrics_export(spark, data_dir, output)
    assert len(read_export()) == result_df.count() == 2 * 11
    assert to_sorted_rows(Store(spark, output).read("skipped_tickers"), "ticker") == [
        ("ABSENT",),
        ("YOUNG",),
    ]

    short_lookback_df = daily_metrics_export(spark, data_dir, output, lookback_days=20)
    expected = [
        [day, ticker] for ticker in tickers[:2] for day in ("2025-06-19", "2025-06-20")
    ]
    assert [row[:2] for row in read_export()] == expected
    assert {tuple(map(float, row[2:])) for row in read_export()} == {
        row[2:] for row in to_sorted_rows(short_lookback_df)
    }

    assert daily_metrics_export(spark, data_dir, output, sector_fund="ABSENT").isEmpty()
    assert [row[:2] for row in read_export()] == expected

    daily_metrics_export(
        spark, data_dir, output, sector_fund="ABSENT", keep_without_sector=True
    )
    assert [row[-1] for row in read_export()] == [""] * 2 * 11


@pytest.mark.usefixtures("as_if_large")
def test_fixed_folder_contains_latest_export_as_plain_csv(
    spark, tables, tmp_path, output
):
    def export_and_read(**options):
        daily_metrics_export(
            spark, data_dir, output, fixed_folder=str(export_dir), **options
        )
        parts = [
            csv.DictReader(part.read_text().splitlines())
            for part in sorted(export_dir.glob("*.csv"))
        ]
        return len(parts), [row["trade_date"] for part in parts for row in part]

    export_dir = tmp_path / "my exports"
    data_dir = tables(
        raw_bars=make_price_history("SECTOR0", range(10, 40)),
        tracked_tickers=[(1, "SECTOR0", None)],
    )
    n_parts, days = export_and_read()
    assert n_parts > 2 and days == [f"2025-06-{day}" for day in range(10, 21)]
    assert export_and_read(lookback_days=20) == (n_parts, days[-2:])
    with pytest.raises(ValueError, match="no copy of metrics"):
        daily_metrics_export(
            spark, data_dir, str(tmp_path / "other"), fixed_folder=str(export_dir)
        )


def test_backfill_keeps_rows_without_sector_fund_and_partitions_by_year(
    spark, tables, output
):
    stored_df = metrics_backfill(
        spark,
        tables(raw_bars=make_price_history("A", range(10, 40), date(2025, 1, 5))),
        output,
    )
    assert stored_df.filter(F.col("sector_close").isNull()).count() == 11
    [folder] = Store(spark, output).folders("metrics")
    assert sorted(path.name for path in Path(folder).glob("year=*")) == [
        "year=2024",
        "year=2025",
    ]


def test_snapshot_withholds_incomplete_portfolios_and_is_reused_until_refreshed(
    spark, tables, output
):
    def run_snapshot(**options):
        published_df = market_snapshot(
            spark, data_dir, output, always_fetched=["A"], **options
        )
        return to_sorted_rows(published_df, "portfolio_id", "ticker")

    data_dir = tables(
        raw_bars=make_price_history("A", [1]),
        universe=listing(1, "A") + listing(2, "B"),
    )
    assert run_snapshot() == [(1, "A")]
    assert to_sorted_rows(
        Store(spark, output).read("withheld"), "portfolio_id", "ticker"
    ) == [(2, "B")]
    tables(raw_bars=make_price_history("A", [1]) + make_price_history("B", [1]))
    assert run_snapshot() == [(1, "A")]
    assert run_snapshot(force_refresh=True) == [(1, "A"), (2, "A"), (2, "B")]


def test_invalid_uploads_are_reported_with_reason(spark, awkward_dir, output):
    read_holding_files(spark, awkward_dir, output)
    problems = dict(
        to_sorted_rows(
            Store(spark, output).read("unusable_uploads"), "upload_id", "problem"
        )
    )
    assert problems == {
        2: "no_rows",
        3: "missing_file",
        7: "missing_columns",
        9: "missing_columns",
    }


def test_late_arriving_older_upload_is_ignored(spark, tables, output):
    def apply_upload(upload_id, days_later, ticker):
        upload = (
            upload_id,
            1,
            evening(DEFAULT_DAY, days_later),
            f"Ticker,Shares\n{ticker},1",
        )
        return to_sorted_rows(
            replace_holdings(spark, tables(holding_files=[upload]), output),
            "portfolio_id",
            "ticker",
        )

    tables(holdings=[(1, "OLD", 1), (2, "KEPT", 1)])
    assert (
        apply_upload(1, 5, "NEW")
        == apply_upload(2, 4, "STALE")
        == [(1, "NEW"), (2, "KEPT")]
    )
    assert apply_upload(3, 6, "NEWER") == [(1, "NEWER"), (2, "KEPT")]
