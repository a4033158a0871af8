"""Tests for the ledger of ingested price files and the rejection of stale stores that are missing files."""

import json
import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lowtide.operators import ledger
from lowtide.operators.ledger import StaleStoreError
from lowtide.plans.feeds.landed import clean_bars, price_file_ledger, upsert_bars
from lowtide.plans.screening.market import dip_signals
from lowtide.settings import DEFAULT_DAY
from lowtide.sources.schemas import TABLE_SCHEMAS
from lowtide.sources.store import Store
from lowtide.streaming.feeds import stream_bar_upserts
from tests.comparing import to_sorted_rows
from tests.tables import (
    build_arrow_table,
    corrupt_file,
    make_raw_bar,
    make_dip_history,
    evening,
)

YESTERDAY = DEFAULT_DAY - timedelta(days=1)


def line(row: tuple) -> str:
    return json.dumps(dict(zip(TABLE_SCHEMAS["raw_bars"], row)), default=str)


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))


def entries(ledger_df):
    columns = ("load_no", "n_records", "n_broken", "n_invalid", "n_bars")
    return {
        os.path.basename(file): tuple(values)
        for file, *values in to_sorted_rows(ledger_df, "file", *columns)
    }


def test_each_file_is_ingested_exactly_once_and_recorded(
    spark, tmp_path, output, stop_at_commit, monkeypatch
):
    landing_dir = tmp_path / "landing"
    first_bar = make_raw_bar("A", DEFAULT_DAY, 10)
    # This record is deliberately truncated.
    truncated_line = line(make_raw_bar("CUT", DEFAULT_DAY, 1))[:-20]
    other_bars = [make_raw_bar("B", DEFAULT_DAY, 20), make_raw_bar("B", YESTERDAY, -1)]
    write_lines(
        landing_dir / "first.json",
        line(first_bar),
        truncated_line,
        line(first_bar),
        *map(line, other_bars),
    )
    assert entries(price_file_ledger(spark, str(landing_dir), output)) == {
        "first.json": (1, 5, 1, 1, 2)
    }

    corrupt_file(landing_dir / "first.json")
    write_lines(
        landing_dir / "a b/older.json",
        line(make_raw_bar("A", YESTERDAY, 9)),
        line(first_bar),
    )
    write_lines(
        landing_dir / "fix[1].json",
        line(make_raw_bar("B", DEFAULT_DAY, 21, evening(DEFAULT_DAY, 1))),
    )
    write_lines(landing_dir / "empty.json")
    with stop_at_commit(output):
        price_file_ledger(spark, str(landing_dir), output)
    with pytest.raises(StaleStoreError, match="lacks 3 of the landed files"):
        dip_signals(spark, str(tmp_path), price_store=output)

    monkeypatch.setattr(ledger, "FILES_PER_STEP", 2)
    expected = {
        "first.json": (1, 5, 1, 1, 1),
        "older.json": (2, 2, 0, 0, 1),
        "fix%5B1%5D.json": (2, 1, 0, 0, 1),
        "empty.json": (2, 0, 0, 0, 0),
    }
    assert [
        entries(price_file_ledger(spark, str(landing_dir), output)) for _ in range(2)
    ] == [expected] * 2
    assert dip_signals(spark, str(tmp_path), price_store=output).isEmpty()

    store = Store(spark, output)
    assert to_sorted_rows(store.read("bars"), "ticker", "close_price") == [
        ("A", 10),
        ("A", 9),
        ("B", 21),
    ]
    quarantined_rows = to_sorted_rows(store.read("quarantine"), "broken_text", "file")
    assert quarantined_rows == [
        (text, f"file:{landing_dir}/first.json") for text in (truncated_line, None)
    ]
    with pytest.raises(ValueError, match="keeps the json files of"):
        price_file_ledger(spark, str(tmp_path), output)


@pytest.mark.parametrize("merge", [upsert_bars, stream_bar_upserts])
def test_store_is_stale_even_if_new_file_has_no_newer_rows(
    spark, tmp_path, output, merge
):
    *earlier_bars, last_bar = make_dip_history("A", DEFAULT_DAY, 50)
    table_dir = tmp_path / "raw_bars.parquet"
    data_dir = str(tmp_path)
    table_dir.mkdir()
    pq.write_table(
        build_arrow_table(
            "raw_bars", [*earlier_bars, make_raw_bar("B", DEFAULT_DAY, 1)]
        ),
        table_dir / "1.parquet",
    )
    merge(spark, data_dir, output)
    pq.write_table(build_arrow_table("raw_bars", [last_bar]), table_dir / "2.parquet")
    with pytest.raises(StaleStoreError, match="2.parquet"):
        dip_signals(spark, data_dir, price_store=output)
    merge(spark, data_dir, output)
    assert to_sorted_rows(
        dip_signals(spark, data_dir, price_store=output), "price"
    ) == [(50,)]


def test_old_row_in_rewritten_file_is_upserted_without_quarantine_duplicates(
    spark, tables, output
):
    rows = [make_raw_bar("A", DEFAULT_DAY, 10), make_raw_bar("A", DEFAULT_DAY, -1)]
    upsert_bars(spark, tables(raw_bars=rows), output)
    merged_df = upsert_bars(
        spark, tables(raw_bars=[*rows, make_raw_bar("A", YESTERDAY, 9)]), output
    )
    assert sorted(to_sorted_rows(merged_df, "close_price")) == [(9,), (10,)]
    assert Store(spark, output).read("quarantine").count() == 1
    assert to_sorted_rows(
        ledger.read_ledger(Store(spark, output)), "n_records", "n_invalid", "n_bars"
    ) == [(3, 1, 2)]


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_malformed_record_is_quarantined_with_raw_text(
    spark, tmp_path, output, file_format
):
    rows = [make_raw_bar("A", DEFAULT_DAY, 10), make_raw_bar("B", DEFAULT_DAY, 20)]
    path = tmp_path / f"raw_bars.{file_format}"
    csv_lines = (",".join(map(str, row)) for row in [TABLE_SCHEMAS["raw_bars"], *rows])
    *complete_lines, last_line = csv_lines if file_format == "csv" else map(line, rows)
    # The last record is deliberately truncated in the middle of its volume field.
    write_lines(
        path,
        *complete_lines,
        truncated_line := last_line[: last_line.index("1000") + 2],
    )
    assert to_sorted_rows(clean_bars(spark, str(tmp_path), output), "ticker") == [
        ("A",)
    ]
    assert to_sorted_rows(
        Store(spark, output).read("quarantine"), "broken_text", "file"
    ) == [(truncated_line, f"file:{path}")]
