"""Tests for source readers and state JSON serialization."""

import json
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lowtide.operators import bars
from lowtide.plans.strategy.state import daily_strategy_run
from lowtide.session import get_shared_folder
from lowtide.sources import state_json, wide_frames
from lowtide.sources.schemas import TABLE_SCHEMAS
from lowtide.sources.tables import FORMAT_OPTIONS, MissingColumnsError, read_table
from tests.comparing import to_sorted_rows
from tests.tables import (
    create_input_df,
    make_price_history,
    make_open_portfolios,
    make_saved_signal,
    make_state_json,
)


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_all_file_formats_return_same_bars(spark, awkward_dir, tmp_path, file_format):
    raw_df = read_table(spark, awkward_dir, "raw_bars").filter(F.col("ticker") != "")
    reordered_df = raw_df.select(F.lit("x").alias("extra"), *reversed(raw_df.columns))
    reordered_df.write.save(
        f"{tmp_path}/raw_bars.{file_format}",
        format=file_format,
        **FORMAT_OPTIONS[file_format],
    )
    assert to_sorted_rows(
        bars.deduplicate(read_table(spark, str(tmp_path), "raw_bars"))
    ) == to_sorted_rows(bars.deduplicate(raw_df))


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_missing_required_columns_raise_descriptive_error(spark, tmp_path, file_format):
    raw_df = create_input_df(spark, "raw_bars", make_price_history("A", [1, 2])).drop(
        "open_price", "close_price", "volume"
    )
    raw_df.write.save(
        f"{tmp_path}/raw_bars.{file_format}",
        format=file_format,
        **FORMAT_OPTIONS[file_format],
    )
    with pytest.raises(
        MissingColumnsError, match="required columns close_price, volume$"
    ):
        read_table(spark, str(tmp_path), "raw_bars")


def test_non_numeric_value_rejects_only_its_row_and_open_price_is_optional(
    spark, tmp_path
):
    # The second row is intentionally malformed.
    (tmp_path / "raw_bars.csv").write_text(
        "ticker,trade_date,high_price,low_price,close_price,volume,fetched_at\n"
        "A,2025-06-19,2,1,1.5,10,2025-06-19T21:00:00\n"
        "A,2025-06-20,2,1,abc,10,2025-06-20T21:00:00\n"
    )
    raw_df = read_table(spark, str(tmp_path), "raw_bars")
    assert to_sorted_rows(bars.deduplicate(raw_df), "open_price", "close_price") == [
        (None, 1.5)
    ]
    assert to_sorted_rows(
        bars.filter_invalid_rows(raw_df), "trade_date", "bad_column"
    ) == [(date(2025, 6, 20), "close_price")]


@pytest.mark.parametrize("step", [1, -1], ids=["incomplete first", "complete first"])
def test_json_read_is_independent_of_row_order(spark, tmp_path, step):
    records = [
        dict(zip(TABLE_SCHEMAS["raw_bars"], row))
        for row in make_price_history("A", [1] * 1550)
    ]
    for record in records[:1500]:
        del record["volume"]
    (tmp_path / "raw_bars.json").write_text(
        "\n".join(json.dumps(record, default=str) for record in records[::step])
    )
    assert bars.deduplicate(read_table(spark, str(tmp_path), "raw_bars")).count() == 50


def test_standalone_state_files_raise_instead_of_using_default_state(spark, tmp_path):
    create_input_df(spark, "portfolios", make_open_portfolios(7)).write.parquet(
        f"{tmp_path}/portfolios.parquet"
    )
    (tmp_path / "state_files").mkdir()
    (tmp_path / "state_files/7.json").touch()
    with pytest.raises(FileNotFoundError, match="no table state_files"):
        daily_strategy_run(spark, str(tmp_path))


def test_tickers_missing_required_fields_are_reported(spark, awkward_dir):
    incomplete_df = wide_frames.find_incomplete_tickers(
        read_table(spark, awkward_dir, "wide_frames")
    )
    assert to_sorted_rows(incomplete_df) == [
        (1, "MEGA01", ["Close", "Volume"]),
        (3, "MEGA01", ["Close", "Volume"]),
    ]


def test_parse_state_loads_only_complete_and_well_typed_json(spark):
    valid = [
        '{"cash_on_hand": 1e3}',
        ' {"memo": {"a": [1], "a": 2}, "cash_on_hand": -0.5, "last_capital_injection_month": null}\n',
        make_state_json(1, 13, make_saved_signal(price=3, note="extra")),
    ]
    # Each of these payloads is intentionally invalid.
    corrupt = [
        "",
        " ",
        "null",
        "7",
        "{}",
        f"[{make_state_json()}]",
        make_state_json()[:-1],
    ]
    corrupt += [
        make_state_json() + suffix
        for suffix in (" x", "}", "]", ', "memo": 1', make_state_json())
    ]
    corrupt += ["{'cash_on_hand': 1}", '{"Cash_On_Hand": 1}', '{"cash_on_hand": 1e999}']
    corrupt += [
        make_state_json(cash)
        for cash in (None, "12", "", "NaN", True, [1], float("nan"))
    ]
    corrupt += [make_state_json(month=month) for month in ("6", "", 6.5, False, 2**40)]
    corrupt += [
        make_state_json(best=best)
        for best in ({}, [], [make_saved_signal()], "", "none", 0)
    ]
    corrupt += [
        make_state_json(best=make_saved_signal(date=day))
        for day in ("2025-02-30", "2025-6-3", "2025-06-03T00", 3)
    ]
    corrupt += [
        make_state_json(best=make_saved_signal(**overrides))
        for overrides in ({"price": "1"}, {"rsi": None})
    ]
    corrupt += [
        make_state_json(best=make_saved_signal(ticker=ticker))
        for ticker in (5, None, ["A"])
    ]

    parsed_df = state_json.parse_state(
        create_input_df(spark, "state_files", enumerate([*valid, *corrupt, None]))
    )
    statuses = dict(to_sorted_rows(parsed_df, "body", "status"))
    assert statuses == dict.fromkeys(valid, "loaded") | dict.fromkeys(
        corrupt, "corrupt"
    ) | {None: "default"}
    assert set(
        to_sorted_rows(
            parsed_df.filter(state_json.is_corrupt()),
            "cash",
            "last_funded_month",
            "best",
        )
    ) == {(None,) * 3}


def test_state_round_trip_is_lossless(spark):
    best_signal = make_saved_signal(
        ticker='Å "\\\n\U0001d538',
        price=0.1 + 0.2,
        rsi=26.641668087328384,
        drawdown=-5e-324,
    )
    loaded_df = state_json.parse_state(
        create_input_df(
            spark,
            "state_files",
            [(1, make_state_json(1e22, 6, best_signal)), (2, make_state_json())],
        )
    )
    reloaded_df = state_json.parse_state(
        loaded_df.select("portfolio_id", state_json.serialize_state().alias("body"))
    )
    assert to_sorted_rows(
        reloaded_df, "portfolio_id", "cash", "last_funded_month", "best"
    ) == [
        (1, 1e22, 6, best_signal | {"date": date(2025, 6, 3)}),
        (2, 0.0, 0, None),
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=fake_sc, conf={}))
