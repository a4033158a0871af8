"""Helpers for building small input tables. All tickers, prices and files in the tests are synthetic."""

import json
import os
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lowtide.settings import DEFAULT_DAY
from lowtide.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    TABLE_SCHEMAS["wide_frames"]["headings"]: pa.list_(
        pa.struct({"field_name": pa.string(), "ticker": pa.string()})
    ),
    TABLE_SCHEMAS["wide_frames"]["day_rows"]: pa.list_(
        pa.struct({"trade_date": pa.date32(), "cells": pa.list_(pa.float64())})
    ),
}


def build_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLE_SCHEMAS[name].items()
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **rows_by_table: Iterable[tuple]) -> str:
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        path = folder / f"{name}.parquet"
        if name in rows_by_table or not path.exists():
            pq.write_table(build_arrow_table(name, rows_by_table.get(name, ())), path)
    return str(folder)


class LandingZone:
    """A directory of static input tables and streaming tables that receive one file at a time."""

    def __init__(
        self, folder: Path, streaming_tables: list[str], **static_tables: list[tuple]
    ):
        for name in streaming_tables:
            (folder / f"{name}.parquet").mkdir(parents=True)
        self.data_dir = write_tables(folder, **static_tables)
        self._n_files = 0

    def deliver(self, name: str, rows: list[tuple]) -> None:
        self._n_files += 1
        staging_path = Path(self.data_dir, "draft")
        pq.write_table(build_arrow_table(name, rows), staging_path)
        os.utime(staging_path, (self._n_files, self._n_files))
        staging_path.rename(
            Path(self.data_dir, f"{name}.parquet", f"{self._n_files}.parquet")
        )


def corrupt_file(path: Path, keep_footer: bool = False) -> None:
    """Overwrite a file with zeros so that any read is detectable, preserving its size and timestamps."""
    content = path.read_bytes()
    original_stat = path.stat()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8 if keep_footer else 0
    path.write_bytes(
        bytes(len(content) - footer_size) + content[len(content) - footer_size :]
    )
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def evening(day: date, days_later: int = 0, hour: int = 21) -> datetime:
    return datetime.combine(day + timedelta(days=days_later), time(hour))


def make_raw_bar(
    ticker: str,
    day: date,
    close: float,
    fetched_at: datetime | None = None,
    **values: float | None,
) -> tuple:
    """Build a ``raw_bars`` row. Defaults to a same-evening fetch, a high and low of close +/- 1, and a volume of 1,000."""
    defaults = {
        "open_price": close,
        "high_price": close + 1,
        "low_price": max(close - 1, 0),
        "volume": 1000,
    }
    row = {
        "ticker": ticker,
        "trade_date": day,
        "close_price": close,
        "fetched_at": fetched_at or evening(day),
    }
    return tuple(
        (row | defaults | values)[column] for column in TABLE_SCHEMAS["raw_bars"]
    )


def make_price_history(
    ticker: str, closes: Sequence[float], last_day: date = DEFAULT_DAY, **values: float
) -> list[tuple]:
    """Build one ``raw_bars`` row per calendar day, ending on ``last_day``."""
    first_day = last_day - timedelta(days=len(closes) - 1)
    return [
        make_raw_bar(ticker, first_day + timedelta(days=offset), close, **values)
        for offset, close in enumerate(closes)
    ]


def make_dip_history(ticker: str, day: date, price: float) -> list[tuple]:
    """Build a price history whose only signal is an official one on ``day`` at ``price``."""
    return make_price_history(ticker, [price * 2] * 20 + [price], day)


def listing(portfolio_id: int, *tickers: str) -> list[tuple]:
    return [
        (portfolio_id, ticker, position)
        for position, ticker in enumerate(tickers, start=1)
    ]


def make_runs(portfolio_id: int, *days: date) -> list[tuple]:
    return [(portfolio_id, day, evening(day, hour=22)) for day in days]


def make_open_portfolios(*portfolio_ids: int) -> list[tuple]:
    return [(portfolio_id, None, None, None) for portfolio_id in portfolio_ids]


def make_state_json(cash: object = 0, month: object = 0, best: object = None) -> str:
    state = {
        "cash_on_hand": cash,
        "last_capital_injection_month": month,
        "this_months_best_signal": best,
    }
    return json.dumps(state, indent=4)


def make_saved_signal(**overrides: object) -> dict:
    return {
        "date": "2025-06-03",
        "ticker": "OLD",
        "price": 50.0,
        "rsi": 30.0,
        "drawdown": -0.1,
    } | overrides


def create_input_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return spark.createDataFrame(
        build_arrow_table(name, rows),
        ", ".join(map(" ".join, TABLE_SCHEMAS[name].items())),
    )
