"""Helpers for comparing Spark results with DuckDB results or expected rows, ignoring row order."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lowtide.definitions import get_definition
from lowtide.sources.state_json import BEST_KEY, CASH_KEY, MONTH_KEY, SIGNAL_FIELDS


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the SQL definition of ``name`` in DuckDB over a directory of Parquet tables."""
    query = get_definition(name)
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    table = _to_arrow(result)
    return sorted(
        zip(*(table[name].to_pylist() for name in columns or table.column_names)),
        key=_sort_key,
    )


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, data_dir: str, name: str
) -> None:
    """Assert that the result has the same columns, types and rows as its SQL definition."""
    if name == "save_strategy_state":
        actual = _validate_and_drop_state_text(_to_arrow(result))
        expected = _get_expected_closing_states(data_dir)
    else:
        actual = _to_arrow(result)
        expected = run_reference_sql(data_dir, name)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), f"{actual_field} != {expected_field}"
    assert_rows_equal(to_sorted_rows(actual), to_sorted_rows(expected))


def _get_expected_closing_states(data_dir: str) -> pa.Table:
    """Return each non-corrupt portfolio's latest briefing state, else its loaded state. Saving has no reference SQL."""
    best_columns = ", ".join(f"best_{field}" for field in SIGNAL_FIELDS)
    with duckdb.connect() as conn:
        for name in ("load_strategy_state", "daily_briefing"):
            conn.register(name, run_reference_sql(data_dir, name))
        return conn.sql(f"""
            select * from (
                select portfolio_id, run_date as last_run_date, cash, month(run_date)::int as last_funded_month, {best_columns}
                from daily_briefing
                union all
                select portfolio_id, null, cash, last_funded_month, {best_columns}
                from load_strategy_state where status <> 'corrupt'
            )
            qualify row_number() over (partition by portfolio_id order by last_run_date desc nulls last) = 1
        """).to_arrow_table()


def _validate_and_drop_state_text(saved_states: pa.Table) -> pa.Table:
    """Check that ``state_json`` holds exactly its row's values, then drop it. The JSON formatting is unspecified."""
    for row in saved_states.to_pylist():
        signal = {field: row[f"best_{field}"] for field in SIGNAL_FIELDS}
        best_signal = signal["date"] and signal | {"date": signal["date"].isoformat()}
        expected_state = {
            CASH_KEY: row["cash"],
            MONTH_KEY: row["last_funded_month"],
            BEST_KEY: best_signal,
        }
        assert json.loads(row["state_json"]) == expected_state
    return saved_states.drop_columns("state_json")


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float scalars first, so that rounding errors cannot reorder rows that have a key."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | dict)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    if isinstance(got, dict) and isinstance(wanted, dict):
        return _is_close(list(got.items()), list(wanted.items()))
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
