"""Tests that compare column expressions with Python's built-in formatting, date and CSV handling."""

import csv
import io
from datetime import date, datetime, timedelta

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lowtide.functions import dates, parsing, text

large_example_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def evaluate(spark, data_type, values, *expressions):
    df = spark.createDataFrame(pa.table({"value": values}), f"value {data_type}")
    columns = (
        expression(F.col("value")).alias(f"result_{i}")
        for i, expression in enumerate(expressions)
    )
    return [tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()]


@large_example_settings
@given(
    st.lists(
        st.floats(-1e10, 1e10) | st.integers(-(10**7), 10**7).map(lambda n: n / 1000),
        min_size=100,
    )
)
@example([0.125, 0.375, 2.675, 0.005, 0.995, -0.001, -0.0, 1234567.895])
def test_number_formatting_matches_python(spark, numbers):
    formatted = evaluate(
        spark, "double", numbers, text.two_decimals, text.percent, text.cash
    )
    assert formatted == [
        (f"{number:.2f}", f"{number:.2%}", f"€{number:,.2f}") for number in numbers
    ]


@large_example_settings
@given(st.lists(st.lists(st.text('a ,"Å'), min_size=2, max_size=5), min_size=50))
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines = buffer.getvalue().splitlines()
    parsed = evaluate(
        spark,
        "string",
        lines,
        lambda line: F.transform(parsing.split_csv_fields(line), parsing.unquoted),
    )
    assert [fields for (fields,) in parsed] == records


def test_parses_only_plain_decimals_and_valid_iso_dates(spark):
    invalid_values = [
        "",
        " 1",
        "1\n",
        "1e3",
        "+1",
        "1.",
        ".5",
        "1,200",
        "NaN",
        "2025-02-29",
        "2025-1-01",
        "0000-01-01",
        None,
    ]
    parsed = evaluate(
        spark,
        "string",
        ["-01.50", "2024-02-29", *invalid_values],
        parsing.plain_decimal,
        parsing.iso_date,
    )
    assert parsed == [(-1.5, None), (None, date(2024, 2, 29))] + [(None, None)] * len(
        invalid_values
    )


def test_week_boundaries_and_date_formatting(spark):
    days = [date(2024, 12, 20) + timedelta(days=offset) for offset in range(20)]
    results = evaluate(
        spark,
        "date",
        days,
        dates.week_start,
        dates.week_end,
        text.long_date,
        text.weekday_and_date,
    )
    for day, (monday, friday, *formatted_dates) in zip(days, results, strict=True):
        assert (monday, friday) == (
            day - timedelta(day.weekday()),
            day + timedelta((4 - day.weekday()) % 7),
        )
        assert formatted_dates == [f"{day:%B %d, %Y}", f"{day:%A, %B %d}"]


def test_hour_start_ignores_session_time_zone_dst(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 59, 59, 999_999),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23, 1),
    ]
    hours = evaluate(spark, "timestamp_ntz", timestamps, dates.hour_start)
    assert hours == [
        (ts.replace(minute=0, second=0, microsecond=0),) for ts in timestamps
    ]


def test_templates_substitute_values_verbatim(spark):
    rendered = evaluate(
        spark,
        "string",
        ["{name}%s$1", None],
        lambda value: text.fill("100% {{{name}}}", name=value),
    )
    assert rendered == [("100% {{name}%s$1}",), (None,)]
