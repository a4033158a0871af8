"""Validation rules for raw price rows."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from lowtide.settings import GRACE_DAYS

# The open price is optional because no indicator uses it.
REQUIRED_VALUE_COLUMNS = ("high_price", "low_price", "close_price", "volume")
# These are only missing when an input line is truncated or corrupt.
_REQUIRED_METADATA_COLUMNS = ("ticker", "fetched_at")


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_finite_non_negative(value: Column) -> Column:
    """Check whether a price or volume is finite and non-negative."""
    return (value >= 0) & (value < math.inf)


def is_valid_row() -> Column:
    """Check that a row has a ticker, trade date and fetch time, and a valid high, low, close and volume. Never null."""
    not_null_checks = map(F.isnotnull, ("trade_date", *_REQUIRED_METADATA_COLUMNS))
    checks = [
        *not_null_checks,
        *(is_finite_non_negative(F.col(name)) for name in REQUIRED_VALUE_COLUMNS),
    ]
    return F.coalesce(reduce(and_, checks), F.lit(False))


def first_validation_error() -> Column:
    """Return ``struct(bad_column, reason)`` for the first column that fails validation, or null for a valid row."""

    def build_error(name: str, reason: Column) -> Column:
        return F.when(
            reason.isNotNull(),
            F.struct(F.lit(name).alias("bad_column"), reason.alias("reason")),
        )

    def get_error_reason(value: Column) -> Column:
        return (
            F.when(value.isNull(), "missing")
            .when(~is_finite(value), "not_finite")
            .when(value < 0, "negative")
        )

    return F.coalesce(
        build_error("trade_date", F.when(F.col("trade_date").isNull(), "missing")),
        *(
            build_error(name, get_error_reason(F.col(name)))
            for name in REQUIRED_VALUE_COLUMNS
        ),
        *(
            build_error(name, F.when(F.isnull(name), "missing"))
            for name in _REQUIRED_METADATA_COLUMNS
        ),
    )


def is_late(grace_days: int = GRACE_DAYS) -> Column:
    """Check whether a price row arrived more than ``grace_days`` calendar days after its trade date."""
    return F.datediff(F.col("fetched_at").cast("date"), "trade_date") > grace_days
