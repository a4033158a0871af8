"""Date and timestamp helpers. All are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

FRIDAY = 4


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def week_end(day: Column | str) -> Column:
    """Return the Friday on or after ``day``. Price weeks run from Saturday to Friday."""
    return F.next_day(F.date_sub(day, 1), "FRI")


def is_weekday(day: Column | str) -> Column:
    return F.weekday(day) <= FRIDAY


def is_friday(day: Column | str) -> Column:
    return F.weekday(day) == FRIDAY


def day_of_month_bitmask(day: Column | str) -> Column:
    """Encode the day of the month as a single bit, so that a set of days within a month fits in one integer."""
    return F.call_function("shiftleft", F.lit(1), F.dayofmonth(day) - 1)


def moment(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MILLISECOND", F.unix_millis(instant), moment(datetime(1970, 1, 1))
    )


def hour_start(instant: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour (``date_trunc`` would apply the session time zone)."""
    return instant.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(instant)
    )
