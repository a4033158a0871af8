"""Backward as-of joins: match each date to the latest row on or before it, with no lookback limit.

A range join on ``right.day <= left.day`` would match every row with its entire history. Instead, a small series is
forward-filled over all calendar days and a large one over the requested dates, so an equi-join on the date is enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lowtide.session import checkpointed


def lookup_as_of(
    requests: DataFrame, series: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return the latest ``series`` values as of each distinct key and date in ``requests``.

    ``series`` has one row per key and date, so window partition size is bounded by the number of days. Dates before
    a key's first row are dropped. All values come from the latest row, even if they are null.
    """
    value_cols = [name for name in series.columns if name not in (*keys, date_col)]
    series_rows = series.select(
        *keys,
        date_col,
        F.struct(*value_cols).alias("values"),
        F.lit(False).alias("is_wanted")
    )
    request_rows = (
        requests.select(*keys, date_col).distinct().withColumn("is_wanted", F.lit(True))
    )
    as_of_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, "is_wanted")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        series_rows.unionByName(request_rows, allowMissingColumns=True)
        .withColumn("values", F.last("values", ignorenulls=True).over(as_of_window))
        .filter(F.col("is_wanted") & F.col("values").isNotNull())
        .select(*keys, date_col, "values.*")
    )


def forward_fill_daily(
    series: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Forward-fill a series to one row per key and ``as_of`` calendar day, ending at each key's last date."""
    fill_end_date = F.date_sub(
        F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col)), 1
    )
    with_dates = series.withColumn(
        "as_of", F.sequence(date_col, F.coalesce(fill_end_date, date_col))
    )
    return with_dates.withColumn("as_of", F.explode("as_of")).drop(date_col)


def join_series_as_of(
    df: DataFrame, series: DataFrame, date_col: str = "trade_date"
) -> DataFrame:
    """As-of join a single series, such as benchmark closes, onto ``df``. ``date_col`` must not be null.

    The lookup table has at most one row per calendar day, so it is broadcast and ``df`` is read once with no shuffle.
    """
    lookup = checkpointed(
        forward_fill_daily(
            series.withColumn("series_no", F.lit(0)), ["series_no"], date_col
        )
    )
    with_join_key = df.withColumn(
        "as_of", F.least(date_col, F.lit(lookup.agg(F.max("as_of")).first()[0]))
    )
    return with_join_key.join(F.broadcast(lookup), "as_of", "left").drop(
        "as_of", "series_no"
    )
