"""Validate and deduplicate raw price rows into bars: one valid row per ticker and date.

The valid row with the latest ``fetched_at`` is kept. Ties are broken on the value columns, so the result is
independent of row order and of how the input is split into batches.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowtide.functions.validity import (
    first_validation_error,
    is_finite_non_negative,
    is_valid_row,
)
from lowtide.operators import ordering
from lowtide.operators.skew import find_hot_keys
from lowtide.session import checkpointed

BAR_KEY = ("ticker", "trade_date")
VALUES = ("open_price", "high_price", "low_price", "close_price", "volume")
CLOSE = ("close_price",)
# About 100 years of daily bars. A ticker with more raw rows than this has mostly duplicates.
LONGEST_HISTORY = 25_000
# Limits the broadcast table of per-ticker last dates to a few megabytes.
MAX_LAST_DAYS = 100_000

_TIEBREAK_COLUMNS = ("close_price", "high_price", "low_price", "volume", "open_price")


def filter_valid_rows(raw_prices: DataFrame) -> DataFrame:
    """Return the rows that pass validation. An invalid open price is set to null and its row is kept."""
    open_price = F.col("open_price")
    return raw_prices.filter(is_valid_row()).withColumn(
        "open_price", F.when(is_finite_non_negative(open_price), open_price)
    )


def filter_invalid_rows(raw_prices: DataFrame) -> DataFrame:
    """Return the rows that fail validation, unchanged, with ``bad_column`` and ``reason`` added."""
    invalid_rows = raw_prices.filter(~is_valid_row()).withColumn(
        "fault", first_validation_error()
    )
    return invalid_rows.select(*raw_prices.columns, "fault.bad_column", "fault.reason")


def is_fetched_since(day: date) -> Column:
    """Return a predicate for rows fetched on or after ``day``, in a form that supports predicate pushdown."""
    return F.col("fetched_at") >= F.lit(day).cast("timestamp_ntz")


def precedence_columns(values: Sequence[str] = VALUES) -> list[str]:
    """Return the columns that rank duplicates. Tiebreakers after the last requested value cannot affect the result."""
    return [
        "fetched_at",
        *_TIEBREAK_COLUMNS[: max(map(_TIEBREAK_COLUMNS.index, values)) + 1],
    ]


def newest(
    valid_rows: DataFrame,
    values: Sequence[str] = VALUES,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per ticker and date, with ``values``, ``fetched_at`` and any ``extra_cols``.

    Partial aggregation reduces duplicates before the shuffle, and grouping by date spreads hot tickers across tasks.
    """
    latest = valid_rows.groupBy(*BAR_KEY).agg(
        F.max(F.struct(*precedence_columns(values), *extra_cols)).alias("winner")
    )
    return latest.select(
        *BAR_KEY, *(f"winner.{name}" for name in (*values, "fetched_at", *extra_cols))
    )


def deduplicate(raw_prices: DataFrame, values: Sequence[str] = VALUES) -> DataFrame:
    """Validate and deduplicate raw rows into bars. Request only the ``values`` needed, to reduce shuffle size."""
    return newest(filter_valid_rows(raw_prices), values)


def thinned(raw_prices: DataFrame) -> DataFrame:
    """Deduplicate hot tickers so the rows can be partitioned by ticker without oversized tasks. The resulting bars are the same.

    Hot tickers are detected eagerly. Rows of all other tickers pass through unsorted.
    """
    non_null_rows = raw_prices.filter(F.isnotnull("ticker"))
    hot_tickers = [
        row.ticker
        for row in find_hot_keys(non_null_rows, ["ticker"], LONGEST_HISTORY).collect()
    ]
    is_hot = F.col("ticker").isin(hot_tickers)
    return deduplicate(non_null_rows.filter(is_hot)).unionByName(
        non_null_rows.filter(~is_hot)
    )


def prune_to_latest_candidates(raw_prices: DataFrame) -> DataFrame:
    """Keep all raw rows for each ticker's latest bar and prune most earlier rows, without sorting them.

    The ``MAX_LAST_DAYS`` tickers that end earliest use their own last date as the cutoff. All other tickers use the
    maximum of those dates, which is safe because none of them ends before it.
    """
    epoch_day = F.unix_date("trade_date")
    last_days = (
        filter_valid_rows(raw_prices)
        .groupBy("ticker")
        .agg(F.max(epoch_day).alias("last_day"))
    )
    earliest_last_days = checkpointed(
        last_days.orderBy("last_day", "ticker").limit(MAX_LAST_DAYS)
    )
    cutoff = F.coalesce(
        "last_day", F.lit(earliest_last_days.agg(F.max("last_day")).first()[0])
    )
    return (
        raw_prices.join(F.broadcast(earliest_last_days), "ticker", "left")
        .filter(epoch_day >= cutoff)
        .drop("last_day")
    )


def latest_closes(raw_prices: DataFrame) -> DataFrame:
    """Return the ``trade_date`` and close of each ticker's latest bar. Shuffles only one row per ticker and task."""
    bar = F.struct("trade_date", *precedence_columns(CLOSE))
    latest = (
        filter_valid_rows(raw_prices).groupBy("ticker").agg(F.max(bar).alias("bar"))
    )
    return latest.select("ticker", "bar.trade_date", "bar.close_price")


def deduplicate_across_sources(
    raw_prices: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Like ``deduplicate``, for rows tagged with a ``source``. Adds the selected source and the count of sources with valid rows.

    Remaining ties go to the source that comes first alphabetically.
    """
    ranked_sources = sorted(sources, reverse=True)
    source_rank = F.coalesce(
        *(
            F.when(F.col("source") == source, rank)
            for rank, source in enumerate(ranked_sources)
        )
    )
    return (
        filter_valid_rows(raw_prices)
        .withColumn("source_rank", source_rank)
        .groupBy(*BAR_KEY)
        .agg(
            F.max(F.struct(*precedence_columns(), "source_rank")).alias("winner"),
            F.bit_or(
                F.call_function("shiftleft", F.lit(1), F.col("source_rank"))
            ).alias("source_bits"),
        )
        .select(
            *BAR_KEY,
            *(f"winner.{name}" for name in (*VALUES, "fetched_at")),
            F.get(F.lit(ranked_sources), F.col("winner.source_rank")).alias("source"),
            F.bit_count("source_bits").cast("long").alias("n_sources"),
        )
    )


def build_version_history(raw_prices: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each bar, with ``version_no``, ``valid_from`` and ``valid_to``.

    Hot keys (bars with very many distinct fetch times) are sorted with range partitioning. The rest use a window.
    """
    by_fetch_time = filter_valid_rows(raw_prices).groupBy(
        *BAR_KEY, F.col("fetched_at").alias("valid_from")
    )
    snapshots = checkpointed(
        by_fetch_time.agg(F.max(F.struct(*_TIEBREAK_COLUMNS)).alias("values"))
    )
    hot_keys = F.broadcast(
        checkpointed(find_hot_keys(snapshots, BAR_KEY, ordering.LONGEST_LIST_PER_TASK))
    )

    version_window = Window.partitionBy(*BAR_KEY).orderBy("valid_from")
    versions = drop_consecutive_duplicates(
        snapshots.join(hot_keys, list(BAR_KEY), "left_anti"),
        BAR_KEY,
        "valid_from",
        "values",
    ).withColumns(
        {
            "version_no": F.row_number().over(version_window),
            "valid_to": F.lead("valid_from").over(version_window),
        }
    )
    if not hot_keys.isEmpty():
        versions = versions.unionByName(
            _build_versions_by_range(
                snapshots.join(hot_keys, list(BAR_KEY), "left_semi")
            )
        )
    value_cols = (f"values.{name}" for name in VALUES)
    return versions.select(
        *BAR_KEY, *value_cols, F.col("version_no").cast("int"), "valid_from", "valid_to"
    )


def _build_versions_by_range(snapshots: DataFrame) -> DataFrame:
    with_previous = ordering.with_previous_value(
        snapshots, BAR_KEY, ["valid_from"], "values", "before"
    )
    changes = with_previous.filter(~F.col("values").eqNullSafe(F.col("before"))).drop(
        "before"
    )
    versions = ordering.with_running_total(
        changes, BAR_KEY, ["valid_from"], F.lit(1), "version_no"
    )
    return ordering.with_previous_value(
        versions, BAR_KEY, [F.desc("valid_from")], "valid_from", "valid_to"
    )


def drop_consecutive_duplicates(
    df: DataFrame, keys: Sequence[Column | str], order_col: str, value: str
) -> DataFrame:
    """Keep each group's first row and every row whose ``value`` differs from the previous row's."""
    is_duplicate = F.col(value).eqNullSafe(
        F.lag(value).over(Window.partitionBy(*keys).orderBy(order_col))
    )
    return (
        df.withColumn("is_same", is_duplicate).filter(~F.col("is_same")).drop("is_same")
    )


def get_latest_bars(bars: DataFrame, limit: int) -> DataFrame:
    """Return each ticker's latest ``limit`` bars, ranked newest first in ``recency``. The limit applies before the shuffle."""
    recency_window = Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
    return bars.withColumn("recency", F.row_number().over(recency_window)).filter(
        F.col("recency") <= limit
    )


def summarize_histories(closes: DataFrame) -> DataFrame:
    """Return ``n_bars``, ``first_date``, ``last_date`` and ``last_close`` for each ticker."""
    return closes.groupBy("ticker").agg(
        F.count("*").alias("n_bars"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.max_by("close_price", "trade_date").alias("last_close"),
    )
