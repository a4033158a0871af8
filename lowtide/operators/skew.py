"""Salted joins for skewed keys, such as a ticker that is on most lists or a single very large list.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, and it detects skew by
input bytes. These joins often follow a window and fan a small input out over a year of bars, so they salt explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowtide.operators.sizing import join_sized_by_row_count

ROWS_PER_SLICE = 5_000
MAX_SLICES = 10_000
# Caps the broadcast size. Any key beyond this limit holds under 0.01% of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_slice: int | None = None
) -> DataFrame:
    """Return the keys with too many rows for one salt bucket, and the number of buckets each needs as ``slices``."""
    n_slices = F.least(
        F.ceil(F.count("*") / (rows_per_slice or ROWS_PER_SLICE)), F.lit(MAX_SLICES)
    )
    hot_keys_df = (
        df.groupBy(*keys)
        .agg(n_slices.cast("int").alias("slices"))
        .filter(F.col("slices") > 1)
    )
    return hot_keys_df.orderBy(F.desc("slices"), *keys).limit(MAX_HOT_KEYS)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_col: str,
    how: str = "inner",
    hot: DataFrame | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Join ``skewed_df``, which may have any number of rows per key, to ``lookup_df``, which has a bounded number.

    A hot key's rows in ``skewed_df`` are salted with a hash of ``salt_col``, and its rows in ``lookup_df`` are
    replicated for each salt value. The salt is deterministic, so task retries are safe. Pass ``hot`` when the hot keys
    are cheaper to compute from a table upstream of ``skewed_df``. Keys are counted only here, whatever the table
    size; if none is hot, this falls back to a plain join.
    ``n_rows`` sizes the partitions of a join that outputs or buffers much more data than it shuffles.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the unmatched rows of the copied side."
        )
    if hot is None:
        hot = find_hot_keys(skewed_df, on)
    if not (hot_keys_table := hot.toArrow()).num_rows:
        return join_sized_by_row_count(skewed_df, lookup_df, on, how, n_rows)
    hot = skewed_df.sparkSession.createDataFrame(hot_keys_table, hot.schema)
    salt_values = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    replicated_df = (
        _with_salt_count(lookup_df, hot)
        .withColumn("slice_no", salt_values)
        .drop("slices")
    )
    return join_sized_by_row_count(
        _with_salt(skewed_df, hot, salt_col),
        replicated_df,
        [*on, "slice_no"],
        how,
        n_rows,
    ).drop("slice_no")


def join_by_ticker(
    members_df: DataFrame, ticker_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join (portfolio, ticker) rows to per-ticker data, salting hot tickers."""
    return salted_join(members_df, ticker_df, ["ticker"], "portfolio_id", how)


def join_by_portfolio(
    members_df: DataFrame, portfolio_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join (portfolio, ticker) rows to per-portfolio data, salting large portfolios."""
    return salted_join(members_df, portfolio_df, ["portfolio_id"], "ticker", how)


def join_series(members_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Join a daily series like ``join_by_ticker``, optimized for a subsequent aggregation by portfolio and day.

    A plain join scatters a portfolio's tickers across partitions, which defeats map-side aggregation and shuffles one
    row per position and day. Instead, each series (bounded by the calendar) is shuffled as arrays to its portfolio's
    partition and exploded there. Very large portfolios are salted across several partitions.
    """
    first_col, *other_cols = value_cols = [
        name for name in series_df.columns if name != "ticker"
    ]
    collected_df = (
        series_df.repartition("ticker")
        .groupBy("ticker")
        .agg(F.collect_list(F.struct(*value_cols)).alias("days"))
    )
    arrays_df = collected_df.select(
        "ticker", *(F.col("days")[name].alias(name) for name in value_cols)
    )
    return (
        _with_salt(
            join_by_ticker(members_df, arrays_df),
            find_hot_keys(members_df, ["portfolio_id"]),
            "ticker",
        )
        .repartition("portfolio_id", "slice_no")
        .sortWithinPartitions("portfolio_id")
        .select(
            *members_df.columns,
            *other_cols,
            F.posexplode(first_col).alias("day_index", first_col),
        )
        .select(
            *members_df.columns,
            first_col,
            *(F.get(name, F.col("day_index")).alias(name) for name in other_cols),
        )
    )


def _with_salt_count(df: DataFrame, hot: DataFrame) -> DataFrame:
    keys = [name for name in hot.columns if name != "slices"]
    return df.join(F.broadcast(hot), keys, "left").fillna({"slices": 1})


def _with_salt(df: DataFrame, hot: DataFrame, salt_col: str) -> DataFrame:
    return (
        _with_salt_count(df, hot)
        .withColumn("slice_no", F.pmod(F.hash(salt_col), "slices"))
        .drop("slices")
    )
