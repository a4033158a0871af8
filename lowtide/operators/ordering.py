"""Ranks, running totals and exact medians for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowtide.operators.skew import find_hot_keys
from lowtide.session import checkpointed

# Maximum length of a ticker list that is ranked in a single task.
LONGEST_LIST_PER_TASK = 100_000


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group. With no keys, the whole table is one group.

    Rows are range-partitioned in sort order. Each partition is summed independently and then offset by the total of
    the preceding partitions. ``order_by`` must have no ties, and keys must not be null.
    """
    partitioned = _partition_by_range(df, keys, order_by)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Each partition boundary splits at most one group, so there are fewer offsets than partitions.
    offsets = (
        partitioned.groupBy(*keys, "range_no")
        .agg(F.sum(amount).alias("range_total"))
        .select(
            *keys,
            "range_no",
            F.sum("range_total").over(preceding_window).alias("shift"),
        )
        .filter(F.col("shift").isNotNull())
    )
    partition_window = (
        Window.partitionBy(*keys, "range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn(name, F.sum(amount).over(partition_window))
        .join(F.broadcast(offsets), [*keys, "range_no"], "left")
        .withColumn(name, F.col(name) + F.coalesce("shift", F.lit(0)))
        .drop("range_no", "shift")
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: str,
    name: str,
) -> DataFrame:
    """Add the lag of ``value``, which must be non-null, per group. Range-partitioned like ``with_running_total``."""
    partition_window = Window.partitionBy(*keys, "range_no").orderBy(*order_by)
    partitioned = _partition_by_range(df, keys, order_by).withColumns(
        {
            name: F.lag(value).over(partition_window),
            "ends_range": F.lead(value).over(partition_window).isNull(),
        }
    )
    prev_partition_value = (
        F.lag(value)
        .over(Window.partitionBy(*keys).orderBy("range_no"))
        .alias("carried")
    )
    boundary_values = (
        partitioned.filter("ends_range")
        .select(*keys, "range_no", prev_partition_value)
        .dropna(subset="carried")
    )
    return (
        partitioned.join(F.broadcast(boundary_values), [*keys, "range_no"], "left")
        .withColumn(name, F.coalesce(name, "carried"))
        .drop("range_no", "ends_range", "carried")
    )


def with_list_rank(
    df: DataFrame,
    listings: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number, partitioned by portfolio and the ``within`` columns.

    ``df`` must derive from ``listings``. Portfolios with very long lists are range-partitioned; the rest use a window.
    """
    keys = ["portfolio_id", *within]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    hot_keys = find_hot_keys(listings, ["portfolio_id"], LONGEST_LIST_PER_TASK)
    if hot_keys.isEmpty():
        return df.withColumn(name, row_number)
    df = checkpointed(df)
    regular_df = df.join(F.broadcast(hot_keys), "portfolio_id", "left_anti")
    skewed_df = df.join(F.broadcast(hot_keys), "portfolio_id", "left_semi")
    ranked_skewed_df = with_running_total(
        skewed_df, keys, order_by, F.lit(1), name
    ).withColumn(name, F.col(name).cast("int"))
    return regular_df.withColumn(name, row_number).unionByName(ranked_skewed_df)


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value: str, bucket: Column
) -> DataFrame:
    """Compute the exact ``median`` of a few very large groups, averaging the middle two values for an even count.

    Spark's built-in ``median`` holds a whole group in one task's memory. This instead uses a histogram to find the one
    or two buckets containing the median and sorts only their values. ``bucket`` must be non-decreasing in ``value``
    and have bounded cardinality. ``df`` is read twice.
    """
    group_window = Window.partitionBy(*keys)
    group_size = F.sum("n").over(group_window)
    bucketed = df.withColumn("bucket", bucket)
    median_buckets = (
        bucketed.groupBy(*keys, "bucket")
        .agg(F.count("*").alias("n"))
        .withColumns(
            {
                "n_below": F.sum("n").over(group_window.orderBy("bucket")) - F.col("n"),
                "lower_place": F.shiftright(group_size + 1, 1),
                "upper_place": F.shiftright(group_size, 1) + 1,
            }
        )
        .filter(
            (F.col("n_below") < F.col("upper_place"))
            & (F.col("n_below") + F.col("n") >= F.col("lower_place"))
        )
        .drop("n")
    )
    candidates = bucketed.join(F.broadcast(median_buckets), [*keys, "bucket"])
    value_counts = checkpointed(
        candidates.groupBy(*median_buckets.columns, value).agg(F.count("*").alias("n"))
    )
    cumulative_counts = with_running_total(
        value_counts, [*keys, "bucket"], [value], F.col("n"), "n_through"
    )

    def value_at_rank(rank_col: str) -> Column:
        return F.min(
            F.when(
                F.col("n_below") + F.col("n_through") >= F.col(rank_col), F.col(value)
            )
        )

    return cumulative_counts.groupBy(*keys).agg(
        ((value_at_rank("lower_place") + value_at_rank("upper_place")) / 2).alias(
            "median"
        )
    )


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and add ``range_no``. Bounds are sampled, so checkpoint to keep it stable across reads."""
    return checkpointed(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
