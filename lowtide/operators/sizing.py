"""Partition sizing by row count, to keep per-task memory bounded as the input grows.

Adaptive query execution (AQE) sizes tasks by compressed shuffle bytes and never creates more tasks than there are
shuffle partitions. A bar takes a few bytes in a shuffle but several hundred in the sorts of chained window functions,
so those stages are partitioned by row count instead.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 250_000
# A scan buffers each row at most once, so several scanned rows use as much memory as one row in chained windows.
_SCANNED_ROWS_PER_ROW = 4
_MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def fits_one_wave(spark: SparkSession, n_rows: int) -> bool:
    """Return whether ``n_rows`` can be processed with one task per core."""
    return n_rows <= ROWS_PER_TASK * spark.sparkContext.defaultParallelism


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys`` so that tasks average at most ``ROWS_PER_TASK`` of the ``n_rows`` rows.

    ``n_rows`` is the number of rows processed downstream and may be an upper bound. Windows and aggregations on the
    keys then need no further shuffle. The task count is a multiple of the core count, so no core idles in the last wave.
    """
    if n_rows <= ROWS_PER_TASK:
        return df.repartition(*keys)
    return df.repartition(_compute_task_count(df.sparkSession, n_rows), *keys)


def join_sized_by_row_count(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, n_rows: int
) -> DataFrame:
    """Join with partitions sized by ``n_rows``, for cases where shuffle bytes underestimate the work.

    A join that fits in one wave of tasks is left to AQE, which can then still choose a broadcast join.
    """
    if not fits_one_wave(left.sparkSession, n_rows):
        left = repartition_by_row_count(left, on, n_rows)
        right = repartition_by_row_count(right, on, n_rows)
    return left.join(right, list(on), how)


def scan_sized_by_row_count(
    df: DataFrame, read_fn: Callable[[SparkSession], DataFrame], n_rows: int
) -> DataFrame:
    """Return the file-backed ``df`` with scan partitions sized by ``n_rows``. ``read_fn`` must read the same files.

    Spark splits files by compressed size, which can give a task millions of rows. The task buffers them all if it sorts
    them or shuffles them to many partitions. No reader option controls the split size, which comes from the session
    that opened the files. They are therefore read in a separate session, leaving the caller's config unchanged.
    """
    spark = df.sparkSession
    n_tasks = _compute_task_count(spark, n_rows // _SCANNED_ROWS_PER_ROW)
    if n_tasks <= int(
        spark.conf.get(_MIN_SCAN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    ):
        return df
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        # Keys without the "spark." prefix configure file systems and formats, e.g. credentials.
        if scan_session.conf.isModifiable(key) or not key.startswith("spark."):
            scan_session.conf.set(key, value)
    scan_session.conf.set(_MIN_SCAN_PARTITIONS_CONF, n_tasks)
    # A union uses the session of its first input. That input is empty, so the optimizer prunes it.
    return df.limit(0).union(read_fn(scan_session))


def _compute_task_count(spark: SparkSession, n_rows: int) -> int:
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * math.ceil(n_rows / (n_cores * ROWS_PER_TASK))
