"""Streaming jobs that update the price tables and monitor feed health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.functions.dates import hour_start, moment
from lowtide.functions.validity import is_late, is_valid_row
from lowtide.operators.ledger import load_batch
from lowtide.operators.merging import advance_clock, load_downloads
from lowtide.operators.skew import salted_join
from lowtide.sources.downloads import is_ok
from lowtide.sources.schemas import TABLE_SCHEMAS
from lowtide.sources.store import Store
from lowtide.sources.tables import stream_table
from lowtide.streaming.runner import run_stream


def stream_bar_upserts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert price rows into the clean ``bars`` table. Rows may arrive in any order, with no lateness cutoff.

    Invalid rows are written to ``quarantine``, and ingested files are recorded in ``ledger``.
    """
    deliveries = stream_table(
        spark, data_dir, "raw_bars", files_per_batch, with_origin=True
    )
    return (
        run_stream("bars", deliveries, load_batch, output, poll_seconds)
        .read("bars")
        .select(*TABLE_SCHEMAS["raw_bars"])
    )


def stream_feed_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest single-ticker downloads and track each ticker's last successful file and later failures in ``status``.

    Ingestion is idempotent: each file is loaded into ``price_rows`` or ``rejected_files`` once, even if redelivered.
    """
    downloads = stream_table(spark, data_dir, "feed_files", files_per_batch)
    status_df = run_stream(
        "downloads", downloads, _update_ticker_status, output, poll_seconds
    ).read("status")
    last_good_file = F.col("last_good.file_id").alias("last_good_file")
    return status_df.select(
        "ticker",
        "n_files",
        "n_good",
        "n_rows",
        last_good_file,
        "newest_date",
        "n_bad_since",
    )


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain hourly counts of the price feed's invalid, late and duplicate rows and distinct tickers in ``hours``.

    Batches must arrive in ``fetched_at`` order. Exact distinct counts require the keys seen so far, but only those
    of the open hourly window are retained. Rows for a closed window are written to ``out_of_order``.
    """
    deliveries = stream_table(spark, data_dir, "raw_bars", files_per_batch)
    return run_stream(
        "feed health", deliveries, _update_hourly_health, output, poll_seconds
    ).read("hours")


def _update_ticker_status(store: Store, downloads: DataFrame) -> None:
    """Upsert ticker statuses by mapping each new file to a status row and aggregating it with the stored status."""
    loaded_df = load_downloads(store, downloads)
    file_status_df = loaded_df.select(
        "ticker",
        F.lit(1).cast("long").alias("n_files"),
        is_ok().cast("long").alias("n_good"),
        F.when(is_ok(), F.col("n_lines")).otherwise(0).alias("n_rows"),
        F.when(is_ok(), F.struct("fetched_at", "file_id")).alias("last_good"),
        F.col("last_date").alias("newest_date"),
    )
    stored_df = store.read_or_empty("status", dict(file_status_df.dtypes)).select(
        *file_status_df.columns
    )
    affected_df = stored_df.join(
        loaded_df.select("ticker").distinct(), "ticker", "left_semi"
    )
    sum_aggs = (F.sum(name).alias(name) for name in ("n_files", "n_good", "n_rows"))
    max_aggs = (F.max(name).alias(name) for name in ("last_good", "newest_date"))
    totals_df = (
        file_status_df.union(affected_df).groupBy("ticker").agg(*sum_aggs, *max_aggs)
    )

    # last_good increases monotonically, so failures fetched at or before it can be dropped from the state.
    failures_df = loaded_df.filter(~is_ok()).select("ticker", "file_id", "fetched_at")
    failures_df = failures_df.union(
        store.read_or_empty("open_failures", dict(failures_df.dtypes))
    )
    joined_df = salted_join(failures_df, totals_df, ["ticker"], "file_id", "left")
    open_failures_df = joined_df.filter(
        F.col("last_good").isNull()
        | (F.col("fetched_at") > F.col("last_good.fetched_at"))
    )
    failure_counts_df = (
        store.overwrite("open_failures", open_failures_df.select(*failures_df.columns))
        .groupBy("ticker")
        .count()
    )
    status_df = totals_df.join(
        failure_counts_df.toDF("ticker", "n_bad_since"), "ticker", "left"
    ).fillna({"n_bad_since": 0})
    store.upsert("status", status_df, ["ticker"])


def _update_hourly_health(store: Store, deliveries: DataFrame) -> None:
    previous_watermark, current_watermark = advance_clock(store, deliveries)
    hour = hour_start(F.col("fetched_at")).alias("hour_start")
    is_in_order = F.col("fetched_at") >= hour_start(moment(previous_watermark))
    store.append("out_of_order", deliveries.filter(~is_in_order))

    key_cols = ["ticker", "trade_date", "fetched_at"]
    metric_conditions = {
        "n_rows": F.lit(True),
        "n_invalid": ~is_valid_row(),
        "n_late": is_valid_row() & is_late(),
    }
    sum_aggs = [F.sum(name).alias(name) for name in metric_conditions]
    flag_cols = [
        condition.cast("long").alias(name)
        for name, condition in metric_conditions.items()
    ]
    flags_df = deliveries.filter(is_in_order).select(*key_cols, *flag_cols)
    key_counts_df = (
        flags_df.union(store.read_or_empty("open_hour", dict(flags_df.dtypes)))
        .groupBy(*key_cols)
        .agg(*sum_aggs)
    )
    ticker_counts_df = key_counts_df.groupBy(hour, "ticker").agg(
        *sum_aggs, F.count("*").alias("n_keys")
    )
    hourly_df = ticker_counts_df.groupBy("hour_start").agg(
        *sum_aggs,
        F.count("*").alias("n_tickers"),
        (F.sum("n_rows") - F.sum("n_keys")).alias("n_repeated")
    )
    store.upsert("hours", hourly_df, ["hour_start"])
    store.overwrite(
        "open_hour",
        key_counts_df.filter(
            F.col("fetched_at") >= hour_start(moment(current_watermark))
        ),
    )
