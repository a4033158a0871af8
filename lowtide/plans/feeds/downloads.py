"""Jobs that ingest the secondary price sources (single-ticker CSVs, wide downloads) and merge them with the main one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.operators import bars
from lowtide.operators.merging import load_downloads
from lowtide.operators.skew import salted_join
from lowtide.operators.stacking import union_with_tag
from lowtide.plans.inputs import Inputs
from lowtide.session import checkpointed
from lowtide.sources.downloads import (
    download_rows,
    inspect_downloads,
    is_ok,
    once_per_file,
)
from lowtide.sources.store import Store, publish
from lowtide.sources.tables import read_table
from lowtide.sources.wide_frames import unpivot_frames, find_incomplete_tickers


def ingest_feed_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse single-ticker CSV downloads into typed price rows. A bad file does not affect the others.

    Appends to ``price_rows`` and writes empty and malformed files, with their raw text, to ``rejected_files``. Files
    already recorded in the store's ``files`` table are skipped.
    """
    store = Store(spark, output)
    load_downloads(store, read_table(spark, data_dir, "feed_files"))
    store.commit()
    return store.read("price_rows")


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each download's status (ok, empty or broken) and whether its ticker must be refetched."""
    files_df = checkpointed(
        once_per_file(
            inspect_downloads(read_table(spark, data_dir, "feed_files")).drop("body")
        )
    )
    last_ok_df = (
        files_df.filter(is_ok())
        .groupBy("ticker")
        .agg(F.max("fetched_at").alias("last_ok_at"))
    )
    has_later_success = F.coalesce(
        F.col("last_ok_at") > F.col("fetched_at"), F.lit(False)
    )
    return salted_join(files_df, last_ok_df, ["ticker"], "file_id", "left").select(
        "file_id",
        "ticker",
        "n_deliveries",
        "status",
        "n_lines",
        "n_bad_lines",
        "first_date",
        "last_date",
        (~is_ok() & ~has_later_success).alias("needs_refetch"),
    )


def flatten_wide_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpivot wide downloads, which have one column per field and ticker, into long-format price rows.

    Publishes ``price_rows``. Tickers missing a high, low, close or volume column go to ``skipped_tickers``.
    """
    frames_df = read_table(spark, data_dir, "wide_frames")
    store = publish(
        spark,
        output,
        price_rows=unpivot_frames(frames_df),
        skipped_tickers=find_incomplete_tickers(frames_df),
    )
    return store.read("price_rows")


def merge_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge landed rows, parsed files and wide downloads into one deduplicated bar table, tagged by source.

    Publishes ``bars``. Invalid rows from all sources go to ``quarantine`` with their originating file or frame.
    """
    inputs = Inputs(spark, data_dir)
    feeds = {
        "landed": inputs.deliveries(),
        "file": download_rows(
            once_per_file(inspect_downloads(inputs.table("feed_files")))
        ),
        "wide": unpivot_frames(inputs.table("wide_frames")),
    }
    deliveries_df = union_with_tag("source", **feeds)
    merged_df = bars.deduplicate_across_sources(deliveries_df, list(feeds))
    return publish(
        spark,
        output,
        bars=merged_df,
        quarantine=bars.filter_invalid_rows(deliveries_df),
    ).read("bars")


def feed_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Report per ticker how often, and by how much, the wide source's close differs from the main source's."""
    inputs = Inputs(spark, data_dir)
    secondary_df = bars.deduplicate(
        unpivot_frames(inputs.table("wide_frames")), bars.CLOSE
    )
    main_df = inputs.closes().withColumnRenamed("close_price", "main_close")
    rel_diff = F.col("gap")
    return (
        secondary_df.join(main_df, list(bars.BAR_KEY), "left")
        .withColumn(
            "gap",
            F.try_divide(
                F.abs(F.col("close_price") - F.col("main_close")), "main_close"
            ),
        )
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_second"),
            F.count("main_close").alias("n_shared"),
            F.count_if(rel_diff > tolerance).alias("n_differing"),
            F.max(rel_diff).alias("max_gap"),
            F.min_by(
                "trade_date",
                F.when(rel_diff.isNotNull(), F.struct(-rel_diff, "trade_date")),
            ).alias("max_gap_date"),
        )
    )
