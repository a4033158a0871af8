"""Jobs that write indicator tables: the daily export, the full backfill and the incremental refresh."""

import logging
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.functions.validity import REQUIRED_VALUE_COLUMNS
from lowtide.operators import bars, sectors
from lowtide.operators.indicators import SCREEN_COLUMNS, compute_screen_indicators
from lowtide.operators.ledger import load_new_files, merge_with_indicators
from lowtide.operators.merging import merge_bars, require_windows, upsert_by_month
from lowtide.plans.inputs import Inputs
from lowtide.session import checkpointed
from lowtide.settings import (
    DEFAULT_DAY,
    DEFAULT_WEEK_START,
    LOOKBACK_DAYS,
    DEFAULT_RULES,
    SECTOR_FUND,
)
from lowtide.sources.exports import register_export_folder, export_csv
from lowtide.sources.store import Store
from lowtide.sources.tables import locate_table

log = logging.getLogger(__name__)


def daily_metrics_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = DEFAULT_DAY,
    lookback_days: int = LOOKBACK_DAYS,
    sector_fund: str = SECTOR_FUND,
    keep_without_sector: bool = False,
    file_format: Literal["csv", "json", "parquet", "orc"] = "csv",
    price_store: str | None = None,
    fixed_folder: str | None = None,
) -> DataFrame:
    """Export twelve daily metrics for each tracked ticker over a calendar-day lookback, as CSV by default.

    Windows and averages restart on the first day of the lookback. The ``metrics`` table is sorted by list entry and
    date, and overwrites the previous export unless the result is empty. ``skipped_tickers`` lists tracked tickers with
    no output rows. Days before the sector fund's first price are dropped unless ``keep_without_sector`` is set.

    If ``fixed_folder`` is set, each export also overwrites metrics-00000.csv and so on there, for plain CSV readers.
    """
    if fixed_folder and file_format != "csv":
        raise ValueError("Only a CSV export can be copied to a fixed folder.")
    inputs = Inputs(
        spark,
        data_dir,
        since=day - timedelta(days=lookback_days),
        through=day,
        price_store=price_store,
    )
    entries_df = sectors.get_tracked_entries(
        inputs.table("tracked_tickers"), None
    ).select("entry_id", "ticker")
    tracked_bars_df = inputs.bars(REQUIRED_VALUE_COLUMNS).join(
        entries_df, "ticker", "left_semi"
    )
    metrics_df = sectors.compute_daily_metrics(
        tracked_bars_df,
        inputs.closes(sector_fund),
        require_sector=not keep_without_sector,
    )
    export_df = checkpointed(metrics_df.join(entries_df, "ticker"))

    store = Store(spark, output)
    if fixed_folder:
        register_export_folder(store, "metrics", fixed_folder)
    store.overwrite(
        "skipped_tickers",
        entries_df.join(export_df.select("ticker").distinct(), "ticker", "left_anti"),
    )
    if is_empty := export_df.isEmpty():
        log.warning(
            "No ticker has complete metrics against %s by %s; the earlier export stays.",
            sector_fund,
            day,
        )
    else:
        store.overwrite(
            "metrics",
            export_df.orderBy("entry_id", "trade_date").select(*metrics_df.columns),
            file_format,
        )
    store.commit()
    if fixed_folder and not is_empty:
        export_csv(store, "metrics", fixed_folder)
    return export_df.select(*metrics_df.columns)


def metrics_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sector_fund: str = SECTOR_FUND,
) -> DataFrame:
    """Backfill the ``metrics`` table over every ticker's full history, including dates before the fund existed.

    The table is partitioned by year and sorted by date within each file, so date range queries can skip other data.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output)
    metrics_df = sectors.compute_daily_metrics(
        inputs.bars(REQUIRED_VALUE_COLUMNS),
        inputs.closes(sector_fund),
        require_sector=False,
    )
    sorted_df = metrics_df.withColumn(
        "year", F.year("trade_date")
    ).sortWithinPartitions("year", "trade_date")
    stored_df = store.overwrite("metrics", sorted_df, partition_by=["year"])
    store.commit()
    return stored_df.drop("year")


def refresh_indicators(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fetched_from: date = DEFAULT_WEEK_START,
) -> DataFrame:
    """Incrementally update the stored drawdown and RSI from newly landed rows.

    A corrected close affects every later average, so each ticker is recomputed from its earliest changed bar and
    those rows are flagged ``is_affected``. If the ``indicators`` table does not exist, it is initialized from the rows
    fetched before ``fetched_from``.
    """
    source = locate_table(spark, data_dir, "raw_bars")
    store = Store(spark, output)
    if "indicators" not in store:
        load_new_files(
            store,
            source,
            _initialize_indicators,
            only=~bars.is_fetched_since(fetched_from),
        )
        store.commit()
    load_new_files(store, source, merge_with_indicators)
    store.commit()
    return store.read("indicators").select(
        *bars.BAR_KEY, "close_price", "drawdown", "rsi", "is_affected"
    )


def _initialize_indicators(store: Store, deliveries: DataFrame) -> DataFrame:
    require_windows(store, DEFAULT_RULES)
    closes_df = merge_bars(store, deliveries, bars.CLOSE, as_baseline=True)
    initial_df = compute_screen_indicators(closes_df).select(
        *SCREEN_COLUMNS, F.lit(False).alias("is_affected")
    )
    upsert_by_month(store, "indicators", initial_df)
    return closes_df
