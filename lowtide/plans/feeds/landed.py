"""Jobs that build the bar table from the main price source's raw deliveries."""

from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.operators import bars
from lowtide.operators.indicators import is_in_last_bars, with_history_columns
from lowtide.operators.ledger import load_new_files, build_quarantine_rows, read_ledger
from lowtide.operators.merging import merge_bars
from lowtide.operators.skew import salted_join
from lowtide.plans.inputs import Inputs
from lowtide.settings import DEFAULT_MONTH_START
from lowtide.sources import files
from lowtide.sources.store import Store, publish
from lowtide.sources.tables import Source, locate_table, read_table


def clean_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate deliveries to the latest valid row per ticker and day, the input to every indicator.

    Publishes ``bars``. Invalid rows go to ``quarantine`` with their source file and, if malformed, their raw text.
    """
    raw_df = read_table(spark, data_dir, "raw_bars", with_origin=True)
    return publish(
        spark,
        output,
        bars=bars.deduplicate(raw_df),
        quarantine=build_quarantine_rows(raw_df),
    ).read("bars")


def rejected_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List each invalid price row with its rejection reason and whether a valid delivery covers the same bar.

    Publishes the rows with their original values as ``quarantine``.
    """
    raw_df = read_table(spark, data_dir, "raw_bars", with_origin=True)
    rejected_df = publish(spark, output, quarantine=build_quarantine_rows(raw_df)).read(
        "quarantine"
    )
    valid_keys_df = bars.filter_valid_rows(raw_df).select(*bars.BAR_KEY).distinct()
    covered_df = valid_keys_df.join(
        rejected_df.select(*bars.BAR_KEY).distinct(), list(bars.BAR_KEY), "left_semi"
    )
    flagged_df = salted_join(
        rejected_df,
        covered_df.withColumn("is_covered", F.lit(True)),
        bars.BAR_KEY,
        "fetched_at",
        "left",
    )
    return flagged_df.select(
        *bars.BAR_KEY, "fetched_at", "bad_column", "reason", "is_covered"
    ).fillna({"is_covered": False})


def upsert_bars(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fetched_from: date = DEFAULT_MONTH_START,
) -> DataFrame:
    """Upsert newly landed rows, including late arrivals and corrections, into the stored ``bars`` table.

    If the table does not exist, it is initialized from the rows fetched before ``fetched_from``. Returns the table,
    where ``outcome`` marks each bar as inserted, updated or unchanged since that initial load. Invalid rows go to
    ``quarantine``, and processed files are recorded in ``ledger``.
    """
    source = locate_table(spark, data_dir, "raw_bars")
    store = Store(spark, output)
    if "bars" not in store:
        load_new_files(
            store,
            source,
            partial(merge_bars, as_baseline=True),
            only=~bars.is_fetched_since(fetched_from),
        )
        store.commit()
    load_new_files(store, source)
    store.commit()
    return store.read("bars").select(
        *bars.BAR_KEY, *bars.VALUES, "fetched_at", "outcome"
    )


def price_file_ledger(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    file_format: Literal["json", "csv", "parquet", "orc"] = "json",
) -> DataFrame:
    """Incrementally load new files from a price landing folder into the stored ``bars`` and return the file ledger.

    A file is new if it is not in ``ledger``, regardless of its timestamps. Each run is one load that commits ``bars``,
    ``ledger`` and ``quarantine`` atomically. Malformed records are quarantined with their raw text and source file.
    The output is rejected as a ``price_store`` while the folder contains an unprocessed file. For each file, the ledger
    has its load number, its total, malformed and otherwise invalid record counts, and how many stored bars it supplies.
    """
    source = Source(
        "raw_bars", files.qualify_path(spark, folder), file_format, is_landing=True
    )
    store = Store(spark, output)
    if (stored_source := Source(*store.marks.setdefault("landing", source))) != source:
        raise ValueError(
            f"{store.location} keeps the {stored_source.file_format} files of {stored_source.path}."
        )
    load_new_files(store, source)
    store.commit()
    return read_ledger(store).select(
        "file", "n_bytes", "load_no", "n_records", "n_broken", "n_invalid", "n_bars"
    )


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's version history, with the validity period of each version."""
    return bars.build_version_history(Inputs(spark, data_dir).deliveries())


def latest_bars(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each ticker's latest bars and total bar count, as a freshness check after a fetch."""
    latest_df = with_history_columns(
        Inputs(spark, data_dir).series(bars.VALUES)
    ).filter(is_in_last_bars(count))
    recency = (F.col("n_bars") - F.col("bar_no") + 1).cast("int")
    return latest_df.select(
        *bars.BAR_KEY, *bars.VALUES, recency.alias("recency"), "n_bars"
    )
