"""Track the price files ingested into a store in its ``ledger`` table, which is committed together with the bars.

A store is up to date when it has ingested every landed file, regardless of the timestamps in the data. A load lists
the directory and reads only the files that are missing from the ledger or whose size or modification time changed.
If a checksum of the previously ingested rows shows that a file was only appended to, just the new rows are merged.
"""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.functions.validity import is_valid_row
from lowtide.operators import bars
from lowtide.operators.merging import merge_bars, repair_indicators
from lowtide.session import checkpointed, run_concurrently
from lowtide.settings import DEFAULT_RULES, ScreenRules
from lowtide.sources.landing import FILE_COLUMNS, list_files
from lowtide.sources.schemas import TABLE_SCHEMAS
from lowtide.sources.store import Store
from lowtide.sources.tables import Source, read_source

# Maximum files per batch after the initial load. Bounds the size of the scan's file filter and of the broadcasts.
FILES_PER_STEP = 50_000

_LEDGER_SCHEMA = {
    "file_id": "bigint",
    "file": "string",
    "n_bytes": "bigint",
    "modified_at": "timestamp_ntz",
    "load_no": "int",
    "is_whole": "boolean",
    "n_records": "bigint",
    "n_broken": "bigint",
    "n_invalid": "bigint",
    "fetched_through": "timestamp_ntz",
    "checksum": "decimal(30, 0)",
}

# Merges raw price rows into a store and returns the bars written.
MergeFunction = Callable[[Store, DataFrame], DataFrame]


class StaleStoreError(ValueError):
    """Raised when landed prices have not been ingested, so a job reading the store would miss signals."""


def read_ledger(store: Store) -> DataFrame:
    """Return one row per file with its ``load_no`` and its counts of total, malformed and otherwise invalid records.

    ``n_bars`` counts the stored bars currently sourced from the file. Duplicates are attributed to the first ingested.
    """
    return store.read_or_empty("ledger", _LEDGER_SCHEMA | {"n_bars": "bigint"})


def load_new_files(
    store: Store,
    source: Source,
    merge: MergeFunction = merge_bars,
    only: Column | None = None,
) -> None:
    """Ingest all new or changed files. The caller must commit. An initial load may filter rows with ``only``."""
    store.marks["load_no"] = store.marks.get("load_no", 0) + 1
    pending_files = _find_pending_files(store, source)
    for batch_filter in (
        _iter_batch_filters(pending_files) if "ledger" in store else [F.lit(True)]
    ):
        batch_files = pending_files.filter(batch_filter)
        df = _read_matching_files(store, source, batch_filter if only is None else only)
        try:
            merged = _ingest_batch(
                store, batch_files, df.persist() if source.is_text else df, merge
            )
            # Full join: a listed file may be empty, and an initial load may read a file that landed after the listing.
            entries = batch_files.join(
                _compute_file_stats(df), list(FILE_COLUMNS), "full"
            )
            _update_ledger(
                store,
                entries.fillna(0, ["n_records", "n_broken", "n_invalid"]),
                merged,
                is_whole=only is None,
            )
        finally:
            df.unpersist()


def load_batch(
    store: Store, deliveries: DataFrame, merge: MergeFunction = merge_bars
) -> DataFrame:
    """Ingest a micro-batch of complete files, read with their file metadata, and return the bars written."""
    store.marks["load_no"] = store.marks.get("load_no", 0) + 1
    write_quarantine = partial(
        store.append, "quarantine", build_quarantine_rows(deliveries)
    )
    merged, _ = run_concurrently(
        store.spark, partial(merge, store, deliveries), write_quarantine
    )
    _update_ledger(store, _compute_file_stats(deliveries), merged, is_whole=True)
    return merged


def merge_with_indicators(
    store: Store, deliveries: DataFrame, rules: ScreenRules = DEFAULT_RULES
) -> DataFrame:
    """Merge close prices and keep the screen's indicators in sync with them. Usable as a ``MergeFunction``."""
    merged = merge_bars(store, deliveries, bars.CLOSE)
    repair_indicators(store, merged, rules)
    return merged


def build_quarantine_rows(deliveries: DataFrame) -> DataFrame:
    """Return the invalid rows, each with its ``file`` and any ``broken_text``. The input must have file metadata."""
    return bars.filter_invalid_rows(
        deliveries.select(*TABLE_SCHEMAS["raw_bars"], "file", "broken_text")
    )


def require_up_to_date(
    store: Store, source: Source, filter_rows: Callable[[DataFrame], DataFrame]
) -> None:
    """Raise ``StaleStoreError`` if files are pending. For a table, only files with rows passing ``filter_rows`` count."""
    pending_files = _find_pending_files(store, source)
    if any(
        source.is_landing
        or not filter_rows(_read_matching_files(store, source, batch_filter)).isEmpty()
        for batch_filter in _iter_batch_filters(pending_files)
    ):
        count, example = pending_files.agg(F.count("*"), F.min("file")).first()
        raise StaleStoreError(
            f"{store.location} lacks {count} of the landed files, such as {example}. Merge them."
        )


def _find_pending_files(store: Store, source: Source) -> DataFrame:
    def with_fingerprint(files: DataFrame) -> DataFrame:
        return files.withColumn(
            "identity", F.struct("file_id", "n_bytes", "modified_at")
        )

    listed_files = list_files(store.spark, source.path)
    ingested_files = read_ledger(store).filter("is_whole")
    return checkpointed(
        with_fingerprint(listed_files)
        .join(with_fingerprint(ingested_files), "identity", "left_anti")
        .drop("identity")
    )


def _iter_batch_filters(pending_files: DataFrame) -> Iterator[Column]:
    """Yield a ``file_id`` predicate for each batch of pending files."""
    all_ids = remaining_ids = pending_files.select("file_id")
    while batch_ids := [
        file_id for (file_id,) in remaining_ids.orderBy("file_id").take(FILES_PER_STEP)
    ]:
        yield F.expr(f"file_id IN ({', '.join(map(str, batch_ids))})")
        remaining_ids = all_ids.filter(F.col("file_id") > batch_ids[-1])


def _read_matching_files(store: Store, source: Source, predicate: Column) -> DataFrame:
    """Read the matching rows. File metadata predicates are pushed down to the listing, so other files are not opened."""
    return read_source(store.spark, source, with_origin=True).filter(predicate)


def _ingest_batch(
    store: Store, batch_files: DataFrame, df: DataFrame, merge: MergeFunction
) -> DataFrame:
    invalid_df = build_quarantine_rows(df)
    changed_files = read_ledger(store).join(batch_files, "file_id", "left_semi")
    if (
        "ledger" in store
        and not (changed_files := checkpointed(changed_files)).isEmpty()
    ):
        quarantined_df = store.read("quarantine").join(
            F.broadcast(changed_files), "file", "left_semi"
        )
        df = _drop_ingested_rows(df, changed_files)
        invalid_df = invalid_df.exceptAll(quarantined_df.select(*invalid_df.columns))
    return run_concurrently(
        store.spark,
        partial(merge, store, df),
        partial(store.append, "quarantine", invalid_df),
    )[0]


def _drop_ingested_rows(df: DataFrame, changed_files: DataFrame) -> DataFrame:
    """Drop the previously ingested rows of each changed file, provided they still match the recorded checksum."""
    is_ingested = F.coalesce(
        F.col("fetched_at") <= F.col("fetched_through"), F.isnull("fetched_at")
    )
    watermarks = changed_files.select("file_id", "fetched_through", "checksum")
    ingested_by_file = (
        df.join(F.broadcast(watermarks), "file_id")
        .filter(is_ingested)
        .groupBy(*watermarks.columns)
    )
    appended_files = checkpointed(
        ingested_by_file.agg(_checksum().alias("found")).filter(
            F.col("found") == F.col("checksum")
        )
    )
    return (
        df.join(F.broadcast(appended_files), "file_id", "left")
        .filter(~is_ingested)
        .select(*df.columns)
    )


def _checksum() -> Column:
    """Return an order-independent checksum. ``xxhash64`` skips nulls, so each column's null flag is hashed too."""
    columns = TABLE_SCHEMAS["raw_bars"]
    return F.sum(F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20, 0)"))


def _compute_file_stats(df: DataFrame) -> DataFrame:
    is_invalid = ~is_valid_row()
    is_malformed = F.isnotnull("broken_text")
    return df.groupBy(*FILE_COLUMNS).agg(
        F.count("*").alias("n_records"),
        F.count_if(is_invalid & is_malformed).alias("n_broken"),
        F.count_if(is_invalid & ~is_malformed).alias("n_invalid"),
        F.max("fetched_at").alias("fetched_through"),
        _checksum().alias("checksum"),
    )


def _update_ledger(
    store: Store, entries: DataFrame, merged: DataFrame, is_whole: bool
) -> None:
    """Upsert the file entries. Each written bar increments its file's ``n_bars`` and decrements the replaced bar's."""

    def build_deltas(file_id_col: str, delta: int) -> DataFrame:
        return merged.select(
            F.col(file_id_col).alias("file_id"), F.lit(delta).alias("n_bars")
        ).dropna()

    entries = entries.withColumns(
        {"load_no": F.lit(store.marks["load_no"]), "is_whole": F.lit(is_whole)}
    )
    changes = entries.select(
        "file_id",
        F.struct(*_LEDGER_SCHEMA).alias("entry"),
        F.lit(0).cast("long").alias("n_bars"),
    )
    changes = changes.unionByName(
        build_deltas("file_id", 1).union(build_deltas("displaced_file_id", -1)),
        allowMissingColumns=True,
    )
    net_changes = changes.groupBy("file_id").agg(
        F.max("entry").alias("entry"), F.sum("n_bars").alias("gained")
    )
    existing = read_ledger(store).select(
        "file_id", F.struct(*_LEDGER_SCHEMA).alias("earlier"), "n_bars"
    )
    updated = net_changes.join(existing, "file_id", "left").select(
        F.coalesce("entry", "earlier").alias("entry"),
        (F.col("gained") + F.zeroifnull("n_bars")).alias("n_bars"),
    )
    store.upsert("ledger", updated.select("entry.*", "n_bars"), ["file_id"])
