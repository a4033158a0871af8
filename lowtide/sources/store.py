"""Storage for a job's output tables, with atomic multi-table commits.

Spark writes every change to a new folder, ``<location>/<table>/<id>``. A small JSON manifest in
``<location>/_commits`` then lists the folders that make up each table. Readers use the latest manifest, so
they never see a partial write, and an interrupted job can safely be rerun.

Files are never deleted or modified in place. ``unused_folders`` lists the folders a retention job may remove.
"""

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lowtide.session import run_concurrently, new_temp_path
from lowtide.sources import files
from lowtide.sources.tables import FORMAT_OPTIONS, empty_table

log = logging.getLogger(__name__)

# Once appends or upserts spread a table over this many folders, the small ones are compacted into one.
MAX_FOLDERS = 12

RowFilter = Callable[[DataFrame], DataFrame]


class Store:
    """Versioned tables at one location. Writes are visible to this instance immediately, and to others after ``commit``.

    ``marks`` holds metadata that is committed with the tables, such as the last processed batch. If no location is
    given, the store uses a new folder under ``spark.checkpoint.dir``. Different tables may be written concurrently.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or new_temp_path(spark)
        manifest_names = files.glob_names(
            spark, f"{self.location}/_commits/*.json", last=1
        )
        manifest = (
            json.loads(
                files.read_text(spark, f"{self.location}/_commits/{manifest_names[0]}")
            )
            if manifest_names
            else {}
        )
        self._version: int = manifest.get("version", 0)
        self.marks: dict[str, object] = manifest.get("marks", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, key_filter: RowFilter | None = None) -> DataFrame:
        """Read a table. The optional ``key_filter`` selects rows by key and is applied to each folder before merging."""
        return self._combine(name, self._tables[name]["folders"], key_filter)

    def read_or_empty(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        """Read a table, or return an empty DataFrame with the given schema if it does not exist yet."""
        return self.read(name) if name in self else empty_table(self.spark, columns)

    def folders(self, name: str) -> list[str]:
        """Return a table's folder paths, for readers outside Spark. An overwritten table has exactly one folder."""
        return self._paths(name, self._tables[name]["folders"])

    def unused_folders(self, name: str) -> list[str]:
        """Return a table's orphaned folders from earlier versions and failed runs. Only call while no job is writing."""
        all_folders = files.glob_names(self.spark, f"{self.location}/{name}/*")
        return self._paths(
            name,
            [
                folder
                for folder in all_folders
                if folder not in self._tables[name]["folders"]
            ],
        )

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table with ``df``. Like the other write methods, returns the written rows read back from storage."""
        folder = f"{self._version + 1:08d}-{uuid.uuid4().hex[:12]}"
        writer = (
            df.write.format(file_format)
            .options(**FORMAT_OPTIONS[file_format])
            .partitionBy(*partition_by)
        )
        writer.save(f"{self.location}/{name}/{folder}")
        metadata = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "partition_by": list(partition_by),
        }
        self._tables[name] = metadata | {"folders": [folder]}
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        return self.upsert(name, df, key=())

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Insert the rows of ``df``, replacing existing rows with the same key. Keys must be unique and non-null.

        Partition columns must be derived from the key. The files of a partitioned table are sorted by the key.
        """
        existing_folders = self._compacted_folders(name) if name in self else []
        written_df = self.overwrite(
            name,
            _repartition_for_write(df, key, partition_by),
            partition_by=partition_by,
        )
        self._tables[name]["folders"][:0] = existing_folders
        self._tables[name]["key"] = list(key)
        return written_df

    def commit(self) -> None:
        """Atomically publish all writes and ``marks``. Raises ``FileExistsError`` if another writer committed first."""
        manifest = {
            "version": self._version + 1,
            "marks": self.marks,
            "tables": self._tables,
        }
        files.write_text_atomically(
            self.spark,
            f"{self.location}/_commits/{manifest['version']:08d}.json",
            json.dumps(manifest),
        )
        self._version += 1
        log.info("Published %s at %s", ", ".join(self._tables), self.location)

    def _paths(self, name: str, folders: Sequence[str]) -> list[str]:
        return [f"{self.location}/{name}/{folder}" for folder in folders]

    def _load(self, name: str, folder: str) -> DataFrame:
        metadata = self._tables[name]
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        return reader.load(
            self._paths(name, [folder]),
            format=metadata["format"],
            **FORMAT_OPTIONS[metadata["format"]],
        )

    def _combine(
        self, name: str, folders: Sequence[str], key_filter: RowFilter | None = None
    ) -> DataFrame:
        """Union the folders. For a keyed table, deduplicate by key, keeping the row from the latest folder."""
        folder_dfs = [self._load(name, folder) for folder in folders]
        key, (base_df, *delta_dfs) = self._tables[name].get("key"), (
            map(key_filter, folder_dfs) if key_filter else folder_dfs
        )
        if not (key and delta_dfs):
            return reduce(DataFrame.union, delta_dfs, base_df)
        indexed_dfs = (
            df.select(*key, F.struct("*").alias("row"), F.lit(index).alias("folder_no"))
            for index, df in enumerate(delta_dfs)
        )
        latest_df = (
            reduce(DataFrame.union, indexed_dfs)
            .groupBy(*key)
            .agg(F.max_by("row", "folder_no").alias("row"))
        )
        return latest_df.select("row.*").unionByName(
            base_df.join(reduce(DataFrame.union, delta_dfs), key, "left_anti")
        )

    def _compacted_folders(self, name: str) -> list[str]:
        """Compact the table if it has reached ``MAX_FOLDERS``, and return its folders.

        Compaction starts at the first folder no larger than all later ones combined, or else covers the last two,
        so the bulk of a table is rarely rewritten.
        """
        metadata = self._tables[name]
        folders = metadata["folders"]
        partition_by = metadata.get("partition_by", [])
        if len(folders) < MAX_FOLDERS:
            return folders
        sizes = [files.size_in_bytes(self.spark, path) for path in self.folders(name)]
        start_index = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            len(sizes) - 2,
        )
        compacted_df = _repartition_for_write(
            self._combine(name, folders[start_index:]),
            metadata.get("key", []),
            partition_by,
        )
        self.overwrite(name, compacted_df, partition_by=partition_by)
        return folders[:start_index] + self._tables[name]["folders"]


def _repartition_for_write(
    df: DataFrame, key: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Rebalance and sort partitioned output, so a small partition gets one file and a large one is split across tasks."""
    return (
        df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *key)
        if partition_by
        else df
    )


def publish(spark: SparkSession, location: str | None, **tables: DataFrame) -> Store:
    """Overwrite the given tables concurrently and publish them in a single commit."""
    store = Store(spark, location)
    run_concurrently(
        spark, *(partial(store.overwrite, name, df) for name, df in tables.items())
    )
    store.commit()
    return store
