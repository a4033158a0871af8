"""Export a store's CSV table under stable file names, for consumers that do not read the store directly."""

from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import Row

from lowtide.sources import files
from lowtide.sources.store import Store


def register_export_folder(store: Store, name: str, folder: str) -> None:
    """Record the table's export folder in the store. Raises if an unregistered folder already contains CSV files."""
    folder = files.qualify_path(store.spark, folder)
    registered_folders = store.marks.setdefault("copied_to", [])
    if folder not in registered_folders:
        if files.glob_names(store.spark, f"{folder}/*.csv"):
            raise ValueError(
                f"{folder} has CSV files that are no copy of {name} at {store.location}."
            )
        registered_folders.append(folder)


def export_csv(store: Store, name: str, folder: str) -> None:
    """Copy the table's part files to a registered folder on the executors, overwriting ``<name>-00000.csv`` and so on.

    Files are never deleted: leftovers from a larger export are truncated to the header. The export is not atomic,
    so consumers that need a consistent snapshot should read from the store.
    """
    spark, [source_dir], header = (
        store.spark,
        store.folders(name),
        ",".join(store.read(name).columns),
    )
    part_files = files.glob_names(spark, f"{source_dir}/*.csv")
    target_to_part = dict.fromkeys(
        files.glob_names(spark, f"{folder}/{name}-[0-9]*.csv")
    )
    target_to_part |= {
        f"{name}-{index:05d}.csv": part for index, part in enumerate(part_files)
    }
    uris = [
        quote(files.qualify_path(spark, location), safe=":/")
        for location in (source_dir, folder)
    ]

    def write_partition(rows: Iterator[Row]) -> None:
        (source_fs, source_path), (target_fs, target_path) = map(
            fs.FileSystem.from_uri, uris
        )
        target_fs.create_dir(target_path)
        for target, part in rows:
            if part:
                fs.copy_files(
                    f"{source_path}/{part}",
                    f"{target_path}/{target}",
                    source_fs,
                    target_fs,
                )
                continue
            with target_fs.open_output_stream(f"{target_path}/{target}") as file:
                file.write(f"{header}\n".encode())

    spark.createDataFrame(
        list(target_to_part.items()), "target string, part string"
    ).foreachPartition(write_partition)
