"""List the files in a landing folder as a DataFrame, so that jobs can account for every file.

Spark's readers skip zero-byte files, but an empty download or a state file from a failed write must be detected.
Spark's file listing does include them, so the listing is joined to the scan results. As with any Spark reader,
hidden files (names starting with a dot or an underscore) are excluded.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.functions.dates import to_utc_ntz

FILE_COLUMNS = ("file_id", "file", "n_bytes", "modified_at")


def file_columns() -> list[Column]:
    """Return ``FILE_COLUMNS`` for a scanned row's source file: URI hash, URI, size and modification time."""
    uri = F.col("_metadata.file_path")
    metadata = F.col("_metadata")
    values = (
        F.xxhash64(uri),
        uri,
        metadata["file_size"],
        to_utc_ntz(metadata["file_modification_time"]),
    )
    return [value.alias(name) for name, value in zip(FILE_COLUMNS, values)]


def list_files(
    spark: SparkSession, folder: str, read_up_to: int | None = None
) -> DataFrame:
    """Recursively list ``FILE_COLUMNS`` for a folder or a single file. Empty files have a null ``modified_at``.

    Files are opened only if ``read_up_to`` sets a size limit in bytes. A ``content`` column is then added, which is
    null for files that exceed the limit or cannot be read.
    """
    read_options = {"ignoreCorruptFiles": "true", "ignoreMissingFiles": "true"}
    scan_df = spark.read.load(
        folder, format="binaryFile", recursiveFileLookup="true", **read_options
    )
    # Normalize URIs for the join: with an empty authority, the listing uses three slashes and the scan uses one.
    uris = pa.array(
        [uri.replace(":///", ":/", 1) for uri in scan_df.inputFiles()], pa.string()
    )
    listing_df = spark.createDataFrame(pa.table({"file": uris})).withColumn(
        "file_id", F.xxhash64("file")
    )
    files_df = listing_df.join(
        scan_df.select(*file_columns()), ["file_id", "file"], "full"
    ).fillna({"n_bytes": 0})
    if read_up_to is None:
        return files_df
    contents_df = scan_df.filter(F.col("length") <= read_up_to).select(
        F.col("_metadata.file_path").alias("file"), "content"
    )
    content = F.when(F.col("n_bytes") == 0, F.lit(b"")).otherwise(F.col("content"))
    return files_df.join(contents_df, "file", "left").withColumn("content", content)
