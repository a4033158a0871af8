"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme and without a trailing slash."""
    fs, path = _resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.getFileStatus(path).isDirectory()


def glob_names(spark: SparkSession, pattern: str, last: int | None = None) -> list[str]:
    """Return the sorted names of files and folders matching a glob pattern, optionally only the ``last`` N."""
    fs, path = _resolve_path(spark, pattern)
    statuses = fs.globStatus(path) or []
    return [
        statuses[index].getPath().getName()
        for index in range(len(statuses))[-(last or 0) :]
    ]


def size_in_bytes(spark: SparkSession, location: str) -> int:
    fs, path = _resolve_path(spark, location)
    return fs.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a new file atomically by writing to a temporary path and renaming it."""
    fs, path = _resolve_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)
