"""Intermediate tables and join helpers shared by the operators. Nothing here runs Python on executors."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.session import checkpointed, new_temp_path

# Maximum number of hot keys, and the row count a key must exceed to be considered hot.
MAX_HOT_KEYS = 20_000
MIN_HOT_ROWS = 64

DOCUMENT_KEY = ["doc_id", "checksum"]

# Small row groups bound writer memory for text columns and let any file be split across multiple tasks.
_ROW_GROUP_BYTES = 16 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A new folder under ``spark.checkpoint.dir`` for one operator's intermediate tables, removed when it is done.

    The tables outlive any executor, so a loss costs only the step that is running.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_temp_path(spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and let Spark clean up its shuffle files, which are no longer needed."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        conf = self._spark.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
        return self._spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize and checkpoint ``df`` so it outlives the workspace and has size statistics for the optimizer."""
        return checkpointed(self.table(df))


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key_columns() -> dict[str, Column]:
    """Return the document key expressions. The checksum distinguishes rows with the same id but different text."""
    return {"doc_id": F.col("doc_id").cast("long"), "checksum": F.hash(text_or_empty())}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and text of every row with a non-null id."""
    keys = (expr.alias(name) for name, expr in document_key_columns().items())
    return docs.filter(F.col("doc_id").isNotNull()).select(
        *keys, text_or_empty().alias("text")
    )


def total(df: DataFrame, column: Column | str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark a narrow, one-row-per-document table as the build side of a shuffle hash join, to avoid sorting the texts."""
    return df.hint("shuffle_hash")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    with_struct = df.withColumn(temp_col, struct_col)
    return with_struct.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    keys: Mapping[str, Column],
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``findings`` to ``docs`` and add the fields of the struct returned by ``build_fields`` as columns.

    ``build_fields`` receives the matching ``findings`` row as a struct, or null if there is no match. ``keys`` maps
    each join key in ``findings`` to the expression over ``docs`` that it must equal.
    """
    temp_col = temp_column_name()
    conditions = [expr == F.col(temp_col)[key] for key, expr in keys.items()]
    joined = docs.join(
        hint_shuffle_hash(findings.select(F.struct(*findings.columns).alias(temp_col))),
        conditions,
        "left",
    )
    return with_struct_fields(joined, build_fields(F.col(temp_col))).drop(temp_col)


def join_group_stats(
    df: DataFrame, group_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join ``df`` to per-group statistics, which must include the group's row count, ``n_rows``.

    Statistics for the largest groups (at most ``MAX_HOT_KEYS``) are broadcast, so rows with hot keys are not shuffled.
    Both inputs are read twice and should be materialized tables.
    """
    is_hot = F.col("n_rows") > max(
        MIN_HOT_ROWS, total(group_stats, "n_rows") // MAX_HOT_KEYS
    )
    hot_stats = group_stats.filter(is_hot)
    cold_joined = df.join(
        F.broadcast(hot_stats.select(*keys)), list(keys), "left_anti"
    ).join(group_stats.filter(~is_hot), list(keys))
    return df.join(F.broadcast(hot_stats), list(keys)).unionByName(cold_joined)
