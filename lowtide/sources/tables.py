"""Batch and streaming readers for a folder of input tables.

A table is the file or folder ``<name>.<format>`` in that folder. It is always read with its declared schema.
In text formats, a value that does not match its type becomes null, and validation then quarantines the row.
``with_origin`` adds source file metadata to each row, and preserves the raw text of corrupt records in ``broken_text``.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lowtide.sources import files
from lowtide.sources.landing import file_columns
from lowtide.sources.schemas import TABLE_SCHEMAS, OPTIONAL_COLUMNS, REVISION_KEYS

# Reader and writer options for each supported format, in lookup order.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class MissingColumnsError(ValueError):
    """Raised when an input table lacks required columns, which would otherwise silently drop all its rows."""


class Source(NamedTuple):
    """The location and format of a table's files.

    A landing folder is read recursively. All its records are accounted for, so a missing column does not fail the read.
    """

    name: str
    path: str
    file_format: str
    is_landing: bool = False

    @property
    def is_text(self) -> bool:
        return self.file_format in ("json", "csv")


def locate_table(spark: SparkSession, data_dir: str, name: str) -> Source:
    for file_format in FORMAT_OPTIONS:
        if files.exists(spark, path := f"{data_dir}/{name}.{file_format}"):
            return Source(name, path, file_format)
    raise FileNotFoundError(
        f"{data_dir} has no table {name} as any of {', '.join(FORMAT_OPTIONS)}"
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, with_origin: bool = False
) -> DataFrame:
    """Read an input table, validating that its required columns are present."""
    return read_source(spark, locate_table(spark, data_dir, name), with_origin)


def read_source(
    spark: SparkSession, source: Source, with_origin: bool = False
) -> DataFrame:
    return _load(spark, spark.read, source, source.path, with_origin)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    with_origin: bool = False,
) -> DataFrame:
    """Read an input table as a file stream, oldest file first."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    source = locate_table(spark, data_dir, name)
    # File streams require a directory or a glob pattern. Using a glob also supports single-file tables.
    return _load(
        spark,
        reader,
        source,
        f"{data_dir}/{{{name}.{source.file_format}}}",
        with_origin,
    )


def empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame with the given schema, which the optimizer prunes from any plan that uses it."""
    return (
        spark.range(0)
        .selectExpr(
            *(f"cast(null as {dtype}) as {name}" for name, dtype in columns.items())
        )
        .limit(0)
    )


def build_parameter_grid(spark: SparkSession, **values: Sequence) -> DataFrame:
    """Return the Cartesian product of small lists of parameter values, one row per combination."""
    grid_df = spark.range(1, numPartitions=1)
    for name, choices in values.items():
        grid_df = grid_df.withColumn(name, F.explode(F.lit(list(choices))))
    return grid_df.select(*values)


def _load(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    source: Source,
    pattern: str,
    with_origin: bool,
) -> DataFrame:
    declared_schema = TABLE_SCHEMAS[source.name]
    required_cols = [
        column
        for column in declared_schema
        if column not in OPTIONAL_COLUMNS and not source.is_landing
    ]
    source_cols = _discover_columns(spark, source, required_cols) or list(
        declared_schema
    )
    if missing_cols := [
        column for column in required_cols if column not in source_cols
    ]:
        raise MissingColumnsError(
            f"{source.path} lacks the required columns {', '.join(missing_cols)}"
        )

    # CSV columns are matched by position, so the read schema must follow the header order.
    read_schema = (
        {name: declared_schema.get(name, "string") for name in source_cols}
        if source.file_format == "csv"
        else dict(declared_schema)
    )
    output_schema = dict(declared_schema)
    has_revisions = source.name in REVISION_KEYS and "revision" in source_cols
    if has_revisions:
        read_schema["revision"] = output_schema["revision"] = "bigint"
    if with_origin:
        output_schema["broken_text"] = "string"
        read_schema |= {"broken_text": "string"} if source.is_text else {}
    schema_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in read_schema.items())
    data_cols = (
        name if name in read_schema else F.lit(None).cast(dtype).alias(name)
        for name, dtype in output_schema.items()
    )
    metadata_cols = file_columns() if with_origin else ()
    df = reader.load(pattern, schema=schema_ddl, **_get_reader_options(source)).select(
        *data_cols, *metadata_cols
    )
    return (
        _get_latest_revisions(df, REVISION_KEYS[source.name]) if has_revisions else df
    )


def _get_reader_options(source: Source) -> dict[str, str | bool]:
    return FORMAT_OPTIONS[source.file_format] | {
        "format": source.file_format,
        "recursiveFileLookup": source.is_landing,
        "columnNameOfCorruptRecord": "broken_text",
        # The body column holds entire file contents, which span multiple lines.
        "multiLine": source.file_format == "csv"
        and "body" in TABLE_SCHEMAS[source.name],
        "mergeSchema": source.name in REVISION_KEYS,
    }


def _get_latest_revisions(df: DataFrame, key: str) -> DataFrame:
    latest_record = F.max_by(
        F.struct(*df.drop("revision").columns), F.struct("revision")
    )
    return df.groupBy(key).agg(latest_record.alias("latest")).select("latest.*")


def _discover_columns(
    spark: SparkSession, source: Source, required_cols: Sequence[str]
) -> list[str]:
    """Return the column names found in a table's files, or an empty list if there is no data yet.

    JSON has no header, so a required column counts as present if any record has it. All other keys are collapsed
    into one placeholder name. The scan short-circuits at the first record that has every required column.
    """
    if source.file_format == "json":
        if not required_cols:
            return []
        records_df = spark.read.text(source.path).select(
            F.json_object_keys("value").alias("keys")
        )
        if not records_df.filter(
            F.size(F.array_except(F.lit(required_cols), "keys")) == 0
        ).isEmpty():
            return list(required_cols)
        keys_df = records_df.select(F.explode("keys").alias("key"))
        names_df = keys_df.select(
            F.when(F.col("key").isin(required_cols), F.col("key")).otherwise(
                "undeclared"
            )
        )
        return [name for (name,) in names_df.distinct().collect()]
    try:
        return spark.read.load(source.path, **_get_reader_options(source)).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return []
