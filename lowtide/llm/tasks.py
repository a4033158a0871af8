"""Helpers for running vectorized code on executors, with text split into small chunks to bound temporary memory."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20
PACKED_RECORDS_SCHEMA = "bucket long, records binary"

# Maps column names to lists, NumPy arrays or Arrow arrays. Missing columns are filled with nulls.
Columns = Mapping[str, Iterable]
PartitionFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]]
GroupFunction = Callable[[pa.Table], Columns]


def per_text(
    function: Callable[..., Columns], schema: str, text: Column, *others: Column
) -> Column:
    """Apply ``function`` to chunks of ``text`` and the matching rows of ``others``, returning one struct per row."""
    arrow_schema = _prepare_arrow_task(schema)

    def apply(*arrays: pa.Array) -> pa.Array:
        results = (
            function(*(array[chunk] for array in arrays))
            for chunk in slice_by_bytes(arrays[0])
        )
        return pa.concat_arrays(
            [
                _to_record_batch(columns, arrow_schema).to_struct_array()
                for columns in results
            ]
        )

    # Marked nondeterministic only to stop the optimizer from evaluating the UDF a second time for a filter.
    return F.arrow_udf(apply, schema).asNondeterministic()(text, *others)


def map_texts(df: DataFrame, function: PartitionFunction, schema: str) -> DataFrame:
    """Apply ``function`` to each partition, in batches chunked by ``text`` size. It may yield any number of rows."""

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return function(
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
        )

    return map_batches(df, apply_in_chunks, schema)


def map_batches(df: DataFrame, function: PartitionFunction, schema: str) -> DataFrame:
    """Apply ``function`` to each partition's Arrow batches. It may yield any number of rows."""
    arrow_schema = _prepare_arrow_task(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in function(batches)
        ),
        schema,
    )


def map_rows(
    df: DataFrame, function: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``function`` over rows, passing columns as keyword arguments. Intended for rows that each hold a batch of work."""
    column_names = StructType.fromDDL(schema).names

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            chunk_size = max(1, len(batch) * CHUNK_BYTES // max(batch.nbytes, 1))
            for start in range(0, len(batch), chunk_size):
                if results := [
                    result
                    for row in batch.slice(start, chunk_size).to_pylist()
                    for result in function(**row)
                ]:
                    yield dict(zip(column_names, zip(*results)))

    return map_batches(df, apply, schema)


def map_groups(
    df: DataFrame, key: str, function: GroupFunction, schema: str | StructType
) -> DataFrame:
    """Apply ``function`` to each group. It may return any number of rows. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_task(schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(_to_record_batch(function(group), arrow_schema)), schema
    )


def pack_records(
    buckets: np.ndarray, record_dtype: np.dtype, **fields: np.ndarray
) -> Columns:
    """Pack records into one ``PACKED_RECORDS_SCHEMA`` row per bucket, which is cheaper to shuffle than one row per record."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    records = np.empty(len(order), record_dtype)
    for name in record_dtype.names:
        records[name] = fields[name][order]
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    buffers = [
        None,
        pa.py_buffer(np.append(0, np.cumsum(counts)) * record_dtype.itemsize),
        pa.py_buffer(records.tobytes()),
    ]
    return {
        "bucket": bucket_ids,
        "records": pa.Array.from_buffers(pa.large_binary(), len(bucket_ids), buffers),
    }


def unpack_records(table: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table["records"].to_pylist()), record_dtype)


def slice_by_bytes(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return contiguous slices of about ``chunk_bytes`` each, without splitting any text."""
    return slice_by_budget(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def slice_by_budget(sizes: np.ndarray, budget: int) -> list[slice]:
    """Return contiguous slices whose total size, excluding the last item of each, is within ``budget``."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(offsets // budget)) + 1).tolist(),
        len(sizes),
    ]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = {
        name: _to_arrow_array(values, arrow_schema.field(name).type)
        for name, values in columns.items()
    }
    n_rows = len(next(iter(arrays.values())))
    return pa.record_batch(
        [
            arrays.get(field.name, pa.nulls(n_rows, field.type))
            for field in arrow_schema
        ],
        schema=arrow_schema,
    )


def _to_arrow_array(values: Iterable, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _prepare_arrow_task(schema: str | StructType) -> pa.Schema:
    """Convert a schema to Arrow and extend the workers' ``PYTHONPATH`` so they can import this package from a checkout."""
    environment = SparkSession.builder.getOrCreate().sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
