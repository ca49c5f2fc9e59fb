"""Utilities for processing Arrow batches with NumPy in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodtide.llm.scratch import temporary_name
from moodtide.scaling.partitions import ensure_parallelism

Kernel = Callable[[pa.Array], Mapping[str, object]]

_OBJECT_ROWS = 64
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def configure_small_batches(docs_df: DataFrame) -> DataFrame:
    """Set small Arrow and Parquet batch sizes on the session and ensure enough partitions to use every core.

    With long texts, Spark's default batch sizes use a few hundred megabytes per task. The new sizes persist for the
    rest of the session, but do not override explicitly configured values.
    """
    for key, default in _SMALL_BATCH_CONF.items():
        docs_df.sparkSession.conf.set(key, docs_df.sparkSession.conf.get(key, default))
    return ensure_parallelism(docs_df)


def iter_chunk_slices(
    values: pa.Array, max_size: int = 1 << 20, max_rows: int = 1024
) -> Iterator[slice]:
    """Yield consecutive slices that split a string or list array into chunks.

    Each chunk has at most ``max_rows`` rows and ``max_size`` bytes or elements. An oversized value gets its own chunk.
    """
    _retain_freed_memory()
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def apply_kernel(input_col: Column, kernel: Kernel, schema: str) -> Column:
    """Apply ``kernel`` to a string or list column in chunks and return a struct column matching ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_freed_memory()
        for batch in batches:
            results = [
                pa.record_batch(kernel(batch[chunk]), schema=arrow_schema)
                for chunk in iter_chunk_slices(batch)
            ]
            yield pa.concat_batches(results).to_struct_array()

    # Marked nondeterministic only to stop Spark from evaluating the UDF twice when filtering on an output field.
    return arrow_udf(run_kernel, spark_schema).asNondeterministic()(input_col)


def with_kernel_columns(
    df: DataFrame, input_col: Column, kernel: Kernel, schema: str
) -> DataFrame:
    """Add or replace a column for each ``apply_kernel`` output field. Only ``input_col`` is sent to Python."""
    struct_name = temporary_name("fields")
    columns = {
        field: col(struct_name)[field] for field in StructType.fromDDL(schema).names
    }
    return (
        df.withColumn(struct_name, apply_kernel(input_col, kernel, schema))
        .withColumns(columns)
        .drop(struct_name)
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through the generator ``func``. Numeric lists are passed as NumPy arrays."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _OBJECT_ROWS)
            for batch in batches
            for start in range(0, len(batch), _OBJECT_ROWS)
        )
        for results in batched(
            func(row for chunk in chunks for row in _iter_rows(chunk)), _OBJECT_ROWS
        ):
            yield pa.record_batch(list(map(list, zip(*results))), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def sanitize_utf8(column: str = "text") -> Column:
    """Cast the column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each key value with its batch slices. The input must be sorted by the integer column ``key``."""

    def iter_key_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)]
            ):
                yield int(keys[start]), batch.slice(start, stop - start)

    for value, group in groupby(iter_key_slices(), itemgetter(0)):
        yield value, map(itemgetter(1), group)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_bytes_and_offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a NumPy matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow list array. Inverse of ``lists_to_matrix``."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    def convert_column(column: pa.Array) -> Iterable:
        is_numeric_list = pa.types.is_list(column.type) and pa.types.is_primitive(
            column.type.value_type
        )
        return (
            column.to_numpy(zero_copy_only=False)
            if is_numeric_list
            else column.to_pylist()
        )

    return (
        dict(zip(batch.column_names, row))
        for row in zip(*map(convert_column, batch.columns))
    )


def _release_freed_memory() -> None:
    """Release unused Arrow and libc heap memory left by earlier tasks, since Python workers are reused."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _retain_freed_memory() -> None:
    """Allocate and free a large block so that glibc reuses smaller blocks instead of faulting in new pages."""
    np.empty(31 << 20, np.uint8)
