"""Sum fixed-size NumPy arrays across partitions, for model statistics that SQL aggregates cannot express."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BLOCK_SIZE = 16_384
_BLOCK_SCHEMA = "start long, type string, values binary"


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: int | tuple[int, ...],
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's batches and sum the results, which must have the given ``shape``.

    The arrays are split into blocks that are summed by separate tasks, so only the total is collected to the driver.
    Blocks are shuffled in their original dtype and summed in double precision.
    """

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partition_fn(batches).ravel()
        for start in range(0, values.size, _BLOCK_SIZE):
            yield _serialize_block(start, values[start : start + _BLOCK_SIZE])

    def sum_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _serialize_block(
            key[0].as_py(),
            sum(values for batch in batches for values in _values(batch)),
        )

    blocks_df = df.mapInArrow(compute_blocks, _BLOCK_SCHEMA)
    sums = (
        blocks_df.groupBy("start")
        .applyInArrow(sum_blocks, _BLOCK_SCHEMA)
        .toArrow()
        .sort_by("start")
    )
    return (
        np.concatenate(_values(sums)).reshape(shape)
        if sums.num_rows
        else np.zeros(shape)
    )


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def _serialize_block(start: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"start": [start], "type": [values.dtype.str], "values": [values.tobytes()]}
    )


def _values(blocks: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    pairs = zip(blocks["values"].to_pylist(), blocks["type"].to_pylist())
    return [
        np.frombuffer(block, dtype).astype(np.float64, copy=False)
        for block, dtype in pairs
    ]
