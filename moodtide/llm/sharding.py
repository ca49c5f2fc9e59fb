"""Size-balanced sharding by histogram sort, using only DataFrame operations.

Each row gets a 64-bit sort key. A cell is a range of keys sharing a prefix, and cell edges are the candidate splitters.
Each pass computes the exact byte count per cell, and thus the cumulative bytes below each candidate, then refines only
the cells with no edge close enough to an ideal shard boundary. Rows are then shuffled once, by cell. The same
histogram gives each cell's starting slot, so no task has to hold an entire shard.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    xxhash64,
)

from moodtide.llm.scratch import Scratch, temporary_name
from moodtide.scaling.workspace import truncate_lineage

ROW_OVERHEAD_BYTES = 16

# Number of low sort key bits taken from the id hash. The high bits come from the text hash.
_ID_BITS = 28
# Number of low bits dropped from the key to get the cell prefix in each pass.
_PREFIX_SHIFTS = (52, 44, 36, 28, 20, 12, 4, 0)
# A cell is also split if it exceeds 1/512 of the total bytes or 1 GB, unless it is under 1/8192 of the total. With a
# fan-out of 256, each pass adds at most 256 * (n_shards + 8192) cells, regardless of table size.
_MAX_CELL_SHARE = 1 / 512
_MAX_CELL_BYTES = 1 << 30
_MIN_SPLIT_SHARE = 1 / 8192


def assign_shards(
    docs: DataFrame, n_shards: int, tolerance: float = 0.002
) -> DataFrame:
    """Add each row's ``size`` in bytes, 0-based ``shard``, and contiguous 0-based ``slot`` within that shard.

    Rows are ordered deterministically by text hash. Identical texts are adjacent and span shards only when a boundary
    must fall between them. A shard deviates from its target size by at most ``tolerance`` times that size or by the
    largest row, whichever is greater. Rows with the same id and text count as one row for this bound and get
    consecutive slots. Null texts contribute only the row overhead, and small inputs may leave shards empty. Existing
    columns are preserved unless an output column has the same name. Texts are never split, regardless of length.
    Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    size = (
        coalesce(octet_length(col("text").cast("string")), lit(0)).cast("long")
        + ROW_OVERHEAD_BYTES
    )
    text_bits = shiftleft(shiftright(xxhash64("text"), _ID_BITS), _ID_BITS)
    sort_key = text_bits + pmod(xxhash64("doc_id"), lit(1 << _ID_BITS))
    with Scratch(docs.sparkSession, "sharding") as scratch:
        keys = scratch.store(docs.select(sort_key.alias("key"), size.alias("size")))
        cells, shifts = _refine_cells(keys, n_shards, tolerance)

    key, shift, prefix, shard, first_slot = map(
        temporary_name, ("key", "shift", "prefix", "shard", "first_slot")
    )
    exploded = docs.withColumns({key: sort_key, "size": size}).withColumn(
        shift, explode(lit(shifts))
    )
    shard_lookup = broadcast(
        _assign_cells_to_shards(cells, n_shards).toDF(shift, prefix, shard, first_slot)
    )
    joined = exploded.withColumn(prefix, _key_prefix(col(key), col(shift))).join(
        shard_lookup, [shift, prefix]
    )
    slot = (
        col(first_slot)
        + row_number().over(
            Window.partitionBy(shift, prefix).orderBy(key, "doc_id", "size")
        )
        - 1
    )
    return joined.withColumns({"shard": col(shard), "slot": slot}).drop(
        key, shift, prefix, shard, first_slot
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, tolerance: float = 0.002
) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    sharded = assign_shards(docs, n_shards, tolerance)
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _key_prefix(key: Column, shift: Column) -> Column:
    return call_function("shiftright", key, shift)


def _refine_cells(
    keys: DataFrame, n_shards: int, tolerance: float
) -> tuple[DataFrame, list[int]]:
    """Split cells until none is too coarse. Return disjoint cells covering all keys, and the prefix shifts used."""
    cells = _build_prefix_histogram(keys, _PREFIX_SHIFTS[0])
    shifts = [_PREFIX_SHIFTS[0]]
    while True:
        cells = truncate_lineage(_flag_cells_to_split(cells, n_shards, tolerance))
        to_split = cells.filter("is_coarse").select("prefix")
        if to_split.isEmpty():
            return cells, shifts
        matching_keys = keys.join(
            broadcast(to_split),
            shiftright("key", shifts[-1]) == col("prefix"),
            "left_semi",
        )
        shifts.append(_PREFIX_SHIFTS[len(shifts)])
        child_cells = _build_prefix_histogram(matching_keys, shifts[-1])
        cells = (
            cells.filter(~col("is_coarse"))
            .select(child_cells.columns)
            .union(child_cells)
        )


def _build_prefix_histogram(keys: DataFrame, shift: int) -> DataFrame:
    return keys.groupBy(
        lit(shift).alias("shift"), shiftright("key", shift).alias("prefix")
    ).agg(
        F.sum("size").alias("bytes"),
        count("*").alias("n_rows"),
        F.min("key").alias("first_key"),
        F.max("key").alias("last_key"),
    )


def _flag_cells_to_split(
    cells: DataFrame, n_shards: int, tolerance: float
) -> DataFrame:
    """Add each cell's start and end offsets in units of shards, and flag the cells that need splitting."""
    key_window = Window.orderBy("first_key")
    total = F.sum("bytes").over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cum_bytes = F.sum("bytes").over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = cells.withColumns(
        {
            "total": total,
            "start": (cum_bytes - col("bytes")) / total * n_shards,
            "end": cum_bytes / total * n_shards,
        }
    )
    spans_boundary = (
        floor(col("start") + tolerance / 2) + 1 < col("end") - tolerance / 2
    )
    max_task_bytes = least(col("total") * _MAX_CELL_SHARE, lit(_MAX_CELL_BYTES))
    is_oversized = col("bytes") > greatest(
        max_task_bytes, col("total") * _MIN_SPLIT_SHARE
    )
    return with_offsets.withColumn(
        "is_coarse",
        (spans_boundary | is_oversized) & (col("first_key") < col("last_key")),
    )


def _assign_cells_to_shards(cells: DataFrame, n_shards: int) -> DataFrame:
    """Assign each cell to the shard containing its midpoint and compute its starting slot in that shard."""
    shard = least(floor((col("start") + col("end")) / 2), lit(n_shards - 1)).cast("int")
    cum_rows = F.sum("n_rows").over(Window.partitionBy("shard").orderBy("first_key"))
    return cells.withColumn("shard", shard).select(
        "shift", "prefix", "shard", cum_rows - col("n_rows")
    )
