"""Deterministic sampling of training data, independent of row order and partitioning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    crc32,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from moodtide.sources.tables import literal_table

MAX_CLASSES = 1024
# Oversample slightly because class sizes are approximate.
_OVERSAMPLING_FACTOR = 1.25
_EXTRA_SAMPLES = 32
_HASH_RANGE = 1 << 53


def in_fold(doc_id: Column, fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``n_folds`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(doc_id.cast("string")) % n_folds).eqNullSafe(fold)


def sample_per_class(
    df: DataFrame, label_col: str, value_col: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct values per class by smallest hash, and add a 1-based ``rank``.

    Rows with a null in either column are ignored. Only about ``limit`` values per class are shuffled.
    """
    hashed = df.select(
        label_col, value_col, pmod(xxhash64(value_col), lit(_HASH_RANGE)).alias("draw")
    ).dropna()
    class_sizes = (
        hashed.groupBy(label_col)
        .agg(approx_count_distinct("draw"))
        .orderBy(label_col)
        .take(MAX_CLASSES + 1)
    )
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"Column {label_col} has more than {MAX_CLASSES} classes")
    thresholds = literal_table(
        df.sparkSession,
        [
            (
                label,
                (limit * _OVERSAMPLING_FACTOR + _EXTRA_SAMPLES) / size * _HASH_RANGE,
            )
            for label, size in class_sizes
        ],
        f"{label_col} {hashed.schema[label_col].dataType.simpleString()}, cut double",
    )
    candidates = (
        hashed.join(broadcast(thresholds), label_col)
        .filter(col("draw") <= col("cut"))
        .distinct()
    )
    ranked = candidates.withColumn(
        "rank",
        row_number().over(Window.partitionBy(label_col).orderBy("draw", value_col)),
    )
    return ranked.filter(col("rank") <= limit).select(label_col, value_col, "rank")
