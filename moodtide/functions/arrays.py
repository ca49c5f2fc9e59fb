"""Column expressions for arrays and feature vectors."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    arrow_udf,
    coalesce,
    concat,
    explode,
    greatest,
    lit,
    size,
    transform,
    unwrap_udt,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType


def prevent_inlining(expression: Column) -> Column:
    """Wrap an expression so downstream filters and projections reuse its result instead of recomputing it.

    During predicate pushdown, Catalyst inlines the projected expression into the filter, so an expensive expression
    is evaluated twice. A generator blocks the pushdown, and this one emits exactly one row per input row.
    """
    return explode(array(expression))


def explode_without_recompute(array_col: str) -> Column:
    """Explode an expensive array column without evaluating it twice.

    For a plain column reference, Catalyst infers a non-empty array filter that recomputes the column. It does not
    infer this filter for other expressions, so a single-argument ``concat`` avoids it.
    """
    return explode(concat(array_col))


def map_words(
    words: Column, func: Callable[[str], object], result_type: DataType
) -> Column:
    """Apply a Python function to each word of an array, calling it once per distinct word in an Arrow batch."""
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(ArrayType(result_type))
    def map_batch(batch: pa.Array) -> pa.Array:
        encoded = batch.values.dictionary_encode()
        results = pa.array(
            [func(word) for word in encoded.dictionary.to_pylist()], arrow_type
        )
        return pa.ListArray.from_arrays(
            batch.offsets, results.take(encoded.indices), mask=batch.is_null()
        )

    return map_batch(words)


def to_dense_array(vector: Column) -> Column:
    """Convert a feature vector to a dense array."""
    return vector_to_array(vector)


def vector_entries(vector: Column) -> Column:
    """Return a vector's stored entries as ``(index, value)`` structs in index order, without densifying it."""
    vector_struct = unwrap_udt(vector)
    indices = coalesce(
        vector_struct["indices"],
        transform(vector_struct["values"], lambda _, index: index),
    )
    return arrays_zip(indices.alias("index"), vector_struct["values"].alias("value"))


def pad_sequence(items: Column, length: int) -> Column:
    """Return exactly ``length`` integers by left-truncating longer arrays and right-padding shorter ones with zeros."""
    truncated = F.slice(items, greatest(size(items) - length + 1, lit(1)), length).cast(
        "array<int>"
    )
    return concat(truncated, array_repeat(lit(0), length - size(items)))
