"""Lookup joins that broadcast tables within a size limit and otherwise use salting to handle skew."""

import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    getbit,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from moodtide.scaling.workspace import truncate_lineage

MAX_BROADCAST_BYTES_KEY = "spark.moodtide.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
ROW_ID = "_row_id"

_VALUE_BYTES = 8
_ROW_OVERHEAD_BYTES = 32
# Approximate maximum fraction of rows per join key after salting.
_HOT_KEY_FRACTION = 1 / 4096
# A bitmap has at most 2^20 words of 64 bits.
_BITMAP_ADDRESS_BITS = 20


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within ``spark.moodtide.maxBroadcastBytes``."""
    return (
        df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    ) <= get_broadcast_limit(df.sparkSession)


def find_broadcast_frequency_cutoff(
    lookup: DataFrame, frequency_col: str
) -> int | None:
    """Return the frequency above which lookup rows fit in one broadcast, or ``None`` if the whole lookup fits."""
    sizes = lookup.groupBy(frequency_col).agg(
        F.sum(estimate_row_bytes(lookup)).alias("bytes")
    )
    cumulative = sizes.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy(desc(frequency_col)))
    )
    return (
        cumulative.filter(col("bytes") > get_broadcast_limit(lookup.sparkSession))
        .agg(F.max(frequency_col))
        .first()[0]
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a column that estimates each row's in-memory broadcast size in bytes."""
    return sum(
        (_estimate_value_bytes(df[field.name], field.dataType) for field in df.schema),
        lit(_ROW_OVERHEAD_BYTES),
    )


def with_row_id(df: DataFrame, id_col: str = ROW_ID) -> DataFrame:
    """Add a unique ID to every row, including duplicates. Checkpointing keeps the IDs stable across retries."""
    return truncate_lineage(df.withColumn(id_col, monotonically_increasing_id()))


def prefilter_by_bitmap(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Prefilter a join input to rows whose key may be in ``lookup``, without shuffling ``df``.

    The lookup keys are hashed into a fixed-size bitmap, and only the bitmap is broadcast. As with a Bloom filter,
    false positives are possible but false negatives are not.
    """
    word_index = shiftrightunsigned(xxhash64(key), 64 - _BITMAP_ADDRESS_BITS)
    bit_index = pmod(xxhash64(key), lit(64)).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (getbit("_bits", bit_index) == 1),
        "left_semi",
    )


class SkewAwareLookupJoin:
    """Joins lookup tables to a DataFrame whose join key may be skewed, for example by a common word.

    Small lookups are broadcast. Otherwise, hot keys are salted and only their lookup rows are replicated. The salt
    is derived from the row's partition ID: unlike a row hash, it can spread exact duplicates across salts, and unlike
    a random number, it is stable across task retries. Hot keys are computed once and reused across joins.
    """

    def __init__(self, df: DataFrame, *key: str):
        self.rows = df
        self.key = list(key)
        self._salt, self._n_salts, self._hot_key = (
            f"{prefix}_{uuid.uuid4().hex}" for prefix in ("salt", "salts", "hot")
        )

    def join(
        self, lookup: DataFrame, how: str = "inner", is_small: bool | None = None
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join. Pass ``is_small`` to reuse a ``fits_broadcast`` result."""
        if fits_broadcast(lookup) if is_small is None else is_small:
            return self.rows.join(broadcast(lookup), self.key, how)
        n_salts = coalesce(self._n_salts, lit(1))
        salted_df = self._salted(self.rows, pmod(spark_partition_id(), n_salts))
        salted_lookup = self._salted(lookup, explode(sequence(lit(0), n_salts - 1)))
        # Force a sort-merge join: Spark's size estimate ignores the replicated rows, so it might broadcast them.
        return salted_df.join(
            salted_lookup.hint("merge"), [*self.key, self._salt], how
        ).drop(self._salt)

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            broadcast(self._hot_keys), xxhash64(*self.key) == col(self._hot_key), "left"
        )
        return joined.withColumn(self._salt, salt).drop(self._hot_key, self._n_salts)

    @cached_property
    def _hot_keys(self) -> DataFrame:
        """Hash and salt count of each hot key. There are fewer than ``1 / _HOT_KEY_FRACTION`` fixed-width rows."""
        key_counts = self.rows.groupBy(xxhash64(*self.key).alias(self._hot_key)).count()
        key_fraction = col("count") / key_counts.agg(F.sum("count")).scalar()
        salt_counts = key_counts.select(
            self._hot_key, ceil(key_fraction / _HOT_KEY_FRACTION).alias(self._n_salts)
        )
        return truncate_lineage(salt_counts.filter(col(self._n_salts) > 1))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = size(value) * _VALUE_BYTES
    elif isinstance(data_type, (NumericType, BooleanType, DateType, TimestampType)):
        payload_bytes = lit(0)
    else:
        raise TypeError(f"Cannot measure a column of type {data_type.simpleString()}")
    return coalesce(payload_bytes, lit(0)).cast("long") + _VALUE_BYTES
