"""Partitioning helpers for scans, writes, caches and streaming state where Spark's defaults perform poorly."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id


def ensure_parallelism(df: DataFrame, max_partitions: int | None = None) -> DataFrame:
    """Repartition an input with too few splits, such as a single CSV file, before expensive per-row work.

    The target is one partition per core, up to ``max_partitions``. Inputs with enough partitions are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores if max_partitions is None else min(n_cores, max_partitions)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and df.rdd.getNumPartitions() < n_partitions
        else df
    )


def repartition_by_salted_range(df: DataFrame, column: str) -> DataFrame:
    """Range-partition evenly by ``column``, salting with the source partition ID to split skewed values."""
    return (
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(column, "_source")
        .drop("_source")
    )


def compute_partition_count(
    spark: SparkSession, n_rows: int, max_rows: int, min_rows: int = 1
) -> int:
    """Return the partition count: one per core, adjusted to target ``min_rows`` to ``max_rows`` per partition."""
    return max(
        min(spark.sparkContext.defaultParallelism, n_rows // min_rows),
        math.ceil(n_rows / max_rows),
        1,
    )
