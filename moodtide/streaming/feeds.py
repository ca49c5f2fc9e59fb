"""Streaming sources: a directory of Parquet files, or a static DataFrame replayed as a stream."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodtide.scaling.workspace import new_scratch_path


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the rows of Parquet files arriving in a directory."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def as_stream(df: DataFrame, n_batches: int = 3) -> DataFrame:
    """Replay all rows of a static DataFrame, unchanged, as a stream of roughly ``n_batches`` micro-batches."""
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "replay")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
        staging_dir
    )
    n_files = spark.read.format("binaryFile").load(staging_dir).count()
    return read_parquet_stream(
        spark, staging_dir, df.schema, max(math.ceil(n_files / n_batches), 1)
    )
