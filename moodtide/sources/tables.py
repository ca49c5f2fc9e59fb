"""Helpers for named tables in a data directory, job inputs, literal tables and day-partitioned posts."""

import datetime
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodtide.sources.csv import read_posts_csv
from moodtide.sources.schemas import require_columns


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_input(
    spark: SparkSession, path: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a ``.parquet`` path as Parquet and any other as CSV with a header. Fail if a required column is missing."""
    is_parquet = path.rstrip("/").endswith(".parquet")
    return require_columns(
        spark.read.parquet(path) if is_parquet else read_posts_csv(spark, path),
        required_columns,
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows. Passing them as Arrow inlines them in the plan and avoids Python tasks."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def write_day_partitions(df: DataFrame, path: str, mode: str) -> None:
    """Write Parquet partitioned by ``day``. Both ``append`` and ``overwrite`` affect only the partitions in ``df``.

    Apply ``scaling.partitions.repartition_by_salted_range`` first, or every task writes a file for every day.
    """
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode=mode, partitionBy="day"
    )


def read_day_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    start_date: datetime.date | None = None,
    end_date: datetime.date | None = None,
) -> DataFrame:
    """Read a table written by ``write_day_partitions``, pruning partitions outside the optional inclusive bounds."""
    df = spark.read.schema(schema).parquet(path)
    if start_date is not None:
        df = df.where(col("day") >= start_date)
    if end_date is not None:
        df = df.where(col("day") <= end_date)
    return df
