"""Temporary column names, and intermediate tables kept in the shared checkpoint directory to survive executor loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from moodtide.scaling.workspace import new_scratch_path
from moodtide.session import settings

# Upstream shuffle files are safe to delete once a table is written, as they are never read again.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def temporary_name(purpose: str) -> str:
    """Generate a column name with a random suffix to avoid collisions with input columns."""
    return f"{purpose}_{uuid.uuid4().int % 10**12}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new Parquet table and read it back."""
    with settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize the DataFrame to a scratch table, which is retained because downstream results read it lazily."""
    return written(df, new_scratch_path(df.sparkSession, purpose))


class Scratch:
    """Context manager that provides a temporary directory for intermediate tables and deletes it on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame. The result is only readable until the context exits."""
        return written(df, f"{self._folder}/{uuid.uuid4().hex}")
