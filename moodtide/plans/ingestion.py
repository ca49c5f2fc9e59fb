"""Ingest incoming CSV files into a typed posts table and quarantine invalid lines."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from moodtide.operators.csv_lines import OK, parse_lines, drop_headers
from moodtide.scaling.workspace import cached
from moodtide.sources import files
from moodtide.sources.schemas import POST_COLUMNS

_LINE_KEY = ["file_path", "line_no", "line_hash"]


@contextmanager
def sorted_out(lines: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse the lines once and yield the typed posts and the raw invalid lines, both with source metadata."""
    is_valid = col("status") == OK
    with cached(
        parse_lines(drop_headers(lines)).withColumn(
            "line", when(~is_valid, col("line"))
        )
    ) as parsed:
        yield parsed.filter(is_valid).drop("line", "status"), parsed.filter(
            ~is_valid
        ).drop(*POST_COLUMNS)


def ingest(
    lines: DataFrame, posts_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Append valid lines to the posts table and invalid lines to the quarantine table, and return both tables.

    Lines already stored with the same file path, line number and content hash are skipped. This makes loads idempotent
    and resumable, while a new file that reuses an old name is still loaded. Falls back to ``file_name`` if there is no
    ``file_path`` column.
    """
    path = col("file_path" if "file_path" in lines.columns else "file_name")
    with sorted_out(
        lines.withColumns({"file_path": path, "line_hash": xxhash64("line")})
    ) as (posts, invalid_lines):
        return _append_new(posts, posts_path), _append_new(
            invalid_lines, quarantine_path
        )


def _append_new(df: DataFrame, path: str) -> DataFrame:
    reader = df.sparkSession.read.schema(df.schema)
    if files.exists(df.sparkSession, path):
        # This range predicate is pushed down to the Parquet scan, which can then skip data loaded from other files.
        path_filter = col("file_path").between(
            *df.agg(F.min("file_path"), F.max("file_path")).first()
        )
        df = df.join(
            reader.parquet(path).filter(path_filter), _LINE_KEY, "left_anti"
        ).select(df.columns)
    # Write each load to its own directory. In a shared one, Hadoop would also commit a killed load's partial output.
    df.write.parquet(f"{path}/load={uuid.uuid4()}")
    return reader.parquet(path).select(df.columns)
