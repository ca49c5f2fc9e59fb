"""Batch and streaming text readers that produce rows of ``file_path``, ``file_name``, ``line_no`` and ``line``.

As usual in Spark, files whose names start with ``_`` or ``.`` are treated as temporary or marker files and skipped.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from moodtide.scaling.joins import SkewAwareLookupJoin
from moodtide.scaling.workspace import truncate_lineage

SPLIT_KEY = ["file_path", "split_start"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every file at the path as numbered lines."""
    return number_lines(scan_lines(spark, path)).drop("split_start")


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every file at the path as unnumbered lines, with the file size and split start offset."""
    return _with_file_metadata(spark.read.text(path, lineSep="\n"))


def read_lines_stream(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the lines of files arriving in a directory. Apply ``number_lines`` to each micro-batch."""
    return _with_file_metadata(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
            path, lineSep="\n"
        )
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file without shuffling the file into a single partition.

    A task reads its split in order, so a line's number is its position within the split plus the line count of the
    file's preceding splits.
    """
    indexed_lines = truncate_lineage(
        lines.withColumn("place", monotonically_increasing_id())
    )
    lines_before = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    ) - col("n_lines")
    splits = (
        indexed_lines.groupBy(SPLIT_KEY)
        .agg(F.min("place").alias("first_place"), count("*").alias("n_lines"))
        .withColumn("lines_before", lines_before)
    )
    line_no = col("lines_before") + col("place") - col("first_place") + 1
    return (
        SkewAwareLookupJoin(indexed_lines, *SPLIT_KEY)
        .join(splits)
        .select(*SPLIT_KEY, "file_name", line_no.alias("line_no"), "line")
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    # Spark percent-encodes the file name. Escape literal plus signs so they are not decoded as spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return df.select(
        file_name.alias("file_name"),
        "_metadata.file_path",
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )
