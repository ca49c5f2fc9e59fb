"""Lossless CSV I/O with headers, strict parsing and parallel reads.

Files follow RFC 4180. Null is written as an empty field and the empty string as ``""``, so no value is reserved as a
null marker. A record with the wrong field count, a misplaced quote or an unparseable number fails the job with the
file name in the error; use ``plans.ingestion`` to load such files and quarantine their malformed lines. In files
with CRLF line endings, CRLFs inside fields are normalized to LF.
"""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    right,
    when,
)
from pyspark.sql.types import StructType

from moodtide.scaling.joins import SkewAwareLookupJoin
from moodtide.scaling.workspace import new_scratch_path
from moodtide.sources import files
from moodtide.sources.lines import SPLIT_KEY, number_lines, scan_lines
from moodtide.sources.schemas import SUPPLIER_COLUMN_MAPPING, build_schema

# Small enough that, at the default split size, downstream jobs can read post files without pre-splitting them.
ROWS_PER_FILE = 250_000
# Covers an average text of 140 characters, its filtered and lemmatized copies, and the remaining post fields.
_ESTIMATED_POST_BYTES = 512

_VALIDATION_MARKER = "_SEALED"
_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Column pruning is disabled because it stops the parser from detecting records with too many or too few fields.
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "columnPruning": False,
    "enforceSchema": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as CSV and return a DataFrame that reads the written files.

    With ``single_file``, upstream stages still run in parallel.
    """
    writer = df.repartition(1).write if single_file else df.write
    writer.options(
        **_DIALECT_OPTIONS, maxRecordsPerFile=0 if single_file else rows_per_file
    ).csv(path, mode="overwrite")
    return _build_reader(df.sparkSession).schema(df.schema).csv(path)


def posts_per_file(spark: SparkSession) -> int:
    """Estimate how many posts fit in a file that ``read_csv`` need not pre-split at the session's split size."""
    return max(
        1, min(ROWS_PER_FILE, _max_unsplit_bytes(spark) // _ESTIMATED_POST_BYTES)
    )


def mark_csv_valid(spark: SparkSession, path: str) -> None:
    """Mark fresh ``write_csv`` output as well-formed. Adding, modifying or removing a file invalidates the marker."""
    files.write_text(
        spark, f"{path}/{_VALIDATION_MARKER}", files.listing_digest(spark, path)
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV file or directory, validating each file's header against the schema.

    A cheap pre-scan counts quotes to detect files with an unclosed quote and files that Spark cannot split because
    of multiline fields. If an unsplittable file exceeds twice ``spark.sql.files.maxPartitionBytes``, the input is
    pre-split at record boundaries. If no schema is given it is inferred, which costs an extra pass.

    A directory marked valid has no unclosed quotes, so it is pre-scanned only if a file is large enough to pre-split.
    """
    reader = (
        _build_reader(spark).option("inferSchema", True)
        if schema is None
        else _build_reader(spark).schema(schema)
    )
    lines = scan_lines(spark, path)
    max_unsplit_bytes = _max_unsplit_bytes(spark)
    # Spark pushes the size filter down to the file listing, so pruned files are never opened.
    if (
        _is_marked_valid(spark, path)
        and lines.select("file_size")
        .filter(col("file_size") > max_unsplit_bytes)
        .first()
        is None
    ):
        return reader.csv(path)
    # Without multiLine, Spark would also split a field at a bare carriage return and drop a leading byte order mark.
    needs_multiline = _has_unbalanced_quotes() | col("line").startswith(
        "\N{BYTE ORDER MARK}"
    )
    needs_multiline |= col("line").contains("\r") & col("line").rlike(r"\r(?!\z)")
    has_unclosed_quote = count_if(_has_unbalanced_quotes()) % 2 == 1
    unsplittable_files = (
        lines.filter(needs_multiline)
        .groupBy("file_path", "file_size")
        .agg(when(has_unclosed_quote, col("file_path")).alias("unclosed"))
    )
    # One file determines the read strategy: the first with an unclosed quote, otherwise the largest unsplittable one.
    worst_file = unsplittable_files.orderBy(
        asc_nulls_last("unclosed"), desc("file_size")
    ).first()
    if worst_file is None:
        return reader.csv(path, multiLine=False)
    if malformed_path := worst_file.unclosed:
        raise ValueError(
            f"A quote in {malformed_path} is never closed; load it with `ingest` to set its bad lines aside"
        )
    if worst_file.file_size <= max_unsplit_bytes:
        return reader.csv(path)
    return reader.csv(_split_at_record_boundaries(lines), recursiveFileLookup=True)


def read_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read posts from any pipeline stage, applying the declared types and canonical names to the header's columns."""
    header = _build_reader(spark).csv(path).columns
    renames = {
        source: canonical
        for source, canonical in SUPPLIER_COLUMN_MAPPING.items()
        if canonical not in header
    }
    return read_csv(spark, path, build_schema(header)).withColumnsRenamed(renames)


def write_counts_tsv(counts: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headerless TSV, sorted by the first column."""
    counts.orderBy(counts.columns[0]).write.csv(path, mode="overwrite", sep="\t")


def read_counts_tsv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a directory written by ``write_counts_tsv``."""
    return spark.read.csv(path, schema=schema, sep="\t")


def _build_reader(spark: SparkSession) -> DataFrameReader:
    # Spark reads an unquoted empty field as null regardless of nullValue. Setting nullValue to a sentinel that
    # matches no data preserves quoted empty strings. charToEscapeQuoteEscaping must also be set to the quote: the
    # parser defaults to the NUL character, which it would then drop from quoted fields.
    lossless_options = {"nullValue": uuid.uuid4().hex, "charToEscapeQuoteEscaping": '"'}
    return spark.read.options(
        **_DIALECT_OPTIONS, **_STRICT_READ_OPTIONS, **lossless_options, multiLine=True
    )


def _max_unsplit_bytes(spark: SparkSession) -> int:
    return 2 * files.split_bytes(spark)


def _is_marked_valid(spark: SparkSession, path: str) -> bool:
    stored_digest = (
        files.read_text(spark, f"{path}/{_VALIDATION_MARKER}")
        if files.is_folder(spark, path)
        else None
    )
    return stored_digest is not None and stored_digest == files.listing_digest(
        spark, path
    )


def _has_unbalanced_quotes() -> Column:
    """Return a predicate for lines with an odd number of quotes, which start or end a multiline field."""
    n_quotes = octet_length("line") - octet_length(replace("line", lit('"')))
    # Check for a quote first, since that is cheaper than counting them.
    return col("line").contains('"') & (n_quotes % 2 == 1)


def _split_at_record_boundaries(lines: DataFrame) -> str:
    """Write each input split as a CSV chunk with a header and complete records, and return the output directory.

    The quote parity of the preceding splits determines whether a split starts mid-record. If it does, its lines
    through the end of that record are assigned to the chunk in which the record started.
    """
    numbered_lines = number_lines(lines)
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_mid_record = coalesce(F.sum("n_odd").over(preceding_window), lit(0)) % 2 == 1
    splits = (
        numbered_lines.groupBy(SPLIT_KEY)
        .agg(
            count_if(_has_unbalanced_quotes()).alias("n_odd"),
            F.min(when(_has_unbalanced_quotes(), col("line_no"))).alias("first_odd"),
            F.max(when(col("line_no") == 1, col("line"))).alias("header"),
        )
        .withColumn("own_after", when(starts_mid_record, col("first_odd")).otherwise(0))
        .withColumn(
            "piece_before",
            F.max(when(col("own_after").isNotNull(), col("split_start"))).over(
                preceding_window
            ),
        )
        .withColumn("header", F.max("header").over(preceding_window))
    )
    chunk_start = when(col("line_no") > col("own_after"), col("split_start")).otherwise(
        col("piece_before")
    )
    body = (
        SkewAwareLookupJoin(numbered_lines, *SPLIT_KEY)
        .join(splits)
        .select("file_path", chunk_start.alias("start"), "line_no", "line")
    )
    with_headers = body.union(
        splits.dropna(subset="header").select(*SPLIT_KEY, lit(0), "header")
    )
    sanitized_name = regexp_replace(right("file_path", lit(60)), r"[^\w.]", "-")
    chunks = with_headers.withColumn(
        "piece", concat_ws("-", sanitized_name, md5("file_path"), "start")
    ).repartition("piece")
    output_dir = new_scratch_path(lines.sparkSession, "csv-pieces")
    writer = (
        chunks.sortWithinPartitions("piece", "line_no").select("piece", "line").write
    )
    writer.option("maxRecordsPerFile", 0).partitionBy("piece").text(
        output_dir, lineSep="\n"
    )
    return output_dir
