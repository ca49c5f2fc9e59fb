"""Jobs that prepare, label and publish posts, passing data between stages as CSV directories."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from moodtide.functions.text import clean_text
from moodtide.operators.labelling import enrich_posts
from moodtide.operators.table import PRIVATE_COLUMNS, drop_columns
from moodtide.operators.text import Lemmatizer, remove_stop_words
from moodtide.scaling.partitions import ensure_parallelism
from moodtide.scaling.workspace import truncate_lineage
from moodtide.sources import files
from moodtide.sources.csv import posts_per_file, mark_csv_valid, write_csv
from moodtide.sources.schemas import SUPPLIER_COLUMN_MAPPING
from moodtide.sources.tables import read_input


def prepare(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stop_words: DataFrame | None = None,
) -> DataFrame:
    """Derive ``filtered_text`` by cleaning ``text`` and return the written table. Intended for inputs that lack it."""
    posts = read_input(spark, input_path, ["text"]).drop("filtered_text")
    if stop_words is None:
        prepared = posts.withColumn("filtered_text", clean_text(posts["text"]))
    else:
        prepared = remove_stop_words(posts, stop_words).withColumnRenamed(
            "kept_text", "filtered_text"
        )
    return _write_output(
        prepared.drop("n_removed"), input_path, output_path, single_file=False
    )


def enrich(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    lemmatizer: Lemmatizer,
    single_file: bool = False,
    whole_words: bool = False,
) -> DataFrame:
    """Write the posts with their lemmas, sentiment and content type, and return the written table."""
    posts = ensure_parallelism(read_input(spark, input_path, ["filtered_text"]))
    return _write_output(
        enrich_posts(posts, lemmatizer, whole_words),
        input_path,
        output_path,
        single_file,
    )


def publish(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    columns: Iterable[str] = PRIVATE_COLUMNS,
    single_file: bool = False,
) -> DataFrame:
    """Write labelled posts with the private ``columns`` dropped, and return the written table."""
    to_drop = {
        name
        for column in columns
        for name in (column, SUPPLIER_COLUMN_MAPPING.get(column, column))
    }
    return _write_output(
        drop_columns(read_input(spark, input_path), to_drop),
        input_path,
        output_path,
        single_file,
    )


def _write_output(
    df: DataFrame, input_path: str, output_path: str, single_file: bool
) -> DataFrame:
    spark = df.sparkSession
    source = files.qualify_path(spark, input_path)
    target = files.qualify_path(spark, output_path)
    if source.startswith(f"{target}/"):
        raise ValueError(
            f"Replacing {output_path} would destroy the input {input_path}, which lies inside it"
        )
    # Spark clears the output directory before reading, so materialize the data before overwriting it in place.
    df = truncate_lineage(df) if source == target else df
    output_df = write_csv(df, output_path, single_file, posts_per_file(spark))
    # Leave single files unmarked: the next job has to scan them anyway to determine how to split them across tasks.
    # For single-column output, that scan also determines whether blank values are read as rows or skipped.
    if not single_file and len(df.columns) > 1:
        mark_csv_valid(spark, output_path)
    return output_df
