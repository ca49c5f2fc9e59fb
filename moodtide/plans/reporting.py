"""Jobs that aggregate posts into summary tables for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from moodtide.operators.estimates import build_author_sketches
from moodtide.operators.matching import KeywordMatcher
from moodtide.operators.quality import polarity_counts
from moodtide.operators.report import TrendReport
from moodtide.operators.topics import with_topic
from moodtide.operators.trends import PEAK_HALF_WIDTH_DAYS, dated, with_day
from moodtide.sources.csv import read_counts_tsv, write_counts_tsv
from moodtide.sources.tables import read_input

REPORT_INPUT_COLUMNS = ("date_text", "sentiment", "content_type")


def report(
    spark: SparkSession, input_path: str, half_width: int = PEAK_HALF_WIDTH_DAYS
) -> DataFrame:
    """Return all trend dashboard metrics for the published posts at ``input_path`` as a long-format table."""
    return TrendReport(
        with_day(read_input(spark, input_path, REPORT_INPUT_COLUMNS)), half_width
    ).long_table()


def write_polarity_counts(posts: DataFrame, path: str) -> DataFrame:
    """Write post counts per supplied polarity as a TSV file, and return the written table."""
    counts = polarity_counts(posts)
    write_counts_tsv(counts, path)
    return read_counts_tsv(posts.sparkSession, path, counts.schema)


def write_topic_authors(
    posts: DataFrame, topic_matcher: KeywordMatcher, path: str
) -> DataFrame:
    """Write an author sketch per topic and day, so reach over any date range can be estimated without the posts."""
    posts_with_author = dated(with_day(posts.dropna(subset=["user_name"])))
    sketches = build_author_sketches(
        with_topic(posts_with_author, topic_matcher), ["topic", "day"]
    )
    sketches.sortWithinPartitions("day").write.parquet(path, mode="overwrite")
    return posts.sparkSession.read.schema(sketches.schema).parquet(path)
