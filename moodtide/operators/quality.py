"""Data quality checks to run on a posts table before labelling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from moodtide.functions.aggregates import total
from moodtide.functions.dates import post_day
from moodtide.functions.labels import POLARITIES, polarity_to_sentiment
from moodtide.functions.text import is_blank
from moodtide.sources.schemas import POST_COLUMNS, require_columns


def validate_posts(posts: DataFrame) -> DataFrame:
    """Return one row per check with the number of posts that fail it. Missing columns raise ``ValueError``.

    Only the two cross-row checks require a shuffle, which is limited to post IDs and targets.
    """
    require_columns(posts, POST_COLUMNS)
    row_checks = {
        "null_text": col("text").isNull(),
        "blank_text": is_blank(col("text")),
        "null_filtered_text": col("filtered_text").isNull(),
        "blank_filtered_text": is_blank(col("filtered_text")),
        "unreadable_date": post_day(col("date_text")).isNull(),
        "bad_target": polarity_to_sentiment(col("target")).isNull(),
    }
    id_stats = posts.groupBy("post_id").agg(
        count("*").alias("n"), (F.min("target") < F.max("target")).alias("differ")
    )
    id_checks = {"repeated_id": col("n") > 1, "conflicting_target": col("differ")}
    return _count_check_failures(posts, row_checks, lit(1)).unionByName(
        _count_check_failures(id_stats, id_checks, col("n"))
    )


def polarity_counts(posts: DataFrame) -> DataFrame:
    """Count posts per valid ``target``, zero-filling missing classes. Invalid codes are ignored."""
    class_count_exprs = [
        struct(
            lit(code).alias("target"), count_if(col("target") == code).alias("n_posts")
        )
        for code in POLARITIES
    ]
    return posts.agg(array(*class_count_exprs).alias("cells")).select(inline("cells"))


def _count_check_failures(
    df: DataFrame, checks: Mapping[str, Column], weight: Column
) -> DataFrame:
    failure_counts = [
        total(when(failed, weight)).alias(name) for name, failed in checks.items()
    ]
    counts = df.agg(total(weight).alias("n_rows"), *failure_counts)
    return counts.unpivot("n_rows", list(checks), "check_name", "n_failed").select(
        "check_name", "n_failed", "n_rows"
    )
