"""Column selection and row filters for posts tables."""

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodtide.functions.keywords import contains_any, matching_keywords
from moodtide.functions.text import has_text
from moodtide.sources.schemas import require_columns

# Columns that can identify a post's author or the search query that returned it.
PRIVATE_COLUMNS = ("post_id", "user_name", "flag")


def drop_columns(
    posts: DataFrame, columns: Iterable[str] = PRIVATE_COLUMNS
) -> DataFrame:
    """Drop the given columns, ignoring any that are missing. The result is not deduplicated."""
    return posts.drop(*columns)


def select_columns(posts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order, raising an error that lists any missing ones."""
    return require_columns(posts, columns).select(*columns)


def filter_non_null_text(posts: DataFrame, column: str) -> DataFrame:
    """Drop rows where the column is null and cast it to string. Empty strings are kept."""
    text = col(column)
    return (
        require_columns(posts, [column])
        .filter(text.isNotNull())
        .withColumn(column, text.cast("string"))
    )


def filter_non_blank(posts: DataFrame, column: str = "text") -> DataFrame:
    """Keep rows whose text contains at least one non-whitespace character."""
    return posts.filter(has_text(col(column)))


def filter_date_range(
    posts: DataFrame, first: datetime.date, last: datetime.date
) -> DataFrame:
    """Keep rows whose ``day`` is between ``first`` and ``last``, inclusive."""
    return posts.filter(col("day").between(first, last))


def filter_sentiment(posts: DataFrame, sentiments: Iterable[str]) -> DataFrame:
    """Keep rows whose ``sentiment`` exactly matches one of the given values."""
    return posts.filter(col("sentiment").isin(*sentiments))


def exclude_content_type(posts: DataFrame, content_type: str) -> DataFrame:
    """Drop rows whose ``content_type`` is null or exactly matches the given value."""
    return posts.filter(col("content_type") != content_type)


def filter_keywords(
    posts: DataFrame,
    keywords: Sequence[str],
    column: str = "text",
    whole_words: bool = False,
) -> DataFrame:
    """Keep rows that contain any of the keywords and list the matches in a ``matched`` column."""
    text = col(column)
    matching_posts = posts.filter(contains_any(text, keywords, whole_words))
    return matching_posts.withColumn(
        "matched", matching_keywords(text, keywords, whole_words)
    )


def preview(df: DataFrame, n: int = 5, order_by: str | None = None) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, or ``n`` arbitrary rows if it is not set."""
    return (df if order_by is None else df.orderBy(order_by)).limit(n)
