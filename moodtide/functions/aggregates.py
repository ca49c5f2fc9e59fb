"""Count and proportion expressions shared across reports."""

from collections.abc import Mapping

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    try_divide,
)

from moodtide.functions.lexicon import NEGATIVE, POSITIVE


def sentiment_counts(total_alias: str = "n_posts") -> list[Column]:
    """Return ``sentiment`` aggregates: the row count (named ``total_alias``), ``n_positive`` and ``n_negative``."""
    sentiment = col("sentiment")
    return [
        F.count("*").alias(total_alias),
        count_if(sentiment == POSITIVE).alias("n_positive"),
        count_if(sentiment == NEGATIVE).alias("n_negative"),
    ]


def total(value: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def share_of_group(count_col: str, *group_cols: str) -> Column:
    """Return a count as a fraction of its group total, or null if the total is 0. Intended for pre-aggregated data."""
    return try_divide(count_col, F.sum(count_col).over(Window.partitionBy(*group_cols)))


def most_frequent(counts: Mapping[str, Column]) -> Column:
    """Return the name with the highest count, breaking ties alphabetically."""
    sort_keys = [
        struct((-count).alias("order"), lit(name).alias("name"))
        for name, count in counts.items()
    ]
    return array_min(array(*sort_keys))["name"]
