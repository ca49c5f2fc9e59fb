"""Term frequency analysis by sentiment and around the peak day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    lower,
    row_number,
    when,
)

from moodtide.functions.dates import date_bounds
from moodtide.functions.text import terms
from moodtide.operators.trends import (
    PEAK_HALF_WIDTH_DAYS,
    daily_counts,
    dated,
    peak_day,
)
from moodtide.scaling.workspace import truncate_lineage


def top_terms(
    posts: DataFrame,
    stop_words: DataFrame,
    by: str = "sentiment",
    column: str = "filtered_text",
    k: int = 25,
) -> DataFrame:
    """Return the ``k`` most frequent terms per class, excluding stop words.

    Spark applies the rank limit within each partition first, so the full vocabulary is never shuffled to a single task.
    """
    occurrences = posts.select(by, explode(terms(col(column))).alias("term"))
    rank = row_number().over(Window.partitionBy(by).orderBy(desc("n_uses"), "term"))
    return (
        occurrences.groupBy(by, "term")
        .agg(count("*").alias("n_uses"))
        .join(stop_words.select(lower("word").alias("term")), "term", "left_anti")
        .select(by, rank.alias("place"), "term", "n_uses")
        .filter(col("place") <= k)
    )


def peak_window_terms(
    posts: DataFrame,
    column: str = "filtered_text",
    k: int = 50,
    half_width: int = PEAK_HALF_WIDTH_DAYS,
) -> DataFrame:
    """Return the ``k`` terms whose share of posts increases most in the peak window compared with all other days."""
    daily_volume = dated(daily_counts(posts))
    in_peak_window = col("day").between(*date_bounds(col("peak_day"), half_width))
    peak_stats = truncate_lineage(
        daily_volume.withColumn(
            "peak_day", peak_day(daily_volume).select("day").scalar()
        )
        .groupBy("peak_day")
        .agg(
            F.sum(when(in_peak_window, col("n_posts"))).alias("posts_inside"),
            F.sum(when(~in_peak_window, col("n_posts"))).alias("posts_outside"),
        )
    )
    peak_date, posts_inside, posts_outside = (
        peak_stats.select(name).scalar() for name in peak_stats.columns
    )

    counts = (
        dated(posts)
        .withColumn("peak_day", peak_date)
        .select(
            in_peak_window.alias("inside"),
            explode(array_distinct(terms(col(column)))).alias("term"),
        )
        .groupBy("term")
        .agg(
            count_if("inside").alias("n_inside"),
            count_if(~col("inside")).alias("n_outside"),
        )
    )
    n_inside = col("n_inside")
    n_outside = col("n_outside")
    # Cross-multiply to rank share increases as exact integers, so floating-point error cannot create or break ties.
    increase_numerator = (
        n_inside.cast("decimal(18)") * posts_outside
        - n_outside.cast("decimal(18)") * posts_inside
    )
    sort_order = [desc("exact_rise"), "term"]
    trending_terms = (
        counts.withColumn("exact_rise", increase_numerator)
        .filter(col("exact_rise") > 0)
        .orderBy(sort_order)
        .limit(k)
    )
    return trending_terms.select(
        row_number().over(Window.orderBy(sort_order)).alias("place"),
        "term",
        n_inside,
        n_outside,
        (n_inside / posts_inside - n_outside / posts_outside).alias("rise"),
    )
