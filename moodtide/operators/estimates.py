"""Estimates from sketches, histograms and samples that avoid a large shuffle or labelling the full dataset."""

import datetime
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from moodtide.functions.lexicon import SENTIMENTS
from moodtide.functions.text import terms
from moodtide.operators.labelling import enrich_posts
from moodtide.operators.text import Lemmatizer
from moodtide.operators.trends import DAYS_PER_WEEK, dated

# 2^14 HyperLogLog registers: at most 16 kB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Per-task term sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256
_Z_95 = 1.96


def build_author_sketches(posts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's post count and ``authors``, a mergeable, bounded-size HyperLogLog sketch of author names."""
    # Hash names first because the sketch ignores empty strings.
    author_hash = when(col("user_name").isNotNull(), xxhash64("user_name"))
    author_sketch = hll_sketch_agg(author_hash, _HLL_LG_CONFIG_K)
    return posts.groupBy(*by).agg(
        count("*").alias("n_posts"), author_sketch.alias("authors")
    )


def daily_authors(labelled: DataFrame) -> DataFrame:
    """Count posts and estimate distinct authors per day and sentiment."""
    sketches = build_author_sketches(dated(labelled), ["day", "sentiment"])
    return sketches.withColumn("approx_authors", hll_sketch_estimate("authors")).drop(
        "authors"
    )


def weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors over a trailing 7-day window for each input topic and day.

    Expects the output of ``build_author_sketches`` grouped by topic and day.
    """
    window_end_days = posexplode(
        sequence("day", date_add("day", DAYS_PER_WEEK - 1))
    ).alias("age", "day")
    return (
        sketches.select("topic", "n_posts", "authors", window_end_days)
        .groupBy("topic", "day")
        .agg(
            F.max(when(col("age") == 0, col("n_posts"))).alias("n_posts"),
            _estimate_reach().alias("approx_authors_7d"),
        )
        .filter(col("n_posts").isNotNull())
    )


def reach_between(
    sketches: DataFrame, first: datetime.date, last: datetime.date
) -> DataFrame:
    """Count posts and estimate distinct authors per topic over an inclusive date range.

    Expects the output of ``build_author_sketches`` grouped by topic and day.
    """
    in_range = sketches.filter(col("day").between(first, last))
    return in_range.groupBy("topic").agg(
        F.sum("n_posts").alias("n_posts"), _estimate_reach().alias("approx_authors")
    )


def frequent_terms(
    posts: DataFrame, column: str = "filtered_text", min_share: float = 0.001
) -> DataFrame:
    """Find all terms that account for at least ``min_share`` of term occurrences.

    Runs in a single pass with memory usage independent of vocabulary size. The frequent-items sketch is sized to keep
    the count error within a quarter of ``min_share``, so terms above half the threshold may also be returned.
    """
    max_items_tracked = math.ceil(12 / min_share)
    max_results = math.ceil(2 / min_share)
    merge_group = pmod(spark_partition_id(), lit(_MERGE_GROUPS))
    # Group the final merge by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    merged = (
        posts.select(explode(terms(col(column))).alias("term"))
        .withColumn("merge_group", merge_group)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(term, {max_items_tracked})").alias("sketch"),
            count("*").alias("uses"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("uses").alias("total_uses"),
        )
    )
    return (
        merged.select(
            inline(expr(f"approx_top_k_estimate(sketch, {max_results})")), "total_uses"
        )
        .toDF("term", "approx_uses", "total_uses")
        .filter(col("approx_uses") >= 0.75 * min_share * col("total_uses"))
    )


def length_quantiles(
    df: DataFrame,
    length: Column,
    by: str,
    percentiles: Sequence[int] = (25, 50, 90, 99),
) -> DataFrame:
    """Compute length percentiles per group from a histogram.

    Lengths have low cardinality, so a histogram is both exact and smaller than a quantile sketch.
    """
    histogram = df.groupBy(by, length.alias("length")).count()
    group_window = Window.partitionBy(by)
    window_counts = {
        "n_rows": F.sum("count").over(group_window),
        "up_to_here": F.sum("count").over(group_window.orderBy("length")),
    }
    return (
        histogram.withColumns(window_counts)
        .withColumn("pct_rank", explode(lit(list(percentiles))))
        .filter(col("up_to_here") * 100 >= col("n_rows") * col("pct_rank"))
        .groupBy(by, "pct_rank", "n_rows")
        .agg(F.min("length").alias("approx_length"))
    )


def sampled_sentiment_share(
    posts: DataFrame, lemmatizer: Lemmatizer, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Estimate each sentiment's share and 95% margin of error by lemmatizing and labelling a random sample."""
    sample = enrich_posts(
        posts.select("filtered_text").sample(fraction=fraction, seed=seed), lemmatizer
    )
    count_exprs = [
        count_if(col("sentiment") == name).alias(name) for name in SENTIMENTS
    ]
    counts = sample.agg(count("*").alias("n"), *count_exprs)
    share = col("share")
    return (
        counts.unpivot("n", list(SENTIMENTS), "sentiment", "n_sampled")
        .withColumn("share", try_divide("n_sampled", "n"))
        .withColumn("margin", _Z_95 * sqrt(try_divide(share * (1 - share), "n")))
        .drop("n")
    )


def _estimate_reach() -> Column:
    return hll_sketch_estimate(hll_union_agg("authors"))
