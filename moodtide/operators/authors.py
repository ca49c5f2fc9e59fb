"""Author-level sentiment metrics.

A single bot can account for a large share of all posts, so no step loads an author's full history into memory.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    spark_partition_id,
    struct,
)

from moodtide.functions.aggregates import (
    most_frequent,
    sentiment_counts,
    share_of_group,
)
from moodtide.functions.lexicon import CONTENT_TYPE_RULES, SENTIMENTS

_TIMELINE_COLUMNS = ("user_name", "posted_at", "post_id", "sentiment")
# Sentiments are encoded by their 1-based position in SENTIMENTS; any other value is encoded as 0.
_N_SENTIMENT_CODES = len(SENTIMENTS) + 1
_BOUNDARY_ROW_TYPE = "struct<slice: int, user_name: string, code: long>"


def author_profiles(labelled: DataFrame) -> DataFrame:
    """Return each author's post counts by sentiment, number of active days and most frequent content type."""
    counts_by_type = {
        name: count_if(col("content_type") == name)
        for name in CONTENT_TYPE_RULES.labels
    }
    return (
        labelled.filter(col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(
            *sentiment_counts(),
            count_distinct("day").alias("active_days"),
            most_frequent(counts_by_type).alias("main_content_type"),
        )
    )


def author_balanced_sentiment(labelled: DataFrame) -> DataFrame:
    """Compute daily net sentiment with equal weight per post and with equal weight per author.

    A gap between the two suggests that a high-volume account is skewing the result.
    """
    net_count = col("n_positive") - col("n_negative")
    return (
        labelled.dropna(subset=["day", "user_name"])
        .groupBy("day", "user_name")
        .agg(*sentiment_counts())
        .groupBy("day")
        .agg(
            count("*").alias("n_authors"),
            (F.sum(net_count) / F.sum("n_posts")).alias("net_by_post"),
            avg(net_count / col("n_posts")).alias("net_by_author"),
            (F.max("n_posts") / F.sum("n_posts")).alias("top_author_share"),
        )
    )


def sentiment_transitions(labelled: DataFrame) -> DataFrame:
    """Count sentiment transitions between consecutive posts by the same author.

    Exact duplicates are aggregated into one row with a count. Timelines are then range-partitioned evenly, so a
    high-volume author is spread across many tasks. Transitions are counted within each partition, and any that cross
    a partition boundary are recovered from the first and last rows of adjacent partitions.
    """
    deduplicated = (
        labelled.select(*_TIMELINE_COLUMNS)
        .dropna(subset=["user_name", "posted_at"])
        .groupBy(*_TIMELINE_COLUMNS)
        .count()
    )
    ordered = deduplicated.repartitionByRange(*_TIMELINE_COLUMNS).sortWithinPartitions(
        *_TIMELINE_COLUMNS
    )
    code = coalesce(array_position(lit(list(SENTIMENTS)), col("sentiment")), lit(0))
    partition_stats = (
        ordered.select(
            spark_partition_id().alias("slice"),
            "user_name",
            code.alias("code"),
            "count",
        )
        .mapInArrow(
            _count_partition_transitions,
            f"first {_BOUNDARY_ROW_TYPE}, last {_BOUNDARY_ROW_TYPE}, n_pairs array<array<long>>",
        )
        .withColumn("before", lag("last").over(Window.orderBy("first.slice")))
    )
    transitions = [
        struct(
            lit(SENTIMENTS[from_code - 1]).alias("from_sentiment"),
            lit(SENTIMENTS[to_code - 1]).alias("to_sentiment"),
            (
                F.sum(col("n_pairs")[from_code][to_code])
                + _count_boundary_transitions(from_code, to_code)
            ).alias("n_pairs"),
        )
        for from_code, to_code in product(range(1, _N_SENTIMENT_CODES), repeat=2)
    ]
    counts = (
        partition_stats.agg(array(*transitions).alias("cells"))
        .select(inline("cells"))
        .filter(col("n_pairs") > 0)
    )
    return counts.withColumn("share", share_of_group("n_pairs", "from_sentiment"))


def _count_partition_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the first row, last row and transition count matrix of a sorted partition.

    This avoids the extra shuffle that a window function would require.
    """
    n_pairs, boundary_rows = (
        np.zeros((_N_SENTIMENT_CODES, _N_SENTIMENT_CODES), np.int64),
        [],
    )
    for batch in batches:
        np.add.at(
            n_pairs, (batch["code"].to_numpy(),) * 2, batch["count"].to_numpy() - 1
        )
        rows = pa.concat_batches([*boundary_rows[1:], batch.drop_columns("count")])
        authors = rows["user_name"]
        codes = rows["code"].to_numpy()
        same_author = pc.equal(authors[:-1], authors[1:]).to_numpy(zero_copy_only=False)
        np.add.at(n_pairs, (codes[:-1][same_author], codes[1:][same_author]), 1)
        boundary_rows = [boundary_rows[0] if boundary_rows else rows[:1], rows[-1:]]
    if boundary_rows:
        first, last = (row.to_struct_array() for row in boundary_rows)
        yield pa.record_batch(
            {"first": first, "last": last, "n_pairs": [n_pairs.tolist()]}
        )


def _count_boundary_transitions(from_code: int, to_code: int) -> Column:
    same_author = col("before.user_name") == col("first.user_name")
    return count_if(
        same_author & (col("before.code") == from_code) & (col("first.code") == to_code)
    )
