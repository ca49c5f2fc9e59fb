"""Unsupervised topic modeling of posts with a mixture of unigrams (Nigam et al., 2000).

Posts are short, so each is assumed to have a single topic.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from moodtide.functions.aggregates import sentiment_counts
from moodtide.functions.text import words
from moodtide.ml.features import N_BUCKETS
from moodtide.ml.partial_sums import sum_over_partitions
from moodtide.ml.splits import SEED
from moodtide.operators.text import filter_stop_words
from moodtide.scaling.partitions import ensure_parallelism
from moodtide.scaling.workspace import cached, truncate_lineage

NO_TOPIC = 0

_EM_ITERATIONS = 20
_SMOOTHING = 0.1
# Topic posteriors are rounded to multiples of this step so that floating-point sums are exact in any order.
_QUANTIZATION_STEP = 2.0**-16


def assign_topics(
    posts: DataFrame,
    stop_words: DataFrame,
    column: str = "filtered_text",
    n_topics: int = 12,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Add each post's ``terms``, excluding stop words, and its most likely ``topic`` (1-based; 0 if it has no terms).

    Feature hashing keeps the model size fixed without dropping any terms.
    """
    terms_df = filter_stop_words(
        ensure_parallelism(posts), words(coalesce(column, lit(""))), stop_words, "terms"
    )
    buckets = array_distinct(
        transform("terms", lambda term: pmod(F.hash(term), lit(n_buckets)))
    )
    hashed_df = truncate_lineage(terms_df.withColumn("buckets", buckets))
    counts = fit_topics(hashed_df, n_topics, n_buckets)

    @arrow_udf("int")
    def predict_topic(term_buckets: pa.Array) -> pa.Array:
        return pa.array(
            _compute_topic_posteriors(counts, term_buckets).argmax(axis=0) + 1,
            pa.int32(),
        )

    topic = when(size("terms") > 0, predict_topic("buckets")).otherwise(NO_TOPIC)
    return hashed_df.withColumn("topic", topic).drop("buckets")


def fit_topics(hashed_df: DataFrame, n_topics: int, n_buckets: int) -> np.ndarray:
    """Fit the model and return expected post counts per topic and bucket, with posts per topic in the last column.

    Each expectation-maximization iteration scans every post that has terms, and the result does not depend on how
    the posts are partitioned.
    """
    counts = np.random.default_rng(SEED).gamma(10, size=(n_topics, n_buckets + 1))
    with cached(
        hashed_df.select("buckets").filter(size("buckets") > 0)
    ) as non_empty_df:
        for _ in range(_EM_ITERATIONS):
            counts = sum_over_partitions(
                non_empty_df, partial(_compute_expected_counts, counts), counts.shape
            )
    return counts


def describe_topics(posts: DataFrame, n_terms: int = 10) -> DataFrame:
    """Return each topic's top terms, post counts by ``sentiment`` and net sentiment.

    Terms rank highest when they are frequent in the topic and rare elsewhere: the score is the term's document
    frequency within the topic, multiplied by the topic's share of all posts containing the term.
    """
    counts = (
        posts.select("topic", explode(array_distinct("terms")).alias("term"))
        .groupBy("topic", "term")
        .count()
    )
    score = col("count") * (
        col("count") / F.sum("count").over(Window.partitionBy("term"))
    )
    rank = row_number().over(Window.partitionBy("topic").orderBy(desc("score"), "term"))
    top_terms_df = (
        counts.withColumn("score", score)
        .withColumn("place", rank)
        .filter(col("place") <= n_terms)
        .groupBy("topic")
        .agg(
            sort_array(collect_list(struct("place", "term")))["term"].alias("top_terms")
        )
    )
    return (
        posts.groupBy("topic")
        .agg(*sentiment_counts())
        .join(top_terms_df, "topic", "left")
        .select(
            "topic",
            coalesce("top_terms", array()).alias("top_terms"),
            "n_posts",
            "n_positive",
            "n_negative",
            ((col("n_positive") - col("n_negative")) / col("n_posts")).alias("net"),
        )
    )


def _compute_topic_posteriors(counts: np.ndarray, buckets: pa.ListArray) -> np.ndarray:
    """Return the quantized posterior topic probabilities, with one row per topic and one column per post."""
    smoothed = counts[:, :-1] + _SMOOTHING
    non_empty = counts[:, :-1].any(axis=0)
    # Normalize over non-empty buckets only; smoothing mass from empty buckets would penalize smaller topics.
    term_log_probs = np.log(
        smoothed
        / np.maximum(smoothed[:, non_empty].sum(axis=1, keepdims=True), _SMOOTHING)
    )
    post_ids = buckets.value_parent_indices().to_numpy()
    bucket_ids = buckets.flatten().to_numpy()
    log_joint = np.log(counts[:, -1:] + _SMOOTHING) + [
        np.bincount(post_ids, row[bucket_ids], len(buckets)) for row in term_log_probs
    ]
    unnormalized = np.exp(log_joint - log_joint.max(axis=0))
    return (
        np.rint(unnormalized / unnormalized.sum(axis=0) / _QUANTIZATION_STEP)
        * _QUANTIZATION_STEP
    )


def _compute_expected_counts(
    counts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    expected_counts = np.zeros_like(counts)
    for batch in batches:
        post_ids = batch["buckets"].value_parent_indices().to_numpy()
        bucket_ids = batch["buckets"].flatten().to_numpy()
        for topic_counts, posteriors in zip(
            expected_counts, _compute_topic_posteriors(counts, batch["buckets"])
        ):
            topic_counts[:-1] += np.bincount(
                bucket_ids, posteriors[post_ids], len(topic_counts) - 1
            )
            topic_counts[-1] += posteriors.sum()
    return expected_counts
