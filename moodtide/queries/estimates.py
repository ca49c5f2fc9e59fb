"""Fast approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from moodtide.functions.labels import encode_label
from moodtide.ml.features import tokenize
from moodtide.operators import estimates
from moodtide.plans.reporting import write_topic_authors
from moodtide.queries.inputs import read_daily_posts, read_lemmatizer, read_topics
from moodtide.scaling.workspace import new_scratch_path
from moodtide.sources.tables import read_table


def approx_daily_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per day and sentiment."""
    return estimates.daily_authors(read_daily_posts(spark, data_dir))


def approx_topic_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per topic over a rolling week from stored daily sketches."""
    posts = read_table(spark, data_dir, "posts")
    sketches = write_topic_authors(
        posts, read_topics(spark, data_dir), new_scratch_path(spark, "reach")
    )
    return estimates.weekly_reach(sketches)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which terms account for at least 0.1% of all term occurrences."""
    return estimates.frequent_terms(read_table(spark, data_dir, "posts"))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate token count percentiles per label, for choosing a model's sequence length."""
    labelled_posts = read_table(spark, data_dir, "labelled_posts")
    tokenized_posts = tokenize(labelled_posts).withColumn(
        "label", encode_label(col("sentiment"))
    )
    return estimates.length_quantiles(tokenized_posts, size("words"), "label")


def sampled_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sentiment distribution and its margin of error from a 10% random sample of posts."""
    return estimates.sampled_sentiment_share(
        read_table(spark, data_dir, "posts"), read_lemmatizer(spark, data_dir)
    )
