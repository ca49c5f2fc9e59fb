"""Helpers that prepare the tables in a data directory as inputs for operators and jobs."""

from pyspark.sql import DataFrame, SparkSession

from moodtide.operators.labelling import with_sentiment
from moodtide.operators.matching import KeywordMatcher
from moodtide.operators.text import DictionaryLemmatizer
from moodtide.operators.topics import build_topic_matcher
from moodtide.operators.trends import with_day
from moodtide.plans.training import train_classifier
from moodtide.scaling.workspace import new_scratch_path
from moodtide.sources.csv import write_csv
from moodtide.sources.tables import read_table


def read_daily_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the posts and add ``day`` and keyword-based ``sentiment`` columns."""
    return with_sentiment(with_day(read_table(spark, data_dir, "posts")))


def read_lemmatizer(spark: SparkSession, data_dir: str) -> DictionaryLemmatizer:
    """Build a lemmatizer from the ``lemma_forms`` table."""
    return DictionaryLemmatizer(read_table(spark, data_dir, "lemma_forms"))


def read_topics(spark: SparkSession, data_dir: str) -> KeywordMatcher:
    """Build a topic matcher from the ``topic_keywords`` table."""
    return build_topic_matcher(read_table(spark, data_dir, "topic_keywords"))


def export_csv(df: DataFrame) -> str:
    """Write a DataFrame unchanged as CSV to a new scratch directory and return its path."""
    output_dir = new_scratch_path(df.sparkSession, "export")
    write_csv(df, output_dir)
    return output_dir


def save_sentiment_model(spark: SparkSession, data_dir: str) -> str:
    """Train the sentiment model on the labelled posts, save it and return its path."""
    model_path = new_scratch_path(spark, "model")
    train_classifier(read_table(spark, data_dir, "labelled_posts"), model_path)
    return model_path
