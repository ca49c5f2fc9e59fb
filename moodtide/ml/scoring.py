"""Score raw text with a saved sentiment model. Nothing is fitted here, so predictions do not depend on the batch."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from moodtide.functions.keywords import classify_sentiment
from moodtide.functions.labels import SENTIMENT_CLASSES
from moodtide.functions.text import clean_text, has_text
from moodtide.ml.classifier import classify, get_text_column
from moodtide.operators.table import filter_non_blank
from moodtide.operators.text import Lemmatizer
from moodtide.operators.trends import dated
from moodtide.sources.schemas import require_columns

SCORED, REJECTED = "scored", "rejected"


def prepare_texts(
    requests: DataFrame, lemmatizer: Lemmatizer, output_column: str
) -> DataFrame:
    """Add ``output_column`` with ``text`` cleaned and lemmatized as in training, or null if the result is empty."""
    return lemmatizer.apply(
        require_columns(requests, ["text"]), clean_text(col("text")), output_column
    )


def score_texts(
    requests: DataFrame, model: PipelineModel, lemmatizer: Lemmatizer
) -> DataFrame:
    """Add ``status`` to every row, plus ``prepared_text`` and ``predicted_sentiment`` for non-blank texts."""
    text_column = get_text_column(model)
    classified_df = classify(
        model,
        prepare_texts(requests, lemmatizer, text_column).fillna({text_column: ""}),
    )
    is_valid = has_text(col("text"))
    output_columns = {
        "status": when(is_valid, SCORED).otherwise(REJECTED),
        "prepared_text": when(is_valid, col(text_column)),
        "predicted_sentiment": when(is_valid, col("predicted")),
    }
    return classified_df.withColumns(output_columns).drop(
        text_column, "prediction", "predicted"
    )


def predicted_sentiment_trend(
    posts: DataFrame, model: PipelineModel, lemmatizer: Lemmatizer
) -> DataFrame:
    """Count the posts in each predicted class, grouped by day and keyword-based sentiment."""
    scored_df = score_texts(
        filter_non_blank(dated(posts.select("day", "text"))), model, lemmatizer
    )
    predicted = col("predicted_sentiment")
    class_counts = [
        count_if(predicted == name).alias(f"n_{name.lower()}")
        for name in SENTIMENT_CLASSES
    ]
    rule_sentiment = classify_sentiment(col("text")).alias("rule_sentiment")
    return scored_df.groupBy("day", rule_sentiment).agg(
        count("*").alias("n_posts"), *class_counts
    )
