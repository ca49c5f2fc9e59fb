"""Queries for model training, validation and scoring."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodtide.functions.labels import SENTIMENT_CLASSES, decode_label
from moodtide.ml import learned_lexicons, scoring
from moodtide.ml.classifier import (
    CONTENT_TYPE_TASK,
    POLARITY_TASK,
    SENTIMENT_TASK,
    fit_classifier,
)
from moodtide.ml.persistence import load_model, save_model
from moodtide.ml.splits import TEST, TRAIN, random_split, filter_split
from moodtide.operators.metrics import class_metrics
from moodtide.operators.trends import with_day
from moodtide.plans import training, workflows
from moodtide.plans.scoring import score
from moodtide.queries.inputs import export_csv, read_lemmatizer, save_sentiment_model
from moodtide.scaling.workspace import new_scratch_path
from moodtide.sources.tables import read_input, read_table, table_path

FIRST_MODEL_CUTOFF = datetime.date(2023, 4, 1)


def _export_labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled posts as CSV with a header, the training jobs' input format, and read them back."""
    return read_input(spark, export_csv(read_table(spark, data_dir, "labelled_posts")))


def train_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sentiment classifier and return each text's split, label and prediction, with held-out accuracy."""
    run = training.train_classifier(
        _export_labelled_posts(spark, data_dir), new_scratch_path(spark, "model")
    )
    accuracy = run.metrics.select("accuracy").scalar()
    return run.predictions.select(
        "sample_id", "label", "split", "prediction", accuracy.alias("accuracy")
    )


def promote_sentiment_model(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = FIRST_MODEL_CUTOFF
) -> DataFrame:
    """Retrain on all texts and return predictions from the pre-cutoff, retrained and resulting serving models."""
    labelled_posts = read_table(spark, data_dir, "labelled_posts")
    model_path = new_scratch_path(spark, "model")
    pre_cutoff_examples = SENTIMENT_TASK.examples(
        with_day(labelled_posts).filter(col("day") < cutoff)
    )
    initial_train_examples = filter_split(
        random_split(pre_cutoff_examples, training.SAMPLE_ID), TRAIN
    )
    if not initial_train_examples.isEmpty():
        save_model(
            spark, fit_classifier(initial_train_examples, SENTIMENT_TASK), model_path
        )
    return training.promote_classifier(labelled_posts, model_path).predictions


def train_context_lemmatizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the contextual lemmatizer and return each annotated token's split and predicted POS tag and lemma."""
    sentences = read_table(spark, data_dir, "tagged_sentences")
    return training.train_lemmatizer(
        sentences, new_scratch_path(spark, "model")
    ).predictions


def sentiment_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment model's held-out precision, recall and F1 per class, in the ``rule_accuracy`` schema."""
    run = training.train_classifier(
        read_table(spark, data_dir, "labelled_posts"), new_scratch_path(spark, "model")
    )
    held_out = filter_split(run.predictions, TEST)
    return class_metrics(
        held_out,
        decode_label(col("label")),
        col("predicted"),
        SENTIMENT_CLASSES,
        "sentiment",
    )


def train_content_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a content type classifier to replace the keyword rules and return its predictions."""
    labelled_posts = read_table(spark, data_dir, "labelled_posts")
    run = training.train_classifier(
        labelled_posts, new_scratch_path(spark, "model"), CONTENT_TYPE_TASK
    )
    return run.predictions.select(
        "sample_id", "content_type", "split", col("predicted").alias("predicted_type")
    )


def train_polarity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the raw posts' source polarity labels and return its predictions."""
    posts = read_table(spark, data_dir, "posts")
    run = training.train_classifier(
        posts, new_scratch_path(spark, "model"), POLARITY_TASK, key="post_id"
    )
    predicted_target = col("predicted").cast("int").alias("predicted_target")
    return run.predictions.select("post_id", "target", "split", predicted_target)


def train_binary_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a perceptron on averaged word vectors and return each text's positive-class probability."""
    return training.train_network(
        _export_labelled_posts(spark, data_dir),
        new_scratch_path(spark, "model"),
        "perceptron",
    ).predictions


def train_recurrent_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run distributed LSTM training and return each text's positive-class probability."""
    labelled_posts = read_table(spark, data_dir, "labelled_posts")
    return training.train_network(
        labelled_posts, new_scratch_path(spark, "model"), "lstm"
    ).predictions


def tune_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated accuracy for four regularization strengths, refitting and saving the best model."""
    return training.tune_classifier(
        read_table(spark, data_dir, "labelled_posts"), new_scratch_path(spark, "model")
    )


def backtest_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, scoring each month's texts with a model trained only on earlier months."""
    return training.backtest_classifier(
        read_table(spark, data_dir, "labelled_posts")
    ).predictions


def posts_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable end-to-end workflow from raw posts to a saved model trained on keyword-based sentiment."""
    posts_path = table_path(data_dir, "posts")
    dictionary_path = table_path(data_dir, "lemma_forms")
    run = workflows.posts_to_model(
        spark, posts_path, dictionary_path, new_scratch_path(spark, "model")
    )
    predicted_sentiment = col("predicted").alias("predicted_sentiment")
    return run.predictions.select(
        "post_id", "lemmatized_text", "sentiment", "split", predicted_sentiment
    )


def score_texts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict the sentiment of each scoring request, training a model first if ``model_path`` is not given."""
    model_path = model_path or save_sentiment_model(spark, data_dir)
    scored = score(
        spark,
        model_path,
        read_table(spark, data_dir, "score_requests"),
        read_lemmatizer(spark, data_dir),
    )
    return scored.select("request_id", "status", "prepared_text", "predicted_sentiment")


def predicted_sentiment_trend(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Compare daily predicted and keyword-based sentiment, training a model first if ``model_path`` is not given."""
    model = load_model(spark, model_path or save_sentiment_model(spark, data_dir))
    posts = with_day(read_table(spark, data_dir, "posts"))
    return scoring.predicted_sentiment_trend(
        posts, model, read_lemmatizer(spark, data_dir)
    )


def sentiment_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a sentiment lexicon from the labelled posts, with a positive or negative weight for each term."""
    return learned_lexicons.sentiment_term_weights(
        read_table(spark, data_dir, "labelled_posts")
    )


def expand_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate keywords by scoring each term on the polarity of the keywords it co-occurs with in posts."""
    return learned_lexicons.expand_lexicon(read_table(spark, data_dir, "posts"))
