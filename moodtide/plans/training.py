"""Training jobs that split labelled posts into train and test sets, then fit, evaluate and save a model."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    transform,
    try_divide,
)

from moodtide.functions.labels import encode_binary_label
from moodtide.ml.classifier import (
    SENTIMENT_TASK,
    ClassificationTask,
    classify,
    classify_counts,
    fit_classifier,
    fit_on_counts,
)
from moodtide.ml.context_lemmas import ContextLemmatizer
from moodtide.ml.embeddings import fit_word_vectors
from moodtide.ml.features import (
    DEFAULT_TEXT_COLUMN,
    count_terms,
    fit_tfidf,
    tokenize,
    with_nonzero_entries,
)
from moodtide.ml.perceptron import PerceptronModel
from moodtide.ml.persistence import has_model, load_model, save_model
from moodtide.ml.recurrent import RecurrentModel
from moodtide.ml.splits import TEST, TRAIN, exact_split, random_split, filter_split
from moodtide.ml.validation import (
    REG_PARAMS,
    backtest,
    select_best_trial,
    cross_validate,
)
from moodtide.operators.metrics import accuracy, binary_metrics
from moodtide.operators.table import preview, filter_non_null_text
from moodtide.operators.trends import with_day
from moodtide.scaling.joins import with_row_id
from moodtide.scaling.partitions import ensure_parallelism
from moodtide.scaling.workspace import truncate_lineage
from moodtide.sources.schemas import require_columns
from moodtide.sources.tables import literal_table

SAMPLE_ID = "sample_id"
NETWORKS = {"perceptron": PerceptronModel, "lstm": RecurrentModel}

# Vectorized floating-point results vary slightly between batches, so round them to give identical texts equal scores.
_PROBABILITY_DIGITS = 8

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """Per-example predictions and their summary metrics."""

    predictions: DataFrame
    metrics: DataFrame


def train_classifier(
    rows: DataFrame,
    model_path: str,
    task: ClassificationTask = SENTIMENT_TASK,
    key: str = SAMPLE_ID,
) -> Evaluation:
    """Fit the text classifier on about 80% of the keys, save it, and evaluate its accuracy on the rest."""
    examples = random_split(task.examples(_ensure_key_column(rows, key)), key)
    term_counts = truncate_lineage(
        count_terms(examples, task.text_column).drop("words")
    )
    model = fit_on_counts(
        filter_split(term_counts, TRAIN).select("label", "term_counts"), task
    )
    save_model(rows.sparkSession, model, model_path)
    predictions = classify_counts(model, term_counts).drop("term_counts")
    return Evaluation(
        predictions, log_metrics(accuracy(filter_split(predictions, TEST)))
    )


def promote_classifier(
    rows: DataFrame,
    model_path: str,
    task: ClassificationTask = SENTIMENT_TASK,
    key: str = SAMPLE_ID,
) -> Evaluation:
    """Fit a candidate as in ``train_classifier``, and promote it if it is at least as accurate as the serving model.

    Both models are evaluated on the same test set. The split is deterministic per key, so neither was trained on those
    rows, provided that keys are stable across runs. If there is no serving model, the candidate is always promoted.
    """
    spark = rows.sparkSession
    examples = random_split(task.examples(_ensure_key_column(rows, key)), key).select(
        key, task.text_column, "label", "split"
    )

    def predict(
        df: DataFrame, model: PipelineModel | None, output_column: str
    ) -> DataFrame:
        if model is None:
            return df.withColumn(output_column, lit(None).cast("int"))
        return (
            classify(model, df)
            .withColumnRenamed("prediction", output_column)
            .drop("predicted")
        )

    serving_model = (
        load_model(spark, model_path) if has_model(spark, model_path) else None
    )
    candidate_model = fit_classifier(filter_split(examples, TRAIN), task)
    scored = predict(
        predict(examples, serving_model, "old_prediction"),
        candidate_model,
        "new_prediction",
    )
    n_correct_old, n_correct_new = (
        count_if(col(c) == col("label")) for c in ("old_prediction", "new_prediction")
    )
    comparison = filter_split(scored, TEST).agg(
        count("*").alias("n_rows"),
        try_divide(n_correct_old, count("*")).alias("old_accuracy"),
        try_divide(n_correct_new, count("*")).alias("new_accuracy"),
        (n_correct_new >= n_correct_old).alias("promoted"),
    )
    metrics = log_metrics(comparison)
    if promoted := metrics.first().promoted:
        save_model(spark, candidate_model, model_path)
    served = predict(
        scored.withColumn("promoted", lit(promoted)),
        load_model(spark, model_path),
        "served_prediction",
    )
    return Evaluation(served.drop(task.text_column), metrics)


def train_lemmatizer(sentences: DataFrame, model_path: str) -> Evaluation:
    """Fit the context lemmatizer on about 80% of the annotated sentences, save it, and evaluate it on the rest.

    Predictions cover every token with a non-empty form. Metrics include only tokens with both a POS tag and a lemma.
    """
    examples = random_split(
        require_columns(sentences, ["sentence_id", "tokens"]), "sentence_id"
    )
    model = ContextLemmatizer.fit(filter_split(examples, TRAIN))
    model.save(sentences.sparkSession, model_path)

    indexed_tokens = transform(
        "tokens", lambda token, index: token.withField("place", index + 1)
    )
    valid_df = ensure_parallelism(examples).withColumn(
        "tokens", F.filter(indexed_tokens, lambda t: t["form"] != "")
    )
    annotated = model.annotate(valid_df, col("tokens.form"), "predicted")
    pairs = truncate_lineage(
        annotated.select(
            "sentence_id", "split", inline(arrays_zip("tokens", "predicted"))
        )
    )
    fields = ("pos", "lemma")
    matches = {
        name: lower(f"tokens.{name}") == lower(f"predicted.{name}") for name in fields
    }
    accuracies = [
        avg(is_match.cast("int")).alias(f"{name}_accuracy")
        for name, is_match in matches.items()
    ]
    test_pairs = filter_split(pairs, TEST).filter(
        "tokens.pos != '' AND tokens.lemma != ''"
    )
    prediction_columns = [
        col(f"predicted.{name}").alias(f"predicted_{name}") for name in fields
    ]
    predictions = pairs.select(
        "sentence_id", "tokens.place", "tokens.form", "split", *prediction_columns
    )
    return Evaluation(
        predictions,
        log_metrics(test_pairs.agg(count("*").alias("n_tokens"), *accuracies)),
    )


def train_network(
    rows: DataFrame, model_path: str, network: str = "perceptron"
) -> Evaluation:
    """Fit a positive-vs-rest network using an exact 80/20 train/test split, save it, and evaluate it on both sets."""
    texts = filter_non_null_text(
        require_columns(
            _ensure_key_column(rows, SAMPLE_ID), [DEFAULT_TEXT_COLUMN, "sentiment"]
        ),
        DEFAULT_TEXT_COLUMN,
    )
    labelled = texts.select(
        SAMPLE_ID,
        DEFAULT_TEXT_COLUMN,
        encode_binary_label(col("sentiment")).alias("label"),
    )
    examples = tokenize(
        exact_split(truncate_lineage(ensure_parallelism(labelled)), SAMPLE_ID)
    )
    if filter_split(examples, TRAIN).isEmpty():
        raise ValueError("There are no rows to train on")
    model, scored = NETWORKS[network].fit_and_score(examples)
    model.save(rows.sparkSession, model_path)

    probability = F.round("probability", _PROBABILITY_DIGITS).alias("probability")
    scored = scored.select(SAMPLE_ID, "label", "split", probability)
    predictions = truncate_lineage(
        scored.withColumn("prediction", (col("probability") > 0.5).cast("int"))
    )
    return Evaluation(predictions, log_metrics(binary_metrics(predictions)))


def tune_classifier(
    rows: DataFrame,
    model_path: str,
    task: ClassificationTask = SENTIMENT_TASK,
    reg_params: Sequence[float] = REG_PARAMS,
) -> DataFrame:
    """Cross-validate each regularization strength, refit the best model on all rows, save it and return the trials."""
    examples = task.examples(_ensure_key_column(rows, SAMPLE_ID))
    trials = cross_validate(examples, task, SAMPLE_ID, reg_params)
    best_trial = select_best_trial(trials)
    save_model(
        rows.sparkSession,
        fit_classifier(examples, replace(task, strength=best_trial.strength)),
        model_path,
    )
    return literal_table(
        rows.sparkSession,
        [
            (i, trial.strength, trial.n_rows, trial.accuracy, trial is best_trial)
            for i, trial in enumerate(trials, 1)
        ],
        "candidate int, strength double, n_rows long, accuracy double, is_best boolean",
    )


def backtest_classifier(
    rows: DataFrame, task: ClassificationTask = SENTIMENT_TASK
) -> Evaluation:
    """Run a walk-forward backtest: score each month with a model fit on earlier months, and report monthly accuracy."""
    predictions = backtest(
        with_day(task.examples(_ensure_key_column(rows, SAMPLE_ID))), task, SAMPLE_ID
    )
    return Evaluation(
        predictions,
        log_metrics(accuracy(predictions, by=["month_start"]).orderBy("month_start")),
    )


def save_feature_weights(rows: DataFrame, path: str) -> None:
    """Fit TF-IDF on the full corpus and save it, so the same IDF weights can be applied to new texts."""
    save_model(rows.sparkSession, fit_tfidf(count_terms(rows)), path)


def save_word_vectors(rows: DataFrame, path: str) -> DataFrame:
    """Train word vectors on the texts, write them to Parquet and return the written table."""
    vectors = fit_word_vectors(tokenize(ensure_parallelism(rows)))
    vectors.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(vectors.schema).parquet(path)


def preview_features(
    rows: DataFrame, n: int = 5, text: str = DEFAULT_TEXT_COLUMN
) -> DataFrame:
    """Preview the classifier's features for ``n`` rows: tokens and TF-IDF values, with IDF fit on the full corpus."""
    preview_df = preview(
        filter_non_null_text(rows, text),
        n,
        SAMPLE_ID if SAMPLE_ID in rows.columns else None,
    )
    featurized = fit_tfidf(count_terms(rows, text), text).transform(preview_df)
    return with_nonzero_entries(featurized, "features").drop("term_counts", "features")


def log_metrics(metrics: DataFrame) -> DataFrame:
    """Collect and log a small metrics table, and return the collected rows as a DataFrame."""
    rows = metrics.collect()
    for row in rows:
        log.info(", ".join(f"{name}={value}" for name, value in row.asDict().items()))
    return literal_table(metrics.sparkSession, rows, metrics.schema.toDDL())


def _ensure_key_column(rows: DataFrame, key: str) -> DataFrame:
    """Add a row ID as ``key`` if that column is missing, since published posts have no IDs."""
    return rows if key in rows.columns else with_row_id(rows, key)
