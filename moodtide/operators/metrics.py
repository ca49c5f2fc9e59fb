"""Classification metrics for keyword rules and models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from moodtide.functions.labels import encode_binary_label, polarity_to_sentiment
from moodtide.functions.lexicon import SENTIMENTS

# Probabilities are clipped by this amount so that log loss stays finite for an incorrect prediction of exactly 0 or 1.
_LOG_LOSS_EPSILON = 1e-7


def accuracy(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count and the fraction of rows where ``prediction`` equals ``label``, overall or per group."""
    is_correct = (col("prediction") == col("label")).cast("int")
    return predictions.groupBy(*by).agg(
        count("*").alias("n_rows"), avg(is_correct).alias("accuracy")
    )


def class_metrics(
    df: DataFrame,
    actual: Column,
    predicted: Column,
    classes: Sequence[str],
    class_column: str,
) -> DataFrame:
    """Compute per-class precision, recall and F1, plus overall accuracy.

    Classes absent from the data are included. A metric is null when its denominator is zero.
    """
    class_count_exprs = [
        struct(
            lit(label).alias(class_column),
            count_if(actual == label).alias("n_actual"),
            count_if(predicted == label).alias("n_predicted"),
            count_if((actual == label) & (predicted == label)).alias("n_correct"),
        )
        for label in classes
    ]
    overall_accuracy = try_divide(count_if(actual == predicted), count("*"))
    counts = df.agg(
        array(*class_count_exprs).alias("cells"), overall_accuracy.alias("overall")
    ).select(inline("cells"), "overall")
    metrics = {
        "precision_score": try_divide("n_correct", "n_predicted"),
        "recall_score": try_divide("n_correct", "n_actual"),
        "f1_score": try_divide(
            2 * col("n_correct"), col("n_actual") + col("n_predicted")
        ),
        "accuracy": col("overall"),
    }
    return counts.withColumns(metrics).drop("overall")


def rule_accuracy(labelled: DataFrame) -> DataFrame:
    """Compute ``class_metrics`` for keyword ``sentiment`` against the ``target`` polarity, excluding invalid codes."""
    actual = polarity_to_sentiment(col("target"))
    return class_metrics(
        labelled.filter(actual.isNotNull()),
        actual,
        col("sentiment"),
        SENTIMENTS,
        "sentiment",
    )


def binary_metrics(predictions: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute accuracy and log loss per ``split`` from a 0/1 ``label`` and the ``probability`` of class 1."""
    row_weight = lit(1) if weight is None else col(weight)
    is_positive = col("label") == 1
    probability = least(
        greatest("probability", lit(_LOG_LOSS_EPSILON)), lit(1 - _LOG_LOSS_EPSILON)
    )
    loss = -log(when(is_positive, probability).otherwise(1 - probability))
    is_correct = ((probability > 0.5) == is_positive).cast("int")
    return predictions.groupBy("split").agg(
        F.sum(row_weight).alias("n_rows"),
        (F.sum(row_weight * is_correct) / F.sum(row_weight)).alias("accuracy"),
        (F.sum(row_weight * loss) / F.sum(row_weight)).alias("log_loss"),
    )


def keyword_baseline(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Compute ``binary_metrics`` for a baseline that predicts the training positive rate per keyword sentiment."""
    actual = polarity_to_sentiment(col("target"))

    def prepare_split(labelled: DataFrame, split: str) -> DataFrame:
        label = encode_binary_label(actual).alias("label")
        return labelled.filter(actual.isNotNull()).select(
            lit(split).alias("split"), "sentiment", label
        )

    examples = prepare_split(train, "train").unionByName(
        prepare_split(validation, "validation")
    )
    counts = examples.groupBy("split", "sentiment", "label").count()
    train_count = when(col("split") == "train", col("count"))
    sentiment_window = Window.partitionBy("sentiment")
    positive_rate = F.sum(train_count * col("label")).over(sentiment_window) / F.sum(
        train_count
    ).over(sentiment_window)
    return binary_metrics(
        counts.withColumn("probability", coalesce(positive_rate, lit(0.5))),
        weight="count",
    )
