"""Batch scoring job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from moodtide.ml.persistence import load_model
from moodtide.ml.scoring import score_texts
from moodtide.operators.text import Lemmatizer
from moodtide.sources.tables import literal_table


def score(
    spark: SparkSession,
    model_path: str,
    texts: DataFrame | Sequence[str | None] | str,
    lemmatizer: Lemmatizer,
) -> DataFrame:
    """Predict the sentiment of each text using the saved model.

    ``texts`` can be a DataFrame with a ``text`` column, a sequence of strings or a single string.
    """
    model = load_model(spark, model_path)
    if not isinstance(texts, DataFrame):
        indexed_texts = enumerate([texts] if isinstance(texts, str) else texts, 1)
        texts = literal_table(spark, indexed_texts, "request_id long, text string")
    return score_texts(texts, model, lemmatizer)
