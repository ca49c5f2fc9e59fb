"""The text classifier: multinomial logistic regression on hashed TF-IDF features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodtide.functions.labels import POLARITIES, SENTIMENT_CLASSES, encode_label
from moodtide.functions.lexicon import CONTENT_TYPE_RULES
from moodtide.ml.features import DEFAULT_TEXT_COLUMN, count_terms, fit_tfidf
from moodtide.operators.table import filter_non_null_text
from moodtide.scaling.partitions import ensure_parallelism
from moodtide.scaling.workspace import cached
from moodtide.sources.schemas import require_columns

MAX_ITERATIONS = 100

# With fewer rows than this, a task spends more of each iteration on exchanging weights than on its rows.
_MIN_TASK_ROWS = 50_000


@dataclass(frozen=True)
class ClassificationTask:
    """What a classifier learns, and from what.

    With ``keep_strays``, rows whose label is not among the classes count as the last class instead of being left
    out. ``strength`` is the L2 penalty on the weights of the standardized features.
    """

    label_column: str
    classes: Sequence[str]
    text_column: str = DEFAULT_TEXT_COLUMN
    keep_strays: bool = False
    strength: float = 0.0

    def examples(self, rows: DataFrame) -> DataFrame:
        """The rows that the task can use, with their class code as ``label``."""
        usable = filter_non_null_text(
            require_columns(rows, [self.text_column, self.label_column]),
            self.text_column,
        )
        name = col(self.label_column).cast("string")
        if not self.keep_strays:
            usable = usable.filter(name.isin(*self.classes))
        return usable.withColumn("label", encode_label(name, self.classes))


SENTIMENT_TASK = ClassificationTask("sentiment", SENTIMENT_CLASSES, keep_strays=True)
CONTENT_TYPE_TASK = ClassificationTask(
    "content_type", CONTENT_TYPE_RULES.labels, strength=0.05
)
POLARITY_TASK = ClassificationTask(
    "target", tuple(map(str, POLARITIES)), text_column="filtered_text", strength=0.05
)
TASKS = {
    task.label_column: task
    for task in (SENTIMENT_TASK, CONTENT_TYPE_TASK, POLARITY_TASK)
}


def fit_classifier(examples: DataFrame, task: ClassificationTask) -> PipelineModel:
    """Fit document frequencies and weights on ``Task.examples`` rows, tokenizing and hashing them only once."""
    with cached(
        count_terms(examples, task.text_column).select("label", "term_counts")
    ) as counted:
        return fit_on_counts(counted, task)


def fit_on_counts(counted: DataFrame, task: ClassificationTask) -> PipelineModel:
    """``fit_classifier`` for rows that have their ``term_counts`` already, as when several models share them."""
    n_rows = counted.count()
    if not n_rows:
        raise ValueError("There are no rows to train on")
    tokenizer, hasher, idf = fit_tfidf(counted, task.text_column).stages
    regression = LogisticRegression(
        family="multinomial",
        maxIter=MAX_ITERATIONS,
        regParam=task.strength,
        rawPredictionCol="",
        probabilityCol="",
    )
    names = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=list(task.classes)
    )
    weighted = idf.transform(ensure_parallelism(counted, n_rows // _MIN_TASK_ROWS))
    return PipelineModel([tokenizer, hasher, idf, regression.fit(weighted), names])


def classify(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the most probable class of each non-null text: its code as ``prediction``, its name as ``predicted``."""
    return _apply_stages(model.stages, rows)


def classify_counts(model: PipelineModel, counted: DataFrame) -> DataFrame:
    """``classify`` for rows that have their ``term_counts`` already."""
    return _apply_stages(model.stages[2:], counted)


def get_text_column(model: PipelineModel) -> str:
    """The column that a classifier reads."""
    return model.stages[0].getInputCol()


def _apply_stages(stages: list, rows: DataFrame) -> DataFrame:
    scored = PipelineModel(stages).transform(rows)
    return scored.select(*rows.columns, col("prediction").cast("int"), "predicted")
