"""Resumable end-to-end pipelines from raw posts to a report or a trained model."""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from moodtide.functions.lexicon import SENTIMENTS
from moodtide.ml.classifier import ClassificationTask, classify, fit_classifier
from moodtide.ml.persistence import load_model, save_model
from moodtide.ml.splits import TEST, TRAIN, random_split, filter_split
from moodtide.operators.metrics import accuracy
from moodtide.operators.text import DictionaryLemmatizer
from moodtide.operators.trends import PEAK_HALF_WIDTH_DAYS
from moodtide.plans import labelling, reporting
from moodtide.plans.training import Evaluation, log_metrics
from moodtide.sources import files
from moodtide.sources.tables import read_input

KEYWORD_SENTIMENT_TASK = ClassificationTask("sentiment", SENTIMENTS)

log = logging.getLogger(__name__)


class StageRunner:
    """Runs pipeline stages that each write to a directory under ``root``, skipping those already completed.

    A stage's completion marker is written last and holds a fingerprint of the input files and settings. Partial output
    has no valid marker and stale output has a mismatched one, so both are recomputed.
    """

    def __init__(self, spark: SparkSession, root: str, input_paths: Sequence[str]):
        self._spark = spark
        self._root = root.rstrip("/")
        self._history = [files.fingerprint(spark, path) for path in input_paths]

    def run(
        self, name: str, stage_func: Callable[[str], object], settings: object = None
    ) -> str:
        """Run the stage unless it is up to date, and return its output directory.

        ``stage_func`` is called with the output directory and must overwrite it.
        """
        self._history.append((name, settings))
        output_dir = f"{self._root}/{name}"
        marker_path = f"{output_dir}/_FINISHED"
        fingerprint = hashlib.sha256(repr(self._history).encode()).hexdigest()
        stored_fingerprint = files.read_text(self._spark, marker_path)
        if stored_fingerprint == fingerprint:
            log.info("Skipping finished stage %s", name)
            return output_dir
        if stored_fingerprint:
            files.write_text(self._spark, marker_path, "")
        stage_func(output_dir)
        files.write_text(self._spark, marker_path, fingerprint)
        return output_dir


def posts_to_report(
    spark: SparkSession,
    input_path: str,
    dictionary_path: str,
    work_dir: str,
    half_width: int = PEAK_HALF_WIDTH_DAYS,
) -> DataFrame:
    """Label, publish and report on posts, writing ``labelled``, ``published`` and ``report`` under ``work_dir``."""
    runner, labelled_path = _run_labelling_stage(
        spark, input_path, dictionary_path, work_dir, ["date_text", "filtered_text"]
    )
    published_path = runner.run(
        "published",
        lambda output_dir: labelling.publish(spark, labelled_path, output_dir),
    )

    def write_report(output_dir: str) -> None:
        reporting.report(spark, published_path, half_width).write.parquet(
            output_dir, mode="overwrite"
        )

    return spark.read.parquet(runner.run("report", write_report, half_width))


def posts_to_model(
    spark: SparkSession, input_path: str, dictionary_path: str, work_dir: str
) -> Evaluation:
    """Label posts and train a classifier on those labels, writing ``labelled`` and ``model`` under ``work_dir``."""
    runner, labelled_path = _run_labelling_stage(
        spark, input_path, dictionary_path, work_dir, ["post_id", "filtered_text"]
    )
    examples = random_split(
        KEYWORD_SENTIMENT_TASK.examples(read_input(spark, labelled_path)), "post_id"
    )

    def train_model(output_dir: str) -> None:
        save_model(
            spark,
            fit_classifier(filter_split(examples, TRAIN), KEYWORD_SENTIMENT_TASK),
            output_dir,
        )

    predictions = classify(
        load_model(spark, runner.run("model", train_model)), examples
    )
    return Evaluation(
        predictions, log_metrics(accuracy(filter_split(predictions, TEST)))
    )


def _run_labelling_stage(
    spark: SparkSession,
    input_path: str,
    dictionary_path: str,
    work_dir: str,
    required_columns: Sequence[str],
) -> tuple[StageRunner, str]:
    """Validate that the inputs have the columns required by all stages, then run the labelling stage."""
    read_input(spark, input_path, required_columns)
    dictionary = read_input(spark, dictionary_path, ["form", "lemma"])
    runner = StageRunner(spark, work_dir, [input_path, dictionary_path])

    def label_posts(output_dir: str) -> None:
        labelling.enrich(
            spark, input_path, output_dir, DictionaryLemmatizer(dictionary)
        )

    return runner, runner.run("labelled", label_posts)
