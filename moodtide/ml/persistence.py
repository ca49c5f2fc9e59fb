"""Atomic model persistence: readers see the previous version until the new one is committed."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from moodtide.sources.commits import CommitLog


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a pipeline and all its stages, replacing any existing model at ``path``."""
    with replacing_model(spark, path) as folder:
        model.save(folder)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest pipeline written by ``save_model``."""
    return PipelineModel.load(get_model_folder(spark, path))


@contextmanager
def replacing_model(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new folder to write a model to, and commit it as the current version only if the block succeeds.

    Previous versions are retained because running jobs may still be reading them.
    """
    folder_name = f"model-{uuid.uuid4().hex}"
    commit_log = CommitLog(spark, path)
    yield f"{path}/{folder_name}"
    commit_log.commit(commit_log.latest() + 1, folder_name)


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a committed model exists at ``path``."""
    return CommitLog(spark, path).latest() >= 0


def get_model_folder(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest committed model, or raise ``FileNotFoundError`` if there is none."""
    folder_name = CommitLog(spark, path).read()
    if folder_name is None:
        raise FileNotFoundError(f"No completely saved model at {path}; train one first")
    return f"{path}/{folder_name}"
