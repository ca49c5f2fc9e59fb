"""Evaluate a classifier on held-out data with k-fold cross-validation and walk-forward backtesting."""

import datetime
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, product

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from moodtide.ml.classifier import ClassificationTask, classify_counts, fit_on_counts
from moodtide.ml.features import count_terms
from moodtide.ml.splits import with_fold_id
from moodtide.operators.trends import dated
from moodtide.scaling.workspace import cached, new_scratch_path

REG_PARAMS = (0.0, 0.01, 0.1, 1.0)
# A single fit leaves the cluster idle between iterations, so run several concurrently.
CONCURRENT_FITS = 6


@dataclass(frozen=True)
class Trial:
    """The cross-validation result for one regularization strength."""

    strength: float
    n_rows: int
    accuracy: float


def cross_validate(
    examples: DataFrame,
    task: ClassificationTask,
    key: str,
    reg_params: Sequence[float] = REG_PARAMS,
    n_folds: int = 3,
) -> list[Trial]:
    """Run k-fold cross-validation for each regularization strength, fitting IDF on the training folds only."""
    folds_df = with_fold_id(
        count_terms(examples, task.text_column), key, n_folds
    ).select("fold", "label", "term_counts")

    def count_correct(reg_param: float, fold: int) -> int:
        is_held_out = col("fold") == fold
        model = fit_on_counts(
            folds_df.filter(~is_held_out), replace(task, strength=reg_param)
        )
        return (
            classify_counts(model, folds_df.filter(is_held_out))
            .filter(col("prediction") == col("label"))
            .count()
        )

    with cached(folds_df):
        n_rows = folds_df.count()
        runs = list(product(reg_params, range(n_folds)))
        correct_counts = dict(
            zip(runs, _run_concurrently(examples.sparkSession, count_correct, runs))
        )
    return [
        Trial(
            reg_param,
            n_rows,
            sum(correct_counts[reg_param, fold] for fold in range(n_folds)) / n_rows,
        )
        for reg_param in reg_params
    ]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the most accurate trial, breaking ties in favor of stronger regularization."""
    return max(trials, key=lambda trial: (trial.accuracy, trial.strength))


def backtest(examples: DataFrame, task: ClassificationTask, key: str) -> DataFrame:
    """Predict each month's examples (by ``day``) with a model fitted on the ``n_train`` examples of earlier months.

    Term counts are written once, partitioned by month, so each fit and prediction reads only the partitions it needs.
    """
    spark = examples.sparkSession
    month = col("month_start")
    counts_df = count_terms(dated(examples), task.text_column)
    counts_df = counts_df.select(
        key, "label", "term_counts", trunc("day", "month").alias("month_start")
    )
    scratch_path = new_scratch_path(spark, "backtest")
    counts_df.write.parquet(scratch_path, partitionBy="month_start")
    staged_df = spark.read.schema(counts_df.schema).parquet(scratch_path)

    def predict(month_start: datetime.date, n_train: int) -> DataFrame:
        model = fit_on_counts(staged_df.filter(month < month_start), task)
        return classify_counts(
            model, staged_df.filter(month == month_start)
        ).withColumn("n_train", lit(n_train))

    month_sizes = dict(sorted(staged_df.groupBy(month).count().collect()))
    predictions = _run_concurrently(
        spark,
        predict,
        list(zip(list(month_sizes)[1:], accumulate(month_sizes.values()))),
    )
    empty_df = staged_df.limit(0).selectExpr(
        key, "month_start", "0L AS n_train", "label", "0 AS prediction"
    )
    return reduce(
        DataFrame.unionByName,
        (df.select(empty_df.columns) for df in predictions),
        empty_df,
    )


def _run_concurrently(
    spark: SparkSession, func: Callable, arg_tuples: Sequence[tuple]
) -> list:
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), *args)
            for args in arg_tuples
        ]
        return [future.result() for future in futures]
