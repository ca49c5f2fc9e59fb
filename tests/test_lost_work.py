"""Tests that results are unchanged after task failures or loss of executor data."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from moodtide.ml.learned_lexicons import expand_lexicon
from moodtide.ml.splits import exact_split
from moodtide.ml.term_graph import TermGraph
from moodtide.operators.authors import sentiment_transitions
from moodtide.operators.labelling import with_sentiment
from moodtide.operators.trends import with_time
from moodtide.queries.inputs import read_lemmatizer
from moodtide.scaling.joins import MAX_BROADCAST_BYTES_KEY
from moodtide.session import settings
from moodtide.sources.tables import read_table
from tests.helpers import to_multiset


def inject_first_attempt_failure(df):
    """Return the same rows, but fail each task's first attempt after it emits partial output."""

    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 5)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("task killed by the test")
            yield batch.slice(5)

    return df.repartition(3).mapInArrow(fail_on_first_attempt, df.schema)


def simulate_executor_data_loss(spark):
    """Unregister all shuffle outputs and remove cached blocks, as when an executor host is lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keySet():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def lemmatize_by_join(posts, data_dir):
    with settings(posts.sparkSession, {MAX_BROADCAST_BYTES_KEY: "0"}):
        return read_lemmatizer(posts.sparkSession, data_dir).apply(posts, col("text"))


def count_transitions(posts, data_dir):
    return sentiment_transitions(with_sentiment(with_time(posts)))


def split_exactly(posts, data_dir):
    return exact_split(posts.select("post_id").distinct(), "post_id")


@pytest.mark.parametrize(
    "operator", [lemmatize_by_join, count_transitions, split_exactly]
)
def test_retried_and_recomputed_tasks_return_same_rows(spark, odd_dir, operator):
    posts = read_table(spark, odd_dir, "posts")
    expected = to_multiset(operator(posts, odd_dir))
    result_df = operator(inject_first_attempt_failure(posts), odd_dir)
    assert to_multiset(result_df) == expected
    simulate_executor_data_loss(spark)
    assert to_multiset(result_df) == expected


def test_lexicon_expansion_recovers_from_executor_data_loss_before_each_iteration(
    spark, odd_dir, monkeypatch
):
    def compute_scores():
        return dict(
            expand_lexicon(read_table(spark, odd_dir, "posts"), n_passes=3)
            .select("term", "score")
            .collect()
        )

    def exchange_after_data_loss(*args):
        simulate_executor_data_loss(spark)
        return original_exchange(*args)

    expected = compute_scores()
    original_exchange = TermGraph.exchange
    monkeypatch.setattr(TermGraph, "exchange", exchange_after_data_loss)
    assert compute_scores() == pytest.approx(expected)
