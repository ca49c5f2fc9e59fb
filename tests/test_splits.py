"""Check that dataset splits have the expected sizes and depend only on the keys and seed."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from moodtide.ml import splits
from moodtide.queries import features
from tests.helpers import to_multiset


def assert_holdout_fraction(assignments, holdout_split):
    assert (
        abs(assignments.count(holdout_split) - len(assignments) / 5)
        <= 1.6 * math.sqrt(len(assignments)) + 1
    )


def test_random_split_assigns_each_post_to_one_split_regardless_of_id_order(
    spark, medium_dir
):
    rows = features.random_split(spark, medium_dir).collect()
    assert len(rows) == 10_000
    assert len(set(rows)) == len({row.post_id for row in rows})
    assignments = [split for _, split in sorted(set(rows))]
    for subset in (
        assignments,
        assignments[: len(assignments) // 2],
        assignments[len(assignments) // 2 :],
    ):
        assert_holdout_fraction(subset, "test")


def test_random_split_is_stable_when_rows_are_added(spark):
    baseline = to_multiset(splits.random_split(spark.range(500), "id"))
    assert baseline <= to_multiset(
        splits.random_split(spark.range(900).repartition(3), "id")
    )
    assert baseline != to_multiset(splits.random_split(spark.range(500), "id", seed=1))


def test_exact_split_holds_out_20_percent_regardless_of_id_order(spark, medium_dir):
    assignments = [
        split for _, split in sorted(features.exact_split(spark, medium_dir).collect())
    ]
    assert Counter(assignments) == {"train": 3200, "validation": 800}
    assert_holdout_fraction(assignments[:2000], "validation")


@pytest.mark.parametrize(("n_rows", "n_validation"), [(0, 0), (1, 1), (15, 3), (16, 4)])
def test_exact_split_rounds_validation_size_up(spark, n_rows, n_validation):
    assert (
        splits.filter_split(
            splits.exact_split(spark.range(n_rows), "id"), "validation"
        ).count()
        == n_validation
    )


def test_exact_split_is_independent_of_partitioning_and_search_depth(
    spark, monkeypatch
):
    df = spark.range(20_001)
    expected = to_multiset(splits.exact_split(df, "id"))
    monkeypatch.setattr(splits, "_SORTABLE_DRAWS", 1)
    assert (
        to_multiset(splits.exact_split(df.orderBy(desc("id")).repartition(3), "id"))
        == expected
    )
    assert to_multiset(splits.exact_split(df, "id", seed=1)) != expected
