"""Test the inverted multi-index against brute-force nearest-neighbour search."""

import math
from dataclasses import replace

import numpy as np
import pytest

from moodtide.llm import neighbours, queries
from moodtide.llm.neighbours import Codebooks, build_index
from moodtide.sources.tables import literal_table, read_table
from tests.llm.texts import collect_sorted_by_id, with_extra_columns


def table(spark, rows):
    return literal_table(spark, rows, "vec_id long, embedding array<double>")


def compute_recall(results, matrix):
    """Assert that scores are exact and sorted, then return mean recall@10 and the number of queries."""
    recalls = []
    for query_id, rows in results.toPandas().sort_values("rank").groupby("query_id"):
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        distances[query_id] = np.inf
        assert list(rows["rank"]) == list(range(1, 11))
        assert list(rows.score) == pytest.approx(
            np.sort(distances[rows.vec_id]), rel=1e-12
        )
        recalls.append(
            np.isin(np.argsort(distances, kind="stable")[:10], rows.vec_id).mean()
        )
    return np.mean(recalls), len(recalls)


def test_cells_are_traversed_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(7, 3)))
    query = rng.normal(size=5)
    centroids = np.array(
        [[*first, *second] for first in codebooks.first for second in codebooks.second]
    )
    assert list(codebooks.traverse(query)) == list(
        np.argsort(np.linalg.norm(centroids - query, axis=1))
    )


def test_clustered_vectors_reach_high_recall_with_few_candidates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TASK", 50)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(60, 12))[rng.integers(60, size=6000)] + 0.2 * rng.normal(
        size=(6000, 12)
    )
    vectors = table(spark, enumerate(matrix.tolist()))
    index = build_index(vectors, max_training_vectors=1000)
    recall, n_queries = compute_recall(
        index.search(vectors.where("vec_id % 50 = 0")), matrix
    )
    assert index.entries.count() == 6000 > 10 * index.n_candidates
    assert recall >= 0.9
    assert n_queries == 120


def test_ties_between_duplicates_resolve_to_smallest_ids(spark):
    matrix = np.random.default_rng(2).normal(size=(1500, 4))
    matrix[::3] = 1
    vectors = table(spark, enumerate(matrix.tolist()))
    results = (
        build_index(vectors)
        .search(vectors.where("vec_id = 6"))
        .orderBy("rank")
        .collect()
    )
    assert [(row.vec_id, row.score) for row in results] == [
        (vec_id, 0) for vec_id in range(0, 33, 3) if vec_id != 6
    ]


def test_duplicates_beyond_top_k_are_indexed_but_not_compared(spark):
    matrix = np.random.default_rng(3).normal(size=(1500, 4))
    matrix[::3] = 0.1
    vectors = table(spark, enumerate(matrix.tolist()))
    index = build_index(vectors)
    assert (index.entries.count(), index.cell_sizes.sum()) == (1500, 1000 + 11)
    exhaustive_index = replace(index, n_candidates=1500)
    assert compute_recall(
        exhaustive_index.search(vectors.where("vec_id % 5 = 0")), matrix
    ) == (1.0, 300)


def test_skewed_cell_of_near_duplicates_is_split_across_blocks(spark):
    matrix = np.random.default_rng(4).normal(size=(1500, 4))
    matrix[::3] = 9 + 1e-3 * matrix[::3]
    vectors = table(spark, enumerate(matrix.tolist()))
    index = build_index(vectors, max_training_vectors=32)
    assert index.cell_sizes.max() > 2 * 1500 / neighbours._MIN_BLOCKS
    assert (
        compute_recall(index.search(vectors.where("vec_id % 30 = 0")), matrix)[0] >= 0.9
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [0.0, 1.0, 0.0]),
        (1, [0.0, 1.0, 0.0]),
        (2, [3.0, 5.0, 0.0]),
        (3, [0.0, 2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [-math.inf, 1.0, 1.0],
        [1.0, 1.0],
    ]
    vectors = with_extra_columns(
        table(spark, [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0] * 3)]),
        "cell",
        "score",
    )
    results = sorted(map(tuple, build_index(vectors).search(vectors).collect()))
    assert results[:2] == [(1, 1, 3, 1.0), (1, 2, 2, 5.0)]
    assert [row[0] for row in results] == [1, 1, 2, 2, 3, 3]


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]])
def test_search_returns_no_rows_without_other_vectors(spark, rows):
    assert build_index(table(spark, rows)).search(table(spark, [(1, [2.0])])).isEmpty()


def test_recall_on_embeddings_table(spark, large_dir):
    matrix = np.array(
        [
            row.embedding
            for row in collect_sorted_by_id(read_table(spark, large_dir, "embeddings"))
        ]
    )
    recall, n_queries = compute_recall(
        queries.nearest_embeddings(spark, large_dir), matrix
    )
    assert recall >= 0.9
    assert n_queries == math.ceil(len(matrix) / 100)
