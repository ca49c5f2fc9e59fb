"""Tests for word embeddings and the two neural sentiment classifiers."""

import math
import random
import tracemalloc

import numpy as np
import pytest

from moodtide.functions.lexicon import SENTIMENT_RULES
from moodtide.ml.embeddings import EMBEDDING_DIM, embed_posts, fit_word_vectors
from moodtide.ml.features import tokenize
from moodtide.ml.lstm import Adam, LstmNetwork
from moodtide.ml.partial_sums import sum_over_partitions
from moodtide.ml.recurrent import RecurrentModel
from moodtide.plans import training
from moodtide.queries import features, models, sql
from moodtide.scaling.joins import MAX_BROADCAST_BYTES_KEY
from moodtide.session import settings
from moodtide.sources.tables import literal_table, read_table
from tests.comparing import assert_matches_sql, connect


def test_partition_results_are_summed_blockwise(spark):
    def scale_range_by_row_count(batches):
        return np.arange(40_000).reshape(2, -1) * sum(
            batch.num_rows for batch in batches
        )

    total = sum_over_partitions(
        spark.range(10, numPartitions=3), scale_range_by_row_count, (2, 20_000)
    )
    assert np.array_equal(total, 10 * np.arange(40_000).reshape(2, -1))


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_words_meeting_min_count_get_unit_vectors(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vectors = features.word_embeddings(spark, data_dir)
    expected_sql = f"""
    SELECT word, count(*) AS n_uses FROM (SELECT unnest(words) AS word FROM {sql.TOKENIZED})
    WHERE word <> '' GROUP BY word HAVING n_uses >= 5"""
    assert_matches_sql(vectors.drop("embedding"), connect(data_dir), expected_sql)
    for row in vectors.collect():
        assert (len(row.embedding), np.linalg.norm(row.embedding)) == (
            EMBEDDING_DIM,
            pytest.approx(1),
        )


def test_word_embeddings_cluster_by_polarity_on_large_corpus(spark, large_dir):
    vectors = features.word_embeddings(spark, large_dir).toPandas()
    centred = np.stack(vectors.embedding) - np.stack(vectors.embedding).mean(axis=0)
    normalized = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    for keywords in SENTIMENT_RULES.keywords.values():
        is_keyword = vectors.word.isin(keywords).to_numpy()
        intra_class_similarities = (normalized[is_keyword] @ normalized[is_keyword].T)[
            ~np.eye(is_keyword.sum(), dtype=bool)
        ]
        assert (
            intra_class_similarities.mean()
            > (normalized[is_keyword] @ normalized[~is_keyword].T).mean() + 0.1
        )


@pytest.mark.parametrize("n_broadcast", [0, 1, 2])
def test_post_embedding_averages_known_word_vectors_at_any_broadcast_threshold(
    spark, n_broadcast
):
    texts = [
        ["a", "b", "a"],
        ["a"],
        ["b", "", "rare", "a", "a"],
        ["rare"],
        [],
        ["b", "b", "b", "a"],
    ]
    tokenized_df = literal_table(
        spark, [(words,) for words in texts], "words array<string>"
    )
    vectors = fit_word_vectors(tokenized_df)
    vectors_by_word = {row.word: row.embedding for row in vectors.collect()}
    with settings(spark, {MAX_BROADCAST_BYTES_KEY: str(1100 * n_broadcast)}):
        embedded_rows = embed_posts(tokenized_df, vectors).collect()
    assert sorted(vectors_by_word) == ["a", "b"]
    assert sorted(row.words for row in embedded_rows) == sorted(texts)
    for words, n_known, embedding in embedded_rows:
        known_vectors = [
            vectors_by_word[word] for word in words if word in vectors_by_word
        ]
        assert n_known == len(known_vectors)
        assert embedding == pytest.approx(
            np.mean(known_vectors, axis=0) if known_vectors else np.zeros(EMBEDDING_DIM)
        )


def test_lstm_gradient_matches_finite_differences():
    network = LstmNetwork(n_tokens=5, width=3, units=2)
    weights = 8 * network.initial_weights(seed=0).astype(np.float64)
    sequences = [np.array(tokens, int) for tokens in ([1, 4], [], [3, 1, 1, 0], [4])]
    labels = np.array([1, 0, 0, 1])

    def compute_loss(params):
        probabilities = network.predict(params, sequences)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    tokens, (embedding_grads, *other_grads) = network.gradient(
        weights, sequences, labels
    )
    dense_embedding_grads = np.zeros((5, 3))
    dense_embedding_grads[tokens] = embedding_grads
    analytic_grads = np.concatenate(
        [layer.ravel() for layer in (dense_embedding_grads, *other_grads)]
    )
    numerical_grads = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    assert analytic_grads == pytest.approx(numerical_grads, abs=1e-8)


def test_lstm_batched_predictions_match_unbatched():
    network = LstmNetwork(n_tokens=5, width=3, units=2)
    weights = network.initial_weights(seed=0).astype(np.float64)
    sequences = [np.array(tokens, int) for tokens in ([1], [], [3, 1, 2] * 200, [4, 0])]
    unbatched = [network.predict(weights, [sequence]).item() for sequence in sequences]
    assert network.predict(weights, sequences) == pytest.approx(unbatched, abs=1e-12)


def test_lstm_inference_does_not_store_gate_activations_per_timestep():
    network = LstmNetwork(n_tokens=50, width=EMBEDDING_DIM, units=100)
    weights = network.initial_weights(seed=0)
    sequences = [np.arange(500) % 50] * 64
    tracemalloc.start()
    try:
        network.predict(weights, sequences)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 64 * 500 * network.units * weights.itemsize


def test_adam_update_matches_formula_and_skips_unused_embeddings():
    network = LstmNetwork(n_tokens=5, width=3, units=2)
    rng = np.random.default_rng(0)
    weights, first_moment, second_moment, gradient = rng.random(
        (4, network.initial_weights(seed=0).size)
    )
    initial_state = np.stack([weights, first_moment, second_moment])
    tokens = np.array([3, 1])
    first_moment = 0.9 * first_moment + 0.1 * gradient
    second_moment = 0.999 * second_moment + 0.001 * gradient**2
    step_size = 0.01 * math.sqrt(1 - 0.999**3) / (1 - 0.9**3)
    updated_state = np.stack(
        [
            weights - step_size * first_moment / (np.sqrt(second_moment) + 1e-7),
            first_moment,
            second_moment,
        ]
    )
    unused_mask = np.zeros(len(weights), bool)
    network.layers(unused_mask)[0][[0, 2, 4]] = True

    state, (embedding_grads, *other_grads) = initial_state.copy(), network.layers(
        gradient
    )
    Adam(network, state, learning_rate=0.01, steps=2).update(
        tokens, [embedding_grads[tokens], *other_grads]
    )
    assert np.array_equal(state, np.where(unused_mask, initial_state, updated_state))


def test_lstm_trained_on_multiple_shards_learns_word_order(spark):
    sample = random.Random(3).sample
    texts = [
        sample(["cat", "dog", "the", "a", "chased", "then"], 6) for _ in range(5000)
    ]
    rows = [(words, int(words.index("cat") < words.index("dog"))) for words in texts]
    train_df, test_df = (
        literal_table(spark, split_rows, "words array<string>, label int")
        for split_rows in (rows[:4500], rows[4500:])
    )
    model = RecurrentModel.fit(
        train_df,
        learning_rate=0.01,
        network=LstmNetwork(n_tokens=1000, width=8, units=8),
    )
    predictions = model.with_probability(test_df).toPandas()
    assert ((predictions.probability > 0.5) == predictions.label).mean() > 0.95


def test_lstm_weights_are_independent_of_input_partitioning(spark):
    rows = [
        (sample_id, [f"word{sample_id % 9}", "same"], sample_id % 2)
        for sample_id in range(900)
    ]
    train_df = literal_table(
        spark, rows, "sample_id long, words array<string>, label int"
    )
    network = LstmNetwork(n_tokens=50, width=4, units=4)
    first, second = (
        RecurrentModel.fit(train_df.repartition(n), epochs=1, network=network).weights
        for n in (1, 5)
    )
    assert np.array_equal(first, second)


@pytest.mark.parametrize(
    "query", [models.train_binary_sentiment, models.train_recurrent_sentiment]
)
def test_networks_reach_minimum_validation_auc(spark, medium_dir, query):
    predictions = query(spark, medium_dir).toPandas()
    assert predictions.probability.between(0, 1).all()
    assert (predictions.prediction == (predictions.probability > 0.5)).all()
    validation = predictions[predictions.split == "validation"]
    assert len(validation) == math.ceil(len(predictions) / 5)
    positive_scores, negative_scores = (
        validation[validation.label == label].probability.to_numpy() for label in (1, 0)
    )
    assert np.greater.outer(positive_scores, negative_scores).mean() >= 0.75


@pytest.mark.parametrize("network", training.NETWORKS)
def test_predictions_match_after_reload_and_for_duplicate_texts(
    spark, odd_dir, tmp_path, network
):
    labelled_df = read_table(spark, odd_dir, "labelled_posts")
    path = str(tmp_path / "model")
    run = training.train_network(labelled_df, path, network)
    assert sorted(row.split for row in run.metrics.collect()) == ["train", "validation"]
    reloaded_predictions = (
        training.NETWORKS[network]
        .load(spark, path)
        .with_probability(tokenize(labelled_df))
    )
    joined = run.predictions.join(
        reloaded_predictions.withColumnRenamed("probability", "reloaded"), "sample_id"
    ).toPandas()
    assert len(joined) == labelled_df.dropna(subset=["lemmatized_text"]).count()
    assert list(joined.probability) == pytest.approx(list(joined.reloaded), abs=1e-8)
    assert joined.groupby("lemmatized_text").probability.nunique().max() == 1
