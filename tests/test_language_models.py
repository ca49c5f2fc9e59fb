"""Tests for lexicon expansion, sentiment term weights and topic modelling."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from moodtide.functions.lexicon import SENTIMENT_RULES
from moodtide.ml.topic_model import assign_topics, describe_topics, fit_topics
from moodtide.queries import models, sql, subjects
from moodtide.sources.tables import literal_table, read_table
from tests.comparing import connect


def test_lexicon_expansion_matches_reference_label_propagation(
    spark, odd_dir, either_lookup
):
    statement = f"SELECT list_distinct({sql.terms('filtered_text')}) FROM posts"
    posts = [terms for (terms,) in connect(odd_dir).sql(statement).fetchall() if terms]
    seeds = {
        word: float(label == "Positive")
        for label, words in SENTIMENT_RULES.keywords.items()
        for word in words
    }
    scores = {term: seeds.get(term, 0.5) for terms in posts for term in terms}
    for _ in range(10):
        post_scores_by_term = defaultdict(list)
        for terms in posts:
            for term in terms:
                post_scores_by_term[term].append(
                    fmean(scores[other] for other in terms)
                )
        scores = {
            term: seeds.get(term, fmean(values))
            for term, values in post_scores_by_term.items()
        }

    expected = [
        (
            term,
            len(post_scores_by_term[term]),
            term in seeds,
            pytest.approx(scores[term]),
        )
        for term in sorted(scores)
    ]
    assert (
        sorted(map(tuple, models.expand_lexicon(spark, odd_dir).collect())) == expected
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_term_weights_minimize_regularized_logistic_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    statement = f"""
    SELECT CASE sentiment WHEN 'Positive' THEN 1 ELSE -1 END, list_distinct({sql.terms("lemmatized_text")})
    FROM labelled_posts WHERE lemmatized_text IS NOT NULL AND sentiment IN ('Positive', 'Negative')"""
    posts = connect(data_dir).sql(statement).fetchall()
    rows = models.sentiment_term_weights(spark, data_dir).collect()
    assert {row.term: row.n_posts for row in rows} == Counter(
        term for _, terms in posts for term in terms
    )

    weights = {row.term: row.weight for row in rows}
    gradients = {term: 0.01 * weight for term, weight in weights.items()}
    for sign, terms in posts:
        scaled_residual = (
            sign
            / (1 + math.exp(sign * sum(weights[term] for term in terms)))
            / len(posts)
        )
        for term in terms:
            gradients[term] -= scaled_residual
    assert all(abs(gradient) <= 1e-5 for gradient in gradients.values())


@pytest.mark.parametrize("n_partitions", [1, 11])
def test_recovers_synthetic_topics_and_their_sentiment(spark, n_partitions):
    topic_words = {
        "Positive": "goal match coach team league keeper".split(),
        "Negative": "rain storm wind fog hail frost".split(),
    }
    sample = random.Random(5).sample
    rows = [
        ("the " + " ".join(sample(words, 4)), sentiment)
        for _ in range(600)
        for sentiment, words in topic_words.items()
    ]
    posts = literal_table(
        spark, rows, "filtered_text string, sentiment string"
    ).repartition(n_partitions)
    assignments = assign_topics(
        posts, literal_table(spark, [("The",)], "word string"), n_topics=2
    )
    actual = {
        row.net: (sorted(row.top_terms), row.n_posts)
        for row in describe_topics(assignments).collect()
    }
    assert actual == {
        1.0: (sorted(topic_words["Positive"]), 600),
        -1.0: (sorted(topic_words["Negative"]), 600),
    }


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_discovered_topics_account_for_every_post(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    topics = subjects.discover_topics(spark, data_dir).collect()
    assert (
        sum(topic.n_posts for topic in topics)
        == read_table(spark, data_dir, "posts").count()
    )
    assert all(bool(topic.top_terms) == (topic.topic > 0) for topic in topics)


def test_fit_topics_uses_every_post_regardless_of_partitioning(spark):
    def fit_with_partitions(n_partitions):
        posts = spark.range(500, numPartitions=n_partitions)
        return fit_topics(
            posts.select(array("id", 500 + col("id") % 7).alias("buckets")), 3, 507
        )

    counts = fit_with_partitions(1)
    assert list(counts[:, :500].sum(axis=0)) == pytest.approx([1] * 500, abs=1e-4)
    assert np.array_equal(counts, fit_with_partitions(5))
