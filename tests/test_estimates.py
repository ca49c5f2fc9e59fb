"""Tests that approximate aggregates match exact results within their error bounds."""

import datetime
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    floor,
    format_string,
    length,
    lit,
    split,
    sqrt,
)

from moodtide.operators.estimates import (
    build_author_sketches,
    frequent_terms,
    reach_between,
)
from moodtide.queries import estimates, sql
from tests.comparing import connect


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_close(estimated_df, exact_rows):
    exact_counts = {row[:2]: row[2:] for row in exact_rows}
    rows = estimated_df.collect()
    assert {row[:2]: row[2] for row in rows} == {
        key: n_posts for key, (n_posts, _) in exact_counts.items()
    }
    for row in rows:
        assert row[3] == pytest.approx(exact_counts[row[:2]][1], rel=0.03)


def test_daily_authors(spark, data_dir):
    exact_sql = f"SELECT day, sentiment, count(*), count(DISTINCT user_name) FROM {sql.DATED_POSTS} GROUP BY ALL"
    assert_counts_close(
        estimates.approx_daily_authors(spark, data_dir),
        connect(data_dir).sql(exact_sql).fetchall(),
    )


def test_weekly_topic_reach(spark, data_dir):
    exact_sql = f"""
    WITH used AS (SELECT * FROM {sql.with_topic("posts")} WHERE day IS NOT NULL AND user_name IS NOT NULL)
    SELECT topic, day, count(*), (
        SELECT count(DISTINCT user_name) FROM used WHERE topic = today.topic AND today.day - day BETWEEN 0 AND 6)
    FROM used today GROUP BY topic, day"""
    assert_counts_close(
        estimates.approx_topic_reach(spark, data_dir),
        connect(data_dir).sql(exact_sql).fetchall(),
    )


def test_high_cardinality_author_sketches_stay_small_and_merge_without_double_counting(
    spark,
):
    start_date = datetime.date(2023, 4, 1)
    offset = explode(lit([0, 1, 2])).alias("offset")
    posts = spark.range(100_000).select("id", offset, lit("t").alias("topic"))
    user_name = (col("id") + 50_000 * col("offset")).cast("string")
    columns = {"day": date_add(lit(start_date), "offset"), "user_name": user_name}
    sketches = build_author_sketches(posts.withColumns(columns), ["topic", "day"])
    assert sketches.agg(F.max(length("authors"))).first()[0] < 17_000
    reach = reach_between(
        sketches, start_date, start_date + datetime.timedelta(days=1)
    ).first()
    assert (reach.n_posts, reach.approx_authors) == (
        200_000,
        pytest.approx(150_000, rel=0.03),
    )


def assert_frequent_terms(estimated_df, exact_counts):
    rows = estimated_df.collect()
    total = sum(exact_counts.values())
    assert {term for term, count in exact_counts.items() if count >= total / 1000} <= {
        row.term for row in rows
    }
    for term, approx_count, total_count in rows:
        assert total_count == total
        assert (
            abs(approx_count - exact_counts[term]) <= total / 2000 <= exact_counts[term]
        )


def test_frequent_terms(spark, data_dir):
    exact_sql = f"SELECT term, count(*) FROM (SELECT unnest({sql.terms('filtered_text')}) AS term FROM posts) GROUP BY term"
    assert_frequent_terms(
        estimates.approx_frequent_terms(spark, data_dir),
        dict(connect(data_dir).sql(exact_sql).fetchall()),
    )


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    text = format_string("hot rare%d graded%d", "id", floor(sqrt("id")))
    posts = spark.range(300_000, numPartitions=4).select(text.alias("filtered_text"))
    exact_counts = (
        posts.select(explode(split("filtered_text", " ")))
        .groupBy("col")
        .count()
        .toArrow()
        .to_pydict()
    )
    assert_frequent_terms(frequent_terms(posts), dict(zip(*exact_counts.values())))


def test_length_quantiles(spark, data_dir):
    exact_sql = f"SELECT {sql.SENTIMENT_CODE}, list_sort(list(len(words))) FROM {sql.TOKENIZED} GROUP BY ALL"
    expected = {
        (
            label,
            percentile,
            len(lengths),
            lengths[math.ceil(len(lengths) * percentile / 100) - 1],
        )
        for label, lengths in connect(data_dir).sql(exact_sql).fetchall()
        for percentile in (25, 50, 90, 99)
    }
    assert {
        tuple(row)
        for row in estimates.approx_length_quantiles(spark, data_dir).collect()
    } == expected


def test_sampled_shares_are_deterministic_and_close_to_exact_shares(spark, data_dir):
    exact_sql = f"SELECT sentiment, count(*) FROM {sql.with_lemmas_and_labels('posts')} GROUP BY sentiment"
    exact_counts = dict(connect(data_dir).sql(exact_sql).fetchall())
    rows = estimates.sampled_sentiment_share(spark, data_dir).collect()
    assert rows == estimates.sampled_sentiment_share(spark, data_dir).collect()
    assert [row.sentiment for row in rows] == ["Negative", "Neutral", "Positive"]
    n_posts = sum(exact_counts.values())
    sample_size = sum(row.n_sampled for row in rows)
    assert abs(sample_size - n_posts / 10) <= 1.2 * math.sqrt(n_posts) + 1
    for sentiment, _, share, margin in rows:
        if sample_size == 0:
            assert share is None and margin is None
        else:
            assert abs(share - exact_counts[sentiment] / n_posts) <= 2 / math.sqrt(
                sample_size
            )
            assert margin == pytest.approx(
                1.96 * math.sqrt(share * (1 - share) / sample_size)
            )
