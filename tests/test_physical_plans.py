"""Tests for the physical plan properties that determine query cost on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from moodtide.ml.term_graph import TermGraph
from moodtide.scaling.joins import MAX_BROADCAST_BYTES_KEY, ROW_ID
from moodtide.session import settings
from moodtide.sources.tables import read_table
from tests.helpers import to_multiset, get_physical_plan
from tests.test_queries_against_sql import QUERIES

JVM_ONLY_QUERIES = [
    "clean_text",
    "remove_stop_words",
    "parse_post_dates",
    "label_sentiment",
    "label_content_type",
    "label_whole_words",
    "filter_keywords",
    "tfidf_features",
    "random_split",
    "exact_split",
]
SINGLE_ARROW_STEP_QUERIES = [
    "lemmatize_posts",
    "token_sequences",
    "post_embeddings",
    "map_text_function",
]


@pytest.mark.parametrize("name", JVM_ONLY_QUERIES + SINGLE_ARROW_STEP_QUERIES)
def test_row_level_queries_do_not_shuffle(spark, small_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == (name in SINGLE_ARROW_STEP_QUERIES)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("days_by_volume", "date_text"),
        ("daily_net_sentiment", "date_text text"),
        ("top_peak_windows", "date_text text"),
        ("topic_sentiment", "text"),
        ("topic_peak_shift", "date_text text"),
        ("keyword_hit_audit", "text"),
        ("rule_accuracy", "target text"),
        ("approx_frequent_terms", "filtered_text"),
        ("author_sentiment_profile", "date_text user_name text"),
        ("author_sentiment_changes", "post_id date_text user_name text"),
    ],
)
def test_reports_scan_once_prune_columns_and_aggregate_before_shuffle(
    spark, small_dir, name, columns
):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert "partial_" in plan.rsplit("Exchange", 1)[1].splitlines()[1]
    assert not re.search("Cartesian|NestedLoop", plan)


def test_top_terms_by_sentiment_applies_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(QUERIES["top_terms_by_sentiment"](spark, small_dir)),
    )


def test_author_timelines_are_not_reshuffled_after_sorting(spark, small_dir):
    plan = get_physical_plan(QUERIES["author_sentiment_changes"](spark, small_dir))
    assert re.findall(r"Exchange (\w+)", plan) == [
        "SinglePartition",
        "rangepartitioning",
        "hashpartitioning",
    ]


def test_frequent_term_edges_are_not_shuffled_when_vocabulary_exceeds_broadcast_limit(
    spark, small_dir
):
    def run_exchange():
        with TermGraph.of(
            read_table(spark, small_dir, "posts"), "filtered_text"
        ) as graph:
            state = graph.vocabulary.withColumn("letters", length("term"))
            df = graph.exchange(
                state, "letters", F.sum("letters"), {"heard": col("post")}
            ).select("term", "heard")
            return (
                to_multiset(df),
                get_physical_plan(df).partition("\n+- == Initial Plan ==")[0],
            )

    with settings(spark, {MAX_BROADCAST_BYTES_KEY: "10000"}):
        sums, plan = run_exchange()
    assert sums == run_exchange()[0]
    assert "Union" in plan
    assert not re.search(
        rf"Exchange hashpartitioning\({ROW_ID}.*ENSURE_REQUIREMENTS", plan
    )


def test_label_filters_are_pushed_down_to_scan(spark, small_dir):
    assert re.search(
        r"PushedFilters: \[.*In\(sentiment",
        get_physical_plan(QUERIES["filter_labelled_posts"](spark, small_dir)),
    )
