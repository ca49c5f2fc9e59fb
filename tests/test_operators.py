"""Edge-case tests for operators: ties, window boundaries, hot keys and oversized lookup tables."""

import datetime
import itertools
import random
import uuid
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from moodtide.functions.lexicon import SENTIMENTS, KeywordRules
from moodtide.operators import table, trends
from moodtide.operators.authors import sentiment_transitions
from moodtide.operators.feed import with_arrival_status
from moodtide.operators.labelling import keyword_hit_audit
from moodtide.operators.report import TrendReport
from moodtide.operators.text import map_text, remove_stop_words
from moodtide.scaling.joins import (
    MAX_BROADCAST_BYTES_KEY,
    SkewAwareLookupJoin,
    fits_broadcast,
    prefilter_by_bitmap,
)
from moodtide.session import settings
from moodtide.sources.tables import literal_table
from tests.comparing import assert_matches_sql, connect
from tests.helpers import to_multiset, get_physical_plan
from tests.test_queries_against_sql import QUERIES, SQL_STATEMENTS

NO_BROADCASTS = {
    MAX_BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def april_date(day):
    return None if day is None else datetime.date(2023, 4, day)


def make_daily_posts(spark, counts_by_day):
    rows = [
        (april_date(day), "Positive", "Humor")
        for day, n_posts in counts_by_day.items()
        for _ in range(n_posts)
    ]
    return literal_table(spark, rows, "day date, sentiment string, content_type string")


@pytest.mark.parametrize(
    "name",
    [
        "lemmatize_posts",
        "label_custom_rules",
        "topic_sentiment",
        "keyword_hit_audit",
        "merge_feed_into_posts",
        "refresh_daily_sentiment",
        "stream_topic_windows",
    ],
)
def test_query_matches_sql_with_broadcast_disabled(spark, odd_dir, name):
    with settings(spark, NO_BROADCASTS):
        assert_matches_sql(
            QUERIES[name](spark, odd_dir), connect(odd_dir), SQL_STATEMENTS[name]
        )


def test_fits_broadcast_checks_bytes_not_row_count(spark):
    with settings(spark, {MAX_BROADCAST_BYTES_KEY: "1000"}):
        assert fits_broadcast(literal_table(spark, [("a",)] * 10, "word string"))
        assert not fits_broadcast(literal_table(spark, [("a" * 1000,)], "word string"))


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = prefilter_by_bitmap(spark.range(200_000), spark.range(50_000), "id")
    assert filtered_df.filter("id < 50000").count() == 50_000
    assert filtered_df.filter("id >= 50000").count() < 500


def test_skew_aware_join_balances_hot_key_across_partitions_without_losing_rows(spark):
    skewed_key = when(col("id") % 2 == 0, -1).otherwise(col("id"))
    skewed_df = spark.range(30_000, numPartitions=200).select(skewed_key.alias("key"))
    lookup_df = spark.range(-1, 20_000).select(
        col("id").alias("key"), (2 * col("id")).alias("value")
    )
    with settings(spark, NO_BROADCASTS | NO_COALESCING):
        joined_df = SkewAwareLookupJoin(skewed_df, "key").join(lookup_df, "left")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert to_multiset(joined_df) == to_multiset(
            skewed_df.join(lookup_df, "key", "left")
        )
    assert max(partition_sizes) < 1.25 * sum(partition_sizes) / 8


def test_peak_day_breaks_ties_by_earliest_date_and_ignores_null_dates(spark):
    posts = make_daily_posts(spark, {None: 9, 6: 1, 7: 1, 10: 3, 13: 1, 14: 1, 20: 3})
    assert to_multiset(trends.peak_window(posts).select("days_from_peak")) == Counter(
        {(-3,): 1, (0,): 3, (3,): 1}
    )
    top_days = [
        tuple(row) for row in trends.days_by_volume(posts).orderBy("place").take(3)
    ]
    assert top_days == [
        (None, 9, 1, False),
        (april_date(10), 3, 2, True),
        (april_date(20), 3, 3, False),
    ]


def test_report_has_totals_but_no_peak_window_when_all_dates_are_null(spark):
    assert to_multiset(
        TrendReport(make_daily_posts(spark, {None: 2})).long_table()
    ) == Counter(
        [
            ("daily_volume", None, None, 2, None),
            ("content_type", "Humor", None, 2, 100.0),
            ("total", "posts", None, 2, None),
            ("total", "days", None, 1, None),
        ]
    )


def test_percentages_round_half_up(spark):
    rows = [(None, None, "Humor")] + [(None, None, None)] * 15
    report = TrendReport(
        literal_table(spark, rows, "day date, sentiment string, content_type string")
    )
    assert to_multiset(report.content_type_share()) == Counter(
        [("Humor", 1, 6.3), (None, 15, 93.8)]
    )


def test_top_peaks_are_at_least_a_week_apart(spark):
    peaks = trends.top_peak_windows(
        make_daily_posts(spark, {3: 2, 4: 8, 10: 9, 16: 7, 17: 2, 23: 1})
    )
    assert to_multiset(peaks.select("place", "peak_day", "n_posts")) == Counter(
        [(1, april_date(10), 9), (2, april_date(3), 10), (3, april_date(17), 9)]
    )


def test_volume_spike_requires_prior_active_days_and_twice_their_mean(spark):
    spikes = trends.volume_spikes(make_daily_posts(spark, {1: 2, 2: 3, 8: 5, 20: 50}))
    assert to_multiset(spikes) == Counter([(april_date(8), 5, 2.5, "Positive")])


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_sentiment_transitions_handle_author_spanning_multiple_partitions(
    spark, batch_rows
):
    choice = random.Random(1).choice
    times = [
        datetime.datetime(2023, 4, 1, hour, tzinfo=datetime.UTC) for hour in range(3)
    ]
    rows = [
        (
            choice(["bot"] * 6 + ["a", "z"]),
            choice(times),
            choice(range(99)),
            choice(SENTIMENTS),
        )
        for _ in range(3000)
    ]
    expected = Counter(
        (prev[3], curr[3])
        for prev, curr in itertools.pairwise(sorted(rows))
        if prev[0] == curr[0]
    )
    posts = literal_table(
        spark,
        rows,
        "user_name string, posted_at timestamp, post_id long, sentiment string",
    )
    with settings(
        spark,
        {**NO_COALESCING, "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows},
    ):
        assert {
            (row[0], row[1]): row.n_pairs
            for row in sentiment_transitions(posts).collect()
        } == expected


def test_late_arrival_cutoff_is_exactly_24_hours_after_end_of_day(spark):
    cutoff = datetime.datetime(2023, 4, 10, tzinfo=datetime.UTC)
    before_cutoff = cutoff - datetime.timedelta(microseconds=1)
    rows = [
        (april_date(8), before_cutoff),
        (april_date(8), cutoff),
        (april_date(20), cutoff),
        (None, cutoff),
    ]
    status_df = with_arrival_status(
        literal_table(spark, rows, "day date, received_at timestamp")
    )
    assert [row.status for row in status_df.collect()] == [
        "on_time",
        "late",
        "on_time",
        "undated",
    ]


def test_remove_stop_words_handles_large_stop_word_list(spark, either_lookup):
    stop_words = literal_table(
        spark, [(f"W{i}",) for i in range(2000)] * 2, "word string"
    )
    posts = literal_table(
        spark, [("w1 keep W1999, w2000 w1",), ("w5",), (None,)], "text string"
    )
    filtered_df = remove_stop_words(posts, stop_words).drop("text")
    assert to_multiset(filtered_df) == Counter([("keep w2000", 3), ("", 1), (None, 0)])


def test_map_text_initializes_mapper_once_per_task_and_passes_it_nulls(spark):
    def make_mapper():
        instance_id = uuid.uuid4().hex
        return lambda text: f"{instance_id} {text}"

    posts = spark.range(100, numPartitions=2).select(
        when(col("id") > 0, col("id").cast("string")).alias("text")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        rows = map_text(posts, "text", "mapped", make_mapper).collect()
    assert len({row.mapped.split()[0] for row in rows}) == 2
    assert all(row.mapped.split()[1] == str(row.text) for row in rows)


def test_keyword_hit_audit_handles_phrases_and_keywords_shared_by_labels(spark):
    rules = {
        "mood": KeywordRules(
            {"Fine": ["not bad", "c++"], "Poor": ["bad", "c++"]}, default="Other"
        )
    }
    posts = literal_table(
        spark, [("NOT BAD",), ("not badly",), ("bad c++",), ("abc++",)], "text string"
    )
    assert to_multiset(keyword_hit_audit(posts, rules=rules)) == Counter(
        [
            ("Fine", "not bad", 2, 1, 0),
            ("Fine", "c++", 2, 1, 0),
            ("Poor", "bad", 3, 2, 3),
            ("Poor", "c++", 2, 1, 2),
        ]
    )


def test_column_selection_and_row_filters(spark):
    rows = [(1, 7, "x", "Personal"), (2, None, "\u00a0", "Humor"), (3, 8, None, None)]
    posts = literal_table(
        spark, rows, "post_id long, number int, text string, content_type string"
    )
    assert table.drop_columns(posts).columns == ["number", "text", "content_type"]
    assert [
        row.number for row in table.filter_non_null_text(posts, "number").collect()
    ] == ["7", "8"]
    assert [row.post_id for row in table.filter_non_blank(posts).collect()] == [1]
    assert [
        row.post_id for row in table.exclude_content_type(posts, "Personal").collect()
    ] == [2]
    assert [
        row.post_id for row in table.exclude_content_type(posts, "personal").collect()
    ] == [1, 2]
    assert "TakeOrdered" in get_physical_plan(table.preview(posts, 2, "post_id"))
    with pytest.raises(ValueError, match="Text, flag"):
        table.select_columns(posts, ["Text", "flag"])
