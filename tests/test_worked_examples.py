"""Check queries against hand-calculated results on a small synthetic dataset."""

import datetime
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from moodtide.queries import files, labels, subjects, trends
from tests import odd_tables

SAT, SUN, MON = (datetime.date(2023, 4, day) for day in (1, 2, 10))

# Sentiment labels in row order: Positive (x3), Negative, Neutral, Negative (x2), Neutral.
POSTS = [
    (1, 4, "Sat Apr 01 10:00:00 UTC 2023", None, "bot", "love tea", "love tea"),
    (1, 0, "Sat Apr 01 10:00:00 UTC 2023", None, "bot", "love tea", "love tea"),
    (
        2,
        4,
        "Sat Apr 01 03:59:59 PDT 2023",
        None,
        "bot",
        "great TEA sale",
        "tea tea sale",
    ),
    (3, 0, "Fri Mar 31 23:30:00 EDT 2023", None, "ann", "bad tea", "bad"),
    (4, 4, "Sun Apr 02 10:00:00 GMT 2023", None, "ann", "a cup", " "),
    (5, 0, "Mon Apr 10 10:00:00 UTC 2023", None, "ann", "sad tea news", "tea bad"),
    (6, 9, "Thu Feb 30 10:00:00 UTC 2023", None, "cy", "hate tea", None),
    (7, None, None, None, None, None, "x"),
]
TABLES = {
    "posts": POSTS,
    "post_feed": [
        (1, odd_tables.START_TIME, *POSTS[1]),
        (2, odd_tables.START_TIME, *POSTS[3]),
    ],
    "topic_keywords": [("drinks", "Tea"), ("drinks", "cup"), ("unused", "zzz")],
    "label_rules": [
        (2, "shop", "Drink", ["tea"]),
        (1, "shop", "Offer", ["SALE", None]),
    ],
    "post_lines": [
        (1, "a.csv", 1, odd_tables.HEADER + "\r"),
        (2, "a.csv", 2, '4,1,Sat Apr 01 22:00:00 PDT 2023,,ann,"a, b",a'),
        (3, "a.csv", 3, "0,2,Mon Apr 10 00:00:00 UTC 2023,,,,"),
        (4, "a.csv", 4, "x,3,Sat Apr 01 00:00:00 UTC 2023,,,,"),
        (5, "b.csv", 1, odd_tables.HEADER.upper()),
        (6, "b.csv", 2, '0,4,,,,"open,'),
    ],
}
MIN_LOG_LOSS = -math.log(1 - 1e-7)

EXPECTED = {
    labels.rule_accuracy: [
        ("Negative", 3, 2, 2, 1.0, 2 / 3, 4 / 5, 4 / 6),
        ("Neutral", 0, 1, 0, 0.0, None, 0.0, 4 / 6),
        ("Positive", 3, 3, 2, 2 / 3, 2 / 3, 2 / 3, 4 / 6),
    ],
    labels.binary_metrics: [
        ("train", 6, 5 / 6, (2 * math.log(3 / 2) + math.log(3) + 3 * MIN_LOG_LOSS) / 6),
        ("validation", 2, 1 / 2, (math.log(3) + MIN_LOG_LOSS) / 2),
    ],
    labels.label_custom_rules: [
        *[(post_id, "shop", 2, "Drink") for post_id in (1, 1, 3, 5, 6)],
        *[(post_id, "shop", None, "Other") for post_id in (4, 7)],
        (2, "shop", 1, "Offer"),
    ],
    files.validate_posts: [
        ("null_text", 1, 8),
        ("blank_text", 0, 8),
        ("null_filtered_text", 1, 8),
        ("blank_filtered_text", 1, 8),
        ("unreadable_date", 2, 8),
        ("bad_target", 2, 8),
        ("repeated_id", 2, 8),
        ("conflicting_target", 2, 8),
    ],
    files.csv_file_audit: [
        ("a.csv", True, 3, 2, 0, 1, SUN, MON),
        ("b.csv", False, 1, 0, 1, 0, None, None),
    ],
    trends.daily_net_sentiment: [
        (SAT, 3, 1, 0, 2 / 4, 2 / 4),
        (SUN, 0, 0, 1, 0.0, 2 / 5),
        *[(SAT.replace(day=day), 0, 0, 0, None, 2 / 5) for day in range(3, 8)],
        (SAT.replace(day=8), 0, 0, 0, None, 0.0),
        (SAT.replace(day=9), 0, 0, 0, None, None),
        (MON, 0, 1, 0, -1.0, -1.0),
    ],
    trends.hourly_sentiment_profile: [
        (6, 10, 3, 1.0, 0.0),
        (6, 3, 1, 0.0, 1.0),
        (7, 10, 1, 0.0, 0.0),
        (1, 10, 1, 0.0, 1.0),
    ],
    subjects.topic_peak_shift: [
        ("drinks", "during", SAT, 5, 2 / 5),
        ("drinks", "after", SAT, 1, -1.0),
    ],
    subjects.peak_window_terms: [(1, "love", 2, 0, 2 / 5), (2, "sale", 1, 0, 1 / 5)],
    subjects.author_sentiment_profile: [
        ("bot", 3, 3, 0, 1, "General"),
        ("ann", 3, 0, 2, 3, "General"),
        ("cy", 1, 0, 1, 0, "General"),
    ],
    subjects.author_balanced_sentiment: [
        (SAT, 2, 2 / 4, 0.0, 3 / 4),
        (SUN, 1, 0.0, 0.0, 1.0),
        (MON, 1, -1.0, -1.0, 1.0),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        pq.write_table(
            odd_tables.to_arrow_table(name, rows), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


def assert_rows_equal(actual_df, expected):
    def round_floats(row):
        return tuple(
            round(value, 10) if isinstance(value, float) else value for value in row
        )

    assert Counter(map(round_floats, actual_df.collect())) == Counter(
        map(round_floats, expected)
    )


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_calculated_result(spark, data_dir, query):
    assert_rows_equal(query(spark, data_dir), EXPECTED[query])


def test_keyword_report_deduplicates_keywords_and_includes_total_row(spark, data_dir):
    expected = [
        ("TEA", 6, 3, 3, 0, 3, 0.0, 0.0, SAT),
        ("sa", 2, 1, 1, 0, 2, 0.0, 0.0, SAT),
        ("hate", 1, 0, 1, 0, 1, -1.0, 1 / 7, None),
        ("cup", 1, 0, 0, 1, 1, 0.0, 0.0, SUN),
        ("c++", 0, 0, 0, 0, 0, None, 0.0, None),
        (None, 7, 3, 3, 1, 3, 0.0, 0.0, SAT),
    ]
    assert_rows_equal(
        subjects.keyword_report(
            spark, data_dir, ("TEA", "sa", "hate", "cup", "c++", "cup")
        ),
        expected,
    )
