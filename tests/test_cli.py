"""End-to-end CLI tests, from a supplier's CSV file to a report, a model and a stored table."""

import pytest

from moodtide.cli import main
from moodtide.plans import storage
from moodtide.queries import sql
from moodtide.queries.live import STREAM_DAILY_SENTIMENT_SQL
from moodtide.queries.storage import (
    MERGE_FEED_INTO_POSTS_SQL,
    REFRESH_DAILY_SENTIMENT_SQL,
)
from moodtide.sources.tables import table_path
from moodtide.streaming.aggregates import DailySentiment
from tests import odd_tables
from tests.comparing import assert_matches_sql, connect


def run(*arguments):
    main([str(argument) for argument in arguments])


def test_supplier_csv_to_report_and_scores_end_to_end(spark, odd_dir, tmp_path):
    # Synthetic posts in the supplier's CSV format.
    texts = ["love cats", "hated rain", "plain day"]
    lines = [
        f"0,{i},{odd_tables.date_text(i % 2)},none,ann,x,{texts[i % 3]}"
        for i in range(61)
    ]
    (tmp_path / "posts.csv").write_text("\n".join([odd_tables.HEADER, *lines]))
    dictionary_args = ["--dictionary", table_path(odd_dir, "lemma_forms")]

    run("enrich", tmp_path / "posts.csv", tmp_path / "labelled", *dictionary_args)
    run("publish", tmp_path / "labelled", tmp_path / "published", "--single-file")
    run(
        "report",
        tmp_path / "published",
        "--half-width",
        0,
        "--save",
        tmp_path / "report",
    )
    window_sentiment = spark.read.parquet(str(tmp_path / "report")).filter(
        "section = 'window_sentiment'"
    )
    assert {row.category: row.n for row in window_sentiment.collect()} == {
        "Positive": 11,
        "Negative": 10,
        "Neutral": 10,
    }

    run("train", tmp_path / "published", tmp_path / "model", "--preview")
    request_texts = ["Love CATS!", "hated rain", " "]
    run(
        "score",
        tmp_path / "model",
        *dictionary_args,
        "--save",
        tmp_path / "scores",
        "--text",
        *request_texts,
    )
    scores = spark.read.parquet(str(tmp_path / "scores")).orderBy("request_id")
    assert [row.predicted_sentiment for row in scores.collect()] == [
        "Positive",
        "Negative",
        None,
    ]


def test_refresh_counts_reflects_merged_feed(spark, odd_dir, tmp_path):
    run("store", table_path(odd_dir, "posts"), tmp_path / "posts")
    run("refresh-counts", tmp_path / "posts", tmp_path / "counts")
    run("merge-feed", table_path(odd_dir, "post_feed"), tmp_path / "posts")
    run("refresh-counts", tmp_path / "posts", tmp_path / "counts")
    expected_sql = f"SELECT day, sentiment, n_after AS n_posts FROM ({REFRESH_DAILY_SENTIMENT_SQL}) WHERE n_after > 0"
    assert_matches_sql(
        storage.daily_counts_table(spark, str(tmp_path / "counts")).read(),
        connect(odd_dir),
        expected_sql,
    )


def test_labelled_table_stays_consistent_after_relabel_and_merge(
    spark, odd_dir, tmp_path
):
    dictionary_args = ["--dictionary", table_path(odd_dir, "lemma_forms")]
    run("enrich", table_path(odd_dir, "posts"), tmp_path / "labelled", *dictionary_args)
    run("store", tmp_path / "labelled", tmp_path / "posts")
    run("relabel", tmp_path / "posts")
    run(
        "merge-feed",
        table_path(odd_dir, "post_feed"),
        tmp_path / "posts",
        *dictionary_args,
        "--whole-words",
    )
    expected_sql = f"""
    SELECT * EXCLUDE (origin), {sql.sentiment("lemmatized_text", whole_words=True)} AS sentiment,
        {sql.content_type("lemmatized_text", whole_words=True)} AS content_type
    FROM {sql.with_lemmas(f"({MERGE_FEED_INTO_POSTS_SQL})", "filtered_text")}"""
    assert_matches_sql(
        storage.posts_table(spark, str(tmp_path / "posts")).read(),
        connect(odd_dir),
        expected_sql,
    )


def test_streaming_job_processes_input_directory(spark, odd_dir, tmp_path):
    spark.read.parquet(table_path(odd_dir, "post_feed")).write.parquet(
        str(tmp_path / "inbox")
    )
    run("live", "daily-sentiment", tmp_path / "inbox", tmp_path / "job")
    counts = DailySentiment(spark, str(tmp_path / "job")).result()
    assert_matches_sql(counts, connect(odd_dir), STREAM_DAILY_SENTIMENT_SQL)


def test_keyword_search_reports_sentiment_distribution_and_trend(spark, tmp_path):
    # Synthetic posts.
    posts = [(0, "love Tea"), (0, "bad tea"), (2, "great milk"), (1, "sad day")]
    lines = [
        f"0,1,{odd_tables.date_text(day)},none,ann,{text},x" for day, text in posts
    ]
    (tmp_path / "posts.csv").write_text("\n".join([odd_tables.HEADER, *lines]))
    for command in ("search-report", "search-trend"):
        run(
            command, tmp_path / "posts.csv", "tea", "milk", "--save", tmp_path / command
        )
    report, trend = (
        spark.read.parquet(f"{tmp_path}/search-{name}").collect()
        for name in ("report", "trend")
    )
    assert {row[:4] for row in report} == {
        ("tea", 2, 1, 1),
        ("milk", 1, 1, 0),
        (None, 3, 2, 1),
    }
    assert [row.net for row in sorted(trend)] == [0, None, 1]


def test_query_command_prints_results(spark, odd_dir, capsys):
    run("query", "peak_window_sentiment", odd_dir)
    assert "2023-04-03" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["query", "nothing", "x"], "There is no query nothing"),
        (["enrich", "a", "b"], "needs --dictionary"),
        (["report", "nowhere"], "Path does not exist"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, message):
    with pytest.raises(SystemExit):
        run(*arguments)
    assert message in capsys.readouterr().err
