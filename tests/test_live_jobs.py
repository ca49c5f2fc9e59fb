"""Tests that streaming jobs match batch results despite out-of-order input and restarts."""

import datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from moodtide.queries import live, sql
from moodtide.queries.files import PARSED_LINES_SQL
from moodtide.queries.inputs import read_lemmatizer, read_topics
from moodtide.scaling.joins import MAX_BROADCAST_BYTES_KEY
from moodtide.session import settings
from moodtide.sources.lines import read_lines_stream
from moodtide.sources.schemas import FEED_COLUMNS, build_schema
from moodtide.sources.tables import literal_table, read_table, table_path
from moodtide.streaming.aggregates import (
    DailySentiment,
    LatestPosts,
    PeakWindow,
    TopicWindows,
)
from moodtide.streaming.feeds import as_stream, read_parquet_stream
from moodtide.streaming.rows import IngestCsvFiles, EnrichFeed, LateArrivals
from tests import odd_tables
from tests.comparing import assert_matches_sql, connect

FEED_JOBS = {
    EnrichFeed: ([read_lemmatizer], live.STREAM_ENRICH_POSTS_SQL),
    LateArrivals: ([], live.STREAM_LATE_ARRIVALS_SQL),
    LatestPosts: ([], live.STREAM_LATEST_POSTS_SQL),
    DailySentiment: ([], live.STREAM_DAILY_SENTIMENT_SQL),
    PeakWindow: ([], live.STREAM_PEAK_WINDOW_SQL),
    TopicWindows: ([read_topics], live.STREAM_TOPIC_WINDOWS_SQL),
}


@pytest.fixture
def newest_first(spark, odd_dir, tmp_path):
    """Stream the feed in three micro-batches, ordered by `received_at` descending."""
    deliveries = pq.read_table(table_path(odd_dir, "post_feed")).sort_by(
        [("received_at", "descending")]
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for start in range(0, deliveries.num_rows, 40):
        pq.write_table(deliveries.slice(start, 40), input_dir / f"{start}.parquet")
    return read_parquet_stream(
        spark, str(input_dir), build_schema(FEED_COLUMNS), files_per_batch=1
    )


def fail_before_second_batch_commit(job, stream):
    """Fail the job after it writes the second micro-batch but before Spark commits it to the checkpoint."""
    original_store = job.store

    def store_then_fail(batch, batch_id):
        original_store(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped by the test")

    with mock.patch.object(job, "store", store_then_fail), pytest.raises(
        StreamingQueryException, match="by the test"
    ):
        job.catch_up(stream)


def assert_result_matches_sql(result_df, data_dir, expected_sql):
    connection = connect(data_dir)
    assert_matches_sql(
        result_df.select(connection.sql(expected_sql).columns), connection, expected_sql
    )


@pytest.mark.parametrize("job_type", FEED_JOBS)
def test_batch_replay_is_idempotent(spark, odd_dir, tmp_path, newest_first, job_type):
    readers, expected_sql = FEED_JOBS[job_type]
    job_args = [
        spark,
        str(tmp_path / "job"),
        *[read(spark, odd_dir) for read in readers],
    ]
    fail_before_second_batch_commit(job_type(*job_args), newest_first)
    assert_result_matches_sql(
        job_type(*job_args).catch_up(newest_first), odd_dir, expected_sql
    )


def test_recovers_from_failure_between_table_writes_in_one_batch(
    spark, odd_dir, tmp_path, newest_first
):
    job_dir = str(tmp_path / "job")
    with mock.patch(
        "moodtide.streaming.aggregates.around_peak",
        side_effect=RuntimeError("stopped by the test"),
    ):
        with pytest.raises(StreamingQueryException, match="by the test"):
            PeakWindow(spark, job_dir).catch_up(newest_first)
    assert_result_matches_sql(
        PeakWindow(spark, job_dir).catch_up(newest_first),
        odd_dir,
        live.STREAM_PEAK_WINDOW_SQL,
    )


def test_peak_window_applies_edits_per_batch_using_native_aggregation(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job = PeakWindow(spark, str(tmp_path / "job"))
    march = datetime.date(2023, 3, 1)
    april = datetime.date(2023, 4, 8)

    def process_batch(*deliveries):
        rows = [
            (
                delivery_id,
                datetime.datetime(2023, 5, 1),
                post_id,
                day and f"{day:%a %b %d} 12:00:00 UTC 2023",
                text,
            )
            for delivery_id, post_id, day, text in deliveries
        ]
        schema = "delivery_id long, received_at timestamp, post_id long, date_text string, text string"
        feed = literal_table(spark, rows, schema)
        feed.write.parquet(input_dir, mode="append")
        query = job.start(read_parquet_stream(spark, input_dir, feed.schema), n_tasks=2)
        query.awaitTermination()
        assert [state.operatorName for state in query.lastProgress.stateOperators] == [
            "stateStoreSave"
        ]
        return sorted(
            job.result().select("day", "sentiment", "n_posts", "peak_day").collect()
        )

    # Synthetic posts.
    first = process_batch(
        (1, 1, april, "hate"),
        (5, 1, march, "love"),
        (6, 2, march, "love"),
        (7, 3, None, "love"),
    )
    assert first == [(march, "Positive", 2, march)]
    second = process_batch(
        (2, 1, april, "hate"),
        (8, 2, april, "love"),
        (9, 2, april, "hate"),
        (10, 3, april, "love"),
    )
    assert second == [(april, "Negative", 1, april), (april, "Positive", 1, april)]
    third = process_batch((5, 1, march, "love"), (11, 3, None, "love"))
    assert third == [(march, "Positive", 1, march)]


@pytest.mark.parametrize("limits", [("0", "1000000"), ("1000000", "0")])
def test_topic_windows_resume_after_keywords_cross_broadcast_threshold(
    spark, odd_dir, tmp_path, newest_first, limits
):
    def create_job(limit):
        with settings(spark, {MAX_BROADCAST_BYTES_KEY: limit}):
            return TopicWindows(
                spark, str(tmp_path / "job"), read_topics(spark, odd_dir)
            )

    fail_before_second_batch_commit(create_job(limits[0]), newest_first)
    assert_result_matches_sql(
        create_job(limits[1]).catch_up(newest_first),
        odd_dir,
        live.STREAM_TOPIC_WINDOWS_SQL,
    )


@pytest.mark.parametrize("job_type", [DailySentiment, PeakWindow, LatestPosts])
def test_batches_do_not_list_old_versions_or_scan_stored_posts(
    spark, tmp_path, newest_first, job_type
):
    original_parquet = DataFrameReader.parquet
    with mock.patch("moodtide.sources.files.list_names") as mock_list_names:
        with mock.patch.object(
            DataFrameReader, "parquet", autospec=True, side_effect=original_parquet
        ) as mock_parquet:
            job_type(spark, str(tmp_path / "job")).start(
                newest_first
            ).awaitTermination()
    assert not mock_list_names.called
    assert all("/job/counts/" in call.args[1] for call in mock_parquet.call_args_list)


def test_files_arriving_before_and_after_failure_are_ingested_exactly_once(
    spark, odd_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()

    def write_input_files(names):
        for name in names:
            (input_dir / name).write_bytes(
                "".join(f"{line}\n" for line in odd_tables.FILES[name]).encode()
            )

    stream = read_lines_stream(spark, str(input_dir), files_per_batch=2)
    names = list(odd_tables.FILES)
    write_input_files(names[:3])
    fail_before_second_batch_commit(IngestCsvFiles(spark, job_dir), stream)
    write_input_files(names[3:])
    job = IngestCsvFiles(spark, job_dir)
    valid_sql = f"""
    SELECT file_name, post_id, text, {sql.sentiment()} AS sentiment FROM {PARSED_LINES_SQL} WHERE status = 'ok'"""
    assert_result_matches_sql(job.catch_up(stream), odd_dir, valid_sql)
    quarantined_sql = f"""
    SELECT file_name, line_no::BIGINT AS line_no, line, status
    FROM {PARSED_LINES_SQL} JOIN post_lines USING (line_id, file_name) WHERE status <> 'ok'"""
    assert_result_matches_sql(job.quarantine(), odd_dir, quarantined_sql)


def test_as_stream_replays_feed_in_multiple_batches(spark, odd_dir, tmp_path):
    query = LateArrivals(spark, str(tmp_path)).start(
        as_stream(read_table(spark, odd_dir, "post_feed"))
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [40, 40, 40]
