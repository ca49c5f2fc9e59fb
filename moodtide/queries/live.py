"""Queries that replay the recorded feed or requests through streaming jobs in batches and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from moodtide.queries import sql
from moodtide.queries.inputs import read_lemmatizer, read_topics, save_sentiment_model
from moodtide.scaling.workspace import new_scratch_path
from moodtide.sources.tables import read_table
from moodtide.streaming.aggregates import (
    DailySentiment,
    LatestPosts,
    PeakWindow,
    TopicWindows,
)
from moodtide.streaming.rows import EnrichFeed, LateArrivals, ScoreRequests


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_feed")


def stream_enrich_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize and label each feed delivery as it arrives."""
    job = EnrichFeed(
        spark, new_scratch_path(spark, "live"), read_lemmatizer(spark, data_dir)
    )
    labelled_posts = job.replay(_read_feed(spark, data_dir))
    return labelled_posts.select(
        "delivery_id", "post_id", "lemmatized_text", "sentiment", "content_type"
    )


STREAM_ENRICH_POSTS_SQL = f"""
SELECT delivery_id, post_id, lemmatized_text, sentiment, content_type FROM {sql.with_lemmas_and_labels("post_feed")}"""


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed deliveries and distinct posts per day and sentiment."""
    return DailySentiment(spark, new_scratch_path(spark, "live")).replay(
        _read_feed(spark, data_dir)
    )


STREAM_DAILY_SENTIMENT_SQL = f"""
SELECT day, sentiment, count(*) AS n_deliveries, count(DISTINCT post_id) AS n_posts
FROM {sql.labelled("post_feed")} WHERE day IS NOT NULL GROUP BY day, sentiment"""


def stream_topic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per topic over 24-hour sliding windows with a six-hour slide interval."""
    job = TopicWindows(
        spark, new_scratch_path(spark, "live"), read_topics(spark, data_dir)
    )
    return job.replay(_read_feed(spark, data_dir))


STREAM_TOPIC_WINDOWS_SQL = f"""
SELECT topic, make_timestamp(slot::BIGINT * 21600000000) AS window_start, count(*) AS n_deliveries,
    {sql.POSITIVE_NEGATIVE_COUNTS}
FROM (SELECT *, floor(epoch(received_at) / 21600) - unnest([0, 1, 2, 3]) AS slot FROM {sql.with_topic("post_feed")})
GROUP BY topic, slot"""


def stream_latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version and sentiment of each post in the stream."""
    latest_posts = LatestPosts(spark, new_scratch_path(spark, "live")).replay(
        _read_feed(spark, data_dir)
    )
    return latest_posts.select(
        "post_id", "delivery_id", "received_at", "text", "sentiment", "n_deliveries"
    )


STREAM_LATEST_POSTS_SQL = f"""
SELECT post_id, delivery_id, make_timestamp(epoch_us(received_at)) AS received_at, text, {sql.sentiment()} AS sentiment,
    n_deliveries
FROM {sql.LATEST_DELIVERIES}"""


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per day by arrival status: on time, late (routed to backfill) or undated."""
    return LateArrivals(spark, new_scratch_path(spark, "live")).replay(
        _read_feed(spark, data_dir)
    )


STREAM_LATE_ARRIVALS_SQL = f"""
SELECT day, CASE WHEN day IS NULL THEN 'undated' WHEN epoch(received_at) >= epoch(day + 2) THEN 'late'
    ELSE 'on_time' END AS status, count(*) AS n_deliveries
FROM {sql.timed("post_feed")} GROUP BY ALL"""


def stream_peak_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's daily sentiment counts for the week centred on the peak day."""
    return PeakWindow(spark, new_scratch_path(spark, "live")).replay(
        _read_feed(spark, data_dir)
    )


STREAM_PEAK_WINDOW_SQL = f"""
WITH current AS {sql.labelled(sql.LATEST_DELIVERIES)}
SELECT day, sentiment, count(*) AS n_posts, peak_day FROM (SELECT *, {sql.peak("current")} AS peak_day FROM current)
WHERE abs(day - peak_day) <= 3 GROUP BY ALL"""


def stream_score_requests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score each request as it arrives, training a model first if ``model_path`` is not given."""
    model_path = model_path or save_sentiment_model(spark, data_dir)
    job = ScoreRequests(
        spark,
        new_scratch_path(spark, "live"),
        model_path,
        read_lemmatizer(spark, data_dir),
    )
    scored = job.replay(read_table(spark, data_dir, "score_requests"))
    return scored.select("request_id", "submitted_at", "status", "predicted_sentiment")
