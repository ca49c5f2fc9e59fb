"""Time series queries for the volume and keyword-based sentiment of raw posts."""

from pyspark.sql import DataFrame, SparkSession

from moodtide.operators import trends
from moodtide.operators.labelling import with_sentiment
from moodtide.queries import sql
from moodtide.queries.inputs import read_daily_posts
from moodtide.sources.tables import read_table


def days_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank days by post count and flag the peak day."""
    return trends.days_by_volume(trends.with_day(read_table(spark, data_dir, "posts")))


DAYS_BY_VOLUME_SQL = f"""
WITH timed AS {sql.timed("posts")}
SELECT day, count(*) AS n_posts, row_number() OVER (ORDER BY n_posts DESC, day NULLS LAST)::INT AS place,
    coalesce(day = {sql.peak("timed")}, false) AS is_peak
FROM timed GROUP BY day"""


def peak_window_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts in the 7-day window around the peak day."""
    window_posts = trends.peak_window(
        trends.with_day(read_table(spark, data_dir, "posts"))
    )
    return window_posts.select("post_id", "day", "days_from_peak", "user_name", "text")


PEAK_WINDOW_POSTS_SQL = f"""
WITH timed AS {sql.timed("posts")}
SELECT * FROM (SELECT post_id, day, (day - {sql.peak("timed")})::INT AS days_from_peak, user_name, text FROM timed)
WHERE abs(days_from_peak) <= 3"""


def peak_window_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by sentiment in the 7-day window around the peak day."""
    return trends.peak_window_sentiment(read_daily_posts(spark, data_dir))


PEAK_WINDOW_SENTIMENT_SQL = f"""
WITH dated AS {sql.DATED_POSTS}
SELECT sentiment, count(*) AS n_posts, peak_day, peak_day - 3 AS start_day, peak_day + 3 AS end_day
FROM (SELECT *, {sql.peak("dated")} AS peak_day FROM dated)
WHERE abs(day - peak_day) <= 3 GROUP BY sentiment, peak_day"""


def daily_net_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and 7-day rolling net sentiment for every calendar day in the date range."""
    return trends.daily_net_sentiment(read_daily_posts(spark, data_dir))


DAILY_NET_SENTIMENT_SQL = sql.net_sentiment_series("posts")


def hourly_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post volume and sentiment by UTC weekday and hour."""
    return trends.hourly_sentiment_profile(
        with_sentiment(trends.with_time(read_table(spark, data_dir, "posts")))
    )


HOURLY_SENTIMENT_PROFILE_SQL = f"""
SELECT isodow(posted_at)::INT AS weekday, hour(posted_at)::INT AS hour_of_day, count(*) AS n_posts,
    avg((sentiment = 'Positive')::INT) AS positive_share, avg((sentiment = 'Negative')::INT) AS negative_share
FROM {sql.DATED_POSTS} GROUP BY ALL"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with at least twice the preceding week's average daily volume, with their top sentiment."""
    return trends.volume_spikes(read_daily_posts(spark, data_dir))


VOLUME_SPIKES_SQL = f"""
WITH cells AS (SELECT day, sentiment, count(*) AS n FROM {sql.DATED_POSTS} GROUP BY ALL),
days AS (
    SELECT day, sum(n)::BIGINT AS n_posts, first(sentiment ORDER BY n DESC, sentiment) AS top_sentiment
    FROM cells GROUP BY day)
SELECT today.day, today.n_posts, avg(earlier.n_posts) AS baseline, today.top_sentiment
FROM days today JOIN days earlier ON today.day - earlier.day BETWEEN 1 AND 7
GROUP BY ALL HAVING today.n_posts >= 2 * baseline"""


def top_peak_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five peak days with non-overlapping 7-day windows, and sentiment counts for each window."""
    return trends.top_peak_windows(read_daily_posts(spark, data_dir))


TOP_PEAK_WINDOWS_SQL = f"""
WITH RECURSIVE dated AS {sql.DATED_POSTS},
days AS (SELECT day, row_number() OVER (ORDER BY count(*) DESC, day) AS turn FROM dated GROUP BY day),
chosen(turn, peaks) AS (
    SELECT 0::BIGINT, []::DATE[]
    UNION ALL
    SELECT days.turn, if(len([peak FOR peak IN peaks IF abs(peak - day) < 7]) = 0, peaks || [day], peaks)
    FROM chosen JOIN days ON days.turn = chosen.turn + 1 WHERE len(peaks) < 5),
final AS (SELECT peaks FROM chosen ORDER BY turn DESC LIMIT 1)
SELECT place, peak_day, count(*) FILTER (day = peak_day) AS n_peak, count(*) AS n_posts, {sql.POSITIVE_NEGATIVE_COUNTS}
FROM (SELECT generate_subscripts(peaks, 1)::INT AS place, unnest(peaks) AS peak_day FROM final)
JOIN dated ON abs(day - peak_day) <= 3 GROUP BY place, peak_day"""
