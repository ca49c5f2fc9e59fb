"""Trend dashboard queries over the labelled dataset: individual charts and the combined report."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from moodtide.functions.dates import post_day
from moodtide.functions.lexicon import NEGATIVE, PERSONAL, POSITIVE
from moodtide.operators.report import TrendReport
from moodtide.operators.table import (
    exclude_content_type,
    filter_date_range,
    filter_sentiment,
    select_columns,
)
from moodtide.operators.trends import with_day
from moodtide.plans import reporting, workflows
from moodtide.queries import sql
from moodtide.queries.inputs import export_csv
from moodtide.scaling.workspace import new_scratch_path
from moodtide.sources.tables import read_table, table_path


def _build_report(spark: SparkSession, data_dir: str, *columns: str) -> TrendReport:
    labelled_posts = read_table(spark, data_dir, "labelled_posts")
    return TrendReport(
        labelled_posts.withColumn("day", post_day(labelled_posts["date_text"])).select(
            *columns
        )
    )


def _build_report_ctes(table: str) -> str:
    return f"WITH timed AS {sql.timed(table)}, week AS (SELECT * FROM timed WHERE abs(day - {sql.peak('timed')}) <= 3)"


_LABELLED_POSTS_CTES = _build_report_ctes("labelled_posts")


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per day for the volume chart, grouping undated posts under a null day."""
    return _build_report(spark, data_dir, "day").daily_volume()


DAILY_COUNTS_SQL = (
    f"{_LABELLED_POSTS_CTES} SELECT day, count(*) AS n_posts FROM timed GROUP BY day"
)


def peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day with the most posts, ignoring undated posts."""
    return _build_report(spark, data_dir, "day").peak()


PEAK_DAY_SQL = f"""{_LABELLED_POSTS_CTES}
SELECT day, count(*) AS n_posts FROM timed WHERE day = {sql.peak("timed")} GROUP BY day"""


def totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard totals: the number of distinct days (including null) and of posts."""
    return _build_report(spark, data_dir, "day").totals()


TOTALS_SQL = f"{_LABELLED_POSTS_CTES} SELECT count(DISTINCT [day]) AS n_days, count(*) AS n_posts FROM timed"


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per stored sentiment in the week centred on the peak day, for the bar chart."""
    return _build_report(spark, data_dir, "day", "sentiment").sentiment_distribution()


SENTIMENT_DISTRIBUTION_SQL = f"{_LABELLED_POSTS_CTES} SELECT sentiment, count(*) AS n_posts FROM week GROUP BY sentiment"


def sentiment_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative posts per day in the week centred on the peak day."""
    return _build_report(spark, data_dir, "day", "sentiment").sentiment_trend()


SENTIMENT_DAILY_TREND_SQL = f"""{_LABELLED_POSTS_CTES}
SELECT sentiment, day, count(*) AS n_posts FROM week WHERE sentiment IN ('Positive', 'Negative') GROUP BY ALL"""


def content_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each content type's post count and percentage of the total, for the pie chart."""
    return _build_report(spark, data_dir, "content_type").content_type_share()


_PERCENTAGE_SQL = "floor(1000 * count(*) / sum(count(*)) OVER () + 0.5) / 10"
CONTENT_TYPE_SHARE_SQL = f"""{_LABELLED_POSTS_CTES}
SELECT content_type, count(*) AS n_posts, {_PERCENTAGE_SQL} AS pct FROM timed GROUP BY content_type"""


def content_type_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per day and content type, excluding Personal, in the week centred on the peak day."""
    return _build_report(spark, data_dir, "day", "content_type").content_type_trend()


CONTENT_TYPE_DAILY_TREND_SQL = f"""{_LABELLED_POSTS_CTES}
SELECT content_type, day, count(*) AS n_posts FROM week WHERE content_type <> 'Personal' GROUP BY ALL"""


def content_type_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``content_type_daily_trend`` as one ready-to-plot time series per content type."""
    return _build_report(spark, data_dir, "day", "content_type").content_type_series()


CONTENT_TYPE_SERIES_SQL = f"""
SELECT content_type, list(day ORDER BY day) AS days, list(n_posts ORDER BY day) AS counts,
    sum(n_posts)::BIGINT AS n_posts
FROM ({CONTENT_TYPE_DAILY_TREND_SQL}) GROUP BY content_type"""


def filter_labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive and negative posts from April 2023, excluding the Personal content type."""
    return (
        with_day(read_table(spark, data_dir, "labelled_posts"))
        .transform(
            filter_date_range, datetime.date(2023, 4, 1), datetime.date(2023, 4, 30)
        )
        .transform(filter_sentiment, [POSITIVE, NEGATIVE])
        .transform(exclude_content_type, PERSONAL)
        .transform(
            select_columns,
            ["sample_id", "day", "sentiment", "content_type", "lemmatized_text"],
        )
    )


FILTER_LABELLED_POSTS_SQL = f"""
SELECT sample_id, day, sentiment, content_type, lemmatized_text FROM {sql.timed("labelled_posts")}
WHERE day BETWEEN '2023-04-01' AND '2023-04-30' AND sentiment IN ('Positive', 'Negative') AND content_type <> 'Personal'
"""


def trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job on a CSV export of the labelled posts and return all chart data in long format."""
    return reporting.report(
        spark, export_csv(read_table(spark, data_dir, "labelled_posts"))
    )


_ALL_SECTIONS_SQL = f"""
SELECT 'peak' AS section, NULL::VARCHAR AS category, day, count(*) AS n, NULL::DOUBLE AS pct
    FROM timed WHERE day = {sql.peak("timed")} GROUP BY day
UNION ALL SELECT 'daily_volume', NULL, day, count(*), NULL FROM timed GROUP BY day
UNION ALL SELECT 'window_sentiment', sentiment, NULL, count(*), NULL FROM week GROUP BY sentiment
UNION ALL SELECT 'sentiment_trend', sentiment, day, count(*), NULL
    FROM week WHERE sentiment IN ('Positive', 'Negative') GROUP BY sentiment, day
UNION ALL SELECT 'content_type', content_type, NULL, count(*), {_PERCENTAGE_SQL} FROM timed GROUP BY content_type
UNION ALL SELECT 'content_trend', content_type, day, count(*), NULL
    FROM week WHERE content_type <> 'Personal' GROUP BY content_type, day
UNION ALL SELECT 'total', 'posts', NULL, count(*), NULL FROM timed
UNION ALL SELECT 'total', 'days', NULL, count(DISTINCT [day]), NULL FROM timed"""
TREND_REPORT_SQL = _LABELLED_POSTS_CTES + _ALL_SECTIONS_SQL


def posts_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable end-to-end workflow that labels raw posts, publishes them and builds the report."""
    posts_path = table_path(data_dir, "posts")
    dictionary_path = table_path(data_dir, "lemma_forms")
    return workflows.posts_to_report(
        spark, posts_path, dictionary_path, new_scratch_path(spark, "report")
    )


POSTS_TO_REPORT_SQL = (
    _build_report_ctes(sql.with_lemmas_and_labels("posts")) + _ALL_SECTIONS_SQL
)
