"""Sentiment queries by keyword, topic, hashtag, mention and author."""

from pyspark.sql import DataFrame, SparkSession

from moodtide.ml.topic_model import assign_topics, describe_topics
from moodtide.operators import authors, table, terms, topics
from moodtide.operators.labelling import with_labels, with_sentiment
from moodtide.operators.trends import daily_net_sentiment, dated, with_day, with_time
from moodtide.queries import sql
from moodtide.queries.inputs import read_daily_posts, read_topics
from moodtide.sources.tables import read_table

SEARCHED_KEYWORDS = ("Zorvatel", "outage", "c++", "café", "$5")


def _read_topic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_table(spark, data_dir, "posts").select("date_text", "text")
    return topics.with_topic(posts, read_topics(spark, data_dir))


def filter_keywords(
    spark: SparkSession, data_dir: str, keywords: tuple[str, ...] = SEARCHED_KEYWORDS
) -> DataFrame:
    """Return posts matching any keyword, with their matched keywords and sentiment."""
    posts = read_table(spark, data_dir, "posts").select("post_id", "text")
    return with_sentiment(table.filter_keywords(posts, keywords))


FILTER_KEYWORDS_SQL = f"""
SELECT * FROM (
    SELECT post_id, text, [word FOR word IN {list(SEARCHED_KEYWORDS)} IF contains(lower(text), lower(word))] AS matched,
        {sql.sentiment()} AS sentiment
    FROM posts)
WHERE len(matched) > 0"""


def keyword_sentiment_trend(
    spark: SparkSession, data_dir: str, keywords: tuple[str, ...] = SEARCHED_KEYWORDS
) -> DataFrame:
    """Return daily and 7-day rolling net sentiment for posts matching any keyword."""
    matching_posts = table.filter_keywords(
        read_table(spark, data_dir, "posts"), keywords
    )
    return daily_net_sentiment(with_sentiment(with_day(matching_posts)))


_MATCHING_POSTS = f"""(
    SELECT * FROM posts
    WHERE list_bool_or([contains(lower(text), lower(word)) FOR word IN {list(SEARCHED_KEYWORDS)}]))"""
KEYWORD_SENTIMENT_TREND_SQL = sql.net_sentiment_series(_MATCHING_POSTS)


def keyword_report(
    spark: SparkSession, data_dir: str, keywords: tuple[str, ...] = SEARCHED_KEYWORDS
) -> DataFrame:
    """Report sentiment, author count and peak day per keyword and overall, with non-matching posts as a baseline."""
    return topics.keyword_report(read_table(spark, data_dir, "posts"), keywords)


KEYWORD_REPORT_SQL = f"""
WITH asked AS (SELECT unnest({list(SEARCHED_KEYWORDS)} || [NULL]) AS keyword),
judged AS (
    SELECT *, (sentiment = 'Positive')::INT - (sentiment = 'Negative')::INT AS vote, coalesce(list_bool_or([
        contains(lower(text), lower(word)) FOR word IN if(keyword IS NULL, {list(SEARCHED_KEYWORDS)}, [keyword])
    ]), false) AS is_found
    FROM asked LEFT JOIN {sql.POSTS} ON true),
sized AS (SELECT *, count(*) FILTER (is_found) OVER (PARTITION BY keyword, day) AS n_that_day FROM judged)
SELECT keyword, count(*) FILTER (is_found) AS n_posts, count(*) FILTER (is_found AND vote = 1) AS n_positive,
    count(*) FILTER (is_found AND vote = -1) AS n_negative, count(*) FILTER (is_found AND vote = 0) AS n_neutral,
    count(DISTINCT user_name) FILTER (is_found) AS n_authors, avg(vote) FILTER (is_found) AS net,
    avg(vote) FILTER (NOT is_found) AS net_others,
    first(day ORDER BY n_that_day DESC, day) FILTER (is_found AND day IS NOT NULL) AS peak_day
FROM sized GROUP BY keyword"""


def topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment distribution per topic."""
    return topics.topic_sentiment(_read_topic_posts(spark, data_dir))


TOPIC_SENTIMENT_SQL = f"""
SELECT topic, sentiment, count(*) AS n_posts, 100 * n_posts / sum(n_posts) OVER (PARTITION BY topic) AS pct
FROM {sql.with_topic("posts")} GROUP BY topic, sentiment"""


def topic_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment distribution per topic and day."""
    return topics.topic_sentiment(
        dated(with_day(_read_topic_posts(spark, data_dir))), within=["day"]
    )


TOPIC_SENTIMENT_DAILY_SQL = f"""
SELECT topic, day, sentiment, count(*) AS n_posts, 100 * n_posts / sum(n_posts) OVER (PARTITION BY topic, day) AS pct
FROM {sql.with_topic("posts")} WHERE day IS NOT NULL GROUP BY topic, day, sentiment"""


def topic_peak_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's net sentiment before, during and after the 7-day window around its peak day."""
    return topics.topic_peak_shift(with_day(_read_topic_posts(spark, data_dir)))


TOPIC_PEAK_SHIFT_SQL = f"""
WITH dated AS (SELECT * FROM {sql.with_topic("posts")} WHERE day IS NOT NULL),
peaks AS (
    SELECT topic, day AS peak_day FROM dated GROUP BY topic, day
    QUALIFY row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, day) = 1)
SELECT topic,
    CASE WHEN abs(day - peak_day) <= 3 THEN 'during' WHEN day < peak_day THEN 'before' ELSE 'after' END AS phase,
    peak_day, count(*) AS n_posts, avg((sentiment = 'Positive')::INT - (sentiment = 'Negative')::INT) AS net
FROM dated JOIN peaks USING (topic) GROUP BY ALL"""


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to the posts and return each topic's top terms and sentiment."""
    posts = with_sentiment(read_table(spark, data_dir, "posts")).select(
        "filtered_text", "sentiment"
    )
    return describe_topics(
        assign_topics(posts, read_table(spark, data_dir, "stop_words"))
    )


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post volume and sentiment counts per hashtag."""
    return topics.hashtag_sentiment(
        with_sentiment(read_table(spark, data_dir, "posts"))
    )


HASHTAG_SENTIMENT_SQL = f"""
WITH tagged AS (
    SELECT sentiment, regexp_extract_all(' ' || lower(text), '[^{sql.ALNUM}_]#([{sql.ALNUM}_]+)', 1) AS hashtags
    FROM {sql.POSTS})
SELECT hashtag, count(*) AS n_posts, {sql.POSITIVE_NEGATIVE_COUNTS}
FROM (SELECT sentiment, unnest(list_distinct(hashtags)) AS hashtag FROM tagged) GROUP BY hashtag"""


def mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment counts and the number of distinct authors per mentioned account."""
    return topics.mention_sentiment(
        with_sentiment(read_table(spark, data_dir, "posts"))
    )


MENTION_SENTIMENT_SQL = f"""
WITH addressed AS (
    SELECT *, [lower(name) FOR name IN regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1)] AS accounts FROM {sql.POSTS})
SELECT account, count(*) AS n_posts, {sql.POSITIVE_NEGATIVE_COUNTS}, count(DISTINCT user_name) AS n_authors
FROM (SELECT *, unnest(list_distinct(accounts)) AS account FROM addressed) GROUP BY account"""


def peak_window_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 terms whose share of posts increases most in the 7-day window around the peak day."""
    return terms.peak_window_terms(with_day(read_table(spark, data_dir, "posts")))


PEAK_WINDOW_TERMS_SQL = f"""
WITH dated AS {sql.DATED_POSTS},
sided AS (SELECT filtered_text, abs(day - {sql.peak("dated")}) <= 3 AS inside FROM dated),
sized AS (SELECT *, count(*) FILTER (inside) OVER () AS a, count(*) FILTER (NOT inside) OVER () AS b FROM sided),
counts AS (
    SELECT term, a, b, count(*) FILTER (inside) AS n_inside, count(*) FILTER (NOT inside) AS n_outside
    FROM (SELECT *, unnest(list_distinct({sql.terms("filtered_text")})) AS term FROM sized) GROUP BY ALL)
SELECT row_number() OVER (ORDER BY n_inside * b - n_outside * a DESC, term)::INT AS place, term, n_inside, n_outside,
    n_inside / a - n_outside / b AS rise
FROM counts WHERE n_inside * b > n_outside * a QUALIFY place <= 50"""


def top_terms_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent terms per sentiment, excluding stop words."""
    posts = read_table(spark, data_dir, "posts")
    stop_words = read_table(spark, data_dir, "stop_words")
    return terms.top_terms(with_sentiment(posts), stop_words)


TOP_TERMS_BY_SENTIMENT_SQL = f"""
SELECT sentiment, row_number() OVER (PARTITION BY sentiment ORDER BY count(*) DESC, term)::INT AS place, term,
    count(*) AS n_uses
FROM (SELECT sentiment, unnest({sql.terms("filtered_text")}) AS term FROM {sql.POSTS})
WHERE term NOT IN (SELECT lower(word) FROM stop_words) GROUP BY sentiment, term QUALIFY place <= 25"""


def author_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, sentiment and top content type per author, to identify accounts that skew overall sentiment."""
    return authors.author_profiles(
        with_labels(with_day(read_table(spark, data_dir, "posts")))
    )


AUTHOR_SENTIMENT_PROFILE_SQL = f"""
SELECT user_name, count(*) AS n_posts, {sql.POSITIVE_NEGATIVE_COUNTS}, count(DISTINCT day) AS active_days,
    first(content_type ORDER BY n_of_type DESC, content_type) AS main_content_type
FROM (SELECT *, count(*) OVER (PARTITION BY user_name, content_type) AS n_of_type FROM {sql.POSTS})
WHERE user_name IS NOT NULL GROUP BY user_name"""


def author_balanced_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily net sentiment with authors weighted equally, alongside the per-post average."""
    return authors.author_balanced_sentiment(read_daily_posts(spark, data_dir))


AUTHOR_BALANCED_SENTIMENT_SQL = f"""
WITH votes AS (
    SELECT day, user_name, (sentiment = 'Positive')::INT - (sentiment = 'Negative')::INT AS vote,
        count(*) OVER (PARTITION BY day, user_name) AS n_by_author
    FROM {sql.DATED_POSTS} WHERE user_name IS NOT NULL)
SELECT day, count(DISTINCT user_name) AS n_authors, avg(vote) AS net_by_post,
    sum(vote / n_by_author) / n_authors AS net_by_author, max(n_by_author) / count(*) AS top_author_share
FROM votes GROUP BY day"""


def author_sentiment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentiment transitions between consecutive posts by the same author."""
    return authors.sentiment_transitions(
        with_sentiment(with_time(read_table(spark, data_dir, "posts")))
    )


AUTHOR_SENTIMENT_CHANGES_SQL = f"""
WITH pairs AS (
    SELECT sentiment AS from_sentiment,
        lead(sentiment) OVER (PARTITION BY user_name ORDER BY posted_at, post_id, sentiment) AS to_sentiment
    FROM {sql.DATED_POSTS} WHERE user_name IS NOT NULL)
SELECT *, count(*) AS n_pairs, n_pairs / sum(n_pairs) OVER (PARTITION BY from_sentiment) AS share
FROM pairs WHERE to_sentiment IS NOT NULL GROUP BY from_sentiment, to_sentiment"""
