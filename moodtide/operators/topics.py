"""Sentiment aggregations by keyword-defined topic, hashtag and mentioned account.

Posts are partially aggregated before the shuffle, so a hot key, even one shared by a third of all posts, costs no
more than any other key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    first,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from moodtide.functions.aggregates import sentiment_counts, share_of_group, total
from moodtide.functions.arrays import explode_without_recompute, prevent_inlining
from moodtide.functions.dates import post_day
from moodtide.functions.keywords import matching_keywords, classify_sentiment
from moodtide.functions.text import hashtags, mentions
from moodtide.operators.matching import KeywordMatcher
from moodtide.operators.trends import PEAK_HALF_WIDTH_DAYS, dated
from moodtide.scaling.workspace import truncate_lineage
from moodtide.sources.tables import literal_table


def build_topic_matcher(topic_keywords: DataFrame) -> KeywordMatcher:
    """Build a matcher for ``with_topic`` from a ``(topic, keyword)`` table."""
    return KeywordMatcher(topic_keywords.select("topic", "keyword"))


def with_topic(
    posts: DataFrame, topic_matcher: KeywordMatcher, column: str = "text"
) -> DataFrame:
    """Return one row per post and matching ``topic``, with the post's keyword-based ``sentiment``.

    Sentiment is computed once per post regardless of its number of topics, and is skipped for posts with no topic.
    """
    sentiment = when(size("topic") > 0, classify_sentiment(col(column)))
    matched = topic_matcher.apply(posts, col(column), "topic").withColumn(
        "sentiment", sentiment
    )
    return matched.withColumn("topic", explode_without_recompute("topic"))


def topic_sentiment(topic_posts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return post counts and percentages by sentiment for each topic. Pass ``within=["day"]`` for a daily trend."""
    counts = topic_posts.groupBy("topic", *within, "sentiment").agg(
        count("*").alias("n_posts")
    )
    return counts.withColumn("pct", share_of_group("n_posts", "topic", *within) * 100)


def topic_peak_shift(
    topic_posts: DataFrame, half_width: int = PEAK_HALF_WIDTH_DAYS
) -> DataFrame:
    """Return each topic's volume and net sentiment before, during and after the window around its peak day."""
    daily_df = dated(topic_posts).groupBy("topic", "day").agg(*sentiment_counts())
    peak_day = first("day").over(
        Window.partitionBy("topic").orderBy(desc("n_posts"), "day")
    )
    offset = datediff("day", "peak_day")
    phase = (
        when(offset < -half_width, "before")
        .when(offset > half_width, "after")
        .otherwise("during")
    )
    net_sentiment = F.sum(col("n_positive") - col("n_negative")) / F.sum("n_posts")
    return (
        daily_df.withColumn("peak_day", peak_day)
        .groupBy("topic", phase.alias("phase"), "peak_day")
        .agg(F.sum("n_posts").alias("n_posts"), net_sentiment.alias("net"))
    )


def keyword_report(
    posts: DataFrame, keywords: Sequence[str], whole_words: bool = False
) -> DataFrame:
    """Return sentiment counts, author count, net sentiment versus all other posts, and peak day for each keyword.

    Keywords with no matches are included, and the row with a null keyword covers posts that match any keyword. Posts
    are scanned once; for unmatched posts, only partial sentiment counts are shuffled.
    """
    count_columns = ("n_posts", "n_positive", "n_negative")
    has_match = size("matched") > 0
    net_count = col("n_positive") - col("n_negative")
    matched = posts.withColumn(
        "matched",
        prevent_inlining(matching_keywords(col("text"), keywords, whole_words)),
    )
    keys = {
        "day": when(has_match, post_day(col("date_text"))),
        "user_name": when(has_match, col("user_name")),
    }
    labelled = matched.withColumns(
        {**keys, "sentiment": classify_sentiment(col("text"))}
    )
    counts = truncate_lineage(
        labelled.groupBy("matched", *keys).agg(*sentiment_counts())
    )

    exploded_df = counts.filter(has_match).withColumn(
        "keyword", explode(array_append("matched", lit(None)))
    )
    requested = literal_table(
        posts.sparkSession, zip([*keywords, None]), "keyword string"
    )
    daily_df = exploded_df.groupBy("keyword", "day").agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
    authors = exploded_df.groupBy("keyword").agg(
        count_distinct("user_name").alias("n_authors")
    )
    combined = daily_df.unionByName(authors, allowMissingColumns=True).unionByName(
        requested, allowMissingColumns=True
    )
    peak_day = F.min(when(col("day").isNotNull(), struct(-col("n_posts"), "day")))[
        "day"
    ].alias("peak_day")
    totals = combined.groupBy("keyword").agg(
        *[total(c).alias(c) for c in (*count_columns, "n_authors")], peak_day
    )
    total_posts, total_net_count = (
        counts.agg(total(value)).scalar() for value in ("n_posts", net_count)
    )
    return totals.select(
        "keyword",
        *count_columns,
        (col("n_posts") - col("n_positive") - col("n_negative")).alias("n_neutral"),
        "n_authors",
        try_divide(net_count, "n_posts").alias("net"),
        try_divide(total_net_count - net_count, total_posts - col("n_posts")).alias(
            "net_others"
        ),
        "peak_day",
    )


def hashtag_sentiment(labelled: DataFrame) -> DataFrame:
    """Count total, positive and negative posts per hashtag."""
    text = col("text")
    tagged = labelled.filter(text.contains("#")).select(
        "sentiment", explode(hashtags(text)).alias("hashtag")
    )
    return tagged.groupBy("hashtag").agg(*sentiment_counts())


def mention_sentiment(labelled: DataFrame) -> DataFrame:
    """Count total, positive and negative posts per mentioned account, with an exact distinct count of authors."""
    text = col("text")
    return (
        labelled.filter(text.contains("@"))
        .withColumn("account", explode(mentions(text)))
        .groupBy("account")
        .agg(*sentiment_counts(), count_distinct("user_name").alias("n_authors"))
    )
