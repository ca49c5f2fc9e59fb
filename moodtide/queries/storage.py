"""Table maintenance queries: partition reloads, feed upserts, incremental count refreshes and label backfills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodtide.operators.labelling import with_labels
from moodtide.operators.trends import daily_counts, peak_day, with_day
from moodtide.plans import storage
from moodtide.queries import sql
from moodtide.scaling.workspace import new_scratch_path
from moodtide.sources.schemas import POST_COLUMNS
from moodtide.sources.tables import read_day_partitions, read_table
from moodtide.sources.versioned import VersionedTable


def _create_posts_table(posts: DataFrame) -> VersionedTable:
    table = storage.posts_table(
        posts.sparkSession, new_scratch_path(posts.sparkSession, "posts")
    )
    table.replace(posts)
    return table


def store_posts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write posts partitioned by day, reload the peak day's partition and return the stored rows."""
    posts = read_table(spark, data_dir, "posts")
    output_dir = new_scratch_path(spark, "days")
    storage.store_by_day(posts, output_dir)
    if peak := peak_day(daily_counts(with_day(posts))).first():
        storage.store_by_day(
            with_day(posts).filter(col("day") == peak.day),
            output_dir,
            replace=[peak.day],
        )
    return read_day_partitions(spark, output_dir, storage.DAY_TABLE_SCHEMA).select(
        "post_id", "day", "user_name", "text", "sentiment"
    )


STORE_POSTS_BY_DAY_SQL = (
    f"SELECT post_id, day, user_name, text, sentiment FROM {sql.POSTS}"
)


def merge_feed_into_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the posts table and return every post with its ``origin``."""
    table = _create_posts_table(read_table(spark, data_dir, "posts"))
    storage.merge_feed(table, read_table(spark, data_dir, "post_feed"))
    return storage.read_with_origin(table)


MERGE_FEED_INTO_POSTS_SQL = f"""
SELECT {", ".join(POST_COLUMNS)}, 'kept' AS origin FROM posts WHERE post_id NOT IN (SELECT post_id FROM post_feed)
UNION ALL
SELECT {", ".join(POST_COLUMNS)}, CASE WHEN post_id IN (SELECT post_id FROM posts) THEN 'updated' ELSE 'inserted' END
FROM {sql.LATEST_DELIVERIES}"""


def refresh_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily sentiment counts before and after an incremental refresh from the feed."""
    table = _create_posts_table(
        read_table(spark, data_dir, "posts").select("post_id", "date_text", "text")
    )
    counts = storage.daily_counts_table(spark, new_scratch_path(spark, "counts"))
    storage.refresh_counts(counts, table)
    counts_before = counts.read().withColumnRenamed("n_posts", "n_before")
    storage.merge_feed(table, read_table(spark, data_dir, "post_feed"))
    storage.refresh_counts(counts, table)
    return counts_before.join(
        counts.read().withColumnRenamed("n_posts", "n_after"), counts.key, "full"
    ).fillna(0)


REFRESH_DAILY_SENTIMENT_SQL = f"""
WITH both_states AS (
    SELECT date_text, text, true AS is_old FROM posts
    UNION ALL SELECT date_text, text, false FROM ({MERGE_FEED_INTO_POSTS_SQL}))
SELECT day, sentiment, count(*) FILTER (is_old) AS n_before, count(*) FILTER (NOT is_old) AS n_after
FROM {sql.labelled("both_states")} WHERE day IS NOT NULL GROUP BY day, sentiment"""


def relabel_changed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill labels using whole-word matching and return post counts by old and new label."""
    return storage.relabel(
        _create_posts_table(with_labels(read_table(spark, data_dir, "posts"))),
        whole_words=True,
    )


RELABEL_CHANGED_RULES_SQL = f"""
SELECT 'sentiment' AS task, {sql.sentiment()} AS old_label, {sql.sentiment(whole_words=True)} AS new_label,
    count(*) AS n_posts
FROM posts GROUP BY ALL
UNION ALL
SELECT 'content_type', {sql.content_type()}, {sql.content_type(whole_words=True)}, count(*) FROM posts GROUP BY ALL"""
