"""Streaming jobs that maintain aggregate counts and the latest version of each post.

Deliveries can arrive weeks late and must all be counted, so there is no watermark and state is never evicted. The cost
of a micro-batch depends only on its own posts: it looks them up in the keyed state and writes only the changed rows.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    current_timestamp,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    window,
)

from moodtide.functions.aggregates import sentiment_counts
from moodtide.operators.feed import get_latest_deliveries
from moodtide.operators.labelling import with_sentiment
from moodtide.operators.matching import KeywordMatcher
from moodtide.operators.topics import with_topic
from moodtide.operators.trends import around_peak, dated, with_day
from moodtide.plans.storage import apply_count_deltas
from moodtide.scaling.workspace import cached
from moodtide.streaming.base import StreamingJob, is_replayed

# Ordered so that a post's latest delivery compares greatest as a struct. A missing day is encoded as an empty string.
_DELIVERY_COLUMNS = ("received_at", "delivery_id", "day", "sentiment")


class LatestPosts(StreamingJob):
    """Maintains the latest text and sentiment of each post, handling out-of-order edits and duplicates."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._posts = self._table("posts", "post_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_sentiment(get_latest_deliveries(stream, ["text"]))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_replayed(self._posts, batch_df, batch_id):
            self._posts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._posts.read()


class DailySentiment(StreamingJob):
    """Maintains delivery counts and exact distinct post counts by posting day and sentiment."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = self._table("counts", "day", "sentiment")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Emit one count delta per delivery, plus one for the first occurrence of each (day, sentiment, post)."""
        deliveries = with_sentiment(dated(with_day(stream))).select(
            *self._counts.key, "post_id"
        )
        one = lit(1).cast("long")
        zero = lit(0).cast("long")
        distinct_posts = deliveries.dropDuplicates().withColumns(
            {"n_deliveries": zero, "n_posts": one}
        )
        return (
            deliveries.withColumns({"n_deliveries": one, "n_posts": zero})
            .union(distinct_posts)
            .drop("post_id")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_replayed(self._counts, batch_df, batch_id):
            apply_count_deltas(self._counts, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


class PeakWindow(StreamingJob):
    """Maintains the sentiment trend for the week around the peak day, counting each post by its latest delivery."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = self._table("counts", "day", "sentiment")
        self._window = self._table("window", "day", "sentiment")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Emit a +1 delta for each post's current day and sentiment, and a -1 retraction for those before this batch.

        A post's state holds its pre-deduplicated deliveries, each tagged with its micro-batch timestamp. That
        timestamp is checkpointed, so a replayed batch produces the same deltas.
        """
        deliveries = with_sentiment(with_day(stream)).select(
            "post_id",
            unix_micros(col("received_at").cast("timestamp")).alias("received_at"),
            "delivery_id",
            coalesce(col("day").cast("string"), lit("")).alias("day"),
            "sentiment",
        )
        batch_time = current_timestamp()
        deduplicated = deliveries.mapInPandas(
            _deduplicate_deliveries, deliveries.schema
        ).withColumn("batch_time", batch_time)
        posts = deduplicated.groupBy("post_id").agg(
            collect_list(struct(*_DELIVERY_COLUMNS, "batch_time")).alias("seen")
        )
        previous_deliveries = F.filter(
            "seen", lambda delivery: delivery["batch_time"] != batch_time
        )
        delta_structs = [
            array_max(candidates).withField("n_posts", lit(delta).cast("long"))
            for candidates, delta in ((col("seen"), 1), (previous_deliveries, -1))
        ]
        deltas = posts.select(inline(array(*delta_structs)))
        return dated(
            deltas.select(
                col("day").try_cast("date").alias("day"), "sentiment", "n_posts"
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_replayed(self._counts, batch_df, batch_id):
            apply_count_deltas(self._counts, batch_df, batch_id)
        counts = self._counts.read()
        daily_totals = counts.groupBy("day").agg(F.sum("n_posts").alias("n_posts"))
        self._window.replace(around_peak(counts, daily_totals), batch_id)

    def result(self) -> DataFrame:
        return self._window.read()


class TopicWindows(StreamingJob):
    """Counts deliveries by topic and sentiment over sliding windows of arrival time.

    The output table is the only state, so keywords can be added or removed between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topics: KeywordMatcher,
        duration: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, folder)
        self._topics = topics
        self._span = window("received_at", duration, slide)
        self._windows = self._table("windows", "topic", "window_start")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        key_columns = self._windows.key
        with cached(self._count(batch_df)) as counts:
            if self._windows.has_version(batch_id - 1):
                bounds = counts.agg(
                    unix_micros(F.min("window_start")),
                    unix_micros(F.max("window_start")),
                ).first()
                in_range = col("window_start").between(
                    *(timestamp_micros(lit(bound)) for bound in bounds)
                )
                existing_counts = (
                    self._windows.read(batch_id - 1)
                    .where(in_range)
                    .join(counts, key_columns, "left_semi")
                )
                sum_exprs = [
                    F.sum(name).alias(name)
                    for name in counts.columns
                    if name not in key_columns
                ]
                counts = (
                    counts.unionByName(existing_counts)
                    .groupBy(key_columns)
                    .agg(*sum_exprs)
                )
            self._windows.upsert(counts, batch_id)

    def result(self) -> DataFrame:
        return self._windows.read()

    def _count(self, deliveries: DataFrame) -> DataFrame:
        mentions = with_topic(deliveries.select("received_at", "text"), self._topics)
        counts = mentions.groupBy("topic", self._span).agg(
            *sentiment_counts("n_deliveries")
        )
        return counts.withColumn("window", col("window.start")).withColumnRenamed(
            "window", "window_start"
        )


def _deduplicate_deliveries(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep each post's latest delivery per chunk before the shuffle, so often redelivered posts are not hot keys."""
    for chunk in chunks:
        yield chunk.sort_values(["received_at", "delivery_id"]).drop_duplicates(
            "post_id", keep="last"
        )
