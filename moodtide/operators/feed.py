"""Handle duplicates, post updates and out-of-order arrivals in feed deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, struct, when

from moodtide.functions.dates import utc_day

ON_TIME = "on_time"
LATE = "late"
UNDATED = "undated"


def get_latest_deliveries(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate the feed by ``post_id``, keeping the latest delivery.

    Returns that delivery's ``received_at``, ``delivery_id`` and requested columns, plus the post's ``n_deliveries``.
    Using an aggregate combines duplicates before the shuffle and keeps one state row per post when streaming.
    """
    latest = F.max(struct("received_at", "delivery_id", *columns))
    posts = feed.groupBy("post_id").agg(
        latest.alias("latest"), count("*").alias("n_deliveries")
    )
    return posts.select("post_id", "latest.*", "n_deliveries")


def with_arrival_status(feed: DataFrame, grace_days: int = 1) -> DataFrame:
    """Add a ``status`` column marking each delivery as on time, late or undated.

    A delivery is late if its UTC arrival date is more than ``grace_days`` after its ``day``. Unlike a watermark, this
    depends only on the delivery itself, so replays are deterministic.
    """
    is_late = datediff(utc_day(col("received_at")), "day") > grace_days
    return feed.withColumn(
        "status",
        when(col("day").isNull(), UNDATED).when(is_late, LATE).otherwise(ON_TIME),
    )
