"""Volume and sentiment over time.

Every operator first aggregates posts by day. The result size is bounded by the date range rather than the number of
posts, so the subsequent windows and sorts do not need partitioning.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    forall,
    lead,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from moodtide.functions.aggregates import most_frequent, sentiment_counts
from moodtide.functions.arrays import prevent_inlining
from moodtide.functions.dates import (
    date_bounds,
    post_day,
    parse_post_timestamp,
    utc_day,
    utc_hour,
)
from moodtide.functions.lexicon import NEGATIVE, NEUTRAL, POSITIVE

PEAK_HALF_WIDTH_DAYS = 3
DAYS_PER_WEEK = 7


def with_day(posts: DataFrame) -> DataFrame:
    """Add ``day``, the UTC date parsed from ``date_text`` (null for undated posts)."""
    return posts.withColumn("day", prevent_inlining(post_day(col("date_text"))))


def with_time(posts: DataFrame) -> DataFrame:
    """Add ``posted_at``, the timestamp parsed from ``date_text`` (null for undated posts)."""
    return posts.withColumn(
        "posted_at", prevent_inlining(parse_post_timestamp(col("date_text")))
    )


def dated(posts: DataFrame) -> DataFrame:
    """Return the posts with a non-null ``day``."""
    return posts.filter(col("day").isNotNull())


def daily_counts(posts: DataFrame) -> DataFrame:
    """Count posts per ``day``. Undated posts are grouped under null."""
    return posts.groupBy("day").agg(count("*").alias("n_posts"))


def peak_day(daily_df: DataFrame) -> DataFrame:
    """Return the ``(day, n_posts)`` row with the most posts, ignoring null days and breaking ties by earliest day."""
    return dated(daily_df).orderBy(*_order_by_volume_desc()).limit(1)


def days_by_volume(posts: DataFrame) -> DataFrame:
    """Return daily post counts with each day's volume rank (``place``) and an ``is_peak`` flag."""
    ranked = daily_counts(posts).withColumn(
        "place", row_number().over(Window.orderBy(*_order_by_volume_desc()))
    )
    running_day_count = count("day").over(Window.orderBy("place"))
    return ranked.withColumn(
        "is_peak", col("day").isNotNull() & (running_day_count == 1)
    )


def around_peak(
    df: DataFrame, daily_df: DataFrame, half_width: int = PEAK_HALF_WIDTH_DAYS
) -> DataFrame:
    """Add the peak day of ``daily_df`` as ``peak_day`` and filter to rows within ``half_width`` days of it."""
    with_peak = df.withColumn("peak_day", peak_day(daily_df).select("day").scalar())
    return with_peak.filter(F.abs(datediff("day", "peak_day")) <= half_width)


def peak_window(posts: DataFrame, half_width: int = PEAK_HALF_WIDTH_DAYS) -> DataFrame:
    """Return the posts within ``half_width`` days of the peak day.

    Finding the peak scans only the dates; other columns are computed only for posts in the window.
    """
    window_posts = around_peak(posts, daily_counts(posts), half_width)
    return window_posts.withColumn("days_from_peak", datediff("day", "peak_day"))


def peak_window_sentiment(
    labelled: DataFrame, half_width: int = PEAK_HALF_WIDTH_DAYS
) -> DataFrame:
    """Count posts per sentiment in the peak window, with the peak day and the window's start and end dates."""
    counts = (
        peak_window(labelled, half_width)
        .groupBy("sentiment")
        .agg(count("*").alias("n_posts"), F.max("peak_day").alias("peak_day"))
    )
    start_day, end_day = date_bounds(col("peak_day"), half_width)
    return counts.withColumns({"start_day": start_day, "end_day": end_day})


def daily_sentiment(labelled: DataFrame) -> DataFrame:
    """Count total, positive, negative and neutral posts per day. Days with no posts are omitted."""
    neutral_count = count_if(col("sentiment") == NEUTRAL).alias("n_neutral")
    return dated(labelled).groupBy("day").agg(*sentiment_counts(), neutral_count)


def daily_net_sentiment(labelled: DataFrame) -> DataFrame:
    """Compute daily and trailing 7-day net sentiment, ``(positive - negative) / total``, filling gaps in the dates."""
    next_day = coalesce(lead("day").over(Window.orderBy("day")), date_add("day", 1))
    calendar = daily_sentiment(labelled).withColumn(
        "covered", sequence("day", date_sub(next_day, 1))
    )
    count_columns = ["n_positive", "n_negative", "n_neutral"]
    series = calendar.select(
        posexplode("covered").alias("gap", "day"), *count_columns
    ).select(
        "day",
        *[
            when(col("gap") == 0, col(name)).otherwise(0).alias(name)
            for name in count_columns
        ],
    )
    net_count = col("n_positive") - col("n_negative")
    total = col("n_positive") + col("n_negative") + col("n_neutral")
    week_window = _day_range_window(1 - DAYS_PER_WEEK, 0)
    rolling_net = try_divide(
        F.sum(net_count).over(week_window), F.sum(total).over(week_window)
    )
    return series.withColumns(
        {"net": try_divide(net_count, total), "net_7d": rolling_net}
    )


def hourly_sentiment_profile(labelled: DataFrame) -> DataFrame:
    """Return volume and sentiment shares by UTC weekday (Monday is 1) and hour of ``posted_at``."""
    posted_at = col("posted_at")
    group_keys = [
        (weekday(utc_day(posted_at)) + 1).alias("weekday"),
        utc_hour(posted_at).alias("hour_of_day"),
    ]
    counts = (
        labelled.filter(posted_at.isNotNull())
        .groupBy(group_keys)
        .agg(*sentiment_counts())
    )
    shares = {
        f"{label}_share": col(f"n_{label}") / col("n_posts")
        for label in ("positive", "negative")
    }
    return counts.withColumns(shares).drop("n_positive", "n_negative")


def volume_spikes(
    labelled: DataFrame, factor: float = 2, lookback_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return days with at least ``factor`` times the baseline volume, along with their most frequent sentiment.

    The baseline is the mean daily volume over the previous ``lookback_days`` days, excluding days with no posts.
    """
    counts_by_sentiment = {
        NEGATIVE: col("n_negative"),
        NEUTRAL: col("n_neutral"),
        POSITIVE: col("n_positive"),
    }
    return (
        daily_sentiment(labelled)
        .withColumn(
            "baseline", avg("n_posts").over(_day_range_window(-lookback_days, -1))
        )
        .filter(col("n_posts") >= factor * col("baseline"))
        .select(
            "day",
            "n_posts",
            "baseline",
            most_frequent(counts_by_sentiment).alias("top_sentiment"),
        )
    )


def top_peak_windows(
    labelled: DataFrame, n_peaks: int = 5, half_width: int = PEAK_HALF_WIDTH_DAYS
) -> DataFrame:
    """Return up to ``n_peaks`` non-overlapping peak windows, selected greedily by descending daily volume."""
    window = _day_range_window(-half_width, half_width)
    candidates = daily_sentiment(labelled).select(
        (-col("n_posts")).alias("order"),
        col("day").alias("peak_day"),
        col("n_posts").alias("n_peak"),
        *[
            F.sum(name).over(window).alias(name)
            for name in ("n_posts", "n_positive", "n_negative")
        ],
    )
    # Each peak excludes at most this many days, including itself, so the limit below cannot drop a peak.
    max_excluded_days = 4 * half_width + 1
    top_candidates = candidates.orderBy("order", "peak_day").limit(
        n_peaks * max_excluded_days
    )

    def append_if_disjoint(peaks: Column, day: Column) -> Column:
        no_overlap = forall(
            peaks,
            lambda peak: F.abs(datediff(peak["peak_day"], day["peak_day"]))
            > 2 * half_width,
        )
        return when(
            no_overlap & (size(peaks) < n_peaks), array_append(peaks, day)
        ).otherwise(peaks)

    return (
        top_candidates.agg(sort_array(collect_list(struct("*"))).alias("days"))
        .select(
            posexplode(
                aggregate("days", F.slice("days", 1, 0), append_if_disjoint)
            ).alias("turn", "peak")
        )
        .select((col("turn") + 1).alias("place"), "peak.*")
        .drop("order")
    )


def _order_by_volume_desc() -> list[Column]:
    return [desc("n_posts"), asc_nulls_last("day")]


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    return Window.orderBy(unix_date("day")).rangeBetween(start_offset, end_offset)
