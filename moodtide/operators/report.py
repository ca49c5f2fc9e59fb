"""Aggregations for the trend dashboard."""

from collections.abc import Iterable
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from moodtide.functions.aggregates import total
from moodtide.functions.lexicon import NEGATIVE, PERSONAL, POSITIVE
from moodtide.operators.table import exclude_content_type, filter_sentiment
from moodtide.operators.trends import PEAK_HALF_WIDTH_DAYS, around_peak, peak_day
from moodtide.scaling.workspace import truncate_lineage

REPORT_COLUMNS = {"category": "string", "day": "date", "n": "long", "pct": "double"}


class TrendReport:
    """Dashboard data for posts with ``day``, ``sentiment`` and ``content_type`` columns, with one method per chart.

    Posts are scanned once at construction and pre-aggregated by those three columns; omit any that your charts don't
    need. Every chart is derived from these counts. The peak window covers the day with the most posts and
    ``half_width`` days on either side.
    """

    def __init__(self, labelled: DataFrame, half_width: int = PEAK_HALF_WIDTH_DAYS):
        if half_width < 0:
            raise ValueError("half_width must not be negative")
        dimensions = [
            name
            for name in ("day", "sentiment", "content_type")
            if name in labelled.columns
        ]
        self._counts = truncate_lineage(labelled.groupBy(dimensions).count())
        self._half_width = half_width

    @cached_property
    def _window(self) -> DataFrame:
        return around_peak(self._counts, self.daily_volume(), self._half_width)

    def daily_volume(self) -> DataFrame:
        """Count posts per day over the full period, grouping undated posts under a null day."""
        return _sum_counts_by(self._counts, "day")

    def peak(self) -> DataFrame:
        """Return the peak day and its post count, or an empty DataFrame if no post has a date."""
        return peak_day(self.daily_volume())

    def totals(self) -> DataFrame:
        """Return the number of groups in ``daily_volume`` and the total post count."""
        return self.daily_volume().agg(
            count("*").alias("n_days"), total("n_posts").alias("n_posts")
        )

    def sentiment_distribution(self) -> DataFrame:
        """Count posts per sentiment in the peak window."""
        return _sum_counts_by(self._window, "sentiment")

    def sentiment_trend(
        self, sentiments: Iterable[str] = (POSITIVE, NEGATIVE)
    ) -> DataFrame:
        """Return daily post counts in the peak window for each given sentiment, ordered by day."""
        return _sum_counts_by(
            filter_sentiment(self._window, sentiments), "sentiment", "day"
        ).orderBy("day", "sentiment")

    def content_type_share(self) -> DataFrame:
        """Count posts per content type over the full period, with percentages rounded half up to one decimal place."""
        total_posts = self._counts.agg(F.sum("count")).scalar()
        pct_tenths = call_function(
            "div", 2000 * col("n_posts") + total_posts, 2 * total_posts
        )
        return _sum_counts_by(self._counts, "content_type").withColumn(
            "pct", pct_tenths / 10
        )

    def content_type_trend(self, exclude: str = PERSONAL) -> DataFrame:
        """Return daily post counts in the peak window for each content type except ``exclude``, ordered by day."""
        trend = _sum_counts_by(
            exclude_content_type(self._window, exclude), "content_type", "day"
        )
        return trend.orderBy("day", "content_type")

    def content_type_series(self, exclude: str = PERSONAL) -> DataFrame:
        """Return ``content_type_trend`` as one row per content type, with arrays of days and counts and a total."""
        points = sort_array(collect_list(struct("day", "n_posts")))
        return (
            self.content_type_trend(exclude)
            .groupBy("content_type")
            .agg(
                points["day"].alias("days"),
                points["n_posts"].alias("counts"),
                F.sum("n_posts").alias("n_posts"),
            )
        )

    def long_table(self) -> DataFrame:
        """Union all charts into long-format ``(section, category, day, n, pct)`` rows, with nulls in unused columns."""
        sections = {
            "peak": self.peak(),
            "daily_volume": self.daily_volume(),
            "window_sentiment": self.sentiment_distribution(),
            "sentiment_trend": self.sentiment_trend(),
            "content_type": self.content_type_share(),
            "content_trend": self.content_type_trend(),
            "total": self.totals()
            .toDF("days", "posts")
            .unpivot([], ["posts", "days"], "category", "n"),
        }
        return reduce(
            DataFrame.unionByName,
            (_to_report_section(name, chart) for name, chart in sections.items()),
        )


def _sum_counts_by(counts: DataFrame, *columns: str) -> DataFrame:
    return counts.groupBy(*columns).agg(F.sum("count").alias("n_posts"))


def _to_report_section(section: str, chart: DataFrame) -> DataFrame:
    chart = chart.withColumnsRenamed(
        {"sentiment": "category", "content_type": "category", "n_posts": "n"}
    )
    missing_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in REPORT_COLUMNS.items()
        if name not in chart.columns
    }
    return chart.withColumns(missing_columns).select(
        lit(section).alias("section"), *REPORT_COLUMNS
    )
