"""Stateless streaming jobs that process each row independently and append it to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from moodtide.ml.persistence import load_model
from moodtide.ml.scoring import score_texts
from moodtide.operators.feed import ON_TIME, with_arrival_status
from moodtide.operators.labelling import enrich_posts, with_sentiment
from moodtide.operators.text import Lemmatizer
from moodtide.operators.trends import with_day
from moodtide.plans.ingestion import sorted_out
from moodtide.scaling.workspace import cached
from moodtide.sources.lines import number_lines
from moodtide.streaming.base import StreamingJob


class EnrichFeed(StreamingJob):
    """Lemmatizes and labels every delivery in the feed."""

    def __init__(self, spark: SparkSession, folder: str, lemmatizer: Lemmatizer):
        super().__init__(spark, folder)
        self._lemmatizer = lemmatizer

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._append("labelled", enrich_posts(batch_df, self._lemmatizer), batch_id)

    def result(self) -> DataFrame:
        return self._appended("labelled")


class ScoreRequests(StreamingJob):
    """Scores every submitted text with the saved model, which is loaded once before the stream starts."""

    def __init__(
        self, spark: SparkSession, folder: str, model_path: str, lemmatizer: Lemmatizer
    ):
        super().__init__(spark, folder)
        self._model = load_model(spark, model_path)
        self._lemmatizer = lemmatizer

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._append(
            "answers", score_texts(batch_df, self._model, self._lemmatizer), batch_id
        )

    def result(self) -> DataFrame:
        return self._appended("answers")


class LateArrivals(StreamingJob):
    """Routes deliveries that arrive before their day's cutoff to ``main``, and late or undated ones to ``backfill``."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_arrival_status(with_day(stream))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_on_time = col("status") == ON_TIME
        with cached(batch_df):
            self._append("main", batch_df.filter(is_on_time), batch_id)
            self._append("backfill", batch_df.filter(~is_on_time), batch_id)

    def main(self) -> DataFrame:
        """Return the on-time deliveries."""
        return self._appended("main")

    def backfill(self) -> DataFrame:
        """Return the late and undated deliveries with their ``status``."""
        return self._appended("backfill")

    def result(self) -> DataFrame:
        """Count deliveries by day and status across both tables."""
        return (
            self.main()
            .unionByName(self.backfill())
            .groupBy("day", "status")
            .agg(count("*").alias("n_deliveries"))
        )


class IngestCsvFiles(StreamingJob):
    """Labels the posts in each CSV file from ``read_lines_stream`` and quarantines malformed lines."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with sorted_out(number_lines(batch_df).drop("split_start")) as (
            posts,
            malformed_lines,
        ):
            self._append("posts", with_sentiment(posts), batch_id)
            self._append("quarantine", malformed_lines, batch_id)

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their file name, line number and status."""
        return self._appended("quarantine")

    def result(self) -> DataFrame:
        return self._appended("posts")
