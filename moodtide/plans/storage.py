"""Maintain stored posts and their derived counts, handling late-arriving data, updates and relabelling."""

import datetime
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    lit,
    md5,
    struct,
    to_json,
)

from moodtide.operators.feed import get_latest_deliveries
from moodtide.operators.labelling import label_changes, with_labels, with_sentiment
from moodtide.operators.trends import dated, with_day
from moodtide.scaling.joins import SkewAwareLookupJoin
from moodtide.scaling.partitions import repartition_by_salted_range
from moodtide.scaling.workspace import cached
from moodtide.sources import files
from moodtide.sources.schemas import POST_COLUMNS, require_columns
from moodtide.sources.tables import read_day_partitions, write_day_partitions
from moodtide.sources.versioned import VersionedTable

DAY_TABLE_SCHEMA = (
    "post_id long, day date, user_name string, text string, sentiment string"
)


def store_by_day(
    posts: DataFrame, path: str, replace: Collection[datetime.date] = ()
) -> None:
    """Write posts with their sentiment, partitioned by day. Only the partitions in ``replace`` are overwritten.

    Other posts, such as the late-arriving and undated ones in every batch, are appended unless already stored, so
    loads are idempotent. The input must contain posts for every day in ``replace``.
    """
    spark, day = posts.sparkSession, col("day")
    df = with_day(posts).select(col("post_id").cast("long"), "day", "user_name", "text")

    def write_partitions(batch_df: DataFrame, mode: str) -> None:
        write_day_partitions(
            with_sentiment(repartition_by_salted_range(batch_df, "day")), path, mode
        )

    if not files.exists(spark, path):
        write_partitions(df, "append")
        return
    with cached(df):
        input_days = {row.day for row in df.select("day").distinct().collect()}
        if missing_days := set(replace) - input_days:
            raise ValueError(f"There are no posts to replace {min(missing_days)} with")
        if append_days := input_days - set(replace):
            is_append_day = day.isin(*append_days) | (
                day.isNull() & lit(None in append_days)
            )
            row_hash = md5(to_json(struct(*df.columns))).alias("digest")
            existing_hashes = (
                read_day_partitions(spark, path, DAY_TABLE_SCHEMA)
                .filter(is_append_day)
                .select(row_hash)
            )
            lookup_join = SkewAwareLookupJoin(
                df.filter(is_append_day).select("*", row_hash), "digest"
            )
            write_partitions(
                lookup_join.join(existing_hashes, "left_anti").drop("digest"), "append"
            )
        if replace:
            write_partitions(df.filter(day.isin(*replace)), "overwrite")


def posts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned posts table at ``path``, keyed by ``post_id``."""
    return VersionedTable(spark, path, ["post_id"])


def daily_counts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned counts table at ``path``, keyed by ``day`` and ``sentiment``."""
    return VersionedTable(spark, path, ["day", "sentiment"])


def merge_feed(table: VersionedTable, feed: DataFrame) -> None:
    """Upsert the latest delivery of each post, replacing its existing rows. Only the upserted rows are written."""
    columns = table.columns() or POST_COLUMNS
    value_columns = [name for name in columns if name != "post_id"]
    table.upsert(
        get_latest_deliveries(require_columns(feed, columns), value_columns).select(
            *columns
        )
    )


def read_with_origin(table: VersionedTable) -> DataFrame:
    """Read the posts with an ``origin`` column showing whether the last merge kept, updated or inserted each row."""
    version = table.version()
    upserted = table.upserted(version)
    if upserted is None or version == 0:
        return table.read().withColumn(
            "origin", lit("kept" if upserted is None else "inserted")
        )
    unchanged = SkewAwareLookupJoin(table.read(version - 1), "post_id").join(
        upserted.select("post_id"), "left_anti"
    )
    updated_ids = (
        table.displaced(version)
        .select("post_id")
        .distinct()
        .withColumn("origin", lit("updated"))
    )
    changed = upserted.join(updated_ids, "post_id", "left").fillna(
        {"origin": "inserted"}
    )
    return unchanged.withColumn("origin", lit("kept")).unionByName(changed)


def count_daily_sentiment(posts: DataFrame) -> DataFrame:
    """Count posts per day and keyword-based sentiment, excluding undated posts."""
    return (
        with_sentiment(dated(with_day(posts)))
        .groupBy("day", "sentiment")
        .agg(count("*").alias("n_posts"))
    )


def refresh_counts(
    counts: VersionedTable,
    source: VersionedTable,
    count_func: Callable[[DataFrame], DataFrame] = count_daily_sentiment,
) -> None:
    """Incrementally refresh the counts table from the rows that changed in ``source``.

    The counts table's version tracks the last source version processed. Each later upsert adds its new rows and
    subtracts the rows it replaced, so rerunning or resuming a refresh never double-counts.
    """
    counts_version = counts.version()
    source_version = source.version()
    for version in range(
        counts_version + 1 if counts_version >= 0 else max(source_version, 0),
        source_version + 1,
    ):
        upserted = source.upserted(version)
        if counts_version < 0 or upserted is None:
            counts.replace(count_func(source.read(version)), version)
            continue
        retractions = count_func(source.displaced(version))
        retractions = retractions.withColumns(
            {c: -col(c) for c in retractions.columns if c not in counts.key}
        )
        apply_count_deltas(
            counts, count_func(upserted).unionByName(retractions), version
        )


def apply_count_deltas(counts: VersionedTable, deltas: DataFrame, version: int) -> None:
    """Add ``deltas`` to the previous counts and write the result as ``version``, dropping groups that reach zero."""
    measures = [name for name in deltas.columns if name not in counts.key]
    if counts.has_version(version - 1):
        deltas = deltas.unionByName(counts.read(version - 1))
    totals = deltas.groupBy(counts.key).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    counts.replace(totals.filter(array_max(array(*measures)) > 0), version)


def relabel(table: VersionedTable, whole_words: bool = True) -> DataFrame:
    """Recompute the stored labels with the given matching mode, and return post counts per label transition.

    Labels are derived from ``lemmatized_text`` if the table has that column, and from ``text`` otherwise.
    """
    posts = table.read()
    text_column = "lemmatized_text" if "lemmatized_text" in posts.columns else "text"
    require_columns(posts, [text_column, "sentiment", "content_type"])
    table.replace(with_labels(posts, text_column, whole_words))
    return label_changes(posts, text_column, whole_words)
