"""Tests for batch job output, idempotency and resuming after interruption."""

import datetime
from collections import Counter
from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from moodtide.ml.persistence import get_model_folder
from moodtide.operators.labelling import with_labels
from moodtide.operators.trends import with_day
from moodtide.plans import ingestion, labelling, reporting, storage, workflows
from moodtide.queries.dashboard import POSTS_TO_REPORT_SQL
from moodtide.queries.inputs import read_lemmatizer
from moodtide.session import settings
from moodtide.sources.csv import read_csv, read_posts_csv, write_csv
from moodtide.sources.lines import read_lines
from moodtide.sources.tables import (
    literal_table,
    read_day_partitions,
    read_table,
    table_path,
)
from tests import odd_tables
from tests.comparing import assert_matches_sql, connect
from tests.helpers import to_multiset, count_jobs


@pytest.fixture
def posts(spark, odd_dir):
    return read_table(spark, odd_dir, "posts")


@pytest.fixture
def inputs(odd_dir):
    return table_path(odd_dir, "posts"), table_path(odd_dir, "lemma_forms")


def get_data_file_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def test_labelling_fails_before_writing_when_filtered_text_is_missing(
    spark, odd_dir, posts, inputs, tmp_path
):
    source = str(tmp_path / "in")
    target = tmp_path / "out"
    write_csv(posts.drop("filtered_text"), source)
    with pytest.raises(ValueError, match="filtered_text"):
        labelling.enrich(spark, source, str(target), read_lemmatizer(spark, odd_dir))
    with pytest.raises(ValueError, match="filtered_text"):
        workflows.posts_to_report(spark, source, inputs[1], str(target))
    assert not target.exists()


def test_publish_is_idempotent_in_place(spark, posts, inputs, tmp_path):
    published_dir = str(tmp_path / "published")
    expected = to_multiset(posts.drop("post_id", "user_name", "flag"))
    assert (
        to_multiset(
            labelling.publish(spark, inputs[0], published_dir, ["id", "user", "flag"])
        )
        == expected
    )
    assert (
        to_multiset(
            labelling.publish(
                spark, published_dir, published_dir + "/", single_file=True
            )
        )
        == expected
    )
    (part_file,) = get_data_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="would destroy the input"):
        labelling.publish(spark, str(part_file), published_dir)


@pytest.mark.parametrize(
    "kept",
    ["true", "false", "text IS NULL", r"concat(text, filtered_text) NOT LIKE '%\n%'"],
)
def test_publish_round_trips_null_blank_and_duplicate_rows(
    spark, posts, tmp_path, kept
):
    source = str(tmp_path / "in.parquet")
    published_dir = str(tmp_path / "out")
    df = posts.union(posts).filter(kept)
    df.write.parquet(source)
    labelling.publish(spark, source, published_dir, columns=[])
    assert to_multiset(read_posts_csv(spark, published_dir)) == to_multiset(df)


def test_directory_and_glob_reads_match_for_single_column_output(spark, tmp_path):
    source = str(tmp_path / "in.parquet")
    published_dir = str(tmp_path / "out")
    literal_table(spark, zip([None, "", " ", "a", "a"]), "text string").write.parquet(
        source
    )
    labelling.publish(spark, source, published_dir)
    assert to_multiset(read_posts_csv(spark, published_dir)) == to_multiset(
        read_posts_csv(spark, f"{published_dir}/*.csv")
    )


@pytest.mark.parametrize("change", ["added", "edited"])
def test_published_directory_is_validated_after_modification(
    spark, inputs, tmp_path, change
):
    published_dir = tmp_path / "delivered"
    target = tmp_path / "out"
    labelling.publish(spark, inputs[0], str(published_dir))
    part_file = min(get_data_file_mtimes(published_dir))
    corrupt_file = part_file if change == "edited" else published_dir / "extra.csv"
    # Deliberately corrupt the file by replacing one quote, leaving its size unchanged.
    corrupt_file.write_bytes(part_file.read_bytes().replace(b'"', b"'", 1))
    corrupt_file.with_name(f".{corrupt_file.name}.crc").unlink(missing_ok=True)
    with pytest.raises(ValueError, match=f"{corrupt_file.name} is never closed"):
        labelling.publish(spark, str(published_dir), str(target))
    assert not target.exists()


def test_large_single_file_output_is_parsed_by_multiple_tasks(spark, inputs, tmp_path):
    expected = to_multiset(
        labelling.publish(spark, inputs[0], str(tmp_path), single_file=True)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        df = read_posts_csv(spark, str(tmp_path))
        assert to_multiset(df) == expected
        assert len(to_multiset(df.select(spark_partition_id()))) > 3


@pytest.mark.parametrize(
    ("n_posts", "n_lines", "is_cut"), [(600, 10, False), (30, 400, True)]
)
def test_small_partition_size_splits_published_files_only_for_long_posts(
    spark, tmp_path, n_posts, n_lines, is_cut
):
    # Synthetic posts.
    expected = [
        (i % 7, [None, "", '"a" line,\n' * n_lines][min(i % 10, 2)])
        for i in range(n_posts)
    ]
    source = str(tmp_path / "in.parquet")
    published_dir = str(tmp_path / "out")
    schema = "post_id long, text string"
    literal_table(spark, expected, schema).coalesce(1).write.parquet(source)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        labelling.publish(spark, source, published_dir, columns=[])
        assert (
            count_jobs(spark, partial(read_csv, spark, published_dir, schema)) > 0
        ) == is_cut
        rows = (
            read_csv(spark, published_dir, schema)
            .select("*", spark_partition_id())
            .collect()
        )
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert len({partition_id for *_, partition_id in rows}) > 3


def test_polarity_file_has_three_ordered_lines(posts, tmp_path):
    reporting.write_polarity_counts(posts, str(tmp_path / "counts"))
    reporting.write_polarity_counts(
        posts.filter("target = 4").limit(7), str(tmp_path / "counts")
    )
    assert [path.read_text() for path in get_data_file_mtimes(tmp_path)] == [
        "0\t0\n2\t0\n4\t7\n"
    ]


def test_reingestion_adds_only_missing_rows(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "post_lines")
    for batch_df in (lines.filter("line_no < 3"), lines, lines):
        valid_df, quarantined_df = ingestion.ingest(
            batch_df, str(tmp_path / "posts"), str(tmp_path / "quarantine")
        )
    assert to_multiset(valid_df.select("line_id")) + to_multiset(
        quarantined_df.select("line_id")
    ) == to_multiset(lines.filter("line_no > 1").select("line_id"))
    assert to_multiset(quarantined_df.select(lines.columns)) < to_multiset(lines)


def test_ingests_distinct_files_with_same_name_or_path(spark, tmp_path):
    for day, post_ids in (
        ("mon", [1, 2, 3]),
        ("tue", [1, 12, 13, 14]),
        ("tue", [21, 22]),
        ("mon", [1, 2, 3]),
    ):
        (tmp_path / day).mkdir(exist_ok=True)
        (tmp_path / day / "export.csv").write_text(
            "\n".join(
                [odd_tables.HEADER, *(f"0,{post_id},,,,a,a" for post_id in post_ids)]
            )
        )
        valid_df, _ = ingestion.ingest(
            read_lines(spark, str(tmp_path / day)),
            f"{tmp_path}/posts",
            f"{tmp_path}/bad",
        )
    assert sorted(row.post_id for row in valid_df.collect()) == [
        1,
        1,
        2,
        3,
        12,
        13,
        14,
        21,
        22,
    ]


def test_reload_appends_late_and_undated_posts_once_without_overwriting(
    spark, posts, tmp_path
):
    day = datetime.date(2023, 4, 3)
    path = str(tmp_path / "days")
    late_and_undated_rows = [
        (1, 0, None, None, "ann", "undated", None),
        (2, 0, odd_tables.date_text(0), None, "ann", "late", None),
    ]
    day_df = with_day(posts).filter(col("day") == day).drop("day")
    reload_df = day_df.union(
        literal_table(spark, late_and_undated_rows, posts.schema.toDDL())
    )
    storage.store_by_day(posts, path)
    for _ in range(2):
        storage.store_by_day(reload_df, path, replace=[day])
    with pytest.raises(ValueError, match="no posts to replace 2023-04-04"):
        storage.store_by_day(reload_df, path, replace=[day.replace(day=4)])
    stored_df = read_day_partitions(spark, path, storage.DAY_TABLE_SCHEMA)
    assert to_multiset(stored_df.select("post_id")) == to_multiset(
        posts.select("post_id")
    ) + Counter([(1,), (2,)])


def test_single_day_overwrite_and_read_skip_other_partitions(spark, posts, tmp_path):
    day = datetime.date(2023, 4, 3)
    path = str(tmp_path)
    storage.store_by_day(posts, path)
    other_partition_mtimes = {
        file: mtime
        for file, mtime in get_data_file_mtimes(tmp_path).items()
        if file.parent.name != f"day={day}"
    }
    storage.store_by_day(
        with_day(posts).filter(col("day") == day).limit(5), path, replace=[day]
    )
    assert other_partition_mtimes.items() < get_data_file_mtimes(tmp_path).items()

    for file in other_partition_mtimes:
        # Corrupt the other partitions so the read fails unless they are pruned.
        file.write_bytes(b"not parquet")
    assert (
        len(
            read_day_partitions(
                spark, path, storage.DAY_TABLE_SCHEMA, day, day
            ).collect()
        )
        == 5
    )


def test_counts_stay_consistent_after_partial_and_repeated_merges_with_delayed_refresh(
    spark, odd_dir, posts, tmp_path
):
    feed = read_table(spark, odd_dir, "post_feed")
    table = storage.posts_table(spark, f"{tmp_path}/posts")
    counts = storage.daily_counts_table(spark, f"{tmp_path}/counts")
    table.replace(posts)
    storage.refresh_counts(counts, table)
    storage.merge_feed(table, feed.filter("delivery_id < 40"))
    storage.merge_feed(table, feed)
    merged = to_multiset(table.read())
    storage.merge_feed(table, feed)
    storage.refresh_counts(counts, table)
    storage.refresh_counts(counts, table)
    assert to_multiset(table.read()) == merged
    assert (
        to_multiset(counts.read())
        == to_multiset(storage.count_daily_sentiment(table.read()))
        != to_multiset(counts.read(0))
    )


def test_relabel_updates_only_labels(spark, posts, tmp_path):
    table = storage.posts_table(spark, str(tmp_path))
    table.replace(with_labels(posts))
    storage.relabel(table)
    assert to_multiset(table.read()) == to_multiset(
        with_labels(posts, whole_words=True)
    )
    assert to_multiset(table.read(0)) == to_multiset(with_labels(posts))


def test_interrupted_report_workflow_resumes_after_last_completed_stage(
    spark, odd_dir, inputs, tmp_path
):
    def interrupt_mid_write(spark, source, folder):
        Path(folder).mkdir()
        # Simulate the partial output left by a killed task.
        Path(folder, "part-00000.csv").write_text(
            'date_text,sentiment,content_type\n"cut off'
        )
        raise KeyboardInterrupt

    with mock.patch.object(labelling, "publish", interrupt_mid_write), pytest.raises(
        KeyboardInterrupt
    ):
        workflows.posts_to_report(spark, *inputs, str(tmp_path))
    labelled_mtimes = get_data_file_mtimes(tmp_path / "labelled")
    assert_matches_sql(
        workflows.posts_to_report(spark, *inputs, str(tmp_path)),
        connect(odd_dir),
        POSTS_TO_REPORT_SQL,
    )
    assert get_data_file_mtimes(tmp_path / "labelled") == labelled_mtimes


def test_opening_report_stage_outputs_triggers_no_spark_jobs(spark, inputs, tmp_path):
    workflows.posts_to_report(spark, *inputs, str(tmp_path))
    for folder in (f"{tmp_path}/labelled", f"{tmp_path}/published/"):
        assert (
            count_jobs(
                spark,
                partial(read_csv, spark, folder, read_posts_csv(spark, folder).schema),
            )
            == 0
        )


def test_stages_rerun_when_input_or_settings_change(spark, tmp_path):
    source = tmp_path / "input.csv"
    run_counts = Counter()

    def run_stages(setting):
        runner = workflows.StageRunner(spark, str(tmp_path / "work"), [str(source)])
        runner.run("first", lambda folder: run_counts.update(["first"]))
        runner.run("second", lambda folder: run_counts.update(["second"]), setting)
        return run_counts["first"], run_counts["second"]

    source.write_text("a")
    assert [run_stages(1), run_stages(1), run_stages(2)] == [(1, 1), (1, 1), (1, 2)]
    source.write_text("ab")
    assert [run_stages(2), run_stages(1), run_stages(2)] == [(2, 3), (2, 4), (2, 5)]


def test_interrupted_model_workflow_retrains_without_relabelling(
    spark, inputs, tmp_path
):
    with mock.patch(
        "moodtide.sources.files.publish_text", side_effect=KeyboardInterrupt
    ):
        with pytest.raises(KeyboardInterrupt):
            workflows.posts_to_model(spark, *inputs, str(tmp_path))
    labelled_mtimes = get_data_file_mtimes(tmp_path / "labelled")
    partial_model_mtimes = get_data_file_mtimes(tmp_path / "model")
    assert (
        workflows.posts_to_model(spark, *inputs, str(tmp_path)).metrics.first().accuracy
        == 1
    )
    assert get_data_file_mtimes(tmp_path / "labelled") == labelled_mtimes
    assert (
        not get_data_file_mtimes(
            Path(get_model_folder(spark, str(tmp_path / "model")))
        ).keys()
        & partial_model_mtimes.keys()
    )


def test_day_partition_of_identical_posts_is_written_by_multiple_tasks(spark, tmp_path):
    post = {
        "post_id": 1,
        "date_text": odd_tables.date_text(0),
        "user_name": "bot",
        "text": "same",
    }
    duplicates_df = spark.range(8000, numPartitions=16).select(
        [lit(value).alias(name) for name, value in post.items()]
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        storage.store_by_day(duplicates_df, str(tmp_path))
    row_counts = [
        pq.read_metadata(file).num_rows for file in get_data_file_mtimes(tmp_path)
    ]
    assert sum(row_counts) == 8000
    assert max(row_counts) <= 1500


@pytest.mark.parametrize(
    ("stop_list", "expected"), [(None, "the day's great"), (["The"], "day's great")]
)
def test_raw_posts_are_prepared_for_labelling(spark, tmp_path, stop_list, expected):
    # Synthetic post.
    (tmp_path / "raw.csv").write_text(
        "target,user,text\r\n4,ann,@bob The day's  GREAT! http://x.example \r\n"
    )
    stop_words = stop_list and literal_table(spark, zip(stop_list), "word string")
    prepared_df = labelling.prepare(
        spark, str(tmp_path / "raw.csv"), str(tmp_path / "out"), stop_words
    )
    assert prepared_df.columns == ["target", "user_name", "text", "filtered_text"]
    assert prepared_df.first().filtered_text == expected
