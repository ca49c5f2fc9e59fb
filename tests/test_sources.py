"""Tests for CSV I/O, the line reader, versioned tables and the shared checkpoint directory."""

import csv
import itertools
import os
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, spark_partition_id

from moodtide.queries.files import csv_scan
from moodtide.scaling.workspace import (
    CHECKPOINT_DIR_KEY,
    truncate_lineage,
    new_scratch_path,
    get_checkpoint_dir,
)
from moodtide.session import settings
from moodtide.sources.commits import LOG_FOLDER, CommitLog
from moodtide.sources.csv import read_csv, read_posts_csv, write_csv
from moodtide.sources.lines import read_lines
from moodtide.sources.tables import literal_table, read_input, read_table
from moodtide.sources.versioned import VersionedTable
from tests.helpers import to_multiset, count_jobs


@pytest.mark.parametrize("split_bytes", ["128m", "1500"])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, split_bytes):
    alphabet = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "N", "\ufeff", "\0", "😀"]
    values = [None] + [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    rows = [(value, i, value) for i, value in enumerate(values)] + [
        (None, None, None),
        ("a", None, "b"),
    ]
    df = literal_table(spark, rows, "a string, n int, b string")
    write_csv(df, str(tmp_path / "out"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert to_multiset(
            read_csv(spark, str(tmp_path / "out"), df.schema)
        ) == Counter(rows)
    single_line_rows = [row for row in rows if not {"\n", "\r"} & set(row[0] or "")]
    write_csv(
        literal_table(spark, single_line_rows, "a string, n int, b string"),
        str(tmp_path / "plain"),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert to_multiset(
            read_csv(spark, str(tmp_path / "plain"), df.schema)
        ) == Counter(single_line_rows)


def test_single_file_write_produces_standard_csv_and_overwrites_existing_output(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    write_csv(spark.range(50), str(output_dir))
    df = literal_table(spark, [(1, 'a "b"\nc\\'), (2, " d")], "id int, text string")
    write_csv(df, str(output_dir), single_file=True)
    (part_file,) = output_dir.glob("*.csv")
    with part_file.open(newline="") as file:
        assert sorted(csv.reader(file)) == [
            ["1", 'a "b"\nc\\'],
            ["2", " d"],
            ["id", "text"],
        ]


def test_source_csv_columns_are_mapped_to_posts_schema(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(
        b"\xef\xbb\xbftarget,id,date,user,text\r\n4,5000000001,today,ann,007\r\n"
    )
    posts = read_posts_csv(spark, str(path))
    assert posts.first().asDict() == dict(
        target=4, post_id=5000000001, date_text="today", user_name="ann", text="007"
    )
    assert dict(read_csv(spark, str(path)).dtypes)["text"] == "int"
    with pytest.raises(ValueError, match="flag, filtered_text"):
        read_input(spark, str(path), ["text", "flag", "filtered_text"])


def test_inferred_schema_matches_declared_schema(spark, small_dir):
    csv_df = csv_scan(spark, small_dir)
    posts = read_table(spark, small_dir, "posts")
    assert csv_df.dtypes == posts.dtypes
    assert to_multiset(csv_df) == to_multiset(posts)


@pytest.mark.parametrize(
    "filler",
    ["plain", '"two"\nlines', "a field longer than several splits\n" * 200],
    ids=len,
)
def test_large_file_is_parsed_in_multiple_partitions(spark, tmp_path, filler):
    expected = [
        (i, filler if i % (len(filler) // 10 + 2) == 1 else "x") for i in range(1500)
    ]
    with (tmp_path / "large.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("id", "text"), *expected])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        rows = (
            read_csv(spark, str(tmp_path), "id long, text string")
            .select("*", spark_partition_id())
            .collect()
        )
    assert sorted(row[:2] for row in rows) == expected
    assert len({partition_id for *_, partition_id in rows}) > 3


@pytest.mark.parametrize(
    "bad_lines",
    [
        ['0,2,"open quote'],
        ['0,2,"open quote', "0,3,swallowed", '0,4,"another'],
        ["0,5.12E+09,mangled id"],
        ["0,2,extra,field"],
        ["0,2"],
        ['0,2,"two\nlines"', "0,3,extra,field"],
    ],
)
def test_malformed_record_raises_error_with_file_name(spark, tmp_path, bad_lines):
    # These lines are intentionally malformed.
    (tmp_path / "export.csv").write_text(
        "\n".join(["target,id,text", "4,1,good", *bad_lines, "4,9,good"])
    )
    with pytest.raises(Exception, match="export.csv"):
        read_posts_csv(spark, str(tmp_path)).select("post_id").collect()


@pytest.mark.parametrize(
    "text", ["plain", 'a "quoted" word', "two\nlines", "lone\rreturn"]
)
def test_quote_validation_uses_one_shuffle_and_preserves_null_empty_and_duplicate_rows(
    spark, tmp_path, text
):
    # Synthetic test files.
    record = '1,"{}"\n'.format(text.replace('"', '""'))
    (tmp_path / "posts.csv").write_text(f'id,text\n{record}{record},\n2,""\n')
    (tmp_path / "no posts.csv").write_text("id,text\n")
    assert (
        count_jobs(
            spark, lambda: read_csv(spark, str(tmp_path), "id long, text string")
        )
        <= 2
    )
    assert to_multiset(read_posts_csv(spark, str(tmp_path))) == Counter(
        [(1, text), (1, text), (None, None), (2, "")]
    )


def test_unclosed_quote_error_reports_first_malformed_file_regardless_of_size(
    spark, tmp_path
):
    # The last two files are intentionally malformed.
    for name, body in {
        "a": '1,"two\nlines"\n' * 50,
        "b": '2,"open\n',
        "c": '3,"open and longer\n',
    }.items():
        (tmp_path / f"{name}.csv").write_text(f"id,text\n{body}")
    with pytest.raises(ValueError, match="/b.csv is never closed"):
        read_csv(spark, str(tmp_path), "id long, text string")


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("text,flag\na,b\n")
    (tmp_path / "b.csv").write_text("flag,text\nb,a\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_posts_csv(spark, str(tmp_path)).collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "big 100%+.csv": [f"line {i}\r" if i % 7 else "" for i in range(1, 400)],
        "small.csv": ["only"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        numbered_lines = to_multiset(read_lines(spark, str(tmp_path)).drop("file_path"))
    assert numbered_lines == Counter(
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    )


def pairs(spark, *rows):
    return literal_table(spark, rows, "id long, value string")


def test_upsert_replaces_all_rows_for_key_and_keeps_old_versions_readable(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.replace(pairs(spark, (1, "a"), (1, "b"), (2, "c"), (2, "c")))
    table.upsert(pairs(spark, (1, "d"), (3, "e")))
    table.upsert(pairs(spark, (3, None)))
    assert to_multiset(table.read()) == Counter(
        [(1, "d"), (2, "c"), (2, "c"), (3, None)]
    )
    assert to_multiset(table.read(1)) == Counter(
        [(1, "d"), (2, "c"), (2, "c"), (3, "e")]
    )
    assert to_multiset(table.displaced(1)) == Counter([(1, "a"), (1, "b")])


@pytest.mark.parametrize("has_base", [False, True])
def test_upserts_are_compacted_without_rewriting_base(spark, tmp_path, has_base):
    table = VersionedTable(spark, str(tmp_path), ["id"], fan_in=2)
    expected = {}
    for version in range(9):
        rows = {version: "new", version // 2: f"edit {version}"}
        (table.replace if has_base and version == 0 else table.upsert)(
            pairs(spark, *rows.items())
        )
        if version:
            assert dict(table.displaced(version).collect()) == {
                key: expected[key] for key in rows if key in expected
            }
        expected |= rows
    assert to_multiset(table.read()) == Counter(expected.items())
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(active_dirs) == 2
    superseded_dirs = {Path(folder).name for folder in table.superseded_folders()}
    last_upsert_dir = Path(table.upserted(8).inputFiles()[0]).parent.name
    assert superseded_dirs == set(os.listdir(tmp_path)) - active_dirs - {
        last_upsert_dir,
        LOG_FOLDER,
    }


@pytest.mark.parametrize("hint", ["", "4"])
def test_commit_log_finds_latest_commit_with_empty_or_stale_hint(spark, tmp_path, hint):
    log = CommitLog(spark, str(tmp_path))
    for version in (4, 5):
        log.commit(version, {"version": version})
    (tmp_path / LOG_FOLDER / "recent").write_text(hint)
    assert log.read() == {"version": 5}
    with pytest.raises(FileExistsError):
        log.commit(5, "from a second writer")


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(spark, (1, "old")))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", raise_error("disk full").cast("string"))
        )
    with mock.patch.object(
        CommitLog, "commit", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        table.upsert(pairs(spark, (1, "written but never committed")))
    assert to_multiset(table.read()) == Counter([(1, "old")])

    table.upsert(pairs(spark, (1, "new")))
    table.upsert(pairs(spark, (1, "the same version again")), version=1)
    assert to_multiset(VersionedTable(spark, str(tmp_path), ["id"]).read()) == Counter(
        [(1, "new")]
    )


def test_scratch_paths_and_checkpoints_use_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert Path(new_scratch_path(spark, "x")).parent == checkpoint_dir
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = truncate_lineage(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(session)


def test_cluster_checkpoint_dir_accepts_shared_mount_and_rejects_node_local_disk(
    spark, tmp_path
):
    with mock.patch.object(spark.sparkContext, "master", "yarn"):
        with mock.patch.object(
            type(spark.conf), "get", return_value=f"file:{tmp_path}/mounted"
        ):
            assert get_checkpoint_dir(spark) == f"file:{tmp_path}/mounted"
        with mock.patch.object(type(spark.conf), "get", return_value=f"{tmp_path}/own"):
            # Simulate node-local storage, where executor writes are not visible to the driver.
            with mock.patch("pyspark.sql.DataFrameWriter.csv"), pytest.raises(
                RuntimeError, match="do not share"
            ):
                get_checkpoint_dir(spark)
