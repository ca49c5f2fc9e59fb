"""Test that shard assignments are balanced, complete, contiguous and deterministic."""

import re
import zlib

import pytest
from pyspark.sql.functions import col, concat, lit, repeat, spark_partition_id, when

from moodtide.llm import queries
from moodtide.llm.sharding import assign_shards, write_shards
from moodtide.session import settings
from moodtide.sources.tables import literal_table, read_table
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_extra_columns,
)


def assert_shards_balanced_and_contiguous(sharded, n_shards, tolerance=0.002):
    rows = sharded.select("size", "shard", "slot").toPandas()
    target_size = rows["size"].sum() / n_shards
    shard_sizes = (
        rows.groupby("shard")["size"].sum().reindex(range(n_shards), fill_value=0)
    )
    assert shard_sizes.sum() == rows["size"].sum()
    assert (shard_sizes - target_size).abs().max() <= max(
        tolerance * target_size, rows["size"].max()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in rows.groupby("shard").slot
    )


def test_heavily_duplicated_text_is_spread_across_shards_and_partitions(spark):
    unique_text = concat(
        col("id").cast("string"), repeat(lit("é"), (col("id") % 40).cast("int"))
    )
    text = when(col("id") % 3 == 0, "a text that was copied again and again").otherwise(
        unique_text
    )
    docs = spark.range(90_000).select(col("id").alias("doc_id"), text.alias("text"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded = assign_shards(docs, 7)
        assert_shards_balanced_and_contiguous(sharded, 7)
        assert (
            max(
                row["count"]
                for row in sharded.groupBy(spark_partition_id()).count().collect()
            )
            < 90_000 / 6
        )


def test_sharding_preserves_edge_case_and_duplicate_rows_and_is_independent_of_partitioning(
    spark,
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 3),
        (0, None),
        (None, "no id"),
        (None, "no id"),
    ]
    docs = with_extra_columns(
        literal_table(spark, rows, "doc_id long, text string"), "prefix", "shift"
    )
    sharded = assign_shards(with_extra_columns(docs, "size", "shard", "slot"), 4)
    assert_shards_balanced_and_contiguous(sharded, 4)
    assert to_multiset(sharded.drop("size", "shard", "slot")) == to_multiset(docs)
    assert to_multiset(sharded) == to_multiset(assign_shards(docs.repartition(3), 4))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    write_shards(documents(spark, map(str, range(100))), str(tmp_path / "out"), 3)
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("out/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert_shards_balanced_and_contiguous(spark.read.parquet(str(tmp_path / "out")), 3)


@pytest.mark.parametrize("tables", ["small_dir", "large_dir"])
def test_shards_all_documents_with_one_shuffle_and_no_python_udfs(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sharded = queries.document_shards(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(sharded))
    assert get_physical_plan(sharded).count("Exchange hashpartitioning(shift") == 1
    assert_shards_balanced_and_contiguous(sharded, 40)
    texts = [
        row.text.encode()
        for row in collect_sorted_by_id(read_table(spark, data_dir, "documents"))
    ]
    assert [row[1:3] for row in collect_sorted_by_id(sharded)] == [
        (len(text) + 16, zlib.crc32(text)) for text in texts
    ]
