"""Test each built-in corpus query and pipeline stage on empty tables and synthetic ones with nulls in every column."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from moodtide.llm import queries
from moodtide.sources.tables import literal_table, read_table, table_path
from tests.llm.texts import with_extra_columns

TEXT = "the same few words in every row"
TABLES = {
    "documents": (
        (100, TEXT, "en", "web", 31),
        "doc_id long, text string, lang string, source string, n_chars long",
    ),
    "labels": ((100, 1, 0), "doc_id long, quality int, toxic int"),
    "benchmark": ((1, "same few"), "item_id long, text string"),
    "embeddings": (
        (100, [1.0, 2.0], 3),
        "vec_id long, embedding array<float>, label int",
    ),
    "pages": (
        (1, "http://a.example.com/x", "<p>hi</p>"),
        "page_id long, url string, html string",
    ),
}
CONFLICTING_COLUMNS = (
    "held_out",
    "score",
    "size",
    "shard",
    "kept",
    "host",
    "n_tokens",
    "n_words",
    "ids",
    "component_id",
    "cell",
)
EXPECTED_ROW_COUNTS = {
    queries.toxicity_scores: 7,
    queries.document_languages: 7,
    queries.language_model_scores: 7,
    queries.piece_round_trip: 7,
    queries.benchmark_overlap: 7,
    queries.nearest_embeddings: 0,
    queries.document_shards: 7,
    queries.near_duplicates: 7,
    queries.url_verdicts: 5,
}


@pytest.fixture(
    scope="module", params=[False, True], ids=["empty", "nulls and repeats"]
)
def tables(spark, request, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    for name, (row, schema) in TABLES.items():
        rows = [
            row,
            row,
            *(
                (*row[:null_index], None, *row[null_index + 1 :])
                for null_index in range(len(row))
            ),
        ]
        df = with_extra_columns(
            literal_table(spark, rows * request.param, schema), *CONFLICTING_COLUMNS
        )
        df.write.parquet(table_path(data_dir, name))
    return data_dir, request.param


@pytest.mark.parametrize("query", EXPECTED_ROW_COUNTS)
def test_query_handles_empty_input_nulls_and_duplicates(spark, tables, query):
    data_dir, has_rows = tables
    rows = (
        query(spark, data_dir)
        .drop("doc_id", "page_id", "component_id", "grown_shard", "rule")
        .collect()
    )
    assert len(rows) == EXPECTED_ROW_COUNTS[query] * has_rows
    assert all(None not in row or row.host == "" for row in rows)


@pytest.mark.parametrize(
    ("stage", "n_rows"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [7, 6, 3, 7, 7])),
)
def test_standalone_stage_handles_empty_input_nulls_and_duplicates(
    spark, tables, stage, n_rows
):
    data_dir, has_rows = tables
    result = stage(spark, read_table(spark, data_dir, "documents"), data_dir)
    assert len(result.filter(col("score") == "score").collect()) == n_rows * has_rows
