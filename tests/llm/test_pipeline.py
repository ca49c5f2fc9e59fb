"""Test the corpus pipeline stage by stage, using synthetic documents that exercise each stage."""

import random

import pytest

import corpus_pipeline
from moodtide.llm.lm_scoring import fit_ngram_model
from moodtide.llm.near_dedup import near_duplicate_classes
from moodtide.llm.pieces import PieceModel
from moodtide.llm.scratch import materialize
from moodtide.llm.sharding import assign_shards
from moodtide.sources.tables import literal_table, read_table, table_path
from tests.helpers import to_multiset
from tests.llm.texts import generate_text, with_extra_columns
from tests.test_lost_work import (
    inject_first_attempt_failure,
    simulate_executor_data_loss,
)

BENCHMARK_ITEM = "which of these ten made up words does not belong here"


def write_tables(spark, data_dir, rows):
    tables = {
        "documents": (
            rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": (
            [(row[0], 1, int(row[0] == 20)) for row in rows],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": ([(1, BENCHMARK_ITEM)][: len(rows)], "item_id long, text string"),
    }
    for name, (table_rows, schema) in tables.items():
        df = with_extra_columns(
            literal_table(spark, table_rows, schema), "score", "kept"
        )
        df.write.parquet(table_path(str(data_dir), name))
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    texts = {doc_id: generate_text(random.Random(doc_id), 120) for doc_id in range(20)}
    texts |= {
        20: "you stupid worthless idiot",
        21: None,
        22: "",
        23: "12 345",
        24: texts[0],
        25: f"{texts[1]} more",
    }
    texts |= {
        26: BENCHMARK_ITEM,
        27: f"{generate_text(random.Random(27), 200_000)} {BENCHMARK_ITEM}",
    }
    rows = [
        (doc_id, text, "en" if doc_id else None, None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    data_dir = write_tables(spark, tmp_path, [*rows, rows[2]])

    docs, removed_ids = read_table(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, data_dir), name)
        removed_ids[name] = sorted(
            doc_id
            for (doc_id,) in to_multiset(docs.select("doc_id"))
            - to_multiset(result.select("doc_id"))
        )
        assert result.dtypes == docs.dtypes or name == "sentencepiece"
        docs = result
    assert list(removed_ids.values()) == [[20], [21, 22, 23], [2, 24, 25], [26], []]
    for row in PieceModel.load(spark).decode(docs).collect():
        assert row.decoded == texts[row.doc_id].replace(BENCHMARK_ITEM, "\n")
        assert (row.n_chars, row.n_tokens, row.score) == (
            len(row.decoded),
            len(row.ids),
            "score",
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()


def test_retains_most_of_typical_corpus_without_duplicates(spark, small_dir):
    ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, small_dir).select("doc_id").collect()
    ]
    assert (
        len(set(ids))
        == len(ids)
        > 0.7 * read_table(spark, small_dir, "documents").count()
    )


@pytest.mark.parametrize(
    "operator",
    [
        near_duplicate_classes,
        lambda docs: fit_ngram_model(docs).score(docs),
        lambda docs: assign_shards(docs, 5),
    ],
    ids=["near duplicates", "scores", "shards"],
)
def test_multi_shuffle_jobs_recover_from_task_failure_and_executor_loss(
    spark, small_dir, operator
):
    docs = read_table(spark, small_dir, "documents")
    expected = to_multiset(operator(docs))
    result = operator(inject_first_attempt_failure(docs))
    assert to_multiset(result) == expected
    simulate_executor_data_loss(spark)
    assert to_multiset(result) == expected
