"""Test benchmark decontamination against a brute-force sliding-window search. All items are synthetic."""

import hashlib
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from moodtide.llm import decontamination, queries
from moodtide.llm.decontamination import Benchmark
from moodtide.sources.tables import literal_table
from tests.comparing import assert_matches_sql, connect
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    split,
    with_extra_columns,
)

QUESTION = "What is the airspeed of an unladen swallow flying north in May"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items, **thresholds):
    return Benchmark(
        literal_table(spark, items, "item_id long, text string"), **thresholds
    )


def reference_contamination_hits(text, items, min_words, min_item_share):
    words = split(text, WORD_PATTERN)
    positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split(item_text, WORD_PATTERN)) for item_id, item_text in items
    ):
        width = min(min_words, math.ceil(min_item_share * len(item_words)))
        windows = [
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
            if item_words
        ]
        for start in range(len(words)):
            if words[start : start + width] in windows:
                positions.update(range(start, start + width))
                item_ids.add(item_id)
    return len(words), sorted(positions), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize(
    ("alphabet", "min_words", "min_item_share"), [("ab", 10, 1.0), ("abcdef", 4, 0.6)]
)
def test_hits_match_brute_force_search(
    spark, monkeypatch, either_lookup, alphabet, min_words, min_item_share
):
    monkeypatch.setattr(decontamination, "_AUTOMATON_WORDS", 120)
    rng = random.Random(0)

    def random_text(min_length, max_length):
        return " ".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    items = [(i % 12, random_text(3, 16)) for i in range(15)]
    items += [
        (20, random_text(130, 130)),
        (21, "ONE"),
        (22, "one"),
        (23, None),
        (24, "..."),
        (None, "la la"),
    ]
    texts = [random_text(0, 40) for _ in range(300)] + EDGE_CASE_TEXTS
    docs = with_extra_columns(
        documents(spark, texts), "n_words", "hit_words", "item_ids"
    )
    actual = collect_sorted_by_id(
        benchmark(
            spark, items, min_words=min_words, min_item_share=min_item_share
        ).find_in(docs)
    )
    expected = [
        reference_contamination_hits(text, items, min_words, min_item_share)
        for text in texts
    ]
    assert [(row.n_words, row.hit_words, row.item_ids) for row in actual] == expected


def test_removes_spans_until_clean_and_drops_mostly_contaminated_documents(spark):
    filler = "füll " * 20
    texts = [
        f"{filler}«{QUESTION.upper().replace(' ', ', ')}?» done",
        f"{filler}red red herring herring",
        f"Quiz: {QUESTION}",
        "long " * 300_000 + QUESTION,
        QUESTION.rsplit(" ", 3)[0],
    ]
    cleaned = benchmark(spark, [(1, QUESTION), (2, "red herring")]).remove_from(
        documents(spark, texts)
    )
    expected = {
        0: f"{filler}«WHAT, \n?» done",
        1: f"{filler}\n",
        3: "long " * 300_000 + "\n",
        4: texts[4],
    }
    assert dict(cleaned.collect()) == expected
    assert "Exchange" not in get_physical_plan(cleaned)


def test_span_removal_is_unchanged_with_multiple_automaton_passes(
    spark, monkeypatch, either_lookup
):
    monkeypatch.setattr(decontamination, "_AUTOMATON_WORDS", 3)
    items = [
        (1, "red herring soup"),
        (2, "soup of the day"),
        (3, "wild goose"),
        (4, "blue moon"),
    ]
    filler = "füll " * 8
    leaked_spans = [
        "red herring soup of the day",
        "wild blue moon goose",
        "blue wild goose moon",
    ]
    docs = documents(
        spark,
        [
            *(f"{filler}{span}!" for span in leaked_spans),
            "a wild blue moon goose",
            filler,
            None,
        ],
    )
    cleaned = benchmark(spark, items).remove_from(
        with_extra_columns(docs, "n_words", "hit_words")
    )
    expected = {**dict.fromkeys(range(3), f"{filler}\n!"), 4: filler, 5: None}
    assert {row.doc_id: row.text for row in cleaned.collect()} == expected
    assert cleaned.columns == with_extra_columns(docs, "n_words", "hit_words").columns


def test_repeated_items_are_deduplicated_in_automata(spark):
    items = spark.range(200_000).select(
        lit(1).alias("item_id"), lit(QUESTION).alias("text")
    )
    benchmark_with_duplicates = Benchmark(items)
    assert benchmark_with_duplicates.find_in(
        documents(spark, [QUESTION])
    ).first().item_ids == ["1"]
    assert benchmark_with_duplicates.automata.agg(F.sum("n_bytes")).first()[0] < 10_000


@pytest.mark.parametrize("items", [[], [(1, QUESTION)]])
def test_uncontaminated_edge_case_and_duplicate_rows_are_unchanged(spark, items):
    docs = with_extra_columns(documents(spark, EDGE_CASE_TEXTS), "n_cut", "remainder")
    assert to_multiset(
        benchmark(spark, items).remove_from(docs.union(docs))
    ) == to_multiset(docs.union(docs))
    assert benchmark(spark, items).find_in(documents(spark, [])).isEmpty()


def test_benchmark_overlap_matches_reference_sql(spark, medium_dir):
    overlap = queries.benchmark_overlap(spark, medium_dir)
    assert_matches_sql(overlap, connect(medium_dir), queries.BENCHMARK_OVERLAP_SQL)


def test_non_ascii_characters_are_case_sensitive_word_characters(spark, tmp_path):
    items = {2: "Какая сегодня погода?", 10: "café crème", 11: "天気 7", 12: "Über"}
    cases = [
        ("Какая сегодня погода, CAFé crème!", 5, 5, ["10", "2"]),
        ("caf cr me, cafè créme", 5, 0, []),
        ("room 7", 2, 0, []),
        ("😀 天気_7", 3, 2, ["11"]),
        ("über ÜBER", 2, 1, ["12"]),
        ("café\u00a0crème", 1, 0, []),
        (None, 0, 0, []),
    ]
    docs = {"doc_id": range(len(cases)), "text": [text for text, *_ in cases]}
    pq.write_table(pa.table(docs), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": list(items), "text": list(items.values())}),
        tmp_path / "benchmark.parquet",
    )
    overlap = queries.benchmark_overlap(spark, str(tmp_path))
    assert [row[1:] for row in collect_sorted_by_id(overlap)] == [
        (
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for _, n_words, n_hit, item_ids in cases
    ]
    assert_matches_sql(overlap, connect(str(tmp_path)), queries.BENCHMARK_OVERLAP_SQL)
