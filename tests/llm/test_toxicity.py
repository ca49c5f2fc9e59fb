"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from moodtide.llm import queries
from moodtide.llm.folding import TextNormalizer
from moodtide.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, fit_toxicity
from moodtide.sources.tables import literal_table, read_table
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_extra_columns,
)


@pytest.mark.parametrize(
    ("text", "n_matches"),
    [
        ("You IDIOT!", 1),
        ("1d10t, m0r0n and 5tup1d 1oser", 4),
        ("іdіоt ＳＣＵＭ 𝐦𝐨𝐫𝐨𝐧", 3),
        ("id!ot $tupid p@thetic @clown trash$$$", 5),
        ("idi\u200bot", 1),
        ("idiotic idiots", 2),
        ("kill\n  yourself", 1),
        ("oxymoron closer scumble", 0),
        ("the trash can is by the pond scum", 0),
        ("the trash can stinks, you trash", 1),
    ],
)
def test_matches_obfuscated_terms_and_skips_exceptions(text, n_matches):
    assert len(ToxicityModel().match_weights(TextNormalizer().fold(text))) == n_matches


@given(st.lists(st.sampled_from(["a", "ab", "abc", "b", "c"]), max_size=12))
def test_match_weights_agree_with_brute_force_search(words):
    weights = {"a": 1.0, "a*": 2.0, "abc": 4.0, "b c": 8.0, "c": 16.0, "c a": 0.0}
    spans = {
        (start, stop): weights[" ".join(words[start:stop])]
        for start in range(len(words))
        for stop in range(start + 1, len(words) + 1)
        if " ".join(words[start:stop]) in weights
    }
    spans |= {
        (start, start + 1): weights["a*"]
        for start, word in enumerate(words)
        if word == "ab"
    }
    outermost = [
        span
        for span in spans
        if not any(o != span and o[0] <= span[0] and span[1] <= o[1] for o in spans)
    ]
    assert sum(ToxicityModel(weights, ()).match_weights(" ".join(words))) == sum(
        spans[span] for span in outermost
    )


def test_score_is_length_normalized_and_long_texts_are_not_truncated(spark):
    texts = ["you idiot", "word " * 5000 + "idiot", "word " * 400_000 + "idiot " * 200]
    short, diluted, long = collect_sorted_by_id(
        ToxicityModel().score(documents(spark, texts))
    )
    assert diluted.score < TOXICITY_THRESHOLD < min(short.score, long.score)
    assert (long.n_words, long.n_matches) == (400_200, 200)


def test_edge_case_and_duplicate_rows_are_non_toxic_and_preserve_columns(spark):
    docs = with_extra_columns(documents(spark, EDGE_CASE_TEXTS), "score", "load")
    docs = docs.union(docs)
    scored = ToxicityModel().score(docs)
    assert {
        (row.n_matches, row["count"], 0 < row.score < 0.01) for row in scored.collect()
    } == {(0, "count", True)}
    filtered = ToxicityModel().drop_toxic(docs)
    assert to_multiset(filtered) == to_multiset(docs)
    assert get_physical_plan(filtered).count("ArrowEvalPython") == 1


def test_fit_learns_stems_and_exceptions_but_not_words_from_near_duplicates(spark):
    rng = random.Random(1)
    toxic = [
        f"{generate_text(rng, 40)} zorg{generate_text(rng, 1)} zorg{generate_text(rng, 1)}"
        for _ in range(40)
    ]
    toxic += [
        f"quaffle {generate_text(random.Random(2), 60)} zorgba zorgde {i}"
        for i in range(30)
    ]
    clean = [f"{generate_text(rng, 40)} {'clown' * (i % 3 == 0)}" for i in range(400)]
    docs = with_extra_columns(
        documents(spark, toxic + clean + EDGE_CASE_TEXTS), "toxic", "draw"
    )
    label_rows = [
        (doc_id, int(doc_id < len(toxic)))
        for doc_id in range(len(toxic + clean + EDGE_CASE_TEXTS))
    ]
    labels = literal_table(
        spark,
        [*label_rows, *label_rows[:5], (None, 1), (100, None), (101, 7)],
        "doc_id long, toxic int",
    )

    unseen = documents(
        spark,
        [
            "ba zorgxy de zorgqq",
            "a clown and a clown",
            "quaffle quaffle",
            "you moron, idiot",
        ],
    )
    scored = collect_sorted_by_id(fit_toxicity(docs, labels).score(unseen))
    assert [row.score >= TOXICITY_THRESHOLD for row in scored] == [
        True,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize("marks", [[], [(0, 1)], [(0, 0)], [(5, 0), (6, 1)]])
def test_fit_returns_default_model_without_examples_of_both_classes(spark, marks):
    labels = literal_table(spark, marks, "doc_id long, toxic int")
    model = fit_toxicity(documents(spark, ["some words"][: len(marks)]), labels)
    assert model == ToxicityModel()
    assert model.score(documents(spark, [])).isEmpty()


def test_save_overwrites_existing_model(spark, tmp_path):
    model = ToxicityModel({"zörg*": 0.75}, ("zörg fish",), slope=2.5, intercept=6.0)
    ToxicityModel().save(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    assert ToxicityModel.load(spark, str(tmp_path)) == model


def test_held_out_recall_and_precision_exceed_thresholds(spark, large_dir):
    scored = queries.toxicity_scores(spark, large_dir).filter("held_out")
    counts = to_multiset(
        scored.join(read_table(spark, large_dir, "labels"), "doc_id").select(
            "toxic", "predicted"
        )
    )
    assert counts[1, 1] / (counts[1, 1] + counts[1, 0]) > 0.9
    assert counts[1, 1] / (counts[1, 1] + counts[0, 1]) > 0.95
