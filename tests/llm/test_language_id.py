"""Test language identification on synthetic languages generated from syllables."""

import random

import numpy as np
import pytest

from moodtide.llm import queries
from moodtide.llm.language_id import (
    UNDETERMINED,
    LanguageIdentifier,
    OneVsOneClassifier,
    fit_language_identifier,
)
from moodtide.sources.tables import literal_table, read_table
from tests.helpers import to_multiset
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_extra_columns,
)

# The three Romance languages differ by only one syllable.
SYLLABLES = {
    "es": "la mo ri ca te ña",
    "pt-BR": "la mo ri ca te ão",
    "it": "la mo ri ca te gli",
    "de": "sch ung ei ber ach",
    "made-up": "жа ки ру мы",
}


def labelled(spark, seed, n_texts, languages=tuple(SYLLABLES)):
    rng = random.Random(seed)
    rows = [
        (generate_text(rng, 40, SYLLABLES[lang]), lang)
        for lang in languages
        for _ in range(n_texts)
    ]
    return literal_table(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_docs = literal_table(
        spark,
        [(None, "fr"), ("123", "fr"), ("la la", None)],
        "text string, lang string",
    )
    return fit_language_identifier(
        with_extra_columns(labelled(spark, 0, 60).union(invalid_docs)),
        max_texts_per_class=50,
    )


def test_distinguishes_similar_languages_within_family(spark, identifier):
    family_languages = {
        family: list(classifier.classes)
        for family, classifier in identifier.languages.items()
    }
    assert family_languages == {
        "germanic": ["de"],
        "romance": ["es", "it", "pt-BR"],
        "other": ["made-up"],
    }
    assert (
        len(identifier.families.weights)
        == len(identifier.languages["romance"].weights)
        == 3
    )
    rows = identifier.identify(labelled(spark, 1, 30)).collect()
    assert all(
        row.lang_pred == row.lang
        and row.lang in family_languages[row.family]
        and 0.3 < row.score <= 1
        for row in rows
    )


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    docs = with_extra_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "score", "lang_pred", "wanted"
    )
    for row in identifier.identify(docs).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != UNDETERMINED, row.score > 0, row.key) == (
            has_letter,
            has_letter,
            "key",
        )
    assert to_multiset(identifier.keep(docs, min_score=0)) == to_multiset(
        docs.where(docs["text"].rlike(r"\p{L}"))
    )


def test_prediction_uses_full_text_and_is_independent_of_other_rows(spark, identifier):
    rng = random.Random(2)
    mostly_german = (
        generate_text(rng, 500, SYLLABLES["it"])
        + " "
        + generate_text(rng, 300_000, SYLLABLES["de"])
    )
    texts = [mostly_german, "жаки", "laña moña"]
    batch_predictions = collect_sorted_by_id(
        identifier.identify(documents(spark, texts).coalesce(1))
    )
    assert [row.lang_pred for row in batch_predictions] == ["de", "made-up", "es"]
    assert (
        identifier.identify(documents(spark, texts[2:])).first().score
        == batch_predictions[2].score
    )
    assert [
        row.doc_id for row in identifier.keep(documents(spark, texts), ["de"]).collect()
    ] == [0]


def test_save_and_load_preserves_predictions(spark, identifier, tmp_path):
    for original in (fit_language_identifier(labelled(spark, 0, 0)), identifier):
        original.save(spark, str(tmp_path))
        loaded = LanguageIdentifier.load(spark, str(tmp_path))
        docs = labelled(spark, 3, 4)
        assert to_multiset(loaded.identify(docs)) == to_multiset(
            original.identify(docs)
        )


def test_ties_resolve_to_first_class():
    predictions, confidence = OneVsOneClassifier(
        ["a", "b", "c"], np.zeros((3, 4))
    ).decide(np.ones((1, 4)))
    assert (predictions[0], confidence[0]) == ("a", 0.5)


@pytest.mark.parametrize(
    ("languages", "expected"), [((), UNDETERMINED), (("de",), "de")]
)
def test_handles_fewer_than_two_training_languages(spark, languages, expected):
    identifier = fit_language_identifier(labelled(spark, 0, 2, languages))
    assert (
        identifier.identify(documents(spark, ["words"])).first().lang_pred == expected
    )
    assert identifier.keep(documents(spark, ["words", "1", None])).count() == 1
    assert identifier.identify(documents(spark, [])).isEmpty()


def test_accuracy_on_held_out_documents(spark, medium_dir):
    held_out = queries.document_languages(spark, medium_dir).where("held_out")
    predictions = held_out.join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    ).toPandas()
    assert (predictions.lang_pred == predictions.lang).mean() > 0.99
