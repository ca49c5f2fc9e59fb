"""Tests for the context lemmatizer: held-out accuracy, persistence and inference on posts."""

from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from moodtide.functions.text import sentence_tokens
from moodtide.ml.context_lemmas import ContextLemmatizer
from moodtide.plans.training import train_lemmatizer
from moodtide.queries import models, text
from moodtide.sources.tables import literal_table, read_table
from tests.helpers import to_multiset, evaluate, get_physical_plan


@pytest.fixture(scope="module")
def trained(spark, medium_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("lemmatizer"))
    return (
        train_lemmatizer(read_table(spark, medium_dir, "tagged_sentences"), path),
        path,
    )


def test_tokenizer_preserves_urls_and_mentions_and_splits_contractions(spark):
    texts = ["I can’t, @Ann_1's 'dog' isn't at https://x.example/a?b=1 o'clock", None]
    expected = "i ca n't , @ann_1 's ' dog ' is n't at https://x.example/a?b=1 o ' clock".split()
    assert evaluate(spark, sentence_tokens, texts) == [expected, None]


def test_held_out_tokens_are_tagged_and_lemmatized_even_if_ambiguous_or_unseen(
    spark, medium_dir, trained
):
    run, _ = trained
    ground_truth = read_table(spark, medium_dir, "tagged_sentences").select(
        "sentence_id", posexplode("tokens")
    )
    ground_truth = ground_truth.selectExpr(
        "sentence_id", "pos + 1 AS place", "col.pos", "lower(col.lemma) AS lemma"
    )
    tokens = (
        run.predictions.join(ground_truth, ["sentence_id", "place"])
        .where("pos != '' AND lemma != ''")
        .toPandas()
    )
    tokens["form"] = tokens.form.str.lower()
    is_test = tokens.split == "test"
    is_correct = tokens.lemma == tokens.predicted_lemma
    lemmas_by_form = tokens.groupby("form").lemma
    is_ambiguous = (lemmas_by_form.transform("size") >= 10) & (
        lemmas_by_form.transform(lambda lemmas: lemmas.value_counts(True).max()) <= 0.75
    )
    is_inflected = (
        sum(tokens.form == tokens.lemma + suffix for suffix in ("s", "ed", "ing")) > 0
    )
    is_unseen = ~tokens.form.isin(tokens.form[~is_test]) & is_inflected

    expected_metrics = (
        is_test.sum(),
        (tokens.pos == tokens.predicted_pos)[is_test].mean(),
        is_correct[is_test].mean(),
    )
    assert tuple(run.metrics.first()) == pytest.approx(expected_metrics)
    assert min(expected_metrics[1:]) > 0.95
    assert is_correct[is_test & is_ambiguous].mean() > 0.9
    assert is_correct[is_test & is_unseen].mean() > 0.7


def test_disambiguates_lemmas_by_context_in_unseen_sentences(
    spark, trained, either_lookup
):
    expected = {
        "I'm meeting with my coach": "i be meet with my coach",
        "The meeting was long": "the meeting be long",
        "We saw the saw.": "we see the saw .",
        "I really hated the news": "i really hate the news",
        "@Ann_1 can't stop glorping https://pics.example/p/1": "@ann_1 can not stop glorp https://pics.example/p/1",
        " ": None,
        None: None,
    }
    unseen = literal_table(spark, zip(expected), "text string")
    assert (
        dict(
            ContextLemmatizer.load(spark, trained[1])
            .apply(unseen, col("text"))
            .collect()
        )
        == expected
    )


def test_lemmatizing_posts_avoids_shuffle_preserves_tokens_and_mostly_matches_dictionary(
    spark, medium_dir, trained
):
    result = text.lemmatize_in_context(spark, medium_dir, trained[1])
    assert "Exchange" not in get_physical_plan(result)
    assert to_multiset(result.drop("lemmatized_text")) == to_multiset(
        read_table(spark, medium_dir, "posts").select("post_id", "text")
    )
    dictionary = dict(read_table(spark, medium_dir, "lemma_forms").collect())
    rows = (
        result.select(sentence_tokens(col("text")).alias("forms"), "lemmatized_text")
        .dropna()
        .collect()
    )
    pairs = [
        pair
        for forms, lemmatized_text in rows
        for pair in zip(forms, lemmatized_text.split(" "), strict=True)
    ]
    inflected = [
        (word, lemma) for word, lemma in pairs if dictionary.get(word, word) != word
    ]
    changed = [(word, lemma) for word, lemma in inflected if lemma != word]
    assert len(changed) > 0.75 * len(inflected)
    assert fmean(dictionary[word] == lemma for word, lemma in changed) > 0.95


def test_predictions_cover_all_non_empty_tokens_and_match_reloaded_model(
    spark, odd_dir, tmp_path
):
    sentences = read_table(spark, odd_dir, "tagged_sentences")
    predictions = (
        train_lemmatizer(sentences, str(tmp_path))
        .predictions.orderBy("sentence_id", "place")
        .collect()
    )
    tokens = [
        (row[0], position, token)
        for row in sentences.collect()
        for position, token in enumerate(row.tokens or (), 1)
    ]
    assert [row[:3] for row in predictions] == [
        (*key, token.form) for *key, token in tokens if token and token.form
    ]
    forms = F.filter("tokens.form", lambda form: form != "")
    reloaded_predictions = (
        ContextLemmatizer.load(spark, str(tmp_path))
        .annotate(sentences, forms, "again")
        .collect()
    )
    assert [row[4:] for row in predictions] == [
        tuple(token) for row in reloaded_predictions for token in row.again
    ]
    assert all(row.predicted_pos and row.predicted_lemma for row in predictions)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert models.train_context_lemmatizer(spark, empty_dir).isEmpty()
    assert text.lemmatize_in_context(spark, empty_dir).isEmpty()
