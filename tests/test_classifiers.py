"""Tests for the TF-IDF classifiers: held-out accuracy, data leakage, persistence and scoring."""

import math
from unittest import mock

import pytest

from moodtide.ml.classifier import SENTIMENT_TASK, classify
from moodtide.ml.persistence import load_model
from moodtide.ml.splits import random_split
from moodtide.ml.validation import Trial, select_best_trial
from moodtide.operators.labelling import with_labels
from moodtide.plans import training
from moodtide.plans.scoring import score
from moodtide.queries import live, models, sql
from moodtide.queries.inputs import read_lemmatizer, save_sentiment_model
from moodtide.sources.tables import literal_table, read_table
from tests.comparing import assert_matches_sql, connect
from tests.helpers import to_multiset


@pytest.fixture(scope="module")
def model_path(spark, medium_dir):
    return save_sentiment_model(spark, medium_dir)


def accuracy_gain_over_majority_baseline(actual, predicted):
    return (actual == predicted).mean() - actual.value_counts(normalize=True).max()


def test_sentiment_model_beats_majority_baseline(spark, medium_dir):
    result = models.train_sentiment(spark, medium_dir)
    expected_sql = f"SELECT sample_id, {sql.SENTIMENT_CODE} AS label FROM labelled_posts WHERE lemmatized_text IS NOT NULL"
    assert_matches_sql(
        result.select("sample_id", "label"), connect(medium_dir), expected_sql
    )
    rows = result.toPandas()
    test = rows[rows.split == "test"]
    assert abs(len(test) - len(rows) / 5) <= 1.6 * math.sqrt(len(rows))
    assert list(rows.accuracy.unique()) == [
        pytest.approx((test.label == test.prediction).mean())
    ]
    assert accuracy_gain_over_majority_baseline(test.label, test.prediction) >= 0.10


def test_content_type_model_beats_majority_baseline(spark, medium_dir):
    test = (
        models.train_content_type_model(spark, medium_dir)
        .where("split = 'test'")
        .toPandas()
    )
    assert set(test.content_type) == {
        "Informational",
        "Promotional",
        "Personal",
        "Humor",
        "General",
    }
    assert (
        accuracy_gain_over_majority_baseline(test.content_type, test.predicted_type)
        >= 0.15
    )


def test_polarity_model_beats_majority_baseline(spark, medium_dir):
    rows = models.train_polarity_model(spark, medium_dir).toPandas()
    assert rows.groupby("post_id").split.nunique().max() == 1
    assert (
        set(rows.predicted_target)
        <= set(rows[rows.split == "train"].target)
        <= {0, 2, 4}
    )
    test = rows[rows.split == "test"]
    assert (
        accuracy_gain_over_majority_baseline(test.target, test.predicted_target) >= 0.05
    )


def test_model_learns_keyword_labels_from_raw_posts(spark, medium_dir):
    result = models.posts_to_model(spark, medium_dir)
    expected_sql = f"""
    SELECT post_id, lemmatized_text, sentiment FROM {sql.with_lemmas_and_labels("posts")} WHERE lemmatized_text IS NOT NULL"""
    assert_matches_sql(
        result.drop("split", "predicted_sentiment"), connect(medium_dir), expected_sql
    )
    test = result.where("split = 'test'").toPandas()
    assert (test.sentiment == test.predicted_sentiment).mean() >= 0.85


def test_saved_model_excludes_held_out_rows_and_reproduces_predictions(
    spark, odd_dir, tmp_path
):
    labelled = read_table(spark, odd_dir, "labelled_posts")
    path = str(tmp_path / "model")
    predictions = training.train_classifier(labelled, path).predictions
    reloaded = load_model(spark, path)
    assert (
        reloaded.stages[2].numDocs
        == predictions.where("split = 'train'").count()
        < predictions.count()
    )
    reloaded_predictions = classify(reloaded, SENTIMENT_TASK.examples(labelled))
    assert to_multiset(
        reloaded_predictions.select("sample_id", "predicted")
    ) == to_multiset(predictions.select("sample_id", "predicted"))


def test_interrupted_save_preserves_previous_model(spark, odd_dir, tmp_path):
    labelled = read_table(spark, odd_dir, "labelled_posts")
    path = str(tmp_path / "model")
    training.train_classifier(labelled, path)
    serving_uid = load_model(spark, path).uid
    with mock.patch("pyspark.ml.util.JavaMLWriter.save", side_effect=KeyboardInterrupt):
        with pytest.raises(KeyboardInterrupt):
            training.train_classifier(labelled, path)
    assert load_model(spark, path).uid == serving_uid


def test_candidate_is_promoted_only_if_accuracy_does_not_regress(spark, tmp_path):
    rows = [
        (i, *(("good", "Positive"), ("bad", "Negative"))[i % 2]) for i in range(100)
    ]
    balanced = literal_table(
        spark, rows, "sample_id long, lemmatized_text string, sentiment string"
    )
    imbalanced = random_split(balanced, "sample_id").where(
        "split = 'test' OR sentiment = 'Positive'"
    )
    runs = [
        training.promote_classifier(table, str(tmp_path))
        for table in (balanced, imbalanced, balanced)
    ]
    first, worse, equal = (run.metrics.first() for run in runs)
    assert (first[1:], equal[1:]) == ((0, 1, True), (1, 1, True))
    assert (worse.old_accuracy, worse.new_accuracy < 1, worse.promoted) == (
        1,
        True,
        False,
    )
    assert runs[0].predictions.where("old_prediction IS NOT NULL").isEmpty()
    assert all(
        run.predictions.where("served_prediction != label").isEmpty() for run in runs
    )


def test_retraining_on_expanded_dataset_serves_better_model(spark, medium_dir):
    rows = models.promote_sentiment_model(spark, medium_dir).toPandas()
    held_out = rows[rows.split == "test"]
    old_accuracy, new_accuracy = (
        (held_out[name] == held_out.label).mean()
        for name in ("old_prediction", "new_prediction")
    )
    assert set(rows.promoted) == {new_accuracy >= old_accuracy}
    assert (
        rows.served_prediction
        == (
            rows.new_prediction if new_accuracy >= old_accuracy else rows.old_prediction
        )
    ).all()
    assert (
        max(old_accuracy, new_accuracy)
        >= held_out.label.value_counts(normalize=True).max() + 0.10
    )


def test_classification_report_matches_held_out_accuracy(spark, odd_dir):
    report = models.sentiment_model_report(spark, odd_dir).toPandas()
    held_out = models.train_sentiment(spark, odd_dir).where("split = 'test'").toPandas()
    assert list(report.sentiment) == ["Negative", "Neutral", "Positive", "Unknown"]
    assert list(report.n_actual) == [
        (held_out.label == code).sum() for code in range(4)
    ]
    assert list(report.n_predicted) == [
        (held_out.prediction == code).sum() for code in range(4)
    ]
    assert (
        report.n_correct.sum() / len(held_out)
        == report.accuracy[0]
        == held_out.accuracy[0]
    )


def test_training_accepts_numeric_text_column_and_single_class(spark, tmp_path):
    labelled = literal_table(
        spark,
        [(i % 3, "Negative") for i in range(30)],
        "lemmatized_text int, sentiment string",
    )
    predictions = training.train_classifier(
        labelled, str(tmp_path / "model")
    ).predictions
    assert to_multiset(predictions.select("predicted")) == {("Negative",): 30}


def test_training_raises_on_missing_or_all_null_text_column(spark, tmp_path):
    labelled = literal_table(
        spark,
        [(1, None, "Positive")],
        "sample_id long, lemmatized_text int, sentiment string",
    )
    for train in (training.train_classifier, training.train_network):
        with pytest.raises(ValueError, match="lemmatized_text"):
            train(labelled.drop("lemmatized_text"), str(tmp_path / "model"))
        with pytest.raises(ValueError, match="no rows to train on"):
            train(labelled, str(tmp_path / "model"))


def test_tuning_saves_best_candidate_fitted_on_all_rows(spark, medium_dir, tmp_path):
    labelled = read_table(spark, medium_dir, "labelled_posts")
    path = str(tmp_path / "model")
    trials = training.tune_classifier(labelled, path).toPandas()
    labels = SENTIMENT_TASK.examples(labelled).toPandas().label
    gains = trials.accuracy - labels.value_counts(normalize=True).max()
    assert list(zip(trials.candidate, trials.strength)) == [
        (1, 0),
        (2, 0.01),
        (3, 0.1),
        (4, 1),
    ]
    assert gains.min() >= 0.10
    assert gains[trials.is_best].item() == gains.max() >= 0.20
    _, _, idf, regression, _ = load_model(spark, path).stages
    assert {idf.numDocs, *trials.n_rows} == {len(labels)}
    assert regression.getRegParam() == trials[trials.is_best].strength.item()


def test_best_trial_breaks_ties_by_stronger_regularization():
    assert (
        select_best_trial(
            [Trial(0.0, 9, 0.5), Trial(0.1, 9, 0.5), Trial(1.0, 9, 0.4)]
        ).strength
        == 0.1
    )


def test_backtest_trains_on_expanding_window_of_prior_months(spark, medium_dir):
    result = models.backtest_sentiment_model(spark, medium_dir)
    expected_sql = f"""
    SELECT sample_id, date_trunc('month', day)::DATE AS month_start,
        rank() OVER (ORDER BY date_trunc('month', day)) - 1 AS n_train, {sql.SENTIMENT_CODE} AS label
    FROM {sql.timed("labelled_posts")} WHERE day IS NOT NULL AND lemmatized_text IS NOT NULL QUALIFY n_train > 0"""
    assert_matches_sql(result.drop("prediction"), connect(medium_dir), expected_sql)
    months = result.where("n_train >= 1000").toPandas().groupby("month_start")
    assert len(months) == 2
    for _, month in months:
        assert (
            accuracy_gain_over_majority_baseline(month.label, month.prediction) >= 0.05
        )


def test_backtest_returns_no_rows_for_empty_input(spark, empty_dir):
    assert models.backtest_sentiment_model(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_scoring_rejects_blank_texts_and_matches_training_preprocessing(
    spark, request, tables, model_path
):
    data_dir = request.getfixturevalue(tables)
    scored = models.score_texts(spark, data_dir, model_path)
    preprocessed_sql = sql.with_lemmas(
        f"(SELECT *, {sql.cleaned('text')} AS clean FROM score_requests)", "clean"
    )
    expected_sql = f"""
    SELECT request_id, CASE WHEN regexp_matches(text, '[^{sql.WHITESPACE_CHARS}]') THEN 'scored' ELSE 'rejected' END AS status,
        CASE WHEN status = 'scored' THEN coalesce(lemmatized_text, '') END AS prepared_text
    FROM {preprocessed_sql}"""
    assert_matches_sql(
        scored.drop("predicted_sentiment"), connect(data_dir), expected_sql
    )
    rows = scored.toPandas()
    assert (rows.predicted_sentiment.isna() == (rows.status == "rejected")).all()
    assert rows.groupby("prepared_text").predicted_sentiment.nunique().max() == 1


def test_predictions_track_keyword_labels_and_single_text_scoring_matches_batch(
    spark, medium_dir, model_path
):
    requests = with_labels(
        read_table(spark, medium_dir, "score_requests"), whole_words=True
    )
    lemmatizer = read_lemmatizer(spark, medium_dir)
    rows = score(spark, model_path, requests, lemmatizer).toPandas()
    for sentiment in ("Positive", "Negative"):
        assert (
            rows[rows.sentiment == sentiment].predicted_sentiment.mode().item()
            == sentiment
        )
        text = rows[rows.predicted_sentiment == sentiment].text.iloc[0]
        assert (
            score(spark, model_path, text, lemmatizer).first().predicted_sentiment
            == sentiment
        )


def test_streamed_scores_equal_batch_scores(spark, odd_dir, model_path):
    streamed = live.stream_score_requests(spark, odd_dir, model_path).drop(
        "submitted_at"
    )
    assert to_multiset(streamed) == to_multiset(
        models.score_texts(spark, odd_dir, model_path).drop("prepared_text")
    )


def test_load_raises_on_missing_or_partially_saved_model(spark, tmp_path):
    (tmp_path / "half" / "metadata").mkdir(parents=True)
    for name in ("missing", "half"):
        with pytest.raises(FileNotFoundError, match=name):
            load_model(spark, str(tmp_path / name))


def test_predicted_trend_covers_all_valid_posts_and_agrees_with_keyword_labels(
    spark, medium_dir, model_path
):
    trend = models.predicted_sentiment_trend(spark, medium_dir, model_path)
    expected_sql = f"""
    SELECT day, sentiment AS rule_sentiment, count(*) AS n_posts FROM {sql.DATED_POSTS}
    WHERE regexp_matches(text, '[^{sql.WHITESPACE_CHARS}]') GROUP BY ALL"""
    assert_matches_sql(
        trend.select("day", "rule_sentiment", "n_posts"),
        connect(medium_dir),
        expected_sql,
    )
    totals = trend.drop("day").toPandas().groupby("rule_sentiment").sum()
    shares = totals.drop(columns="n_posts").div(totals.n_posts, axis=0)
    assert list(shares.sum(axis=1)) == pytest.approx([1, 1, 1])
    assert shares.n_positive["Positive"] > shares.n_positive["Negative"]
    assert shares.n_negative["Positive"] < shares.n_negative["Negative"]
