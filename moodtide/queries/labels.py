"""Queries for labelling posts with keyword rules and evaluating those labels."""

from pyspark.sql import DataFrame, SparkSession

from moodtide.functions.lexicon import DEFAULT_RULES
from moodtide.operators import labelling, metrics
from moodtide.operators.labelling import with_labels, with_sentiment
from moodtide.queries import sql
from moodtide.queries.inputs import read_lemmatizer
from moodtide.sources.tables import read_table


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each post as Positive, Negative or Neutral by substring matching on the default keywords."""
    return with_sentiment(
        read_table(spark, data_dir, "posts").select("post_id", "text")
    )


LABEL_SENTIMENT_SQL = f"SELECT post_id, text, {sql.sentiment()} AS sentiment FROM posts"


def label_content_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each post's content type by substring matching on the default keywords."""
    return with_labels(read_table(spark, data_dir, "posts")).select(
        "post_id", "text", "content_type"
    )


LABEL_CONTENT_TYPE_SQL = (
    f"SELECT post_id, text, {sql.content_type()} AS content_type FROM posts"
)


def label_whole_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each post's sentiment and content type using whole-word keyword matching."""
    return with_labels(
        read_table(spark, data_dir, "posts").select("post_id", "text"), whole_words=True
    )


LABEL_WHOLE_WORDS_SQL = f"""
SELECT post_id, text, {sql.sentiment(whole_words=True)} AS sentiment,
    {sql.content_type(whole_words=True)} AS content_type
FROM posts"""


def label_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each post once per user-defined rule set."""
    posts = read_table(spark, data_dir, "posts")
    rules = read_table(spark, data_dir, "label_rules")
    return labelling.label_by_rule_sets(posts, rules)


LABEL_CUSTOM_RULES_SQL = """
WITH keywords AS (SELECT rule_set, rule_id, lower(unnest(keywords)) AS keyword FROM label_rules),
winners AS (
    SELECT text, rule_set, min(rule_id) AS rule_id
    FROM (SELECT DISTINCT text, lower(text) AS lowered FROM posts)
    JOIN keywords ON keyword <> '' AND contains(lowered, keyword) GROUP BY ALL),
asked AS (SELECT post_id, text, unnest((SELECT list(DISTINCT rule_set) FROM label_rules)) AS rule_set FROM posts)
SELECT post_id, asked.rule_set, rule_id, coalesce(label, 'Other') AS label
FROM asked LEFT JOIN winners USING (text, rule_set) LEFT JOIN label_rules USING (rule_id)"""


def sentiment_by_content_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment distribution within each content type."""
    return labelling.sentiment_by_content_type(
        with_labels(read_table(spark, data_dir, "posts"))
    )


SENTIMENT_BY_CONTENT_TYPE_SQL = f"""
WITH pairs AS (
    SELECT content_type, unnest(['Negative', 'Neutral', 'Positive']) AS sentiment
    FROM (SELECT unnest(['Informational', 'Promotional', 'Personal', 'Humor', 'General']) AS content_type))
SELECT content_type, sentiment, count(post_id) AS n_posts,
    100 * n_posts / nullif(sum(n_posts) OVER (PARTITION BY content_type), 0) AS pct
FROM pairs LEFT JOIN {sql.POSTS} USING (content_type, sentiment) GROUP BY content_type, sentiment"""


def keyword_hit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each default keyword's substring hits, whole-word hits and hits overridden by a higher-priority class."""
    return labelling.keyword_hit_audit(read_table(spark, data_dir, "posts"))


_LEXICON_ROWS = ", ".join(
    repr((label, keyword))
    for rules in DEFAULT_RULES.values()
    for label, keywords in rules.keywords.items()
    for keyword in keywords
)
KEYWORD_HIT_AUDIT_SQL = f"""
SELECT label, keyword, count(text) AS n_substring,
    count(*) FILTER (list_contains({sql.terms("text")}, keyword)) AS n_whole_word,
    count(*) FILTER (label NOT IN (sentiment, content_type)) AS n_overruled
FROM (VALUES {_LEXICON_ROWS}) lexicon(label, keyword) LEFT JOIN {sql.POSTS} ON contains(lower(text), keyword)
GROUP BY label, keyword"""


def lemma_label_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by the sentiment of their raw, filtered and lemmatized text to show how labels change."""
    return labelling.lemma_label_effect(
        read_table(spark, data_dir, "posts"), read_lemmatizer(spark, data_dir)
    )


LEMMA_LABEL_EFFECT_SQL = f"""
SELECT {sql.sentiment("text")} AS raw_sentiment, {sql.sentiment("filtered_text")} AS filtered_sentiment,
    sentiment AS lemma_sentiment, count(*) AS n_posts
FROM {sql.with_lemmas_and_labels("posts")} GROUP BY ALL"""


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy of keyword-based sentiment against the source polarity labels."""
    return metrics.rule_accuracy(with_sentiment(read_table(spark, data_dir, "posts")))


RULE_ACCURACY_SQL = f"""
WITH used AS (SELECT target, sentiment AS predicted FROM {sql.POSTS} WHERE target IN (0, 2, 4)),
counts AS (
    SELECT sentiment, (SELECT count(*) FROM used WHERE target = code) AS n_actual,
        (SELECT count(*) FROM used WHERE predicted = sentiment) AS n_predicted,
        (SELECT count(*) FROM used WHERE target = code AND predicted = sentiment) AS n_correct
    FROM (VALUES (0, 'Negative'), (2, 'Neutral'), (4, 'Positive')) classes(code, sentiment))
SELECT *, n_correct / nullif(n_predicted, 0) AS precision_score, n_correct / nullif(n_actual, 0) AS recall_score,
    2 * n_correct / nullif(n_actual + n_predicted, 0) AS f1_score,
    sum(n_correct) OVER () / nullif(sum(n_actual) OVER (), 0) AS accuracy
FROM counts"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and log loss of the keyword baseline, fitted on the posts and validated on the feed."""
    train = read_table(spark, data_dir, "posts")
    validation = read_table(spark, data_dir, "post_feed")
    return metrics.keyword_baseline(with_sentiment(train), with_sentiment(validation))


BINARY_METRICS_SQL = f"""
WITH used AS (
    SELECT split, {sql.sentiment()} AS sentiment, (target = 4)::INT AS y
    FROM (SELECT 'train' AS split, target, text FROM posts UNION ALL SELECT 'validation', target, text FROM post_feed)
    WHERE target IN (0, 2, 4)),
scored AS (
    SELECT *, coalesce(avg(y) FILTER (split = 'train') OVER (PARTITION BY sentiment), 0.5) AS share,
        least(greatest(share, 1e-7), 1 - 1e-7) AS p
    FROM used)
SELECT split, count(*) AS n_rows, avg(((p > 0.5) = (y = 1))::INT) AS accuracy,
    avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss
FROM scored GROUP BY split"""
