"""Label posts with keyword rules and audit the results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    explode,
    get,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from moodtide.functions.aggregates import share_of_group, total
from moodtide.functions.arrays import explode_without_recompute
from moodtide.functions.keywords import (
    apply_keyword_rules,
    contains_any,
    classify_sentiment,
)
from moodtide.functions.lexicon import (
    CONTENT_TYPE_RULES,
    DEFAULT_RULES,
    SENTIMENTS,
    KeywordRules,
)
from moodtide.functions.text import terms
from moodtide.operators.matching import KeywordMatcher
from moodtide.operators.text import Lemmatizer
from moodtide.scaling.joins import SkewAwareLookupJoin
from moodtide.scaling.workspace import truncate_lineage
from moodtide.sources.schemas import require_columns
from moodtide.sources.tables import literal_table


def with_sentiment(posts: DataFrame, column: str = "text") -> DataFrame:
    """Add ``sentiment`` by applying the default keyword rules to a text column."""
    return posts.withColumn("sentiment", classify_sentiment(col(column)))


def with_labels(
    posts: DataFrame,
    column: str = "text",
    whole_words: bool = False,
    rules: Mapping[str, KeywordRules] = DEFAULT_RULES,
) -> DataFrame:
    """Add or replace one label column per entry of ``rules``: by default ``sentiment`` and ``content_type``."""
    return posts.withColumns(
        {
            name: apply_keyword_rules(col(column), task_rules, whole_words)
            for name, task_rules in rules.items()
        }
    )


def enrich_posts(
    posts: DataFrame, lemmatizer: Lemmatizer, whole_words: bool = False
) -> DataFrame:
    """Lemmatize ``filtered_text`` into ``lemmatized_text`` and derive ``sentiment`` and ``content_type`` from it."""
    require_columns(posts, ["filtered_text"])
    return with_labels(
        lemmatizer.apply(posts, col("filtered_text")), "lemmatized_text", whole_words
    )


def label_by_rule_sets(
    posts: DataFrame, rules: DataFrame, column: str = "text", default: str = "Other"
) -> DataFrame:
    """Label every post once per rule set in a ``(rule_id, rule_set, label, keywords)`` table.

    Within a set, the matching rule with the lowest ID takes precedence. Each text is scanned once for all sets;
    downstream steps only need the post ID and its matching rules.
    """
    set_no = row_number().over(Window.orderBy("rule_set"))
    rule_sets = truncate_lineage(
        rules.select("rule_set").distinct().withColumn("set_no", set_no)
    )
    rule = struct("set_no", "rule_id", "label")
    matcher = KeywordMatcher(
        rules.join(rule_sets, "rule_set").select(rule, explode("keywords"))
    )
    n_sets = rule_sets.count()

    matched = matcher.apply(posts.select("post_id", column), col(column), "matches")
    set_numbers = F.slice(sequence(lit(0), lit(n_sets)), 2, n_sets)
    first_match = get(
        F.filter("matches", lambda match: match["set_no"] == col("set_no")), 0
    )
    selected_rules = matched.withColumn("set_no", explode(set_numbers)).select(
        "post_id", "set_no", first_match.alias("winner")
    )
    return (
        SkewAwareLookupJoin(selected_rules, "set_no")
        .join(rule_sets)
        .select(
            "post_id",
            "rule_set",
            "winner.rule_id",
            coalesce("winner.label", lit(default)).alias("label"),
        )
    )


def sentiment_by_content_type(labelled: DataFrame) -> DataFrame:
    """Count posts per content type and sentiment, with percentages within each type. Missing pairs are zero-filled."""
    pairs = [
        (content_type, sentiment, 0)
        for content_type in CONTENT_TYPE_RULES.labels
        for sentiment in SENTIMENTS
    ]
    zero_counts = literal_table(
        labelled.sparkSession, pairs, "content_type string, sentiment string, n long"
    )
    observed_pairs = labelled.select("content_type", "sentiment", lit(1).alias("n"))
    counts = (
        observed_pairs.unionByName(zero_counts)
        .groupBy("content_type", "sentiment")
        .agg(F.sum("n").alias("n_posts"))
    )
    return counts.withColumn("pct", share_of_group("n_posts", "content_type") * 100)


def lemma_label_effect(posts: DataFrame, lemmatizer: Lemmatizer) -> DataFrame:
    """Count posts by the sentiment of their raw, filtered and lemmatized text to show the effect of each step."""
    stages = {
        "raw_sentiment": "text",
        "filtered_sentiment": "filtered_text",
        "lemma_sentiment": "lemmatized_text",
    }
    return (
        lemmatizer.apply(posts.select("text", "filtered_text"), col("filtered_text"))
        .groupBy(
            [
                classify_sentiment(col(column)).alias(name)
                for name, column in stages.items()
            ]
        )
        .agg(F.count("*").alias("n_posts"))
    )


def label_changes(
    labelled: DataFrame, column: str = "text", whole_words: bool = True
) -> DataFrame:
    """Recompute each label column and count posts per pair of stored and recomputed labels."""
    label_pairs = [
        struct(
            lit(task).alias("task"),
            col(task).alias("old_label"),
            apply_keyword_rules(col(column), rules, whole_words).alias("new_label"),
        )
        for task, rules in DEFAULT_RULES.items()
    ]
    relabelled = labelled.select(inline(array(*label_pairs)))
    return relabelled.groupBy("task", "old_label", "new_label").agg(
        F.count("*").alias("n_posts")
    )


def keyword_hit_audit(
    posts: DataFrame,
    column: str = "text",
    rules: Mapping[str, KeywordRules] = DEFAULT_RULES,
) -> DataFrame:
    """Count posts per keyword that match as a substring, match as a whole word, or match but get a different label."""
    entries = [
        (task_no, label, keyword.lower())
        for task_no, task_rules in enumerate(rules.values())
        for label, keywords in task_rules.keywords.items()
        for keyword in keywords
    ]
    lexicon = literal_table(
        posts.sparkSession,
        dict.fromkeys(entries),
        "task_no int, label string, keyword string",
    )
    text, keyword = col(column), col("keyword")

    # Single-term keywords are looked up in the post's terms; only phrases need their own regex.
    phrases = dict.fromkeys(word for _, _, word in entries if not word.isalnum())
    phrase_matches = [
        when(keyword == phrase, contains_any(text, [phrase], whole_words=True))
        for phrase in phrases
    ]
    is_whole_word = coalesce(*phrase_matches, array_contains("terms", keyword))
    assigned_labels = array(
        *[apply_keyword_rules(text, task_rules) for task_rules in rules.values()]
    )
    hits = (
        KeywordMatcher(lexicon.select("keyword", "keyword"))
        .apply(posts.select(column), text, "hits")
        .withColumns({"terms": terms(text), "given": assigned_labels})
        .withColumn("keyword", explode_without_recompute("hits"))
        .groupBy("keyword", "given")
        .agg(F.count("*").alias("n"), count_if(is_whole_word).alias("n_whole"))
    )
    n_overridden = when(get("given", "task_no") != col("label"), col("n"))
    count_exprs = {
        "n_substring": col("n"),
        "n_whole_word": col("n_whole"),
        "n_overruled": n_overridden,
    }
    return (
        lexicon.join(hits, "keyword", "left")
        .groupBy("task_no", "label", "keyword")
        .agg(*[total(count).alias(name) for name, count in count_exprs.items()])
        .drop("task_no")
    )
