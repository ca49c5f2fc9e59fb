"""Shared SQL fragments for the queries, in the DuckDB dialect."""

from moodtide.functions.lexicon import CONTENT_TYPE_RULES, SENTIMENT_RULES, KeywordRules

WHITESPACE_CHARS = r"\s\x0B\x{85}\p{Z}"
ALNUM = r"\p{L}\p{N}"
SENTIMENT_CODE = "CASE sentiment WHEN 'Negative' THEN 0 WHEN 'Neutral' THEN 1 WHEN 'Positive' THEN 2 ELSE 3 END"
POSITIVE_NEGATIVE_COUNTS = """
    count(*) FILTER (sentiment = 'Positive') AS n_positive, count(*) FILTER (sentiment = 'Negative') AS n_negative"""


def _build_label_case(text: str, rules: KeywordRules, whole_words: bool) -> str:
    prefix, suffix = (f"(^|[^{ALNUM}])", f"($|[^{ALNUM}])") if whole_words else ("", "")
    branches = " ".join(
        f"WHEN regexp_matches(lower({text}), '{prefix}({'|'.join(keywords)}){suffix}') THEN '{label}'"
        for label, keywords in rules.keywords.items()
    )
    return f"CASE {branches} ELSE '{rules.default}' END"


def sentiment(text: str = "text", whole_words: bool = False) -> str:
    """Build a CASE expression that classifies the sentiment of ``text`` by keyword."""
    return _build_label_case(text, SENTIMENT_RULES, whole_words)


def content_type(text: str = "text", whole_words: bool = False) -> str:
    """Build a CASE expression that classifies the content type of ``text`` by keyword."""
    return _build_label_case(text, CONTENT_TYPE_RULES, whole_words)


def cleaned(text: str) -> str:
    """Build an expression that lowercases ``text`` and strips URLs, mentions and punctuation."""
    text = f"lower({text})"
    for pattern in (
        rf"(https?://|www\.)[^{WHITESPACE_CHARS}]*",
        "@[a-z0-9_]*",
        f"[^{ALNUM}'']",
        " +",
    ):
        text = f"regexp_replace({text}, '{pattern}', ' ', 'g')"
    return f"trim({text}, ' ')"


def terms(text: str) -> str:
    """Build an expression that tokenizes ``text`` into a list of lowercase alphanumeric terms."""
    return f"regexp_extract_all(lower({text}), '[{ALNUM}]+')"


def timed(table: str) -> str:
    """Build a subquery that adds ``posted_at`` and ``day``, parsed from ``date_text``."""
    date_pattern = r"(mon|tue|wed|thu|fri|sat|sun) [a-z]{3} \d\d? ([01]\d|2[0-3]):\d\d:\d\d [a-z]{3} \d{4}"
    return f"""(
    SELECT *, CAST(posted_at AS DATE) AS day FROM (
        SELECT *, CASE WHEN regexp_full_match(lower(date_text), '{date_pattern}') THEN
            try_strptime(date_text[5:-10] || date_text[-5:], '%b %-d %H:%M:%S %Y') + to_hours(
                CASE upper(date_text[-8:-6]) WHEN 'UTC' THEN 0 WHEN 'GMT' THEN 0 WHEN 'EDT' THEN 4
                    WHEN 'EST' THEN 5 WHEN 'PDT' THEN 7 WHEN 'PST' THEN 8 END) END AS posted_at
        FROM {table}))"""


def labelled(table: str) -> str:
    """Build a subquery that adds ``posted_at``, ``day`` and the keyword-based labels."""
    return f"(SELECT *, {sentiment()} AS sentiment, {content_type()} AS content_type FROM {timed(table)})"


def with_lemmas(table: str, text_col: str) -> str:
    """Build a subquery that lemmatizes ``text_col`` and adds the result as ``lemmatized_text``."""
    return f"""(
    WITH source AS (SELECT * FROM {table}),
    split AS (
        SELECT DISTINCT {text_col} AS original, regexp_extract_all(lower({text_col}), '[{ALNUM}'']+|[^{WHITESPACE_CHARS}]') AS tokens
        FROM source),
    placed AS (SELECT original, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM split),
    joined AS (
        SELECT original, string_agg(coalesce(lemma, token), ' ' ORDER BY place) AS lemmatized_text
        FROM placed LEFT JOIN lemma_forms ON form = token GROUP BY original)
    SELECT source.*, lemmatized_text FROM source LEFT JOIN joined ON original = source.{text_col})"""


def with_lemmas_and_labels(table: str) -> str:
    """Build a subquery that adds the lemmatized ``filtered_text`` and its keyword-based labels."""
    labels = f"{sentiment('lemmatized_text')} AS sentiment, {content_type('lemmatized_text')} AS content_type"
    return f"(SELECT *, {labels} FROM {with_lemmas(table, 'filtered_text')})"


def with_topic(table: str) -> str:
    """Build a subquery that returns one labelled row per input row and matching ``topic``."""
    return f"""(
    SELECT source.*, topic FROM {labelled(table)} source JOIN (
        SELECT DISTINCT text, topic FROM {table} JOIN topic_keywords
        ON keyword <> '' AND contains(lower(text), lower(keyword))) USING (text))"""


def peak(table: str) -> str:
    """Build a scalar subquery for the ``day`` with the most rows."""
    return f"(SELECT day FROM {table} WHERE day IS NOT NULL GROUP BY day ORDER BY count(*) DESC, day LIMIT 1)"


def net_sentiment_series(table: str) -> str:
    """Build a query for the daily and 7-day rolling net sentiment of a posts table, with no date gaps."""
    return f"""
    WITH dated AS {labelled(table)},
    calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated),
    days AS (
        SELECT day, {POSITIVE_NEGATIVE_COUNTS}, count(*) FILTER (sentiment = 'Neutral') AS n_neutral, count(sentiment) AS n
        FROM calendar LEFT JOIN dated USING (day) GROUP BY day)
    SELECT * EXCLUDE (n), (n_positive - n_negative) / nullif(n, 0) AS net,
        sum(n_positive - n_negative) OVER week / nullif(sum(n) OVER week, 0) AS net_7d
    FROM days WINDOW week AS (ORDER BY day ROWS 6 PRECEDING)"""


POSTS = labelled("posts")
DATED_POSTS = f"(SELECT * FROM {POSTS} WHERE day IS NOT NULL)"
LATEST_DELIVERIES = """(
    SELECT *, count(*) OVER (PARTITION BY post_id) AS n_deliveries FROM post_feed
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at DESC, delivery_id DESC) = 1)"""
TOKENIZED = r"""(
    SELECT *, CASE WHEN lemmatized_text = '' THEN [''] WHEN trimmed = '' THEN []
        ELSE regexp_split_to_array(trimmed, '[\s\x0B]') END AS words
    FROM (SELECT *, regexp_replace(lower(lemmatized_text), '[\s\x0B]+$', '') AS trimmed FROM labelled_posts)
    WHERE lemmatized_text IS NOT NULL)"""
