"""Text preprocessing and date parsing queries for posts."""

import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodtide.functions import text as text_functions
from moodtide.functions.dates import utc_day
from moodtide.ml.context_lemmas import ContextLemmatizer
from moodtide.operators import text as text_operators
from moodtide.operators.trends import with_time
from moodtide.queries import sql
from moodtide.queries.inputs import read_lemmatizer
from moodtide.sources.tables import read_table


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each post's text and strip URLs, mentions and punctuation."""
    cleaned = text_functions.clean_text(col("text"))
    return read_table(spark, data_dir, "posts").select(
        "post_id", "text", cleaned.alias("cleaned_text")
    )


CLEAN_TEXT_SQL = (
    f"SELECT post_id, text, {sql.cleaned('text')} AS cleaned_text FROM posts"
)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's cleaned text with stop words removed."""
    posts = read_table(spark, data_dir, "posts").select("post_id", "text")
    return text_operators.remove_stop_words(
        posts, read_table(spark, data_dir, "stop_words")
    ).drop("text")


REMOVE_STOP_WORDS_SQL = f"""
WITH split AS (
    SELECT post_id, regexp_extract_all({sql.cleaned("text")}, '[^ ]+') AS words,
        (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stop_list
    FROM posts),
filtered AS (SELECT *, [word FOR word IN words IF NOT list_contains(stop_list, word)] AS kept FROM split)
SELECT post_id, CASE WHEN kept IS NOT NULL THEN coalesce(array_to_string(kept, ' '), '') END AS kept_text,
    coalesce(len(words) - len(kept), 0)::INT AS n_removed
FROM filtered"""


def lemmatize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each post's filtered text by dictionary lookup."""
    posts = read_table(spark, data_dir, "posts").select("post_id", "filtered_text")
    return read_lemmatizer(spark, data_dir).apply(posts, col("filtered_text"))


LEMMATIZE_POSTS_SQL = f"SELECT post_id, filtered_text, lemmatized_text FROM {sql.with_lemmas('posts', 'filtered_text')}"


def lemma_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct word with its lemma and lemmatization method, to show dictionary coverage."""
    posts = read_table(spark, data_dir, "posts")
    dictionary = read_table(spark, data_dir, "lemma_forms")
    return text_operators.lemma_vocabulary(posts, dictionary)


LEMMA_VOCABULARY_SQL = f"""
WITH uses AS (SELECT unnest(regexp_extract_all(lower(filtered_text), '[{sql.ALNUM}'']+')) AS word FROM posts),
vocabulary AS (
    SELECT word, count(*) AS n_uses, CASE
        WHEN word LIKE '%___ies' THEN word[:-4] || 'y'
        WHEN word LIKE '%___sses' THEN word[:-3]
        WHEN word LIKE '%___s' AND word NOT LIKE '%ss' THEN word[:-2]
        WHEN word LIKE '%___ing' THEN word[:-4]
        WHEN word LIKE '%___ed' THEN word[:-3] END AS guess
    FROM uses GROUP BY word)
SELECT word, coalesce(lemma, guess, word) AS lemma,
    CASE WHEN form IS NOT NULL THEN 'dictionary' WHEN guess IS NOT NULL THEN 'suffix' ELSE 'unchanged' END AS method,
    n_uses
FROM vocabulary LEFT JOIN lemma_forms ON form = word"""


def lemmatize_in_context(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Lemmatize posts using part-of-speech tags, training on ``tagged_sentences`` if no ``model_path`` is given."""
    if model_path:
        model = ContextLemmatizer.load(spark, model_path)
    else:
        model = ContextLemmatizer.fit(read_table(spark, data_dir, "tagged_sentences"))
    return model.apply(
        read_table(spark, data_dir, "posts").select("post_id", "text"), col("text")
    )


def map_text_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip accents from each post's text, as an example of applying a custom Python function."""
    posts = read_table(spark, data_dir, "posts").select("post_id", "text")
    return text_operators.map_text(posts, "text", "mapped_text", lambda: _fold_accents)


def _fold_accents(text: str | None) -> str:
    if text is None or text.isascii():
        return text or ""
    base_chars = (
        char
        for char in unicodedata.normalize("NFD", text)
        if unicodedata.category(char)[0] != "M"
    )
    return unicodedata.normalize("NFC", "".join(base_chars))


MAP_TEXT_FUNCTION_SQL = (
    "SELECT post_id, text, coalesce(strip_accents(text), '') AS mapped_text FROM posts"
)


def parse_post_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's timestamp and UTC date; both are null if ``date_text`` cannot be parsed."""
    posts = read_table(spark, data_dir, "posts").select("post_id", "date_text")
    return with_time(posts).withColumn("day", utc_day(col("posted_at")))


PARSE_POST_DATES_SQL = (
    f"SELECT post_id, date_text, posted_at, day FROM {sql.timed('posts')}"
)
