"""Text transformations for posts: dictionary lemmatization, stop word removal and user-defined functions."""

from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_zip_with,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType

from moodtide.functions.arrays import prevent_inlining, map_words
from moodtide.functions.text import clean_text, strip_suffix, tokens, words
from moodtide.scaling.joins import (
    ROW_ID,
    SkewAwareLookupJoin,
    fits_broadcast,
    with_row_id,
)

TextFunction = Callable[[str | None], str | None]

# Stop word lists up to this size are inlined in the query plan as a hash set.
_MAX_INLINE_STOP_WORDS = 1000


class WordReplacer:
    """Replaces words using a two-column lookup table of unique words and their replacements, preserving word order.

    A small lookup table is broadcast once, which avoids shuffling the posts. A larger one is joined to the exploded
    words, and only the replacements are joined back to the posts.
    """

    def __init__(self, replacements: DataFrame):
        self._table = replacements.toDF("word", "replacement")
        self._shipped = None
        if fits_broadcast(self._table):
            lookup = self._table.toArrow().to_pydict()
            sc = replacements.sparkSession.sparkContext
            self._shipped = sc.broadcast(
                dict(zip(lookup["word"], lookup["replacement"]))
            )

    def apply(self, df: DataFrame, word_array: Column, output_column: str) -> DataFrame:
        """Add ``output_column``, containing ``word_array`` with the replacements applied."""
        broadcast_lookup = self._shipped
        if broadcast_lookup is not None:
            replaced = map_words(
                word_array,
                lambda word: broadcast_lookup.value.get(word, word),
                StringType(),
            )
            return df.withColumn(output_column, replaced)
        indexed_df = with_row_id(df.withColumn(output_column, word_array))
        exploded_df = indexed_df.select(
            ROW_ID, posexplode(output_column).alias("position", "word")
        )
        edits = SkewAwareLookupJoin(exploded_df, "word").join(
            self._table, is_small=False
        )
        return apply_edits(indexed_df, output_column, edits)


def apply_edits(indexed_df: DataFrame, column: str, edits: DataFrame) -> DataFrame:
    """Replace elements of an array column. Each row of ``edits`` has a row ID, ``position`` and ``replacement``."""
    edits_by_row = edits.groupBy(ROW_ID).agg(
        map_from_entries(collect_list(struct("position", "replacement"))).alias(
            "_edits"
        )
    )
    # Zipping two maps takes linear time, whereas a lookup per position would take quadratic time on long texts.
    by_position = map_from_arrays(
        transform(column, lambda _, position: position), column
    )
    merged = map_zip_with(
        by_position, "_edits", lambda _, word, replacement: coalesce(replacement, word)
    )
    edited = coalesce(sort_array(map_entries(merged))["value"], column)
    return (
        indexed_df.join(edits_by_row, ROW_ID, "left")
        .withColumn(column, edited)
        .drop(ROW_ID, "_edits")
    )


def join_words(word_array: Column) -> Column:
    """Join words with single spaces, returning null if there are none."""
    return when(size(word_array) > 0, array_join(word_array, " "))


class Lemmatizer(Protocol):
    """Lemmatizer interface for jobs. See ``DictionaryLemmatizer`` and ``ml.context_lemmas.ContextLemmatizer``."""

    def apply(
        self, posts: DataFrame, text: Column, output: str = "lemmatized_text"
    ) -> DataFrame:
        """Add a column of space-separated lowercase lemmas, which is null if the text has no tokens."""


class DictionaryLemmatizer(Lemmatizer):
    """Lemmatizes each token by looking it up in a ``(form, lemma)`` dictionary, ignoring context."""

    def __init__(self, dictionary: DataFrame):
        self._replacer = WordReplacer(dictionary.select("form", "lemma"))

    def apply(
        self, posts: DataFrame, text: Column, output: str = "lemmatized_text"
    ) -> DataFrame:
        lemmas = self._replacer.apply(posts, tokens(text), output)
        return lemmas.withColumn(output, prevent_inlining(join_words(col(output))))


def lemma_vocabulary(
    posts: DataFrame, dictionary: DataFrame, column: str = "filtered_text"
) -> DataFrame:
    """Return each distinct word with its frequency, lemma and lemmatization method."""
    vocabulary = (
        posts.select(explode(words(col(column))).alias("word")).groupBy("word").count()
    )
    entries = vocabulary.join(
        dictionary.select(col("form").alias("word"), "lemma"), "word", "left"
    )
    lemma, stem = col("lemma"), col("guess")
    method = (
        when(lemma.isNotNull(), "dictionary")
        .when(stem.isNotNull(), "suffix")
        .otherwise("unchanged")
    )
    return entries.withColumn("guess", strip_suffix(col("word"))).select(
        "word",
        coalesce(lemma, stem, "word").alias("lemma"),
        method.alias("method"),
        col("count").alias("n_uses"),
    )


def remove_stop_words(
    posts: DataFrame, stop_words: DataFrame, column: str = "text"
) -> DataFrame:
    """Add ``kept_text`` (the cleaned text without stop words) and ``n_removed`` (the number of words removed)."""
    df = posts.withColumn(
        "_words", array_remove(split(clean_text(col(column)), " "), "")
    )
    new_columns = {
        "kept_text": array_join("_kept", " "),
        "n_removed": coalesce(size("_words") - size("_kept"), lit(0)),
    }
    return (
        filter_stop_words(df, col("_words"), stop_words, "_kept")
        .withColumns(new_columns)
        .drop("_words", "_kept")
    )


def filter_stop_words(
    df: DataFrame, word_array: Column, stop_words: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column``, containing ``word_array`` without the words in the ``word`` column of ``stop_words``.

    The words in ``word_array`` must be non-empty and lowercase.
    """
    stop_words_df = stop_words.select(lower("word").alias("word")).dropna()
    inline_stop_words = [
        row.word for row in stop_words_df.take(_MAX_INLINE_STOP_WORDS + 1)
    ]
    if len(inline_stop_words) <= _MAX_INLINE_STOP_WORDS:
        return df.withColumn(
            output_column,
            F.filter(word_array, lambda word: ~word.isin(inline_stop_words)),
        )
    replaced_df = WordReplacer(stop_words_df.distinct().select("word", lit(""))).apply(
        df, word_array, output_column
    )
    return replaced_df.withColumn(output_column, array_remove(output_column, ""))


def map_text(
    posts: DataFrame,
    column: str,
    output_column: str,
    func_factory: Callable[[], TextFunction],
) -> DataFrame:
    """Apply a Python function to each text and add the result as ``output_column``. Nulls are passed as ``None``.

    ``func_factory`` runs once per task on the executor, so use it for expensive initialization such as loading a
    language model.
    """

    @arrow_udf("string")
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.array([func(text) for text in batch.to_pylist()], pa.string())

    return posts.withColumn(output_column, map_batches(col(column)))
