"""Part-of-speech-aware lemmatization: "meeting" becomes "meet" in "we are meeting", but not in "the meeting".

Training uses counts over annotated sentences, so the model does not depend on how they are partitioned. A token's
POS tag comes from ``ml.tagger``. Its lemma comes from the most frequent suffix edit for that tag and suffix, unless
the annotations show that the word is an exception.
"""

import os.path
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache, cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    inline,
    lit,
    lower,
    right,
    size,
    struct,
    transform,
    upper,
    when,
)

from moodtide.functions.text import sentence_tokens
from moodtide.ml.persistence import get_model_folder, replacing_model
from moodtide.ml.tagger import Tagger, group_by_sentence
from moodtide.operators.text import Lemmatizer, WordReplacer, join_words
from moodtide.scaling.partitions import ensure_parallelism
from moodtide.scaling.workspace import cached, truncate_lineage
from moodtide.sources.tables import literal_table

# Maps (tag, suffix) to (suffix to remove, replacement).
SuffixEdits = Mapping[tuple[str, str], tuple[str, str]]

_MAX_SUFFIX_LENGTH = 5
_MIN_STEM_LENGTH = 2
_MIN_EDIT_WORDS = 3
# Edits beyond this limit are dropped, and the words they would have covered become exceptions.
_MAX_EDITS = 100_000


@dataclass(frozen=True)
class ContextLemmatizer(Lemmatizer):
    """A bounded-size tagger and suffix edits, plus an ``exceptions`` table of ``tag``, ``word`` and ``lemma``."""

    tagger: Tagger
    edits: SuffixEdits
    exceptions: DataFrame

    @classmethod
    def fit(cls, sentences: DataFrame) -> "ContextLemmatizer":
        """Fit on ``tokens`` arrays with ``form``, ``pos`` and ``lemma`` fields. Null and empty values are ignored."""
        tokens = F.filter("tokens", lambda token: token["form"] != "")
        annotated = ensure_parallelism(
            sentences.filter(size("tokens") > 0).select(tokens.alias("tokens"))
        ).select(
            transform("tokens.form", lambda form: lower(form)).alias("word"),
            transform("tokens.pos", lambda tag: upper(tag)).alias("tag"),
            transform("tokens.lemma", lambda lemma: lower(lemma)).alias("lemma"),
        )
        with cached(annotated):
            tagger = Tagger.fit(annotated.select("word", "tag").toDF("words", "tags"))
            occurrences = annotated.select(
                inline(arrays_zip("word", "tag", "lemma"))
            ).filter("tag != '' AND lemma != ''")
            lexicon = truncate_lineage(
                _most_frequent_per_key(occurrences, ["tag", "word"], "lemma").drop(
                    "count"
                )
            )
        edits = _learn_suffix_edits(lexicon)

        @arrow_udf("string")
        def predict_lemma(tags: pa.Array, words: pa.Array) -> pa.Array:
            return pa.array(
                map(
                    partial(_apply_suffix_edit, edits),
                    tags.to_pylist(),
                    words.to_pylist(),
                ),
                pa.string(),
            )

        return cls(
            tagger,
            edits,
            truncate_lineage(
                lexicon.filter(predict_lemma("tag", "word") != col("lemma"))
            ),
        )

    def annotate(self, df: DataFrame, forms: Column, output: str) -> DataFrame:
        """Add an array with the ``pos`` and lowercase ``lemma`` of each token in an array of non-null forms.

        No shuffle is needed unless the exceptions table is too large to broadcast.
        """
        tagger, edits = self.tagger, self.edits

        @arrow_udf("pos array<string>, guess array<string>, reading array<string>")
        def analyse(sentences: pa.Array) -> pa.Array:
            words = sentences.flatten().to_pylist()
            tags = tagger.tag(sentences)
            fields = (
                tags,
                map(cache(partial(_apply_suffix_edit, edits)), tags, words),
                map("{}\t{}".format, tags, words),
            )
            list_arrays = [
                group_by_sentence(pa.array(field, pa.string()), sentences)
                for field in fields
            ]
            return pa.StructArray.from_arrays(list_arrays, ["pos", "guess", "reading"])

        def resolve_lemma(token: Column) -> Column:
            lemma = when(
                token["_listed"] == token["reading"], token["guess"]
            ).otherwise(token["_listed"])
            return struct(token["pos"].alias("pos"), lemma.alias("lemma"))

        words = transform(coalesce(forms, array()), lambda form: lower(form))
        analysed = df.withColumn("_analysis", analyse(words))
        with_exceptions = self._replacer.apply(
            analysed, col("_analysis.reading"), "_listed"
        )
        tokens = arrays_zip(
            "_analysis.pos", "_analysis.guess", "_analysis.reading", "_listed"
        )
        return with_exceptions.withColumn(
            output, transform(tokens, resolve_lemma)
        ).drop("_analysis", "_listed")

    def apply(
        self, posts: DataFrame, text: Column, output: str = "lemmatized_text"
    ) -> DataFrame:
        annotated = self.annotate(posts, sentence_tokens(text), output)
        return annotated.withColumn(output, join_words(col(output)["lemma"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, replacing any existing model at ``path``."""
        rows = [(*key, *edit) for key, edit in self.edits.items()]
        edits = literal_table(
            spark, rows, "tag string, ending string, old string, new string"
        )
        with replacing_model(spark, path) as folder:
            self.tagger.save(spark, f"{folder}/tagger")
            edits.write.parquet(f"{folder}/edits")
            self.exceptions.write.parquet(f"{folder}/exceptions")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ContextLemmatizer":
        """Load the most recently saved model from ``path``."""
        folder = get_model_folder(spark, path)
        edits = {
            row[:2]: row[2:] for row in spark.read.parquet(f"{folder}/edits").collect()
        }
        return cls(
            Tagger.load(spark, f"{folder}/tagger"),
            edits,
            spark.read.parquet(f"{folder}/exceptions"),
        )

    @cached_property
    def _replacer(self) -> WordReplacer:
        return WordReplacer(
            self.exceptions.select(concat_ws("\t", "tag", "word"), "lemma")
        )


def _most_frequent_per_key(
    df: DataFrame, key_cols: list[str], value_col: str
) -> DataFrame:
    """Return the most frequent value and its ``count`` for each key. Ties go to the greatest value."""
    counts = df.groupBy(*key_cols, value_col).count()
    return (
        counts.groupBy(key_cols)
        .agg(F.max(struct("count", value_col)).alias("best"))
        .select(*key_cols, "best.*")
    )


def _learn_suffix_edits(lexicon: DataFrame) -> SuffixEdits:
    """Learn suffix edits, counting each word once because unseen words behave more like rare words than common ones."""

    @arrow_udf("array<string>")
    def extract_edit(words: pa.Array, lemmas: pa.Array) -> pa.Array:
        pairs = zip(words.to_pylist(), lemmas.to_pylist())
        edits = [
            [text[len(os.path.commonprefix(pair)) :] for text in pair] for pair in pairs
        ]
        return pa.array(edits, pa.list_(pa.string()))

    suffixes = array_distinct(
        array(
            *[right("word", lit(length)) for length in range(1, _MAX_SUFFIX_LENGTH + 1)]
        )
    )
    candidates = lexicon.withColumn("edit", extract_edit("word", "lemma")).withColumn(
        "ending", explode(suffixes)
    )
    best_edits = _most_frequent_per_key(candidates, ["tag", "ending"], "edit")
    valid_edits = best_edits.filter(
        (col("count") >= _MIN_EDIT_WORDS) & col("ending").endswith(col("edit")[0])
    )
    top_edits = valid_edits.orderBy(desc("count"), "tag", "ending").take(_MAX_EDITS)
    return {(row.tag, row.ending): tuple(row.edit) for row in top_edits}


def _apply_suffix_edit(edits: SuffixEdits, tag: str, word: str) -> str:
    """Apply the edit for the word's longest matching suffix, if any."""
    for length in range(min(_MAX_SUFFIX_LENGTH, len(word) - _MIN_STEM_LENGTH), 0, -1):
        if edit := edits.get((tag, word[-length:])):
            return word.removesuffix(edit[0]) + edit[1]
    return word
