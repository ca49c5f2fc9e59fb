"""Text feature extraction: hashed TF-IDF vectors and token sequences.

Feature hashing fixes the number of features, so the fitted weights stay small regardless of vocabulary size and can
be applied without a shuffle.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Tokenizer, VectorAssembler, VectorSlicer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    inline,
    least,
    lit,
    size,
    unwrap_udt,
)

from moodtide.functions.arrays import (
    to_dense_array,
    explode_without_recompute,
    pad_sequence,
    vector_entries,
)
from moodtide.functions.hashing import hash_words_to_buckets
from moodtide.operators.table import filter_non_null_text
from moodtide.sources.tables import literal_table

DEFAULT_TEXT_COLUMN = "lemmatized_text"
N_BUCKETS = 10_000
SEQUENCE_LENGTH = 100


def tokenize(df: DataFrame, text_col: str = DEFAULT_TEXT_COLUMN) -> DataFrame:
    """Drop rows with null text and add ``words``, the lowercased text split on each ASCII whitespace character."""
    return _build_tokenizer(text_col).transform(filter_non_null_text(df, text_col))


def count_terms(df: DataFrame, text_col: str = DEFAULT_TEXT_COLUMN) -> DataFrame:
    """Apply ``tokenize`` and add ``term_counts``, a sparse vector of word counts per hash bucket."""
    return _build_hashing_tf().transform(tokenize(df, text_col))


def fit_tfidf(
    counts_df: DataFrame, text_col: str = DEFAULT_TEXT_COLUMN
) -> PipelineModel:
    """Fit IDF on the output of ``count_terms`` and return a pipeline that maps the text column to ``features``."""
    idf = IDF(inputCol="term_counts", outputCol="features")
    if counts_df.isEmpty():
        # MLlib cannot fit on an empty DataFrame. One document without words gives an empty corpus's all-zero weights.
        counts_df = count_terms(
            literal_table(
                counts_df.sparkSession, [(" ",)], f"{DEFAULT_TEXT_COLUMN} string"
            )
        )
        idf.setMinDocFreq(1)
    return PipelineModel(
        [_build_tokenizer(text_col), _build_hashing_tf(), idf.fit(counts_df)]
    )


def idf_table(spark: SparkSession, tfidf: PipelineModel) -> DataFrame:
    """Return the document frequency and IDF weight of every bucket in a ``fit_tfidf`` model."""
    idf_model = tfidf.stages[2]
    rows = zip(range(N_BUCKETS), idf_model.docFreq, idf_model.idf.toArray().tolist())
    return literal_table(spark, rows, "bucket int, doc_freq long, idf double")


def tfidf_entries(tfidf: PipelineModel, df: DataFrame, key_col: str) -> DataFrame:
    """Apply a ``fit_tfidf`` model and return the term frequency and TF-IDF value of each row's non-empty buckets."""
    featurized = tfidf.transform(
        filter_non_null_text(df, tfidf.stages[0].getInputCol())
    )
    counts = unwrap_udt("term_counts")
    features = unwrap_udt("features")
    entries = arrays_zip(
        counts["indices"], counts["values"].cast("array<int>"), features["values"]
    )
    return featurized.select(key_col, inline(entries)).toDF(
        key_col, "bucket", "tf", "tfidf"
    )


def term_buckets(tokenized: DataFrame) -> DataFrame:
    """Return each distinct token with its hash bucket, its frequency and the number of tokens in that bucket."""
    vocabulary = (
        tokenized.select(explode_without_recompute("words").alias("token"))
        .groupBy("token")
        .count()
    )
    hashed = _build_hashing_tf().transform(
        vocabulary.withColumn("words", array("token"))
    )
    bucket = unwrap_udt("term_counts")["indices"][0]
    buckets = hashed.select(
        "token", bucket.alias("bucket"), col("count").alias("n_uses")
    )
    return buckets.withColumn(
        "n_sharing", count("*").over(Window.partitionBy("bucket"))
    )


def assemble_features(
    df: DataFrame, columns: Sequence[str], output: str = "assembled"
) -> DataFrame:
    """Concatenate the given vector and numeric columns into a new vector column."""
    return VectorAssembler(inputCols=list(columns), outputCol=output).transform(df)


def with_nonzero_entries(df: DataFrame, vector_col: str) -> DataFrame:
    """Add a vector's non-zero indices and values as plain arrays, for consumers that don't support MLlib vectors."""
    entries = F.filter(
        vector_entries(col(vector_col)), lambda entry: entry["value"] != 0
    )
    arrays = {
        "feature_indexes": col("_entries.index"),
        "feature_values": col("_entries.value"),
    }
    return df.withColumn("_entries", entries).withColumns(arrays).drop("_entries")


def with_padded_features(
    featurized: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``padded`` by applying ``pad_sequence`` to ``features``. Only the retained slice is densified."""
    indices = list(range(max(N_BUCKETS - length, 0), N_BUCKETS))
    sliced = VectorSlicer(
        inputCol="features", outputCol="padded", indices=indices
    ).transform(featurized)
    return sliced.withColumn(
        "padded", pad_sequence(to_dense_array(col("padded")), length)
    )


def with_token_sequence(
    tokenized: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``token_ids``, the words' hash buckets padded to ``length``, and ``n_kept``, the non-padding token count."""
    return tokenized.withColumns(
        {
            "token_ids": pad_sequence(
                hash_words_to_buckets(col("words"), N_BUCKETS), length
            ),
            "n_kept": least(size("words"), lit(length)),
        }
    )


def _build_tokenizer(text_col: str) -> Tokenizer:
    return Tokenizer(inputCol=text_col, outputCol="words")


def _build_hashing_tf() -> HashingTF:
    return HashingTF(inputCol="words", outputCol="term_counts", numFeatures=N_BUCKETS)
