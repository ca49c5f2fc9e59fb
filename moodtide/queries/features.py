"""Feature engineering queries over the labelled dataset: tokens, TF-IDF vectors, sequences and splits."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from moodtide.functions.labels import encode_binary_label, encode_label
from moodtide.ml import features, splits
from moodtide.ml.embeddings import embed_posts
from moodtide.ml.persistence import load_model
from moodtide.ml.scoring import prepare_texts
from moodtide.operators.table import filter_non_null_text
from moodtide.plans import training
from moodtide.queries import sql
from moodtide.queries.inputs import read_lemmatizer
from moodtide.scaling.workspace import new_scratch_path
from moodtide.sources.tables import read_table


def _read_tokenized_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.tokenize(read_table(spark, data_dir, "labelled_posts"))


def _build_tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = filter_non_null_text(
        read_table(spark, data_dir, "labelled_posts"), features.DEFAULT_TEXT_COLUMN
    )
    return features.fit_tfidf(features.count_terms(texts)).transform(texts)


def _fit_and_reload_tfidf(spark: SparkSession, data_dir: str) -> PipelineModel:
    model_path = new_scratch_path(spark, "tfidf")
    training.save_feature_weights(
        read_table(spark, data_dir, "labelled_posts"), model_path
    )
    return load_model(spark, model_path)


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value}) * {factor} % 4294967296)"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"((({value}) * 4294967297 >> {32 - bits}) % 4294967296)"


def _murmur3_mix_block(block: str) -> str:
    return _multiply_uint32(
        _rotate_left_uint32(_multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593
    )


def _hash_tokens_sql(table: str) -> str:
    """Build SQL that explodes ``words`` into rows of ``token``, position (``place``) and MurmurHash3 ``bucket``."""
    return f"""(
    WITH uses AS (
        SELECT * EXCLUDE (words), unnest(words) AS token, generate_subscripts(words, 1) AS place FROM {table}),
    encoded AS (SELECT DISTINCT token, strlen(token) AS size, hex(encode(token)) || '00000000' AS digits FROM uses),
    mixed AS (
        SELECT token,
            [('0x' || digits[i + 7:i + 8] || digits[i + 5:i + 6] || digits[i + 3:i + 4] || digits[i + 1:i + 2])
                ::BIGINT::HUGEINT FOR i IN range(0, 2 * size + 1, 8)] AS blocks,
            list_reduce([42::HUGEINT] || blocks[:-2], lambda state, block:
                ({_rotate_left_uint32(f"xor(state, {_murmur3_mix_block('block')})", 13)} * 5 + {0xE6546B64}) % 4294967296) AS body,
            xor(xor(body, {_murmur3_mix_block("blocks[-1]")}), size) AS h0
        FROM encoded),
    once AS (SELECT token, {_multiply_uint32("xor(h0, h0 >> 16)", 0x85EBCA6B)} AS h1 FROM mixed),
    twice AS (SELECT token, {_multiply_uint32("xor(h1, h1 >> 13)", 0xC2B2AE35)} AS h2 FROM once),
    signed AS (SELECT token, xor(h2, h2 >> 16) - (h2 >> 31) * 4294967296 AS hash FROM twice)
    SELECT uses.*, ((hash % 10000 + 10000) % 10000)::INT AS bucket FROM uses JOIN signed USING (token))"""


_TFIDF_CTES = f"""
WITH texts AS {sql.TOKENIZED},
hashed AS {_hash_tokens_sql("(SELECT sample_id, words FROM texts)")},
weights AS (
    SELECT bucket::INT AS bucket, count(DISTINCT sample_id) AS doc_freq,
        ln(((SELECT count(*) FROM texts) + 1) / (doc_freq + 1)) AS idf
    FROM range(10000) buckets(bucket) LEFT JOIN hashed USING (bucket) GROUP BY bucket),
entries AS (
    SELECT sample_id, bucket, count(*)::INT AS tf, count(*) * idf AS tfidf
    FROM hashed JOIN weights USING (bucket) GROUP BY sample_id, bucket, idf)"""


def tokenize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each labelled text into the lowercase tokens used as model input."""
    return _read_tokenized_posts(spark, data_dir).select(
        "sample_id", "words", size("words").alias("n_words")
    )


TOKENIZE_TEXTS_SQL = (
    f"SELECT sample_id, words, len(words)::INT AS n_words FROM {sql.TOKENIZED}"
)


def term_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's hash bucket and the number of tokens that collide in it."""
    return features.term_buckets(_read_tokenized_posts(spark, data_dir))


TERM_BUCKETS_SQL = f"""{_TFIDF_CTES}
SELECT token, bucket, count(*) AS n_uses, count(*) OVER (PARTITION BY bucket) AS n_sharing
FROM hashed GROUP BY token, bucket"""


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the TF-IDF model, then return each bucket's document frequency and IDF weight."""
    return features.idf_table(spark, _fit_and_reload_tfidf(spark, data_dir))


IDF_WEIGHTS_SQL = f"{_TFIDF_CTES} SELECT * FROM weights"


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF vector of each labelled text, with one row per populated bucket."""
    labelled_posts = read_table(spark, data_dir, "labelled_posts")
    return features.tfidf_entries(
        features.fit_tfidf(features.count_terms(labelled_posts)),
        labelled_posts,
        "sample_id",
    )


TFIDF_FEATURES_SQL = f"{_TFIDF_CTES} SELECT * FROM entries"


def featurize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scoring request's TF-IDF vector using saved IDF weights fitted on the labelled posts."""
    requests = read_table(spark, data_dir, "score_requests").select(
        "request_id", "text"
    )
    prepared_requests = prepare_texts(
        requests, read_lemmatizer(spark, data_dir), features.DEFAULT_TEXT_COLUMN
    )
    return features.tfidf_entries(
        _fit_and_reload_tfidf(spark, data_dir), prepared_requests, "request_id"
    )


_PREPARED_REQUESTS = sql.with_lemmas(
    f"(SELECT request_id, {sql.cleaned('text')} AS clean FROM score_requests)", "clean"
)
FEATURIZE_REQUESTS_SQL = f"""{_TFIDF_CTES},
requests AS (SELECT request_id, string_split(lower(lemmatized_text), ' ') AS words FROM {_PREPARED_REQUESTS})
SELECT request_id, bucket, count(*)::INT AS tf, count(*) * idf AS tfidf
FROM {_hash_tokens_sql("requests")} JOIN weights USING (bucket) GROUP BY request_id, bucket, idf"""


def assemble_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's multiclass and binary labels and a vector of its TF-IDF values followed by its token count."""
    featurized_posts = _build_tfidf_features(spark, data_dir).withColumn(
        "n_words", size("words")
    )
    assembled = features.assemble_features(
        featurized_posts, ["features", "n_words"], "assembled"
    )
    return features.with_nonzero_entries(assembled, "assembled").select(
        "sample_id",
        encode_label(col("sentiment")).alias("label"),
        encode_binary_label(col("sentiment")).alias("binary_label"),
        "feature_indexes",
        "feature_values",
    )


_NONZERO_ENTRIES = """
    coalesce(list(bucket ORDER BY bucket) FILTER (tfidf <> 0), []) AS feature_indexes,
    coalesce(list(tfidf ORDER BY bucket) FILTER (tfidf <> 0), []) AS feature_values"""
ASSEMBLE_TRAINING_ROWS_SQL = f"""{_TFIDF_CTES},
places AS (SELECT sample_id, bucket, tfidf FROM entries UNION ALL SELECT sample_id, 10000, len(words) FROM texts)
SELECT sample_id, {sql.SENTIMENT_CODE} AS label, (label = 2)::INT AS binary_label, {_NONZERO_ENTRIES}
FROM texts JOIN places USING (sample_id) GROUP BY sample_id, sentiment"""


def preview_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the tokens and TF-IDF values of five texts before training, with IDF fitted on the full dataset."""
    preview = training.preview_features(read_table(spark, data_dir, "labelled_posts"))
    return preview.select("sample_id", "words", "feature_indexes", "feature_values")


PREVIEW_FEATURES_SQL = f"""{_TFIDF_CTES}
SELECT sample_id, words, {_NONZERO_ENTRIES}
FROM texts LEFT JOIN entries USING (sample_id) GROUP BY sample_id, words ORDER BY sample_id LIMIT 5"""


def padded_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad or truncate each TF-IDF vector to 100 integers, for trainers that need fixed-width input."""
    return features.with_padded_features(_build_tfidf_features(spark, data_dir)).select(
        "sample_id", "padded"
    )


PADDED_FEATURE_ROWS_SQL = f"""{_TFIDF_CTES},
vectors AS (SELECT sample_id, map(list(bucket), list(trunc(tfidf)::INT)) AS by_bucket FROM entries GROUP BY sample_id)
SELECT sample_id, [coalesce(by_bucket[bucket::INT], 0) FOR bucket IN range(9900, 10000)] AS padded
FROM texts LEFT JOIN vectors USING (sample_id)"""


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text as 100 token IDs in word order, as fixed-length input for a sequence model."""
    return features.with_token_sequence(_read_tokenized_posts(spark, data_dir)).select(
        "sample_id", "token_ids", "n_kept"
    )


TOKEN_SEQUENCES_SQL = f"""{_TFIDF_CTES},
sequences AS (
    SELECT sample_id, coalesce(list(bucket ORDER BY place) FILTER (place > n_words - 100), []) AS kept
    FROM (SELECT sample_id, len(words) AS n_words FROM texts) LEFT JOIN hashed USING (sample_id) GROUP BY sample_id)
SELECT sample_id, list_resize(kept, 100, 0) AS token_ids, len(kept)::INT AS n_kept FROM sequences"""


def word_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and return 128-dimensional embeddings for words that occur at least five times."""
    return training.save_word_vectors(
        read_table(spark, data_dir, "labelled_posts"),
        new_scratch_path(spark, "vectors"),
    )


def post_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each labelled text as the mean of its word vectors."""
    tokenized_posts = _read_tokenized_posts(spark, data_dir).select(
        "sample_id", "words"
    )
    return embed_posts(tokenized_posts, word_embeddings(spark, data_dir)).drop("words")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split posts roughly 80/20 into train and test sets, keeping rows with the same ``post_id`` in one split."""
    return splits.random_split(
        read_table(spark, data_dir, "posts").select("post_id"), "post_id"
    )


def exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled posts into train and validation sets, holding out exactly 20%."""
    return splits.exact_split(
        read_table(spark, data_dir, "labelled_posts").select("sample_id"), "sample_id"
    )
