"""Predefined queries over a directory with the Parquet tables documents, labels, benchmark, embeddings and pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
)

from moodtide.llm.batches import configure_small_batches
from moodtide.llm.decontamination import Benchmark
from moodtide.llm.language_id import fit_language_identifier
from moodtide.llm.lm_scoring import fit_ngram_model
from moodtide.llm.minhash import MinHasher
from moodtide.llm.near_dedup import near_duplicate_classes
from moodtide.llm.neighbours import build_index
from moodtide.llm.pieces import PieceModel
from moodtide.llm.sampling import in_fold
from moodtide.llm.sharding import assign_shards
from moodtide.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from moodtide.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    compute_host_reputation,
    classify_urls,
    shows_spam,
)
from moodtide.sources.tables import read_table

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out one third of the labels when fitting the lexicon."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(col("doc_id"), 1, 3)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "n_words",
        "n_matches",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    docs = _read_documents(spark, data_dir, "lang")
    is_held_out = in_fold(col("doc_id"), 2, 4)
    predictions = fit_language_identifier(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model, holding out one fifth from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(col("doc_id"), 1, 5)
    model = fit_ngram_model(docs.filter(~is_held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    return (
        PieceModel.load(spark)
        .round_trip(_read_documents(spark, data_dir))
        .select(
            "doc_id",
            size("ids").cast("long").alias("n_tokens"),
            sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias(
                "ids_sha256"
            ),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matching items."""
    matches = Benchmark(read_table(spark, data_dir, "benchmark")).find_in(
        _read_documents(spark, data_dir)
    )
    return matches.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


_OVERLAP_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item, {_OVERLAP_WORDS_SQL} AS words FROM benchmark
), windows AS (
    SELECT DISTINCT item, width, array_to_string(words[start:start + width - 1], ' ') AS run
    FROM (SELECT *, least(len(words), 10) AS width, unnest(range(1, len(words) - width + 2)) AS start FROM items)
    WHERE len(words) > 0
), docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_OVERLAP_WORDS_SQL} AS words FROM documents
), runs AS (
    SELECT row_no, width, unnest(starts) AS start,
           unnest(list_transform(starts, lambda i: array_to_string(words[i:i + width - 1], ' '))) AS run
    FROM (SELECT *, range(1, len(words) - width + 2) AS starts FROM docs, (SELECT DISTINCT width FROM windows))
), hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS names
    FROM (SELECT row_no, item, unnest(range(start, start + width)) AS place FROM runs JOIN windows USING (width, run))
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(names, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100, excluding the vector itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors, k=10).search(vectors.filter(col("vec_id") % 100 == 0))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards of roughly equal byte size."""
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    sharded = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text", checksum), 40
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents with a word-bigram Jaccard similarity of at least 0.8."""
    return near_duplicate_classes(
        _read_documents(spark, data_dir), MinHasher(shingle_words=2)
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           CASE WHEN len(words) < 2 THEN words
                ELSE list_distinct(list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]))
           END AS shingles
    FROM (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    )
), members AS MATERIALIZED (
    SELECT row_no, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM docs
), links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.row_no, b.row_no, a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM docs
    UNION
    SELECT doc_id, there FROM reach JOIN links ON reached = here
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs LEFT JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page using the URL rules, falling back to its host's spam rate."""
    pages = read_table(spark, data_dir, "pages")
    reputation = compute_host_reputation(
        pages.select("url", shows_spam(col("html")).alias("bad"))
    )
    classified = classify_urls(pages.select("page_id", "url"), reputation, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_at_least"
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return configure_small_batches(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "text", *extra_columns
        )
    )
