"""Word embeddings from co-occurrence counts, and post embeddings from word embeddings.

Each word is represented by its pointwise mutual information (PMI) with each context, and these vectors are projected
onto their principal components (Levy and Goldberg, 2014, show that skip-gram approximates the same thing). Contexts
are hashed into a fixed number of buckets. This bounds the size of every PMI vector and of the single matrix that is
decomposed, while the vocabulary remains a distributed table of any size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    pmod,
    posexplode_outer,
    struct,
    transform,
)

from moodtide.ml.partial_sums import as_list_array, sum_over_partitions
from moodtide.scaling.joins import (
    ROW_ID,
    SkewAwareLookupJoin,
    find_broadcast_frequency_cutoff,
    with_row_id,
)
from moodtide.scaling.workspace import truncate_lineage

EMBEDDING_DIM = 128
N_CONTEXTS = 1024


def fit_word_vectors(
    tokenized: DataFrame, min_count: int = 5, window_size: int = 3
) -> DataFrame:
    """Return ``word``, ``n_uses`` and a unit-length ``embedding`` per non-empty word seen at least ``min_count`` times."""
    cooccurrences = truncate_lineage(
        _count_cooccurrences(tokenized, window_size).filter(col("n_uses") >= min_count)
    )
    context_probs = np.zeros(N_CONTEXTS)
    for context, n in (
        cooccurrences.select(inline("contexts"))
        .groupBy("context")
        .sum("count")
        .collect()
    ):
        context_probs[context] = n
    context_probs /= max(context_probs.sum(), 1)

    def compute_covariance(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((N_CONTEXTS, N_CONTEXTS))
        for batch in batches:
            # Frequent words have more reliable PMI vectors, so they get more weight in the decomposition.
            rows = (
                _compute_pmi_vectors(batch["contexts"], context_probs)
                * batch["n_uses"].to_numpy()[:, None] ** 0.25
            )
            total += rows.T @ rows
        return total

    _, eigenvectors = np.linalg.eigh(
        sum_over_partitions(cooccurrences, compute_covariance, (N_CONTEXTS, N_CONTEXTS))
    )
    components = tokenized.sparkSession.sparkContext.broadcast(
        eigenvectors[:, ::-1][:, :EMBEDDING_DIM].copy()
    )

    @arrow_udf("array<double>")
    def embed(contexts: pa.Array) -> pa.Array:
        vectors = _compute_pmi_vectors(contexts, context_probs) @ components.value
        vectors[~vectors.any(axis=1), 0] = 1
        return as_list_array(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))

    return cooccurrences.select("word", "n_uses", embed("contexts").alias("embedding"))


def embed_posts(tokenized: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add ``n_known``, the number of in-vocabulary ``words``, and ``embedding``, their mean vector (zeros if none).

    Vectors of the most frequent words are broadcast, up to the broadcast limit, and summed map-side.
    Only occurrences of the remaining rare words are joined to their vectors.
    """
    frequency_cutoff = find_broadcast_frequency_cutoff(vectors, "n_uses")
    if frequency_cutoff is None:
        return _with_mean_embedding(tokenized, vectors, lit(0), array())
    is_rare = col("n_uses") <= frequency_cutoff
    frequent_vectors = vectors.filter(~is_rare)
    posts = with_row_id(tokenized)
    tokens = posts.select(ROW_ID, explode("words").alias("word"))
    rare_tokens = tokens.join(
        broadcast(frequent_vectors.select("word")), "word", "left_anti"
    )
    matched = SkewAwareLookupJoin(rare_tokens, "word").join(
        vectors.filter(is_rare).drop("n_uses"), is_small=False
    )
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(col("embedding"))))
    sums = matched.groupBy(ROW_ID).agg(
        F.count("*").alias("_n_rare"), vector_sum.alias("_rare_sum")
    )
    rare_totals = coalesce("_n_rare", lit(0)), coalesce("_rare_sum", array())
    return _with_mean_embedding(
        posts.join(sums, ROW_ID, "left"), frequent_vectors, *rare_totals
    ).drop(ROW_ID, "_n_rare", "_rare_sum")


def _count_cooccurrences(tokenized: DataFrame, window_size: int) -> DataFrame:
    """Count each word's contexts within ``window_size`` tokens on either side. Context 0 is padding outside the text."""
    texts = tokenized.select(array_remove("words", "").alias("words"))
    buckets = transform(
        "words", lambda word: pmod(F.hash(word), lit(N_CONTEXTS - 1)) + 1
    )
    offsets = [offset for offset in range(-window_size, window_size + 1) if offset]
    neighbours = [
        coalesce(get("buckets", col("position") + offset), lit(0)) for offset in offsets
    ]
    return (
        texts.withColumn("buckets", buckets)
        .select("buckets", posexplode_outer("words").alias("position", "word"))
        .filter(col("word").isNotNull())
        .select("word", explode(array(*neighbours)).alias("context"))
        .groupBy("word", "context")
        .count()
        .groupBy("word")
        .agg(
            call_function("div", F.sum("count"), lit(len(offsets))).alias("n_uses"),
            collect_list(struct("context", "count")).alias("contexts"),
        )
    )


def _compute_pmi_vectors(
    contexts: pa.ListArray, context_probs: np.ndarray
) -> np.ndarray:
    """Return L2-normalized rows of smoothed pointwise mutual information, ``ln(1 + observed / expected)``."""
    row = contexts.value_parent_indices().to_numpy()
    entries = contexts.flatten()
    column = entries.field("context").to_numpy()
    count = entries.field("count").to_numpy()
    expected = np.bincount(row, count)[row] * context_probs[column]
    values = np.log1p(count / expected)
    matrix = np.zeros((len(contexts), N_CONTEXTS))
    matrix[row, column] = values / np.sqrt(np.bincount(row, values * values))[row]
    return matrix


def _with_mean_embedding(
    tokenized: DataFrame, vectors: DataFrame, rare_count: Column, rare_sum: Column
) -> DataFrame:
    """Broadcast ``vectors`` and compute each post's mean embedding, including ``rare_sum`` (empty if no rare words)."""
    table = vectors.toArrow()
    vocabulary = {word: index for index, word in enumerate(table["word"].to_pylist())}
    matrix = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, EMBEDDING_DIM)
    )
    broadcast_vectors = vectors.sparkSession.sparkContext.broadcast(
        (vocabulary, matrix.T.copy())
    )

    @arrow_udf("n_known int, embedding array<double>")
    def mean_pool(
        words: pa.Array, rare_counts: pa.Array, rare_sums: pa.Array
    ) -> pa.Array:
        word_to_id, dims = broadcast_vectors.value
        encoded = words.flatten().dictionary_encode()
        word_ids = np.array(
            [word_to_id.get(word, -1) for word in encoded.dictionary.to_pylist()], int
        )[encoded.indices]
        post_indices, word_ids = (
            words.value_parent_indices().to_numpy()[word_ids >= 0],
            word_ids[word_ids >= 0],
        )
        n_known = (
            np.bincount(post_indices, minlength=len(words)) + rare_counts.to_numpy()
        ).astype(np.int32)
        # Sum one dimension at a time to avoid materializing a full vector per token in batches of long texts.
        sums = np.column_stack(
            [np.bincount(post_indices, dim[word_ids], len(words)) for dim in dims]
        ).astype(float, copy=False)
        sums[rare_counts.to_numpy() > 0] += (
            rare_sums.flatten().to_numpy().reshape(-1, EMBEDDING_DIM)
        )
        means = as_list_array(sums / np.maximum(n_known, 1)[:, None])
        return pa.StructArray.from_arrays([n_known, means], ["n_known", "embedding"])

    mean = mean_pool("words", rare_count, rare_sum.cast("array<double>"))
    return tokenized.withColumn("_mean", mean).select(*tokenized.columns, "_mean.*")
