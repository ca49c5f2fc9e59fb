"""Text scoring with an unpruned Kneser-Ney n-gram model stored as sharded Elias-Fano tries.

The model grows with the corpus, so it is never broadcast. N-grams are packed and shuffled to the task that
memory-maps their shards, and scores are pre-aggregated per document before the next shuffle. Sums use fixed-point
arithmetic, so they do not depend on aggregation order.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    log10,
    rint,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from moodtide.llm.batches import (
    iter_chunk_slices,
    group_sorted_batches,
    run_start_mask,
    sanitize_utf8,
)
from moodtide.llm.ngram_counts import (
    END_TOKEN,
    PACKET_BATCH_BYTES,
    TEXT_BLOCK_BYTES,
    TEXT_BLOCK_ROWS,
    CommonWords,
    ShardMap,
    TrieWriter,
    count_tokens,
    argsort_by_destination,
    truncate_contexts,
)
from moodtide.llm.ngram_trie import RANK_LIMIT, NgramTrie, argsort_ngrams
from moodtide.llm.packets import pack, rebatch_by_size, unpack
from moodtide.llm.scratch import Scratch, materialize, written
from moodtide.scaling.partitions import ensure_parallelism
from moodtide.scaling.workspace import new_scratch_path
from moodtide.sources.files import qualify_path
from moodtide.sources.tables import literal_table

# Additive smoothing, applied to every token and to the single out-of-vocabulary class.
_PSEUDO_COUNT = 0.5
_UNITS_PER_LOG10 = 1 << 32
# More shards per route mean fewer partial sums per document, but small models still need enough parallelism.
_MAX_SHARDS_PER_ROUTE, _MIN_ROUTES = 8, 16
_SUM_COLUMNS = ("n_ends", "n_tokens", "n_known", "base_score", "score")
# A row holds either a document's partial sums or one rare-token occurrence whose unigram count is joined later.
_SCORE_BATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("key", *_SUM_COLUMNS, "token")]
    + [("direct", pa.float64()), ("backoff", pa.float64())]
)


def fit_ngram_model(
    docs: DataFrame,
    folder: str | None = None,
    order: int = 3,
    discount: float = 0.9,
    strength: float = 5.0,
    shard_tokens: int = 400_000,
    max_common_words: int = RANK_LIMIT,
) -> "NgramModel":
    """Count all n-grams in ``text`` and write the model to a new folder, by default in the shared scratch space.

    Uses interpolated Kneser-Ney smoothing: ``discount`` is subtracted from each count, and each context assigns
    ``strength`` extra counts to the next lower order, down to add-half unigrams. Null texts are treated as empty,
    duplicate rows are all counted, and a model fitted on empty input gives every text probability one.
    ``shard_tokens`` and ``max_common_words`` bound task memory and do not affect scores. Tasks open the folder
    through PyArrow, so it must be on a mounted filesystem, HDFS, S3 or GCS.
    """
    if order < 2 or not 0 < discount < 1 or strength < 0:
        raise ValueError(
            "The order must be at least 2, the discount between 0 and 1, and the strength not negative"
        )
    spark = docs.sparkSession
    folder = qualify_path(spark, folder or new_scratch_path(spark, "ngram-model"))
    texts = ensure_parallelism(docs.select(sanitize_utf8().alias("text")))
    written(count_tokens(texts), f"{folder}/vocabulary")
    model = NgramModel.over(spark, folder, order, shard_tokens, max_common_words)
    TrieWriter(model.shard_map, discount, strength).write(texts, model.common)
    layout = [(order, shard_tokens, max_common_words)]
    written(
        literal_table(
            spark, layout, "order int, shard_tokens long, max_common_words long"
        ),
        f"{folder}/layout",
    )
    return model


@dataclass(frozen=True)
class NgramModel:
    """A persisted n-gram model: the vocabulary with token counts, and the shard map of its tries."""

    vocabulary: DataFrame
    common: CommonWords
    shard_map: ShardMap
    n_tokens: int
    n_distinct: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load the model written to ``folder`` by a completed ``fit_ngram_model`` run."""
        return cls.over(
            spark,
            qualify_path(spark, folder),
            *spark.read.parquet(f"{folder}/layout").first(),
        )

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        folder: str,
        order: int,
        shard_tokens: int,
        max_common: int,
    ) -> "NgramModel":
        """Build the word encoding and shard map from the vocabulary in ``folder``."""
        vocabulary = spark.read.schema("token long, count long").parquet(
            f"{folder}/vocabulary"
        )
        n_tokens, n_distinct = vocabulary.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()
        common_words = CommonWords.collect(vocabulary, max_common)
        shard_map = ShardMap.plan(folder, order, common_words, n_tokens, shard_tokens)
        return cls(vocabulary, common_words, shard_map, n_tokens, n_distinct)

    def score(self, docs: DataFrame, n_passes: int = 2) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

        Both scores are log10 probabilities of the full text, including the end token: ``base_score`` uses only
        unigrams and ``score`` uses the full model. A null or empty text has only the end token. Each input row
        produces one output row, even if its id is null or duplicated. Only ``doc_id`` and ``text`` are read.
        Documents are split across ``n_passes`` passes, each of which frees its shuffle files before the next starts.
        Empty input gives empty output.
        """
        keyed = docs.select("doc_id", sanitize_utf8().alias("text"))
        keyed = keyed.withColumn(
            "key", shiftrightunsigned(xxhash64("doc_id", "text"), 1)
        )
        with Scratch(docs.sparkSession, "lm-scoring") as scratch:
            splits = (
                keyed.where(col("key") % n_passes == i).drop("doc_id")
                for i in range(n_passes)
            )
            partials = reduce(
                DataFrame.union,
                (scratch.store(self._look_up(split)) for split in splits),
            )
            sums = (
                partials.where(col("token").isNull())
                .select("key", *_SUM_COLUMNS)
                .union(self._rare_token_sums(partials))
            )
            # Rows with the same id and text share a key. Each has one end token, so divide by the end token count.
            per_row = [
                (F.sum(col(name).cast("double")) / F.sum("n_ends")).alias(name)
                for name in _SUM_COLUMNS[1:]
            ]
            totals = keyed.select("key", "doc_id").join(
                scratch.store(sums.groupBy("key").agg(*per_row)), "key"
            )
            scores = totals.select(
                "doc_id",
                *(col(name).cast("long") for name in ("n_tokens", "n_known")),
                *(
                    (col(name) / _UNITS_PER_LOG10).alias(name)
                    for name in ("base_score", "score")
                ),
            )
            return materialize(
                scores.withColumn(
                    "perplexity", F.pow(10, -col("score") / col("n_tokens"))
                ),
                "lm-scores",
            )

    @property
    def _unigram_total(self) -> float:
        return self.n_tokens + _PSEUDO_COUNT * (self.n_distinct + 1)

    def _look_up(self, texts: DataFrame) -> DataFrame:
        router = _NgramRouter(self.common, self.shard_map)
        scorer = _NgramScorer(self.shard_map, self.common.counts, self._unigram_total)
        packets = ensure_parallelism(texts).mapInArrow(
            router.route, "route long, ngrams binary, documents binary"
        )
        by_route = packets.hint("rebalance", "route").sortWithinPartitions("route")
        return by_route.mapInArrow(
            scorer.answer, from_arrow_schema(_SCORE_BATCH_SCHEMA)
        )

    def _rare_token_sums(self, partials: DataFrame) -> DataFrame:
        def to_fixed_log10(probability: Column) -> Column:
            return rint(log10(probability) * _UNITS_PER_LOG10).cast("long")

        rare_tokens = partials.where(col("token").isNotNull()).join(
            self.vocabulary, "token", "left"
        )
        p_unigram = (coalesce("count", lit(0)) + _PSEUDO_COUNT) / self._unigram_total
        p_model = col("direct") + col("backoff") * p_unigram
        return rare_tokens.select(
            "key",
            lit(0),
            lit(1),
            isnotnull("count").cast("long"),
            to_fixed_log10(p_unigram),
            to_fixed_log10(p_model),
        )


@dataclass(frozen=True)
class _NgramRouter:
    """Packs n-grams and their per-document counts by route, where a route is a range of adjacent shards."""

    common: CommonWords
    shard_map: ShardMap

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards_per_route = min(
            math.ceil(self.shard_map.n_shards / _MIN_ROUTES), _MAX_SHARDS_PER_ROUTE
        )
        for batch in batches:
            for chunk in iter_chunk_slices(
                batch["text"], TEXT_BLOCK_BYTES, TEXT_BLOCK_ROWS
            ):
                ngrams, lengths = self.common.ngrams(
                    batch["text"][chunk], self.shard_map.order
                )
                routes = (
                    self.shard_map.shards(ngrams)
                    % self.shard_map.n_shards
                    // shards_per_route
                )
                sort_order = argsort_by_destination(routes)
                routes = routes[sort_order]
                keys = np.repeat(batch["key"][chunk].to_numpy(), lengths)[sort_order]
                starts = np.flatnonzero(run_start_mask(routes) | run_start_mask(keys))
                _, doc_counts = pack(
                    np.stack([keys[starts], np.diff(starts, append=len(keys))]),
                    routes[starts],
                )
                packets = [*pack(ngrams.take(sort_order, axis=1), routes), doc_counts]
                yield pa.record_batch(packets, ["route", "ngrams", "documents"])


@dataclass(frozen=True)
class _NgramScorer:
    """Looks up n-grams in the memory-mapped tries and sums their log probabilities by document."""

    shard_map: ShardMap
    common_counts: np.ndarray
    unigram_total: float

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, route_batches in group_sorted_batches(batches, "route"):
            get_trie = cache(lambda shard: NgramTrie.open(self.shard_map.uri(shard)))
            for batch in rebatch_by_size(route_batches, "ngrams", PACKET_BATCH_BYTES):
                ngrams = unpack(batch["ngrams"], self.shard_map.order)
                keys = np.repeat(*unpack(batch["documents"], 2))
                direct, backoff = self._interpolate(ngrams, get_trie)
                columns = {
                    "key": keys,
                    "token": ngrams[-1],
                    "direct": direct,
                    "backoff": backoff,
                }
                is_rare = columns["token"] >= RANK_LIMIT
                yield _build_score_batch(
                    {name: values[is_rare] for name, values in columns.items()}
                )
                yield _build_score_batch(
                    self._sums(
                        **{name: values[~is_rare] for name, values in columns.items()}
                    )
                )

    def _interpolate(
        self, ngrams: np.ndarray, get_trie: Callable[[int], NgramTrie]
    ) -> np.ndarray:
        """Return ``direct`` and ``backoff`` for each n-gram. Its probability is ``direct + backoff * p_unigram``."""
        sort_order, _ = argsort_ngrams(ngrams)
        ngrams = ngrams.take(sort_order, axis=1)
        direct = np.zeros(len(sort_order))
        backoff = np.ones(len(sort_order))
        for context_length in range(len(ngrams) - 1, 0, -1):
            ngrams = truncate_contexts(ngrams, context_length)
            shards = self.shard_map.shards(ngrams)
            by_shard = argsort_by_destination(shards)
            for rows in np.split(
                by_shard, np.flatnonzero(run_start_mask(shards[by_shard]))[1:]
            ):
                probabilities, weights = get_trie(shards[rows[0]]).look_up(
                    ngrams.take(rows, axis=1)
                )
                direct[rows] += backoff[rows] * probabilities
                backoff[rows] *= weights
        unsorted = np.empty((2, len(sort_order)))
        unsorted[0][sort_order], unsorted[1][sort_order] = direct, backoff
        return unsorted

    def _sums(
        self,
        key: np.ndarray,
        token: np.ndarray,
        direct: np.ndarray,
        backoff: np.ndarray,
    ) -> dict:
        counts = self.common_counts[token]
        p_unigram = (counts + _PSEUDO_COUNT) / self.unigram_total
        log_probs = (
            np.rint(np.log10(prob) * _UNITS_PER_LOG10)
            for prob in (p_unigram, direct + backoff * p_unigram)
        )
        terms = zip(
            _SUM_COLUMNS,
            (token == END_TOKEN, np.ones(len(token)), counts > 0, *log_probs),
        )
        starts = np.flatnonzero(run_start_mask(key))
        return {
            "key": key[starts],
            **{
                name: np.add.reduceat(term.astype(np.int64), starts)
                for name, term in terms
            },
        }


def _build_score_batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    n_rows = len(columns["key"])
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _SCORE_BATCH_SCHEMA
        ],
        _SCORE_BATCH_SCHEMA,
    )
