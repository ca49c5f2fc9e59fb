"""Count the words and n-grams of a corpus and assign each context to a model shard.

Texts are split on whitespace, A-Z is lowercased, and one end token is appended to each text.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log2

from moodtide.llm.batches import iter_chunk_slices, group_sorted_batches
from moodtide.llm.ngram_trie import NO_WORD, RANK_LIMIT, NgramTrie, sum_ngram_counts
from moodtide.llm.packets import pack, rebatch_by_size, unpack
from moodtide.llm.scratch import written
from moodtide.llm.words import Words
from moodtide.scaling.partitions import compute_partition_count

# Marks the end of a text and also serves as the context before its first word.
END_TOKEN = 1
TEXT_BLOCK_BYTES = 2 << 20
TEXT_BLOCK_ROWS = 1 << 16
PACKET_BATCH_BYTES = 7 << 19

_FIRST_RANK = 2
_CHUNKS_PER_AGGREGATION = 20
_MAX_SHARDS_PER_TASK = 4
_PACKET_SCHEMA = "shard long, ngrams binary"
# A word's contexts are salted across several shards if they would exceed this fraction of one shard.
_MAX_SHARD_SHARE = 1 / 2


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened tokens (62-bit fingerprints or ``END_TOKEN``) and the token count per text."""
    words = Words.split(texts)
    fingerprints = words.fingerprints & ((1 << 62) - 1) | (1 << 62)
    return np.insert(fingerprints, words.offsets[1:], END_TOKEN), words.counts + 1


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return the exact ``count`` of every ``token`` in a column of non-null texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_chunks = (
            tokenize(batch["text"][chunk])[0]
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        )
        for block in batched(token_chunks, _CHUNKS_PER_AGGREGATION):
            yield pa.record_batch(
                list(np.unique(np.concatenate(block), return_counts=True)),
                ["token", "count"],
            )

    return (
        texts.mapInArrow(count_partition, "token long, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


@dataclass(frozen=True)
class CommonWords:
    """The most frequent tokens and their counts. These are encoded by rank; other words keep their fingerprint.

    This is only an optimisation to reduce data size and joins: results do not depend on which words are included.
    """

    tokens: np.ndarray
    counts: np.ndarray

    @classmethod
    def collect(cls, vocabulary: DataFrame, limit: int) -> "CommonWords":
        """Collect up to ``limit`` of the most frequent words, using a count histogram with 16 bins per doubling."""
        count_bin = floor(16 * log2("count"))
        remaining = min(limit, RANK_LIMIT - _FIRST_RANK)
        min_bin = math.inf
        for bin_index, n_words in sorted(
            vocabulary.groupBy(count_bin).agg(count("*")).collect(), reverse=True
        ):
            if (remaining := remaining - n_words) >= 0:
                min_bin = bin_index
        selected = vocabulary.where(
            (count_bin >= min_bin) | (col("token") == END_TOKEN)
        ).toArrow()
        tokens = selected["token"].to_numpy()
        counts = selected["count"].to_numpy()
        order = np.lexsort((tokens, -counts))
        order = order[tokens[order] != END_TOKEN]
        return cls(
            np.append([NO_WORD, END_TOKEN], tokens[order]),
            np.append([0, counts[tokens == END_TOKEN].sum()], counts[order]),
        )

    def ngrams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded n-gram ending at each token, in trie layout, and the n-gram count per text."""
        tokens, lengths = tokenize(texts)
        ranks = self._index.get_indexer(tokens)
        codes = np.where(ranks >= 0, ranks, tokens)
        context = [np.roll(codes, 1)]
        for distance in range(2, order):
            context.append(
                np.where(context[-1] == END_TOKEN, END_TOKEN, np.roll(codes, distance))
            )
        return np.stack([*context, codes]), lengths

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)


@dataclass(frozen=True)
class ShardMap:
    """Maps each context, with all its successors, to a shard, and each shard to its trie file.

    Contexts are partitioned by their last word, so one shard serves all orders. Contexts ending in a hot word are
    salted across the number of shards given in ``spreads``. Some of these are *hot contexts*: truncated ones, whose
    counts come from several shards, and those made of hot words only. They are stored in a second set of shards.
    """

    folder: str
    order: int
    n_shards: int
    spreads: np.ndarray

    @classmethod
    def plan(
        cls,
        folder: str,
        order: int,
        common_words: CommonWords,
        n_tokens: int,
        tokens_per_shard: int,
    ) -> "ShardMap":
        """Size the shards for about ``tokens_per_shard`` training tokens each."""
        salt_factors = np.maximum(
            np.ceil(common_words.counts / (tokens_per_shard * _MAX_SHARD_SHARE)), 1
        ).astype(np.int64)
        rank_cutoff = np.flatnonzero(salt_factors > 1).max(initial=0) + 1
        return cls(
            folder,
            order,
            max(math.ceil(n_tokens / tokens_per_shard), 1),
            np.append(salt_factors[:rank_cutoff], 1),
        )

    def shards(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard id for each n-gram's context. Ids of hot-context shards start at ``n_shards``."""
        salt_factors = self.spreads.take(ngrams[:-1], mode="clip")
        is_hot_context = (salt_factors[0] > 1) & (
            (ngrams[-2] == NO_WORD) | (salt_factors > 1).all(axis=0)
        )
        shards = _fibonacci_hash(ngrams[:1], self.n_shards) + _fibonacci_hash(
            ngrams[:-1], salt_factors[0]
        )
        return shards % self.n_shards + self.n_shards * is_hot_context

    def uri(self, shard: int) -> str:
        """Return the URI of a shard's trie file."""
        return f"{self.folder}/tries/{shard}.trie"


@dataclass(frozen=True)
class TrieWriter:
    """Counts n-grams and writes one trie per shard, with Kneser-Ney smoothing."""

    shard_map: ShardMap
    discount: float
    strength: float

    def write(self, texts: DataFrame, common_words: CommonWords) -> None:
        """Aggregate n-gram counts per text block, then per shard, and write the tries and a manifest table.

        To limit skew, n-grams of hot contexts are first partitioned by their full hash and pre-aggregated. The final
        shard then reads each distinct successor once, no matter how frequent the context is.
        """

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in iter_chunk_slices(
                    batch["text"], TEXT_BLOCK_BYTES, TEXT_BLOCK_ROWS
                ):
                    ngrams, _ = common_words.ngrams(
                        batch["text"][chunk], self.shard_map.order
                    )
                    ngrams, counts = sum_ngram_counts(
                        ngrams, np.ones(ngrams.shape[1], np.int64)
                    )
                    yield _build_packets(ngrams, counts, self._first_stops(ngrams))

        def add_shard_placeholders(packets: DataFrame, first_shard: int) -> DataFrame:
            shards = texts.sparkSession.range(
                first_shard, first_shard + self.shard_map.n_shards, numPartitions=1
            )
            return packets.union(shards.select("id", lit(b"")))

        packets = add_shard_placeholders(
            texts.mapInArrow(count_partition, _PACKET_SCHEMA), 0
        )
        packets = self._by_shard(packets).mapInArrow(
            self._write_ordinary, _PACKET_SCHEMA
        )
        packets = self._by_shard(packets).mapInArrow(self._sum_crowded, _PACKET_SCHEMA)
        packets = self._by_shard(
            add_shard_placeholders(packets, self.shard_map.n_shards)
        )
        written(
            packets.mapInArrow(self._write_crowded, "shard long"),
            f"{self.shard_map.folder}/shards",
        )

    def _by_shard(self, packets: DataFrame) -> DataFrame:
        n_partitions = compute_partition_count(
            packets.sparkSession, self.shard_map.n_shards, _MAX_SHARDS_PER_TASK
        )
        return packets.repartitionById(
            n_partitions, col("shard").cast("int")
        ).sortWithinPartitions("shard")

    def _write_ordinary(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in group_sorted_batches(batches, "shard"):
            ngrams, counts = _add_lower_order_ngrams(*self._sum(shard_batches))
            in_shard = self.shard_map.shards(ngrams) == shard
            self._save(shard, ngrams.compress(in_shard, axis=1), counts[in_shard])
            ngrams = ngrams.compress(~in_shard, axis=1)
            counts = counts[~in_shard]
            yield _build_packets(ngrams, counts, self._first_stops(ngrams))

    def _sum_crowded(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in group_sorted_batches(batches, "shard"):
            ngrams, counts = self._sum(shard_batches)
            yield _build_packets(ngrams, counts, self.shard_map.shards(ngrams))

    def _write_crowded(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in group_sorted_batches(batches, "shard"):
            self._save(shard, *self._sum(shard_batches))
            yield pa.record_batch({"shard": [shard - self.shard_map.n_shards, shard]})

    def _first_stops(self, ngrams: np.ndarray) -> np.ndarray:
        shards = self.shard_map.shards(ngrams)
        return np.where(
            shards < self.shard_map.n_shards,
            shards,
            _fibonacci_hash(ngrams, self.shard_map.n_shards),
        )

    def _sum(self, batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        ngrams = np.zeros((self.shard_map.order, 0), np.int64)
        counts = np.zeros(0, np.int64)
        for batch in rebatch_by_size(batches, "ngrams", PACKET_BATCH_BYTES):
            records = unpack(batch["ngrams"], self.shard_map.order + 1)
            ngrams, counts = sum_ngram_counts(
                np.hstack([ngrams, records[:-1]]), np.append(counts, records[-1])
            )
        return ngrams, counts

    def _save(self, shard: int, ngrams: np.ndarray, counts: np.ndarray) -> None:
        NgramTrie.build(ngrams, counts, self.discount, self.strength).save(
            self.shard_map.uri(shard)
        )


def truncate_contexts(ngrams: np.ndarray, context_length: int) -> np.ndarray:
    """Return a copy of the n-grams with each context truncated to its most recent ``context_length`` words."""
    truncated = ngrams.copy()
    truncated[context_length:-1] = NO_WORD
    return truncated


def argsort_by_destination(destinations: np.ndarray) -> np.ndarray:
    """Return a stable argsort of the destinations, downcast because NumPy uses radix sort for narrow integers."""
    return np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )


def _add_lower_order_ngrams(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add lower-order n-grams with continuation counts: the distinct full n-grams ending in each, not occurrences."""
    lower_orders = [
        truncate_contexts(ngrams, context_length)
        for context_length in range(1, len(ngrams) - 1)
    ]
    return sum_ngram_counts(
        np.hstack([ngrams, *lower_orders]),
        np.append(counts, np.ones(len(counts) * len(lower_orders), np.int64)),
    )


def _fibonacci_hash(rows: np.ndarray, n_buckets: np.ndarray | int) -> np.ndarray:
    """Map each column to a bucket in ``[0, n_buckets)`` using Fibonacci hashing."""
    hashes = np.zeros(rows.shape[1], np.uint64)
    for row in rows:
        hashes += row.view(np.uint64)
        hashes *= 0x9E3779B97F4A7C15
    return (hashes >> 32).view(np.int64) * n_buckets >> 32


def _build_packets(
    ngrams: np.ndarray, counts: np.ndarray, shards: np.ndarray
) -> pa.RecordBatch:
    order = argsort_by_destination(shards)
    packed = pack(np.vstack([ngrams, counts]).take(order, axis=1), shards[order])
    return pa.record_batch(list(packed), ["shard", "ngrams"])
