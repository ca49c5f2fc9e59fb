"""Shingle sets, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit per MinHash sample. Samples shared by two sets cancel out in the XOR of their sketches,
so the Hamming distance depends only on the samples that differ. For similar sets, a 64-byte sketch is therefore
almost as accurate as the full MinHash signature.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from moodtide.llm.batches import (
    to_list_array,
    matrix_to_lists,
    sizes_to_offsets,
    run_start_mask,
    sanitize_utf8,
    with_kernel_columns,
)
from moodtide.llm.words import Words, mix64

SKETCH_BITS = 512
# The sketch filter rejects a pair at the threshold only if its estimate is this many standard deviations too low.
_SKETCH_MARGIN = 5.5


@dataclass(frozen=True)
class MinHasher:
    """Computes MinHash signatures over word shingles. Texts are split on whitespace, with A-Z lowercased.

    A text shorter than ``shingle_words`` yields a single shingle of all its words. Two sets with similarity ``s``
    share no band with probability ``(1 - s ** band_rows) ** n_bands``: by default 5e-6 at 0.8, and 6e-9 at 0.85.
    """

    shingle_words: int = 5
    n_bands: int = 40
    band_rows: int = 6

    def sign(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles``, a 128-bit ``digest`` of the shingle set, LSH keys (``bands``) and the odd ``sketch``."""
        schema = "n_shingles long, digest binary, bands array<long>, sketch array<long>"
        return with_kernel_columns(docs, sanitize_utf8(), self._signatures, schema)

    def with_sets(self, docs: DataFrame) -> DataFrame:
        """Add ``digest`` and ``shingles``, the full shingle set as sorted 64-bit hashes."""

        def compute_shingle_sets(texts: pa.Array) -> dict:
            shingles, offsets = self._shingle_sets(texts)
            return {
                "digest": _hash_shingle_sets(shingles, offsets),
                "shingles": to_list_array(shingles, offsets),
            }

        return with_kernel_columns(
            docs,
            sanitize_utf8(),
            compute_shingle_sets,
            "digest binary, shingles array<long>",
        )

    def estimate_similarity(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distances between sketches."""
        correlation = np.maximum(
            1 - 2 * np.asarray(hamming_distances, float) / SKETCH_BITS, 1e-9
        )
        return np.maximum(
            1 + SKETCH_BITS / (4 * self._n_samples) * np.log(correlation), 0
        )

    def max_differing_bits(self, similarity: float) -> int:
        """Return a high-probability upper bound on the sketch Hamming distance of a pair with this similarity."""
        decay = math.exp(-4 * self._n_samples * (1 - similarity) / SKETCH_BITS)
        sampling_variance = similarity * (1 - similarity) / self._n_samples
        collision_variance = (
            SKETCH_BITS
            * (decay**-2 - 1 + 2 * math.log(decay))
            / (4 * self._n_samples) ** 2
        )
        lower_bound = similarity - _SKETCH_MARGIN * math.sqrt(
            sampling_variance + collision_variance
        )
        return (
            int(
                np.count_nonzero(
                    self.estimate_similarity(np.arange(SKETCH_BITS + 1)) >= lower_bound
                )
            )
            - 1
        )

    @property
    def _n_samples(self) -> int:
        return self.n_bands * self.band_rows

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.split(texts)
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        offsets = sizes_to_offsets(counts)
        first_word = np.arange(offsets[-1]) + np.repeat(
            words.offsets[:-1] - offsets[:-1], counts
        )
        text_end = np.repeat(words.offsets[1:], counts)
        shingles = words.fingerprints[first_word]
        for step in range(1, self.shingle_words):
            extended = mix64(shingles) + words.fingerprints.take(
                first_word + step, mode="clip"
            )
            shingles = np.where(first_word + step < text_end, extended, shingles)
        shingles = mix64(shingles)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        distinct_mask = run_start_mask(shingles) | run_start_mask(text_end)
        return shingles[distinct_mask], sizes_to_offsets(distinct_mask)[offsets]

    def _signatures(self, texts: pa.Array) -> dict:
        shingles, offsets = self._shingle_sets(texts)
        sizes = np.diff(offsets)
        seeds = mix64(np.arange(1, self._n_samples + 1))
        hashes32 = shingles.astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        permuted = np.empty_like(hashes32)
        min_hashes = np.zeros((len(texts), self._n_samples), np.int64)
        min_hashes[sizes > 0] = np.transpose(
            [
                np.minimum.reduceat(np.multiply(hashes32, coef, out=permuted), starts)
                for coef in seeds.astype(np.uint32) | 1
            ]
        )
        samples = mix64(min_hashes ^ seeds)
        bit_indices = (
            np.arange(len(texts))[:, None] * SKETCH_BITS + samples % SKETCH_BITS
        )
        parity = (
            np.bincount(bit_indices.ravel(), minlength=len(texts) * SKETCH_BITS) & 1
        )
        return {
            "n_shingles": sizes,
            "digest": _hash_shingle_sets(shingles, offsets),
            "bands": matrix_to_lists(
                samples.reshape(len(texts), self.n_bands, self.band_rows).sum(axis=2)
            ),
            "sketch": matrix_to_lists(
                np.packbits(parity).view(np.int64).reshape(len(texts), -1)
            ),
        }


def pairwise_hamming_distances(sketches: np.ndarray) -> np.ndarray:
    """Return the bitwise Hamming distance between every pair of rows."""
    distances = np.zeros((len(sketches), len(sketches)), np.uint16)
    for word in np.ascontiguousarray(sketches.T).view(np.uint64):
        distances += np.bitwise_count(word[:, None] ^ word)
    return distances


def _hash_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(shingles[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]
