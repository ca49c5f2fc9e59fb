"""Vectorized tokenization of text batches, hashing each word to a 64-bit fingerprint."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from moodtide.llm.batches import to_bytes_and_offsets

# Two alternative lookup tables of the bytes allowed in a word after ASCII lowercasing.
NOT_WHITE_SPACE = ~np.isin(np.arange(256), list(string.whitespace.encode()))
ALNUM_OR_NON_ASCII = np.isin(
    np.arange(256),
    [*(string.ascii_lowercase + string.digits).encode(), *range(128, 256)],
)

_LANE_BYTES = 8
# Longer words are rare enough to be hashed individually.
_MAX_LANE_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers, using the SplitMix64 finaliser constants."""
    bits = values.view(np.uint64)
    bits = bits ^ (bits >> 30)
    bits *= 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    bits ^= bits >> 31
    return bits.view(np.int64)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` spans ``offsets[i]`` up to ``offsets[i + 1]``."""

    fingerprints: np.ndarray
    offsets: np.ndarray
    _starts: np.ndarray
    _ends: np.ndarray
    _text_starts: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, word_bytes: np.ndarray = NOT_WHITE_SPACE
    ) -> "Words":
        """Lowercase A-Z in non-null texts and tokenize them into maximal runs of ``word_bytes``."""
        data, text_starts = to_bytes_and_offsets(pc.ascii_lower(texts))
        is_word_byte = word_bytes.take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_starts] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            _compute_fingerprints(data, starts, ends),
            np.searchsorted(starts, text_starts),
            starts,
            ends,
            text_starts,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def byte_range(self, text_index: int, first: int, last: int) -> tuple[int, int]:
        """Return the UTF-8 byte range of words ``first`` to ``last`` (inclusive), relative to the start of the text."""
        word_offset = self.offsets[text_index]
        text_start = self._text_starts[text_index]
        return int(self._starts[word_offset + first] - text_start), int(
            self._ends[word_offset + last] - text_start
        )


def _compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(_LANE_BYTES, np.uint8)])
    lane_view = np.ndarray(len(data), "<i8", padded, strides=(1,))
    lengths = ends - starts

    def read_lanes(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return lane_view[positions] << (8 * np.maximum(_LANE_BYTES - bytes_left, 0))

    hashes = mix64(mix64(lengths) ^ read_lanes(starts, lengths))
    for offset in range(_LANE_BYTES, _MAX_LANE_WORD_BYTES, _LANE_BYTES):
        pending = np.flatnonzero(lengths > offset)
        hashes[pending] = mix64(
            hashes[pending]
            ^ read_lanes(starts[pending] + offset, lengths[pending] - offset)
        )
    for word_index in np.flatnonzero(lengths > _MAX_LANE_WORD_BYTES):
        hashes.view(np.uint64)[word_index] = xxhash.xxh3_64_intdigest(
            data[starts[word_index] : ends[word_index]]
        )
    return hashes
