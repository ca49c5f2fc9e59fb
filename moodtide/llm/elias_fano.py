"""Elias-Fano encoding of sorted integers, with vectorized random access and successor search.

The low bits of each value are stored verbatim. The high bits are stored in unary: value ``i`` sets bit
``high + i`` of a bitmap. This takes fewer than ``2 + log2(max_value / count)`` bits per value.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from moodtide.llm.batches import sizes_to_offsets

_HEADER_WORDS = 3
_SAMPLE_BITS = 4
# Lookup table of bit positions for each byte value, with the set bits listed first.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).astype(np.uint8)


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of non-negative integers, read in place from its 64-bit ``words``."""

    words: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode sorted values as a header (count, low-bit width, bitmap length), the bitmap and the low bits."""
        max_value = int(values.max(initial=0))
        low_bits = max(max_value // max(len(values), 1), 1).bit_length() - 1
        unary = np.zeros(len(values) + (max_value >> low_bits) + 2, bool)
        # The bitmap starts with a zero, so that every run of ones lies between two zeros.
        unary[(values >> low_bits) + np.arange(1, len(values) + 1)] = True
        as_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        high = _pack_bits(unary)
        low = _pack_bits(
            np.unpackbits(as_bytes, axis=1, count=low_bits, bitorder="little")
        )
        return cls(
            np.concatenate(
                [np.array([len(values), low_bits, len(high)], np.uint64), high, low]
            )
        )

    def __len__(self) -> int:
        return int(self.words[0])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._values(positions, self._ones.select(positions))

    def with_next(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values at ``positions`` and ``positions + 1``."""
        bit_positions, next_bit_positions = self._ones.select_two(positions)
        return self._values(positions, bit_positions), self._values(
            positions + 1, next_bit_positions
        )

    def find(
        self, values: np.ndarray, starts: np.ndarray | int, stops: np.ndarray | int
    ) -> np.ndarray:
        """Return the position of each value, or -1 if it is not found in its ``[start, stop)`` range.

        Selecting zeros in the bitmap locates the bucket with the same high bits; only that bucket is binary searched.
        """
        high = np.minimum(values >> self._low_bits, self._zeros.count - 2)
        low = values & ((1 << self._low_bits) - 1)
        bucket_start_bits, bucket_end_bits = self._zeros.select_two(high)
        stops = np.minimum(stops, bucket_end_bits - high - 1)
        successors = self._bisect(
            low, np.maximum(starts, bucket_start_bits - high), stops
        )
        return (successors + 1) * (
            (successors < stops) & (self._low(successors) == low)
        ) - 1

    def _bisect(
        self, targets: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first position whose low bits are at least the target.

        Ranges are sorted by the number of steps they need, so the active ranges at each step always form a suffix.
        """
        n_steps = np.frexp(np.maximum(stops - starts, 0))[1].astype(np.uint8)
        order = np.argsort(n_steps, kind="stable")
        targets = targets[order]
        left = starts[order] - 1
        right = stops[order] - 1
        for step, first_active in reversed(
            list(enumerate(np.bincount(n_steps).cumsum()[:-1]))
        ):
            strides = np.minimum(right[first_active:] - left[first_active:], 1 << step)
            strides *= self._low(left[first_active:] + strides) < targets[first_active:]
            left[first_active:] += strides
        positions = np.empty_like(left)
        positions[order] = left + 1
        return positions

    def _values(self, positions: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        return (bit_positions - positions - 1) << self._low_bits | self._low(positions)

    def _low(self, positions: np.ndarray) -> np.ndarray:
        """Read the low bits of the values at ``positions``. A value's bits may span two adjacent words."""
        bit_positions = positions * self._low_bits
        word_indices = bit_positions >> 6
        offsets = (bit_positions & 63).view(np.uint64)
        low = self._low_words.take(word_indices, mode="clip") >> offsets
        low |= self._low_words.take(word_indices + 1, mode="clip") << 64 - offsets
        return low.view(np.int64) & ((1 << self._low_bits) - 1)

    @cached_property
    def _low_bits(self) -> int:
        return int(self.words[1])

    @cached_property
    def _low_words(self) -> np.ndarray:
        return self.words[_HEADER_WORDS + int(self.words[2]) :]

    @cached_property
    def _ones(self) -> "_Bitmap":
        return _Bitmap(self.words[_HEADER_WORDS : _HEADER_WORDS + int(self.words[2])])

    @cached_property
    def _zeros(self) -> "_Bitmap":
        return _Bitmap(~self._ones.words)


class _Bitmap:
    """Bitmap supporting select queries, which locate set bits by rank.

    The word index of every 16th set bit is sampled. The target bit is usually in the sampled word or the next one.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        self._before = sizes_to_offsets(np.bitwise_count(words))
        self.count = int(self._before[-1])
        self._sampled_words = np.bincount(-(-self._before[1:] >> _SAMPLE_BITS)).cumsum()

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_indices = self._sampled_words[ranks >> _SAMPLE_BITS]
        cumulative_counts = self._before[1:]
        word_indices += ranks >= cumulative_counts[word_indices]
        unresolved = np.flatnonzero(ranks >= cumulative_counts[word_indices])
        word_indices[unresolved] = cumulative_counts.searchsorted(
            ranks[unresolved], "right"
        )
        words = self.words[word_indices]
        ranks = (ranks - self._before[word_indices]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_popcount = np.bitwise_count(words.astype(half_dtype))
            in_upper_half = (ranks >= lower_popcount).view(np.uint8)
            shift = in_upper_half * np.uint8(np.iinfo(half_dtype).bits)
            ranks -= lower_popcount * in_upper_half
            words = (words >> shift).astype(half_dtype)
            bit_offsets += shift
        return word_indices * 64 + (
            bit_offsets + _SET_BIT_POSITIONS.take(words.astype(np.uint16) * 8 + ranks)
        )

    def select_two(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the set bit positions for ``ranks`` and ``ranks + 1``, which are usually in the same word."""
        bit_positions = self.select(ranks)
        remaining_bits = (
            self.words[bit_positions >> 6] >> (bit_positions & 63).view(np.uint64) >> 1
        )
        next_bit_positions = bit_positions + np.bitwise_count(
            remaining_bits ^ (remaining_bits - 1)
        )
        unresolved = np.flatnonzero(remaining_bits == 0)
        next_bit_positions[unresolved] = self.select(ranks[unresolved] + 1)
        return bit_positions, next_bit_positions


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, padded with at least one trailing zero word."""
    data = np.packbits(bits, bitorder="little")
    return np.concatenate([data, np.zeros(8 + -len(data) % 8, np.uint8)]).view("<u8")
