"""Hashing words to feature buckets while keeping their order."""

import struct

from pyspark.sql import Column
from pyspark.sql.types import IntegerType

from moodtide.functions.arrays import map_words

_SEED = 42
_UINT32_MASK = 0xFFFFFFFF


def hash_words_to_buckets(words: Column, n_buckets: int) -> Column:
    """The bucket that ``HashingTF`` gives each word, in word order and without a shuffle.

    ``HashingTF`` itself only returns counts, and SQL's ``hash`` treats the last bytes of a word differently.
    """
    return map_words(
        words, lambda word: murmur3(word.encode()) % n_buckets, IntegerType()
    )


def murmur3(data: bytes) -> int:
    """Signed 32-bit MurmurHash3 (x86 variant) with MLlib's seed."""
    aligned = len(data) - len(data) % 4
    state = _SEED
    for (block,) in struct.iter_unpack("<I", data[:aligned]):
        state = (
            _rotate_left(state ^ _mix_block(block), 13) * 5 + 0xE6546B64
        ) & _UINT32_MASK
    state ^= _mix_block(int.from_bytes(data[aligned:], "little")) ^ len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & _UINT32_MASK
    state = (state ^ state >> 13) * 0xC2B2AE35 & _UINT32_MASK
    state ^= state >> 16
    return state - (state >> 31 << 32)


def _mix_block(block: int) -> int:
    return (
        _rotate_left(block * 0xCC9E2D51 & _UINT32_MASK, 15) * 0x1B873593 & _UINT32_MASK
    )


def _rotate_left(value: int, bits: int) -> int:
    return (value << bits | value >> (32 - bits)) & _UINT32_MASK
