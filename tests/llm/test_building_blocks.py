"""Test task-side array utilities against plain Python, plus sampling and scratch storage."""

import bisect
import os
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from moodtide.llm.batches import iter_chunk_slices, group_sorted_batches
from moodtide.llm.elias_fano import EliasFano
from moodtide.llm.packets import pack, unpack
from moodtide.llm.sampling import sample_per_class
from moodtide.llm.scratch import Scratch
from moodtide.llm.words import ALNUM_OR_NON_ASCII, NOT_WHITE_SPACE, Words
from moodtide.scaling.workspace import get_checkpoint_dir
from tests.helpers import to_multiset
from tests.llm.texts import split

NON_NEGATIVE_LONGS = st.one_of(
    st.integers(0, 300), st.integers(0, 2**20), st.integers(0, 2**63 - 1)
)


@pytest.mark.parametrize(
    ("word_bytes", "word"),
    [
        (NOT_WHITE_SPACE, "[^ \t-\r]+"),
        (ALNUM_OR_NON_ASCII & (np.arange(256) < 128), "[a-z0-9]+"),
        (ALNUM_OR_NON_ASCII, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aA1é\0 \x0b,", "a" * 7, "b" * 16])).map("".join),
        max_size=6,
    )
)
def test_fingerprints_are_equal_iff_words_are_equal(word_bytes, word, texts):
    words = Words.split(pa.array(["cut off", *texts])[1:], word_bytes)
    expected = [split(text, word) for text in texts]
    assert list(words.counts) == list(map(len, expected))
    pairs = set(zip(words.fingerprints, (word for text in expected for word in text)))
    assert (
        len(pairs) == len(set(words.fingerprints)) == len({word for _, word in pairs})
    )


@settings(deadline=None)
@given(
    st.lists(NON_NEGATIVE_LONGS, max_size=200).map(sorted),
    st.lists(NON_NEGATIVE_LONGS, max_size=20),
)
def test_elias_fano_decodes_and_finds_every_value(values, extra_targets):
    encoded = EliasFano.encode(np.array(values, np.int64))
    assert list(encoded[np.arange(len(values))]) == values
    targets = values + extra_targets
    expected = [
        bisect.bisect_left(values, value) if value in values else -1
        for value in targets
    ]
    assert list(encoded.find(np.array(targets, np.int64), 0, len(values))) == expected


def test_elias_fano_respects_search_range_and_is_compact():
    values = np.arange(0, 1_000_000, 100)
    encoded = EliasFano.encode(values)
    assert list(encoded.find(np.array([400, 500, 600, 700]), 5, 7)) == [-1, 5, 6, -1]
    assert encoded.words.nbytes * 8 / len(values) < 2 + np.log2(100)


@given(
    st.lists(st.tuples(st.integers(0, 3), NON_NEGATIVE_LONGS, NON_NEGATIVE_LONGS)).map(
        sorted
    )
)
def test_pack_unpack_round_trip(rows):
    table = np.array(rows, np.int64).reshape(-1, 3).T
    destinations, packets = pack(table[1:], table[0])
    assert list(destinations) == sorted(set(table[0]))
    for i, destination in enumerate(destinations):
        assert np.array_equal(
            unpack(packets[i : i + 1], 2), table[1:, table[0] == destination]
        )


def test_chunks_are_bounded_and_cover_every_row():
    slices = list(
        iter_chunk_slices(
            pa.array(["aa", "bb", "c" * 9, "", "", "", "d"]), max_size=4, max_rows=3
        )
    )
    assert slices == [slice(*bounds) for bounds in pairwise([0, 2, 3, 6, 7])]


def test_key_groups_span_batch_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 5])
    ]
    assert [
        (key, sum(map(len, group)))
        for key, group in group_sorted_batches(batches, "key")
    ] == [(1, 1), (2, 3), (5, 1)]


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    label = (
        when(col("id") < 3, "rare")
        .when(col("id") < 2000, "copied")
        .when(col("id") > 2000, "common")
    )
    value = when(label == "copied", 7).otherwise(col("id"))
    df = spark.range(6000).select(label.alias("label"), value.alias("v"))
    sample = to_multiset(sample_per_class(df, "label", "v", 50))
    assert Counter(label for label, _, _ in sample) == {
        "rare": 3,
        "copied": 1,
        "common": 50,
    }
    assert to_multiset(sample_per_class(df.repartition(3), "label", "v", 50)) == sample


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    initial_entries = set(os.listdir(get_checkpoint_dir(spark)))
    with Scratch(spark, "trial") as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        assert len(set(os.listdir(get_checkpoint_dir(spark))) - initial_entries) == 1
    assert set(os.listdir(get_checkpoint_dir(spark))) == initial_entries
