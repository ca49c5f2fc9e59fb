"""Test near-duplicate classes against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from moodtide.llm import near_dedup, queries
from moodtide.llm.components import connected_components
from moodtide.llm.minhash import MinHasher, pairwise_hamming_distances
from moodtide.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from moodtide.llm.scratch import Scratch
from moodtide.sources.tables import literal_table
from tests.comparing import assert_matches_sql, connect
from tests.helpers import to_multiset
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    split,
    with_extra_columns,
)


def shingles(text, width):
    words = split(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_duplicate_classes(texts, width):
    shingle_sets, classes = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            min_label, max_label = sorted((classes[left_id], classes[right_id]))
            classes = [min_label if label == max_label else label for label in classes]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(classes)
    ]


def edited(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_number_sequence(start, stop):
    return " ".join(map(str, range(start, stop)))


@pytest.mark.parametrize(("width", "block_size"), [(2, 1024), (2, 3), (5, 8)])
def test_classes_match_brute_force_regardless_of_block_size(spark, width, block_size):
    rng = random.Random(width)
    originals = [generate_text(rng, 20 * width) for _ in range(3)]
    texts = [
        edited(rng, text, rng.randint(1, 4)) for text in originals for _ in range(60)
    ]
    texts += [
        make_number_sequence(1000 + 4 * step, 1060 + 4 * step) for step in range(40)
    ]
    texts += [
        make_number_sequence(0, 99 + width),
        make_number_sequence(0, 79 + width),
        make_number_sequence(200, 299 + width),
        make_number_sequence(200, 278 + width),
    ]
    texts += (
        originals[:1] * 100
        + EDGE_CASE_TEXTS * 2
        + [generate_text(rng, 30) for _ in range(30)]
    )
    rng.shuffle(texts)
    classes = near_duplicate_classes(
        documents(spark, texts), MinHasher(width), block_size=block_size
    )
    assert list(
        map(tuple, collect_sorted_by_id(classes))
    ) == reference_duplicate_classes(texts, width)


def test_documents_sharing_only_a_passage_are_not_paired_across_blocks(
    spark, monkeypatch
):
    passage = make_number_sequence(0, 40)
    tiles_across_blocks = near_dedup._tiles_across_blocks
    tile_counts = []
    texts = [
        f"{passage} {make_number_sequence(1000 * i, 1000 * i + 12)}"
        for i in range(1, 600)
    ]
    # Add near-duplicates and texts whose similarity to the shared passage is exactly at the threshold.
    texts += [f"{text} more" for text in texts[:8]] + [passage]
    texts += [
        f"{passage} {make_number_sequence(start, start + 10)}"
        for start in range(100, 200, 10)
    ]

    def tiles_spy(*args):
        tiles = tiles_across_blocks(*args)
        tile_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(near_dedup, "_tiles_across_blocks", tiles_spy)
    for skew_threshold in (near_dedup._CROWDED_BLOCKS, len(texts)):
        monkeypatch.setattr(near_dedup, "_CROWDED_BLOCKS", skew_threshold)
        classes = near_duplicate_classes(
            documents(spark, texts), MinHasher(1), block_size=8
        )
        assert list(
            map(tuple, collect_sorted_by_id(classes))
        ) == reference_duplicate_classes(texts, 1)
    assert 20 * tile_counts[0] < tile_counts[1]


def test_shingle_set_at_similarity_threshold_is_not_pruned(spark):
    hasher = MinHasher(1)
    passage = make_number_sequence(0, 40)
    docs = documents(
        spark,
        [
            passage,
            f"{passage} {make_number_sequence(100, 110)}",
            f"{passage} {make_number_sequence(200, 211)}",
        ],
    )
    with Scratch(spark, "trial") as scratch:
        signatures = scratch.store(hasher.sign(docs))
        bucket_members = signatures.selectExpr("digest", "0 AS bucket")
        pruned = near_dedup._TileMatcher(hasher, 80).loners(
            bucket_members, signatures, docs, scratch
        )
        assert [row.doc_id for row in signatures.join(pruned, "digest").collect()] == [
            2
        ]


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    long_text = make_number_sequence(0, 200_000)
    rows = [
        (3, long_text),
        (2, f"{long_text} more"),
        (5, "same"),
        (5, "same"),
        (6, "SAME"),
        (7, None),
        (8, None),
        (None, "same"),
    ]
    docs = with_extra_columns(
        literal_table(spark, rows, "doc_id long, text string"),
        "kept",
        "digest",
        "bands",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "kept")) == Counter(
        (doc_id, "kept") for doc_id in (2, 5, 7, 8, None)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.95])
def test_odd_sketches_estimate_high_similarity_without_false_negatives(
    spark, similarity
):
    hasher = MinHasher(shingle_words=1)
    starts = range(0, 60_000, 200)
    texts = [
        make_number_sequence(start, start + size)
        for start in starts
        for size in (200, round(200 * similarity))
    ]
    sketches = np.array(
        [
            row.sketch
            for row in collect_sorted_by_id(hasher.sign(documents(spark, texts)))
        ]
    )
    distances = pairwise_hamming_distances(sketches).diagonal(1)[::2]
    assert hasher.estimate_similarity(distances).mean() == pytest.approx(
        similarity, abs=0.01
    )
    pass_rate = (distances <= hasher.max_differing_bits(0.8)).mean()
    assert pass_rate == 1 if similarity >= 0.8 else pass_rate < 0.05


def test_connected_components_of_long_chain_and_star_centred_on_largest_id(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7, 7),
        (5000, 5000),
    ]
    with Scratch(spark, "trial") as scratch:
        roots = to_multiset(
            connected_components(
                literal_table(spark, edges * 2, "a long, b long"), scratch
            )
        )
    assert roots == Counter(
        (node, 0 if node < 300 else 1000)
        for node in (*range(1, 300), *range(1001, 1500), 2000)
    )


def test_near_duplicates_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, medium_dir),
        connect(medium_dir),
        queries.NEAR_DUPLICATES_SQL,
    )
