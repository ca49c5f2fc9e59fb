"""Test n-gram scores against a dictionary-based Kneser-Ney reference model."""

import math
import random
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow.fs
import pytest

from moodtide.llm import queries
from moodtide.llm.lm_scoring import NgramModel, fit_ngram_model
from moodtide.llm.ngram_trie import NgramTrie, sum_ngram_counts
from moodtide.sources.tables import literal_table
from tests.helpers import to_multiset
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    split,
    with_extra_columns,
)

DISCOUNT, STRENGTH = 0.9, 5.0
TRAINING_TEXTS = [
    generate_text(random.Random(seed % 70), 30, "ba de ki") for seed in range(80)
] + EDGE_CASE_TEXTS
UNSEEN_TEXTS = [
    generate_text(random.Random(seed), 30, "ba de ki zu") for seed in range(100, 110)
] + ["la la unheard la"]


def ngrams(text, order):
    tokens = [None] * (order - 1) + split(text) + [None]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def quantize_probability(probability):
    return 2 ** (
        -32 * (math.ceil(255 * math.sqrt(-math.log2(probability) / 32)) / 255) ** 2
    )


def reference_scores(training_texts, texts, order):
    ngram_counts = Counter(
        ngram for text in training_texts for ngram in ngrams(text, order)
    )
    word_counts = Counter(ngram[-1] for ngram in ngram_counts.elements())
    successors = defaultdict(Counter)
    for ngram, count in ngram_counts.items():
        for start in range(order - 1):
            successors[ngram[start:-1]][ngram[-1]] += 1 if start else count

    def score_ngram(ngram):
        unigram = probability = (word_counts[ngram[-1]] + 0.5) / (
            word_counts.total() + 0.5 * (len(word_counts) + 1)
        )
        for start in reversed(range(order - 1)):
            if successor_counts := successors.get(ngram[start:-1]):
                total = successor_counts.total() + STRENGTH
                count = successor_counts[ngram[-1]]
                probability *= quantize_probability(
                    (STRENGTH + DISCOUNT * len(successor_counts)) / total
                )
                probability += (
                    quantize_probability((count - DISCOUNT) / total) if count else 0
                )
        return 1, ngram[-1] in word_counts, math.log10(unigram), math.log10(probability)

    return [
        list(map(sum, zip(*map(score_ngram, ngrams(text, order))))) for text in texts
    ]


@pytest.mark.parametrize(
    ("order", "shard_tokens", "max_common_words"),
    [(2, 300, 0), (3, 400_000, 1000), (3, 200, 8), (4, 200, 8)],
)
def test_scores_match_reference_model_regardless_of_sharding(
    spark, order, shard_tokens, max_common_words
):
    model = fit_ngram_model(
        documents(spark, TRAINING_TEXTS),
        None,
        order,
        DISCOUNT,
        STRENGTH,
        shard_tokens,
        max_common_words,
    )
    scored = collect_sorted_by_id(
        model.score(documents(spark, TRAINING_TEXTS + UNSEEN_TEXTS))
    )
    assert model.n_tokens == sum(len(split(text)) + 1 for text in TRAINING_TEXTS)
    assert np.allclose(
        [row[1:5] for row in scored],
        reference_scores(TRAINING_TEXTS, TRAINING_TEXTS + UNSEEN_TEXTS, order),
        0,
        1e-6,
    )


def test_reloaded_model_scores_rows_with_duplicate_and_null_ids_independently(
    spark, tmp_path
):
    fit_ngram_model(documents(spark, TRAINING_TEXTS), str(tmp_path / "a model"))
    rows = [(1, "ba de"), (1, "ba de"), (1, "ki"), (None, "ba de"), (2, None)]
    docs = with_extra_columns(
        literal_table(spark, rows, "doc_id long, text string"), "score", "token"
    )
    scored = NgramModel.load(spark, str(tmp_path / "a model")).score(docs)
    assert to_multiset(scored.select("doc_id", "n_tokens")) == Counter(
        [(1, 3), (1, 3), (1, 2), (None, 3), (2, 1)]
    )
    assert len({row.score for row in scored.collect() if row.n_tokens == 3}) == 1


def test_empty_model_assigns_probability_one(spark):
    model = fit_ngram_model(documents(spark, []))
    assert to_multiset(model.score(documents(spark, ["two words"]))) == Counter(
        [(0, 3, 0, 0.0, 0.0, 1.0)]
    )
    assert model.score(documents(spark, [])).isEmpty()


def test_trie_from_custom_filesystem_has_probability_mass_near_but_not_above_one(
    tmp_path,
):
    codes = np.random.default_rng(0).choice(
        [1, 2, 3, 900_000, 2**62 + 5, 2**63 - 1], (3, 400)
    )
    unique_ngrams, counts = sum_ngram_counts(codes, np.ones(400, np.int64))
    filesystem = pyarrow.fs.SubTreeFileSystem(
        str(tmp_path), pyarrow.fs.LocalFileSystem()
    )
    with mock.patch(
        "moodtide.llm.ngram_trie._resolve", return_value=(filesystem, "tries/0")
    ):
        NgramTrie.build(unique_ngrams, counts, DISCOUNT, STRENGTH).save("elsewhere")
        probabilities, backoffs = NgramTrie.open("elsewhere").look_up(unique_ngrams)
    for context in set(zip(*unique_ngrams[:2])):
        context_mask = (unique_ngrams[:2].T == context).all(axis=1)
        assert 0.93 < probabilities[context_mask].sum() + backoffs[context_mask][0] <= 1


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out = (
        queries.language_model_scores(spark, medium_dir).where("held_out").toPandas()
    )
    assert (held_out.score > held_out.base_score).mean() > 0.9
