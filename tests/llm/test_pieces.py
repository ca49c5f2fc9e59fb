"""Test the prefix-table encoder and the decoder against the sentencepiece library."""

import hashlib
import os
import random
from array import array

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from moodtide.llm import queries
from moodtide.llm.pieces import DEFAULT_MODEL, PieceModel, PrefixTableEncoder
from moodtide.llm.tokenizer_files import TOKENIZER_DIR_ENV_VAR
from moodtide.sources.tables import literal_table, read_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(spark, path):
    return PieceModel.load(spark, f"file://{path}")


@pytest.fixture(scope="module")
def encode(model):
    encoder = PrefixTableEncoder(model)
    return lambda text: array("i", encoder.encode(text)).tolist()


@settings(deadline=None, max_examples=300)
@given(st.one_of(st.text(), st.text(" ▁\n\tethan.=-*<s>/0é中\U0001fae0", max_size=60)))
def test_encode_matches_sentencepiece(encode, library, text):
    assert encode(text) == library.encode(text)


def test_encode_matches_sentencepiece_on_concatenated_pieces_and_tied_merges(
    encode, library, model
):
    rng, pieces = random.Random(0), list(model.ids)
    texts = ["".join(rng.choices(pieces, k=6)) for _ in range(5000)]
    texts += [
        f"a{char * length}{suffix}"
        for char in " -=.a"
        for length in range(70)
        for suffix in ("", "the")
    ]
    assert list(map(encode, texts)) == library.encode(texts)


def test_edge_case_long_and_duplicate_rows_round_trip(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " lead",
        "▁mark",
        "<s></s><unk><0x41>",
        "abracadabra" * 20_000,
        "so long " * 200_000,
    ]
    rows = collect_sorted_by_id(
        model.decode(
            model.encode(with_extra_columns(documents(spark, texts), "ids", "decoded"))
        )
    )
    expected = library.encode([text or "" for text in texts])
    assert [row.ids for row in rows] == expected
    assert [row.decoded for row in rows] == [library.decode(ids) for ids in expected]
    assert model.decode(model.encode(documents(spark, []))).isEmpty()


def test_decode_matches_sentencepiece(spark, model, library):
    rng = random.Random(1)
    token_ids = [0, 1, 2, 35, 68, 131, 172, 198, 229, 243, 259, 272, 28705, 28706]
    sequences = [rng.choices(token_ids, k=rng.randint(1, 6)) for _ in range(2000)]
    df = literal_table(
        spark,
        enumerate([*sequences, None, [None, -1, 272, 40_000]]),
        "row int, ids array<int>",
    )
    assert [row.decoded for row in collect_sorted_by_id(model.decode(df))] == [
        *library.decode(sequences),
        "",
        "the",
    ]


def test_load_raises_when_tokenizer_dir_is_unset(spark, monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(ValueError, match=TOKENIZER_DIR_ENV_VAR):
        PieceModel.load(spark)


def test_document_digests_match_sentencepiece(spark, small_dir, library):
    def compute_digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        library.encode(row.text)
        for row in collect_sorted_by_id(read_table(spark, small_dir, "documents"))
    ]
    expected = [
        (
            len(ids),
            compute_digest(",".join(map(str, ids))),
            compute_digest(library.decode(ids)),
        )
        for ids in encoded
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.piece_round_trip(spark, small_dir))
    ] == expected
