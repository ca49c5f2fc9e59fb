"""SentencePiece BPE encoding (using a prefix table) and decoding.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that encoding
their concatenated text yields the same pair. Each prefix of a word therefore has a unique last piece: the one that ends
there and is compatible with the last piece of the preceding prefix. An Aho-Corasick automaton finds the pieces ending
at each position, one pass fills the table, and backtracking recovers the ids. Runtime is linear in the word length.
"""

import math
import re
from array import array
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from moodtide.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    sanitize_utf8,
    with_kernel_columns,
)
from moodtide.llm.tokenizer_files import read_tokenizer_file

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

_WORD_AFTER_SPACE_PATTERN = re.compile(" ( *[^ ]*)")
_UNDECODABLE_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_MAX_CACHED_WORDS = 160_000
_MAX_CACHED_WORD_LENGTH = 40
_MAX_CACHED_PAIRS = 300_000
# Detects unsupported models that normalise text, collapse whitespace or do not use BPE merges.
_PROBE_TEXT = "  Unbelievably ﬁne\tＴokenisers  agree:\n½ naïve internationalization 1234 \U0001fae0 "


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece BPE model with byte fallback and no normalisation other than adding a leading space."""

    ids: dict[str, int]
    merge_ranks: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "PieceModel":
        """Load a ``.model`` file, by default from ``TOKENIZER_DIR``. Unsupported models raise ``ValueError``."""
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=read_tokenizer_file(spark, path, DEFAULT_MODEL)
        )
        ids, surfaces = {}, []
        for token in range(len(processor)):
            piece = processor.id_to_piece(token).replace(SPACE_MARK, " ")
            if processor.is_byte(token):
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif processor.is_control(token) or processor.is_unknown(token):
                surfaces.append(processor.decode([token]).encode())
            else:
                surfaces.append(piece.encode())
                ids[piece] = token
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        model = cls(
            ids,
            {piece: -processor.get_score(token) for piece, token in ids.items()},
            byte_ids,
            surfaces,
        )
        crosses_words = any(" " in piece.lstrip(" ") for piece in ids)
        if crosses_words or array(
            "i", PrefixTableEncoder(model).encode(_PROBE_TEXT)
        ).tolist() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                "Only BPE models with byte fallback and without normalisation are supported"
            )
        return model

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each full ``text`` into an ``ids`` column, without BOS or EOS tokens. Does not shuffle.

        Null and empty texts produce an empty array. All rows are preserved, including duplicates, and empty input
        produces empty output. Other columns are kept, but an existing ``ids`` column is replaced.
        """
        return with_kernel_columns(
            docs, sanitize_utf8(), self._encode, "ids array<int>"
        )

    def decode(self, encoded_docs: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``decoded`` column, replacing any existing column of that name.

        A null array decodes to an empty string. Control ids, null elements and out-of-vocabulary ids are skipped, and
        each invalid UTF-8 byte is replaced with U+FFFD.
        """
        return with_kernel_columns(
            encoded_docs,
            coalesce(col("ids").cast("array<int>"), F.array()),
            self._decode,
            "decoded string",
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run ``encode`` and then ``decode`` in one Python worker instead of two."""

        def encode_and_decode(texts: pa.Array) -> dict:
            encoded = self._encode(texts)
            return encoded | self._decode(encoded["ids"])

        return with_kernel_columns(
            docs, sanitize_utf8(), encode_and_decode, "ids array<int>, decoded string"
        )

    def _encode(self, texts: pa.Array) -> dict:
        encoded = list(map(self._encoder.encode, texts.to_pylist()))
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return {
            "ids": to_list_array(
                ids,
                sizes_to_offsets(
                    [len(packed_ids) // ids.itemsize for packed_ids in encoded]
                ),
            )
        }

    def _decode(self, id_lists: pa.Array) -> dict:
        surfaces, is_visible, starts_word = self._decoding_tables
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, len(self.surfaces))
        visible_mask = is_visible[ids]
        visible_offsets, ids = sizes_to_offsets(visible_mask), ids[visible_mask]
        offsets = visible_offsets[
            sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
        ]
        # Split at control ids so that the bytes on either side are not decoded as one character.
        boundaries = np.union1d(offsets, visible_offsets[:-1][~visible_mask])
        segments = list(
            map(
                _decode_utf8,
                pc.binary_join(
                    to_list_array(surfaces.take(ids), boundaries), b""
                ).to_pylist(),
            )
        )
        texts = (
            "".join(segments[start:stop])
            for start, stop in pairwise(boundaries.searchsorted(offsets))
        )
        return {
            "decoded": [
                text[1:] if text and starts_word[ids[offset]] else text
                for text, offset in zip(texts, offsets)
            ]
        }

    @cached_property
    def _encoder(self) -> "PrefixTableEncoder":
        return PrefixTableEncoder(self)

    @cached_property
    def _decoding_tables(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        surfaces = [*self.surfaces, b""]
        word_start_ids = [
            token for piece, token in self.ids.items() if piece.startswith(" ")
        ]
        is_visible = np.array([bool(surface) for surface in surfaces])
        return (
            pa.array(surfaces),
            is_visible,
            np.isin(np.arange(len(surfaces)), word_start_ids),
        )


class PrefixTableEncoder:
    """Per-task BPE encoder with bounded caches for encoded words and pair compatibility."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._pieces = {token: piece for piece, token in model.ids.items()}
        self._histories = {}
        self._words = {}
        self._n_tested = 0
        # Each automaton entry caches the piece's compatibility with the predecessors checked so far.
        self._automaton = ahocorasick.Automaton()
        for piece, token in model.ids.items():
            self._automaton.add_word(piece, (token, len(piece), {}))
        self._automaton.make_automaton()

    def encode(self, text: str) -> bytes:
        """Encode a text as packed 32-bit token ids. No piece spans the start of a run of spaces."""
        if not text:
            return b""
        text = text.replace(SPACE_MARK, " ")
        words = (
            _WORD_AFTER_SPACE_PATTERN.findall(f" {text}")
            if text[0] == " " or "  " in text
            else text.split(" ")
        )
        get_cached = self._words.get
        encode_word = self._encode_word
        return b"".join([get_cached(word) or encode_word(word) for word in words])

    def _encode_word(self, word: str) -> bytes:
        """Encode the word with a leading space."""
        # None marks the empty prefix (index -1) and prefixes that end in an out-of-vocabulary character.
        text = f" {word}"
        last_piece = [None] * (len(word) + 2)
        for end, (token, length, compatibility_cache) in self._automaton.iter(text):
            if last_piece[end] is None:
                prev_token = last_piece[end - length]
                if prev_token not in compatibility_cache:
                    compatibility_cache[prev_token] = self._are_compatible(
                        prev_token, token
                    )
                    self._n_tested += 1
                if compatibility_cache[prev_token]:
                    last_piece[end] = token
        ids, end = array("i"), len(word)
        while end >= 0:
            if (token := last_piece[end]) is None:
                ids.extend(
                    self._model.byte_ids[byte] for byte in reversed(text[end].encode())
                )
                end -= 1
            else:
                ids.append(token)
                end -= len(self._pieces[token])
        ids.reverse()
        if len(self._words) >= _MAX_CACHED_WORDS or self._n_tested >= _MAX_CACHED_PAIRS:
            self._forget()
        encoded = ids.tobytes()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._words[word] = encoded
        return encoded

    def _forget(self) -> None:
        """Trim the caches. The newest words are evicted first, since common words tend to appear early."""
        while len(self._words) > _MAX_CACHED_WORDS * 3 // 4:
            self._words.popitem()
        if self._n_tested >= _MAX_CACHED_PAIRS:
            self._n_tested = 0
            for _, _, compatibility_cache in self._automaton.values():
                compatibility_cache.clear()

    def _are_compatible(self, left_token: int | None, right_token: int) -> bool:
        """Replay both pieces' merges in order and check that no merge across their boundary takes priority."""
        right_history = self._history(right_token)
        if not right_history or left_token is None:
            return bool(right_history)
        left_history = self._history(left_token)
        ranks = self._model.merge_ranks
        left_step = right_step = 0
        while True:
            left_rank, _, left_edge = left_history[left_step]
            right_rank, right_edge, _ = right_history[right_step]
            boundary_rank = ranks.get(left_edge + right_edge, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_step += 1
            else:
                right_step += 1

    def _history(self, token: int) -> list[tuple[float, str, str]]:
        if token not in self._histories:
            self._histories[token] = self._merge_history(token)
        return self._histories[token]

    def _merge_history(self, token: int) -> list[tuple[float, str, str]]:
        """Return (next merge rank, first part, last part) per merge step, or an empty list for an unreachable piece."""
        parts, steps = list(self._pieces[token]), []
        while len(parts) > 1:
            ranks = [
                self._model.merge_ranks.get(first + second, math.inf)
                for first, second in pairwise(parts)
            ]
            if min(ranks) == math.inf:
                return []
            steps.append((min(ranks), parts[0], parts[-1]))
            merge_index = ranks.index(min(ranks))
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        return [*steps, (math.inf, parts[0], parts[0])]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _UNDECODABLE_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
