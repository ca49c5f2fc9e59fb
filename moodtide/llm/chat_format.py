"""Format conversations as token ids with a loss mask, applying the chat template at the token level.

Each turn consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. The header and text are
encoded separately and both markers are inserted as special token ids, so input text cannot inject a marker and no
token crosses a loss mask boundary. Control strings in the text are also escaped to keep decoding unambiguous.
"""

import base64
import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    floor,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from moodtide.llm.batches import map_rows, sizes_to_offsets, sanitize_utf8
from moodtide.llm.tokenizer_files import read_tokenizer_file
from moodtide.scaling.joins import SkewAwareLookupJoin
from moodtide.scaling.workspace import truncate_lineage

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Special tokens. Their ids are assigned in this order, after the regular vocabulary.
CONTROL_STRINGS = ("<|endoftext|>", TURN_START, TURN_END)
# Pre-tokenization pattern, applied before the byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_POSITION_SCHEMA = "conv_id long, part long, piece int, is_whole boolean"
_ESCAPES = {"<|": r"<\|", "<\\": r"<\\", "\n": r"<\n"}
_UNESCAPES = {escaped: original for original, escaped in _ESCAPES.items()}
# BPE merging is quadratic in the length of an unbroken run, so long runs are encoded in chunks.
_LONG_RUN_PATTERN = re.compile(r"\S{1000}|\s{1000}")

# Token ids and whether they contribute to the loss.
Segment = tuple[list[int], bool]


def escape(text: str, line_breaks: bool = False) -> str:
    """Reversibly escape each ``<|`` with a backslash. If ``line_breaks`` is set, also escape newlines."""
    return re.sub(
        r"<[|\\]|\n" if line_breaks else r"<[|\\]",
        lambda match: _ESCAPES[match[0]],
        text,
    )


def unescape(text: str) -> str:
    """Restore the original text from the output of ``escape``."""
    return re.sub(r"<\\[|\\n]", lambda match: _UNESCAPES[match[0]], text)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template defined by a byte-level BPE vocabulary and the roles whose text contributes to the loss."""

    ranks: dict[bytes, int]
    trained_roles: Sequence[str] = ("assistant",)

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "ChatTemplate":
        """Read a ``.tiktoken`` rank file, by default from ``TOKENIZER_DIR``."""
        lines = read_tokenizer_file(spark, path, DEFAULT_VOCABULARY).splitlines()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    def format(
        self, turns_df: DataFrame, turns_per_part: int = 256, max_tokens: int = 1 << 16
    ) -> DataFrame:
        """Tokenize turns into rows of ``conv_id``, ``part``, ``piece``, ``is_whole``, ``input_ids`` and ``loss_mask``.

        Only ``conv_id``, ``turn``, ``role`` and ``text`` are read. Most conversations produce one row. Long ones are
        distributed across tasks in parts of ``turns_per_part`` turn numbers, and each part is split at turn boundaries
        into pieces of at most ``max_tokens``. An oversized turn gets its own piece. Concatenating the pieces in order
        gives the full conversation.

        Null roles and texts are treated as empty strings. Rows with a null ``conv_id`` form one conversation whose
        ``is_whole`` is always false. Null turn numbers sort last. Rows with duplicate turn numbers are all kept,
        ordered by role and text. Empty input produces empty output.
        """
        df = turns_df.select(
            col("conv_id").cast("long"),
            coalesce(floor(col("turn") / turns_per_part), lit(2**63 - 1)).alias("part"),
            "turn",
            sanitize_utf8("role").alias("role"),
            sanitize_utf8().alias("text"),
        )
        part_flags_df = df.groupBy("conv_id").agg(
            (F.min("part") < F.max("part")).alias("has_parts")
        )
        df = SkewAwareLookupJoin(df, "conv_id").join(
            truncate_lineage(part_flags_df.filter("has_parts")), "left"
        )
        sort_cols = ("conv_id", "part", asc_nulls_last("turn"), "role", "text")

        def tokenize_turns(sorted_rows: Iterator[dict]) -> Iterator[tuple]:
            for (conv_id, part, has_parts), turns in groupby(
                sorted_rows, itemgetter("conv_id", "part", "has_parts")
            ):
                encoded_turns = (
                    self._segments(turn["role"], turn["text"]) for turn in turns
                )
                for piece, (segments, is_last) in enumerate(
                    _pieces(encoded_turns, max_tokens)
                ):
                    is_whole = (
                        conv_id is not None and not has_parts and piece == 0 and is_last
                    )
                    yield conv_id, part, piece, is_whole, *_concat_segments(segments)

        schema = f"{_POSITION_SCHEMA}, input_ids array<int>, loss_mask array<boolean>"
        return map_rows(
            df.repartition("conv_id", "part").sortWithinPartitions(*sort_cols),
            tokenize_turns,
            schema,
        )

    def read_back(self, formatted_df: DataFrame) -> DataFrame:
        """Decode each ``format`` output row into its ``turns`` and its rendered length, ``formatted_chars``.

        Each turn contains ``role``, ``text`` and ``loss_text`` (the text selected by the loss mask), all unescaped.
        """

        def decode_rows(rows: Iterator[dict]) -> Iterator[tuple]:
            for row in rows:
                *position_fields, ids, mask = row.values()
                spans = zip(
                    np.flatnonzero(ids == self._start_id) + 1,
                    np.flatnonzero(ids == self._end_id),
                )
                turns = [
                    self._decoded_turn(ids[start:stop], mask[start:stop])
                    for start, stop in spans
                ]
                yield *position_fields, turns, len(self.render(ids.tolist()))

        turn_type = "struct<role: string, text: string, loss_text: string>"
        tokens_df = formatted_df.select(
            "conv_id", "part", "piece", "is_whole", "input_ids", "loss_mask"
        )
        return map_rows(
            tokens_df,
            decode_rows,
            f"{_POSITION_SCHEMA}, turns array<{turn_type}>, formatted_chars long",
        )

    def render(self, ids: Sequence[int]) -> str:
        """Decode token ids to text, preserving special tokens and escape sequences."""
        return self._encoding.decode(ids)

    def _segments(self, role: str, text: str) -> list[Segment]:
        return [
            (
                [self._start_id, *self._encode(escape(role, line_breaks=True) + "\n")],
                False,
            ),
            (self._encode(escape(text)), role in self.trained_roles),
            ([self._end_id, self.ranks[b"\n"]], False),
        ]

    def _encode(self, text: str) -> list[int]:
        bounds = [
            0,
            *(run.end() for run in _LONG_RUN_PATTERN.finditer(text)),
            len(text),
        ]
        return [
            token
            for start, stop in pairwise(bounds)
            for token in self._encoding.encode_ordinary(text[start:stop])
        ]

    def _decoded_turn(self, ids: np.ndarray, mask: np.ndarray) -> tuple[str, ...]:
        role, _, text = self.render(ids.tolist()).partition("\n")
        return tuple(map(unescape, (role, text, self.render(ids[mask].tolist()))))

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        special_ids = {
            token: token_id
            for token_id, token in enumerate(
                CONTROL_STRINGS, max(self.ranks.values()) + 1
            )
        }
        return tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_ids,
        )

    @cached_property
    def _start_id(self) -> int:
        return self._encoding.encode_single_token(TURN_START)

    @cached_property
    def _end_id(self) -> int:
        return self._encoding.encode_single_token(TURN_END)


def compute_conversation_digests(decoded_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests for validating ``read_back`` output against its source.

    Whole conversations are hashed before the shuffle. Hashing is order-dependent, so the pieces of any other
    conversation are streamed sequentially through a single task.
    """
    texts = {
        "turns": concat_ws(
            "",
            transform(
                "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
            ),
        ),
        "loss": concat_ws("", "turns.loss_text"),
    }
    counts = {
        "n_turns": size("turns"),
        "loss_chars": length(texts["loss"]),
        "chars": col("formatted_chars"),
    }
    payloads = {
        name: when(col("is_whole"), sha2(text, 256)).otherwise(text)
        for name, text in texts.items()
    }

    def hash_conversations(sorted_rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, pieces in groupby(sorted_rows, itemgetter("conv_id")):
            totals, hashers = Counter(), {
                "turns": hashlib.sha256(),
                "loss": hashlib.sha256(),
            }
            for piece in pieces:
                totals.update(
                    {name: piece[name] for name in ("n_turns", "loss_chars", "chars")}
                )
                for name, hasher in hashers.items():
                    hasher.update(piece[name].encode())
            turns_hash, loss_hash = (
                piece[name] if piece["is_whole"] else hashers[name].hexdigest()
                for name in hashers
            )
            yield conv_id, totals["n_turns"], turns_hash, totals[
                "loss_chars"
            ], loss_hash, totals["chars"]

    summaries_df = decoded_df.withColumns(counts | payloads).repartition("conv_id")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_rows(
        summaries_df.sortWithinPartitions("conv_id", "part", "piece"),
        hash_conversations,
        schema,
    )


def _pieces(
    turns: Iterable[list[Segment]], max_tokens: int
) -> Iterator[tuple[list[Segment], bool]]:
    """Pack whole turns into pieces within ``max_tokens`` where possible, yielding ``(segments, is_last)`` for each."""
    piece, n_tokens = [], 0
    for segments in turns:
        turn_tokens = sum(len(ids) for ids, _ in segments)
        if piece and n_tokens + turn_tokens > max_tokens:
            yield piece, False
            piece, n_tokens = [], 0
        piece += segments
        n_tokens += turn_tokens
    yield piece, True


def _concat_segments(segments: list[Segment]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate token ids and build the loss mask as a prefix sum of +1/-1 deltas at trained segment boundaries."""
    id_lists, is_trained = zip(*segments)
    offsets = sizes_to_offsets([len(ids) for ids in id_lists])
    trained_indices = np.flatnonzero(is_trained)
    deltas = np.zeros(offsets[-1] + 1, np.int8)
    deltas[offsets[trained_indices]] += 1
    deltas[offsets[trained_indices + 1]] -= 1
    return (
        np.fromiter((token for ids in id_lists for token in ids), np.int32),
        np.cumsum(deltas[:-1]) > 0,
    )
