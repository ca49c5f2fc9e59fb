"""One shard of an n-gram model: a memory-mapped trie with Elias-Fano encoded levels (Pibiri and Venturini, 2017).

N-grams are the columns of a matrix of word codes: the context in reverse order, followed by the predicted word.
Shorter contexts are padded with ``NO_WORD``, so all paths have the same depth. Each level stores monotone pointers from
parent nodes to their children. A child is stored as its word id plus the last value before its sibling group, which
makes the whole level monotone; a word is looked up by a successor search relative to that base value.
"""

import mmap
import re
import uuid
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs

from moodtide.llm.batches import sizes_to_offsets, run_start_mask
from moodtide.llm.elias_fano import EliasFano

NO_WORD = 0
# Codes below this limit are ranks of common words; all others are fingerprints, which each shard remaps to dense ids.
RANK_LIMIT = 1 << 20

# The 256 representable probabilities, from 1 down to 2^-32, with the finest resolution near 1.
_QUANTIZATION_LEVELS = 2.0 ** (-32 * np.linspace(0, 1, 256) ** 2)


@dataclass(frozen=True)
class NgramTrie:
    """Stores the discounted probability of each n-gram and the backoff weight of each context."""

    fingerprints: EliasFano
    levels: list[tuple[EliasFano, EliasFano]]
    backoffs: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def build(
        cls, ngrams: np.ndarray, counts: np.ndarray, discount: float, strength: float
    ) -> "NgramTrie":
        """Build a trie from sorted, distinct n-grams. The input must include all successors of each context in it."""
        symbols, fingerprints = _encode_symbols(ngrams)
        levels = []
        is_node_start = np.arange(len(counts)) == 0
        for row in symbols:
            is_parent_start = is_node_start
            is_node_start = is_node_start | run_start_mask(row)
            words = row[is_node_start]
            pointers = np.flatnonzero(np.append(is_parent_start[is_node_start], True))
            bases = sizes_to_offsets(words[pointers[1:] - 1])[:-1]
            monotone_values = np.append(0, words + np.repeat(bases, np.diff(pointers)))
            levels.append(
                (EliasFano.encode(pointers), EliasFano.encode(monotone_values))
            )
        n_successors = np.diff(pointers)
        totals = np.add.reduceat(counts, pointers[:-1]) + strength
        backoffs = (strength + discount * n_successors) / totals
        probabilities = (counts - discount) / np.repeat(totals, n_successors)
        return cls(
            EliasFano.encode(fingerprints),
            levels,
            _quantize(backoffs),
            _quantize(probabilities),
        )

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram probabilities (0 if unseen) and context backoffs (1 if unseen). Sorted input is faster."""
        probabilities = np.zeros(ngrams.shape[1])
        backoffs = np.ones(ngrams.shape[1])
        if not len(self.probabilities):
            return probabilities, backoffs
        active_indices = np.arange(ngrams.shape[1])
        nodes = np.zeros(ngrams.shape[1], np.int64)
        for depth, codes in enumerate(ngrams):
            if depth == len(ngrams) - 1:
                backoffs[active_indices] = _QUANTIZATION_LEVELS[self.backoffs[nodes]]
            codes = codes[active_indices]
            run_starts, lengths = _run_lengths(
                run_start_mask(nodes) | run_start_mask(codes)
            )
            nodes = np.repeat(
                self._children(depth, nodes[run_starts], codes[run_starts]), lengths
            )
            found = np.flatnonzero(nodes >= 0)
            active_indices = active_indices[found]
            nodes = nodes[found]
        probabilities[active_indices] = _QUANTIZATION_LEVELS[self.probabilities[nodes]]
        return probabilities, backoffs

    def save(self, uri: str) -> None:
        """Write the trie to a temporary file and rename it, so failed or duplicate task attempts are safe."""
        sequences = [
            self.fingerprints,
            *(sequence for level in self.levels for sequence in level),
        ]
        sections = [
            *(sequence.words for sequence in sequences),
            self.backoffs,
            self.probabilities,
        ]
        header = np.array(
            [len(sections), *(section.nbytes for section in sections)], "<i8"
        )
        file_system, path = _resolve(uri)
        if file_system.get_file_info(path).is_file:
            return
        file_system.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, compression=None) as file:
            file.write(b"".join(section.tobytes() for section in (header, *sections)))
        file_system.move(temp_path, path)

    @classmethod
    def open(cls, uri: str) -> "NgramTrie":
        """Memory-map a local trie file, or read a remote one into an anonymous memory map."""
        file_system, path = _resolve(uri)
        if isinstance(file_system, pyarrow.fs.LocalFileSystem):
            with pa.memory_map(path) as file:
                buffer = file.read_buffer()
        else:
            with file_system.open_input_file(path) as file:
                buffer = mmap.mmap(-1, file.size())
                file.readinto(buffer)
        sizes = np.frombuffer(buffer, "<i8", int(np.frombuffer(buffer, "<i8", 1)[0]), 8)
        body = np.frombuffer(buffer, np.uint8, offset=8 + sizes.nbytes)
        *encoded_sections, backoffs, probabilities = (
            body[start:stop] for start, stop in pairwise(sizes_to_offsets(sizes))
        )
        fingerprints, *sequences = (
            EliasFano(section.view("<u8")) for section in encoded_sections
        )
        return cls(
            fingerprints,
            list(zip(sequences[::2], sequences[1::2])),
            backoffs,
            probabilities,
        )

    def _children(
        self, depth: int, parents: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        """Return the child index for each parent and word code, or a negative number if there is no match."""
        rare_indices = np.flatnonzero(codes >= RANK_LIMIT)
        dense_ids = self.fingerprints.find(
            codes[rare_indices], 0, len(self.fingerprints)
        )
        symbols = codes.copy()
        symbols[rare_indices] = RANK_LIMIT + np.where(
            dense_ids >= 0, dense_ids, len(self.fingerprints)
        )
        pointers, values = self.levels[depth]
        run_starts, lengths = _run_lengths(run_start_mask(parents))
        # The values have a leading zero, so child i is stored at position i + 1.
        base_pos, last_pos = pointers.with_next(parents[run_starts])
        bases, starts, stops = (
            np.repeat(column, lengths)
            for column in (values[base_pos], base_pos + 1, last_pos + 1)
        )
        return values.find(bases + symbols, starts, stops) - 1


def argsort_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort n-grams into trie order, and a mask of first occurrences in that order."""
    keys = np.zeros(ngrams.shape[1], np.int64)
    for row in _encode_symbols(ngrams)[0]:
        radix = int(row.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + row
    order = np.argsort(keys)
    return order, run_start_mask(keys[order])


def sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct n-grams and their summed counts."""
    order, is_run_start = argsort_ngrams(ngrams)
    return ngrams.take(order[is_run_start], axis=1), np.add.reduceat(
        counts[order], np.flatnonzero(is_run_start)
    )


def _run_lengths(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def _encode_symbols(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    symbols = ngrams.copy()
    is_rare = symbols >= RANK_LIMIT
    fingerprints, dense_ids = np.unique(symbols[is_rare], return_inverse=True)
    symbols[is_rare] = RANK_LIMIT + dense_ids
    return symbols, fingerprints


def _quantize(probabilities: np.ndarray) -> np.ndarray:
    """Quantize probabilities to 8 bits, rounding them down so that their sum for a context never exceeds one."""
    return np.minimum(
        np.ceil(255 * np.sqrt(np.abs(np.log2(probabilities)) / 32)), 255
    ).astype(np.uint8)


def _resolve(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
