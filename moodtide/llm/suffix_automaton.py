"""Word-level generalised suffix automaton for finding benchmark n-grams in documents."""

import io
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from moodtide.llm.batches import sizes_to_offsets
from moodtide.llm.words import Words

_ROOT = 0
_NEVER = np.iinfo(np.uint8).max
# Hash slots per benchmark word in the prefilter tables, which rule out most of a text before the automaton runs.
_FILTER_SLOTS = 16


class BenchmarkItem(NamedTuple):
    """A benchmark item's name, word fingerprints and window size (the n-gram length required for a match)."""

    name: str | None
    words: list[int]
    window: int


class Match(NamedTuple):
    """The word positions covered by matching windows in one text, and the names of the matched items."""

    text: int
    positions: set[int]
    names: set[str | None]


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts any contiguous word sequence from any item. Stored in flat arrays, at about 100 bytes per item word."""

    names: Sequence[str | None]
    _known_pairs: np.ndarray
    _shortest_window: np.ndarray
    _arrays: Sequence[np.ndarray]

    @classmethod
    def build(cls, items: Sequence[BenchmarkItem]) -> "SuffixAutomaton":
        """Build the automaton from one or more items, each of which must have at least ``window`` words."""
        edges, links, lengths = _build_automaton(items)
        marks = _mark_window_states(items, edges, links, lengths)
        nearest_marked = [_ROOT] * len(edges)
        for state in sorted(range(1, len(edges)), key=lengths.__getitem__):
            nearest_marked[state] = (
                state if state in marks else nearest_marked[links[state]]
            )
        flat_edges = np.array(
            [edge for state in edges for edge in sorted(state.items())], np.int64
        ).reshape(-1, 2)
        flat_marks = np.array(
            [mark for state in sorted(marks) for mark in sorted(marks[state])], np.int32
        )
        arrays = (
            sizes_to_offsets([len(state) for state in edges]).astype(np.int32),
            flat_edges[:, 0].copy(),
            flat_edges[:, 1].astype(np.int32),
            *np.array([links, lengths, nearest_marked], np.int32),
            sizes_to_offsets(
                [len(marks.get(state, ())) for state in range(len(edges))]
            ).astype(np.int32),
            *flat_marks.reshape(-1, 2).T.copy(),
        )
        n_slots = _FILTER_SLOTS << sum(len(item.words) for item in items).bit_length()
        bigram_filter = np.zeros(n_slots, bool)
        shortest_window = np.full(n_slots, _NEVER, np.uint8)
        for item in sorted(items, key=lambda item: -item.window):
            words = np.array(item.words, np.int64)
            bigram_filter[_hash_bigrams(words) & (n_slots - 1)] = True
            shortest_window[words & (n_slots - 1)] = min(item.window, _NEVER - 1)
        return cls(
            [item.name for item in items], bigram_filter, shortest_window, arrays
        )

    @classmethod
    def from_bytes(cls, names: Sequence[str | None], data: bytes) -> "SuffixAutomaton":
        """Deserialize an automaton from the output of ``to_bytes``."""
        bigram_filter, shortest_window, *arrays = np.load(io.BytesIO(data)).values()
        return cls(names, bigram_filter, shortest_window, arrays)

    def to_bytes(self) -> bytes:
        """Serialize everything except ``names``, without compression."""
        buffer = io.BytesIO()
        np.savez(buffer, self._known_pairs, self._shortest_window, *self._arrays)
        return buffer.getvalue()

    def matches(self, words: Words) -> Iterator[Match]:
        """Yield the benchmark matches in a batch of texts. A text may have multiple matches."""
        for start, stop in self._possible_stretches(words):
            text_idx = int(np.searchsorted(words.offsets, start, "right")) - 1
            match = self._stream(
                text_idx,
                words.fingerprints[start:stop].tolist(),
                start - int(words.offsets[text_idx]),
            )
            if match.positions:
                yield match

    def _possible_stretches(self, words: Words) -> Iterator[tuple[int, int]]:
        """Split texts at unknown bigrams, which no match can cross, and return the spans long enough to match."""
        mask = len(self._known_pairs) - 1
        continues_span = np.zeros(len(words.fingerprints) + 1, bool)
        continues_span[1:-1] = self._known_pairs[
            _hash_bigrams(words.fingerprints) & mask
        ]
        continues_span[words.offsets] = False
        boundaries = np.flatnonzero(~continues_span)
        min_lengths = np.minimum.reduceat(
            self._shortest_window[words.fingerprints & mask], boundaries[:-1]
        )
        is_candidate = np.diff(boundaries) >= min_lengths
        return zip(
            boundaries[:-1][is_candidate].tolist(),
            boundaries[1:][is_candidate].tolist(),
        )

    def _stream(self, text_idx: int, words: list[int], first_position: int) -> Match:
        """Run the automaton over a span, tracking the length of the longest match ending at each word."""
        (
            edge_offsets,
            labels,
            targets,
            links,
            lengths,
            nearest_marked,
            mark_offsets,
            windows,
            items,
        ) = map(memoryview, self._arrays)
        state = _ROOT
        match_length = 0
        positions = set()
        mark_ranges = set()
        for end, word in enumerate(words, first_position + 1):
            while True:
                edge = bisect_left(
                    labels, word, edge_offsets[state], edge_offsets[state + 1]
                )
                if edge < edge_offsets[state + 1] and labels[edge] == word:
                    state = targets[edge]
                    match_length = match_length + 1
                    break
                if state == _ROOT:
                    break
                state = links[state]
                match_length = lengths[state]
            marked_state = nearest_marked[state]
            while marked_state != _ROOT:
                stop = bisect_right(
                    windows,
                    match_length,
                    mark_offsets[marked_state],
                    mark_offsets[marked_state + 1],
                )
                if stop > mark_offsets[marked_state]:
                    positions.update(range(end - windows[stop - 1], end))
                    mark_ranges.add((mark_offsets[marked_state], stop))
                marked_state = nearest_marked[links[marked_state]]
        return Match(
            text_idx,
            positions,
            {
                self.names[item]
                for start, stop in mark_ranges
                for item in items[start:stop]
            },
        )


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    return (words[:-1] >> 32) ^ words[1:]


def _build_automaton(
    items: Sequence[BenchmarkItem],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Build edges, suffix links and state lengths online (Blumer et al., 1985), restarting at the root per item."""
    edges, links, lengths = [{}], [-1], [0]

    def add_state(transitions: dict[int, int], link: int, length: int) -> int:
        edges.append(transitions)
        links.append(link)
        lengths.append(length)
        return len(edges) - 1

    def get_or_clone_target(state: int, word: int) -> int:
        """Return the transition's target state, cloning it if longer sequences also reach it."""
        target = edges[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        links[target] = clone = add_state(
            dict(edges[target]), links[target], lengths[state] + 1
        )
        while state >= 0 and edges[state].get(word) == target:
            edges[state][word] = clone
            state = links[state]
        return clone

    for item in items:
        last = _ROOT
        for word in item.words:
            if word in edges[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state({}, _ROOT, lengths[last] + 1)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_target(state, word)
    return edges, links, lengths


def _mark_window_states(
    items: Sequence[BenchmarkItem],
    edges: list[dict[int, int]],
    links: list[int],
    lengths: list[int],
) -> dict[int, set[tuple[int, int]]]:
    """Map each state that represents a full window to its (window size, item index) pairs."""
    marks = defaultdict(set)
    for item_idx, item in enumerate(items):
        state = _ROOT
        for n_read, word in enumerate(item.words, 1):
            state = edges[state][word]
            while lengths[links[state]] >= item.window:
                state = links[state]
            if n_read >= item.window:
                marks[state].add((item.window, item_idx))
    return marks
