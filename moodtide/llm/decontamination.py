"""Detect and remove benchmark contamination in training texts using suffix automata built from the test items.

Items and texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
Matching therefore ignores ASCII case, punctuation and whitespace, and words in any script stay intact.

Tasks build the automata from shards of the items. The automata are sent to the executors, so the corpus is never
shuffled. If their total size exceeds the session's broadcast limit, the corpus is scanned in multiple passes, which
gives the same result.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    regexp_count,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from moodtide.llm.batches import (
    iter_chunk_slices,
    apply_kernel,
    map_rows,
    sanitize_utf8,
)
from moodtide.llm.scratch import materialize, temporary_name
from moodtide.llm.suffix_automaton import BenchmarkItem, SuffixAutomaton
from moodtide.llm.words import ALNUM_OR_NON_ASCII, Words
from moodtide.scaling.joins import get_broadcast_limit
from moodtide.scaling.workspace import truncate_lineage
from moodtide.session import settings

# Start a new automaton after this many item words to bound memory use during construction.
_AUTOMATON_WORDS = 125_000
# Target shard size as a fraction of that limit, so that most shards produce a single automaton.
_SHARE_FILL = 0.8
_WORD = r"[A-Za-z0-9\x{80}-\x{10FFFF}]+"
_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


@dataclass(frozen=True)
class Benchmark:
    """Test ``items`` (``item_id``, ``text``) and the thresholds at which word overlap counts as contamination.

    A matching word sequence counts if it reaches the window size: ``min_words`` words or ``min_item_share`` of the
    item, whichever is smaller. Items without words never match. Rows with the same id are treated as one item with
    multiple texts. Items with a null id are matched but omitted from ``item_ids``.
    """

    items: DataFrame
    min_words: int = 10
    min_item_share: float = 1.0

    def find_in(self, df: DataFrame) -> DataFrame:
        """Add ``n_words``, ``hit_words`` (sorted positions of matched words) and ``item_ids`` (sorted matched ids).

        Positions are zero-based and ids are strings. Texts are never truncated, and null or empty texts have no
        words. All rows are kept, including duplicates, and empty input produces empty output. Existing columns are
        preserved unless an output column has the same name.
        """
        hits_col = temporary_name("found")
        fields = {
            name: col(hits_col)[name] for name in ("n_words", "hit_words", "item_ids")
        }
        return (
            self._with_hits(df, hits_col, self._passes())
            .withColumns(fields)
            .drop(hits_col)
        )

    def remove_from(self, df: DataFrame, max_coverage: float = 0.5) -> DataFrame:
        """Replace each contaminated span of ``text`` with a newline and drop heavily contaminated rows.

        A row is dropped if the fraction of words removed exceeds ``max_coverage``. Overlapping windows are merged,
        and removal repeats until no matches remain. Uncontaminated texts, including null and empty ones, and all
        other columns are unchanged. Duplicate rows are processed identically.
        """
        passes = self._passes()
        result_col = temporary_name("cut")
        if len(passes) == 1:
            schema = "remainder string, n_cut long, n_left long"
            df = df.withColumn(
                result_col,
                apply_kernel(
                    sanitize_utf8(),
                    partial(_remove_contamination, self._load(passes[0])),
                    schema,
                ),
            )
        else:
            df = self._cut_in_passes(df, result_col, passes)
        clean_text, n_removed, n_remaining = (
            col(result_col)[name] for name in ("remainder", "n_cut", "n_left")
        )
        filtered_df = df.filter(n_removed <= max_coverage * (n_removed + n_remaining))
        return filtered_df.withColumn("text", coalesce(clean_text, "text")).drop(
            result_col
        )

    @cached_property
    def automata(self) -> DataFrame:
        """Materialized table with one row per automaton: ``share`` (shard id), ``names``, ``data`` and ``n_bytes``."""
        df = self.items.select(
            col("item_id").cast("string").alias("name"), sanitize_utf8().alias("text")
        ).distinct()
        n_words = df.agg(F.sum(regexp_count("text", lit(_WORD)))).first()[0] or 1
        n_shards = math.ceil(n_words / (_SHARE_FILL * _AUTOMATON_WORDS))
        normalize = partial(_normalize_items, self.min_words, self.min_item_share)
        parts_df = df.mapInArrow(
            normalize, "name string, words array<long>, window long"
        )
        parts_df = parts_df.withColumn(
            "share", pmod(xxhash64("name", "words"), lit(n_shards)).cast("int")
        )
        sharded_df = parts_df.repartitionById(n_shards, "share").sortWithinPartitions(
            "share"
        )
        automata_df = map_rows(
            sharded_df, _build_automata, "share int, names array<string>, data binary"
        )
        n_bytes = octet_length("data") + octet_length(concat_ws("", "names"))
        with settings(
            self.items.sparkSession, {"spark.sql.files.maxRecordsPerFile": "1"}
        ):
            return materialize(automata_df.withColumn("n_bytes", n_bytes), "automata")

    def _passes(self) -> list[list[int]]:
        """Group shard ids into passes that fit the broadcast limit.

        An oversized shard gets its own pass. At least one pass is always returned.
        """
        limit = get_broadcast_limit(self.items.sparkSession)
        passes, remaining_bytes = [[]], limit
        for shard_id, n_bytes in sorted(
            self.automata.groupBy("share").sum("n_bytes").collect()
        ):
            if passes[-1] and n_bytes > remaining_bytes:
                passes.append([])
                remaining_bytes = limit
            passes[-1].append(shard_id)
            remaining_bytes -= n_bytes
        return passes

    def _load(self, shard_ids: list[int]) -> list[SuffixAutomaton]:
        automata_df = self.automata.filter(col("share").isin(shard_ids)).select(
            "names", "data"
        )
        return [SuffixAutomaton.from_bytes(*row) for row in automata_df.collect()]

    def _with_hits(
        self, df: DataFrame, hits_col: str, passes: list[list[int]], text: str = "text"
    ) -> DataFrame:
        """Add a struct column merging the hits from all passes. Only one pass's automata are in memory at a time."""
        pass_col = temporary_name("new")
        for pass_index, shard_ids in enumerate(passes):
            df = truncate_lineage(df) if pass_index else df
            df = df.withColumn(
                pass_col,
                apply_kernel(
                    sanitize_utf8(text),
                    partial(_find_contamination, self._load(shard_ids)),
                    _HITS_SCHEMA,
                ),
            )
            hits = col(pass_col)
            for name in ("hit_words", "item_ids") if pass_index else ():
                hits = hits.withField(
                    name,
                    sort_array(array_union(col(hits_col)[name], col(pass_col)[name])),
                )
            df = df.withColumn(hits_col, hits).drop(pass_col)
        return df

    def _cut_in_passes(
        self, df: DataFrame, result_col: str, passes: list[list[int]]
    ) -> DataFrame:
        """Add a struct column equivalent to the ``_remove_contamination`` output, using multiple passes.

        Words are removed only after all passes finish, and only modified texts are rescanned.
        """
        hits_col, clean_col, count_col = map(temporary_name, ("found", "left", "n_cut"))
        hit_words = col(hits_col)["hit_words"]
        result = struct(
            when(col(count_col) > 0, col(clean_col)).alias("remainder"),
            col(count_col).alias("n_cut"),
            col(hits_col)["n_words"].alias("n_left"),
        )
        df = df.withColumns({clean_col: lit(""), count_col: lit(0)})
        text_col = "text"
        clean_dfs = []
        while True:
            df = truncate_lineage(self._with_hits(df, hits_col, passes, text_col))
            clean_dfs.append(df.filter(size(hit_words) == 0))
            df = df.filter(size(hit_words) > 0)
            if df.isEmpty():
                return (
                    reduce(DataFrame.union, clean_dfs)
                    .withColumn(result_col, result)
                    .drop(hits_col, clean_col, count_col)
                )
            clean_text = arrow_udf(_strip_matched_words, "string")(
                sanitize_utf8(text_col), hit_words
            )
            df = df.withColumns(
                {clean_col: clean_text, count_col: col(count_col) + size(hit_words)}
            )
            text_col = clean_col


def _normalize_items(
    min_words: int, min_share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert items to word fingerprints and window sizes, skipping items without words.

    Very long items are split into overlapping parts so that every window is preserved.
    """
    schema = pa.schema(
        {"name": pa.string(), "words": pa.list_(pa.int64()), "window": pa.int64()}
    )
    for batch in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        words = Words.split(batch["text"], ALNUM_OR_NON_ASCII)
        parts = []
        for item_id, item_words in zip(
            batch["name"].to_pylist(), np.split(words.fingerprints, words.offsets[1:-1])
        ):
            window_size = max(min(min_words, math.ceil(min_share * len(item_words))), 1)
            for start in range(0, len(item_words) - window_size + 1, _AUTOMATON_WORDS):
                stop = start + _AUTOMATON_WORDS + window_size - 1
                parts.append(
                    {
                        "name": item_id,
                        "words": item_words[start:stop],
                        "window": window_size,
                    }
                )
        yield pa.RecordBatch.from_pylist(parts, schema)


def _build_automata(parts: Iterator[dict]) -> Iterator[tuple]:
    for shard_id, shard_parts in groupby(parts, itemgetter("share")):
        items = (
            BenchmarkItem(part["name"], part["words"].tolist(), part["window"])
            for part in shard_parts
        )
        for automaton in map(SuffixAutomaton.build, _batch_items(items)):
            yield shard_id, automaton.names, automaton.to_bytes()


def _batch_items(items: Iterable[BenchmarkItem]) -> Iterator[list[BenchmarkItem]]:
    batch, n_words = [], 0
    for item in items:
        batch.append(item)
        n_words += len(item.words)
        if n_words >= _AUTOMATON_WORDS:
            yield batch
            batch, n_words = [], 0
    if batch:
        yield batch


def _collect_matches(
    automata: Sequence[SuffixAutomaton], words: Words
) -> tuple[dict[int, set], dict[int, set]]:
    positions = defaultdict(set)
    item_ids = defaultdict(set)
    for automaton in automata:
        for match in automaton.matches(words):
            positions[match.text] |= match.positions
            item_ids[match.text] |= match.names - {None}
    return positions, item_ids


def _find_contamination(automata: Sequence[SuffixAutomaton], texts: pa.Array) -> dict:
    words = Words.split(texts, ALNUM_OR_NON_ASCII)
    positions, item_ids = _collect_matches(automata, words)
    return {
        "n_words": words.counts,
        "hit_words": [sorted(positions[row]) for row in range(len(texts))],
        "item_ids": [sorted(item_ids[row]) for row in range(len(texts))],
    }


def _remove_contamination(automata: Sequence[SuffixAutomaton], texts: pa.Array) -> dict:
    """Return each cleaned text (null if uncontaminated) with its removed and remaining word counts."""
    words = Words.split(texts, ALNUM_OR_NON_ASCII)
    n_words = words.counts
    n_removed = np.zeros(len(texts), np.int64)
    clean_texts = [None] * len(texts)
    source_rows = range(len(texts))
    while positions := _collect_matches(automata, words)[0]:
        for i, hit_words in positions.items():
            n_removed[source_rows[i]] += len(hit_words)
            clean_texts[source_rows[i]] = _remove_words(
                texts[i].as_py(), partial(words.byte_range, i), hit_words
            )
        source_rows = [source_rows[i] for i in positions]
        texts = pa.array([clean_texts[row] for row in source_rows])
        words = Words.split(texts, ALNUM_OR_NON_ASCII)
    return {"remainder": clean_texts, "n_cut": n_removed, "n_left": n_words - n_removed}


def _strip_matched_words(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
    words = Words.split(texts, ALNUM_OR_NON_ASCII)
    matches = enumerate(zip(texts.to_pylist(), hit_words.to_pylist()))
    return pa.array(
        [
            _remove_words(text, partial(words.byte_range, row), set(hits))
            for row, (text, hits) in matches
        ]
    )


def _remove_words(
    text: str, byte_range: Callable[[int, int], tuple[int, int]], positions: set[int]
) -> str:
    data = text.encode()
    span_starts = sorted(
        position for position in positions if position - 1 not in positions
    )
    span_ends = sorted(
        position for position in positions if position + 1 not in positions
    )
    bounds = [
        0,
        *(
            offset
            for span in zip(span_starts, span_ends)
            for offset in byte_range(*span)
        ),
        len(data),
    ]
    return b"\n".join(data[start:stop] for start, stop in batched(bounds, 2)).decode()
