"""Match text against a table of keyword groups, such as topics or rules."""

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    left,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from moodtide.scaling.joins import (
    ROW_ID,
    SkewAwareLookupJoin,
    fits_broadcast,
    prefilter_by_bitmap,
    with_row_id,
)

# A keyword's join key (its anchor) is its longest prefix with one of these lengths.
_ANCHOR_LENGTHS = (16, 8, 4, 2, 1)


class KeywordMatcher:
    """Case-insensitive literal substring matcher for a two-column table of groups and keywords.

    A table small enough to broadcast is compiled into an Aho-Corasick automaton, which scans each text once regardless
    of the number of keywords. A larger table is equi-joined to text positions using keyword prefixes as the join key.
    """

    def __init__(self, keywords: DataFrame):
        valid_keywords = keywords.toDF("group", "keyword").where(col("keyword") != "")
        self._table = valid_keywords.select("group", lower("keyword").alias("keyword"))
        self._result_type = ArrayType(self._table.schema["group"].dataType)
        self._automaton = None
        if fits_broadcast(self._table):
            self._automaton = keywords.sparkSession.sparkContext.broadcast(
                _build_automaton(self._table.collect())
            )

    def apply(self, df: DataFrame, text: Column, output_column: str) -> DataFrame:
        """Add a sorted array of the distinct groups with a keyword in the text. Null text yields an empty array."""
        if self._automaton is not None:
            return df.withColumn(output_column, self._scan(lower(text)))
        df_with_id = with_row_id(df)
        matches = (
            self._join(df_with_id, lower(text))
            .groupBy(ROW_ID)
            .agg(collect_set("group").alias("_groups"))
        )
        groups = coalesce(sort_array("_groups"), array().cast(self._result_type))
        return (
            df_with_id.join(matches, ROW_ID, "left")
            .withColumn(output_column, groups)
            .drop(ROW_ID, "_groups")
        )

    def _scan(self, text: Column) -> Column:
        broadcast_automaton = self._automaton
        arrow_type = to_arrow_type(self._result_type)

        @arrow_udf(self._result_type)
        def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array(
                    [
                        _find_matching_groups(value, broadcast_automaton.value)
                        for value in batch.to_pylist()
                    ],
                    arrow_type,
                )

        return scan_batches(text)

    def _join(self, df_with_id: DataFrame, text: Column) -> DataFrame:
        """Find keyword occurrences with a prefix join.

        Each position stores a snippet no longer than the longest keyword, which avoids copying the full text.
        """
        keyword = col("keyword")
        snippet = col("snippet")
        anchor_length = coalesce(
            *[when(F.length(keyword) >= length, length) for length in _ANCHOR_LENGTHS]
        )
        max_keyword_length, anchor_lengths = self._table.agg(
            F.max(F.length(keyword)), collect_set(anchor_length)
        ).first()
        snippets = regexp_extract_all(
            text, lit(f"(?s)(?=(.{{1,{max_keyword_length}}}))."), 1
        )
        anchors = array(*[substring(snippet, 1, length) for length in anchor_lengths])
        positions = df_with_id.select(ROW_ID, explode(snippets).alias("snippet"))
        positions = positions.withColumn("anchor", explode(anchors))
        keyword_lookup = self._table.distinct().withColumn(
            "anchor", left(keyword, anchor_length)
        )
        candidates = SkewAwareLookupJoin(
            prefilter_by_bitmap(positions, keyword_lookup, "anchor"), "anchor"
        ).join(keyword_lookup, is_small=False)
        return candidates.where(snippet.startswith(keyword))


def _build_automaton(pairs: list[tuple]) -> ahocorasick.Automaton:
    groups_by_keyword: dict[str, set] = {}
    for group, keyword in pairs:
        groups_by_keyword.setdefault(keyword, set()).add(group)
    automaton = ahocorasick.Automaton()
    for keyword, groups in groups_by_keyword.items():
        automaton.add_word(keyword, tuple(groups))
    automaton.make_automaton()
    return automaton


def _find_matching_groups(text: str | None, automaton: ahocorasick.Automaton) -> list:
    if not text or not automaton:
        return []
    return sorted({group for _, groups in automaton.iter(text) for group in groups})
