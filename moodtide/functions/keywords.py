"""Match short keyword lists against text in the JVM. For keyword tables, see ``operators.matching``."""

import re
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit, lower, when

from moodtide.functions.lexicon import CONTENT_TYPE_RULES, SENTIMENT_RULES, KeywordRules
from moodtide.functions.text import ALPHANUMERIC, ALPHANUMERIC_LOOKBEHIND

_GUARD_WIDTH = 3


def contains_any(
    text: Column, keywords: Iterable[str | None], whole_words: bool = False
) -> Column:
    """Return whether the text contains any keyword, using case-insensitive literal matching.

    Keywords match as substrings by default. With ``whole_words``, a match must not be adjacent to a letter or digit.
    Null text and null or empty keywords never match.
    """
    normalized_keywords = sorted({keyword.lower() for keyword in keywords if keyword})
    if not normalized_keywords:
        return lit(False)
    return text.isNotNull() & lower(text).rlike(
        _build_keyword_pattern(normalized_keywords, whole_words)
    )


def matching_keywords(
    text: Column, keywords: Iterable[str | None], whole_words: bool = False
) -> Column:
    """Return the distinct keywords found in the text, preserving their case and order in ``keywords``."""
    matches = [
        when(contains_any(text, [keyword], whole_words), keyword)
        for keyword in dict.fromkeys(keywords)
    ]
    return array_compact(array(*matches).cast("array<string>"))


def apply_keyword_rules(
    text: Column, rules: KeywordRules, whole_words: bool = False
) -> Column:
    """Return the first label with a matching keyword, falling back to the default. The result is never null."""
    matches = [
        when(contains_any(text, keywords, whole_words), label)
        for label, keywords in rules.keywords.items()
    ]
    return coalesce(*matches, lit(rules.default))


def classify_sentiment(text: Column, whole_words: bool = False) -> Column:
    """Classify text as Positive, Negative or Neutral using the default keyword rules."""
    return apply_keyword_rules(text, SENTIMENT_RULES, whole_words)


def classify_content_type(text: Column, whole_words: bool = False) -> Column:
    """Classify text as Informational, Promotional, Personal, Humor or General using the default keyword rules."""
    return apply_keyword_rules(text, CONTENT_TYPE_RULES, whole_words)


def _build_keyword_pattern(keywords: Sequence[str], whole_words: bool) -> str:
    """Build a regex that matches any of the sorted keywords.

    With a plain alternation, Java tries every keyword at every position. This pattern first matches a prefix guard
    of characters that can start a keyword, which quickly rejects most positions. A lookbehind then returns to the
    start of the prefix and tries the alternatives, grouped by first character. This is about four times as fast.
    """
    guard_width = min(_GUARD_WIDTH, *map(len, keywords))
    guard = "".join(
        f"[{''.join(sorted({re.escape(word[index]) for word in keywords}))}]"
        for index in range(guard_width)
    )
    alternatives = "|".join(
        f"{re.escape(first_char)}(?:{'|'.join(re.escape(word[1:]) for word in group)})"
        for first_char, group in groupby(keywords, key=lambda word: word[0])
    )
    left_boundary, right_boundary = (
        (f"(?<![{ALPHANUMERIC_LOOKBEHIND}])", f"(?![{ALPHANUMERIC}])")
        if whole_words
        else ("", "")
    )
    return f"(?s){guard}(?<={left_boundary}(?=(?:{alternatives}){right_boundary}){'.' * guard_width})"
