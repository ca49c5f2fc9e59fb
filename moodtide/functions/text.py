"""Clean and tokenize post text, and extract words, terms, hashtags and mentions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    trim,
    when,
)

# Character class contents for Unicode letters and digits. Two entries look redundant but are intentional: "a-z" skips
# the Unicode category lookup for the most common characters, and the supplementary character (above U+FFFF) makes
# Java step back by code points instead of UTF-16 code units when the class is used in a lookbehind.
ALPHANUMERIC = "a-z\\p{L}\\p{N}"
ALPHANUMERIC_LOOKBEHIND = ALPHANUMERIC + "\U00010400"

_NON_WHITESPACE = r"\P{IsWhite_Space}"
_URL_PATTERN = rf"(?:https?://|www\.){_NON_WHITESPACE}*+"
_USERNAME_CHARACTER = "[A-Za-z0-9_]"
_IN_WORD = f"[{ALPHANUMERIC}']"
_NOT_IN_WORD = f"[^{ALPHANUMERIC}']"
# Matches separators between words, including mentions. Skips single spaces, the common case, which need no replacement.
_SEPARATOR_PATTERN = f"{_NOT_IN_WORD}(?<! (?={_IN_WORD}))(?:(?<=@){_USERNAME_CHARACTER}++|{_NOT_IN_WORD})*+"
_CLITIC_PATTERN = f"(?:n't|'(?:s|m|d|re|ve|ll))(?![{ALPHANUMERIC}])"
# In priority order: URL, mention, clitic (contraction suffix), word up to any clitic, other non-whitespace character.
_SENTENCE_TOKEN_PATTERN = (
    f"{_URL_PATTERN}|@{_USERNAME_CHARACTER}++|(?<=[{ALPHANUMERIC_LOOKBEHIND}]){_CLITIC_PATTERN}"
    f"|[a-z]+(?={_CLITIC_PATTERN})|[{ALPHANUMERIC}]++|{_NON_WHITESPACE}"
)

# (suffix pattern, replacement) pairs, in priority order.
_SUFFIX_RULES = (("ies", "y"), ("sses", "ss"), ("(?<!s)s", ""), ("ing", ""), ("ed", ""))
_MIN_STEM_LENGTH = 3


def has_text(text: Column) -> Column:
    """Return whether the text contains a character other than Unicode whitespace. Null input returns false."""
    return coalesce(text.rlike(_NON_WHITESPACE), lit(False))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only Unicode whitespace. Null input returns false."""
    return text.isNotNull() & ~has_text(text)


def clean_text(text: Column) -> Column:
    """Lowercase text, remove URLs, mentions and punctuation other than apostrophes, and normalize whitespace."""
    without_urls = regexp_replace(lower(text), _URL_PATTERN, " ")
    return trim(regexp_replace(without_urls, _SEPARATOR_PATTERN, " "))


def tokens(text: Column) -> Column:
    """Tokenize text into lowercase words in order, treating every other non-whitespace character as its own token."""
    return _extract_all(lower(text), f"{_IN_WORD}++|{_NON_WHITESPACE}")


def sentence_tokens(text: Column) -> Column:
    """Lowercase and tokenize for tagging, keeping URLs and mentions intact and splitting "can't" into "ca", "n't"."""
    return _extract_all(
        replace(lower(text), lit("\N{RIGHT SINGLE QUOTATION MARK}"), lit("'")),
        _SENTENCE_TOKEN_PATTERN,
    )


def words(text: Column) -> Column:
    """Extract lowercase words (letters, digits and apostrophes) in order, keeping contractions intact."""
    return _extract_all(lower(text), f"{_IN_WORD}++")


def terms(text: Column) -> Column:
    """Extract lowercase alphanumeric terms in order. All term statistics use this tokenization."""
    return _extract_all(lower(text), f"[{ALPHANUMERIC}]++")


def hashtags(text: Column) -> Column:
    """Extract distinct lowercase hashtags without the '#' prefix, ignoring any '#' in the middle of a word."""
    pattern = f"#(?<![{ALPHANUMERIC_LOOKBEHIND}_]#)([{ALPHANUMERIC}_]++)"
    return array_distinct(_extract_all(lower(text), pattern, group=1))


def mentions(text: Column) -> Column:
    """Extract distinct lowercase usernames from @mentions."""
    usernames = _extract_all(text, f"@({_USERNAME_CHARACTER}++)", group=1)
    return array_distinct(transform(usernames, lambda username: lower(username)))


def strip_suffix(word: Column) -> Column:
    """Stem a word using the first matching suffix rule. Return null if no rule applies."""
    candidates = []
    for suffix, replacement in _SUFFIX_RULES:
        pattern = rf"(?s)\A(.{{{_MIN_STEM_LENGTH},}}){suffix}\z"
        candidates.append(
            when(word.rlike(pattern), regexp_replace(word, pattern, "$1" + replacement))
        )
    return coalesce(*candidates)


def _extract_all(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)
