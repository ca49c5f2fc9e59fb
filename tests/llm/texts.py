"""Synthetic texts, a reference tokenizer and DataFrame helpers for the corpus tests."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from moodtide.sources.tables import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "  Two\u00a0words  ",
    "Ünïcode İstanbul ΣΑΣ 天気 😀 \U0001fae0",
    "nul\0byte \0 \0\0 \x1c\x85",
    "12345 !!!",
    "x" * 5000,
    "la " * 3000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text: str | None, token_pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Tokenize the text, lowercasing ASCII letters only."""
    return re.findall(token_pattern, (text or "").translate(_ASCII_LOWER))


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ba de ki lo mu ne po ra su ti"
) -> str:
    """Generate ``n_words`` random words, each with one to three of the given syllables."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return literal_table(spark, enumerate(texts), "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns set to their own names, including names likely to collide with operators' internal columns."""
    return df.withColumns(
        {name: lit(name) for name in ("count", "key", "rank", "odd.name", *names)}
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])
