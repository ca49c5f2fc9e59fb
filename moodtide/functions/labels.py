"""Convert between sentiment labels and numeric codes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from moodtide.functions.lexicon import NEGATIVE, NEUTRAL, POSITIVE, SENTIMENTS

UNKNOWN = "Unknown"
# Each class is encoded as its index in this tuple, so the encoding is independent of the training data.
SENTIMENT_CLASSES = (*SENTIMENTS, UNKNOWN)
# Maps the source data's ``target`` codes to sentiment labels.
POLARITIES = {0: NEGATIVE, 2: NEUTRAL, 4: POSITIVE}


def encode_label(name: Column, classes: Sequence[str] = SENTIMENT_CLASSES) -> Column:
    """Encode a label as its index in ``classes`` by exact match. Unrecognized and null labels map to the last index."""
    return coalesce(
        _map_values(name, {label: code for code, label in enumerate(classes)}),
        lit(len(classes) - 1),
    )


def decode_label(code: Column) -> Column:
    """Return the sentiment label for a code, or ``Unknown`` if the code is unrecognized."""
    return coalesce(_map_values(code, dict(enumerate(SENTIMENTS))), lit(UNKNOWN))


def encode_binary_label(sentiment: Column) -> Column:
    """Encode Positive as 1 and all other values, including null, as 0."""
    return sentiment.eqNullSafe(POSITIVE).cast("int")


def polarity_to_sentiment(target: Column) -> Column:
    """Map a source polarity code to its sentiment label, or null if the code is invalid."""
    return _map_values(target, POLARITIES)


def _map_values(value: Column, mapping: Mapping) -> Column:
    return coalesce(*[when(value == old, new) for old, new in mapping.items()])
