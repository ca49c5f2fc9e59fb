"""Column names and types for the tables shared between jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POST_COLUMNS = (
    "post_id",
    "target",
    "date_text",
    "flag",
    "user_name",
    "text",
    "filtered_text",
)
FEED_COLUMNS = ("delivery_id", "received_at", *POST_COLUMNS)
REQUEST_COLUMNS = ("request_id", "submitted_at", "text")

# The supplier's CSV header, and the mapping from supplier to canonical column names where they differ.
SUPPLIER_HEADER = ("target", "id", "date", "flag", "user", "text", "filtered_text")
SUPPLIER_COLUMN_MAPPING = {"id": "post_id", "date": "date_text", "user": "user_name"}

_COLUMN_TYPES = {
    "post_id": LongType(),
    "sample_id": LongType(),
    "delivery_id": LongType(),
    "request_id": LongType(),
    "target": IntegerType(),
    "received_at": TimestampType(),
    "submitted_at": TimestampType(),
}


def build_schema(columns: Iterable[str]) -> StructType:
    """Build a schema from canonical or supplier column names. Columns with no declared type default to string."""
    return StructType(
        [
            StructField(
                name,
                _COLUMN_TYPES.get(
                    SUPPLIER_COLUMN_MAPPING.get(name, name), StringType()
                ),
            )
            for name in columns
        ]
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` listing all missing columns. Names are case-sensitive."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Missing required column(s): {', '.join(missing)}")
    return df
