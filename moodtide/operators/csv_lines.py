"""Parse and audit incoming CSV files, represented as rows of ``file_name``, ``line_no`` and ``line``.

Each line is validated independently, so files of any size can be distributed across all tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    when,
)

from moodtide.functions import csv_fields
from moodtide.functions.arrays import prevent_inlining
from moodtide.functions.dates import post_day
from moodtide.sources.schemas import (
    POST_COLUMNS,
    SUPPLIER_HEADER,
    SUPPLIER_COLUMN_MAPPING,
)

OK = "ok"
MALFORMED = "malformed"
BAD_NUMBER = "bad_number"

_FIELD_NAMES = [SUPPLIER_COLUMN_MAPPING.get(name, name) for name in SUPPLIER_HEADER]
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file."""
    return lines.filter(~_is_header())


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's parse ``status`` and typed post columns, which are null unless the status is ``ok``."""
    values = {
        name: csv_fields.unquote(get("_fields", index))
        for index, name in enumerate(_FIELD_NAMES)
    }
    numeric_values = {
        "post_id": csv_fields.parse_integer(values["post_id"], "bigint"),
        "target": csv_fields.parse_integer(values["target"], "int"),
    }
    has_bad_number = numeric_values["post_id"].isNull() | (
        values["target"].isNotNull() & numeric_values["target"].isNull()
    )
    status = (
        when(col("_fields").isNull(), MALFORMED)
        .when(has_bad_number, BAD_NUMBER)
        .otherwise(OK)
    )
    typed_columns = {
        name: when(col("status") == OK, numeric_values.get(name, values[name]))
        for name in POST_COLUMNS
    }
    return (
        _with_fields(lines)
        .withColumn("status", status)
        .withColumns(typed_columns)
        .drop("_fields")
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Return each file's header validity, line counts by parse status and post date range."""
    header = ",".join(SUPPLIER_HEADER)
    header_ok = csv_fields.strip_carriage_return(col("line")).isin(
        header, _BYTE_ORDER_MARK + header
    )
    parsed_lines = parse_lines(lines).select(
        "file_name",
        (_is_header() & header_ok).alias("header_ok"),
        when(~_is_header(), col("status")).alias("status"),
        when(~_is_header(), col("date_text")).alias("date_text"),
    )
    return (
        parsed_lines.withColumn("day", post_day(col("date_text")))
        .groupBy("file_name")
        .agg(
            bool_or("header_ok").alias("header_ok"),
            count("status").alias("n_lines"),
            *[
                count_if(col("status") == status).alias(f"n_{status}")
                for status in (OK, MALFORMED, BAD_NUMBER)
            ],
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values per file and column, ignoring malformed lines."""
    fields = _with_fields(drop_headers(lines)).select(
        "file_name", posexplode("_fields").alias("place", "field")
    )
    type_index = csv_fields.infer_type_index(col("value"))
    inferred_type = coalesce(
        get(lit(list(csv_fields.FIELD_TYPES)), F.max(type_index)), lit("string")
    )
    return (
        fields.withColumn("value", csv_fields.unquote(col("field")))
        .groupBy("file_name", (col("place") + 1).alias("column_no"))
        .agg(inferred_type.alias("inferred_type"), count("value").alias("n_values"))
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    fields = csv_fields.split_fields(
        csv_fields.strip_carriage_return(col("line")), len(_FIELD_NAMES)
    )
    return lines.withColumn("_fields", prevent_inlining(fields))


def _is_header() -> Column:
    return col("line_no") == 1
