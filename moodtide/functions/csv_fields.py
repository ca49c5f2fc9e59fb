"""Strict parsing and validation of individual CSV lines.

Spark's CSV reader silently repairs misplaced quotes and rows with missing fields. These expressions accept only
well-formed lines so that malformed ones can be quarantined. Possessive quantifiers prevent regex stack overflows on
long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    when,
)

# Ordered from narrowest to widest.
FIELD_TYPES = ("int", "bigint", "double", "string")

_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column, n_fields: int) -> Column:
    """Split a line into fields, preserving quotes. Return null unless it has exactly ``n_fields`` valid fields."""
    is_well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{n_fields - 1}}}\z"
    )
    return when(
        is_well_formed,
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1),
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Return null for an empty value."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_integer(value: Column, integer_type: str) -> Column:
    """Parse ASCII digits with an optional minus sign as ``integer_type``. Return null if invalid or out of range."""
    return when(value.rlike(_INTEGER_PATTERN), value.try_cast(integer_type))


def infer_type_index(value: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of the narrowest type that can hold the value, or null for null input."""
    return (
        when(parse_integer(value, "int").isNotNull(), FIELD_TYPES.index("int"))
        .when(parse_integer(value, "bigint").isNotNull(), FIELD_TYPES.index("bigint"))
        .when(value.rlike(_DECIMAL_PATTERN), FIELD_TYPES.index("double"))
        .when(value.isNotNull(), FIELD_TYPES.index("string"))
    )
