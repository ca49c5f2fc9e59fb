"""Reading post times such as ``Sat Apr 08 14:05:09 PDT 2023``, with a zone name or an offset in the place of ``PDT``.

The instant is worked out by arithmetic on the text, so it depends neither on the session's time zone nor on its
parser policy, and unreadable text gives null instead of an error.
"""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_add,
    date_from_unix_date,
    date_sub,
    find_in_set,
    floor,
    from_json,
    lit,
    lower,
    pmod,
    replace,
    rtrim,
    substring,
    substring_index,
    timestamp_seconds,
    try_element_at,
    unix_date,
    unix_seconds,
    when,
)

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
# Time zone abbreviations by UTC offset in hours, fixed year-round. Abbreviations used in the contiguous United States
# resolve to the US zone; other ambiguous abbreviations, such as IST and BST, are excluded.
TIMEZONES_BY_OFFSET = {
    -10: "hst",
    -9: "akst",
    -8: "pst akdt",
    -7: "pdt mst",
    -6: "mdt cst",
    -5: "cdt est",
    -4: "edt",
    -3.5: "nst",
    -3: "adt art brt",
    -2.5: "ndt",
    0: "utc gmt wet",
    1: "cet wat west",
    2: "cat cest eet sast",
    3: "eat eest msk trt",
    3.5: "irst",
    5: "pkt",
    5.75: "npt",
    7: "ict wib",
    8: "awst hkt myt pht sgt wita",
    9: "jst kst",
    9.5: "acst",
    10: "aest",
    10.5: "acdt",
    11: "aedt",
    12: "nzst",
    13: "nzdt",
}

_HOUR_PATTERN = r"(?:[01]\d|2[0-3])"
_TIMESTAMP_PATTERN = (
    rf"(?i)\A(?:{'|'.join(WEEKDAYS)}) (?:{'|'.join(MONTHS)}) \d\d? {_HOUR_PATTERN}:[0-5]\d:[0-5]\d "
    rf"(?:[a-z]{{3,4}}|(?:gmt|utc)?[+-]{_HOUR_PATTERN}:?[0-5]\d) (?!0000)\d{{4}}\z"
)
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR
_TIMEZONE_OFFSETS_JSON = json.dumps(
    {
        name: int(hours * _SECONDS_PER_HOUR)
        for hours, names in TIMEZONES_BY_OFFSET.items()
        for name in names.split()
    }
)


def parse_post_timestamp(date_text: Column) -> Column:
    """Parse a post timestamp, returning null for an unrecognized format, unknown time zone or invalid date.

    UTC offsets use formats such as ``GMT+05:30`` or ``-0330``.
    """
    month = find_in_set(lower(substring(date_text, 5, 3)), lit(",".join(MONTHS))).cast(
        "string"
    )
    year = substring(date_text, -4, 4)
    day = rtrim(substring(date_text, 9, 2))
    date = concat_ws("-", year, month, day).try_cast("date")
    datetime_prefix = substring_index(date_text, " ", 4)
    seconds_of_day = (
        _parse_two_digits(datetime_prefix, -8) * _SECONDS_PER_HOUR
        + _parse_two_digits(datetime_prefix, -5) * 60
        + _parse_two_digits(datetime_prefix, -2)
    )
    zone = substring_index(substring_index(date_text, " ", -2), " ", 1)
    epoch_seconds = (
        unix_date(date).cast("long") * _SECONDS_PER_DAY
        + seconds_of_day
        - _utc_offset_seconds(zone)
    )
    return timestamp_seconds(when(date_text.rlike(_TIMESTAMP_PATTERN), epoch_seconds))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR), lit(24)).cast("int")


def post_day(date_text: Column) -> Column:
    """Return a post's UTC date, or null if its timestamp cannot be parsed."""
    return utc_day(parse_post_timestamp(date_text))


def date_bounds(day: Column, half_width: int) -> tuple[Column, Column]:
    """Return the inclusive start and end dates of a window extending ``half_width`` days before and after ``day``."""
    return date_sub(day, half_width), date_add(day, half_width)


def _parse_two_digits(text: Column, start: int) -> Column:
    return substring(text, start, 2).try_cast("int")


def _utc_offset_seconds(zone: Column) -> Column:
    named_zone_offset = try_element_at(
        from_json(lit(_TIMEZONE_OFFSETS_JSON), "map<string, int>"), lower(zone)
    )
    offset_text = replace(zone, lit(":"))
    abs_offset = (
        _parse_two_digits(offset_text, -4) * _SECONDS_PER_HOUR
        + _parse_two_digits(offset_text, -2) * 60
    )
    return coalesce(
        named_zone_offset, when(zone.contains("-"), -1).otherwise(1) * abs_offset
    )
