"""Column-level helpers: all built on Spark SQL expressions, none in Python."""

from feedline.functions.columns import (
    JSON_TIME_FORMAT,
    clock_column,
    decode_utf8,
    floor_hour,
    is_blank,
    lower_case,
    row_to_json,
    strip_spaces,
    upper_case,
    utc_day,
)

__all__ = [
    "JSON_TIME_FORMAT",
    "clock_column",
    "decode_utf8",
    "floor_hour",
    "is_blank",
    "lower_case",
    "row_to_json",
    "strip_spaces",
    "upper_case",
    "utc_day",
]
