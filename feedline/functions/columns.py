"""Scalar column functions shared by the feed operators.

Everything here returns a :class:`pyspark.sql.Column` made of built-in
expressions, so it stays inside whole-stage codegen and needs no Python
worker.  Time handling never depends on the session time zone: JSON times
are read and written in UTC and hours are cut on the epoch.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Times inside JSON payloads: UTC, cut to milliseconds.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: str | Column) -> Column:
    """Bytes to text as UTF-8; invalid byte sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(_col(c).cast("string"))


def is_blank(c: str | Column) -> Column:
    """True for NULL text or text made only of white space."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\s*$")


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs, newlines and no-break spaces stay."""
    return F.trim(_col(c), F.lit(" "))


def upper_case(c: str | Column) -> Column:
    """Unicode upper-casing without locale rules."""
    return F.upper(_col(c))


def lower_case(c: str | Column) -> Column:
    """Unicode lower-casing without locale rules."""
    return F.lower(_col(c))


# Default to_json options of payloads.
JSON_WRITE_OPTIONS = {"timestampFormat": JSON_TIME_FORMAT, "timeZone": "UTC", "ignoreNullFields": "true"}


def row_to_json(*cols: str | Column, options: dict[str, str] | None = None) -> Column:
    """One JSON object per row: members in column order, NULL members omitted,
    times as UTC ISO-8601 text cut to milliseconds.  ``options`` override the
    ``to_json`` defaults (for instance another ``timestampFormat``)."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), {**JSON_WRITE_OPTIONS, **(options or {})})


def floor_hour(c: str | Column) -> Column:
    """Cut a timestamp to the start of its UTC hour, whatever the session zone."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def utc_day(c: str | Column) -> Column:
    """Days since 1970-01-01 in UTC, whatever the session zone."""
    return F.floor(F.unix_seconds(_col(c)) / 86_400).cast("int")


def clock_column(clock: datetime | str | None) -> Column:
    """The ingest clock as a timestamp column.

    ``None`` means the query's own start time (``current_timestamp()``, one
    value per query or micro-batch).  A datetime or ISO-8601 text fixes one
    instant for the whole run; naive values are taken as UTC.
    """
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, str):
        clock = datetime.fromisoformat(clock.replace("Z", "+00:00"))
    if clock.tzinfo is None:
        clock = clock.replace(tzinfo=timezone.utc)
    delta = clock - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))
