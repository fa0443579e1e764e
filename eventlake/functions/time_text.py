"""Timestamp and date parsing and formatting. Unparseable strings return null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_extract,
    replace,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
    when,
)

# These patterns validate only the format. The subsequent cast rejects invalid calendar dates.
_YEAR = r"(?!0000)[0-9]{4}"
_DATE = rf"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ZONE = r"Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00)"

_EVENT_TIME = rf"\A{_DATE}T{_TIME}\z"
_ISO_TIME = rf"\A({_DATE}[T ]{_TIME})(?:\.[0-9]{{1,9}})?({_ZONE})?\z"
_EPOCH_SECONDS = r"\A[0-9]{10}\z"
_LENIENT_DATE = rf"\A{_YEAR}-[0-9]{{1,2}}-[0-9]{{1,2}}\z"

# A TIMESTAMP_NTZ epoch keeps the arithmetic independent of the session time zone.
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def format_event_time(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-ddTHH:mm:ss`` in UTC, truncating fractional seconds."""
    timestamp_ntz = timestamp_add("SECOND", unix_seconds(timestamp), expr(_EPOCH))
    return replace(timestamp_ntz.cast("string"), lit(" "), lit("T"))


def parse_event_time(text: Column) -> Column:
    """Parse the exact format ``yyyy-MM-ddTHH:mm:ss`` as a UTC timestamp."""
    timestamp_ntz = when(text.rlike(_EVENT_TIME), text.try_cast("timestamp_ntz"))
    return timestamp_seconds((timestamp_ntz - expr(_EPOCH)).cast("long"))


def parse_iso_time(text: Column) -> Column:
    """Parse the ISO 8601 variants clients send: T or space separator, optional fraction and offset.

    Fractional seconds are truncated, and timestamps without an offset are treated as UTC.
    """
    local_datetime = regexp_extract(text, _ISO_TIME, 1)
    utc_offset = regexp_extract(text, _ISO_TIME, 2)
    with_offset = concat(
        local_datetime, when(utc_offset == "", "Z").otherwise(utc_offset)
    )
    return when(local_datetime != "", with_offset.try_cast("timestamp"))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse a string of exactly ten digits as Unix epoch seconds."""
    return timestamp_seconds(when(text.rlike(_EPOCH_SECONDS), text.try_cast("long")))


def parse_lenient_date(text: Column) -> Column:
    """Parse a ``yyyy-M-d`` date, with optional zero padding of the month and day."""
    return when(text.rlike(_LENIENT_DATE), text.try_cast("date"))
