"""UTC time arithmetic.

Dates and hours in the lake are UTC. These expressions operate on Unix epoch time, so their
results do not depend on ``spark.sql.session.timeZone``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the epoch-based index of the ``seconds``-wide bucket containing ``timestamp``."""
    return floor(unix_seconds(timestamp) / seconds)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_seconds(time_bucket(timestamp, HOUR) * HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return pmod(time_bucket(timestamp, HOUR), lit(24)).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * DAY)


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, after truncating both to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def plus_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to ``timestamp``, unaffected by daylight saving time."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * 1_000_000
    )
