"""Filters for timely messages, whose event time is within an hour of their send time.

Live tables do not use watermarks. A watermark follows the maximum event time in the stream, so one
producer with its clock set to 2036 would make Spark drop all other producers' messages as late.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from eventlake.functions.clock import HOUR, plus_seconds
from eventlake.operators.codec import DECODED_MESSAGES_SQL, decode_messages

TIMELY_SECONDS = HOUR


def is_timely() -> Column:
    """Return whether ``event_ts`` is within an hour of ``sent_at``. The result is never null."""
    earliest, latest = (
        plus_seconds("sent_at", n) for n in (-TIMELY_SECONDS, TIMELY_SECONDS)
    )
    return coalesce(col("event_ts").between(earliest, latest), lit(False))


def timely_events(messages: DataFrame) -> DataFrame:
    """Decode the messages and keep the timely ones."""
    return decode_messages(messages).filter(is_timely())


TIMELY_EVENTS_SQL = f"""
SELECT * FROM ({DECODED_MESSAGES_SQL})
WHERE event_ts BETWEEN sent_at - INTERVAL 1 HOUR AND sent_at + INTERVAL 1 HOUR
"""
