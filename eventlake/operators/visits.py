"""Sessionize each user's events into visits, using a 30-minute inactivity timeout.

Events in the same 30-minute bucket always belong to the same visit. Events are therefore
pre-aggregated to one interval per user and bucket, and only the intervals are sorted. That leaves
at most 48 rows per user and day, regardless of event volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from eventlake.functions.clock import MINUTE, plus_seconds, time_bucket

IDLE_SECONDS = 30 * MINUTE


def visit_slot() -> Column:
    """Return the 30-minute bucket of ``event_ts``, aliased as ``slot``."""
    return time_bucket("event_ts", IDLE_SECONDS).alias("slot")


def number_visits(intervals: DataFrame) -> DataFrame:
    """Add ``visit_no``, from 1 per user, to rows of ``user_id``, ``start_ts`` and ``end_ts``.

    Intervals that overlap or are at most ``IDLE_SECONDS`` apart get the same number.
    """
    user_window = Window.partitionBy("user_id").orderBy("start_ts")
    prev_max_end = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_visit = col("start_ts") <= plus_seconds(prev_max_end, IDLE_SECONDS)
    return (
        intervals.withColumn("opens_visit", when(is_same_visit, 0).otherwise(1))
        .withColumn("visit_no", F.sum("opens_visit").over(user_window))
        .drop("opens_visit")
    )


# DuckDB: the rows of {events} with a non-null user and timestamp, each with its visit_no.
VISIT_NUMBERS_SQL = """
SELECT *, (count(*) FILTER (opens_visit) OVER (PARTITION BY user_id ORDER BY event_ts)) AS visit_no
FROM (
    SELECT *, coalesce(
        event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE,
        true
    ) AS opens_visit
    FROM {events} WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
)
"""
