"""Daily metrics updated incrementally from the event topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
)
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.clock import day_start, utc_date
from eventlake.functions.columns import all_not_null
from eventlake.operators.codec import DECODED_MESSAGES_SQL, decode_messages
from eventlake.operators.metrics import with_total_rows
from eventlake.schemas import BINARY, BOOLEAN, DATE, LONG, STRING, TIMESTAMP, schema_of
from eventlake.streaming.running import LiveTable, stream_dataset
from eventlake.streaming.sinks import BatchLog, UpsertTable

_METRIC_KEYS = ("process_date", "is_total", "event_type")
_METRICS_SCHEMA = schema_of(
    process_date=DATE,
    is_total=BOOLEAN,
    event_type=STRING,
    event_count=LONG,
    unique_users=LONG,
)
_BUCKET_KEYS = ("day_start", "is_total", "event_type", "bucket")
_BUCKET_COUNTS_SCHEMA = schema_of(
    day_start=TIMESTAMP,
    is_total=BOOLEAN,
    event_type=STRING,
    bucket=LONG,
    events=LONG,
    users=BINARY,
)


class LiveDailyMetrics(LiveTable):
    """Exact event and distinct user counts per event date and type, including late events.

    A second table stores each metric's users as bitmaps, one bit per ID in buckets of 32,768 IDs.
    Bitmaps are mergeable, so a batch reads a few per bucket instead of a list of users, regardless
    of the day's event volume. The streaming query itself is stateless.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = UpsertTable(
            spark, f"{self.folder}/metrics", _METRICS_SCHEMA, _METRIC_KEYS
        )
        self.tallies = BatchLog(
            spark,
            f"{self.folder}/tallies",
            _BUCKET_COUNTS_SCHEMA,
            "day_start",
            _merge_bucket_counts,
        )

    def start(self, messages: DataFrame, interval: str | None) -> StreamingQuery:
        events = decode_messages(messages).filter(all_not_null("event_date"))
        projected_events = events.select(
            col("event_date").alias("process_date"), "event_type", "user_id"
        )
        return self._each_batch(projected_events, self.write_batch, interval)

    def write_batch(self, events: DataFrame, batch_id: int) -> None:
        """Append the batch's bucket counts, then upsert the metrics for the affected days."""
        bucket_counts = (
            with_total_rows(events)
            .groupBy(*_METRIC_KEYS, "user_id")
            .count()
            .groupBy(*_METRIC_KEYS, bitmap_bucket_number("user_id").alias("bucket"))
            .agg(
                F.sum("count").alias("events"),
                bitmap_construct_agg(bitmap_bit_position("user_id")).alias("users"),
            )
            .withColumn("day_start", day_start("process_date"))
        )
        affected_days = self.tallies.append(bucket_counts, batch_id)
        metrics = (
            _merge_bucket_counts(self.tallies.read(affected_days))
            .groupBy(
                utc_date("day_start").alias("process_date"), "is_total", "event_type"
            )
            .agg(
                F.sum("events").alias("event_count"),
                F.sum(bitmap_count("users")).alias("unique_users"),
            )
        )
        self.table.upsert(metrics, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


def _merge_bucket_counts(tallies: DataFrame) -> DataFrame:
    aggregations = [
        F.sum("events").alias("events"),
        bitmap_or_agg("users").alias("users"),
    ]
    return tallies.groupBy(*_BUCKET_KEYS).agg(*aggregations)


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into daily metrics, incorporating late events without a batch rerun."""
    return stream_dataset(LiveDailyMetrics, spark, data_dir)


TOPIC_DAILY_METRICS_SQL = f"""
SELECT event_date AS process_date, grouping(kind) = 1 AS is_total,
       CASE WHEN grouping(kind) = 1 THEN '_DAILY_TOTAL_' ELSE kind END AS event_type,
       count(*) AS event_count, count(DISTINCT user_id) AS unique_users
FROM (SELECT event_date, event_type AS kind, user_id FROM ({DECODED_MESSAGES_SQL}))
WHERE event_date IS NOT NULL
GROUP BY GROUPING SETS ((event_date, kind), (event_date))
"""
