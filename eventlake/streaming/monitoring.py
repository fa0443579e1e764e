"""Live tables for dashboards: traffic by event type and ingestion health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventlake.functions.clock import hour_start, utc_date
from eventlake.operators.codec import DECODED_MESSAGES_SQL, decode_messages
from eventlake.schemas import BOOLEAN, INT, LONG, MESSAGES, STRING, TIMESTAMP, schema_of
from eventlake.streaming.arrivals import TIMELY_EVENTS_SQL, is_timely
from eventlake.streaming.running import LiveTable, stream_dataset
from eventlake.streaming.sinks import BatchLog, UpsertTable
from eventlake.workspace import cached

WINDOW_DURATION = "10 minutes"
SLIDE_DURATION = "5 minutes"

# Alert when more than this percentage of a partition's messages in an hour have no event date.
ALERT_THRESHOLD_PERCENT = 5

_WINDOW_COUNTS_SCHEMA = schema_of(
    window_start=TIMESTAMP, window_end=TIMESTAMP, event_type=STRING, event_count=LONG
)
_UNTIMELY_MESSAGES_SCHEMA = StructType(list(MESSAGES)).add("event_ts", TIMESTAMP)
_INGEST_HEALTH_SCHEMA = schema_of(
    hour_start=TIMESTAMP,
    partition_no=INT,
    messages=LONG,
    value_bytes=LONG,
    undated=LONG,
    past_day=LONG,
    last_offset=LONG,
    alert=BOOLEAN,
)


class LiveTypeCounts(LiveTable):
    """Sliding-window counts of on-time events by type. Other messages go intact to ``untimely``.

    One stream feeds both tables, so each message is fetched and decoded once. A batch appends
    partial counts without reading existing ones. These are summed during compaction and on read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        counts_path = f"{self.folder}/counts"
        self.table = BatchLog(
            spark,
            counts_path,
            _WINDOW_COUNTS_SCHEMA,
            dated_by="window_start",
            merge=_sum_window_counts,
        )
        self.untimely = BatchLog(
            spark,
            f"{self.folder}/untimely",
            _UNTIMELY_MESSAGES_SCHEMA,
            dated_by="sent_at",
        )

    def start(self, messages: DataFrame, interval: str | None) -> StreamingQuery:
        untimely_message = when(
            ~is_timely(), struct(*_UNTIMELY_MESSAGES_SCHEMA.names)
        ).alias("set_aside")
        events = decode_messages(messages).select(
            "event_ts", "event_type", untimely_message
        )
        return self._each_batch(events, self.write_batch, interval)

    def write_batch(self, events: DataFrame, batch_id: int) -> None:
        """Quarantine the batch's untimely messages and append window counts for the rest."""
        is_untimely = col("set_aside").isNotNull()
        with cached(events):
            self.untimely.append(
                events.filter(is_untimely).select("set_aside.*"), batch_id
            )
            counts = (
                events.filter(~is_untimely)
                .groupBy(
                    window("event_ts", WINDOW_DURATION, SLIDE_DURATION), "event_type"
                )
                .count()
                .select("window.start", "window.end", "event_type", "count")
            )
            self.table.append(counts.toDF(*_WINDOW_COUNTS_SCHEMA.names), batch_id)

    def read(self) -> DataFrame:
        return _sum_window_counts(self.table.read())


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    grouped = counts.groupBy("window_start", "window_end", "event_type")
    return grouped.agg(F.sum("event_count").alias("event_count"))


class LiveIngestHealth(LiveTable):
    """Message volume, undated messages and late events per partition and ``sent_at`` hour.

    State is one row per partition and hour regardless of traffic, so it is never evicted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        keys = ["hour_start", "partition_no"]
        self.table = UpsertTable(
            spark, f"{self.folder}/health", _INGEST_HEALTH_SCHEMA, keys
        )

    def start(self, messages: DataFrame, interval: str | None) -> StreamingQuery:
        health_metrics = (
            decode_messages(messages)
            .groupBy(hour_start("sent_at").alias("hour_start"), "partition_no")
            .agg(
                count("*").alias("messages"),
                F.sum(coalesce(length("value"), lit(0))).alias("value_bytes"),
                count_if(col("event_ts").isNull()).alias("undated"),
                count_if(col("event_date") < utc_date("sent_at")).alias("past_day"),
                F.max("offset_no").alias("last_offset"),
            )
            .withColumn(
                "alert",
                col("undated") * 100 > col("messages") * ALERT_THRESHOLD_PERCENT,
            )
        )
        return self._each_batch(health_metrics, self.table.upsert, interval)

    def read(self) -> DataFrame:
        return self.table.read()


def stream_sliding_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into counts per type over ten-minute windows with a five-minute slide."""
    return stream_dataset(LiveTypeCounts, spark, data_dir)


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an hourly health table that alerts on too many undated messages."""
    return stream_dataset(LiveIngestHealth, spark, data_dir)


SLIDING_TYPE_COUNTS_SQL = f"""
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, event_type,
       count(*) AS event_count
FROM (
    SELECT event_type,
           time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM ({TIMELY_EVENTS_SQL})
) GROUP BY ALL
"""

INGEST_HEALTH_SQL = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, partition_no, count(*) AS messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       count(*) FILTER (event_ts IS NULL) AS undated,
       count(*) FILTER (event_date < sent_at::DATE) AS past_day,
       max(offset_no) AS last_offset, undated * 20 > messages AS alert
FROM ({DECODED_MESSAGES_SQL}) GROUP BY 1, 2
"""
