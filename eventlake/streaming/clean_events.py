"""A separate event table with the duplicates caused by retries removed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventlake.operators.codec import DECODED_MESSAGES_SQL, decode_messages
from eventlake.schemas import EVENT_IDENTITY, RAW_EVENTS
from eventlake.streaming.running import LiveTable, stream_dataset
from eventlake.streaming.sinks import BatchLog

_SCHEMA = StructType([RAW_EVENTS[name] for name in EVENT_IDENTITY])


class LiveCleanEvents(LiveTable):
    """The first occurrence of each event with a non-null timestamp, partitioned by date.

    Duplicates are detected however late they arrive, which would require unbounded state with
    ``dropDuplicates``. A duplicate has the same timestamp as its original, so each batch is instead
    checked against the table itself, reading only the hours that the batch covers.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.table = BatchLog(
            spark, f"{self.folder}/events", _SCHEMA, dated_by="event_ts"
        )

    def start(self, messages: DataFrame, interval: str | None) -> StreamingQuery:
        events = decode_messages(messages).filter(col("event_ts").isNotNull())
        return self._each_batch(
            events.select(*EVENT_IDENTITY), self.write_batch, interval
        )

    def write_batch(self, events: DataFrame, batch_id: int) -> None:
        """Append events not already in the table, deduplicating map-side before the shuffle."""
        self.table.append_unseen(events.distinct(), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().select(*EVENT_IDENTITY)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a deduplicated event table."""
    return stream_dataset(LiveCleanEvents, spark, data_dir)


DISTINCT_TOPIC_EVENTS_SQL = f"""
SELECT DISTINCT user_id, event_type, event_ts, page_id, product_id, session_id
FROM ({DECODED_MESSAGES_SQL}) WHERE event_ts IS NOT NULL
"""
