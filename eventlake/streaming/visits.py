"""Streaming sessionization of the event topic into user visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.columns import all_not_null, is_type
from eventlake.operators.visits import VISIT_NUMBERS_SQL, number_visits, visit_slot
from eventlake.schemas import INT, LONG, TIMESTAMP, schema_of
from eventlake.streaming.arrivals import TIMELY_EVENTS_SQL, timely_events
from eventlake.streaming.running import LiveTable, stream_dataset
from eventlake.streaming.sinks import BatchLog

_VISITS_SCHEMA = schema_of(
    user_id=INT,
    start_ts=TIMESTAMP,
    end_ts=TIMESTAMP,
    event_count=LONG,
    purchase_count=LONG,
)


class LiveVisits(LiveTable):
    """All visits, including open ones. A delayed event extends or merges adjacent visits.

    Spark's session windows emit a visit only after the watermark closes it. Here each batch appends
    partial visits for its own events, however old, without reading existing visits. Partial visits
    are merged when their day's files are compacted, and the remaining few are merged on read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = BatchLog(
            spark,
            f"{self.folder}/visits",
            _VISITS_SCHEMA,
            "start_ts",
            _merge_visit_spans,
        )

    def start(self, messages: DataFrame, interval: str | None) -> StreamingQuery:
        events = timely_events(messages).filter(all_not_null("user_id"))
        projected_events = events.select(
            "user_id", "event_ts", is_type("purchase").alias("is_purchase")
        )
        return self._each_batch(projected_events, self.write_batch, interval)

    def write_batch(self, events: DataFrame, batch_id: int) -> None:
        """Sessionize the batch's events and append the resulting partial visits."""
        spans = events.groupBy("user_id", visit_slot()).agg(
            F.min("event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
            count("*").alias("event_count"),
            count_if("is_purchase").alias("purchase_count"),
        )
        self.table.append(_merge_visit_spans(spans), batch_id)

    def read(self) -> DataFrame:
        return _merge_visit_spans(self.table.read())


def _merge_visit_spans(spans: DataFrame) -> DataFrame:
    return (
        number_visits(spans)
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("event_count").alias("event_count"),
            F.sum("purchase_count").alias("purchase_count"),
        )
        .drop("visit_no")
    )


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into visits that end after 30 minutes of inactivity."""
    return stream_dataset(LiveVisits, spark, data_dir)


TOPIC_VISITS_SQL = f"""
SELECT user_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM ({VISIT_NUMBERS_SQL.format(events=f"({TIMELY_EVENTS_SQL})")}) GROUP BY user_id, visit_no
"""
