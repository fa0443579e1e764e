"""Publish typed app events as keyed JSON messages."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventlake.operators.codec import encode_events
from eventlake.sources.datasets import read_table
from eventlake.sources.messages import MessageFolder, MessageLog, Topic
from eventlake.sources.tables import RawTable
from eventlake.streaming.landing import land_available
from eventlake.workspace import create_unique_dir


def publish_events(app_events_df: DataFrame, sink: Topic | MessageFolder) -> None:
    """Publish one message per event. Keying by user keeps a user's events in one partition."""
    sink.publish(encode_events(app_events_df, "event_time"))


def publish_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the app events to a message folder and return its keys and values as strings."""
    sink = MessageFolder(create_unique_dir(spark, "messages"))
    publish_events(read_table(spark, data_dir, "app_events"), sink)
    return sink.read(spark).select(
        col("key").cast("string"), col("value").cast("string")
    )


def topic_log_receipts(
    spark: SparkSession,
    data_dir: str,
    second_run_from: datetime = datetime(2025, 2, 6, tzinfo=UTC),
) -> DataFrame:
    """Publish app events to a message log in two runs, ingest each, and return their offsets."""
    work_dir = create_unique_dir(spark, "log")
    log = MessageLog(f"{work_dir}/messages")
    raw_table = RawTable(spark, f"{work_dir}/raw")
    app_events_df = read_table(spark, data_dir, "app_events")
    in_first_run = (col("event_time") < second_run_from).eqNullSafe(True)
    for run_filter in (in_first_run, ~in_first_run):
        publish_events(app_events_df.filter(run_filter), log)
        land_available(log.stream(spark), raw_table, f"{work_dir}/checkpoint")
    string_columns = (col(name).cast("string") for name in ("key", "value"))
    return log.receipts(spark).select(
        "run_no", "partition_no", "offset_no", *string_columns
    )


EVENT_MESSAGES_SQL = """
SELECT user_id::VARCHAR AS key,
       '{' || concat_ws(',',
           '"user_id":' || user_id,
           CASE WHEN event_type IS NOT NULL THEN '"event_type":' || to_json(event_type) END,
           '"timestamp":"' || strftime(event_time, '%Y-%m-%dT%H:%M:%S') || '"',
           CASE WHEN event_type IN ('click', 'view') THEN '"page_id":' || page_id END,
           CASE WHEN event_type = 'purchase' THEN '"product_id":' || product_id END,
           '"session_id":"sess_' || session_no || '"'
       ) || '}' AS value
FROM app_events
"""
