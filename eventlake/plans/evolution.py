"""Evolve the raw table's schema with fields from newer clients, without rewriting any files.

Readers supply an explicit schema. The extended schema yields nulls for old files, and the old
schema ignores the new columns, so both return every row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.codec import DECODED_MESSAGES_SQL, MESSAGE_FIELDS_SQL
from eventlake.operators.new_members import NewMember
from eventlake.sources.datasets import load_raw_table, stream_messages
from eventlake.sources.tables import RawTable
from eventlake.streaming.landing import adopt, land_available
from eventlake.workspace import create_unique_dir

NEWER_CLIENT_FIELDS = (
    NewMember("app_version", "string", "app_version"),
    NewMember("scroll", "double", "scroll"),
    NewMember("consent", "boolean", "consent"),
    NewMember("trials", "array<string>", "trials"),
    NewMember("device_form", "string", "device.form"),
    NewMember("device_width", "int", "device.width"),
)


def extend_schema(raw_table: RawTable, members: Sequence[NewMember]) -> RawTable:
    """Return the same table with a column added to its read schema for each new field."""
    return RawTable(
        raw_table.spark, raw_table.path, [new_field.field() for new_field in members]
    )


def evolve_raw_schema(
    spark: SparkSession,
    data_dir: str,
    members: Sequence[NewMember] = NEWER_CLIENT_FIELDS,
) -> DataFrame:
    """Seed a lake from ``raw_events``, ingest the topic with new fields, and return all rows."""
    work_dir = create_unique_dir(spark, "evolution")
    raw_table = RawTable(spark, f"{work_dir}/raw")
    load_raw_table(data_dir, raw_table)
    adopt(raw_table)
    land_available(
        stream_messages(spark, data_dir), raw_table, f"{work_dir}/checkpoint", members
    )
    columns = ["user_id", "event_type", "session_id", "event_ts"]
    return (
        extend_schema(raw_table, members)
        .read()
        .select(*columns, *(field.column for field in members))
    )


EXTENDED_ROWS_SQL = f"""
SELECT user_id, event_type, session_id, event_ts FROM raw_events
UNION ALL BY NAME
SELECT user_id, event_type, session_id, event_ts, app_version,
       try_cast(scroll AS DOUBLE) AS scroll, try_cast(consent AS BOOLEAN) AS consent,
       try(trials::JSON::VARCHAR[]) AS trials, try(device ->> 'form') AS device_form,
       try((device ->> 'width')::INT) AS device_width
FROM ({DECODED_MESSAGES_SQL}) LEFT JOIN (
    SELECT partition_no, offset_no, max(text) FILTER (name = 'app_version') AS app_version,
           max(text) FILTER (name = 'scroll') AS scroll,
           max(text) FILTER (name = 'consent') AS consent,
           max(text) FILTER (name = 'trials') AS trials,
           max(text) FILTER (name = 'device') AS device
    FROM ({MESSAGE_FIELDS_SQL}) GROUP BY ALL
) USING (partition_no, offset_no)
"""
