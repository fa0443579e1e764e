"""Merge messages into the lake, inserting only events that are not already present.

Use this insert-only merge to catch up after a replay or a lost checkpoint, when append-only
ingestion would duplicate existing events.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from eventlake.functions.folders import date_from_partition
from eventlake.functions.time_text import format_event_time
from eventlake.operators.codec import DECODED_MESSAGES_SQL, decode_messages, to_raw_rows
from eventlake.schemas import EVENT_IDENTITY
from eventlake.sources.calendar import days_in
from eventlake.sources.datasets import load_raw_table, read_messages
from eventlake.sources.tables import RawTable
from eventlake.workspace import create_unique_dir, scratch_folder, materialize

# Spark sorts by these keys, which is fastest when the first has high cardinality.
_MERGE_KEYS = (*EVENT_IDENTITY, "event_date")


def find_missing_events(incoming: DataFrame, lake: DataFrame) -> DataFrame:
    """Return one raw row for each distinct incoming event that is not in the lake.

    A semi join first filters the lake to the incoming events. A small batch of late messages is
    broadcast, so the matching date partitions are filtered without a shuffle; otherwise rows are
    deduplicated before the shuffle.
    """
    min_key = F.min("key").alias("key")
    events = incoming.groupBy(*_MERGE_KEYS).agg(min_key)
    existing = lake.select(*_MERGE_KEYS).distinct()
    existing = _join_on_merge_keys(existing, incoming, "left_semi")
    missing = _join_on_merge_keys(events, existing, "left_anti")
    return missing.withColumn("event_timestamp", format_event_time("event_ts"))


def _join_on_merge_keys(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    conditions = [
        col(f"own.{name}").eqNullSafe(col(f"other.{name}")) for name in _MERGE_KEYS
    ]
    right = right.select(*_MERGE_KEYS).distinct()
    return left.alias("own").join(right.alias("other"), conditions, how)


def merge_messages(
    messages: DataFrame, lake: RawTable, undated_table: RawTable
) -> DataFrame:
    """Merge messages into the lake and return row counts per event date.

    The counts are ``rows_before``, ``incoming``, ``inserted`` and ``rows_after``. Only partitions
    for the incoming dates are compared, and only those with inserts get new files. Messages
    without a timestamp can't be matched and are quarantined in ``undated_table``. The merge is
    idempotent for both tables, even when retried after a partial failure.
    """
    spark = lake.spark
    # A DataFrame's file listing is fixed at creation, so this snapshot won't see the new files.
    before = lake.read()
    with scratch_folder(spark, "incoming") as staging_dir:
        decoded = materialize(to_raw_rows(decode_messages(messages)), staging_dir)
        has_event_date = col("event_date").isNotNull()
        incoming = decoded.filter(has_event_date)
        undated = decoded.filter(~has_event_date)
        lake.append(find_missing_events(incoming, lake.read(days_in(incoming))))
        undated_table.append(
            undated.exceptAll(undated_table.read())
            if undated_table.exists()
            else undated
        )
        return materialize(
            _build_merge_report(before, incoming, lake.read()),
            create_unique_dir(spark, "merged"),
        )


def _build_merge_report(
    before: DataFrame, incoming: DataFrame, after: DataFrame
) -> DataFrame:
    def label_rows(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            date_from_partition().alias("event_date"), lit(side).alias("side")
        )

    def count_rows(side: str) -> Column:
        return count_if(col("side") == side)

    return (
        label_rows(before, "before")
        .unionByName(label_rows(incoming, "incoming"))
        .unionByName(label_rows(after, "after"))
        .groupBy("event_date")
        .agg(
            count_rows("before").alias("rows_before"),
            count_rows("incoming").alias("incoming"),
            (count_rows("after") - count_rows("before")).alias("inserted"),
            count_rows("after").alias("rows_after"),
        )
    )


def merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's messages into a lake seeded from ``raw_events`` and return daily counts."""
    lake_dir = create_unique_dir(spark, "lake")
    lake = RawTable(spark, f"{lake_dir}/raw")
    load_raw_table(data_dir, lake)
    messages = read_messages(spark, data_dir)
    return merge_messages(messages, lake, RawTable(spark, f"{lake_dir}/undated"))


MERGE_COUNTS_SQL = f"""
WITH incoming AS (SELECT * FROM ({DECODED_MESSAGES_SQL}) WHERE event_ts IS NOT NULL), inserted AS (
    SELECT {", ".join(_MERGE_KEYS)} FROM incoming
    EXCEPT SELECT {", ".join(_MERGE_KEYS)} FROM raw_events
)
SELECT event_date,
       count(*) FILTER (side = 'lake') AS rows_before,
       count(*) FILTER (side = 'incoming') AS incoming,
       count(*) FILTER (side = 'inserted') AS inserted,
       count(*) FILTER (side <> 'incoming') AS rows_after
FROM (
    SELECT event_date, 'lake' AS side FROM raw_events
    UNION ALL SELECT event_date, 'incoming' FROM incoming
    UNION ALL SELECT event_date, 'inserted' FROM inserted
) GROUP BY ALL
"""
