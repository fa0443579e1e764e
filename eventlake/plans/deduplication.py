"""Write a deduplicated copy of the lake, removing duplicate events caused by delivery retries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from eventlake.functions.clock import utc_date
from eventlake.schemas import EVENT_IDENTITY
from eventlake.sources.datasets import read_table
from eventlake.sources.tables import (
    RawTable,
    rebalance_by_partition,
    partition_overwrite_writer,
)
from eventlake.workspace import create_unique_dir


def distinct_events(events: DataFrame) -> DataFrame:
    """Deduplicate the events that have a timestamp, counting occurrences in ``copies``."""
    return (
        events.filter(col("event_ts").isNotNull())
        .groupBy(*EVENT_IDENTITY)
        .agg(count("*").alias("copies"))
    )


def deduplicate(
    events: DataFrame, output_path: str, null_ts_table: RawTable
) -> DataFrame:
    """Write the deduplicated events, partitioned by ``event_date``, and return that table.

    Rows with a null ``event_ts`` can't be deduplicated, so they go to ``null_ts_table`` unchanged.
    """
    deduped = distinct_events(events).withColumn("event_date", utc_date("event_ts"))
    partition_overwrite_writer(
        rebalance_by_partition(deduped, ["event_date"]), ["event_date"]
    ).parquet(output_path)
    null_ts_table.replace_days(events.filter(col("event_ts").isNull()))
    return events.sparkSession.read.schema(deduped.schema).parquet(output_path)


def deduplicate_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake's deduplicated events to a separate table and return them."""
    folder = create_unique_dir(spark, "deduplicated")
    events = read_table(spark, data_dir, "raw_events")
    deduped = deduplicate(
        events, f"{folder}/events", RawTable(spark, f"{folder}/untimed")
    )
    return deduped.drop("event_date")


DISTINCT_EVENTS_SQL = """
SELECT user_id, event_type, event_ts, page_id, product_id, session_id, count(*) AS copies
FROM raw_events WHERE event_ts IS NOT NULL GROUP BY ALL
"""
