"""Recover raw rows with timestamps in other common formats, so they count toward their day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from eventlake.functions.clock import utc_date
from eventlake.functions.time_text import parse_epoch_seconds, parse_iso_time
from eventlake.sources.datasets import read_table
from eventlake.sources.tables import RawTable
from eventlake.workspace import create_unique_dir


def reparse_timestamps(events_df: DataFrame) -> DataFrame:
    """Return the rows with a null ``event_ts``, reparsed using fallback timestamp formats.

    Adds ``recovered_ts``, ``recovered_date`` and ``time_form``, which is ``iso``, ``epoch`` or
    ``unreadable``. Ambiguous formats such as ``01/02/2025`` are left unparsed rather than guessed.
    """
    raw_ts = col("event_timestamp")
    iso_ts, epoch_ts = col("_iso"), col("_epoch")
    ts_format = when(iso_ts.isNotNull(), "iso").when(epoch_ts.isNotNull(), "epoch")
    return (
        events_df.filter(col("event_ts").isNull())
        .withColumns(
            {"_iso": parse_iso_time(raw_ts), "_epoch": parse_epoch_seconds(raw_ts)}
        )
        .withColumn("time_form", ts_format.otherwise("unreadable"))
        .withColumn("recovered_ts", coalesce(iso_ts, epoch_ts))
        .withColumn("recovered_date", utc_date("recovered_ts"))
        .drop("_iso", "_epoch")
    )


def recover(events_df: DataFrame, repair_table: RawTable) -> DataFrame:
    """Write rows with recovered timestamps and dates to ``repair_table``.

    Return the outcome for every row with a null ``event_ts``. The source table is not modified.
    """
    reparsed_df = reparse_timestamps(events_df)
    updates = {"event_ts": col("recovered_ts"), "event_date": col("recovered_date")}
    repair_table.replace_days(
        reparsed_df.filter(col("recovered_ts").isNotNull()).withColumns(updates)
    )
    return reparsed_df.select(
        "user_id",
        "event_type",
        "session_id",
        "event_timestamp",
        "time_form",
        "recovered_ts",
        "recovered_date",
    )


def recover_undated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repair table for the lake's undated rows and return each row's outcome."""
    repair_table = RawTable(spark, create_unique_dir(spark, "repairs"))
    return recover(read_table(spark, data_dir, "raw_events"), repair_table)


# DuckDB: reparse event_timestamp for each row. Expects a relation named untimed.
REPARSED_TIMESTAMPS_SQL = r"""
WITH parts AS (
    SELECT *, regexp_extract(
        event_timestamp,
        '^(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d:\d\d)(?:\.\d{1,9})?(?:Z|([+-])(\d\d):([0-5]\d))?$',
        ['day', 'clock', 'sign', 'hours', 'minutes']
    ) AS part
    FROM untimed
), times AS (
    SELECT *,
           coalesce(try_cast(part.hours AS INT) * 60 + try_cast(part.minutes AS INT), 0) AS shift,
           CASE WHEN shift <= 14 * 60
                THEN timezone('UTC', try_strptime(part.day || part.clock, '%Y-%m-%d%H:%M:%S'))
                     + to_minutes(CASE part.sign WHEN '+' THEN -shift ELSE shift END)
           END AS iso_ts,
           CASE WHEN regexp_full_match(event_timestamp, '\d{10}')
                THEN to_timestamp(try_cast(event_timestamp AS BIGINT)) END AS epoch_ts
    FROM parts
)
SELECT *, coalesce(iso_ts, epoch_ts) AS recovered_ts FROM times
"""

RECOVERED_TIMESTAMPS_SQL = f"""
WITH untimed AS (SELECT * FROM raw_events WHERE event_ts IS NULL)
SELECT user_id, event_type, session_id, event_timestamp,
       CASE WHEN iso_ts IS NOT NULL THEN 'iso' WHEN epoch_ts IS NOT NULL THEN 'epoch'
            ELSE 'unreadable' END AS time_form,
       recovered_ts, recovered_ts::DATE AS recovered_date
FROM ({REPARSED_TIMESTAMPS_SQL})
"""
