"""Raw data availability checks for a date range or a log of run requests."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    regexp_extract,
    when,
)

from eventlake.functions.clock import hour_of_day, utc_date
from eventlake.functions.columns import or_zero
from eventlake.functions.folders import RAW_ROOT, raw_partition_path
from eventlake.functions.time_text import parse_lenient_date
from eventlake.sources.calendar import day_rows, days_between
from eventlake.sources.datasets import read_table


def check_readiness(
    events: DataFrame,
    files: DataFrame,
    first_day: date,
    last_day: date,
    raw_root: str = RAW_ROOT,
) -> DataFrame:
    """Flag dates that are ``ready`` (have rows) or ``misleading`` (have files but no rows)."""
    partition_pattern = rf"\A{re.escape(raw_root)}/([^/]+/[^/]+/[^/]+)/"
    file_counts = (
        files.filter(col("file_path").startswith(f"{raw_root}/year="))
        .groupBy(regexp_extract("file_path", partition_pattern, 1).alias("folder"))
        .agg(count("*").alias("folder_entries"))
    )
    daily_counts = (
        events.filter(col("event_date").between(first_day, last_day))
        .groupBy("event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct(hour_of_day("event_ts"))
            .cast("int")
            .alias("hours_with_events"),
        )
    )
    return (
        day_rows(events.sparkSession, days_between(first_day, last_day), "event_date")
        .join(daily_counts, "event_date", "left")
        .join(
            file_counts, raw_partition_path(col("event_date")) == col("folder"), "left"
        )
        .select(
            "event_date",
            *map(or_zero, ["folder_entries", "row_count", "hours_with_events"]),
        )
        .withColumn("ready", col("row_count") > 0)
        .withColumn("misleading", (col("folder_entries") > 0) & ~col("ready"))
    )


def resolve_requests(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Resolve each request to a process date and raw partition, and check that the date has rows.

    A scheduled run processes the day before its logical date. A manual run processes the date
    provided, defaulting to the day before the request.
    """
    date_text = col("date_text")
    parsed_date = parse_lenient_date(date_text)
    resolved_date = (
        when(col("origin") == "scheduled", date_sub(parsed_date, 1))
        .when(
            date_text.isNull() | (date_text == ""),
            date_sub(utc_date("requested_at"), 1),
        )
        .otherwise(parsed_date)
    )
    daily_counts = events.groupBy(col("event_date").alias("process_date")).count()
    day = col("process_date")
    status = (
        when(day.isNull(), "bad_date")
        .when(col("count") > 0, "ready")
        .otherwise("no_data")
    )
    return (
        requests.select("request_id", resolved_date.alias("process_date"))
        .join(daily_counts, "process_date", "left")
        .select(
            "request_id",
            day,
            raw_partition_path(day).alias("raw_folder"),
            when(day.isNotNull(), or_zero("count")).alias("raw_rows"),
            status.alias("status"),
        )
    )


def raw_day_readiness(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 12, 1),
    last_day: date = date(2025, 1, 31),
) -> DataFrame:
    """Report which dates have raw data, and where files without rows would mislead a scheduler."""
    events = read_table(spark, data_dir, "raw_events")
    return check_readiness(
        events, read_table(spark, data_dir, "lake_files"), first_day, last_day
    )


def resolve_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run request's process date and check whether raw data is available."""
    return resolve_requests(
        read_table(spark, data_dir, "run_requests"),
        read_table(spark, data_dir, "raw_events"),
    )


DAY_READINESS_SQL = """
WITH folders AS (
    SELECT day::DATE AS event_date, count(file_path) AS folder_entries
    FROM generate_series(DATE '2024-12-01', DATE '2025-01-31', INTERVAL 1 DAY) AS calendar(day)
    LEFT JOIN lake_files
        ON starts_with(file_path, strftime(day, '/data/raw/user_events/year=%Y/month=%-m/day=%-d/'))
    GROUP BY ALL
)
SELECT event_date, folder_entries, count(raw_events.event_date) AS row_count,
       count(DISTINCT hour(event_ts))::INT AS hours_with_events,
       row_count > 0 AS ready, folder_entries > 0 AND row_count = 0 AS misleading
FROM folders LEFT JOIN raw_events USING (event_date) GROUP BY event_date, folder_entries
"""

RESOLVED_REQUESTS_SQL = r"""
WITH resolved AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d?-\d\d?')
                THEN try_cast(date_text AS DATE) END AS typed,
           CASE WHEN origin = 'scheduled' THEN typed - 1
                WHEN coalesce(date_text, '') = '' THEN requested_at::DATE - 1
                ELSE typed END AS process_date
    FROM run_requests
), days AS (SELECT event_date AS process_date, count(*) AS found FROM raw_events GROUP BY ALL)
SELECT request_id, process_date,
       'year=' || year(process_date) || strftime(process_date, '/month=%-m/day=%-d') AS raw_folder,
       CASE WHEN process_date IS NOT NULL THEN coalesce(found, 0) END AS raw_rows,
       CASE WHEN process_date IS NULL THEN 'bad_date' WHEN found > 0 THEN 'ready'
            ELSE 'no_data' END AS status
FROM resolved LEFT JOIN days USING (process_date)
"""
