"""Mapping between dates and the partition paths of the raw and metrics tables."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    format_string,
    get,
    make_date,
    month,
    regexp_extract,
    split,
    when,
    year,
)

# Default lake layout: root directories and each table's partition path format.
LAKE_ROOT = "/data"
RAW_TABLE = "raw/user_events"
METRICS_TABLE = "processed/daily_metrics"
RAW_ROOT = f"{LAKE_ROOT}/{RAW_TABLE}"
METRICS_ROOT = f"{LAKE_ROOT}/{METRICS_TABLE}"
MESSAGES_ROOT = f"{LAKE_ROOT}/messages/user_events"
CHECKPOINT_ROOT = f"{LAKE_ROOT}/checkpoints/user_events"
RAW_PARTITION_FORMAT = "year=%d/month=%d/day=%d"
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
UNDATED_PARTITION = RAW_PARTITION_FORMAT.replace("%d", NULL_PARTITION_VALUE)
METRICS_PARTITION_FORMAT = "process_date=%s"


def date_partition_columns(day: Column | str) -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``day`` partition columns, all null for a null date."""
    return {"year": year(day), "month": month(day), "day": dayofmonth(day)}


def date_from_partition() -> Column:
    """Build a raw row's date from its partition columns. Counting by it reads only file footers."""
    return make_date("year", "month", "day")


def raw_partition_path(day: Column) -> Column:
    """A day's folder in the raw table, unpadded: ``year=2025/month=1/day=9``."""
    return when(
        day.isNotNull(),
        format_string(RAW_PARTITION_FORMAT, *date_partition_columns(day).values()),
    )


def metrics_partition_path(day: Column) -> Column:
    """A day's folder in the metrics table: ``process_date=2025-01-09``."""
    return when(
        day.isNotNull(), format_string(METRICS_PARTITION_FORMAT, day.cast("string"))
    )


def raw_file_date(file_path: Column) -> Column:
    """Extract the partition date from a raw file path, or null for the undated partition."""
    partition_path = regexp_extract(
        file_path, r"/year=(\d+/month=\d+/day=\d+)/[^/]+\z", 1
    )
    date_parts = split(partition_path, r"\D+")
    return make_date(*(get(date_parts, i).try_cast("int") for i in range(3)))


def metrics_file_date(file_path: Column) -> Column:
    """Extract the partition date from a metrics file path."""
    return regexp_extract(file_path, r"/process_date=([^/]+)/[^/]+\z", 1).try_cast(
        "date"
    )
