"""A dataset is a directory with one ``<table>.parquet`` file or directory per input table.

A lake root is also a dataset: its raw and metrics tables are read from the jobs' output paths, and
its files and commits are listed on demand. An existing ``<table>.parquet``, such as an inventory
exported by the storage provider, takes precedence.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventlake import schemas
from eventlake.functions.folders import METRICS_TABLE, RAW_TABLE
from eventlake.sources.inventory import list_commits, list_files
from eventlake.sources.messages import MessageFolder
from eventlake.sources.storage import StoragePath
from eventlake.sources.tables import MetricsTable, RawTable

TABLES = {
    "app_events": schemas.APP_EVENTS,
    "topic_messages": schemas.MESSAGES,
    "raw_events": schemas.RAW_EVENTS,
    "metrics_history": schemas.METRICS,
    "lake_files": schemas.LAKE_FILES,
    "sink_commits": schemas.SINK_COMMITS,
    "run_requests": schemas.RUN_REQUESTS,
}

_LAKE_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "raw_events": lambda spark, lake: RawTable(spark, f"{lake}/{RAW_TABLE}").read(),
    "metrics_history": lambda spark, lake: MetricsTable(
        spark, f"{lake}/{METRICS_TABLE}"
    ).read(),
    "lake_files": list_files,
    "sink_commits": list_commits,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the dataset at ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the dataset's tables with its declared schema."""
    path = table_path(data_dir, table_name)
    is_lake = table_name in _LAKE_READERS and StoragePath(spark, data_dir).holds(
        RAW_TABLE
    )
    if is_lake and not StoragePath(spark, path).exists():
        return _LAKE_READERS[table_name](spark, data_dir)
    return spark.read.schema(TABLES[table_name]).parquet(path)


def load_raw_table(data_dir: str, raw_table: RawTable) -> None:
    """Append the dataset's ``raw_events`` to a date-partitioned raw table."""
    raw_table.append(read_table(raw_table.spark, data_dir, "raw_events"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's ``topic_messages`` for decoding."""
    return MessageFolder(table_path(data_dir, "topic_messages")).read(spark)


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's ``topic_messages`` as a stream."""
    return MessageFolder(table_path(data_dir, "topic_messages")).stream(spark)
