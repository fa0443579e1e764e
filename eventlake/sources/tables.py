"""The lake's date-partitioned Parquet tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructField, StructType

from eventlake.functions.folders import (
    METRICS_PARTITION_FORMAT,
    RAW_PARTITION_FORMAT,
    UNDATED_PARTITION,
    date_partition_columns,
    date_from_partition,
    metrics_file_date,
    raw_file_date,
)
from eventlake.schemas import LAKE_FILES, METRICS, RAW_EVENTS
from eventlake.session import shuffle_partitions
from eventlake.sources.calendar import days_in, is_on
from eventlake.sources.commits import COMPRESSION, CommitLog
from eventlake.sources.storage import StoragePath

# The metadata directory where Spark's file sink logs its committed files.
FILE_SINK_LOG = "_spark_metadata"

# Enough buckets that few days collide, so Spark can coalesce them into evenly sized tasks.
_MIN_PARTITION_BUCKETS = 256


class TableError(Exception):
    """Raised when a table is missing or does not support the requested operation."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_exprs = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs)


def read_files(
    spark: SparkSession, base_path: str, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given files or directories of a table, including its partition columns."""
    if not paths:
        return empty_dataframe(spark, schema)
    return spark.read.load(list(paths), "parquet", schema, basePath=base_path).select(
        schema.names
    )


def rebalance_by_partition(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance rows by partition columns before a write to avoid small files.

    Unlike ``repartition``, rebalancing splits a skewed partition across as many tasks as needed.
    """
    num_buckets = max(shuffle_partitions(df.sparkSession), _MIN_PARTITION_BUCKETS)
    return df.hint("rebalance", num_buckets, *partition_cols)


def partition_overwrite_writer(
    df: DataFrame, partition_cols: Sequence[str]
) -> DataFrameWriter:
    """Return a writer that dynamically overwrites only the partitions present in ``df``."""
    return (
        df.write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", compression=COMPRESSION)
        .partitionBy(*partition_cols)
    )


class DayTable(ABC):
    """A table partitioned by day. Jobs list and rewrite only the partitions they process."""

    schema: StructType
    folders: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.root = StoragePath(spark, self.path)

    @abstractmethod
    def folder_of(self, day: date) -> str:
        """Return the day's partition path, relative to the table root."""

    @abstractmethod
    def day_in(self, file_path: Column) -> Column:
        """Extract the partition date from a file path."""

    def exists(self) -> bool:
        return self.root.exists()

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the given days, or the whole table by default."""
        return read_files(self.spark, self.path, self._paths(days), self.schema)

    def files(self, days: Sequence[date] | None = None) -> DataFrame:
        """List the non-empty data files, as ``schemas.LAKE_FILES`` plus a ``folder_date`` column.

        Uses only the file listing; no file is opened.
        """
        paths = self._paths(days)
        files = empty_dataframe(self.spark, LAKE_FILES)
        if paths:
            listing = self.spark.read.load(
                paths,
                "binaryFile",
                pathGlobFilter="*.parquet",
                recursiveFileLookup=True,
            )
            files = listing.select("path", "length", "modificationTime").toDF(
                *LAKE_FILES.names
            )
        return files.withColumn("folder_date", self.day_in(col("file_path")))

    def append(self, df: DataFrame, *, gather: bool = True) -> None:
        """Append rows without modifying existing files.

        Pass ``gather=False`` to skip rebalancing if ``df`` is already partitioned for writing.
        """
        writer = self._arranged(df, gather).write.partitionBy(*self.folders)
        writer.parquet(self.path, mode="append", compression=COMPRESSION)

    def replace_days(self, df: DataFrame, *, gather: bool = True) -> None:
        """Overwrite the day partitions present in ``df``. The write is idempotent."""
        partition_overwrite_writer(self._arranged(df, gather), self.folders).parquet(
            self.path
        )

    def _arranged(self, df: DataFrame, gather: bool) -> DataFrame:
        df = df.select(self.schema.names)
        return rebalance_by_partition(df, self.folders) if gather else df

    def _paths(self, days: Sequence[date] | None) -> list[str]:
        if days is None:
            return [self.path] if self.exists() else []
        partitions = [self.folder_of(day) for day in sorted(set(days))]
        return [
            f"{self.path}/{partition}"
            for partition in partitions
            if self.root.holds(partition)
        ]


class MetricsTable(DayTable):
    """Daily metrics, partitioned by ``process_date``. Reads as empty before the first run."""

    schema = METRICS
    folders = ("process_date",)

    def folder_of(self, day: date) -> str:
        return METRICS_PARTITION_FORMAT % day.isoformat()

    def day_in(self, file_path: Column) -> Column:
        return metrics_file_date(file_path)


class RawTable(DayTable):
    """Raw events, partitioned by the ``year/month/day`` of ``event_date`` (null if undated).

    A table written by the landing job has a commit log. Reads go through that log, so files from
    failed tasks stay invisible, and batch writes are rejected. The same applies to a table that
    another application wrote with Spark's file sink.

    ``added_columns`` read as null from files that were written without them.
    """

    folders = ("year", "month", "day")

    def __init__(
        self, spark: SparkSession, path: str, added_columns: Sequence[StructField] = ()
    ) -> None:
        super().__init__(spark, path)
        self.schema = StructType([*RAW_EVENTS, *added_columns])
        self.log = CommitLog(spark, self.path, self.folders, instant="event_ts")

    def folder_of(self, day: date | None) -> str:
        return (
            UNDATED_PARTITION
            if day is None
            else RAW_PARTITION_FORMAT % (day.year, day.month, day.day)
        )

    def day_in(self, file_path: Column) -> Column:
        return raw_file_date(file_path)

    def is_streamed(self) -> bool:
        """Return whether this table is managed by a streaming writer."""
        return self.log.exists() or self.root.holds(FILE_SINK_LOG)

    def read(self, days: Sequence[date | None] | None = None) -> DataFrame:
        df = super().read(days)
        return df if days is None else df.filter(in_day_partitions(days))

    def read_undated(self) -> DataFrame:
        """Read the null partition, whose rows are excluded from the daily metrics."""
        return self.read([None])

    def files(self, days: Sequence[date] | None = None) -> DataFrame:
        files = super().files(days)
        return files if days is None else files.filter(is_on("folder_date", days))

    def days(self) -> list[date]:
        """Return the days that have files, without scanning any rows."""
        if self.log.exists():
            return [day for day in self.log.days() if day is not None]
        return days_in(self.files(), "folder_date")

    def row_counts(self) -> dict[date | None, int]:
        """Return row counts per day, from the commit log if present or else the Parquet footers."""
        if self.log.exists():
            return {day: record.total_rows for day, record in self.log.latest().items()}
        return dict(self.read().groupBy(date_from_partition()).count().collect())

    def _arranged(self, df: DataFrame, gather: bool) -> DataFrame:
        if self.is_streamed():
            raise TableError(
                f"The raw table at {self.path} belongs to a stream, and its readers would not see "
                "rows that a batch job adds. Write to a compacted copy instead."
            )
        return super()._arranged(
            df.withColumns(date_partition_columns("event_date")), gather
        )

    def _paths(self, days: Sequence[date] | None) -> list[str]:
        if not self.exists():
            raise TableError(
                f"There is no raw table at {self.path}. Has the landing job run yet?"
            )
        if self.log.exists():
            return self.log.paths(self.log.files(days))
        # Spark uses the file sink's metadata log only when reading from the table root.
        return [self.path] if self.root.holds(FILE_SINK_LOG) else super()._paths(days)


def in_day_partitions(days: Sequence[date | None]) -> Column:
    """Build a partition-pruning filter for the raw table. None selects the null partition."""
    predicates = ["year IS NULL"] if None in days else []
    sorted_days = sorted(day for day in days if day is not None)
    for (year, month), month_days in groupby(
        sorted_days, key=lambda day: (day.year, day.month)
    ):
        day_numbers = ", ".join(str(day.day) for day in month_days)
        predicates.append(
            f"(year = {year} AND month = {month} AND day IN ({day_numbers}))"
        )
    return expr(" OR ".join(predicates) or "false")
