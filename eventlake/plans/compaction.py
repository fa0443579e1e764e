"""Compact the many small files written by micro-batches into a few large files per day.

A large day is not shuffled: each task reads files up to about the target size and writes them out
as one. Single-file days, which are common because of incorrect clocks, share one scan.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from eventlake.functions.folders import date_from_partition
from eventlake.plans.validation import ValidationError
from eventlake.session import session_with
from eventlake.sources.tables import RawTable, TableError, in_day_partitions

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Each large day adds a branch to the query plan, so a long history is written in batches.
DAYS_PER_WRITE = 100


def compact(
    source: RawTable,
    target: RawTable,
    days: Sequence[date] | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Copy ``days`` (all by default) to ``target`` in files of about the target size.

    The streaming table is left unchanged, as its commit log would not track rewritten files. Each
    output file is written by its own task, so a large day is spread over the cluster, and no day
    gets more files than it had. Day partitions are overwritten, so reruns are idempotent.

    Raises:
        TableError: if a day of ``target`` has more rows than its source, as after a merge.
        ValidationError: if a compacted day's row count doesn't match its source.
    """
    if source.root.full_name() == target.root.full_name():
        raise TableError("A table cannot be compacted onto itself.")
    if target_file_bytes <= 0:
        raise ValueError("The target file size must be positive.")
    # Snapshot the source before listing file sizes. Even if the stream keeps writing, the sizes
    # then cover every day in the snapshot, and validation sees the same rows that were copied.
    source_df = RawTable(
        _create_bin_packing_session(source.spark, target_file_bytes), source.path
    ).read(days)
    if target.root.folder_values("year"):
        _require_no_loss(source_df, target.read(days))
    target_file_counts = {
        day: min(math.ceil(size_bytes / target_file_bytes), num_files)
        for day, num_files, size_bytes in _count_files_per_day(
            source.files(days)
        ).collect()
    }
    target.root.make_folder()
    for batch in batched(
        _repartition_for_output(source_df, target_file_counts), DAYS_PER_WRITE
    ):
        target.replace_days(reduce(DataFrame.union, batch), gather=False)
    _require_same_row_counts(source_df, target.read(days))


def describe_compaction(source: RawTable, target: RawTable) -> DataFrame:
    """Report each compacted day's row counts, time range, and file counts before and after."""
    data_columns = [name for name in target.schema.names if name not in target.folders]
    report = (
        target.read()
        .groupBy(*data_columns)
        .count()
        .groupBy("event_date")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_rows"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    for name, table in {"files_before": source, "files_after": target}.items():
        file_counts = _count_files_per_day(table.files()).select(
            "folder_date", col("files").alias(name)
        )
        same_day = col("event_date").eqNullSafe(col("folder_date"))
        report = report.join(file_counts, same_day, "left").drop("folder_date")
    return report


def _count_files_per_day(files: DataFrame) -> DataFrame:
    return files.groupBy("folder_date").agg(
        count("*").alias("files"), F.sum("size_bytes").alias("bytes")
    )


def _repartition_for_output(
    df: DataFrame, target_file_counts: Mapping[date | None, int]
) -> Iterator[DataFrame]:
    """Yield one DataFrame for all single-file days, then one for each larger day."""
    single_file_days = [
        day for day, num_files in target_file_counts.items() if num_files == 1
    ]
    if single_file_days:
        yield df.filter(in_day_partitions(single_file_days)).repartition(
            len(single_file_days), *RawTable.folders
        )
    for day, num_files in target_file_counts.items():
        if num_files > 1:
            yield df.filter(in_day_partitions([day])).coalesce(num_files)


def _create_bin_packing_session(
    spark: SparkSession, target_file_bytes: int
) -> SparkSession:
    """Return a copy of the session whose scans bin-pack files into tasks by size alone."""
    settings = {
        "spark.sql.files.maxPartitionBytes": str(target_file_bytes),
        "spark.sql.files.openCostInBytes": "1",
        # The per-day scans are similar, so let them reuse one generated class.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    return session_with(spark, settings)


def _require_no_loss(source_df: DataFrame, target_df: DataFrame) -> None:
    counts = _count_rows_per_day(source_df, "coming").unionByName(
        _count_rows_per_day(target_df, "present"), allowMissingColumns=True
    )
    surplus = (F.max("present") - F.max("coming")).alias("surplus")
    violation = counts.groupBy("day").agg(surplus).filter("surplus > 0").first()
    if violation is not None:
        raise TableError(
            f"The target has {violation.surplus} more rows of {violation.day} than the source, and "
            "compacting that day again would lose them."
        )


def _require_same_row_counts(source_df: DataFrame, target_df: DataFrame) -> None:
    mismatch = (
        _count_rows_per_day(source_df, "rows")
        .exceptAll(_count_rows_per_day(target_df, "rows"))
        .first()
    )
    if mismatch is not None:
        raise ValidationError(
            f"The compacted day {mismatch.day} should have {mismatch.rows} rows, but doesn't."
        )


def _count_rows_per_day(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(date_from_partition().alias("day")).agg(
        count("*").alias(count_col)
    )
