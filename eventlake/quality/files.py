"""Read-only audits of a storage inventory. No audited file is opened, moved or deleted.

The inventory is a table, exported by the storage provider or listed by ``sources.inventory``, so
the audits run distributed and scale with the number of files in the lake.
"""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    when,
    zeroifnull,
)

from eventlake.functions.columns import or_zero, sum_if
from eventlake.functions.folders import METRICS_ROOT, RAW_ROOT, metrics_partition_path
from eventlake.operators.split_groups import split_by_number, with_lag_lead
from eventlake.plans.compaction import TARGET_FILE_BYTES
from eventlake.sources.calendar import day_rows, days_between
from eventlake.sources.datasets import read_table

SMALL_FILE_BYTES = 1024 * 1024


def check_metrics_folders(
    files: DataFrame, first_day: date, last_day: date, metrics_root: str = METRICS_ROOT
) -> DataFrame:
    """Check that each daily metrics partition exists and contains a non-empty Parquet file."""
    path = col("file_path")
    path_pattern = rf"(?s)\A{re.escape(metrics_root)}/([^/]+)/(.*)"
    is_data_file = regexp_extract(path, path_pattern, 2).rlike(r"\A[^/]*\.parquet\z")
    partition_stats = (
        files.filter(path.startswith(f"{metrics_root}/"))
        .groupBy(regexp_extract(path, path_pattern, 1).alias("folder"))
        .agg(
            count_if(is_data_file).alias("parquet_files"),
            sum_if(is_data_file, "size_bytes").alias("total_bytes"),
        )
    )
    status = (
        when(col("parquet_files").isNull(), "no_folder")
        .when(col("parquet_files") == 0, "no_files")
        .when(col("total_bytes") == 0, "empty_files")
        .otherwise("passed")
    )
    return (
        day_rows(files.sparkSession, days_between(first_day, last_day), "process_date")
        .join(
            partition_stats,
            metrics_partition_path(col("process_date")) == col("folder"),
            "left",
        )
        .select(
            "process_date",
            or_zero("parquet_files"),
            or_zero("total_bytes"),
            status.alias("status"),
        )
    )


def report_small_files(
    files: DataFrame, raw_root: str = RAW_ROOT, metrics_root: str = METRICS_ROOT
) -> DataFrame:
    """Report file statistics and the post-compaction file count per raw and metrics partition."""
    raw_pattern = rf"{re.escape(raw_root)}/year=[^/]+/month=[^/]+/day=[^/]+"
    metrics_pattern = rf"{re.escape(metrics_root)}/process_date=[^/]+"
    partition_path = regexp_extract(
        "file_path", rf"\A({raw_pattern}|{metrics_pattern})/[^/]*\.parquet\z", 1
    )
    target_files = greatest(ceil(F.sum("size_bytes") / TARGET_FILE_BYTES), lit(1))
    return (
        files.select(partition_path.alias("folder"), "size_bytes")
        .filter(col("folder") != "")
        .groupBy("folder")
        .agg(
            when(col("folder").rlike(rf"\A{raw_pattern}"), "raw")
            .otherwise("metrics")
            .alias("dataset"),
            count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            count_if(col("size_bytes") < SMALL_FILE_BYTES).alias("small_files"),
            F.max("size_bytes").alias("largest_bytes"),
            target_files.alias("target_files"),
        )
        .withColumn("needs_compaction", col("files") > col("target_files"))
    )


def compare_with_commits(
    files: DataFrame, commits: DataFrame, raw_root: str = RAW_ROOT
) -> DataFrame:
    """Return raw data files flagged as ``uncommitted``, ``missing`` or ``size_differs``."""
    path = col("file_path")
    is_raw_data = path.startswith(f"{raw_root}/") & path.endswith(".parquet")
    listed = files.filter(is_raw_data).select(
        path, col("size_bytes").alias("listed_bytes")
    )
    committed = commits.filter(is_raw_data).select(
        path, col("size_bytes").alias("committed_bytes"), "batch_id"
    )
    metadata_cols = ("listed_bytes", "committed_bytes", "batch_id")
    problem = (
        when(col("committed_bytes").isNull(), "uncommitted")
        .when(col("listed_bytes").isNull(), "missing")
        .when(col("listed_bytes") != col("committed_bytes"), "size_differs")
    )
    # A single aggregation matches both sides by path and deduplicates commit entries.
    return (
        listed.unionByName(committed, allowMissingColumns=True)
        .groupBy(path)
        .agg(*(F.max(col_name).alias(col_name) for col_name in metadata_cols))
        .select(path, problem.alias("problem"), *metadata_cols)
        .filter(col("problem").isNotNull())
    )


def profile_batches(commits: DataFrame) -> DataFrame:
    """Count each micro-batch's files, bytes and partitions, and the batch ids missing before it.

    A high partition count means late events are creating small files across many partitions. A
    missing id indicates a batch with no commit log entry.
    """
    partition_path = regexp_replace("file_path", r"/[^/]*\z", "")
    batches = (
        commits.distinct()
        .groupBy("batch_id")
        .agg(
            count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            count_distinct(partition_path).alias("folders"),
        )
    )
    lagged = with_lag_lead(
        split_by_number(batches, "batch_id"), [], ["batch_id"], "batch_id"
    )
    missing_before = zeroifnull(col("batch_id") - col("previous") - 1)
    return lagged.select(*batches.columns, missing_before.alias("missing_before"))


def validate_metrics_files(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 10, 21),
    last_day: date = date(2025, 1, 26),
) -> DataFrame:
    """Check that each daily metrics partition has at least one non-empty Parquet file."""
    return check_metrics_folders(
        read_table(spark, data_dir, "lake_files"), first_day, last_day
    )


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which daily partitions have small files and would benefit from compaction."""
    return report_small_files(read_table(spark, data_dir, "lake_files"))


def audit_sink_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uncommitted raw files, and committed files that are missing or have changed size."""
    return compare_with_commits(
        read_table(spark, data_dir, "lake_files"),
        read_table(spark, data_dir, "sink_commits"),
    )


def landing_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the landing job's output per micro-batch and any gaps in its commit log."""
    return profile_batches(read_table(spark, data_dir, "sink_commits"))


METRICS_FOLDER_CHECKS_SQL = """
WITH days AS (
    SELECT day::DATE AS process_date,
           '/data/processed/daily_metrics/process_date=' || day::DATE || '/' AS folder
    FROM generate_series(DATE '2024-10-21', DATE '2025-01-26', INTERVAL 1 DAY) AS calendar(day)
), entries AS (
    SELECT process_date, size_bytes, substr(file_path, length(folder) + 1) AS name,
           ends_with(name, '.parquet') AND NOT contains(name, '/') AS is_data
    FROM days LEFT JOIN lake_files ON starts_with(file_path, folder)
)
SELECT process_date, count(*) FILTER (is_data) AS parquet_files,
       coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS total_bytes,
       CASE WHEN count(name) = 0 THEN 'no_folder' WHEN parquet_files = 0 THEN 'no_files'
            WHEN total_bytes = 0 THEN 'empty_files' ELSE 'passed' END AS status
FROM entries GROUP BY process_date
"""

SMALL_FILES_SQL = """
WITH placed AS (
    SELECT size_bytes, regexp_replace(file_path, '/[^/]*$', '') AS folder,
           CASE WHEN folder SIMILAR TO '/data/raw/user_events/year=[^/]+/month=[^/]+/day=[^/]+'
                THEN 'raw'
                WHEN folder SIMILAR TO '/data/processed/daily_metrics/process_date=[^/]+'
                THEN 'metrics' END AS dataset
    FROM lake_files WHERE ends_with(file_path, '.parquet')
)
SELECT folder, dataset, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (size_bytes < 1048576) AS small_files, max(size_bytes) AS largest_bytes,
       greatest((total_bytes + 134217727) // 134217728, 1) AS target_files,
       files > target_files AS needs_compaction
FROM placed WHERE dataset IS NOT NULL GROUP BY folder, dataset
"""

COMMIT_PROBLEMS_SQL = """
SELECT file_path,
       CASE WHEN committed.size_bytes IS NULL THEN 'uncommitted'
            WHEN listed.size_bytes IS NULL THEN 'missing' ELSE 'size_differs' END AS problem,
       listed.size_bytes AS listed_bytes, committed.size_bytes AS committed_bytes, batch_id
FROM lake_files AS listed
FULL JOIN (SELECT DISTINCT * FROM sink_commits) AS committed USING (file_path)
WHERE starts_with(file_path, '/data/raw/user_events/') AND ends_with(file_path, '.parquet')
  AND listed.size_bytes IS DISTINCT FROM committed.size_bytes
"""

BATCH_PROFILE_SQL = """
SELECT batch_id, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
       count(DISTINCT regexp_replace(file_path, '/[^/]*$', '')) AS folders,
       coalesce(batch_id - lag(batch_id) OVER (ORDER BY batch_id) - 1, 0) AS missing_before
FROM (SELECT DISTINCT * FROM sink_commits) GROUP BY batch_id
"""
