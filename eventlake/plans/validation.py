"""Post-write validation of the partitions written by the daily job."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from eventlake.functions.columns import is_type, or_zero, sum_if
from eventlake.schemas import DAILY_TOTAL
from eventlake.sources.calendar import day_rows, days_in
from eventlake.sources.tables import MetricsTable


class ValidationError(Exception):
    """Raised when a job's output fails validation."""


def require_files(metrics_table: MetricsTable, days: Sequence[date]) -> None:
    """Raise ``ValidationError`` unless each day's partition has a non-empty Parquet file."""
    missing_days = set(days) - set(days_in(metrics_table.files(days), "folder_date"))
    if missing_days:
        formatted_days = ", ".join(day.isoformat() for day in sorted(missing_days))
        raise ValidationError(
            f"{metrics_table.path} has no Parquet file with content for {formatted_days}."
        )


def validate_days(metrics_table: MetricsTable, days: Sequence[date]) -> DataFrame:
    """Return each day's file count, size, row count and totals, and whether it ``passed``.

    A day passes if it has non-empty Parquet output and exactly one ``DAILY_TOTAL`` row, whose
    event count equals the sum over the other rows.
    """
    file_stats_df = (
        metrics_table.files(days)
        .groupBy(col("folder_date").alias("process_date"))
        .agg(
            count("*").alias("parquet_files"), F.sum("size_bytes").alias("total_bytes")
        )
    )
    is_total = coalesce(is_type(DAILY_TOTAL), lit(False))
    # A real event type can collide with DAILY_TOTAL. The true total is then the larger of the two.
    metric_stats_df = (
        metrics_table.read(days)
        .groupBy("process_date")
        .agg(
            count("*").alias("metric_rows"),
            F.max(when(is_total, col("event_count"))).alias("event_count"),
            F.max(when(is_total, col("unique_users"))).alias("unique_users"),
            count_if(is_total).alias("total_rows"),
            sum_if(~is_total, "event_count").alias("type_events"),
        )
    )
    passed = (
        (col("total_bytes") > 0)
        & (col("total_rows") == 1)
        & (col("event_count") == col("type_events"))
    )
    return (
        day_rows(metrics_table.spark, days, "process_date")
        .join(file_stats_df, "process_date", "left")
        .join(metric_stats_df, "process_date", "left")
        .select(
            "process_date",
            or_zero("parquet_files"),
            or_zero("total_bytes"),
            or_zero("metric_rows"),
            "event_count",
            "unique_users",
            coalesce(passed, lit(False)).alias("passed"),
        )
    )
