"""Recompute daily metrics made stale by late-arriving events.

A late event lands in its event date's partition, whose metrics may already be published. Stale days
can be detected in two ways: from the micro-batches committed since a given batch ID, or by
comparing each day's row count with its published total, which needs no state from the last refresh.
On the landing job's table, both read one commit record per day and open no data files.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from eventlake.functions.columns import is_type
from eventlake.operators.codec import DECODED_MESSAGES_SQL
from eventlake.operators.metrics import DAILY_METRICS_SQL
from eventlake.plans.daily import new_metrics_table, publish_metrics
from eventlake.quality.history import get_latest_metrics
from eventlake.schemas import DAILY_TOTAL
from eventlake.sources.datasets import read_table, stream_messages
from eventlake.sources.tables import MetricsTable, RawTable, TableError
from eventlake.streaming.landing import land_available, last_batches
from eventlake.workspace import scratch_folder


def find_count_mismatch_days(
    raw_table: RawTable, metrics_table: MetricsTable
) -> list[date]:
    """Return the raw days whose latest published total is missing or differs from the row count.

    Ingestion is append-only, so these are exactly the days that it has made stale.
    """
    totals_df = get_latest_metrics(metrics_table.read().filter(is_type(DAILY_TOTAL)))
    published_counts = dict(totals_df.select("process_date", "event_count").collect())
    raw_counts = raw_table.row_counts()
    return sorted(
        day
        for day, count in raw_counts.items()
        if day and count != published_counts.get(day)
    )


def refresh_count_mismatch_days(
    raw_table: RawTable, metrics_table: MetricsTable
) -> list[date]:
    """Overwrite metrics for the days from ``find_count_mismatch_days`` and return those days."""
    stale_days = find_count_mismatch_days(raw_table, metrics_table)
    if stale_days:
        publish_metrics(raw_table.read(stale_days), metrics_table, stale_days)
    return stale_days


def refresh_stale_days(
    raw_table: RawTable,
    metrics_table: MetricsTable,
    *,
    since_batch: int = 0,
    history: DataFrame | None = None,
    run_time: datetime | None = None,
) -> list[date]:
    """Overwrite metrics for only the days with new rows and return those days.

    Args:
        raw_table: the table that the landing job writes.
        since_batch: the first micro-batch to treat as new. Pass the last batch ingested before the
            previous refresh, since it may not have committed to all its partitions by then.
        history: lake events stored outside ``raw_table``, if any. Stale days are recomputed from
            both sources.
    """
    if not raw_table.log.exists():
        raise TableError(
            f"No micro-batch has landed at {raw_table.path}. Refresh by row counts."
        )
    stale_days = [
        day
        for day, last_batch in last_batches(raw_table).items()
        if day and last_batch >= since_batch
    ]
    if stale_days:
        events_df = raw_table.read(stale_days)
        if history is not None:
            events_df = events_df.unionByName(history)
        publish_metrics(events_df, metrics_table, stale_days, run_time=run_time)
    return stale_days


def refresh_metrics_for_late_events(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2025, 1, 27, 2, tzinfo=UTC),
    refresh_run: datetime = datetime(2025, 2, 3, 2, tzinfo=UTC),
) -> DataFrame:
    """Publish the lake's daily metrics, ingest pending messages, then refresh the affected days."""
    history_df = read_table(spark, data_dir, "raw_events")
    metrics_table = new_metrics_table(spark)
    publish_metrics(history_df, metrics_table, run_time=first_run)
    with scratch_folder(spark, "landing") as work_dir:
        raw_table = RawTable(spark, f"{work_dir}/raw")
        land_available(
            stream_messages(spark, data_dir), raw_table, f"{work_dir}/checkpoint"
        )
        refresh_stale_days(
            raw_table, metrics_table, history=history_df, run_time=refresh_run
        )
    return metrics_table.read()


_LAKE_DAYS_SQL = "SELECT DISTINCT event_date FROM lake WHERE event_date IS NOT NULL"

REFRESHED_METRICS_SQL = f"""
WITH landed AS ({DECODED_MESSAGES_SQL}), lake AS (
    SELECT event_date, event_type, user_id FROM raw_events
    UNION ALL SELECT event_date, event_type, user_id FROM landed
)
SELECT *, CASE WHEN process_date IN (SELECT event_date FROM landed)
               THEN TIMESTAMPTZ '2025-02-03 02:00:00+00'
               ELSE TIMESTAMPTZ '2025-01-27 02:00:00+00' END AS processed_at
FROM ({DAILY_METRICS_SQL.format(events="lake", days=_LAKE_DAYS_SQL)})
"""
