"""The daily job: aggregate raw events by day and publish the results to the metrics table."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventlake.operators.metrics import DAILY_METRICS_SQL, daily_metrics
from eventlake.sources.calendar import days_between
from eventlake.sources.datasets import load_raw_table, read_table
from eventlake.sources.tables import MetricsTable, RawTable
from eventlake.workspace import create_unique_dir, scratch_folder


def publish_metrics(
    events: DataFrame,
    metrics: MetricsTable,
    days: Sequence[date] | None = None,
    *,
    run_time: datetime | None = None,
    append: bool = False,
) -> None:
    """Write metrics for ``days`` (by default all that have events), timestamped with ``run_time``.

    A day without events gets a total row of zeros, which records that it was processed. Other days
    are never touched. A day's existing metrics are overwritten, so retries are safe, unless
    ``append`` is set to keep every run as history.
    """
    processed_at = lit(run_time or datetime.now(UTC))
    metrics_df = daily_metrics(events, days).withColumn("processed_at", processed_at)
    if days is None or len(days) > 1:
        # The output is small, but each day writes its own file. Spread that overhead across cores.
        parallelism = events.sparkSession.sparkContext.defaultParallelism
        metrics_df = metrics_df.repartition(parallelism, "process_date")
    write = metrics.append if append else metrics.replace_days
    write(metrics_df, gather=False)


def run_days(
    raw: RawTable,
    metrics: MetricsTable,
    days: Sequence[date],
    *,
    run_time: datetime | None = None,
    append: bool = False,
) -> DataFrame:
    """Publish and return metrics for ``days``, scanning only their raw partitions in one query."""
    publish_metrics(raw.read(days), metrics, days, run_time=run_time, append=append)
    return metrics.read(days)


@contextmanager
def dataset_as_raw_table(spark: SparkSession, data_dir: str) -> Iterator[RawTable]:
    """Load a dataset's ``raw_events`` into a temporary day-partitioned table, removed on exit."""
    with scratch_folder(spark, "raw") as folder:
        raw = RawTable(spark, folder)
        load_raw_table(data_dir, raw)
        yield raw


def new_metrics_table(spark: SparkSession) -> MetricsTable:
    """Create an empty metrics table in the workspace."""
    return MetricsTable(spark, create_unique_dir(spark, "metrics"))


def daily_metrics_job(
    spark: SparkSession, data_dir: str, day: date = date(2025, 1, 15)
) -> DataFrame:
    """Run the daily job for one day and return the rows that it published."""
    with dataset_as_raw_table(spark, data_dir) as raw:
        return run_days(raw, new_metrics_table(spark), [day])


def backfill_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 12, 1),
    last_day: date = date(2025, 1, 31),
) -> DataFrame:
    """Backfill a date range in one run, with zero totals for days without events."""
    with dataset_as_raw_table(spark, data_dir) as raw:
        published = run_days(
            raw, new_metrics_table(spark), days_between(first_day, last_day)
        )
    return published.drop("processed_at")


def replace_day_metrics(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2025, 1, 15),
    run_times: Sequence[datetime] = (
        datetime(2025, 2, 1, 2, 0, tzinfo=UTC),
        datetime(2025, 2, 1, 2, 5, tzinfo=UTC),
    ),
) -> DataFrame:
    """Rerun one day against the existing history, keeping only the last run for that day."""
    events = read_table(spark, data_dir, "raw_events")
    metrics = new_metrics_table(spark)
    metrics.append(read_table(spark, data_dir, "metrics_history"))
    for run_time in run_times:
        publish_metrics(events, metrics, [day], run_time=run_time)
    return metrics.read()


def append_metrics_runs(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[tuple[date, datetime]] = (
        (date(2025, 1, 15), datetime(2025, 1, 16, 2, 0, tzinfo=UTC)),
        (date(2025, 1, 15), datetime(2025, 1, 16, 2, 5, tzinfo=UTC)),
        (date(2025, 1, 16), datetime(2025, 1, 17, 2, 0, tzinfo=UTC)),
    ),
) -> DataFrame:
    """Append metrics for each ``(day, run_time)`` to one table, keeping every run as history."""
    events = read_table(spark, data_dir, "raw_events")
    metrics = new_metrics_table(spark)
    for day, run_time in runs:
        publish_metrics(events, metrics, [day], run_time=run_time, append=True)
    return metrics.read()


def empty_day_metrics(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = (date(2025, 1, 4), date(2025, 1, 5), date(2030, 1, 1)),
) -> DataFrame:
    """Run days sequentially. An empty day gets a zero total and leaves earlier days intact."""
    events = read_table(spark, data_dir, "raw_events")
    metrics = new_metrics_table(spark)
    for day in days:
        publish_metrics(events, metrics, [day])
    return metrics.read().drop("processed_at")


_LAKE_METRICS_SQL = DAILY_METRICS_SQL.format(
    events="raw_events", days="SELECT unnest({days})::DATE"
)
ONE_DAY_METRICS_SQL = _LAKE_METRICS_SQL.format(days="['2025-01-15']")
_NEXT_DAY_METRICS_SQL = _LAKE_METRICS_SQL.format(days="['2025-01-16']")

BACKFILLED_METRICS_SQL = _LAKE_METRICS_SQL.format(
    days="generate_series(DATE '2024-12-01', DATE '2025-01-31', INTERVAL 1 DAY)"
)

REPLACED_DAY_METRICS_SQL = f"""
SELECT *, TIMESTAMPTZ '2025-02-01 02:05:00+00' AS processed_at FROM ({ONE_DAY_METRICS_SQL})
UNION ALL BY NAME
SELECT * FROM metrics_history WHERE process_date <> DATE '2025-01-15'
"""

APPENDED_RUNS_SQL = f"""
SELECT *, TIMESTAMPTZ '2025-01-16 02:00:00+00' AS processed_at FROM ({ONE_DAY_METRICS_SQL})
UNION ALL SELECT *, TIMESTAMPTZ '2025-01-16 02:05:00+00' FROM ({ONE_DAY_METRICS_SQL})
UNION ALL SELECT *, TIMESTAMPTZ '2025-01-17 02:00:00+00' FROM ({_NEXT_DAY_METRICS_SQL})
"""

EMPTY_DAY_METRICS_SQL = _LAKE_METRICS_SQL.format(
    days="['2025-01-04', '2025-01-05', '2030-01-01']"
)
