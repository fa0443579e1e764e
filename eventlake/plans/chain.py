"""The scheduled pipeline: check for yesterday's raw data, compute its metrics, then validate them.

Any scheduler can call it. A run's logical date is the day it is scheduled for, and the run
processes the previous day.
"""

import logging
import time
from collections.abc import Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, when

from eventlake.operators.metrics import DAILY_METRICS_SQL
from eventlake.plans.daily import (
    dataset_as_raw_table,
    new_metrics_table,
    publish_metrics,
)
from eventlake.plans.validation import validate_days
from eventlake.sources.calendar import ONE_DAY, day_rows
from eventlake.sources.tables import MetricsTable, RawTable

POLL_SECONDS = 30

logger = logging.getLogger(__name__)


def is_ready(raw: RawTable, day: date) -> bool:
    """Return whether the day's partition has a committed row. Orphan files don't count."""
    return raw.exists() and not raw.read([day]).isEmpty()


def wait_until_ready(raw: RawTable, day: date, wait_seconds: float) -> bool:
    """Poll until the day is ready or ``wait_seconds`` have elapsed, checking at least once."""
    deadline = time.monotonic() + wait_seconds
    while not is_ready(raw, day):
        remaining = deadline - time.monotonic()
        if remaining <= 0:
            return False
        time.sleep(min(POLL_SECONDS, remaining))
    return True


def run_chain(
    raw: RawTable,
    metrics: MetricsTable,
    logical_dates: Sequence[date],
    wait_seconds: float = 0,
) -> DataFrame:
    """Run the pipeline for each logical date and return one status row per date.

    ``status`` is ``no_data`` if the day wasn't ready, and otherwise ``passed`` or ``invalid``.
    A day that Spark could not read or write is invalid, and the cause is logged. Days are
    processed independently, and rerunning a day does not duplicate its rows.
    """
    published_days, failed_days = [], []
    for day in (logical_date - ONE_DAY for logical_date in logical_dates):
        try:
            if wait_until_ready(raw, day, wait_seconds):
                publish_metrics(raw.read([day]), metrics, [day])
                published_days.append(day)
        except (PySparkException, Py4JJavaError):
            logger.exception("The metrics of %s could not be published.", day)
            failed_days.append(day)

    status = (
        when(col("process_date").isin(failed_days), "invalid")
        .when(col("passed").isNull(), "no_data")
        .when(col("passed"), "passed")
        .otherwise("invalid")
    )
    return (
        day_rows(raw.spark, logical_dates, "logical_date")
        .withColumn("process_date", date_sub("logical_date", 1))
        .join(validate_days(metrics, published_days), "process_date", "left")
        .select(
            "logical_date",
            "process_date",
            status.alias("status"),
            "metric_rows",
            "event_count",
            "unique_users",
        )
    )


def daily_run_chain(
    spark: SparkSession,
    data_dir: str,
    logical_dates: Sequence[date] = (
        date(2024, 12, 19),
        date(2025, 1, 1),
        date(2025, 1, 6),
        date(2025, 1, 16),
    ),
) -> DataFrame:
    """Run the scheduled pipeline for several logical dates against one metrics table."""
    with dataset_as_raw_table(spark, data_dir) as raw:
        return run_chain(raw, new_metrics_table(spark), logical_dates)


CHAIN_OUTCOMES_SQL = f"""
WITH runs AS (
    SELECT unnest(['2024-12-19', '2025-01-01', '2025-01-06', '2025-01-16'])::DATE AS logical_date
), days AS (
    SELECT event_date AS day, count(*) AS event_count, count(DISTINCT user_id) AS unique_users
    FROM raw_events GROUP BY ALL
), written AS (
    SELECT process_date AS day, count(*) AS metric_rows,
           count(*) FILTER (event_type = '_DAILY_TOTAL_') AS total_rows
    FROM ({DAILY_METRICS_SQL.format(events="raw_events", days="SELECT day FROM days")})
    GROUP BY ALL
)
SELECT logical_date, logical_date - 1 AS process_date,
       CASE WHEN day IS NULL THEN 'no_data' WHEN total_rows = 1 THEN 'passed' ELSE 'invalid' END
           AS status,
       metric_rows, event_count, unique_users
FROM runs LEFT JOIN (days JOIN written USING (day)) ON day = logical_date - 1
"""
