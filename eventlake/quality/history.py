"""Queries and data quality checks for the append-only metrics history table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from eventlake.functions.clock import DAY, day_start, seconds_between
from eventlake.functions.columns import all_not_null, is_type, or_zero, sum_if
from eventlake.operators.split_groups import split_by_time, with_lag_lead
from eventlake.schemas import DAILY_TOTAL
from eventlake.sources.datasets import read_table

_METRIC_KEYS = ("process_date", "event_type")


def _report_struct() -> Column:
    """Build a struct of a run's metrics that sorts by run time, with the counts as tiebreakers."""
    return struct("processed_at", "event_count", "unique_users")


def get_latest_metrics(history: DataFrame) -> DataFrame:
    """Return the latest metrics and the number of ``runs`` for each date and event type."""
    return (
        history.groupBy(*_METRIC_KEYS)
        .agg(
            F.max(_report_struct()).alias("latest"),
            count_distinct("processed_at").alias("runs"),
        )
        .select(
            *_METRIC_KEYS,
            "latest.event_count",
            "latest.unique_users",
            "latest.processed_at",
            "runs",
        )
    )


def find_restatements(history: DataFrame) -> DataFrame:
    """Return metrics that differ from the previous run for the same date and event type."""
    return _compare_reports(history).filter(_is_restated())


def measure_cadence(history: DataFrame) -> DataFrame:
    """Compute the initial publication delay, last change time and run counts for each date.

    A run is idle if it added no event type and changed no metric. ``first_delay_s`` is measured
    from the end of the day, so it is negative if the first run happened before the day ended.
    """
    run_time = col("processed_at")
    return (
        _compare_reports(history)
        .groupBy("process_date", run_time)
        .agg(F.max(col("previous_at").isNull() | _is_restated()).alias("brought_news"))
        .groupBy("process_date")
        .agg(
            count("*").alias("runs"),
            count_if(~col("brought_news")).alias("idle_runs"),
            F.min(run_time).alias("first_run_at"),
            F.max(when(col("brought_news"), run_time)).alias("settled_at"),
        )
        .withColumn(
            "first_delay_s",
            seconds_between(day_start("process_date"), "first_run_at") - DAY,
        )
    )


def _is_restated() -> Column:
    return (col("event_change") != 0) | (col("user_change") != 0)


def _compare_reports(history: DataFrame) -> DataFrame:
    """Return each run's metrics per date and event type, with deltas from the prior run, if any."""
    run_metrics = history.groupBy(*_METRIC_KEYS, "processed_at").agg(
        F.max(_report_struct()).alias("report")
    )
    lagged = with_lag_lead(
        split_by_time(run_metrics, "processed_at"),
        _METRIC_KEYS,
        ["processed_at"],
        "report",
    )
    return lagged.select(
        *_METRIC_KEYS,
        "processed_at",
        col("previous.processed_at").alias("previous_at"),
        "report.event_count",
        "report.unique_users",
        (col("report.event_count") - col("previous.event_count")).alias("event_change"),
        (col("report.unique_users") - col("previous.unique_users")).alias(
            "user_change"
        ),
    )


def check_runs(history: DataFrame) -> DataFrame:
    """Validate each run: one total equal to the per-type sum, unique types, and users <= events."""
    run_keys = ("process_date", "processed_at")
    has_valid_user_count = col("unique_users").between(0, col("event_count"))
    per_type = history.groupBy(*run_keys, "event_type").agg(
        count("*").alias("rows"),
        F.sum("event_count").alias("events"),
        count_if(~has_valid_user_count).alias("impossible"),
    )
    is_total = col("event_type").eqNullSafe(DAILY_TOTAL)
    passed = (
        col("total_events").eqNullSafe(col("type_events"))
        & (col("repeated_types") == 0)
        & (col("impossible_rows") == 0)
    )
    return (
        per_type.groupBy(*run_keys)
        .agg(
            F.sum("rows").alias("row_count"),
            sum_if(is_total, "rows").alias("total_rows"),
            F.max(when(is_total & (col("rows") == 1), col("events"))).alias(
                "total_events"
            ),
            sum_if(~is_total, "events").alias("type_events"),
            count_if(col("rows") > 1).alias("repeated_types"),
            F.sum("impossible").alias("impossible_rows"),
        )
        .withColumn("passed", passed)
    )


def reconcile(history: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each date's latest published total with raw event counts and assign a ``status``."""
    published = (
        history.filter(is_type(DAILY_TOTAL))
        .groupBy("process_date")
        .agg(F.max(_report_struct()).alias("published"))
    )
    raw_counts = (
        events.filter(all_not_null("event_date"))
        .groupBy(col("event_date").alias("process_date"))
        .agg(
            count("*").alias("raw_count"), count_distinct("user_id").alias("raw_users")
        )
    )
    status = (
        when(col("published_events").isNull(), "unpublished")
        .when(
            (col("event_gap") == 0) & (col("published_users") == col("raw_users")),
            "match",
        )
        .when(col("raw_count") == 0, "no_raw")
        .otherwise("stale")
    )
    return (
        published.join(raw_counts, "process_date", "full")
        .select(
            "process_date",
            col("published.event_count").alias("published_events"),
            col("published.unique_users").alias("published_users"),
            or_zero("raw_count"),
            or_zero("raw_users"),
        )
        .withColumn("event_gap", col("raw_count") - col("published_events"))
        .withColumn("status", status)
    )


def latest_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the metrics history to the latest record for each date and event type."""
    return get_latest_metrics(read_table(spark, data_dir, "metrics_history"))


def metrics_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published metrics that a rerun changed, with their deltas."""
    return find_restatements(read_table(spark, data_dir, "metrics_history"))


def metrics_run_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the publication delay and the number of no-op reruns for each date."""
    return measure_cadence(read_table(spark, data_dir, "metrics_history"))


def validate_metrics_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the rows of every published run are consistent with each other."""
    return check_runs(read_table(spark, data_dir, "metrics_history"))


def reconcile_metrics_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published totals with raw events to find stale and unpublished dates."""
    return reconcile(
        read_table(spark, data_dir, "metrics_history"),
        read_table(spark, data_dir, "raw_events"),
    )


LATEST_METRICS_SQL = """
SELECT process_date, event_type, event_count, unique_users, processed_at,
       count(DISTINCT processed_at) OVER (PARTITION BY process_date, event_type) AS runs
FROM metrics_history
QUALIFY row_number() OVER (
    PARTITION BY process_date, event_type
    ORDER BY processed_at DESC, event_count DESC, unique_users DESC
) = 1
"""

RESTATEMENTS_SQL = """
WITH reports AS (
    SELECT * FROM metrics_history
    QUALIFY row_number() OVER (
        PARTITION BY process_date, event_type, processed_at
        ORDER BY event_count DESC, unique_users DESC
    ) = 1
)
SELECT process_date, event_type, processed_at, lag(processed_at) OVER runs AS previous_at,
       event_count, unique_users,
       event_count - lag(event_count) OVER runs AS event_change,
       unique_users - lag(unique_users) OVER runs AS user_change
FROM reports
WINDOW runs AS (PARTITION BY process_date, event_type ORDER BY processed_at)
QUALIFY event_change <> 0 OR user_change <> 0
"""

RUN_CADENCE_SQL = f"""
WITH news AS (
    SELECT process_date, processed_at FROM ({RESTATEMENTS_SQL})
    UNION SELECT process_date, min(processed_at) FROM metrics_history
    GROUP BY process_date, event_type
)
SELECT process_date, count(*) AS runs, count(*) - count(news.processed_at) AS idle_runs,
       min(runs.processed_at) AS first_run_at, max(news.processed_at) AS settled_at,
       floor(epoch(first_run_at))::BIGINT - epoch(process_date + 1)::BIGINT AS first_delay_s
FROM (SELECT DISTINCT process_date, processed_at FROM metrics_history) AS runs
LEFT JOIN news USING (process_date, processed_at) GROUP BY process_date
"""

RUN_CHECKS_SQL = """
SELECT process_date, processed_at, count(*) AS row_count,
       count(*) FILTER (is_total) AS total_rows,
       CASE WHEN total_rows = 1 THEN max(event_count) FILTER (is_total) END AS total_events,
       coalesce(sum(event_count) FILTER (NOT is_total), 0)::BIGINT AS type_events,
       count(*) FILTER (copy_no = 2) AS repeated_types,
       count(*) FILTER (unique_users < 0 OR unique_users > event_count) AS impossible_rows,
       total_rows = 1 AND total_events = type_events AND repeated_types = 0 AND impossible_rows = 0
           AS passed
FROM (
    SELECT *, event_type IS NOT DISTINCT FROM '_DAILY_TOTAL_' AS is_total,
           row_number() OVER (PARTITION BY process_date, processed_at, event_type) AS copy_no
    FROM metrics_history
) GROUP BY process_date, processed_at
"""

RECONCILED_DAYS_SQL = f"""
SELECT process_date, event_count AS published_events, unique_users AS published_users,
       coalesce(found_rows, 0) AS raw_count, coalesce(found_users, 0) AS raw_users,
       raw_count - event_count AS event_gap,
       CASE WHEN event_count IS NULL THEN 'unpublished'
            WHEN event_count = raw_count AND unique_users = raw_users THEN 'match'
            WHEN raw_count = 0 THEN 'no_raw' ELSE 'stale' END AS status
FROM (SELECT * FROM ({LATEST_METRICS_SQL}) WHERE event_type = '_DAILY_TOTAL_')
FULL JOIN (
    SELECT event_date AS process_date, count(*) AS found_rows,
           count(DISTINCT user_id) AS found_users
    FROM raw_events WHERE event_date IS NOT NULL GROUP BY ALL
) USING (process_date)
"""
