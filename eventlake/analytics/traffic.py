"""Traffic over time: totals by day, hour, week and month, trends and anomalies."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from eventlake.functions.clock import (
    day_start,
    hour_of_day,
    hour_start,
    utc_date,
    week_start,
)
from eventlake.functions.columns import all_not_null, or_zero
from eventlake.operators.metrics import (
    DAILY_METRICS_SQL,
    TYPE_COUNTS,
    count_types,
    daily_metrics,
    aggregate_by_type,
)
from eventlake.schemas import SESSION_KEYS
from eventlake.sources.calendar import ONE_DAY, hour_rows, is_during, midnight
from eventlake.sources.datasets import read_table

BASELINE_DAYS = 7
ANOMALY_FACTOR = 3

_TYPE_AND_ENTITY_KEYS = ("is_total", "event_type", *SESSION_KEYS)


def summarise_days(events: DataFrame) -> DataFrame:
    """Count events and exact distinct users and sessions per date, including the null date."""
    return (
        _explode_user_and_session(events)
        .groupBy("event_date", "user_id", "session_id")
        .agg(count_if("is_user").alias("events"))
        .groupBy("event_date")
        .agg(
            F.sum("events").alias("total_events"),
            count("user_id").alias("total_unique_users"),
            count("session_id").alias("total_sessions"),
        )
    )


def roll_up_periods(events: DataFrame) -> DataFrame:
    """Compute exact event, user and session counts by hour, week and month, per type and in total.

    Each user or session is counted only in the first hour of a period in which it has an event of
    the type. This makes the hourly rows additive, so the exploded period rows are never shuffled.
    """
    hourly_counts = _count_hourly_by_entity(events.filter(all_not_null("event_ts")))
    is_first_in_period = (
        "{events} > 0 AND coalesce({events}_last_seen < period_start, true)"
    )
    return aggregate_by_type(
        _explode_periods(_with_last_seen(hourly_counts)),
        ["grain", "period_start"],
        event_count="sum({events}) FILTER (WHERE session_id IS NULL)",
        unique_users=f"count(user_id) FILTER (WHERE {is_first_in_period})",
        unique_sessions=f"count(session_id) FILTER (WHERE {is_first_in_period})",
    )


def _count_hourly_by_entity(events: DataFrame) -> DataFrame:
    """Compute hourly ``TYPE_COUNTS`` for each user and for each session.

    Rows with a null ``session_id`` are user-level (anonymous users included) and count every event
    once. Events are pre-aggregated before the explode so that the scan tasks hold fewer groups.
    """
    hourly_session_counts = count_types(
        events, *SESSION_KEYS, hour_start("event_ts").alias("hour")
    )
    return (
        _explode_user_and_session(hourly_session_counts)
        .filter(col("is_user") | all_not_null("session_id"))
        .groupBy(*_TYPE_AND_ENTITY_KEYS, "hour")
        .agg(*(F.sum(name).alias(name) for name in TYPE_COUNTS))
    )


def _with_last_seen(hourly_counts: DataFrame) -> DataFrame:
    """Add ``<count>_last_seen`` for each count: the entity's latest prior hour with such events.

    A window partition holds one row per hour, however many events, sessions or users it covers.
    """
    entity_window = Window.partitionBy(*_TYPE_AND_ENTITY_KEYS).orderBy("hour")
    preceding_window = entity_window.rowsBetween(Window.unboundedPreceding, -1)
    last_seen_cols = {
        f"{name}_last_seen": F.max(when(col(name) > 0, col("hour"))).over(
            preceding_window
        )
        for name in TYPE_COUNTS
    }
    # Repartition first: the window's own shuffle would carry each max() input as an extra column.
    return hourly_counts.repartition(*_TYPE_AND_ENTITY_KEYS).withColumns(last_seen_cols)


def _explode_periods(hourly_counts: DataFrame) -> DataFrame:
    day = utc_date("hour")
    period_starts = {
        "hour": col("hour"),
        "week": day_start(week_start(day)),
        "month": day_start(trunc(day, "month")),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return hourly_counts.select("*", inline(array(*periods)))


def _explode_user_and_session(df: DataFrame) -> DataFrame:
    """Explode each row into a user row (``is_user``) and a session row, nulling the other ID.

    Grouping by both IDs then yields distinct users and distinct sessions in one aggregation.
    Spark's default plan for two distinct counts and a sum expands each row into three instead.
    """
    is_user = col("is_user")
    return df.withColumn("is_user", explode(lit([True, False]))).withColumns(
        {
            "user_id": when(is_user, col("user_id")),
            "session_id": when(~is_user, col("session_id")),
        }
    )


def compute_daily_trends(events: DataFrame) -> DataFrame:
    """Compute daily counts per type, day-over-day and week-over-week changes and a 7-day mean."""
    date_window = Window.partitionBy("event_type").orderBy(unix_date("event_date"))

    def sum_events_between(start_offset: int, end_offset: int) -> Column:
        range_window = date_window.rangeBetween(start_offset, end_offset)
        return coalesce(F.sum("event_count").over(range_window), lit(0))

    def compute_relative_change(previous_count: Column) -> Column:
        return try_divide(col("event_count") - previous_count, previous_count)

    daily_total = F.sum("event_count").over(Window.partitionBy("event_date"))
    return (
        events.filter(all_not_null("event_date"))
        .groupBy("event_date", "event_type")
        .agg(count("*").alias("event_count"))
        .withColumns(
            {
                "day_share": col("event_count") / daily_total,
                "previous_day": sum_events_between(-1, -1),
                "previous_week": sum_events_between(-7, -7),
            }
        )
        .withColumns(
            {
                "day_change": compute_relative_change(col("previous_day")),
                "week_change": compute_relative_change(col("previous_week")),
                "mean_7d": sum_events_between(-6, 0) / 7,
            }
        )
    )


def flag_hourly_anomalies(
    events: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Label each hour in the date range as ``spike``, ``drop`` or ``normal``.

    The baseline is the median of the same hour over the previous seven days, so one outlier day
    doesn't distort the following week. Counts are joined to an hourly spine so outages get rows.
    """
    history_start = first_day - BASELINE_DAYS * ONE_DAY
    hourly_counts = (
        events.filter(is_during("event_ts", history_start, last_day))
        .groupBy(hour_start("event_ts").alias("hour_start"))
        .agg(count("*").alias("event_count"))
    )
    hour_window = Window.partitionBy(hour_of_day("hour_start")).orderBy("hour_start")
    prior_counts = collect_list("event_count").over(
        hour_window.rowsBetween(-BASELINE_DAYS, -1)
    )
    event_count = col("event_count")
    baseline = col("baseline")
    status = (
        when(event_count > ANOMALY_FACTOR * baseline, "spike")
        .when(ANOMALY_FACTOR * event_count < baseline, "drop")
        .otherwise("normal")
    )
    return (
        hour_rows(events.sparkSession, history_start, last_day)
        .join(hourly_counts, "hour_start", "left")
        .select("hour_start", or_zero("event_count"))
        .withColumn("baseline", get(sort_array(prior_counts), BASELINE_DAYS // 2))
        .filter(col("hour_start") >= midnight(first_day))
        .withColumn("status", status)
    )


def lake_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users per type and in total for every day, without publishing them."""
    return daily_metrics(read_table(spark, data_dir, "raw_events"))


def daily_summary_with_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily events, users and sessions, with a separate row for events that have no date."""
    return summarise_days(read_table(spark, data_dir, "raw_events"))


def period_metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics by hour, week and month, since daily distinct counts are not additive."""
    return roll_up_periods(read_table(spark, data_dir, "raw_events"))


def daily_type_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's event count per type with earlier days."""
    return compute_daily_trends(read_table(spark, data_dir, "raw_events"))


def hourly_traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 12, 9),
    last_day: date = date(2025, 1, 26),
) -> DataFrame:
    """Flag hourly traffic spikes and drops, including outages with no events."""
    return flag_hourly_anomalies(
        read_table(spark, data_dir, "raw_events"), first_day, last_day
    )


LAKE_DAILY_METRICS_SQL = DAILY_METRICS_SQL.format(
    events="raw_events",
    days="SELECT DISTINCT event_date FROM raw_events WHERE event_date IS NOT NULL",
)

DAY_SUMMARIES_SQL = """
SELECT event_date, count(*) AS total_events, count(DISTINCT user_id) AS total_unique_users,
       count(DISTINCT session_id) AS total_sessions
FROM raw_events GROUP BY ALL
"""

PERIOD_METRICS_SQL = """
SELECT grain, period_start, grouping(kind) = 1 AS is_total,
       CASE WHEN grouping(kind) = 1 THEN '_DAILY_TOTAL_' ELSE kind END AS event_type,
       count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions
FROM (
    SELECT grain, date_trunc(grain, event_ts) AS period_start, event_type AS kind,
           user_id, session_id
    FROM (SELECT *, unnest(['hour', 'week', 'month']) AS grain FROM raw_events)
    WHERE event_ts IS NOT NULL
) GROUP BY grain, period_start, ROLLUP (kind)
"""

TYPE_TRENDS_SQL = """
WITH counts AS (
    SELECT event_date, event_type, count(*) AS events,
           events / sum(events) OVER (PARTITION BY event_date) AS day_share
    FROM raw_events WHERE event_date IS NOT NULL GROUP BY event_date, event_type
)
SELECT own.event_date, own.event_type, own.events AS event_count, own.day_share,
       coalesce(max(past.events) FILTER (past.event_date = own.event_date - 1), 0) AS previous_day,
       coalesce(max(past.events) FILTER (past.event_date = own.event_date - 7), 0) AS previous_week,
       (event_count - previous_day) / nullif(previous_day, 0) AS day_change,
       (event_count - previous_week) / nullif(previous_week, 0) AS week_change,
       sum(past.events) FILTER (past.event_date > own.event_date - 7) / 7 AS mean_7d
FROM counts AS own JOIN counts AS past
    ON past.event_type IS NOT DISTINCT FROM own.event_type
   AND past.event_date BETWEEN own.event_date - 7 AND own.event_date
GROUP BY own.event_date, own.event_type, own.events, own.day_share
"""

HOURLY_ANOMALIES_SQL = """
WITH hours AS (
    SELECT hour_start, count(event_ts) AS event_count
    FROM generate_series(
        TIMESTAMPTZ '2024-12-02 00:00:00+00', TIMESTAMPTZ '2025-01-26 23:00:00+00', INTERVAL 1 HOUR
    ) AS calendar(hour_start)
    LEFT JOIN raw_events ON date_trunc('hour', event_ts) = hour_start GROUP BY ALL
)
SELECT hour_start, event_count,
       quantile_disc(event_count, 0.5) OVER (
           PARTITION BY hour(hour_start) ORDER BY hour_start
           ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
       ) AS baseline,
       CASE WHEN event_count > 3 * baseline THEN 'spike' WHEN 3 * event_count < baseline THEN 'drop'
            ELSE 'normal' END AS status
FROM hours QUALIFY hour_start >= TIMESTAMPTZ '2024-12-09 00:00:00+00'
"""
