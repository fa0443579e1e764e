"""Audience metrics: active users, growth accounting and cohort retention.

Each report first deduplicates to one row per user and day (or week), so per-user window partitions
are bounded by the date range regardless of how many events a user has.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
)

from eventlake.functions.clock import week_start
from eventlake.functions.columns import all_not_null, sum_if
from eventlake.sources.datasets import read_table

ACTIVE_WINDOW_DAYS = (1, 7, 28)


def get_user_active_days(events: DataFrame) -> DataFrame:
    """Return one row per user and day with at least one event."""
    user_day_keys = ("user_id", "event_date")
    return events.filter(all_not_null(*user_day_keys)).select(*user_day_keys).distinct()


def count_active_users(events: DataFrame) -> DataFrame:
    """Return exact active user counts over each day's trailing 1-, 7- and 28-day windows.

    Each user is counted once per date, using their most recent active day, which remains valid
    until their next one. Active days are aggregated by validity period first, so only the counts
    are exploded across the following dates, not individual users.
    """
    max_days = max(ACTIVE_WINDOW_DAYS)
    next_day = lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    validity_days = least(datediff(next_day, "event_date"), lit(max_days))
    return (
        get_user_active_days(events)
        .withColumn("stands_for", validity_days)
        .groupBy("event_date", "stands_for")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("stands_for") - 1)))
        .groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(
            *(
                sum_if(col("age") < n, "count").alias(f"active_{n}d")
                for n in ACTIVE_WINDOW_DAYS
            )
        )
        .filter(col("active_1d") > 0)
        .withColumn("stickiness", col("active_1d") / col(f"active_{max_days}d"))
    )


def compute_growth_accounting(events: DataFrame) -> DataFrame:
    """Count daily new, retained and returning users, and users lapsed since the previous day."""
    previous_day = lag("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    gap_days = col("pause")
    is_today = col("days_later") == 0
    return (
        get_user_active_days(events)
        .withColumn("pause", datediff("event_date", previous_day))
        .groupBy("event_date")
        .agg(
            count("*").alias("active"),
            count_if(gap_days.isNull()).alias("new"),
            count_if(gap_days == 1).alias("retained"),
            count_if(gap_days > 1).alias("returning"),
        )
        .withColumn("days_later", explode(lit([0, 1])))
        .groupBy(date_add("event_date", "days_later").alias("event_date"))
        .agg(
            sum_if(is_today, "active").alias("active_users"),
            sum_if(is_today, "new").alias("new_users"),
            sum_if(is_today, "retained").alias("retained_users"),
            sum_if(is_today, "returning").alias("returning_users"),
            (sum_if(~is_today, "active") - sum_if(is_today, "retained")).alias(
                "lapsed_users"
            ),
        )
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention rates for cohorts defined by each user's first active week."""
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        events.filter(all_not_null("user_id", "event_date"))
        .select("user_id", week_start("event_date").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .withColumn("week_no", (datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_no")
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_week", "week_no", cohort_size.alias("cohort_size"), "active_users"
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, weekly and monthly active users and stickiness (DAU/MAU) for each day."""
    return count_active_users(read_table(spark, data_dir, "raw_events"))


def user_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily user growth into new, retained, returning and lapsed users."""
    return compute_growth_accounting(read_table(spark, data_dir, "raw_events"))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into cohorts by first active week and report retention for each later week."""
    return compute_cohort_retention(read_table(spark, data_dir, "raw_events"))


_ACTIVE_DAYS_SQL = """
SELECT DISTINCT user_id, event_date AS day FROM raw_events
WHERE user_id IS NOT NULL AND event_date IS NOT NULL
"""

ACTIVE_USERS_SQL = f"""
WITH active AS ({_ACTIVE_DAYS_SQL})
SELECT event_date, count(*) FILTER (day = event_date) AS active_1d,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d, active_1d / active_28d AS stickiness
FROM (SELECT DISTINCT day AS event_date FROM active)
JOIN active ON day BETWEEN event_date - 27 AND event_date GROUP BY event_date
"""

USER_GROWTH_SQL = f"""
WITH active AS (
    SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM ({_ACTIVE_DAYS_SQL})
)
SELECT coalesce(today.day, yesterday.day + 1) AS event_date, count(today.day) AS active_users,
       count(*) FILTER (today.day = today.first_day) AS new_users,
       count(today.day) FILTER (yesterday.day IS NOT NULL) AS retained_users,
       active_users - new_users - retained_users AS returning_users,
       count(*) FILTER (today.day IS NULL) AS lapsed_users
FROM active AS today FULL JOIN active AS yesterday
    ON today.user_id = yesterday.user_id AND today.day = yesterday.day + 1
GROUP BY 1
"""

RETENTION_SQL = f"""
WITH active AS ({_ACTIVE_DAYS_SQL}), users AS (
    SELECT user_id, date_trunc('week', min(day))::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM active GROUP BY user_id
)
SELECT cohort_week, ((day - cohort_week) // 7)::INT AS week_no, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM active JOIN users USING (user_id) GROUP BY 1, 2, 3
"""
