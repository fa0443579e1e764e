"""Reports with one row per user: activity profiles, bot detection and identity resolution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    struct,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from eventlake.functions.clock import DAY, MINUTE
from eventlake.functions.columns import all_not_null, is_type, or_zero
from eventlake.operators.graphs import connected_components
from eventlake.operators.split_groups import (
    BUCKET,
    split_by_hash,
    split_with_lookback,
    with_group_aggregates,
)
from eventlake.schemas import PAGE_EVENT_TYPES, SESSION_KEYS
from eventlake.sources.datasets import read_table
from eventlake.workspace import create_unique_dir, materialize

BURST_EVENTS = 30
BURST_SECONDS = MINUTE

_COUNTED_TYPES = ("click", "view", "purchase")


def profile_users(events: DataFrame) -> DataFrame:
    """Compute each user's activity counts, first and last event, longest streak and favourite page.

    Days, sessions and pages are aggregated separately. All three results are partitioned by user,
    so joining them needs no extra shuffle.
    """
    user_events = events.filter(all_not_null("user_id"))
    count_cols = [
        "event_count",
        *(f"{event_type}_count" for event_type in _COUNTED_TYPES),
    ]
    rollup_aggs = [
        *(F.sum(name).alias(name) for name in count_cols),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_num = row_number().over(Window.partitionBy("user_id").orderBy("event_date"))
    activity = (
        user_events.groupBy("user_id", "event_date")
        .agg(
            count("*").alias("event_count"),
            *(
                count_if(is_type(name)).alias(f"{name}_count")
                for name in _COUNTED_TYPES
            ),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
        .withColumn("streak", unix_date("event_date") - row_num)
        .groupBy("user_id", "streak")
        .agg(*rollup_aggs, count("event_date").alias("days"))
        .groupBy("user_id")
        .agg(
            *rollup_aggs,
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
        )
    )
    session_counts = user_events.groupBy("user_id").agg(
        count_distinct("session_id").alias("sessions")
    )
    favourite_pages = (
        user_events.filter(is_type(*PAGE_EVENT_TYPES) & all_not_null("page_id"))
        .groupBy("user_id", "page_id")
        .count()
        .groupBy("user_id")
        .agg(F.min(struct(-col("count"), "page_id"))["page_id"].alias("favourite_page"))
    )
    return (
        activity.join(session_counts, "user_id", "left")
        .join(favourite_pages, "user_id", "left")
        .select(
            "user_id",
            *count_cols,
            "active_days",
            or_zero("sessions"),
            "first_ts",
            "last_ts",
            "longest_streak",
            "favourite_page",
        )
    )


def find_bursts(events: DataFrame, min_events: int = BURST_EVENTS) -> DataFrame:
    """Return peak rate and traffic totals for users with at least ``min_events`` in any minute.

    The sliding window is partitioned by user and day to bound partition size. The last minute of
    each day is copied into the next day's bucket so that windows spanning midnight are complete.
    """
    valid_events = events.filter(all_not_null("user_id", "event_ts"))
    counts_by_ts = valid_events.groupBy("user_id", "event_ts").count()
    window = Window.partitionBy("user_id", BUCKET).orderBy(unix_micros("event_ts"))
    # Subtracting two running sums is O(1) per row; a sliding frame is recomputed for every row.
    running_total, lagged_total = (
        F.sum("count").over(
            window.rangeBetween(Window.unboundedPreceding, -seconds * 1_000_000)
        )
        for seconds in (0, BURST_SECONDS)
    )
    minute_count = col("in_minute")
    burst = when(
        minute_count >= min_events, struct((-minute_count).alias("rank"), "event_ts")
    )
    user_stats = (
        split_with_lookback(counts_by_ts, DAY, BURST_SECONDS)
        .withColumn("in_minute", running_total - zeroifnull(lagged_total))
        .filter(~col("is_lent"))
        .groupBy("user_id", BUCKET)
        .agg(F.min(burst).alias("peak"), F.sum("count").alias("events"))
        .groupBy("user_id")
        .agg(
            F.min("peak").alias("peak"),
            count("peak").alias("burst_days"),
            F.sum("events").alias("event_count"),
        )
    )
    return user_stats.filter(col("burst_days") > 0).select(
        "user_id",
        (-col("peak.rank")).alias("peak_events"),
        col("peak.event_ts").alias("peak_ts"),
        "burst_days",
        "event_count",
        (col("event_count") / valid_events.select(count("*")).scalar()).alias(
            "traffic_share"
        ),
    )


def group_linked_users(events: DataFrame) -> DataFrame:
    """Group users into connected components by shared session ID, labelled by minimum user ID.

    Users sharing a session ID are linked to its minimum user ID rather than pairwise, so the edge
    count stays linear, not quadratic, even if a faulty client gives one ID to millions of users.
    """
    user_sessions = (
        events.filter(all_not_null("user_id")).select(*SESSION_KEYS).distinct()
    )
    user_sessions = materialize(
        user_sessions, create_unique_dir(events.sparkSession, "identities")
    )
    bucketed = split_by_hash(user_sessions.filter(col("session_id") != ""), "user_id")
    with_min_user = with_group_aggregates(
        bucketed, ["session_id"], source=(F.min, "user_id")
    )
    edges = with_min_user.select("source", col("user_id").alias("target"))
    components = connected_components(edges).toDF("user_id", "group_id", "group_size")
    return (
        user_sessions.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .select(
            "user_id",
            coalesce("group_id", "user_id").cast("int").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def user_activity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per user, summarising activity dates, volume and event types."""
    return profile_users(read_table(spark, data_dir, "raw_events"))


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bots: users who send at least 30 events within one minute."""
    return find_bursts(read_table(spark, data_dir, "raw_events"))


def user_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs linked by session IDs to measure how much user counts overstate people."""
    return group_linked_users(read_table(spark, data_dir, "raw_events"))


USER_PROFILES_SQL = """
WITH streaks AS (
    SELECT user_id, count(DISTINCT event_date) AS days
    FROM (
        SELECT user_id, event_date,
               event_date - (dense_rank() OVER (PARTITION BY user_id ORDER BY event_date))::INT
                   AS streak
        FROM raw_events
    ) GROUP BY user_id, streak
), pages AS (
    SELECT user_id, page_id, count(*) AS events FROM raw_events
    WHERE event_type IN ('click', 'view') AND page_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, count(*) AS event_count,
       count(*) FILTER (event_type = 'click') AS click_count,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       count(DISTINCT event_date) AS active_days, count(DISTINCT session_id) AS sessions,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       (SELECT max(days) FROM streaks WHERE streaks.user_id = e.user_id) AS longest_streak,
       (SELECT first(page_id ORDER BY events DESC, page_id) FROM pages
        WHERE pages.user_id = e.user_id) AS favourite_page
FROM raw_events AS e WHERE user_id IS NOT NULL GROUP BY user_id
"""

BURST_USERS_SQL = """
WITH counted AS (
    SELECT user_id, event_ts, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(event_ts)
        RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
    ) AS in_minute
    FROM raw_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT user_id, max(in_minute) AS peak_events,
       first(event_ts ORDER BY in_minute DESC, event_ts) AS peak_ts,
       count(DISTINCT event_ts::DATE) FILTER (in_minute >= 30) AS burst_days,
       count(*) AS event_count, event_count / (SELECT count(*) FROM counted) AS traffic_share
FROM counted GROUP BY user_id HAVING peak_events >= 30
"""

IDENTITY_GROUPS_SQL = """
WITH RECURSIVE holders AS (
    SELECT DISTINCT user_id, session_id FROM raw_events WHERE user_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.user_id AS member, b.user_id AS partner
    FROM holders AS a JOIN holders AS b USING (session_id) WHERE session_id <> ''
), connected(user_id, member) AS (
    SELECT user_id, user_id FROM holders
    UNION SELECT user_id, partner FROM connected JOIN links USING (member)
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM connected GROUP BY ALL
"""
