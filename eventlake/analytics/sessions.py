"""Sessionization by client session id, by inactivity gap and by login/logout pair."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from eventlake.functions.clock import WEEK, seconds_between, utc_date
from eventlake.functions.columns import all_not_null, is_type
from eventlake.operators.journeys import SESSION_ROWS_SQL, session_rows
from eventlake.operators.split_groups import split_by_time, with_lag_lead
from eventlake.operators.visits import VISIT_NUMBERS_SQL, number_visits, visit_slot
from eventlake.schemas import SESSION_KEYS
from eventlake.sources.datasets import read_table


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return each client session's time range, event counts, and entry and exit pages.

    Aggregates in two stages, by page and then by session. No event ordering is needed, so a very
    long session costs no more than the same number of rows across ordinary sessions.
    """
    has_page = col("page").isNotNull()
    per_page = (
        session_rows(events)
        .groupBy(*SESSION_KEYS, when(is_type("view"), col("page_id")).alias("page"))
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count("*").alias("events"),
            count_if(is_type("view")).alias("views"),
            count_if(is_type("purchase")).alias("purchases"),
        )
    )
    return per_page.groupBy(*SESSION_KEYS).agg(
        F.min("first_ts").alias("start_ts"),
        F.max("last_ts").alias("end_ts"),
        seconds_between(F.min("first_ts"), F.max("last_ts")).alias("duration_s"),
        F.sum("events").alias("event_count"),
        F.sum("views").alias("view_count"),
        F.sum("purchases").alias("purchase_count"),
        F.min(when(has_page, struct("first_ts", "page")))["page"].alias("entry_page"),
        F.max(when(has_page, struct("last_ts", "page")))["page"].alias("exit_page"),
        count("page").alias("distinct_pages"),
    )


def sessionize_visits(events: DataFrame) -> DataFrame:
    """Return each user's visits, numbered chronologically, with distinct session id counts.

    Visit numbers are assigned to 30-minute slots in a separate scan that omits session ids, so
    a user with many session ids does not concentrate them all in one task.
    """
    valid_events = events.filter(all_not_null("user_id", "event_ts"))
    time_range_aggs = [
        F.min("event_ts").alias("start_ts"),
        F.max("event_ts").alias("end_ts"),
    ]
    slots = number_visits(
        valid_events.groupBy("user_id", visit_slot()).agg(*time_range_aggs)
    )
    return (
        valid_events.groupBy("user_id", visit_slot(), "session_id")
        .count()
        .join(slots, ["user_id", "slot"])
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("count").alias("event_count"),
            count_distinct("session_id").alias("session_ids"),
        )
    )


def match_logins_to_logouts(events: DataFrame) -> DataFrame:
    """Return each login with its matching logout, if any, plus orphan logouts."""
    auth_events = (
        events.filter(is_type("login", "logout") & all_not_null("user_id", "event_ts"))
        .select("user_id", "event_ts", is_type("logout").alias("is_logout"))
        .distinct()
    )
    order_cols = ["event_ts", "is_logout"]
    bucketed_events = split_by_time(auth_events, piece_seconds=WEEK)
    with_adjacent = with_lag_lead(
        bucketed_events, ["user_id"], order_cols, struct(*order_cols)
    )

    is_logout = col("is_logout")
    is_closed = col("next.is_logout")
    logout_ts = when(is_logout, col("event_ts")).when(is_closed, col("next.event_ts"))
    outcome = (
        when(is_logout, "orphan_logout")
        .when(is_closed, "closed")
        .when(~is_closed, "superseded")
        .otherwise("open")
    )
    is_matched_logout = is_logout & col("previous.is_logout").eqNullSafe(False)
    return (
        with_adjacent.filter(~is_matched_logout)
        .select(
            "user_id",
            when(~is_logout, col("event_ts")).alias("login_ts"),
            logout_ts.alias("logout_ts"),
            outcome.alias("outcome"),
        )
        .withColumn("duration_s", seconds_between("login_ts", "logout_ts"))
    )


def find_daily_peak_concurrency(events: DataFrame) -> DataFrame:
    """Return each day's session count, peak concurrency and the time the peak was first reached.

    Session starts and ends are pre-aggregated per second, so the sweep-line window processes at
    most 86,400 rows per day.
    """
    is_start = col("is_opening")
    per_timestamp = (
        session_rows(events)
        .groupBy(utc_date("event_ts").alias("event_date"), *SESSION_KEYS)
        .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
        .withColumn("is_opening", explode(lit([True, False])))
        .withColumn(
            "instant", when(is_start, col("first_ts")).otherwise(col("last_ts"))
        )
        .groupBy("event_date", "instant")
        .agg(count_if(is_start).alias("opened"), count_if(~is_start).alias("closed"))
    )
    running_window = Window.partitionBy("event_date").orderBy("instant")
    # The end is inclusive: a session is still open at the timestamp of its last event.
    open_sessions = F.sum(col("opened") - col("closed")).over(running_window) + col(
        "closed"
    )
    return (
        per_timestamp.withColumn("open_now", open_sessions)
        .groupBy("event_date")
        .agg(
            F.sum("opened").alias("sessions"),
            F.max("open_now").alias("peak_sessions"),
            F.min(struct(-col("open_now"), "instant"))["instant"].alias("peak_ts"),
        )
    )


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each client session: time range, event counts, and entry and exit pages."""
    return summarise_sessions(read_table(spark, data_dir, "raw_events"))


def sessionize_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split user events into visits at inactivity gaps, as client session ids are unreliable."""
    return sessionize_visits(read_table(spark, data_dir, "raw_events"))


def login_logout_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair logins with logouts to measure signed-in time, and report unmatched events."""
    return match_logins_to_logouts(read_table(spark, data_dir, "raw_events"))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent sessions, for capacity planning."""
    return find_daily_peak_concurrency(read_table(spark, data_dir, "raw_events"))


SESSION_SUMMARIES_SQL = f"""
SELECT user_id, session_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       date_diff('second', start_ts, end_ts) AS duration_s, count(*) AS event_count,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       first(page_id ORDER BY event_ts, page_id) FILTER (is_page_view) AS entry_page,
       last(page_id ORDER BY event_ts, page_id) FILTER (is_page_view) AS exit_page,
       count(DISTINCT page_id) FILTER (is_page_view) AS distinct_pages
FROM (
    SELECT *, event_type = 'view' AND page_id IS NOT NULL AS is_page_view FROM ({SESSION_ROWS_SQL})
) GROUP BY user_id, session_id
"""

VISITS_SQL = f"""
SELECT user_id, visit_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       count(*) AS event_count, count(DISTINCT session_id) AS session_ids
FROM ({VISIT_NUMBERS_SQL.format(events="raw_events")}) GROUP BY ALL
"""

LOGIN_SPANS_SQL = """
WITH entries AS (
    SELECT *, lag(event_type) OVER in_order AS previous_type,
           lead(event_type) OVER in_order AS next_type, lead(event_ts) OVER in_order AS next_ts
    FROM (
        SELECT DISTINCT user_id, event_ts, event_type FROM raw_events
        WHERE event_type IN ('login', 'logout') AND user_id IS NOT NULL AND event_ts IS NOT NULL
    ) WINDOW in_order AS (PARTITION BY user_id ORDER BY event_ts, event_type)
)
SELECT user_id, event_ts AS login_ts, CASE WHEN next_type = 'logout' THEN next_ts END AS logout_ts,
       CASE next_type WHEN 'logout' THEN 'closed' WHEN 'login' THEN 'superseded' ELSE 'open' END
           AS outcome,
       date_diff('second', login_ts, logout_ts) AS duration_s
FROM entries WHERE event_type = 'login'
UNION ALL
SELECT user_id, NULL, event_ts, 'orphan_logout', NULL
FROM entries WHERE event_type = 'logout' AND previous_type IS DISTINCT FROM 'login'
"""

PEAK_SESSIONS_SQL = f"""
WITH spans AS (
    SELECT event_ts::DATE AS day, min(event_ts) AS first_ts, max(event_ts) AS last_ts
    FROM ({SESSION_ROWS_SQL}) GROUP BY event_ts::DATE, user_id, session_id
), openings AS (
    SELECT day, first_ts AS instant, count(*) AS opened FROM spans GROUP BY ALL
), open_at AS (
    SELECT day, instant, opened, count(*) AS open_now
    FROM openings JOIN spans USING (day) WHERE instant BETWEEN first_ts AND last_ts GROUP BY ALL
)
SELECT day AS event_date, sum(opened)::BIGINT AS sessions, max(open_now) AS peak_sessions,
       first(instant ORDER BY open_now DESC, instant) AS peak_ts
FROM open_at GROUP BY day
"""
