"""Conversion metrics: the login-to-purchase funnel and last-click attribution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    last,
    struct,
    try_divide,
    when,
)

from eventlake.functions.clock import DAY, plus_seconds, seconds_between, utc_date
from eventlake.functions.columns import all_not_null, is_type
from eventlake.operators.journeys import SESSION_ROWS_SQL, session_rows
from eventlake.operators.split_groups import BUCKET, split_by_time, split_with_lookback
from eventlake.schemas import SESSION_KEYS
from eventlake.sources.datasets import read_table

ATTRIBUTION_SECONDS = DAY

# Short enough to bound task size, and long enough that few clicks are replicated across buckets.
_TIME_BUCKET_SECONDS = 4 * DAY


def count_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per day that reach each funnel stage in order: login, view, click, purchase.

    Evaluating the stages sequentially would take four passes. Anchoring on the first login and
    the last purchase takes one: a session converts if its first view after that login is no later
    than its last click before that purchase.
    """
    session_window = Window.partitionBy(*SESSION_KEYS)
    first_view = col("first_view")
    last_click = col("last_click")
    post_login_view = when(
        first_view >= F.min("login").over(session_window), first_view
    )
    pre_purchase_click = when(
        last_click <= F.max("purchase").over(session_window), last_click
    )
    sessions = (
        _summarise_half_hours(events)
        .withColumn("view", coalesce(post_login_view, "view_after_login"))
        .withColumn(
            "buying_click", coalesce(pre_purchase_click, "click_before_purchase")
        )
        .groupBy(*SESSION_KEYS)
        .agg(
            utc_date(F.min("start_ts")).alias("start_date"),
            F.min("login").alias("login"),
            F.min("view").alias("view"),
            F.max("last_click").alias("last_click"),
            F.max("buying_click").alias("buying_click"),
        )
    )
    return (
        sessions.groupBy("start_date")
        .agg(
            count("*").alias("sessions"),
            count("login").alias("logged_in"),
            count("view").alias("viewed"),
            count_if(last_click >= col("view")).alias("clicked"),
            count_if(col("buying_click") >= col("view")).alias("purchased"),
        )
        .withColumn("conversion", try_divide("purchased", "logged_in"))
    )


def _summarise_half_hours(events: DataFrame) -> DataFrame:
    """Aggregate each 30-minute bucket of a session to the seven timestamps the funnel needs.

    The intermediate sets hold distinct timestamps, so each has at most 1,800 (one per second).
    """

    def timestamp_if_type(event_type: str) -> Column:
        return when(is_type(event_type), col("event_ts"))

    post_login_views = F.filter("views", lambda view_ts: view_ts >= col("login"))
    pre_purchase_clicks = F.filter(
        "clicks", lambda click_ts: click_ts <= col("purchase")
    )
    return (
        split_by_time(session_rows(events))
        .groupBy(*SESSION_KEYS, BUCKET)
        .agg(
            F.min("event_ts").alias("start_ts"),
            F.min(timestamp_if_type("login")).alias("login"),
            F.max(timestamp_if_type("purchase")).alias("purchase"),
            collect_set(timestamp_if_type("view")).alias("views"),
            collect_set(timestamp_if_type("click")).alias("clicks"),
        )
        .select(
            *SESSION_KEYS,
            "start_ts",
            "login",
            "purchase",
            array_min("views").alias("first_view"),
            array_min(post_login_views).alias("view_after_login"),
            array_max("clicks").alias("last_click"),
            array_max(pre_purchase_clicks).alias("click_before_purchase"),
        )
    )


def attribute_last_clicks(
    events: DataFrame, lookback_seconds: int = ATTRIBUTION_SECONDS
) -> DataFrame:
    """Attribute each purchase to the user's last clicked page in the lookback window, if any.

    Implements an as-of join without generating click-purchase pairs: the latest click is
    forward-filled over each user's distinct timestamps, in buckets of a few days.
    """
    valid_events = events.filter(all_not_null("user_id", "event_ts"))
    is_purchase = is_type("purchase")
    clicked_page = when(is_type("click"), col("page_id"))
    per_timestamp = (
        valid_events.filter(is_purchase | (is_type("click") & all_not_null("page_id")))
        .groupBy("user_id", "event_ts")
        .agg(
            F.min(clicked_page).alias("page_id"),
            F.max(is_purchase).alias("has_purchase"),
        )
    )
    click = when(all_not_null("page_id"), struct("event_ts", "page_id"))
    bucket_window = Window.partitionBy("user_id", BUCKET).orderBy("event_ts")
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    click_ts = col("last_click.event_ts")
    attributions = (
        split_with_lookback(per_timestamp, _TIME_BUCKET_SECONDS, lookback_seconds)
        .withColumn("last_click", last(click, ignorenulls=True).over(running_window))
        .filter(col("has_purchase") & ~col("is_lent"))
        .filter(click_ts >= plus_seconds("event_ts", -lookback_seconds))
        .select("user_id", "event_ts", "last_click")
    )
    return (
        valid_events.filter(is_purchase)
        .join(attributions, ["user_id", "event_ts"], "left")
        .select(
            "user_id",
            col("event_ts").alias("purchase_ts"),
            "product_id",
            "last_click.page_id",
            click_ts.alias("click_ts"),
            seconds_between(click_ts, "event_ts").alias("seconds_to_purchase"),
        )
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions at each stage of the login, view, click, purchase funnel."""
    return count_funnel(read_table(spark, data_dir, "raw_events"))


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the page the user last clicked in the preceding 24 hours."""
    return attribute_last_clicks(read_table(spark, data_dir, "raw_events"))


_NEXT_STAGE_SQL = """
SELECT user_id, session_id, min(event_ts) AS reached
FROM used JOIN {before} USING (user_id, session_id)
WHERE event_type = '{event_type}' AND event_ts >= {before}.reached GROUP BY ALL
"""

FUNNEL_SQL = f"""
WITH used AS ({SESSION_ROWS_SQL}),
starts AS (SELECT user_id, session_id, min(event_ts) AS reached FROM used GROUP BY ALL),
logins AS ({_NEXT_STAGE_SQL.format(before="starts", event_type="login")}),
views AS ({_NEXT_STAGE_SQL.format(before="logins", event_type="view")}),
clicks AS ({_NEXT_STAGE_SQL.format(before="views", event_type="click")}),
purchases AS ({_NEXT_STAGE_SQL.format(before="clicks", event_type="purchase")})
SELECT starts.reached::DATE AS start_date, count(*) AS sessions,
       count(logins.reached) AS logged_in, count(views.reached) AS viewed,
       count(clicks.reached) AS clicked, count(purchases.reached) AS purchased,
       purchased / nullif(logged_in, 0) AS conversion
FROM starts LEFT JOIN logins USING (user_id, session_id) LEFT JOIN views USING (user_id, session_id)
LEFT JOIN clicks USING (user_id, session_id) LEFT JOIN purchases USING (user_id, session_id)
GROUP BY 1
"""

LAST_CLICKS_SQL = """
WITH clicks AS (
    SELECT user_id, event_ts AS clicked_at, min(page_id) AS clicked_page FROM raw_events
    WHERE event_type = 'click' AND page_id IS NOT NULL GROUP BY ALL
), matched AS (
    SELECT *, clicked_at >= event_ts - INTERVAL 24 HOUR AS is_recent
    FROM (
        SELECT user_id AS buyer, event_ts, product_id FROM raw_events
        WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_ts IS NOT NULL
    ) ASOF LEFT JOIN clicks ON buyer = user_id AND event_ts >= clicked_at
)
SELECT buyer AS user_id, event_ts AS purchase_ts, product_id,
       CASE WHEN is_recent THEN clicked_page END AS page_id,
       CASE WHEN is_recent THEN clicked_at END AS click_ts,
       date_diff('second', click_ts, purchase_ts) AS seconds_to_purchase
FROM matched
"""
