"""Predict after a session's first minute whether it will contain a purchase."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from eventlake.functions.clock import MINUTE, plus_seconds, time_bucket
from eventlake.functions.columns import is_type
from eventlake.models.classifier import Classifier
from eventlake.operators.journeys import SESSION_ROWS_SQL, session_rows
from eventlake.schemas import SESSION_KEYS
from eventlake.sources.datasets import read_table
from eventlake.workspace import create_unique_dir, materialize

EARLY_WINDOW_SECONDS = MINUTE

# User history is bucketed at this interval, which caps it at 96 rows per user per day.
HISTORY_STEP_SECONDS = 15 * MINUTE

# Pseudocounts for smoothing each user's purchase share.
PRIOR_EVENTS = 20
PRIOR_PURCHASES = 1

FEATURES = (
    "purchase_share",
    "log_smoothed_share",
    "log_events_before",
    "clicked_early",
    "viewed_early",
)


def build_session_features(events: DataFrame) -> DataFrame:
    """Return each session's ``start_ts``, ``bought_at`` and features.

    The features flag clicks and views in the session's first minute, and summarise the user's
    events through the last 15-minute bucket that ended before the session started. Both are plain
    aggregations, so individual events are never shuffled.
    """
    session_events = session_rows(events)
    start_ts = F.min("event_ts")

    def first_event_ts(event_type: str) -> Column:
        return F.min(when(is_type(event_type), col("event_ts")))

    def has_early_event(event_type: str) -> Column:
        return when(
            first_event_ts(event_type) <= plus_seconds(start_ts, EARLY_WINDOW_SECONDS),
            1,
        ).otherwise(0)

    sessions_df = (
        session_events.groupBy(*SESSION_KEYS)
        .agg(
            start_ts.alias("start_ts"),
            first_event_ts("purchase").alias("bought_at"),
            has_early_event("click").alias("clicked_early"),
            has_early_event("view").alias("viewed_early"),
        )
        .withColumn("slot", time_bucket("start_ts", HISTORY_STEP_SECONDS))
    )
    return sessions_df.join(
        _build_user_history(session_events), ["user_id", "slot"]
    ).drop("slot")


def _build_user_history(events: DataFrame) -> DataFrame:
    """Compute prior-activity features for each 15-minute bucket in which a user was active."""
    bucket_counts_df = events.groupBy(
        "user_id", time_bucket("event_ts", HISTORY_STEP_SECONDS).alias("slot")
    ).agg(count("*").alias("events"), count_if(is_type("purchase")).alias("purchases"))
    user_window = Window.partitionBy("user_id").orderBy("slot")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    history_df = bucket_counts_df.withColumns(
        {
            name: zeroifnull(F.sum(name).over(preceding_window))
            for name in ("events", "purchases")
        }
    )
    smoothed_share = (col("purchases") + PRIOR_PURCHASES) / (
        col("events") + PRIOR_EVENTS
    )
    return history_df.select(
        "user_id",
        "slot",
        zeroifnull(try_divide("purchases", "events")).alias("purchase_share"),
        log(smoothed_share).alias("log_smoothed_share"),
        log1p("events").alias("log_events_before"),
    )


def score_sessions(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the data available at ``cutoff`` and score sessions starting at or after it."""
    sessions_df = materialize(
        build_session_features(events),
        create_unique_dir(events.sparkSession, "sessions"),
    )
    training_df = sessions_df.filter(
        plus_seconds("start_ts", EARLY_WINDOW_SECONDS) < cutoff
    ).withColumn("purchased", coalesce(col("bought_at") < cutoff, lit(False)))
    model = Classifier.fit(training_df, FEATURES, "purchased")
    return sessions_df.filter(col("start_ts") >= cutoff).select(
        *SESSION_KEYS,
        col("bought_at").isNotNull().alias("purchased"),
        model.chance().alias("purchase_score"),
    )


def session_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 1, 13, tzinfo=UTC),
) -> DataFrame:
    """Return the purchase probability and actual outcome of each session from ``cutoff`` on."""
    return score_sessions(read_table(spark, data_dir, "raw_events"), cutoff)


# DuckDB: each holdout session's actual outcome, with its user's prior purchase share as a baseline.
PURCHASE_AND_PAST_SHARE_SQL = f"""
WITH used AS ({SESSION_ROWS_SQL}), sessions AS (
    SELECT user_id, session_id, min(event_ts) AS start_ts,
           count(*) FILTER (event_type = 'purchase') > 0 AS purchased
    FROM used GROUP BY ALL
)
SELECT user_id, session_id, purchased, (
    SELECT coalesce(avg((event_type IS NOT DISTINCT FROM 'purchase')::INT), 0)
    FROM used WHERE used.user_id = sessions.user_id AND event_ts < start_ts
) AS past_share
FROM sessions WHERE start_ts >= DATE '2025-01-13'
"""
