"""Tests for exactness and shuffle cost of hourly, weekly and monthly metrics on synthetic data."""

from datetime import UTC, datetime, timedelta
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col

from eventlake.analytics.traffic import (
    PERIOD_METRICS_SQL,
    period_metrics_rollup,
    roll_up_periods,
)
from eventlake.functions.clock import HOUR
from eventlake.schemas import DAILY_TOTAL, EVENT_TYPES
from tests.building import NOON, make_timestamp, make_event, make_df, write_dataset
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.observing import settings, watching_tasks

NUM_SESSIONS = 6_000

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_rows_expanded_per_period_are_not_shuffled(spark):
    events_df = make_df(
        spark,
        (
            make_event(n, "view", NOON, session_id=f"sess_{n}")
            for n in range(NUM_SESSIONS)
        ),
    )
    with watching_tasks(spark) as tasks:
        roll_up_periods(events_df).toArrow()
    # Each session-hour row is shuffled once, and its derived user and session rows twice each.
    assert 0 < sum(task.received for task in tasks) < 5.1 * NUM_SESSIONS


@pytest.mark.parametrize(
    "shared",
    [{"user_id": 7}, {"user_id": None}, {"session_id": "sess_0"}, {"session_id": None}],
)
def test_hot_key_does_not_cause_task_skew(spark, shared):
    events = (
        make_event(n, "view", make_timestamp(n), session_id=f"sess_{n}") | shared
        for n in range(NUM_SESSIONS)
    )
    with settings(spark, MANY_PARTITIONS_CONF), watching_tasks(spark) as tasks:
        roll_up_periods(make_df(spark, events)).toArrow()
    assert 0 < max(task.received for task in tasks) < NUM_SESSIONS / 10


def test_users_and_sessions_count_once_per_event_type_across_hours(spark):
    event_types = ["view", "click", "view", None, "click", None]
    events = [
        make_event(1, event_type, make_timestamp(n * HOUR))
        for n, event_type in enumerate(event_types)
    ]
    weekly_df = roll_up_periods(make_df(spark, events)).filter(col("grain") == "week")
    assert_rows_equal(
        weekly_df.select(
            "event_type", "event_count", "unique_users", "unique_sessions"
        ),
        [
            (DAILY_TOTAL, 6, 1, 1),
            ("view", 2, 1, 1),
            ("click", 2, 1, 1),
            (None, 2, 1, 1),
        ],
    )


def test_handles_null_shared_and_duplicate_ids_in_weeks_spanning_two_months(
    spark, tmp_path
):
    year_starts = [datetime(year, 1, 1, tzinfo=UTC) for year in (1970, 2025)]
    timestamps = [
        year_start + timedelta(days=days, microseconds=micros)
        for year_start, days, micros in product(year_starts, range(-4, 7), (-1, 0))
    ]
    event_types = [*EVENT_TYPES, None, "", "VIEW", DAILY_TOTAL]
    combinations = product(
        [1, 2, 3, None], event_types, [*timestamps, None], ["sess_1", "1", "", None]
    )
    events = [
        make_event(user_id, event_type, timestamp, session_id=session_id)
        for user_id, event_type, timestamp, session_id in Random(1).sample(
            list(combinations), 400
        )
    ]
    data_dir = write_dataset(tmp_path, raw_events=events + events[::3])
    assert_matches_sql(
        period_metrics_rollup(spark, data_dir), PERIOD_METRICS_SQL, data_dir
    )


@pytest.mark.parametrize("events", [[], [make_event(1, "view", None)]])
def test_rollup_is_empty_without_timestamped_events(spark, events):
    assert roll_up_periods(make_df(spark, events)).isEmpty()
