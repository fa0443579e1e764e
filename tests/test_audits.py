"""Tests that each data quality audit detects its target issue in synthetic data."""

import pytest
from pyspark.sql.functions import col

from eventlake.functions.clock import HOUR
from eventlake.quality.conformance import detect_type_drift
from eventlake.quality.files import profile_batches
from eventlake.quality.history import measure_cadence
from eventlake.quality.topic import profile_retries, evaluate_wait_times
from eventlake.schemas import EVENT_TYPES, MESSAGES, METRICS, SINK_COMMITS
from eventlake.sources.datasets import read_table
from tests.building import (
    DAY,
    NOON,
    make_timestamp,
    make_event,
    make_df,
    make_message,
    table,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows

SECONDS_TO_MIDNIGHT = 12 * HOUR


@pytest.mark.parametrize("lost", [None, *EVENT_TYPES])
def test_missing_event_type_is_flagged_as_drift_on_every_full_day(
    spark, sample_dir, lost
):
    events_df = read_table(spark, sample_dir, "raw_events")
    drift_df = detect_type_drift(events_df.filter(~col("event_type").eqNullSafe(lost)))
    drift_rows = collect_sorted_rows(
        drift_df.filter("event_count > 310").select("drifted", "drifted_type")
    )
    assert set(drift_rows) == {(lost is not None, lost)}


def test_low_volume_day_is_not_flagged_as_drift(spark):
    assert (
        not detect_type_drift(make_df(spark, [make_event(1, "view", NOON)] * 9))
        .first()
        .drifted
    )


def test_reruns_with_unchanged_metrics_count_as_no_ops(spark):
    counts_by_hour = {2: 5, 3: 5, 4: 6, 5: 6}
    runs = [
        (DAY, "view", n, 1, make_timestamp(SECONDS_TO_MIDNIGHT + hour * HOUR))
        for hour, n in counts_by_hour.items()
    ]
    cadence_df = measure_cadence(table(spark, runs, METRICS.toDDL()))
    assert_rows_equal(
        cadence_df,
        [
            (
                DAY,
                4,
                2,
                make_timestamp(SECONDS_TO_MIDNIGHT + 2 * HOUR),
                make_timestamp(SECONDS_TO_MIDNIGHT + 4 * HOUR),
                2 * HOUR,
            )
        ],
    )


def test_batch_profile_reports_multi_partition_and_missing_batches(spark):
    commits = [
        ("/day=1/a", 10, 7),
        ("/day=1/a", 10, 7),
        ("/day=1/b", 1, 10),
        ("/day=2/c", 2, 10),
    ]
    profile_df = profile_batches(table(spark, commits, SINK_COMMITS.toDDL()))
    assert_rows_equal(profile_df, [(7, 1, 10, 1, 0), (10, 2, 3, 2, 2)])


def test_longer_wait_misses_fewer_late_messages(spark):
    delays = [
        0,
        SECONDS_TO_MIDNIGHT - 1,
        SECONDS_TO_MIDNIGHT,
        SECONDS_TO_MIDNIGHT + 3 * HOUR,
    ]
    messages = [
        make_message(n, 1, "view", NOON, sent_at=make_timestamp(delay))
        for n, delay in enumerate(delays)
    ]
    tradeoff_df = evaluate_wait_times(make_df(spark, messages, MESSAGES), [0, 2, 6])
    assert_rows_equal(tradeoff_df, [(0, 2, 0.5, 1), (2, 1, 0.25, 1), (6, 0, 0.0, 0)])


def test_retry_profile_buckets_duplicates_by_delay(spark):
    delays = {1: [0], 2: [0, 60], 3: [0, 5, 2 * HOUR]}
    messages = [
        make_message(0, user, "view", NOON, make_timestamp(delay))
        for user in delays
        for delay in delays[user]
    ]
    assert_rows_equal(
        profile_retries(make_df(spark, messages, MESSAGES)),
        [(DAY, 3, 2, 3, 1, 1, 0, 2 * HOUR)],
    )
