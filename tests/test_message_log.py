"""Tests for offset assignment in the message log and for jobs that depend on offsets."""

from collections import defaultdict

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from eventlake.plans.publish import (
    EVENT_MESSAGES_SQL,
    publish_events,
    topic_log_receipts,
)
from eventlake.quality.topic import find_offset_gaps, find_out_of_order
from eventlake.schemas import APP_EVENTS
from eventlake.sources.messages import MessageFolder, MessageLog
from eventlake.sources.tables import RawTable
from eventlake.streaming.click_pairs import LiveClickPurchasePairs
from eventlake.streaming.landing import land_available
from tests.building import make_timestamp, list_data_files, make_df
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.observing import settings, watching_tasks


def app_events(spark, rows):
    defaults = {"event_type": "click", "session_no": 1}
    events = [
        defaults | {"user_id": user_id, "event_time": event_time}
        for user_id, event_time in rows
    ]
    return make_df(spark, events, APP_EVENTS)


def test_offsets_are_contiguous_from_zero_across_runs(spark, any_dir):
    receipts_df = topic_log_receipts(spark, any_dir)
    assert_matches_sql(receipts_df.select("key", "value"), EVENT_MESSAGES_SQL, any_dir)
    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for _, partition_no, offset_no, key, _ in collect_sorted_rows(receipts_df):
        offsets_by_partition[partition_no].append(offset_no)
        partitions_by_key[key].add(partition_no)
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(
        len(partitions) == 1
        for key, partitions in partitions_by_key.items()
        if key is not None
    )


def test_publish_orders_by_event_time_and_is_append_only(spark, tmp_path):
    log = MessageLog(str(tmp_path / "log"))
    raw = RawTable(spark, str(tmp_path / "raw"))
    files = set()
    for event_times in (
        [None, make_timestamp(5), make_timestamp(-5)],
        [],
        [make_timestamp(7), make_timestamp(6)],
    ):
        publish_events(
            app_events(spark, [(1, event_time) for event_time in event_times]), log
        )
        land_available(log.stream(spark), raw, str(tmp_path / "checkpoint"))
        assert files <= (files := list_data_files(log.path))
    assert raw.read().count() == 5
    assert find_offset_gaps(log.read(spark)).isEmpty()
    assert find_out_of_order(log.read(spark)).isEmpty()
    missing_timestamp_df = log.receipts(spark).filter(
        "NOT contains(string(value), 'timestamp')"
    )
    assert collect_sorted_rows(missing_timestamp_df.select("run_no", "offset_no")) == [
        (1, 2)
    ]
    with pytest.raises(ValueError, match="has 3 partitions"):
        publish_events(app_events(spark, []), MessageLog(log.path, partitions=4))


def test_offset_assignment_avoids_skew_for_identical_messages(spark, tmp_path):
    log = MessageLog(str(tmp_path))
    duplicates_df = app_events(spark, [(1, None)] * 8_000)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf), watching_tasks(spark) as tasks:
        publish_events(duplicates_df, log)
    assert max(task.received for task in tasks) < 2_000
    assert collect_sorted_rows(log.read(spark).select("offset_no")) == [
        (n,) for n in range(8_000)
    ]


def test_offset_based_jobs_reject_messages_without_offsets(spark, tmp_path):
    folder = MessageFolder(str(tmp_path / "messages"))
    publish_events(
        app_events(spark, [(1, make_timestamp(1)), (1, make_timestamp(0))]), folder
    )
    for audit in (find_offset_gaps, find_out_of_order):
        with pytest.raises((PySparkException, Py4JJavaError), match="has no offset"):
            audit(folder.read(spark)).collect()
    with pytest.raises(PySparkException, match="has no offset"):
        LiveClickPurchasePairs(spark, str(tmp_path / "live")).catch_up(
            folder.stream(spark)
        )
