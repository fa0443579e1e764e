"""Tests for message publishing and exactly-once ingestion into the raw table."""

import shutil
from functools import partial

import pytest

from eventlake.plans.publish import publish_events
from eventlake.schemas import APP_EVENTS, MESSAGES
from eventlake.sources.messages import MessageFolder, Topic, messages_from_records
from eventlake.sources.tables import RawTable, TableError
from eventlake.streaming.landing import count_landed_rows, start_landing
from tests import building
from tests.building import (
    DAY,
    NOON,
    list_data_files,
    append_messages,
    make_event,
    make_df,
    make_message,
    table,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.observing import get_physical_plan


@pytest.fixture
def raw(spark, tmp_path):
    return RawTable(spark, str(tmp_path / "raw"))


@pytest.fixture
def land(raw):
    return partial(building.land, raw)


def test_key_maps_to_same_partition_across_runs(spark, tmp_path):
    folder = MessageFolder(str(tmp_path))
    for event_type in ("view", "click"):
        rows = [{"user_id": user_id, "event_type": event_type} for user_id in range(30)]
        publish_events(make_df(spark, rows, APP_EVENTS), folder)
    partition_assignments = collect_sorted_rows(
        folder.read(spark).select("key", "partition_no")
    )
    assert len(partition_assignments) == 60
    assert len(set(partition_assignments)) == 30
    assert {partition for _, partition in partition_assignments} == {0, 1, 2}


def test_restart_lands_only_new_messages_and_tolerates_malformed_ones(land, raw):
    land(
        make_message(0, 1, "view", NOON),
        make_message(1, 1, "view", NOON) | {"value": b"{"},
    )
    land(
        make_message(2, 1, "view", NOON),
        make_message(3, 2, "view", NOON, timestamp="2025-02-30T00:00:00"),
    )
    land()
    assert_rows_equal(count_landed_rows(raw), [(DAY, 2, 1), (None, 2, 1)])


def test_batch_replayed_after_crash_lands_exactly_once(land, raw, tmp_path):
    land(make_message(0, 1, "view", NOON))
    shutil.rmtree(tmp_path / "checkpoint" / "commits")
    land(make_message(1, 2, "view", NOON))
    assert collect_sorted_rows(raw.read().select("user_id")) == [(1,), (2,)]
    assert len(list_data_files(raw.path)) == 2


def test_readers_ignore_uncommitted_files(land, raw):
    land(make_message(0, 1, "view", NOON))
    [committed_file] = list_data_files(raw.path)
    shutil.copy(
        committed_file, committed_file.with_name("part-of-a-crashed-task.parquet")
    )
    assert (
        raw.read().count() == raw.read([DAY]).count() == raw.files([DAY]).count() == 1
    )


def test_table_with_only_undated_rows_is_readable(land, raw):
    land(make_message(0, 1, "view", NOON, timestamp=None))
    assert collect_sorted_rows(raw.read().select("user_id", "year")) == [(1, None)]
    assert raw.read([DAY]).isEmpty()
    assert raw.days() == []


def test_streaming_table_rejects_batch_writes(spark, land, raw):
    land(make_message(0, 1, "view", NOON))
    with pytest.raises(TableError, match="belongs to a stream"):
        raw.append(make_df(spark, [make_event(2, "view", NOON)]))


def test_landing_fails_on_missing_checkpoint_to_prevent_data_loss(land, tmp_path):
    land(make_message(0, 1, "view", NOON))
    shutil.rmtree(tmp_path / "checkpoint")
    with pytest.raises(TableError, match="another checkpoint"):
        land(make_message(1, 2, "view", NOON))


def test_landing_rejects_batch_table_and_keeps_its_rows_visible(spark, land, raw):
    raw.append(make_df(spark, [make_event(2, "view", NOON)]))
    with pytest.raises(TableError, match="written by a batch job"):
        land(make_message(0, 1, "view", NOON))
    assert raw.read().count() == 1


def test_landing_query_runs_until_stopped(spark, tmp_path, raw):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    folder = MessageFolder(str(input_dir))
    query = start_landing(
        folder.stream(spark), raw, str(tmp_path / "checkpoint"), "0.2 seconds"
    )
    try:
        for user_id in (1, 2):
            publish_events(make_df(spark, [{"user_id": user_id}], APP_EVENTS), folder)
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_rows(raw.read().select("key")) == [("1",), ("2",)]


def test_reading_single_file_does_not_shuffle(spark, tmp_path):
    append_messages(
        tmp_path,
        [
            make_message(offset_no, offset_no, "view", NOON)
            for offset_no in range(50_000)
        ],
    )
    [file] = list_data_files(tmp_path)
    assert "Exchange" not in get_physical_plan(MessageFolder(str(file)).read(spark))


def test_topic_reads_from_earliest_and_fails_on_data_loss_unless_overridden():
    assert Topic("broker.invalid:9092").reader_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "user_events",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxRecordsPerPartition": "1000000",
    }
    lenient_topic = Topic(
        "broker.invalid:9092", skip_lost_offsets=True, max_messages_per_batch=64
    )
    options = lenient_topic.reader_options()
    assert (options["failOnDataLoss"], options["maxOffsetsPerTrigger"]) == (
        "false",
        "64",
    )


def test_converts_kafka_records_to_message_schema(spark):
    schema_ddl = "key binary, value binary, topic string, "
    schema_ddl += "partition int, offset long, timestamp timestamp"
    messages_df = messages_from_records(
        table(spark, [(b"1", b"{}", "events", 2, 7, NOON)], schema_ddl)
    )
    assert messages_df.schema == MESSAGES
    assert collect_sorted_rows(messages_df) == [(b"1", b"{}", 2, 7, NOON)]
