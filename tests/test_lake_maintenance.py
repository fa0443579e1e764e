"""Tests for the data written by compaction, deduplication, merge, recovery and quarantine jobs."""

from collections import Counter
from pathlib import Path

import pytest

from eventlake.plans.compaction import compact, describe_compaction
from eventlake.plans.deduplication import deduplicate
from eventlake.plans.merge import merge_messages
from eventlake.plans.quarantine import quarantine
from eventlake.plans.recovery import recover
from eventlake.plans.validation import ValidationError
from eventlake.schemas import MESSAGES
from eventlake.sources.calendar import ONE_DAY
from eventlake.sources.tables import RawTable, TableError
from tests.building import (
    DAY,
    NOON,
    make_timestamp,
    list_data_files,
    make_event,
    make_df,
    make_message,
    make_messages_with_values,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.observing import watching_tasks

NEXT_DAY = DAY + ONE_DAY


@pytest.fixture
def new_table(spark, tmp_path):
    return lambda name: RawTable(spark, str(tmp_path / name))


@pytest.fixture(scope="module")
def fragmented(spark, tmp_path_factory):
    """Create a table with three partitions of three files each. One has 900 identical rows."""
    table = RawTable(spark, str(tmp_path_factory.mktemp("fragmented")))
    for n in range(3):
        rows = [make_event(1, "view", NOON)] * 300
        rows += [
            make_event(n, None, make_timestamp(n, days=1)),
            make_event(n, "view", None),
        ]
        table.append(make_df(spark, rows))
    return table


def test_compaction_preserves_rows_and_is_idempotent(fragmented, new_table):
    target = new_table("compacted")
    for _ in range(2):
        compact(fragmented, target)
        assert_rows_equal(target.read(), collect_sorted_rows(fragmented.read()))
    assert_rows_equal(
        describe_compaction(fragmented, target),
        [
            (None, 3, 3, None, None, 3, 1),
            (DAY, 900, 1, NOON, NOON, 3, 1),
            (NEXT_DAY, 3, 3, make_timestamp(days=1), make_timestamp(2, days=1), 3, 1),
        ],
    )


def test_compaction_splits_large_partition_of_identical_rows_evenly(
    fragmented, new_table
):
    target = new_table("compacted")
    partition_bytes = sum(
        size
        for (size,) in collect_sorted_rows(fragmented.files([DAY]).select("size_bytes"))
    )
    compact(fragmented, target, [DAY], target_file_bytes=partition_bytes // 2 + 1)
    rows_per_file = Counter(
        collect_sorted_rows(target.read().select("_metadata.file_path"))
    )
    assert len(rows_per_file) == 2
    assert rows_per_file.total() == 900
    assert min(rows_per_file.values()) >= 300


def test_compaction_does_not_shuffle_large_partitions(spark, fragmented, new_table):
    target = new_table("compacted")
    max_file_bytes = max(
        file.stat().st_size for file in list_data_files(fragmented.path)
    )
    with watching_tasks(spark) as tasks:
        compact(fragmented, target, target_file_bytes=max_file_bytes)
    assert sum(task.received for task in tasks) < 100
    assert_rows_equal(target.read(), collect_sorted_rows(fragmented.read()))


def test_compaction_fails_validation_on_missing_rows(
    fragmented, new_table, monkeypatch
):
    target = new_table("compacted")
    original_replace_days = target.replace_days

    def write_with_missing_rows(df, gather):
        original_replace_days(df.filter("user_id > 0"), gather=gather)

    monkeypatch.setattr(target, "replace_days", write_with_missing_rows)
    with pytest.raises(ValidationError, match="should have 3 rows"):
        compact(fragmented, target)


def test_compaction_does_not_overwrite_merged_rows(spark, fragmented, new_table):
    target = new_table("compacted")
    compact(fragmented, target, [NEXT_DAY])
    target.append(make_df(spark, [make_event(9, "view", make_timestamp(days=1))]))
    with pytest.raises(TableError, match="1 more rows of 2025-01-16"):
        compact(fragmented, target)
    compact(fragmented, target, [DAY])
    assert target.read().count() == 904


def test_compaction_rejects_same_source_and_target(spark, fragmented):
    with pytest.raises(TableError, match="onto itself"):
        compact(fragmented, RawTable(spark, f"file:{fragmented.path}/"))


def test_deduplication_partitions_by_date_and_separates_null_timestamps(
    spark, tmp_path, new_table
):
    undated_events = [make_event(1, "view", None, event_timestamp="soon")] * 2
    dated_events = [
        make_event(None, "view", NOON),
        make_event(None, "view", NOON, key="other", event_date=None),
    ]
    undated_table = new_table("untimed")
    for _ in range(2):
        deduplicated_df = deduplicate(
            make_df(spark, dated_events + undated_events),
            str(tmp_path / "clean"),
            undated_table,
        )
        assert collect_sorted_rows(
            deduplicated_df.select("event_ts", "copies", "event_date")
        ) == [(NOON, 2, DAY)]
        assert_rows_equal(
            undated_table.read(), collect_sorted_rows(make_df(spark, undated_events))
        )
    assert (tmp_path / "clean" / "event_date=2025-01-15").is_dir()


def test_merge_writes_only_partitions_with_new_rows_and_is_idempotent(spark, new_table):
    lake = new_table("lake")
    undated_table = new_table("undated")
    existing = [make_event(None, "view", NOON)] * 2
    lake.append(make_df(spark, existing))
    files_before_merge = list_data_files(lake.path)
    incoming = [
        make_message(0, None, "view", NOON),
        make_message(1, 1, "view", NOON, timestamp="never"),
    ]
    incoming += [make_message(n, 2, "click", make_timestamp(days=1)) for n in (2, 3)]
    messages_df = make_df(spark, incoming, MESSAGES)

    assert_rows_equal(
        merge_messages(messages_df, lake, undated_table),
        [(DAY, 2, 1, 0, 2), (NEXT_DAY, 0, 2, 1, 1)],
    )
    assert_rows_equal(
        lake.read(),
        collect_sorted_rows(
            make_df(spark, [*existing, make_event(2, "click", make_timestamp(days=1))])
        ),
    )
    assert list_data_files(Path(lake.path, lake.folder_of(DAY))) == files_before_merge

    files_after_merge = list_data_files(lake.path)
    assert_rows_equal(
        merge_messages(messages_df, lake, undated_table),
        [(DAY, 2, 1, 0, 2), (NEXT_DAY, 1, 2, 0, 1)],
    )
    assert list_data_files(lake.path) == files_after_merge
    assert collect_sorted_rows(
        undated_table.read().select("user_id", "event_timestamp")
    ) == [(1, "never")]

    merge_messages(
        make_df(spark, [make_message(4, 3, "view", NOON, timestamp="")], MESSAGES),
        lake,
        undated_table,
    )
    assert collect_sorted_rows(
        undated_table.read().select("user_id", "event_timestamp")
    ) == [(1, "never"), (3, "")]


def test_merging_few_late_messages_does_not_shuffle_existing_partition(
    spark, new_table
):
    lake = new_table("lake")
    lake.append(
        make_df(spark, [make_event(user_id, "view", NOON) for user_id in range(20_000)])
    )
    late_df = make_df(
        spark, [make_message(n, 19_995 + n, "view", NOON) for n in range(10)], MESSAGES
    )
    with watching_tasks(spark) as tasks:
        assert_rows_equal(
            merge_messages(late_df, lake, new_table("aside")),
            [(DAY, 20_000, 10, 5, 20_005)],
        )
    assert sum(task.received for task in tasks) < 200


def test_recovery_writes_full_repaired_rows_without_modifying_raw_table(
    spark, new_table
):
    raw = new_table("raw")
    repairs = new_table("repairs")
    payload_fields = {"event_timestamp": "2025-01-16 01:00:00.9+13:00", "page_id": 4}
    unparseable_event = make_event(2, "view", None, event_timestamp="15/01/2025")
    raw.append(
        make_df(
            spark,
            [
                make_event(1, "view", None, **payload_fields),
                unparseable_event,
                make_event(3, "view", NOON),
            ],
        )
    )
    original_files = list_data_files(raw.path)
    for _ in range(2):
        recover(raw.read(), repairs)
        assert_rows_equal(
            repairs.read(),
            collect_sorted_rows(
                make_df(spark, [make_event(1, "view", NOON, **payload_fields)])
            ),
        )
    assert list_data_files(raw.path) == original_files


def test_quarantine_preserves_raw_payloads_without_duplicates(spark, tmp_path):
    # Synthetic, deliberately invalid payloads.
    reason_by_payload = {
        None: "empty",
        b"": "empty",
        b"\xff{": "malformed",
        b'{"timestamp": null, "user_id": "x"}': "no_timestamp",
        b'{"timestamp": 5, "user_id": "x"}': "bad_timestamp",
        b'{"timestamp": "2025-01-15T12:00:00", "page_id": 1.5}': "bad_field",
    }
    rows = make_messages_with_values(
        [*reason_by_payload, b'{"timestamp": "2025-01-15T12:00:00", "extra": 1}']
    )
    quarantine(make_df(spark, rows[:4], MESSAGES), str(tmp_path))
    quarantined_df = quarantine(make_df(spark, rows[2:], MESSAGES), str(tmp_path))
    assert_rows_equal(
        quarantined_df.select("value", "reason"), reason_by_payload.items()
    )


def test_quarantine_reads_only_partitions_for_input_dates(spark, tmp_path):
    quarantine(
        make_df(spark, make_messages_with_values([b""]), MESSAGES), str(tmp_path)
    )
    [other_partition_file] = list_data_files(tmp_path)
    other_partition_file.write_bytes(b"deliberately corrupted for the test")
    next_day_df = make_df(
        spark,
        [make_message(1, 1, "view", make_timestamp(days=1), timestamp="")],
        MESSAGES,
    )
    assert (
        quarantine(next_day_df, str(tmp_path))
        .filter(f"sent_date = '{NEXT_DAY}'")
        .count()
        == 1
    )


def test_quarantine_stores_each_identical_message_without_offset_once(spark, tmp_path):
    messages_without_offsets = [{"value": b"{", "partition_no": 0, "sent_at": NOON}] * 2
    for _ in range(2):
        quarantined_df = quarantine(
            make_df(spark, messages_without_offsets, MESSAGES), str(tmp_path)
        )
    assert (
        collect_sorted_rows(quarantined_df.select("offset_no", "reason"))
        == [(None, "malformed")] * 2
    )
