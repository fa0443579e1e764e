"""Tests for quarantine replay and raw table schema evolution, using synthetic invalid messages."""

import pytest

from eventlake.operators.new_members import NewMember, with_new_fields
from eventlake.plans.evolution import NEWER_CLIENT_FIELDS, extend_schema
from eventlake.plans.quarantine import find_invalid_messages
from eventlake.plans.replay import replay
from eventlake.schemas import MESSAGES
from eventlake.sources.commits import DayLog
from eventlake.sources.tables import RawTable, TableError
from eventlake.streaming.landing import adopt
from tests.building import (
    NOON,
    make_timestamp,
    list_data_files,
    make_event,
    make_df,
    land,
    make_message,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows

TIMESTAMP_WITH_OFFSET = "2025-01-16 13:00:00+01:00"

# Each case: message, expected replay outcome, and (user_id, event_ts) of its raw row after replay.
CASES = [
    (make_message(0, 1, "view", NOON), None, (1, NOON)),
    (make_message(1, "002", "view", NOON), "replayed", (2, NOON)),
    (
        make_message(2, 3, "view", NOON, timestamp=None, ts=int(NOON.timestamp())),
        "replayed",
        (3, NOON),
    ),
    (make_message(3, 3, "view", NOON, timestamp=None), "held", (3, None)),
    (
        make_message(4, 4, "view", NOON, timestamp=TIMESTAMP_WITH_OFFSET),
        "replayed",
        (4, make_timestamp(days=1)),
    ),
    (
        make_message(5, 4, "view", NOON, timestamp=TIMESTAMP_WITH_OFFSET),
        "replayed",
        (4, make_timestamp(days=1)),
    ),
    (make_message(6, "-5", "view", NOON), "held", (None, NOON)),
    (make_message(7, 6, "view", NOON, page_id="2147483648"), "held", (6, NOON)),
    (
        make_message(8, 7, "view", NOON) | {"value": b'{"ts": 1736942400'},
        "held",
        (None, None),
    ),
]
SENT_MESSAGES = [message for message, _, _ in CASES]


@pytest.fixture
def raw(spark, tmp_path):
    return RawTable(spark, str(tmp_path / "raw"))


@pytest.fixture
def replay_of(spark, tmp_path, raw):
    def quarantine_and_replay(messages, *new_fields):
        invalid_df = find_invalid_messages(make_df(spark, messages, MESSAGES))
        return replay(invalid_df, raw, str(tmp_path / "outcomes"), new_fields)

    return quarantine_and_replay


def test_replay_recovers_from_partial_failure_and_is_idempotent(
    raw, replay_of, monkeypatch
):
    land(raw, *SENT_MESSAGES)
    original_add = DayLog.add

    def fail_on_undated_partition(log, *args):
        if log.folder.full_name().endswith("undated"):
            raise OSError("a failure made up for the test")
        original_add(log, *args)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(DayLog, "add", fail_on_undated_partition)
        replay_of(SENT_MESSAGES[:5])
    outcomes_df = replay_of(SENT_MESSAGES).select("offset_no", "outcome")
    assert_rows_equal(
        outcomes_df,
        [(message["offset_no"], outcome) for message, outcome, _ in CASES if outcome],
    )
    files_before = list_data_files(raw.path)
    replay_of(SENT_MESSAGES)
    assert list_data_files(raw.path) == files_before
    assert_rows_equal(
        raw.read().select("user_id", "event_ts"), [row for *_, row in CASES]
    )
    assert sum(raw.row_counts().values()) == len(CASES)


def test_replay_requires_landed_messages_and_preserves_added_columns(raw, replay_of):
    new_field = NewMember("theme", "string", "theme")
    message = make_message(1, "1", "view", NOON, theme="dark")
    land(raw, SENT_MESSAGES[0], new_members=[new_field])
    with pytest.raises(TableError, match="has not landed"):
        replay_of([message], new_field)
    land(raw, message, new_members=[new_field])
    with pytest.raises(TableError, match="theme"):
        replay_of([message])
    replay_of([message], new_field)
    assert_rows_equal(
        extend_schema(raw, [new_field]).read().select("user_id", "theme"),
        [(1, None), (1, "dark")],
    )


def test_partition_with_old_and_new_files_is_readable_with_either_schema(spark, raw):
    raw.append(
        make_df(spark, [make_event(1, "view", NOON), make_event(2, "view", None)])
    )
    old_files = {file: file.read_bytes() for file in list_data_files(raw.path)}
    valid_fields = {
        "app_version": " 1.0",
        "scroll": 1,
        "consent": False,
        "trials": ["b", "a", "b"],
    }
    mistyped_fields = {
        "app_version": "2",
        "scroll": {},
        "consent": [],
        "trials": [],
        "device": "phone",
    }
    adopt(raw)
    land(
        raw,
        make_message(
            0, 3, "view", NOON, **valid_fields, device={"form": "tv", "width": 2**31}
        ),
        make_message(1, 4, "view", NOON, **mistyped_fields),
        make_message(2, 5, "view", NOON) | {"value": b'{"app_version": "3", '},
        new_members=NEWER_CLIENT_FIELDS,
    )
    columns = ["key", *(field.column for field in NEWER_CLIENT_FIELDS)]
    assert collect_sorted_rows(
        extend_schema(raw, NEWER_CLIENT_FIELDS).read().select(columns)
    ) == [
        ("1", *[None] * 6),
        ("2", *[None] * 6),
        ("3", " 1.0", 1.0, False, ["b", "a", "b"], "tv", None),
        ("4", "2", None, None, [], None, None),
        ("5", *[None] * 6),
    ]
    assert raw.read().count() == 5
    assert all(file.read_bytes() == content for file, content in old_files.items())


def test_new_field_rejects_existing_column_name(spark):
    with pytest.raises(ValueError, match="taken: day"):
        with_new_fields(make_df(spark, [], MESSAGES), [NewMember("day", "int", "day")])
