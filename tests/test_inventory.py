"""Tests for file audits, run against a lake written by the real landing job."""

import shutil
from pathlib import Path

import pytest

from eventlake.functions.folders import LAKE_ROOT, METRICS_TABLE, RAW_TABLE
from eventlake.quality.files import (
    audit_sink_commits,
    landing_batch_profile,
    validate_metrics_files,
)
from eventlake.sources.datasets import read_table
from eventlake.sources.messages import MessageFolder
from eventlake.sources.tables import RawTable
from eventlake.streaming.landing import land_available
from tests.building import (
    DAY,
    NOON,
    make_timestamp,
    list_data_files,
    append_messages,
    make_event,
    make_df,
    land,
    make_message,
)
from tests.comparing import assert_rows_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def damaged(spark, tmp_path_factory):
    """Return a corrupted lake of four micro-batches (one empty) and its expected audit findings."""
    messages_dir = tmp_path_factory.mktemp("inbox")
    lake = tmp_path_factory.mktemp("home") / "a lake"
    raw = RawTable(spark, str(lake / RAW_TABLE))
    for day_offsets in ([0], [1], [], [2]):
        append_messages(
            messages_dir,
            [make_message(n, 1, "view", make_timestamp(days=n)) for n in day_offsets],
        )
        land_available(
            MessageFolder(str(messages_dir)).stream(spark),
            raw,
            str(lake / "checkpoint"),
        )

    intact_file, missing_file, truncated_file = sorted(list_data_files(raw.path))
    missing_file.unlink()
    truncated_file.write_bytes(b"")
    orphan_file = Path(
        shutil.copy(intact_file, intact_file.with_name("crashed.parquet"))
    )
    for name in ("empty.parquet", "a/b/c/d/.hidden"):
        file = lake / METRICS_TABLE / f"process_date={DAY}" / name
        file.parent.mkdir(parents=True)
        file.touch()
    problems = {
        missing_file: ("missing", 1),
        truncated_file: ("size_differs", 3),
        orphan_file: ("uncommitted", None),
    }
    return lake, problems


def to_inventory_path(lake, file):
    return f"{LAKE_ROOT}/{file.relative_to(lake)}"


def test_inventory_includes_hidden_empty_and_nested_files(spark, damaged):
    lake, _ = damaged
    files = [path for path in lake.rglob("*") if path.is_file()]
    assert_rows_equal(
        read_table(spark, str(lake), "lake_files").drop("modified_at"),
        [(to_inventory_path(lake, file), file.stat().st_size) for file in files],
    )


def test_audit_detects_missing_truncated_and_uncommitted_files(spark, damaged):
    lake, problems = damaged
    assert_rows_equal(
        audit_sink_commits(spark, str(lake)).select("file_path", "problem", "batch_id"),
        [
            (to_inventory_path(lake, file), *problem)
            for file, problem in problems.items()
        ],
    )


def test_validation_distinguishes_empty_files_from_missing_partition(spark, damaged):
    lake, _ = damaged
    validation_df = validate_metrics_files(
        spark, str(lake), DAY, make_timestamp(days=1).date()
    )
    assert collect_sorted_rows(validation_df.select("status")) == [
        ("empty_files",),
        ("no_folder",),
    ]


def test_file_keeps_batch_id_when_repeated_in_later_log_record(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    for offset_no in range(4):
        land(
            RawTable(spark, str(tmp_path / RAW_TABLE)),
            make_message(offset_no, 1, "view", NOON),
        )
    batches_df = landing_batch_profile(spark, str(tmp_path)).select("batch_id", "files")
    assert collect_sorted_rows(batches_df) == [(batch_id, 1) for batch_id in range(4)]


def test_batch_written_lake_has_no_sink_commits(spark, tmp_path):
    RawTable(spark, str(tmp_path / RAW_TABLE)).append(
        make_df(spark, [make_event(1, "view", NOON)])
    )
    assert read_table(spark, str(tmp_path), "sink_commits").isEmpty()
