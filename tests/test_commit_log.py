"""Tests for the commit log, which keeps per-day read and write costs independent of table age."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from eventlake.plans.chain import run_chain
from eventlake.plans.daily import run_days
from eventlake.plans.refresh import find_count_mismatch_days
from eventlake.schemas import RAW_EVENTS
from eventlake.sources.calendar import ONE_DAY
from eventlake.sources.commits import COMMIT_LOG, DataFile, DayLog
from eventlake.sources.storage import StoragePath
from eventlake.sources.tables import MetricsTable, RawTable
from eventlake.streaming.landing import adopt
from eventlake.streaming.running import build_checkpointed_writer
from tests.building import (
    DAY,
    NOON,
    make_timestamp,
    list_data_files,
    make_event,
    make_df,
    land,
    make_message,
)
from tests.comparing import collect_sorted_rows

CORRUPT_BYTES = b"deliberately corrupted for the test"


@pytest.fixture
def raw(spark, tmp_path):
    return RawTable(spark, str(tmp_path / "raw"))


def test_day_with_many_commits_reads_few_log_records(spark, tmp_path, monkeypatch):
    log, expected_files = DayLog(StoragePath(spark, str(tmp_path))), []
    for batch_id in range(150):
        replaced_files = expected_files[:2] if batch_id in (20, 37) else []
        added_file = DataFile(f"{batch_id}.parquet", 1, batch_id, None, None, batch_id)
        log.add([added_file], replaced_files, "stream", batch_id)
        expected_files = [*expected_files[len(replaced_files) :], added_file]
        if batch_id < 45:
            assert sorted(log.files(), key=lambda file: file.batch_id) == expected_files
    log.add([DataFile("again.parquet", 1, 1, None, None, 149)], [], "stream", 149)

    opened_paths = []
    original_read = StoragePath.read_record
    monkeypatch.setattr(
        StoragePath,
        "read_record",
        lambda path: opened_paths.append(path) or original_read(path),
    )
    assert sorted(log.files(), key=lambda file: file.batch_id) == expected_files
    assert len(opened_paths) == (150).bit_count()
    assert log.latest().total_rows == sum(file.rows for file in expected_files)


def test_daily_job_and_chain_skip_log_records_of_other_days(spark, tmp_path, raw):
    land(
        raw,
        make_message(0, 1, "view", NOON),
        make_message(1, 2, "view", make_timestamp(days=-1)),
    )
    [other_day_record] = Path(raw.path, COMMIT_LOG, str(DAY - ONE_DAY)).rglob("*.json")
    other_day_record.write_bytes(CORRUPT_BYTES)
    metrics = MetricsTable(spark, str(tmp_path / "metrics"))
    assert run_days(raw, metrics, [DAY]).count() == 2
    assert run_chain(raw, metrics, [DAY + ONE_DAY]).first().status == "passed"


def test_finds_stale_days_without_reading_data_files(spark, tmp_path, raw):
    land(
        raw,
        make_message(0, 1, "view", NOON),
        make_message(1, 1, "view", NOON, timestamp=None),
    )
    for file in list_data_files(raw.path):
        file.write_bytes(CORRUPT_BYTES)
    assert find_count_mismatch_days(
        raw, MetricsTable(spark, str(tmp_path / "metrics"))
    ) == [DAY]


def test_retry_completes_partially_committed_batch_without_duplicates(raw, monkeypatch):
    original_add = DayLog.add

    def fail_on_second_day(log, *args):
        if log.folder.full_name().endswith(str(DAY + ONE_DAY)):
            raise OSError("a failure made up for the test")
        original_add(log, *args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DayLog, "add", fail_on_second_day)
        land(
            raw,
            make_message(0, 1, "view", NOON),
            make_message(1, 2, "view", make_timestamp(days=1)),
        )
    assert collect_sorted_rows(raw.read().select("user_id")) == [(1,)]
    land(raw)
    assert collect_sorted_rows(raw.read().select("user_id")) == [(1,), (2,)]


def test_spark_file_sink_table_can_be_read_and_migrated(spark, tmp_path, raw):
    make_df(spark, [make_event(1, "view", NOON)]).write.parquet(
        str(tmp_path / "source")
    )
    stream_df = spark.readStream.schema(RAW_EVENTS).parquet(str(tmp_path / "source"))
    writer = build_checkpointed_writer(
        stream_df, str(tmp_path / "old"), None
    ).partitionBy(*raw.folders)
    writer.start(raw.path, "parquet").awaitTermination()
    [committed_file] = list_data_files(raw.path)
    shutil.copy(
        committed_file, committed_file.with_name("part-of-a-crashed-task.parquet")
    )
    assert raw.read([DAY]).count() == 1
    adopt(raw)
    land(raw, make_message(0, 2, "view", NOON))
    assert collect_sorted_rows(raw.read([DAY]).select("user_id")) == [(1,), (2,)]
