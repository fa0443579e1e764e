"""Tests for the daily job, its task chain, the metrics refresh and the tables they use."""

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eventlake.operators.metrics import daily_metrics
from eventlake.plans import chain
from eventlake.plans.daily import ONE_DAY_METRICS_SQL, daily_metrics_job, run_days
from eventlake.plans.end_to_end import run_end_to_end
from eventlake.plans.refresh import refresh_count_mismatch_days, refresh_stale_days
from eventlake.plans.validation import ValidationError, require_files, validate_days
from eventlake.schemas import APP_EVENTS, DAILY_TOTAL, METRICS
from eventlake.sources.calendar import ONE_DAY, days_between
from eventlake.sources.tables import MetricsTable, RawTable, TableError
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
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_sorted_rows

NEXT_DAY = DAY + ONE_DAY
METRIC_COLUMNS = ("process_date", "event_type", "event_count", "unique_users")


@pytest.fixture
def raw(spark, tmp_path):
    table = RawTable(spark, str(tmp_path / "raw"))
    rows = [
        make_event(1, "view", NOON),
        make_event(1, "view", NOON),
        make_event(2, "click", make_timestamp(days=1)),
    ]
    table.append(make_df(spark, [*rows, make_event(3, "view", None)]))
    return table


@pytest.fixture
def metrics(spark, tmp_path):
    return MetricsTable(spark, str(tmp_path / "metrics"))


def corrupt_data_files(directory):
    for file in list_data_files(directory):
        file.write_bytes(b"deliberately corrupted for the test")


def test_metrics_count_events_with_null_user_or_event_type(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, None), (2, "A"), (3, DAILY_TOTAL)]
    metrics_df = daily_metrics(
        make_df(
            spark,
            [make_event(user_id, event_type, NOON) for user_id, event_type in rows],
        )
    )
    assert_rows_equal(
        metrics_df.drop("process_date"),
        [
            (None, 1, 1),
            ("a", 3, 1),
            ("A", 1, 1),
            (DAILY_TOTAL, 1, 1),
            (DAILY_TOTAL, 6, 3),
        ],
    )


def test_daily_job_publishes_metrics_with_single_run_time(spark, any_dir):
    started_at = datetime.now(UTC)
    published_df = daily_metrics_job(spark, any_dir)
    assert_matches_sql(
        published_df.select(*METRIC_COLUMNS), ONE_DAY_METRICS_SQL, any_dir
    )
    [(run_time,)] = collect_sorted_rows(published_df.select("processed_at").distinct())
    assert started_at <= run_time <= datetime.now(UTC)


def test_tables_use_expected_partition_paths_and_snappy(raw, metrics):
    run_days(raw, metrics, [DAY])
    null_partition = "__HIVE_DEFAULT_PARTITION__"
    assert {
        str(file.parent.relative_to(raw.path)) for file in list_data_files(raw.path)
    } == {
        "year=2025/month=1/day=15",
        "year=2025/month=1/day=16",
        f"year={null_partition}/month={null_partition}/day={null_partition}",
    }
    [metrics_file] = list_data_files(metrics.path)
    assert metrics_file.parent.name == "process_date=2025-01-15"
    assert pq.read_metadata(metrics_file).row_group(0).column(0).compression == "SNAPPY"


def test_run_reads_only_requested_partition(raw, metrics):
    corrupt_data_files(Path(raw.path, raw.folder_of(NEXT_DAY)))
    published_df = run_days(raw, metrics, [DAY])
    assert_rows_equal(
        published_df.select(*METRIC_COLUMNS),
        [(DAY, "view", 2, 1), (DAY, DAILY_TOTAL, 2, 1)],
    )


def test_rerun_overwrites_only_requested_partition(raw, metrics):
    run_days(raw, metrics, [DAY, NEXT_DAY], run_time=make_timestamp(1))
    other_day_files = list_data_files(Path(metrics.path, metrics.folder_of(NEXT_DAY)))
    run_days(raw, metrics, [DAY], run_time=make_timestamp(2))
    assert_rows_equal(
        metrics.read().select("process_date", "processed_at"),
        [(DAY, make_timestamp(2)), (NEXT_DAY, make_timestamp(1))] * 2,
    )
    assert other_day_files < list_data_files(metrics.path)


def test_interrupted_backfill_can_be_rerun(raw, metrics):
    days = days_between(DAY - ONE_DAY, NEXT_DAY)
    run_days(raw, metrics, days[:2])
    totals_df = run_days(raw, metrics, days).filter(f"event_type = '{DAILY_TOTAL}'")
    assert_rows_equal(
        totals_df.select("process_date", "event_count"),
        zip(days, [0, 2, 1], strict=True),
    )


def test_empty_metrics_table_reads_with_expected_schema(metrics):
    for df in (metrics.read(), metrics.read([DAY])):
        assert df.schema == METRICS
        assert df.isEmpty()


def test_missing_raw_table_raises_and_writes_nothing(spark, tmp_path, metrics):
    with pytest.raises(TableError, match="no raw table at .*absent"):
        run_days(RawTable(spark, str(tmp_path / "absent")), metrics, [DAY])
    assert not metrics.exists()


def test_validation_detects_mismatched_totals_and_missing_days(spark, metrics):
    counts = [(DAY, "view", 2), (DAY, None, 1), (DAY, DAILY_TOTAL, 3)]
    counts += [(NEXT_DAY, "view", 2), (NEXT_DAY, DAILY_TOTAL, 3)]
    rows = [dict(zip(METRICS.names, (*row, 1, NOON), strict=True)) for row in counts]
    metrics.append(make_df(spark, rows, METRICS))
    days = [DAY, NEXT_DAY, date(2030, 1, 1)]
    validation_df = validate_days(metrics, days).select("process_date", "passed")
    assert_rows_equal(validation_df, zip(days, [True, False, False], strict=True))
    with pytest.raises(ValidationError, match="for 2030-01-01"):
        require_files(metrics, days)


def test_partition_with_only_empty_files_fails_validation(metrics):
    partition_dir = Path(metrics.path, metrics.folder_of(DAY))
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0.parquet").touch()
    assert collect_sorted_rows(
        validate_days(metrics, [DAY]).select("total_bytes", "passed")
    ) == [(0, False)]


def test_partition_with_only_hidden_files_is_not_ready(raw):
    day = date(2025, 1, 5)
    partition_dir = Path(raw.path, raw.folder_of(day))
    partition_dir.mkdir()
    (partition_dir / ".part-0.parquet.crc").write_bytes(b"crc")
    assert chain.is_ready(raw, DAY)
    assert not chain.is_ready(raw, day)


def test_chain_waits_for_late_partition(spark, raw, metrics, monkeypatch):
    def append_late_event(_seconds):
        raw.append(make_df(spark, [make_event(5, "view", make_timestamp(days=5))]))

    monkeypatch.setattr(chain.time, "sleep", append_late_event)
    outcomes_df = chain.run_chain(raw, metrics, [DAY + 6 * ONE_DAY], wait_seconds=600)
    assert collect_sorted_rows(outcomes_df.select("status", "event_count")) == [
        ("passed", 1)
    ]


def test_chain_continues_after_failed_day_and_retry_is_idempotent(raw, metrics):
    corrupt_data_files(Path(raw.path, raw.folder_of(DAY)))
    for _ in range(2):
        outcomes_df = chain.run_chain(
            raw, metrics, days_between(DAY, DAY + 2 * ONE_DAY)
        )
        assert collect_sorted_rows(
            outcomes_df.select("process_date", "status", "metric_rows")
        ) == [
            (DAY - ONE_DAY, "no_data", None),
            (DAY, "invalid", None),
            (NEXT_DAY, "passed", 2),
        ]
    assert metrics.read().count() == 2


def test_refresh_recomputes_only_days_in_new_batches(spark, tmp_path, raw, metrics):
    with pytest.raises(TableError, match="by row counts"):
        refresh_stale_days(raw, metrics)
    landed_table = RawTable(spark, str(tmp_path / "landed"))
    land(
        landed_table,
        *[make_message(0, 1, "view", NOON)] * 2,
        make_message(2, 2, "click", make_timestamp(days=1)),
    )
    run_days(landed_table, metrics, [DAY, NEXT_DAY], run_time=make_timestamp(1))
    assert refresh_stale_days(landed_table, metrics, since_batch=1) == []
    land(
        landed_table,
        make_message(3, 9, "view", NOON),
        make_message(4, 9, "view", NOON, timestamp=None),
    )
    assert refresh_stale_days(
        landed_table, metrics, since_batch=1, run_time=make_timestamp(2)
    ) == [DAY]
    assert_rows_equal(
        metrics.read().filter(f"event_type = '{DAILY_TOTAL}'").drop("event_type"),
        [(DAY, 3, 2, make_timestamp(2)), (NEXT_DAY, 1, 1, make_timestamp(1))],
    )


def test_refresh_detects_stale_and_unpublished_days_by_row_count(spark, raw, metrics):
    run_days(raw, metrics, [DAY])
    assert refresh_count_mismatch_days(raw, metrics) == [NEXT_DAY]
    raw.append(
        make_df(spark, [make_event(9, DAILY_TOTAL, NOON), make_event(9, "view", None)])
    )
    assert refresh_count_mismatch_days(raw, metrics) == [DAY]
    assert refresh_count_mismatch_days(raw, metrics) == []


def test_end_to_end_rerun_adds_new_events(spark, tmp_path):
    for user_id in (1, 2):
        events = [
            {"user_id": user_id, "event_type": "view", "event_time": NOON},
            {"user_id": 3},
        ]
        metrics = run_end_to_end(make_df(spark, events, APP_EVENTS), str(tmp_path))
    assert_rows_equal(
        metrics.read().select(*METRIC_COLUMNS),
        [(DAY, "view", 2, 2), (DAY, DAILY_TOTAL, 2, 2)],
    )
