"""Tests for the CLI, from event publishing through metrics validation."""

import os
import signal
import subprocess
import sys
import threading
from datetime import UTC, datetime
from pathlib import Path

import pytest

from eventlake import cli
from eventlake.catalog import REPORTS
from eventlake.schemas import APP_EVENTS, DAILY_TOTAL, INT, schema_of
from eventlake.sources.calendar import ONE_DAY
from eventlake.sources.messages import MessageFolder
from eventlake.sources.tables import MetricsTable, RawTable
from eventlake.streaming.landing import start_landing
from tests.building import (
    DAY,
    NOON,
    make_timestamp,
    append_messages,
    make_event,
    make_df,
    make_message,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: cli.main(command.replace("@", f"{tmp_path}/").split(), spark)


@pytest.fixture
def landed(spark, tmp_path, run):
    """Publish and land two events dated 2025-01-15 and one with a null event time."""
    events = [
        {"user_id": user_id, "event_type": "view", "event_time": NOON}
        for user_id in (1, 2)
    ]
    make_df(spark, [*events, {"user_id": 3}], APP_EVENTS).write.parquet(
        str(tmp_path / "events")
    )
    assert run("publish --events @events --messages @messages") == 0
    assert (
        run("land --messages @messages --raw @raw --checkpoint @checkpoint --drain")
        == 0
    )


@pytest.mark.usefixtures("landed")
def test_daily_commands(spark, tmp_path, run, capsys):
    table_args = "--raw @raw --metrics @metrics"
    assert run("landed --raw @raw") == 0
    assert run(f"daily {table_args} --date 2025-1-15") == 0
    assert DAILY_TOTAL in capsys.readouterr().out
    assert run("validate --metrics @metrics --date 2025-01-15") == 0
    assert (
        run(
            f"daily {table_args} --date 2025-01-15 --append --run-time 2025-01-16T02:00"
        )
        == 0
    )
    assert run("validate --metrics @metrics --date 2025-01-15") == 1
    assert run(f"chain {table_args} --logical-date 2025-01-16") == 0
    assert run(f"chain {table_args} --logical-date 2025-01-15") == 1
    assert "ended as no_data" in capsys.readouterr().err
    assert run(f"refresh {table_args} --since-batch 0") == 0
    assert "Recounted days: 2025-01-15" in capsys.readouterr().out
    assert run(f"refresh {table_args}") == 0
    assert "Recounted days: none" in capsys.readouterr().out
    assert (
        run(f"backfill {table_args} --first-day 2025-01-16 --last-day 2025-01-15") == 1
    )
    assert (
        run(f"backfill {table_args} --first-day 2025-01-15 --last-day 2025-01-16") == 0
    )
    assert collect_sorted_rows(
        MetricsTable(spark, str(tmp_path / "metrics")).read().drop("processed_at")
    ) == [
        (DAY, DAILY_TOTAL, 2, 2),
        (DAY, "view", 2, 2),
        (DAY + ONE_DAY, DAILY_TOTAL, 0, 0),
    ]


@pytest.mark.usefixtures("landed")
def test_maintenance_commands(spark, tmp_path, run):
    replay_messages = [
        make_message(0, 4, "view", make_timestamp(1)),
        make_message(1, 5, "view", NOON, timestamp=""),
    ]
    append_messages(tmp_path / "replay", replay_messages)
    assert run("compact --raw @raw --target @compacted") == 0
    assert run("merge --messages @replay --target @raw --aside @undated") == 1
    assert run("merge --messages @replay --target @compacted --aside @undated") == 0
    assert run("deduplicate --raw @compacted --target @clean --aside @untimed") == 0
    assert run("recover --raw @raw --target @repairs") == 0
    assert run("quarantine --messages @replay --target @quarantine") == 0
    clean_df = spark.read.parquet(str(tmp_path / "clean"))
    assert collect_sorted_rows(clean_df.select("user_id")) == [(1,), (2,), (4,)]


def test_land_uses_default_paths(run, monkeypatch, capsys):
    def raise_with_paths(messages, raw, checkpoint, *_options):
        raise ValueError(f"{messages} to {raw.path} at {checkpoint}")

    monkeypatch.setattr(MessageFolder, "stream", lambda folder, _spark: folder.path)
    monkeypatch.setattr(cli, "start_landing", raise_with_paths)
    assert run("land") == 1
    expected = "/data/messages/user_events to /data/raw/user_events at /data/checkpoints/user_events"
    assert expected in capsys.readouterr().err


def test_land_and_replay_support_schema_evolution(spark, tmp_path, run, capsys):
    RawTable(spark, str(tmp_path / "raw")).append(
        make_df(spark, [make_event(1, "view", NOON)])
    )
    append_messages(
        tmp_path / "inbox", [make_message(0, "2", "view", NOON, device={"width": 9})]
    )
    table_args = "--raw @raw --new-members device.width:int"
    assert (
        run(
            f"land --messages @inbox --checkpoint @checkpoint --drain --adopt {table_args}"
        )
        == 0
    )
    assert run("quarantine --messages @inbox --target @faulty") == 0
    assert run(f"replay --quarantine @faulty --outcomes @outcomes {table_args}") == 0
    assert "replayed" in capsys.readouterr().out
    raw = RawTable(spark, str(tmp_path / "raw"), schema_of(device_width=INT))
    assert collect_sorted_rows(raw.read().select("user_id", "device_width")) == [
        (1, None),
        (2, 9),
    ]


@pytest.mark.parametrize("date_option", ["", "--date="])
def test_daily_job_defaults_to_yesterday_in_utc(spark, tmp_path, run, date_option):
    RawTable(spark, str(tmp_path / "raw")).append(
        make_df(spark, [make_event(1, "view", NOON)])
    )
    start_date = datetime.now(UTC).date()
    assert run(f"daily --raw @raw --metrics @metrics {date_option}") == 0
    [(day,)] = collect_sorted_rows(
        MetricsTable(spark, str(tmp_path / "metrics")).read().select("process_date")
    )
    assert start_date <= day + ONE_DAY <= datetime.now(UTC).date()


def test_sigint_stops_landing_job_gracefully(spark, tmp_path, run, monkeypatch):
    def start_and_interrupt(*args):
        query = start_landing(*args)
        query.processAllAvailable()
        threading.Timer(1.5, os.kill, [os.getpid(), signal.SIGINT]).start()
        return query

    monkeypatch.setattr(cli, "start_landing", start_and_interrupt)
    append_messages(tmp_path / "inbox", [make_message(0, 1, "view", NOON)])
    assert run("land --messages @inbox --raw @raw --checkpoint @checkpoint") == 0
    assert spark.streams.active == []
    assert RawTable(spark, str(tmp_path / "raw")).read().count() == 1


def test_live_command_supports_drain(spark, tmp_path, run, capsys):
    RawTable(spark, str(tmp_path / "raw")).append(
        make_df(spark, [make_event(1, "view", make_timestamp(days=-20))])
    )
    append_messages(tmp_path / "inbox", [make_message(0, 1, "view", NOON)])
    assert (
        run("live newcomers --messages @inbox --target @live --raw @raw --drain") == 0
    )
    assert "returning" in capsys.readouterr().out


def test_report_accepts_date_range_and_writes_full_result(
    spark, tmp_path, awkward_dir, run
):
    date_args = "--first-day 2025-01-01 --last-day 2025-01-30"
    assert (
        run(
            f"report raw_day_readiness --data {awkward_dir} {date_args} --output @result"
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 30


def test_report_runs_on_lake_tables(spark, tmp_path, run):
    raw = RawTable(spark, str(tmp_path / "raw" / "user_events"))
    raw.append(make_df(spark, [make_event(1, "view", NOON)]))
    table_args = "--raw @raw/user_events --metrics @processed/daily_metrics"
    assert run(f"daily {table_args} --date 2025-01-15") == 0
    assert run("report reconcile_metrics_with_raw --data @ --output @result") == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (DAY, 1, 1, 1, 1, 0, "match")
    ]


def test_export_writes_auditable_snapshot_and_refuses_overwrite(spark, tmp_path, run):
    append_messages(
        tmp_path / "inbox",
        [make_message(offset_no, 1, "view", NOON) for offset_no in (4, 9)],
    )
    assert run("export --messages @inbox --data @snapshot") == 0
    assert run("export --messages @inbox --data @snapshot") == 1
    assert run("report topic_offset_gaps --data @snapshot --output @gaps") == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "gaps"))) == [
        (0, 5, 8, 4, NOON, NOON)
    ]


def test_help_lists_every_report(run, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("report --help")
    help_text = capsys.readouterr().out
    assert exc_info.value.code == 0
    assert all(report.__name__ in help_text for report in REPORTS)


def test_invalid_date_exits_with_1(run, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("daily --date 2025-02-30")
    assert exc_info.value.code == 1
    assert "not a date" in capsys.readouterr().err


def test_missing_raw_table_exits_with_1_and_prints_error(tmp_path):
    table_args = [
        "--raw",
        str(tmp_path / "absent"),
        "--metrics",
        str(tmp_path / "metrics"),
    ]
    result = subprocess.run(
        [sys.executable, "-m", "eventlake", "daily", *table_args],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=120,
        check=False,
    )
    assert result.returncode == 1
    assert "There is no raw table" in result.stderr
    assert not (tmp_path / "metrics").exists()
