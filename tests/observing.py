"""Test helpers for inspecting Spark physical plans and per-task metrics."""

import io
import json
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_PLAN_EVENTS = (
    "SparkListenerSQLExecutionStart",
    "SparkListenerSQLAdaptiveExecutionUpdate",
)


@dataclass(frozen=True)
class Task:
    """Metrics for one task: input records read, shuffle records read and shuffle bytes written."""

    scanned: int
    received: int
    sent_bytes: int


def build_event_log_conf(log_dir: Path) -> dict[str, str]:
    """Return config for a single uncompressed event log in ``log_dir``, excluding large plan events."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"org.apache.spark.sql.execution.ui.{event}" for event in _PLAN_EVENTS
        ),
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def watching_tasks(spark: SparkSession) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with metrics for the tasks that ran in the block."""
    [log_path] = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).iterdir()
    tasks: list[Task] = []
    start = _wait_for_log_offset(spark, log_path)
    yield tasks
    end = _wait_for_log_offset(spark, log_path)
    for line in _read(log_path, start)[: end - start].splitlines():
        if line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
            if metrics := json.loads(line).get("Task Metrics"):
                input_records = metrics["Input Metrics"]["Records Read"]
                shuffle_read_records = metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                shuffle_write_bytes = metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                tasks.append(
                    Task(input_records, shuffle_read_records, shuffle_write_bytes)
                )


def _wait_for_log_offset(spark: SparkSession, log_path: Path) -> int:
    """Run a marker job and return its event log offset, polling because the log is written asynchronously."""
    start = log_path.stat().st_size
    marker = uuid.uuid4().hex
    spark.sparkContext.setJobDescription(marker)
    spark.range(1, numPartitions=1).filter("id < 0").collect()
    spark.sparkContext.setJobDescription(None)
    deadline = time.monotonic() + 60
    while (marker_offset := _read(log_path, start).find(marker.encode())) < 0:
        assert time.monotonic() < deadline, "The event log is not being written."
        time.sleep(0.02)
    return start + marker_offset


def _read(log_path: Path, offset: int) -> bytes:
    with log_path.open("rb") as file:
        file.seek(offset)
        return file.read()
