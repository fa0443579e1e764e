"""Tests that mid-task failures, such as executor loss, neither drop nor duplicate rows."""

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from eventlake.plans.daily import publish_metrics
from eventlake.plans.end_to_end import APP_EVENT_METRICS_SQL
from eventlake.plans.publish import publish_events
from eventlake.sources.datasets import read_table, table_path
from eventlake.sources.messages import MessageFolder
from eventlake.sources.tables import MetricsTable, RawTable
from eventlake.streaming.daily_metrics import TOPIC_DAILY_METRICS_SQL, LiveDailyMetrics
from eventlake.streaming.landing import land_available
from tests.building import append_messages
from tests.comparing import assert_matches_sql


@pytest.fixture
def dying(tmp_path):
    """Yield a DataFrame wrapper that fails each task's first attempt after emitting all rows."""
    failure_marker = tmp_path / "a task died"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("a failure made up for the test")

    yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert failure_marker.exists()


def test_end_to_end_metrics_are_correct_after_task_retries(
    spark, awkward_dir, tmp_path, dying
):
    folder = MessageFolder(str(tmp_path / "messages"))
    raw = RawTable(spark, str(tmp_path / "raw"))
    metrics = MetricsTable(spark, str(tmp_path / "metrics"))
    publish_events(dying(read_table(spark, awkward_dir, "app_events")), folder)
    land_available(dying(folder.stream(spark)), raw, str(tmp_path / "checkpoint"))
    publish_metrics(dying(raw.read()), metrics)
    assert_matches_sql(
        metrics.read().drop("processed_at"), APP_EVENT_METRICS_SQL, awkward_dir
    )


def test_incremental_live_metrics_are_correct_after_task_retries(
    spark, awkward_dir, tmp_path, dying
):
    messages = pq.read_table(table_path(awkward_dir, "topic_messages")).to_pylist()
    append_messages(tmp_path / "inbox", messages[0::2])
    append_messages(tmp_path / "inbox", messages[1::2])
    stream_df = MessageFolder(str(tmp_path / "inbox"), max_files_per_batch=1).stream(
        spark
    )
    metrics_df = LiveDailyMetrics(spark, str(tmp_path / "live")).catch_up(
        dying(stream_df)
    )
    assert_matches_sql(metrics_df, TOPIC_DAILY_METRICS_SQL, awkward_dir)
