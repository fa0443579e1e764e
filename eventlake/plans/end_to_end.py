"""The end-to-end pipeline in one call: publish, ingest, aggregate, validate."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.metrics import DAILY_METRICS_SQL
from eventlake.plans.daily import publish_metrics
from eventlake.plans.publish import publish_events
from eventlake.plans.validation import require_files
from eventlake.sources.datasets import read_table
from eventlake.sources.messages import MessageFolder
from eventlake.sources.tables import MetricsTable, RawTable
from eventlake.streaming.landing import land_available
from eventlake.workspace import create_unique_dir


def run_end_to_end(app_events: DataFrame, folder: str) -> MetricsTable:
    """Run events through every stage, storing the messages and both tables under ``folder``.

    Rerunning with the same folder appends the new events and recomputes every ingested day.
    """
    spark = app_events.sparkSession
    messages = MessageFolder(f"{folder}/messages")
    raw = RawTable(spark, f"{folder}/raw")
    metrics = MetricsTable(spark, f"{folder}/metrics")

    publish_events(app_events, messages)
    land_available(messages.stream(spark), raw, f"{folder}/checkpoint")
    publish_metrics(raw.read(), metrics)
    require_files(metrics, raw.days())
    return metrics


def events_to_metrics_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the app events and return the validated daily metrics."""
    app_events = read_table(spark, data_dir, "app_events")
    return (
        run_end_to_end(app_events, create_unique_dir(spark, "lake"))
        .read()
        .drop("processed_at")
    )


APP_EVENT_METRICS_SQL = DAILY_METRICS_SQL.format(
    events="(SELECT *, event_time::DATE AS event_date FROM app_events)",
    days="SELECT DISTINCT event_time::DATE FROM app_events WHERE event_time IS NOT NULL",
)
