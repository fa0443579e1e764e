"""Shared streaming utilities: checkpointing, triggers and the live table base class."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlake.sources.datasets import stream_messages
from eventlake.workspace import create_unique_dir

LIVE_TRIGGER_INTERVAL = "1 minute"


def build_checkpointed_writer(
    df: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that triggers every ``interval``, or uses ``availableNow`` if it is None."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)


class LiveTable(ABC):
    """Base class for tables updated incrementally from a message stream.

    The table and its checkpoint share a folder because neither is usable without the other.
    Restarting with the same folder resumes from the last run without data loss or duplicates.
    The result is independent of micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def start(self, messages: DataFrame, interval: str | None) -> StreamingQuery:
        """Run a micro-batch every ``interval``; if None, process available input and stop."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current rows."""

    def catch_up(self, messages: DataFrame) -> DataFrame:
        """Process all available messages and return the updated table."""
        self.start(messages, interval=None).awaitTermination()
        return self.read()

    def _each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        interval: str | None,
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each batch's new or updated rows and ID."""
        writer = build_checkpointed_writer(df, f"{self.folder}/checkpoint", interval)
        return writer.outputMode("update").foreachBatch(write_batch).start()


def stream_dataset(
    table_factory: Callable[[SparkSession, str], LiveTable],
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    """Stream a dataset's messages into a new live table and return its final rows."""
    return table_factory(spark, create_unique_dir(spark, "live")).catch_up(
        stream_messages(spark, data_dir)
    )
