"""The landing job: decode the event topic and append every message to the raw table.

The job is stateless and requires no shuffle. Malformed, late and duplicate messages are all landed,
so the raw table is a complete record of what was sent. Cleaning is left to rerunnable jobs.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from eventlake.operators.codec import DECODED_MESSAGES_SQL, decode_messages, to_raw_rows
from eventlake.operators.new_members import NewMember, with_new_fields
from eventlake.sources.datasets import stream_messages
from eventlake.sources.storage import StoragePath
from eventlake.sources.tables import RawTable, TableError
from eventlake.streaming.running import build_checkpointed_writer
from eventlake.workspace import create_unique_dir

LANDING_INTERVAL = "10 seconds"

_WRITER_ID = "landing"


def start_landing(
    messages: DataFrame,
    raw: RawTable,
    checkpoint: str,
    interval: str | None = LANDING_INTERVAL,
    new_members: Sequence[NewMember] = (),
) -> StreamingQuery:
    """Land a micro-batch every ``interval``, or process available input and stop if it is None.

    The checkpoint and the table's commit log together guarantee exactly-once writes across
    restarts and executor loss. ``new_members`` may change between runs without rewriting files.

    Raises:
        TableError: if another job wrote the table, or if it has rows and the checkpoint is new.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        raw.log.write(batch_df, _WRITER_ID, batch_id)

    _validate_table_matches_checkpoint(raw, checkpoint)
    decoded = with_new_fields(decode_messages(messages), new_members)
    raw_rows = to_raw_rows(decoded, *(field.column for field in new_members))
    raw.log.create()
    return (
        build_checkpointed_writer(raw_rows, checkpoint, interval)
        .outputMode("append")
        .foreachBatch(write_batch)
        .start()
    )


def _validate_table_matches_checkpoint(raw: RawTable, checkpoint: str) -> None:
    """Raise ``TableError`` if using this table and checkpoint would cause silent data loss."""
    if not raw.log.exists():
        if raw.root.folder_values("year"):
            raise TableError(
                f"The raw table at {raw.path} was written by a batch job or by Spark's file sink. "
                "A new commit log would hide its rows, so adopt the table first."
            )
    elif not StoragePath(raw.spark, checkpoint).holds("offsets") and last_batches(raw):
        raise TableError(
            f"The raw table at {raw.path} was landed with another checkpoint than {checkpoint}, "
            "and new batches would be skipped as already written. Land in a new table, or merge "
            "the messages into a compacted copy."
        )


def adopt(raw: RawTable) -> None:
    """Create a commit log for a table written by another job, leaving its files unchanged."""
    if not raw.log.exists():
        raw.log.adopt(raw.read())


def last_batches(raw: RawTable) -> dict[date | None, int]:
    """Return the ID of the latest micro-batch that landed rows for each day."""
    batch_ids_by_day = (
        (day, record.last_batches) for day, record in raw.log.latest().items()
    )
    return {
        day: batch_ids[_WRITER_ID]
        for day, batch_ids in batch_ids_by_day
        if _WRITER_ID in batch_ids
    }


def land_available(
    messages: DataFrame,
    raw: RawTable,
    checkpoint: str,
    new_members: Sequence[NewMember] = (),
) -> None:
    """Land all messages available since the checkpoint, blocking until complete."""
    start_landing(messages, raw, checkpoint, None, new_members).awaitTermination()


def count_landed_rows(raw: RawTable) -> DataFrame:
    """Count committed rows and distinct users per event date, including the null date."""
    return (
        raw.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("unique_users"),
        )
    )


def land_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new raw table and return the table."""
    folder = create_unique_dir(spark, "landing")
    raw = RawTable(spark, f"{folder}/raw")
    land_available(stream_messages(spark, data_dir), raw, f"{folder}/checkpoint")
    return raw.read()


LANDED_ROWS_SQL = f"""
SELECT decode(key) AS key, user_id, event_type, event_timestamp, page_id, product_id, session_id,
       event_ts, event_date, year(event_date)::INT AS year, month(event_date)::INT AS month,
       day(event_date)::INT AS day
FROM ({DECODED_MESSAGES_SQL})
"""
