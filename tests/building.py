"""Helpers for building small test tables. All rows are synthetic."""

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlake.schemas import MESSAGES, RAW_EVENTS
from eventlake.sources.datasets import TABLES, table_path
from eventlake.sources.messages import MessageFolder
from eventlake.sources.tables import RawTable
from eventlake.streaming.landing import land_available

NOON = datetime(2025, 1, 15, 12, tzinfo=UTC)
DAY = NOON.date()


def make_timestamp(seconds: float = 0, days: int = 0) -> datetime:
    """Return a timestamp at the given offset from noon UTC on 2025-01-15."""
    return NOON + timedelta(days=days, seconds=seconds)


def format_timestamp(instant: datetime) -> str:
    """Format an event timestamp as ISO 8601, with second precision and no time zone."""
    return instant.replace(tzinfo=None).isoformat(timespec="seconds")


def make_event(
    user_id: int | None, event_type: str | None, instant: datetime | None, **overrides
) -> dict:
    """Build a raw event row, deriving its time columns from ``instant`` unless overridden."""
    row = {"user_id": user_id, "event_type": event_type, "session_id": "sess_1"}
    if user_id is not None:
        row["key"] = str(user_id)
    if instant is not None:
        row |= {"event_timestamp": format_timestamp(instant), "event_ts": instant}
        row |= {"event_date": instant.date()}
        row |= {"year": instant.year, "month": instant.month, "day": instant.day}
    return row | overrides


def make_message(
    offset_no: int,
    user_id: int | None,
    event_type: str | None,
    instant: datetime,
    sent_at: datetime | None = None,
    **members,
) -> dict:
    """Build a well-formed message in partition 0. ``sent_at`` defaults to the event time."""
    payload = {
        "user_id": user_id,
        "event_type": event_type,
        "timestamp": format_timestamp(instant),
    }
    return {
        "key": None if user_id is None else str(user_id).encode(),
        "value": json.dumps(payload | {"session_id": "sess_1"} | members).encode(),
        "partition_no": 0,
        "offset_no": offset_no,
        "sent_at": sent_at or instant,
    }


def make_messages_with_values(values: Iterable[bytes | None]) -> list[dict]:
    """Build one message per value, with offsets starting at 0."""
    return [
        {
            "key": b"1",
            "value": value,
            "partition_no": 0,
            "offset_no": offset,
            "sent_at": NOON,
        }
        for offset, value in enumerate(values)
    ]


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = RAW_EVENTS
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with nulls."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return make_df(
        spark, (dict(zip(schema.names, row, strict=True)) for row in rows), schema
    )


def write_dataset(data_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write a Parquet dataset and return its path. Omitted tables are written with no rows."""
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(rows_by_table.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def append_messages(message_dir: Path, messages: Iterable[dict]) -> None:
    """Write the messages to a new Parquet file in ``message_dir``."""
    message_dir.mkdir(exist_ok=True)
    pq.write_table(
        _to_arrow_table(messages, MESSAGES), message_dir / f"{uuid.uuid4().hex}.parquet"
    )


def land(raw: RawTable, *messages: dict, **options) -> None:
    """Write messages to an inbox next to the table, then rerun the landing job until caught up."""
    inbox, checkpoint = (
        Path(raw.path).with_name(name) for name in ("inbox", "checkpoint")
    )
    append_messages(inbox, messages)
    land_available(
        MessageFolder(str(inbox)).stream(raw.spark), raw, str(checkpoint), **options
    )


def list_data_files(directory: Path | str) -> set[Path]:
    """Recursively list the Parquet files in a directory."""
    return set(Path(directory).rglob("*.parquet"))


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
