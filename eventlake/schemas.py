"""Event format constants and explicit schemas for all tables.

Readers always pass one of these schemas, so no job depends on schema inference and a table
without files still has its columns.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Event types sent by apps, and the subsets that have a page_id or a product_id.
EVENT_TYPES = ("click", "view", "purchase", "login", "logout")
PAGE_EVENT_TYPES = ("click", "view")
PRODUCT_EVENT_TYPES = ("purchase",)

# A session id is this prefix followed by the session number.
SESSION_PREFIX = "sess_"

# Sentinel event_type for the daily total row in the metrics table.
DAILY_TOTAL = "_DAILY_TOTAL_"

# Deduplication key. Events have no id, so rows that match on these columns are the same event.
EVENT_IDENTITY = (
    "user_id",
    "event_type",
    "event_ts",
    "page_id",
    "product_id",
    "session_id",
)

# Composite session key, since session ids are not unique across users.
SESSION_KEYS = ("user_id", "session_id")

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Typed events that apps pass to the publisher.
APP_EVENTS = schema_of(
    user_id=INT,
    event_type=STRING,
    event_time=TIMESTAMP,
    page_id=INT,
    product_id=INT,
    session_no=LONG,
)

# The fields of a message's JSON payload.
PAYLOAD = schema_of(
    user_id=INT,
    event_type=STRING,
    timestamp=STRING,
    page_id=INT,
    product_id=INT,
    session_id=STRING,
)

# A topic message with its partition and offset.
MESSAGES = schema_of(
    key=BINARY, value=BINARY, partition_no=INT, offset_no=LONG, sent_at=TIMESTAMP
)

# The raw events table, partitioned by year, month and day.
RAW_EVENTS = schema_of(
    key=STRING,
    user_id=INT,
    event_type=STRING,
    event_timestamp=STRING,
    page_id=INT,
    product_id=INT,
    session_id=STRING,
    event_ts=TIMESTAMP,
    event_date=DATE,
    year=INT,
    month=INT,
    day=INT,
)

# The daily metrics table, partitioned by process_date.
METRICS = schema_of(
    process_date=DATE,
    event_type=STRING,
    event_count=LONG,
    unique_users=LONG,
    processed_at=TIMESTAMP,
)

# An inventory of the files in storage.
LAKE_FILES = schema_of(file_path=STRING, size_bytes=LONG, modified_at=TIMESTAMP)

# The commit log of the landing job's file sink.
SINK_COMMITS = schema_of(file_path=STRING, size_bytes=LONG, batch_id=LONG)

# Scheduled and manual requests to run the daily job.
RUN_REQUESTS = schema_of(
    request_id=LONG, origin=STRING, date_text=STRING, requested_at=TIMESTAMP
)
