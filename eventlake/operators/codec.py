"""Encode events as keyed JSON messages and decode them, in both batch and streaming queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from eventlake.functions.clock import utc_date
from eventlake.functions.columns import is_type, utf8_text
from eventlake.functions.folders import date_partition_columns
from eventlake.functions.json_text import JSON_OPTIONS, STRING_TAG, tag_strings
from eventlake.functions.time_text import format_event_time, parse_event_time
from eventlake.schemas import (
    INT,
    PAGE_EVENT_TYPES,
    PAYLOAD,
    PRODUCT_EVENT_TYPES,
    RAW_EVENTS,
    SESSION_PREFIX,
    STRING,
    schema_of,
)

_INTEGER_FIELDS = [field.name for field in PAYLOAD if field.dataType == INT]
_TAGGED_PAYLOAD = schema_of(**{STRING_TAG + name: STRING for name in PAYLOAD.names})
_COLUMN_OF = {"timestamp": "event_timestamp"}

_CORRUPT_RECORD = "_rejected"
_IS_OBJECT = f"(_typed IS NOT NULL AND _tagged.{_CORRUPT_RECORD} IS NULL)"


def encode_events(app_events: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Encode each app event as a message with the user ID as ``key`` and JSON as ``value``.

    Null fields are omitted, as are page and product IDs that don't apply to the event type.
    """
    payload = struct(
        "user_id",
        "event_type",
        format_event_time("event_time").alias("timestamp"),
        when(is_type(*PAGE_EVENT_TYPES), col("page_id")).alias("page_id"),
        when(is_type(*PRODUCT_EVENT_TYPES), col("product_id")).alias("product_id"),
        concat(lit(SESSION_PREFIX), col("session_no").cast("string")).alias(
            "session_id"
        ),
    )
    return app_events.select(
        col("user_id").cast("string").cast("binary").alias("key"),
        to_json(payload, {"ignoreNullFields": "true"}).cast("binary").alias("value"),
        *passthrough_cols,
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add parsed event columns to each message, without dropping or failing on malformed input.

    Adds the raw table's columns from ``user_id`` to ``event_date``, which are null where the
    payload doesn't supply them, and two diagnostic flags:

    * ``is_object``: the value is a complete JSON object. If not, every field is null.
    * ``has_bad_field``: an integer field has a non-integer value. Only that field is null.
    """
    # Valid messages are parsed once. For malformed ones, the typed parser's partial result is
    # unreliable: it may come from invalid JSON or from an earlier occurrence of a duplicate key.
    # Those few messages are parsed again with every field as a string.
    corrupt_record = col(f"_typed.{_CORRUPT_RECORD}")
    parsed_df = messages.withColumn(
        "_typed", _parse_json(col("value").cast("string"), PAYLOAD)
    )
    parsed_df = parsed_df.withColumn(
        "_tagged", _parse_json(tag_strings(corrupt_record), _TAGGED_PAYLOAD)
    )

    has_bad_field_sql = " OR ".join(map(_is_not_integer, _INTEGER_FIELDS))
    event = struct(
        *(
            expr(f"{_field_sql(name)} AS {_COLUMN_OF.get(name, name)}")
            for name in PAYLOAD.names
        ),
        parse_event_time(expr(_field_sql("timestamp"))).alias("event_ts"),
        expr(f"{_IS_OBJECT} AS is_object"),
        expr(f"{_IS_OBJECT} AND ({has_bad_field_sql}) AS has_bad_field"),
    )
    # The generator blocks predicate pushdown. With a plain projection, each filter on an event
    # column would be pushed down with its own copy of the parser and parse the JSON again.
    decoded_df = parsed_df.select("*", inline(array(event))).drop("_typed", "_tagged")
    return decoded_df.withColumn("event_date", utc_date("event_ts"))


def to_raw_rows(decoded_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert decoded messages to the raw table's schema."""
    columns = {"key": utf8_text("key"), **date_partition_columns("event_date")}
    return decoded_df.withColumns(columns).select(*RAW_EVENTS.names, *extra_cols)


def _parse_json(json_col: Column, payload_schema: StructType) -> Column:
    """Parse JSON permissively, keeping malformed input in an extra ``_CORRUPT_RECORD`` field."""
    schema = StructType(list(payload_schema)).add(_CORRUPT_RECORD, STRING)
    return from_json(
        json_col, schema, JSON_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD}
    )


def _field_sql(name: str) -> str:
    """Build SQL that selects a parsed field, or null if the message or field is invalid."""
    is_valid_sql = f"NOT {_is_not_integer(name)}" if name in _INTEGER_FIELDS else "true"
    return f"if({_IS_OBJECT} AND {is_valid_sql}, _typed.{name}, NULL)"


def _is_not_integer(name: str) -> str:
    """Build a SQL predicate that is true if the field is present but not a 32-bit integer."""
    tagged_field = f"_tagged.{STRING_TAG}{name}"
    return f"({tagged_field} IS NOT NULL AND try_cast({tagged_field} AS int) IS NULL)"


# DuckDB: the last occurrence of each top-level field in every message that is a JSON object.
MESSAGE_FIELDS_SQL = """
SELECT partition_no, offset_no, sent_at, member.key AS name,
       arg_max(member.type, member.id) AS json_type,
       arg_max(member.value, member.id) ->> '$' AS text
FROM (
    SELECT *, CASE WHEN try(json_type(sent)) = 'OBJECT' THEN sent END AS body
    FROM (SELECT *, decode(value, 'replace') AS sent FROM topic_messages)
), json_each(body) AS member
GROUP BY partition_no, offset_no, sent_at, member.key
"""

# DuckDB: topic_messages with the decoded event columns. Supports strict JSON only.
DECODED_MESSAGES_SQL = f"""
WITH members AS (
    SELECT *, CASE WHEN json_type LIKE '%BIGINT' THEN try_cast(text AS INTEGER) END AS number
    FROM ({MESSAGE_FIELDS_SQL})
), payloads AS (
    SELECT partition_no, offset_no,
           max(number) FILTER (name = 'user_id') AS user_id,
           max(text) FILTER (name = 'event_type') AS event_type,
           max(text) FILTER (name = 'timestamp') AS event_timestamp,
           max(number) FILTER (name = 'page_id') AS page_id,
           max(number) FILTER (name = 'product_id') AS product_id,
           max(text) FILTER (name = 'session_id') AS session_id,
           bool_or(name IN ('user_id', 'page_id', 'product_id')
                   AND text IS NOT NULL AND number IS NULL) AS has_bad_field
    FROM members GROUP BY ALL
), timed AS (
    SELECT *, try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S') AS wall_clock,
           CASE WHEN strftime(wall_clock, '%Y-%m-%dT%H:%M:%S') = event_timestamp
                THEN timezone('UTC', wall_clock) END AS event_ts
    FROM topic_messages LEFT JOIN payloads USING (partition_no, offset_no)
)
SELECT * EXCLUDE (wall_clock), event_ts::DATE AS event_date FROM timed
"""
