"""Replay quarantined messages: repair them where possible and replace their invalid raw rows.

Each run first records every message and its outcome in a write-ahead log. Only then are the raw
rows replaced, in one commit per day tagged with the run number. An interrupted run is therefore
completed by the next one, and no message is replayed twice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from eventlake.functions.clock import utc_date
from eventlake.functions.columns import utf8_text
from eventlake.functions.folders import date_partition_columns
from eventlake.functions.json_text import (
    STRING_TAG,
    parse_fields_as_strings,
    tag_strings,
    untag,
)
from eventlake.functions.time_text import parse_epoch_seconds, parse_iso_time
from eventlake.operators.codec import (
    DECODED_MESSAGES_SQL,
    MESSAGE_FIELDS_SQL,
    decode_messages,
)
from eventlake.operators.new_members import NewMember, with_new_fields
from eventlake.plans.evolution import extend_schema
from eventlake.plans.quarantine import INVALID_MESSAGES_SQL, quarantine
from eventlake.plans.recovery import REPARSED_TIMESTAMPS_SQL
from eventlake.schemas import (
    EVENT_IDENTITY,
    INT,
    MESSAGES,
    PAYLOAD,
    RAW_EVENTS,
    STRING,
    schema_of,
)
from eventlake.sources.commits import DataFile, Day, NumberedRuns
from eventlake.sources.datasets import read_messages, stream_messages
from eventlake.sources.messages import require_offsets
from eventlake.sources.tables import (
    RawTable,
    TableError,
    rebalance_by_partition,
    in_day_partitions,
    read_files,
)
from eventlake.streaming.landing import land_available
from eventlake.workspace import cached, create_unique_dir

_WRITER = "replay"
_POSITION = ["partition_no", "offset_no"]
_INTEGER_FIELDS = [field.name for field in PAYLOAD if field.dataType == INT]
_REPLAY_LOG_SCHEMA = schema_of(
    message=MESSAGES, reason=STRING, repaired=RAW_EVENTS, run_no=INT
)


def repair(
    quarantined_df: DataFrame, new_fields: Sequence[NewMember] = ()
) -> DataFrame:
    """Return each ``message`` with its ``reason`` and its ``damaged`` and ``repaired`` raw rows.

    The timestamp may come from the ``ts`` field and use any format that recovery supports, and an
    ID may be a string of digits. ``repaired`` is null if the message is still invalid.
    """

    def get_tagged_value(name: str) -> Column:
        return col("members")[STRING_TAG + name]

    def parse_int(name: str) -> Column:
        is_digits = get_tagged_value(name).rlike(rf"\A{STRING_TAG}[0-9]+\z")
        return (
            when(is_digits, untag(get_tagged_value(name)))
            .otherwise(get_tagged_value(name))
            .try_cast("int")
        )

    tagged_names = (STRING_TAG + name for name in (*_INTEGER_FIELDS, "ts"))
    parsed_fields = parse_fields_as_strings(
        tag_strings(col("value").cast("string")), tagged_names
    )
    raw_ts = coalesce(
        "event_timestamp",
        regexp_replace(get_tagged_value("ts"), rf"\A{STRING_TAG}", ""),
    )
    is_valid = col("is_object") & col("event_ts").isNotNull()
    for name in _INTEGER_FIELDS:
        is_valid &= get_tagged_value(name).isNull() | col(name).isNotNull()
    raw_row = struct(*RAW_EVENTS.names, *(field.column for field in new_fields))
    return (
        with_new_fields(decode_messages(require_offsets(quarantined_df)), new_fields)
        .withColumn("message", struct(*MESSAGES.names))
        .withColumns({"key": utf8_text("key"), **date_partition_columns("event_date")})
        .withColumns({"damaged": raw_row, "members": parsed_fields})
        .withColumns(
            {"event_timestamp": raw_ts}
            | {name: parse_int(name) for name in _INTEGER_FIELDS}
        )
        .withColumn(
            "event_ts", coalesce(parse_iso_time(raw_ts), parse_epoch_seconds(raw_ts))
        )
        .withColumn("event_date", utc_date("event_ts"))
        .withColumns(date_partition_columns("event_date"))
        .select(
            "message", "reason", "damaged", when(is_valid, raw_row).alias("repaired")
        )
    )


def replay(
    quarantined_df: DataFrame,
    raw_table: RawTable,
    log_path: str,
    new_fields: Sequence[NewMember] = (),
) -> DataFrame:
    """Replay messages not yet in the replay log at ``log_path`` and return all logged outcomes.

    The quarantine table and the raw rows of ``held`` messages are not modified. Only raw files that
    contain a damaged row are rewritten. ``new_fields`` must match those used by the landing job.

    Raises:
        TableError: if ``raw_table`` wasn't written by the landing job, or is missing a damaged row.
            Once that row has landed, calling again completes the run.
    """
    if not raw_table.log.exists():
        raise TableError(
            f"Nothing has landed at {raw_table.path}, so nothing can be replayed there."
        )
    raw_table, runs = extend_schema(raw_table, new_fields), NumberedRuns(
        raw_table.spark, log_path
    )

    def read_replay_log() -> DataFrame:
        return read_files(
            raw_table.spark,
            runs.path,
            [runs.path] if runs.last() else [],
            _REPLAY_LOG_SCHEMA,
        )

    def apply_run(run_no: int) -> None:
        replayed_df = read_replay_log().filter(
            (col("run_no") == run_no) & col("repaired").isNotNull()
        )
        with cached(
            repair(replayed_df.select("message.*", "reason"), new_fields)
        ) as repairs_df:
            _replace_rows(raw_table, repairs_df, run_no)

    if last_run := runs.last():
        apply_run(last_run)
    pending_df = quarantined_df.join(
        read_replay_log().select("message.*"), _POSITION, "left_anti"
    )
    if not pending_df.isEmpty():
        runs.add(last_run + 1, repair(pending_df).drop("damaged"))
        apply_run(last_run + 1)
    outcome = (
        when(col("repaired").isNull(), "held").otherwise("replayed").alias("outcome")
    )
    position_columns = (f"message.{name}" for name in _POSITION)
    event_columns = (f"repaired.{name}" for name in EVENT_IDENTITY)
    return read_replay_log().select(
        *position_columns, "reason", outcome, *event_columns
    )


def _replace_rows(raw_table: RawTable, repairs_df: DataFrame, run_no: int) -> None:
    """Replace damaged rows with repaired ones in partitions where this run isn't yet committed."""
    affected_days_df = repairs_df.select(
        explode(array("damaged.event_date", "repaired.event_date"))
    )
    latest_commits = raw_table.log.latest(
        day for (day,) in affected_days_df.distinct().collect()
    )
    pending_days = [
        day
        for day, commit in latest_commits.items()
        if not commit.includes(_WRITER, run_no)
    ]
    if not pending_days:
        return
    damaged_df, repaired_df = (
        repairs_df.select(f"{side}.*").filter(in_day_partitions(pending_days))
        for side in ("damaged", "repaired")
    )
    files = _find_matching_files(raw_table, damaged_df)
    paths = raw_table.log.paths(files)
    existing_df = read_files(raw_table.spark, raw_table.path, paths, raw_table.schema)
    if not damaged_df.exceptAll(existing_df).isEmpty():
        raise TableError(
            f"A quarantined message has not landed at {raw_table.path} yet."
        )
    if paths and (
        extra_columns := _read_column_names(raw_table.spark, paths)
        - set(raw_table.schema.names)
    ):
        raise TableError(
            f"Name the new members of {raw_table.path}, or {sorted(extra_columns)} would be lost."
        )
    updated_df = existing_df.exceptAll(damaged_df).unionByName(repaired_df)
    raw_table.log.write(
        rebalance_by_partition(updated_df, raw_table.folders),
        _WRITER,
        run_no,
        replaced=files,
    )


def _read_column_names(spark: SparkSession, paths: Sequence[str]) -> set[str]:
    return set(spark.read.parquet(*paths, mergeSchema=True).columns)


def _find_matching_files(
    raw_table: RawTable, lookup_df: DataFrame
) -> dict[Day, list[DataFile]]:
    files_by_day = raw_table.log.files(
        day for (day,) in lookup_df.select("event_date").distinct().collect()
    )
    if not any(files_by_day.values()):
        return {}
    row_hash = xxhash64(*raw_table.schema.names).alias("row")
    existing_df = read_files(
        raw_table.spark,
        raw_table.path,
        raw_table.log.paths(files_by_day),
        raw_table.schema,
    )
    hash_to_file_df = existing_df.select(
        row_hash, raw_table.log.file_name().alias("file")
    ).distinct()
    matched_df = (
        hash_to_file_df.join(lookup_df.select(row_hash).distinct(), "row")
        .select("file")
        .distinct()
    )
    file_names = {name for (name,) in matched_df.collect()}
    return {
        day: [file for file in files if file.name in file_names]
        for day, files in files_by_day.items()
    }


def replay_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, quarantine and replay its invalid messages, and return their outcomes."""
    work_dir = create_unique_dir(spark, "replay")
    raw_table = RawTable(spark, f"{work_dir}/raw")
    land_available(
        stream_messages(spark, data_dir), raw_table, f"{work_dir}/checkpoint"
    )
    quarantined_df = quarantine(
        read_messages(spark, data_dir), f"{work_dir}/quarantine"
    )
    return replay(quarantined_df, raw_table, f"{work_dir}/outcomes")


REPLAY_OUTCOMES_SQL = f"""
WITH ids AS (
    SELECT *,
           CASE WHEN json_type LIKE '%BIGINT' OR json_type = 'VARCHAR' AND text SIMILAR TO '[0-9]+'
                THEN try_cast(text AS INTEGER) END AS number
    FROM ({MESSAGE_FIELDS_SQL})
), repairs AS (
    SELECT partition_no, offset_no, max(text) FILTER (name = 'ts') AS ts,
           max(number) FILTER (name = 'user_id') AS user_id,
           max(number) FILTER (name = 'page_id') AS page_id,
           max(number) FILTER (name = 'product_id') AS product_id,
           bool_or(name IN ('user_id', 'page_id', 'product_id')
                   AND text IS NOT NULL AND number IS NULL) AS is_faulty
    FROM ids GROUP BY ALL
), untimed AS (
    SELECT partition_no, offset_no, reason, repairs.* EXCLUDE (partition_no, offset_no),
           event_type, session_id, coalesce(event_timestamp, ts) AS event_timestamp
    FROM ({INVALID_MESSAGES_SQL}) JOIN ({DECODED_MESSAGES_SQL}) USING (partition_no, offset_no)
    LEFT JOIN repairs USING (partition_no, offset_no)
), judged AS (
    SELECT *, recovered_ts IS NOT NULL AND NOT is_faulty AS is_sound FROM ({REPARSED_TIMESTAMPS_SQL})
)
SELECT partition_no, offset_no, reason, 'replayed' AS outcome, user_id, event_type,
       recovered_ts AS event_ts, page_id, product_id, session_id
FROM judged WHERE is_sound
UNION ALL BY NAME
SELECT partition_no, offset_no, reason, 'held' AS outcome FROM judged WHERE NOT is_sound
"""
