"""Quarantine the original bytes of every message that the landing job can't fully decode.

The raw table holds only the fields that could be parsed. The quarantine (dead-letter) table stores
the whole message with a failure reason, so that it can be repaired and replayed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when
from pyspark.sql.types import StructType

from eventlake.functions.clock import utc_date
from eventlake.functions.columns import utf8_text
from eventlake.functions.folders import NULL_PARTITION_VALUE
from eventlake.operators.codec import DECODED_MESSAGES_SQL, decode_messages
from eventlake.schemas import DATE, MESSAGES, STRING
from eventlake.sources.datasets import read_messages
from eventlake.sources.storage import StoragePath
from eventlake.sources.tables import rebalance_by_partition, read_files
from eventlake.workspace import cached, create_unique_dir

QUARANTINE_SCHEMA = (
    StructType(list(MESSAGES)).add("reason", STRING).add("sent_date", DATE)
)


def find_invalid_messages(messages_df: DataFrame) -> DataFrame:
    """Return the invalid messages unchanged, each with the first ``reason`` that applies."""
    reason = (
        when(col("value").isNull() | (length("value") == 0), "empty")
        .when(~col("is_object"), "malformed")
        .when(col("event_timestamp").isNull(), "no_timestamp")
        .when(col("event_ts").isNull(), "bad_timestamp")
        .when(col("has_bad_field"), "bad_field")
    )
    classified_df = decode_messages(messages_df).select(
        *MESSAGES.names, reason.alias("reason")
    )
    return classified_df.filter(col("reason").isNotNull())


def quarantine(messages_df: DataFrame, path: str) -> DataFrame:
    """Append invalid messages to the table at ``path`` and return the whole table.

    The table is partitioned by ``sent_date``. Messages already in their partition are skipped;
    other partitions aren't checked. Whole rows are compared, because some messages have no offset
    to deduplicate on.
    """
    spark = messages_df.sparkSession
    root = StoragePath(messages_df.sparkSession, path)
    with cached(
        find_invalid_messages(messages_df).withColumn("sent_date", utc_date("sent_at"))
    ) as invalid_df:
        days = invalid_df.select("sent_date").distinct().collect()
        partitions = [f"sent_date={day or NULL_PARTITION_VALUE}" for (day,) in days]
        paths = [
            f"{path}/{partition}" for partition in partitions if root.holds(partition)
        ]
        new_df = (
            invalid_df.exceptAll(read_files(spark, path, paths, QUARANTINE_SCHEMA))
            if paths
            else invalid_df
        )
        rebalance_by_partition(new_df, ["sent_date"]).write.parquet(
            path, mode="append", partitionBy="sent_date"
        )
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the topic's invalid messages and return them with hex-encoded values."""
    return quarantine(
        read_messages(spark, data_dir), create_unique_dir(spark, "quarantine")
    ).select(
        "partition_no",
        "offset_no",
        utf8_text("key").alias("key"),
        "reason",
        F.hex("value").alias("value_hex"),
    )


INVALID_MESSAGES_SQL = f"""
SELECT partition_no, offset_no, decode(key) AS key,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN try(json_type(decode(value, 'replace'))) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN event_timestamp IS NULL THEN 'no_timestamp'
            WHEN event_ts IS NULL THEN 'bad_timestamp'
            WHEN has_bad_field THEN 'bad_field' END AS reason,
       hex(value) AS value_hex
FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NOT NULL
"""
