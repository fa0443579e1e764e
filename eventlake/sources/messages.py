"""Message sources and sinks: a Kafka topic or a directory of Parquet files.

All of them read and stream ``schemas.MESSAGES`` rows, and publish rows with a binary ``key`` and
``value`` plus an ``event_time``, so jobs can use them interchangeably.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftright,
)
from pyspark.sql.types import StructType

from eventlake.functions.columns import hash_bucket
from eventlake.schemas import INT, MESSAGES
from eventlake.sources.commits import NumberedRuns
from eventlake.sources.storage import StoragePath
from eventlake.workspace import scratch_folder, materialize

# The name and partition count of the event topic.
TOPIC_NAME = "user_events"
TOPIC_PARTITIONS = 3

MESSAGES_PER_TASK = 1_000_000

# Number of low bits that monotonically_increasing_id() uses for the row index within a task.
_ROW_BITS = 33


@dataclass(frozen=True)
class Topic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath.

    Attributes:
        skip_lost_offsets: continue when offsets have expired, instead of failing the stream.
        max_messages_per_batch: rate limit that splits a backlog across micro-batches.
        messages_per_task: splits offset ranges so that multiple tasks read a hot partition.
    """

    servers: str
    name: str = TOPIC_NAME
    skip_lost_offsets: bool = False
    max_messages_per_batch: int | None = None
    messages_per_task: int = MESSAGES_PER_TASK

    def reader_options(self) -> dict[str, str]:
        """Return the Kafka options. A stream without a checkpoint starts at the earliest offset."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false" if self.skip_lost_offsets else "true",
            "maxOffsetsPerTrigger": self.max_messages_per_batch,
            "maxRecordsPerPartition": self.messages_per_task,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages that the topic still retains."""
        return messages_from_records(
            spark.read.load(format="kafka", **self.reader_options())
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return messages_from_records(
            spark.readStream.load(format="kafka", **self.reader_options())
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish the messages. Kafka assigns partitions by key."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        messages.select("key", "value").write.format("kafka").options(**options).save()


def messages_from_records(records: DataFrame) -> DataFrame:
    """Select and rename the Kafka connector's columns to match ``schemas.MESSAGES``."""
    return records.select("key", "value", "partition", "offset", "timestamp").toDF(
        *MESSAGES.names
    )


@dataclass(frozen=True)
class MessageFolder:
    """Messages stored as Parquet: a topic export, or a substitute when no broker is available.

    Attributes:
        path: a directory or, for reading, a single file.
        max_files_per_batch: rate limit that splits a backlog across micro-batches.
    """

    path: str
    partitions: int = TOPIC_PARTITIONS
    max_files_per_batch: int = 10_000

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGES).parquet(self.path, recursiveFileLookup=True)

    def stream(self, spark: SparkSession) -> DataFrame:
        path = self.path
        if StoragePath(spark, path).is_file():
            # The file source only accepts directories and globs, so match the file with a glob.
            parent, slash, name = path.rpartition("/")
            path = f"{parent}{slash}{{{name}}}"
        reader = spark.readStream.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.schema(MESSAGES).parquet(path, recursiveFileLookup=True)

    def publish(self, messages: DataFrame) -> None:
        """Append the messages, hash-partitioned by key into ``partition=N`` directories.

        Every task writes to every partition, so there is no shuffle and the partition count does
        not limit parallelism. The trade-off is that ``offset_no`` is null; see ``MessageLog``.
        """
        output_df = messages.select(
            "key",
            "value",
            self._partition().alias("partition_no"),
            current_timestamp().alias("sent_at"),
            self._partition().alias("partition"),
        )
        output_df.write.parquet(self.path, mode="append", partitionBy="partition")

    def _partition(self) -> Column:
        """Compute the partition by hashing the key, or the value if the key is null."""
        return hash_bucket(self.partitions, coalesce("key", "value"))


class MessageLog(MessageFolder):
    """A message directory that assigns sequential per-partition offsets from 0, like a broker."""

    def publish(self, messages: DataFrame) -> None:
        """Append the messages as one run, assigning offsets in ``event_time`` order, nulls last.

        Each run is atomic and leaves earlier runs unchanged. Tasks assign offsets to equally sized
        ranges, so neither a partition nor a hot key is bottlenecked on a single task.
        """
        spark = messages.sparkSession
        runs = NumberedRuns(spark, self.path)
        last_run = runs.last()
        end_offsets = runs.note(last_run).get("ends", [0] * self.partitions)
        if len(end_offsets) != self.partitions:
            raise ValueError(
                f"The log at {self.path} has {len(end_offsets)} partitions."
            )

        # The row ID is a tiebreaker, so even identical messages can be split across ranges.
        sort_keys = ["partition_no", asc_nulls_last("event_time"), "row"]
        sorted_df = (
            messages.select(
                "key", "value", "event_time", self._partition().alias("partition_no")
            )
            .withColumn("row", monotonically_increasing_id())
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("row", monotonically_increasing_id())
            .withColumn("task", shiftright("row", _ROW_BITS))
        )
        with scratch_folder(spark, "numbering") as scratch_dir:
            sorted_df = materialize(sorted_df, scratch_dir)
            agg_exprs = [count("*").alias("size"), F.min("row").alias("first_row")]
            ranges = materialize(
                sorted_df.groupBy("partition_no", "task").agg(*agg_exprs), scratch_dir
            )
            running_total = F.sum("size").over(
                Window.partitionBy("partition_no").orderBy("task")
            )
            start_offset = (
                lit(end_offsets)[col("partition_no")] + running_total - col("size")
            )
            # Small enough to broadcast: at most one range per task and partition.
            range_offsets = broadcast(ranges.withColumn("start", start_offset))
            output_df = (
                sorted_df.join(range_offsets, ["partition_no", "task"])
                .withColumn("offset_no", col("start") + col("row") - col("first_row"))
                .withColumn("sent_at", current_timestamp())
            )
            counts = dict(ranges.groupBy("partition_no").sum("size").collect())
            new_end_offsets = [
                end + counts.get(partition, 0)
                for partition, end in enumerate(end_offsets)
            ]
            runs.add(
                last_run + 1,
                output_df.select(MESSAGES.names),
                {"ends": new_end_offsets},
            )

    def receipts(self, spark: SparkSession) -> DataFrame:
        """Read every message with its partition, offset and the ``run_no`` that published it."""
        return spark.read.schema(StructType(list(MESSAGES)).add("run_no", INT)).parquet(
            self.path
        )


def require_offsets(messages: DataFrame) -> DataFrame:
    """Add a check that fails the job on any null offset, for jobs that depend on offsets."""
    offset_error = raise_error(
        "A message has no offset. Read a topic, or publish to a numbered log."
    )
    return messages.withColumn("offset_no", coalesce("offset_no", offset_error))
