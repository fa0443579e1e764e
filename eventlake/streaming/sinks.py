"""Parquet sinks with exactly-once semantics for ``foreachBatch``.

After a crash, Spark replays a micro-batch with the same ID and rows, and both sinks keep only one
attempt. A batch never modifies files written by earlier batches, so a crash can't corrupt them,
and write cost scales with the changes rather than the table size.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from eventlake.functions.clock import HOUR, time_bucket, utc_date
from eventlake.schemas import BOOLEAN, LONG
from eventlake.sources.commits import CommitLog, DataFile, Day
from eventlake.sources.storage import StoragePath
from eventlake.sources.tables import empty_dataframe, rebalance_by_partition
from eventlake.workspace import cached

BATCH_ID = "batch_id"

BATCHES_PER_GENERATION = 32

# Compact a date partition once it has FILES_PER_FOLD files smaller than SMALL_FILE_BYTES.
FILES_PER_FOLD = 16
SMALL_FILE_BYTES = 16 * 1024 * 1024

# Store compacted files separately so plain Parquet readers see each row once, in its original file.
_COMPACTION_PREFIX = "_folds/"

_EPOCH_DATE = date(1970, 1, 1)


class BatchLog:
    """An append-only table partitioned by ``event_date``, derived from a timestamp column.

    It can replace streaming state that would grow with every event. The commit log tracks each
    file's hour range, so a batch reads only the relevant files. Each day's small files are
    compacted, so the file count levels off regardless of how long the stream runs.

    Rows are read with their original ``batch_id`` or, after compaction, that of a later completed
    batch. ``merge`` may combine a day's rows during compaction, for example by summing counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        dated_by: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self.schema = schema
        self.merge = merge
        self.log = CommitLog(spark, path, ["event_date"], instant=dated_by)

    def append(self, df: DataFrame, batch_id: int) -> list[Day]:
        """Append the rows, compact small files if needed, and return the affected days."""
        days = self.log.write(self._placed(df, batch_id), "stream", batch_id)
        for day, files in self.log.files(days if batch_id > 0 else ()).items():
            if files_to_compact := _worth_folding(
                [file for file in files if file.batch_id < batch_id]
            ):
                merged = self.merge(self._load({day: files_to_compact}).drop(BATCH_ID))
                compacted = self._placed(merged, batch_id - 1)
                self.log.write(
                    compacted,
                    "fold",
                    batch_id - 1,
                    {day: files_to_compact},
                    _COMPACTION_PREFIX,
                )
        return days

    def append_and_look_around(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append the rows and return them with all stored rows in the same or adjacent hours."""
        with cached(df):
            self.append(df, batch_id)
            hours = self._hours_of(df)
        return self._read_hours(
            {hour + offset for hour in hours for offset in (-1, 0, 1)}
        )

    def append_unseen(self, distinct_df: DataFrame, batch_id: int) -> None:
        """Deduplicate the rows against earlier batches and append the new ones."""
        with cached(distinct_df.select(self.schema.names)) as df:
            existing = self._read_hours(self._hours_of(df)).filter(
                col(BATCH_ID) < batch_id
            )
            # Intersect first so that a small batch can filter the stored rows before any shuffle.
            self.append(df.subtract(existing.drop(BATCH_ID).intersect(df)), batch_id)

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Return the rows for ``days``, or for all days by default."""
        return self._load(self.log.files(days))

    def _placed(self, df: DataFrame, batch_id: int) -> DataFrame:
        with_event_date = df.select(
            *self.schema.names, utc_date(self.log.instant).alias("event_date")
        )
        return rebalance_by_partition(with_event_date, ["event_date"]).withColumn(
            BATCH_ID, lit(batch_id).cast(LONG)
        )

    def _hours_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct hour buckets. Their number is bounded by the data's time range."""
        hours = df.select(time_bucket(self.log.instant, HOUR)).distinct()
        return {hour for (hour,) in hours.collect()}

    def _read_hours(self, hours: set[int]) -> DataFrame:
        def overlaps_hours(file: DataFile) -> bool:
            return not hours.isdisjoint(range(file.first_hour, file.last_hour + 1))

        ordinals = {_EPOCH_DATE.toordinal() + hour // 24 for hour in hours}
        days = [date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()]
        files = {
            day: list(filter(overlaps_hours, day_files))
            for day, day_files in self.log.files(days).items()
        }
        return self._load(files).filter(
            time_bucket(self.log.instant, HOUR).isin(sorted(hours))
        )

    def _load(self, files: Mapping[Day, Sequence[DataFile]]) -> DataFrame:
        schema = StructType(list(self.schema)).add(BATCH_ID, LONG)
        spark = self.log.spark
        paths = self.log.paths(files)
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, schema)
        )


def _worth_folding(files: Sequence[DataFile]) -> list[DataFile]:
    """Select small files for compaction once enough have accumulated.

    The largest candidate is dropped while it has more rows than the rest combined. Compaction thus
    at least doubles the size of a row's file, which limits write amplification.
    """
    small_files = [file for file in files if file.size_bytes < SMALL_FILE_BYTES]
    if len(small_files) < FILES_PER_FOLD:
        return []
    small_files.sort(key=lambda file: file.rows)
    while small_files and 2 * small_files[-1].rows > sum(
        file.rows for file in small_files
    ):
        small_files.pop()
    return small_files


class UpsertTable:
    """A keyed table partitioned as ``generation=G/batch_id=N``, with last-write-wins semantics.

    The first batch of each generation writes a full snapshot; the others write only changed rows.
    A read therefore merges at most one generation, regardless of how long the stream has run,
    and all but the last two generations can safely expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        batches_per_generation: int = BATCHES_PER_GENERATION,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.batches_per_generation = batches_per_generation

    def upsert(
        self, df: DataFrame, batch_id: int, delete_if: Column | None = None
    ) -> None:
        """Upsert ``df`` (at most one row per key), deleting keys whose row matches ``delete_if``.

        Must be called for every micro-batch in order, including empty ones.
        """
        is_deleted = lit(False) if delete_if is None else delete_if
        version = df.select(*self.schema.names, is_deleted.alias("deleted"))
        if batch_id > 0 and batch_id % self.batches_per_generation == 0:
            changes = version.withColumn(BATCH_ID, lit(batch_id))
            merged = self._newest(changes.unionByName(self._versions(batch_id - 1)))
            version = merged.filter(~col("deleted")).select(version.columns)
        version.write.parquet(
            f"{self.path}/{self._folder_of(batch_id)}", mode="overwrite"
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the table as of batch ``as_of``, defaulting to the last completed batch."""
        batch_id = self._last_finished_batch() if as_of is None else as_of
        if batch_id < 0:
            return empty_dataframe(self.spark, self.schema)
        df = self._versions(batch_id)
        if batch_id % self.batches_per_generation > 0:
            df = self._newest(df)
        return df.filter(~col("deleted")).select(self.schema.names)

    def _folder_of(self, batch_id: int) -> str:
        return f"generation={batch_id // self.batches_per_generation}/{BATCH_ID}={batch_id}"

    def _versions(self, last_batch_id: int) -> DataFrame:
        first_batch_id = last_batch_id - last_batch_id % self.batches_per_generation
        paths = [
            f"{self.path}/{self._folder_of(n)}"
            for n in range(first_batch_id, last_batch_id + 1)
        ]
        schema = (
            StructType(list(self.schema)).add("deleted", BOOLEAN).add(BATCH_ID, LONG)
        )
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.select(schema.names)

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_first_window = Window.partitionBy(*self.keys).orderBy(desc(BATCH_ID))
        ranked = versions.withColumn("age", row_number().over(latest_first_window))
        return ranked.filter(col("age") == 1)

    def _last_finished_batch(self) -> int:
        root = StoragePath(self.spark, self.path)
        for generation in sorted(
            map(int, root.folder_values("generation")), reverse=True
        ):
            generation_path = StoragePath(
                self.spark, f"{self.path}/generation={generation}"
            )
            for batch_id in sorted(
                map(int, generation_path.folder_values(BATCH_ID)), reverse=True
            ):
                if generation_path.holds(f"{BATCH_ID}={batch_id}/_SUCCESS"):
                    return batch_id
        return -1
