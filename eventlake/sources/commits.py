"""Exactly-once writes to a date-partitioned table, at a cost independent of the table's age.

A data file is visible only once a commit record lists it, so readers never see files orphaned by
failed tasks. Spark's file sink keeps one log for the whole table and loads all of it on every
read. Here each day has its own log, so reading or writing one day never opens another day's log.

Record n compacts the file lists of the records since n's last power-of-two boundary. A day with
ten thousand commits is thus read from at most 14 records. Records are never modified or deleted.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, substring_index

from eventlake.functions.clock import HOUR, time_bucket
from eventlake.sources.storage import StoragePath
from eventlake.workspace import scratch_folder

COMPRESSION = "snappy"

# Parquet readers ignore names that start with an underscore.
COMMIT_LOG = "_commits"
STAGING = "_staging"

_UNDATED = "undated"
_RECORDS_PER_FOLDER = 128

# Days are independent and storage calls are I/O-bound, so run them in a thread pool.
_storage_executor = ThreadPoolExecutor(8, thread_name_prefix="commit-log")

Day = date | None


@dataclass(frozen=True)
class DataFile:
    """A committed file. ``name`` is relative to the table root; hours are since the Unix epoch."""

    name: str
    size_bytes: int
    rows: int
    first_hour: int | None
    last_hour: int | None
    batch_id: int


@dataclass(frozen=True)
class CommitRecord:
    """A day's state: the files added on top of record ``base``, and each writer's last batch ID."""

    number: int = 0
    base: int = 0
    files: Sequence[DataFile] = ()
    total_rows: int = 0
    last_batches: Mapping[str, int] = field(default_factory=dict)

    def includes(self, writer_id: str, batch_id: int) -> bool:
        """Return whether the writer has committed this batch, or a later one, to the day."""
        return self.last_batches.get(writer_id, -1) >= batch_id


class DayLog:
    """The sequentially numbered commit records of one day partition."""

    def __init__(self, log_dir: StoragePath) -> None:
        self.folder = log_dir

    def latest(self) -> CommitRecord:
        """Return the latest commit record, or an empty record if there are no commits."""
        for bucket in sorted(map(int, self.folder.names()), reverse=True):
            names = (
                name.removesuffix(".json")
                for name in (self.folder / str(bucket)).names()
            )
            if versions := [int(name) for name in names if name.isdigit()]:
                return self._read(max(versions))
        return CommitRecord()

    def files(self) -> list[DataFile]:
        return [
            file for record in self._back_to(0, self.latest()) for file in record.files
        ]

    def add(
        self,
        files: Sequence[DataFile],
        replaced: Sequence[DataFile],
        writer_id: str,
        batch_id: int,
    ) -> None:
        """Commit ``files`` in place of ``replaced``, unless the batch is already committed."""
        latest = self.latest()
        if latest.includes(writer_id, batch_id):
            return
        version = latest.number + 1
        removed = set(replaced)
        compacted = list(
            self._back_to(0 if removed else version & latest.number, latest)
        )
        record = CommitRecord(
            version,
            base=compacted[-1].base if compacted else latest.number,
            files=[
                *(
                    file
                    for prev in compacted
                    for file in prev.files
                    if file not in removed
                ),
                *files,
            ],
            total_rows=latest.total_rows + _total_rows(files) - _total_rows(removed),
            last_batches={**latest.last_batches, writer_id: batch_id},
        )
        try:
            self._path(version).write_record(asdict(record))
        except FileExistsError:
            self.add(files, replaced, writer_id, batch_id)

    def _back_to(self, base: int, record: CommitRecord) -> Iterator[CommitRecord]:
        while record.number > base:
            yield record
            record = self._read(record.base) if record.base > base else CommitRecord()

    def _path(self, version: int) -> StoragePath:
        return self.folder / f"{version // _RECORDS_PER_FOLDER}/{version}.json"

    def _read(self, version: int) -> CommitRecord:
        fields = self._path(version).read_record()
        return CommitRecord(
            **fields | {"files": [DataFile(**file) for file in fields["files"]]}
        )


def _total_rows(files: Iterable[DataFile]) -> int:
    return sum(file.rows for file in files)


def _map_days_in_parallel[T](
    days: Iterable[Day], func: Callable[[Day], T]
) -> dict[Day, T]:
    """Apply ``func`` to each day in parallel. Errors are raised only after all calls finish."""
    futures = {day: _storage_executor.submit(func, day) for day in dict.fromkeys(days)}
    wait(futures.values())
    return {day: future.result() for day, future in futures.items()}


def _get_day_log(table_root: StoragePath, day: Day) -> DayLog:
    return DayLog(table_root / f"{COMMIT_LOG}/{day or _UNDATED}")


class CommitLog:
    """The commit logs of a table partitioned by ``event_date``, the date of column ``instant``.

    A batch is committed per day. If the writer fails midway, a retry commits the missing days.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_cols: Sequence[str],
        instant: str,
    ) -> None:
        self.spark = spark
        self.path = path
        self.folders = partition_cols
        self.instant = instant
        self.root = StoragePath(spark, path)

    def exists(self) -> bool:
        return self.root.holds(COMMIT_LOG)

    def create(self) -> None:
        (self.root / COMMIT_LOG).make_folder()

    def days(self) -> list[Day]:
        """Return the days that have been written to. None represents the undated partition."""
        names = sorted((self.root / COMMIT_LOG).names())
        return [
            None if name == _UNDATED else date.fromisoformat(name) for name in names
        ]

    def latest(self, days: Iterable[Day] | None = None) -> dict[Day, CommitRecord]:
        """Return the latest commit record for each of ``days`` (default: all days)."""
        days = self.days() if days is None else days
        return _map_days_in_parallel(
            days, lambda day: _get_day_log(self.root, day).latest()
        )

    def files(self, days: Iterable[Day] | None = None) -> dict[Day, list[DataFile]]:
        """Return the committed files for each of ``days`` (default: all days)."""
        days = self.days() if days is None else days
        return _map_days_in_parallel(
            days, lambda day: _get_day_log(self.root, day).files()
        )

    def paths(self, files_by_day: Mapping[Day, Sequence[DataFile]]) -> list[str]:
        return [
            f"{self.path}/{file.name}"
            for files in files_by_day.values()
            for file in files
        ]

    def file_name(self) -> Column:
        """Return each scanned row's table-relative file path, as recorded in the commit log."""
        return substring_index("_metadata.file_path", "/", -1 - len(self.folders))

    def write(
        self,
        df: DataFrame,
        writer_id: str,
        batch_id: int,
        replaced: Mapping[Day, Sequence[DataFile]] | None = None,
        prefix: str = "",
    ) -> list[Day]:
        """Commit ``df`` as one batch and return its days. Batch IDs must increase per writer.

        ``replaced`` files are removed from the log but not deleted, so running queries can finish.
        ``prefix`` is prepended to the new files' relative paths.
        """
        with scratch_folder(
            self.spark, writer_id, f"{self.path}/{STAGING}"
        ) as staging_dir:
            df.write.parquet(staging_dir, "append", list(self.folders), COMPRESSION)
            added = self._describe(
                self.spark.read.schema(df.schema).parquet(staging_dir), batch_id
            )
            staging_root = StoragePath(self.spark, staging_dir)
            removed = replaced or {}

            def commit_day(day: Day) -> None:
                log = _get_day_log(self.root, day)
                files = added.get(day, ())
                if log.latest().includes(writer_id, batch_id):
                    return
                for file in files:
                    (staging_root / file.name).move_to(self.root / (prefix + file.name))
                moved_files = [replace(file, name=prefix + file.name) for file in files]
                log.add(moved_files, removed.get(day, ()), writer_id, batch_id)

            _map_days_in_parallel([*added, *removed], commit_day)
        return list(added)

    def adopt(self, scan_df: DataFrame) -> None:
        """Initialize the log from the existing files in ``scan_df``, a direct scan of the table."""
        with scratch_folder(
            self.spark, "adoption", f"{self.path}/{STAGING}"
        ) as staging_dir:
            staging_root = StoragePath(self.spark, staging_dir)
            files_by_day = self._describe(scan_df, batch_id=-1)
            (staging_root / COMMIT_LOG).make_folder()
            _map_days_in_parallel(
                files_by_day,
                lambda day: _get_day_log(staging_root, day).add(
                    files_by_day[day], (), "adoption", 0
                ),
            )
            (staging_root / COMMIT_LOG).move_to(self.root / COMMIT_LOG)

    def _describe(self, scan_df: DataFrame, batch_id: int) -> dict[Day, list[DataFile]]:
        hour = time_bucket(self.instant, HOUR)
        per_file = scan_df.groupBy(
            "event_date", self.file_name(), "_metadata.file_size"
        )
        files_by_day = defaultdict(list)
        for day, *file_stats in per_file.agg(
            count("*"), F.min(hour), F.max(hour)
        ).collect():
            files_by_day[day].append(DataFile(*file_stats, batch_id))
        return dict(files_by_day)


class NumberedRuns:
    """A table partitioned by ``run_no``, starting at 1. Each run is committed atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.root = StoragePath(spark, self.path)

    def last(self) -> int:
        """Return the latest run number, or 0 if there are no runs."""
        return max(map(int, self.root.folder_values("run_no")), default=0)

    def note(self, run_no: int) -> dict:
        """Return the metadata that a run saved for the next run."""
        return (
            (self.root / f"run_no={run_no}/_note.json").read_record() if run_no else {}
        )

    def add(self, run_no: int, df: DataFrame, metadata: Mapping | None = None) -> None:
        """Commit a run. Fails if a concurrent job has already committed the same run number."""
        with scratch_folder(self.spark, "run", f"{self.path}/{STAGING}") as staging_dir:
            df.write.parquet(f"{staging_dir}/run", compression=COMPRESSION)
            staged_run = StoragePath(self.spark, f"{staging_dir}/run")
            (staged_run / "_note.json").write_record(metadata or {})
            staged_run.move_to(self.root / f"run_no={run_no}")
