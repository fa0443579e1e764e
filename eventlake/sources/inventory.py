"""Lake inventory: all files in storage, and the files committed by the landing job.

Spark's readers skip hidden and empty files, which the audits need to find, so tasks list storage
directly through Arrow file systems. Paths are rebased onto ``LAKE_ROOT``, so they match
regardless of where the lake is stored or whether it has been moved.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import compute, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, inline, lit, substr

from eventlake.functions.folders import LAKE_ROOT, RAW_ROOT, RAW_TABLE
from eventlake.schemas import BOOLEAN, LONG, SINK_COMMITS, STRING, TIMESTAMP, schema_of
from eventlake.sources.commits import COMMIT_LOG
from eventlake.sources.storage import StoragePath
from eventlake.sources.tables import RawTable, empty_dataframe

# Number of directory levels between the lake root and a raw data file.
_DAY_DEPTH = len(RAW_TABLE.split("/")) + len(RawTable.folders)

_ENTRY_SCHEMA = schema_of(path=STRING, is_file=BOOLEAN, size=LONG, mtime=TIMESTAMP)
_COMMIT_RECORD_SCHEMA = (
    "files array<struct<name: string, size_bytes: long, batch_id: long>>"
)


def list_files(spark: SparkSession, lake: str) -> DataFrame:
    """List every file under ``lake``, as ``schemas.LAKE_FILES``.

    Directories are listed breadth-first and repartitioned per level to list days in parallel.
    """
    file_system, root = fs.FileSystem.from_uri(StoragePath(spark, lake).arrow_uri())

    def expand_dirs(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["is_file"])
            for directory in (
                batch["path"].filter(compute.invert(batch["is_file"])).to_pylist()
            ):
                selector = fs.FileSelector(
                    directory, allow_not_found=True, recursive=recursive
                )
                entries = file_system.get_file_info(selector)
                columns = [
                    [getattr(entry, name) for entry in entries]
                    for name in batch.schema.names
                ]
                yield pa.record_batch(columns, schema=batch.schema)

    entries_df = spark.createDataFrame([(root, False, None, None)], _ENTRY_SCHEMA)
    for depth in range(_DAY_DEPTH + 1):
        repartitioned_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        entries_df = repartitioned_df.mapInArrow(
            partial(expand_dirs, recursive=depth == _DAY_DEPTH), _ENTRY_SCHEMA
        )
    return entries_df.filter("is_file").select(
        concat(lit(LAKE_ROOT), substr("path", lit(len(root) + 1))).alias("file_path"),
        col("size").alias("size_bytes"),
        col("mtime").alias("modified_at"),
    )


def list_commits(spark: SparkSession, lake: str) -> DataFrame:
    """List the raw files committed so far, as ``schemas.SINK_COMMITS``."""
    raw_table = RawTable(spark, f"{lake}/{RAW_TABLE}")
    if not raw_table.log.days():
        return empty_dataframe(spark, SINK_COMMITS)
    records = spark.read.json(
        f"{raw_table.path}/{COMMIT_LOG}/*",
        _COMMIT_RECORD_SCHEMA,
        recursiveFileLookup=True,
    )
    file_path = concat(lit(f"{RAW_ROOT}/"), "name").alias("file_path")
    return (
        records.select(inline("files"))
        .select(file_path, "size_bytes", "batch_id")
        .distinct()
    )
