"""Working space for jobs, in the shared folder named by ``spark.checkpoint.dir``.

Executors can be lost at any time, so whatever a job cannot recompute is written to storage
that every machine reaches. Nothing is kept only on an executor.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from eventlake.sources.storage import StoragePath

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared directory, which must be configured except in local mode."""
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach."
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    root = tempfile.mkdtemp(prefix="eventlake-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root


def create_unique_dir(
    spark: SparkSession, label: str, parent: str | None = None
) -> str:
    """Create a uniquely named directory for tables that outlive the call."""
    folder = f"{parent or get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"
    StoragePath(spark, folder).make_folder()
    return folder


@contextmanager
def scratch_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Create a temporary directory for intermediate tables and delete it when the block exits."""
    folder = create_unique_dir(spark, label, parent)
    storage_path = StoragePath(spark, folder)
    try:
        yield folder
    finally:
        storage_path.file_system.delete(storage_path.hadoop_path, True)


def materialize(
    rows: DataFrame, folder: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a new table under ``folder`` and read it back, using ``spark`` if given.

    This truncates the lineage and gives Spark accurate size statistics, so it broadcasts the
    result only when it is actually small.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
