"""SparkSession setup for the CLI, and session configuration helpers for jobs."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark import SparkConf
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Applied only to keys that the deployment has not set.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of users, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(app_name: str) -> SparkSession:
    """Get or create a session, applying defaults for settings not supplied by ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    submit_conf = SparkConf()
    for key, value in DEFAULT_SETTINGS.items():
        if not submit_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def session_with(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a copy of the session with config overrides, leaving the caller's unchanged."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A second getOrCreate can add application-level configs, which can't be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, a proxy for deployment size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
