"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Iterator, Sequence
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlake.sources.datasets import table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score label learner turn words lines piece kept row_key limits ids size shard slot target "
    "component_id bucket digest seed place item_id start host path rule gram chat part blocks "
    "group listed_id listed_key"
).split()

# Spark settings that make hot-key skew visible in per-task metrics.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def generate_text(seed: object, n_words: int) -> str:
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(ascii_lowercase[:12], k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with placeholder words."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"new{tag}x{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "It's 12 o'clock, they'd said: 'tis  time.\n\n\nWe'll   go ",
    "no\u00a0break \u00a0 and \u2003wide\u3000gaps\x1c\x85 \u200b",
    "ÉCOLE école İstanbul ß 漢字かな 🙂🙂 \x00 e\u0301",
    "<|endoftext|> is only text here",
    "a" * 3_001 + " " * 1_000 + "-" * 999,
    "same line\nsame line\n\n \n \nsame line\r\nother",
]


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of null-padded rows, adding columns that collide with internal names."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    conflicting_columns = {
        name: lit("clash")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in schema.names
    }
    return (
        spark.createDataFrame(arrow_table).coalesce(3).withColumns(conflicting_columns)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows that start with ``doc_id`` and ``text``."""
    return table(spark, DOCUMENTS_SCHEMA, rows)


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from a sample dataset without using Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def collect_by_id(df: DataFrame) -> dict:
    """Collect the rows as dicts, keyed by the first column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[df.columns[0]]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits its output."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)
