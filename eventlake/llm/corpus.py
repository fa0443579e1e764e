"""Text corpus tables, and the column expressions and joins shared by corpus operators.

A corpus is a dataset directory with ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text). Operators select only the columns they need, so extra input columns
never cause name collisions.
"""

import os
from collections.abc import Callable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract,
    transform,
    translate,
    xxhash64,
)

from eventlake.sources.datasets import table_path

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def coalesce_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def select_texts(documents_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents_df.select(
        col("doc_id").cast("long"), coalesce_empty("text").alias("text")
    )


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows with null or non-unique IDs."""
    return xxhash64(col("doc_id").cast("long"), coalesce_empty("text"))


def exclude_documents(documents_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents that match ``rejected_df`` on ``doc_id`` and ``row_key``."""
    keys_df = rejected_df.select("doc_id", "row_key").toDF("listed_id", "listed_key")
    join_condition = col("doc_id").eqNullSafe(keys_df.listed_id) & (
        row_key() == keys_df.listed_key
    )
    return documents_df.join(keys_df, join_condition, "left_anti")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def url_host() -> Column:
    """Extract the lowercased host from ``url``, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(regexp_extract(coalesce_empty("url"), _HOST_AND_PATH, 1))


def url_path() -> Column:
    """Extract the path from ``url``, up to ``?`` or ``#``; empty if the URL has no host."""
    return regexp_extract(coalesce_empty("url"), _HOST_AND_PATH, 2)
