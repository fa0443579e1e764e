"""Column helpers shared across jobs."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(and_, (col(name).isNotNull() for name in names))


def is_type(*event_types: str) -> Column:
    """Check whether ``event_type`` exactly matches a given value. Null input returns null."""
    return col("event_type").isin(*event_types)


def or_zero(name: str) -> Column:
    """Replace nulls with 0 in the count column ``name``, for example after an outer join."""
    return coalesce(name, lit(0)).alias(name)


def sum_if(condition: Column, name: str) -> Column:
    """Sum a count column over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, col(name)).otherwise(0))


def utf8_text(binary_col: str) -> Column:
    """Decode a binary column as UTF-8. Invalid bytes become replacement characters."""
    return make_valid_utf8(col(binary_col).cast("string"))


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a bucket in ``[0, num_buckets)``, deterministically across retries."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")
