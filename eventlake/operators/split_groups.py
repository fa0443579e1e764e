"""Window functions for skewed groups that are too large for one task.

A plain window sends a whole group to one task, and one user or session can account for a third of
the lake. Here the caller splits each group into buckets by adding a ``BUCKET`` column. Rows are
only ever shuffled by group and bucket. Cross-bucket results are computed from one or two rows per
bucket, so the output exactly matches that of the plain window.

For ordered windows, buckets must follow the sort order: a later row is never in an earlier bucket.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from eventlake.functions.clock import MINUTE, plus_seconds, time_bucket
from eventlake.functions.columns import hash_bucket

BUCKET = "piece"

BUCKET_SECONDS = 30 * MINUTE
BUCKET_BITS = 14
TIE_BITS = 20
HASH_BUCKETS = 1024

# An aggregate that gives the same answer when applied to its own partial results: sum, min, max.
MergeableAggregate = Callable[[Column | str], Column]


def split_by_time(
    df: DataFrame, timestamp_col: str = "event_ts", piece_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Split groups into time buckets, 30 minutes wide by default.

    Input that is pre-aggregated to one row per second can use much wider buckets, which leaves
    fewer buckets to merge.
    """
    return _with_bucket(df, time_bucket(timestamp_col, piece_seconds))


def split_with_lookback(
    df: DataFrame, piece_seconds: int, lookback_seconds: int
) -> DataFrame:
    """Split groups into overlapping ``event_ts`` buckets, for windows with a bounded lookback.

    Rows in a bucket's last ``lookback_seconds`` are replicated into the next one and flagged
    ``is_lent``. Each row's full lookback range is then available within its own bucket.
    """
    own_bucket = time_bucket("event_ts", piece_seconds)
    last_bucket = time_bucket(plus_seconds("event_ts", lookback_seconds), piece_seconds)
    replicated = df.withColumn(BUCKET, explode(sequence(own_bucket, last_bucket)))
    return replicated.withColumn("is_lent", col(BUCKET) != own_bucket)


def split_by_number(df: DataFrame, number_col: str) -> DataFrame:
    """Split groups into buckets of 16,384 consecutive values of an integer column."""
    return _with_bucket(df, shiftright(number_col, BUCKET_BITS))


def split_by_rank(df: DataFrame, score_col: str, id_col: str) -> DataFrame:
    """Bucket by score, for a ranking ordered by ``score_col`` descending and then an integer id.

    The long tail of tied scores is split further, into ranges of about a million ids.
    """
    return df.withColumn(BUCKET, struct(-col(score_col), shiftright(id_col, TIE_BITS)))


def split_by_hash(df: DataFrame, hash_col: str) -> DataFrame:
    """Split groups into at most 1,024 similarly sized buckets, for order-independent operations."""
    return _with_bucket(df, hash_bucket(HASH_BUCKETS, hash_col))


def with_lag_lead(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column | str
) -> DataFrame:
    """Add ``previous`` and ``next``: the lag and lead of ``value``, null at group boundaries.

    ``order`` must have no ties within a group, and ``value`` must never be null (a struct isn't).
    """
    interior_rows, boundary_rows = _compute_lag_lead(df, keys, order, value)
    return interior_rows.unionByName(boundary_rows)


def collapse_runs_with_lag_lead(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Like ``with_lag_lead``, but keep only the first of consecutive rows with equal values."""
    bucket_window = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    group_window = Window.partitionBy(*keys).orderBy(*order)
    equals_prev, equals_next = (
        col(name).eqNullSafe(col(value)) for name in ("previous", "next")
    )
    run_starts = df.withColumn("previous", lag(value).over(bucket_window)).filter(
        ~equals_prev
    )
    interior_rows, boundary_rows = _compute_lag_lead(run_starts, keys, order, value)
    # A run that spans buckets still has one row in each. The last holds the next distinct value.
    next_value = when(equals_next, lead("next").over(group_window)).otherwise(
        col("next")
    )
    boundary_rows = (
        boundary_rows.filter(~(equals_prev & equals_next))
        .withColumn("next", next_value)
        .filter(~equals_prev)
    )
    return interior_rows.unionByName(boundary_rows)


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **sums: str
) -> DataFrame:
    """For each ``name=column``, add the column's running sum, including the current row.

    Neither the keys nor the summed columns may be null.
    """
    return _with_running_aggregates(
        df,
        keys,
        order,
        sums,
        F.sum,
        lambda offset, local_sum: coalesce(offset, lit(0)) + local_sum,
    )


def with_running_maxima(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **maxima: str
) -> DataFrame:
    """For each ``name=column``, add the column's running maximum, including the current row.

    Null values are ignored. The keys must not be null.
    """
    return _with_running_aggregates(df, keys, order, maxima, F.max, greatest)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    **aggregates: tuple[MergeableAggregate, Column | str],
) -> DataFrame:
    """For each ``name=(aggregate, column)``, add the aggregate over the row's whole group.

    The keys must not be null.
    """
    bucket_aggs = df.groupBy(*keys, BUCKET).agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    group_aggs = bucket_aggs.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return df.join(group_aggs, [*keys, BUCKET])


def _with_bucket(df: DataFrame, bucket_id: Column) -> DataFrame:
    # If the column were nullable, Spark would add a null check to one side of the joins here. The
    # two plans would then differ, and each would scan and shuffle the input separately.
    return df.withColumn(BUCKET, coalesce(bucket_id, lit(0)))


def _compute_lag_lead(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Return the buckets' interior rows and boundary rows, both with ``previous`` and ``next``."""
    bucket_window = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    group_window = Window.partitionBy(*keys).orderBy(*order)
    lag_lead_df = df.withColumns(
        {
            "previous": lag(value).over(bucket_window),
            "next": lead(value).over(bucket_window),
        }
    )
    is_interior = col("previous").isNotNull() & col("next").isNotNull()
    # A boundary row's missing lag or lead comes from a boundary row of the adjacent bucket.
    boundary_rows = lag_lead_df.filter(~is_interior).withColumns(
        {
            "previous": coalesce("previous", lag(value).over(group_window)),
            "next": coalesce("next", lead(value).over(group_window)),
        }
    )
    return lag_lead_df.filter(is_interior), boundary_rows


def _with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, str],
    agg_fn: MergeableAggregate,
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    bucket_window = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_df = df.withColumns(
        {name: agg_fn(source).over(running_window) for name, source in columns.items()}
    )

    # A bucket's last row holds its full aggregate. Taking it from the window rather than from a
    # separate aggregation lets both sides of the join share one scan and one shuffle.
    flagged_df = running_df.withColumn(
        "_is_last", lead(BUCKET).over(bucket_window).isNull()
    )
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_aggs = flagged_df.filter("_is_last").select(
        *keys,
        BUCKET,
        *(agg_fn(name).over(prior_window).alias(f"_before_{name}") for name in columns),
    )
    return (
        running_df.join(prior_aggs, [*keys, BUCKET])
        .withColumns(
            {name: combine_fn(col(f"_before_{name}"), col(name)) for name in columns}
        )
        .drop(*(f"_before_{name}" for name in columns))
    )
