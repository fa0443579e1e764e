"""Tests that window operations over bucketed groups exactly match standard window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    timestamp_seconds,
)

from eventlake.operators.split_groups import (
    BUCKET,
    collapse_runs_with_lag_lead,
    split_by_hash,
    split_by_number,
    split_by_rank,
    split_with_lookback,
    with_group_aggregates,
    with_lag_lead,
    with_running_maxima,
    with_running_sums,
)
from tests.building import table
from tests.comparing import assert_rows_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return groups of 1 to 300 rows spanning buckets with zero, one, two or many rows."""
    rng = random.Random(3)

    def generate_reading():
        return rng.choice([None, None, rng.randrange(99)])

    records = [
        (group, position, rng.randrange(-5, 50), generate_reading())
        for group, size in enumerate([1, 2, 3, 20, 300])
        for position in rng.sample(range(-200_000, 200_000), size)
    ]
    return table(spark, records, "group int, position long, amount int, reading int")


def make_ordered_window():
    return Window.partitionBy("group").orderBy("position")


def test_lag_lead(rows):
    null_key_df = rows.withColumn("group", nullif("group", lit(4)))
    actual_df = with_lag_lead(
        split_by_number(null_key_df, "position"), ["group"], ["position"], "amount"
    )
    expected_df = null_key_df.select(
        "*",
        lag("amount").over(make_ordered_window()),
        lead("amount").over(make_ordered_window()),
    )
    assert_rows_equal(actual_df.drop(BUCKET), collect_sorted_rows(expected_df))


@pytest.mark.parametrize("value", ["amount % 2", "greatest(amount, 47)"])
def test_collapses_runs_within_and_across_buckets(rows, value):
    input_df = rows.withColumn("value", expr(value))
    actual_df = collapse_runs_with_lag_lead(
        split_by_number(input_df, "position"), ["group"], ["position"], "value"
    )
    previous_value = lag("value").over(make_ordered_window())
    next_value = lead("value").over(make_ordered_window())
    run_starts_df = input_df.withColumn("previous", previous_value).filter(
        "previous IS DISTINCT FROM value"
    )
    assert_rows_equal(
        actual_df.drop(BUCKET),
        collect_sorted_rows(run_starts_df.withColumn("next", next_value)),
    )


def test_running_sums(rows):
    actual_df = with_running_sums(
        split_by_number(rows, "position"), ["group"], ["position"], so_far="amount"
    )
    expected_df = rows.withColumn("so_far", F.sum("amount").over(make_ordered_window()))
    assert_rows_equal(
        actual_df.select(expected_df.columns), collect_sorted_rows(expected_df)
    )


def test_running_maxima_propagate_across_all_null_buckets(rows):
    actual_df = with_running_maxima(
        split_by_number(rows, "position"), ["group"], ["position"], record="reading"
    )
    expected_df = rows.withColumn(
        "record", F.max("reading").over(make_ordered_window())
    )
    assert_rows_equal(
        actual_df.select(expected_df.columns), collect_sorted_rows(expected_df)
    )


def test_global_ranking(rows):
    bucketed_df = split_by_rank(rows, "amount", "position").withColumn("one", lit(1))
    actual_df = with_running_sums(bucketed_df, [], ["position"], rank="one")
    rank_window = Window.orderBy(desc("amount"), "position")
    expected_df = rows.withColumn("rank", row_number().over(rank_window))
    assert_rows_equal(
        actual_df.select(expected_df.columns), collect_sorted_rows(expected_df)
    )


def test_group_aggregates(rows):
    actual_df = with_group_aggregates(
        split_by_hash(rows, "position"),
        ["group"],
        total=(F.sum, "amount"),
        low=(F.min, "reading"),
    )
    group_window = Window.partitionBy("group")
    expected_df = rows.withColumns(
        {
            "total": F.sum("amount").over(group_window),
            "low": F.min("reading").over(group_window),
        }
    )
    assert_rows_equal(
        actual_df.select(expected_df.columns), collect_sorted_rows(expected_df)
    )


def test_lookback_buckets_cover_full_sliding_window(rows):
    timestamped_df = rows.withColumn("event_ts", timestamp_seconds("position"))

    def build_rolling_sum(*partition_keys):
        return F.sum("amount").over(
            Window.partitionBy(*partition_keys)
            .orderBy("position")
            .rangeBetween(-9000, 0)
        )

    for bucket_seconds in (4000, 50_000):
        bucketed_df = split_with_lookback(
            timestamped_df, bucket_seconds, lookback_seconds=9000
        )
        actual_df = bucketed_df.withColumn(
            "recent", build_rolling_sum("group", BUCKET)
        ).filter("NOT is_lent")
        expected_df = timestamped_df.withColumn("recent", build_rolling_sum("group"))
        assert_rows_equal(
            actual_df.select(expected_df.columns), collect_sorted_rows(expected_df)
        )
