"""Tests that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

from eventlake.analytics import sketches
from tests.building import DAY, NOON, make_timestamp, make_event, make_df
from tests.comparing import collect_sorted_rows, fetch_sql_rows


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_daily_uniques_are_within_error_bounds(spark, any_dir):
    exact_rows = fetch_sql_rows(any_dir, sketches.EXACT_DAILY_UNIQUES_SQL)
    estimated_rows = collect_sorted_rows(sketches.approx_daily_uniques(spark, any_dir))
    for actual, expected in zip(estimated_rows, exact_rows, strict=True):
        assert actual[:4] == expected[:4]
        assert_close(actual[4], expected[4])
        assert_close(actual[5], expected[5])


def test_daily_uniques_are_within_error_bounds_at_high_cardinality(spark):
    events_df = spark.range(600_000).selectExpr(
        "date '2025-01-15' AS event_date",
        "'view' AS event_type",
        "int(id / 2) AS user_id",
        "'' AS session_id",
    )
    for *_, event_count, user_count, session_count in collect_sorted_rows(
        sketches.estimate_daily_uniques(events_df)
    ):
        assert (event_count, session_count) == (600_000, 1)
        assert_close(user_count, 300_000)


def test_estimates_are_unaffected_by_duplicates_and_row_order(spark):
    events_df = spark.range(50_000, numPartitions=1).selectExpr(
        "date '2025-01-15' AS event_date",
        "'' AS event_type",
        "id AS user_id",
        "id AS session_id",
    )
    duplicated_df = events_df.union(events_df).repartition(5)
    expected_df, actual_df = (
        sketches.estimate_daily_uniques(df) for df in (events_df, duplicated_df)
    )
    assert collect_sorted_rows(expected_df.drop("event_count")) == collect_sorted_rows(
        actual_df.drop("event_count")
    )


def test_user_sketch_rollup_is_within_error_bounds(spark, any_dir):
    exact_rows = fetch_sql_rows(any_dir, sketches.EXACT_PERIOD_USERS_SQL)
    estimated_rows = collect_sorted_rows(sketches.user_sketch_rollup(spark, any_dir))
    for actual, expected in zip(estimated_rows, exact_rows, strict=True):
        assert actual[:4] == expected[:4]
        assert_close(actual[4], expected[4])


def test_reprocessing_a_day_does_not_double_count_users(spark, tmp_path):
    first_batch = [
        make_event(1, "view", NOON),
        make_event(2, "view", make_timestamp(days=1)),
    ]
    sketches.append_daily_sketches(make_df(spark, first_batch), str(tmp_path))
    second_batch = [*first_batch, make_event(3, "view", NOON)]
    sketches_df = sketches.append_daily_sketches(
        make_df(spark, second_batch), str(tmp_path)
    )
    monthly_df = sketches.estimate_period_users(sketches_df).filter("grain = 'month'")
    assert collect_sorted_rows(monthly_df) == [
        ("month", DAY.replace(day=1), DAY.replace(day=31), 2, 3)
    ]


def test_dwell_quantiles_are_within_rank_error_bounds(spark, any_dir):
    exact_rows = fetch_sql_rows(any_dir, sketches.SORTED_DWELLS_SQL)
    estimated_rows = collect_sorted_rows(
        sketches.approx_dwell_quantiles(spark, any_dir)
    )
    for (page, n, *quantiles), (expected_page, dwell_times) in zip(
        estimated_rows, exact_rows, strict=True
    ):
        assert (page, n) == (expected_page, len(dwell_times))
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in dwell_times
            assert bisect_left(dwell_times, estimate) <= (probability + 0.01) * n + 1
            assert bisect_right(dwell_times, estimate) >= (probability - 0.01) * n - 1
