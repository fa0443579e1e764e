"""Tests that queries match their DuckDB reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from eventlake.session import session_with
from tests.comparing import assert_matches_sql
from tests.query_list import QUERIES_WITH_SQL, QUERIES_WITHOUT_SQL

DATASETS = ("sample_dir", "awkward_dir", "empty_dir")


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a small query uses only one core.

    Automatic broadcast joins are disabled for the edge-case dataset to exercise large-table plans.
    """
    sessions = dict.fromkeys(DATASETS, spark)
    sessions["awkward_dir"] = session_with(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    data_dirs = {}
    for dataset in DATASETS:
        with suppress(pytest.skip.Exception):
            data_dirs[dataset] = request.getfixturevalue(dataset)

    def compare(query, dataset):
        data_dir = data_dirs[dataset]
        assert_matches_sql(
            query(sessions[dataset], data_dir), QUERIES_WITH_SQL[query], data_dir
        )

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["query"], test.callspec.params["dataset"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(min(6, spark.sparkContext.defaultParallelism))
    yield {case: pool.submit(compare, *case) for case in cases if case[1] in data_dirs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
@pytest.mark.parametrize("dataset", DATASETS)
def test_query_matches_reference_sql(request, comparisons, query, dataset):
    request.getfixturevalue(dataset)
    comparisons[query, dataset].result()


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_only_calendar_rows_on_empty_tables(
    spark, empty_dir, query
):
    calendar_row_counts = {"daily_metrics_job": 1, "hourly_traffic_forecast": 840}
    assert len(query(spark, empty_dir).collect()) == calendar_row_counts.get(
        query.__name__, 0
    )
