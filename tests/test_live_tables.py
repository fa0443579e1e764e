"""Tests for live tables with out-of-order events, restarts and replayed micro-batches."""

import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventlake.schemas import INT, STRING, schema_of
from eventlake.session import DEFAULT_SETTINGS
from eventlake.sources.commits import DataFile
from eventlake.sources.datasets import read_table, table_path
from eventlake.sources.messages import MessageFolder
from eventlake.streaming import (
    clean_events,
    click_pairs,
    daily_metrics,
    monitoring,
    sinks,
    trending,
    user_tables,
    visits,
)
from eventlake.streaming.sinks import UpsertTable
from tests.building import (
    DAY,
    NOON,
    make_timestamp,
    list_data_files,
    append_messages,
    make_event,
    make_df,
    make_message,
    table,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.observing import settings

BUSY_DAY = "2025-01-28"

SQL_BY_LIVE_TABLE = {
    daily_metrics.LiveDailyMetrics: daily_metrics.TOPIC_DAILY_METRICS_SQL,
    monitoring.LiveTypeCounts: monitoring.SLIDING_TYPE_COUNTS_SQL,
    monitoring.LiveIngestHealth: monitoring.INGEST_HEALTH_SQL,
    clean_events.LiveCleanEvents: clean_events.DISTINCT_TOPIC_EVENTS_SQL,
    visits.LiveVisits: visits.TOPIC_VISITS_SQL,
    click_pairs.LiveClickPurchasePairs: click_pairs.CLICK_PURCHASE_PAIRS_SQL,
    user_tables.LiveUserState: user_tables.USER_STATE_SQL,
    user_tables.LiveNewcomers: user_tables.NEW_AND_RETURNING_USERS_SQL,
    trending.LiveTrendingPages: trending.TRENDING_PAGES_SQL,
}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends messages, then restarts a live table to process the backlog."""

    def append_and_process(table_factory, messages):
        append_messages(tmp_path / "inbox", messages)
        live_table = table_factory(spark, str(tmp_path / "live"))
        live_table.catch_up(MessageFolder(str(tmp_path / "inbox")).stream(spark))
        return live_table

    return append_and_process


def one_days_files(files):
    """Select files to compact eagerly, but only for BUSY_DAY, as each compaction is a Spark job."""
    return files if len(files) > 1 and BUSY_DAY in files[0].name else []


@pytest.mark.parametrize("kind", SQL_BY_LIVE_TABLE)
def test_result_matches_sql_after_out_of_order_batches_and_crash(
    spark, awkward_dir, tmp_path, feed, kind, monkeypatch
):
    """Process four batches that each span decades. The third is written and compacts the first
    two, but Spark crashes before committing it to the checkpoint.
    """
    monkeypatch.setattr(sinks, "_worth_folding", one_days_files)
    sql = SQL_BY_LIVE_TABLE[kind]
    if kind is user_tables.LiveNewcomers:
        kind = partial(kind, lake=read_table(spark, awkward_dir, "raw_events"))
    messages = pq.read_table(table_path(awkward_dir, "topic_messages")).to_pylist()
    for batch_id in range(3):
        feed(kind, messages[batch_id::4])
    commits = list((tmp_path / "live").glob("*checkpoint/commits/*2*"))
    assert commits
    for commit in commits:
        commit.unlink()
    assert_matches_sql(feed(kind, messages[3::4]).read(), sql, awkward_dir)


def test_compaction_bounds_file_count_and_write_amplification():
    files, max_file_count, rewritten_rows = [], 0, 0
    for batch_id in range(10_000):
        if files_to_compact := sinks._worth_folding(files):
            row_count = sum(file.rows for file in files_to_compact)
            files = [file for file in files if file not in files_to_compact]
            files.append(DataFile("fold", row_count, row_count, 0, 0, batch_id - 1))
            rewritten_rows += row_count
        files.append(DataFile("batch", 10, 10, 0, 0, batch_id))
        max_file_count = max(max_file_count, len(files))
    assert max_file_count <= sinks.FILES_PER_FOLD
    assert rewritten_rows < 10 * 100_000


def test_compaction_preserves_counts_across_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "FILES_PER_FOLD", 3)
    for n in range(10):
        append_messages(
            tmp_path / "inbox",
            [make_message(n, n % 4 - 1, "view", make_timestamp(60 * n))],
        )
    live_table = daily_metrics.LiveDailyMetrics(spark, str(tmp_path / "live"))
    rate_limited_source = MessageFolder(str(tmp_path / "inbox"), max_files_per_batch=1)
    metrics_df = live_table.catch_up(rate_limited_source.stream(spark))
    assert (
        collect_sorted_rows(metrics_df.select("event_count", "unique_users"))
        == [(10, 4)] * 2
    )
    assert len(live_table.tallies.read().inputFiles()) <= 4
    assert (
        spark.read.parquet(live_table.tallies.log.path)
        .select(F.sum("events"))
        .first()[0]
        == 2 * 10
    )


def test_visits_prune_partitions_despite_outlier_timestamp(tmp_path, feed):
    feed(visits.LiveVisits, [make_message(0, 1, "view", make_timestamp(days=-1))])
    [other_partition_file] = list_data_files(tmp_path / "live" / "visits")
    other_partition_file.write_bytes(b"deliberately corrupted for the test")
    messages = [
        make_message(1, 1, "view", NOON.replace(year=1970)),
        make_message(2, 1, "view", NOON),
    ]
    assert feed(visits.LiveVisits, messages).table.read([DAY]).count() == 1


def test_state_is_restored_after_restart_with_default_settings(spark, tmp_path, feed):
    with settings(spark, DEFAULT_SETTINGS):
        feed(user_tables.LiveUserState, [make_message(0, 1, "login", NOON)])
        live_table = feed(
            user_tables.LiveUserState, [make_message(1, 1, "view", make_timestamp(5))]
        )
    assert collect_sorted_rows(
        live_table.read().select("event_count", "signed_in")
    ) == [(2, True)]
    assert list((tmp_path / "live").rglob("*.changelog"))


def test_late_event_merges_two_visits_after_restart(feed):
    live_table = feed(
        visits.LiveVisits,
        [
            make_message(0, 1, "view", NOON),
            make_message(1, 1, "view", make_timestamp(3600)),
        ],
    )
    assert collect_sorted_rows(live_table.read()) == [
        (1, NOON, NOON, 1, 0),
        (1, make_timestamp(3600), make_timestamp(3600), 1, 0),
    ]
    feed(visits.LiveVisits, [make_message(2, None, "view", NOON)])
    live_table = feed(
        visits.LiveVisits,
        [
            make_message(
                3, 1, "purchase", make_timestamp(1800), sent_at=make_timestamp(5000)
            )
        ],
    )
    assert collect_sorted_rows(live_table.read()) == [
        (1, NOON, make_timestamp(3600), 3, 1)
    ]


def test_late_click_joins_purchase_across_midnight(feed):
    table_factory = click_pairs.LiveClickPurchasePairs
    purchase_offset_seconds = 12 * 3600 + 100
    feed(
        table_factory,
        [
            make_message(
                0, 1, "purchase", make_timestamp(purchase_offset_seconds), product_id=5
            )
        ],
    )
    feed(table_factory, [make_message(1, 1, "login", NOON)])
    clicks = [
        make_message(
            2 + n,
            1,
            "click",
            make_timestamp(purchase_offset_seconds - 600 - n),
            page_id=8,
        )
        for n in (0, 1)
    ]
    assert collect_sorted_rows(feed(table_factory, clicks).read()) == [
        (0, 0, 0, 2, 1, 5, 8, 600)
    ]


def test_deduplicates_without_reading_other_partitions(tmp_path, feed):
    table_factory = clean_events.LiveCleanEvents
    feed(
        table_factory,
        [
            make_message(0, None, "view", NOON),
            make_message(1, 1, "view", make_timestamp(days=-1)),
        ],
    )
    [other_partition_file] = list_data_files(
        tmp_path / "live" / "events" / "event_date=2025-01-14"
    )
    other_partition_file.write_bytes(b"deliberately corrupted for the test")
    late_duplicate = make_message(
        2, None, "view", NOON, sent_at=make_timestamp(days=400)
    )
    live_table = feed(table_factory, [late_duplicate, make_message(3, 2, "view", NOON)])
    assert collect_sorted_rows(
        live_table.table.read([DAY]).select("user_id", "batch_id")
    ) == [(None, 0), (2, 1)]


def test_late_views_in_previous_hour_retract_trending_page(feed):
    table_factory = trending.LiveTrendingPages
    assert collect_sorted_rows(
        feed(table_factory, [make_message(0, 1, "view", NOON, page_id=4)]).read()
    ) == [(NOON, 1, 4, 1, 0, 1)]
    assert collect_sorted_rows(
        feed(
            table_factory, [make_message(1, 1, "view", make_timestamp(-1), page_id=4)]
        ).read()
    ) == [(make_timestamp(-3600), 1, 4, 1, 0, 1)]


def test_new_users_are_classified_against_initial_lake_snapshot(spark, feed):
    lake_events = [make_event(1, "view", make_timestamp(days=-14))]
    table_factory = partial(user_tables.LiveNewcomers, lake=make_df(spark, lake_events))
    live_table = feed(table_factory, [make_message(0, 1, "view", NOON)])
    assert collect_sorted_rows(live_table.read().select("user_id", "status")) == [
        (1, "returning")
    ]

    factory_with_updated_lake = partial(
        user_tables.LiveNewcomers,
        lake=make_df(spark, [*lake_events, make_event(2, "view", NOON)]),
    )
    live_table = feed(
        factory_with_updated_lake,
        [
            make_message(1, 1, "view", make_timestamp(-1)),
            make_message(2, 2, "view", NOON),
        ],
    )
    assert collect_sorted_rows(live_table.read().select("user_id", "status")) == [
        (2, "new")
    ]


def test_messages_with_future_or_missing_timestamps_go_to_side_table_unchanged(feed):
    on_time_messages = [make_message(0, 1, "view", NOON, sent_at=make_timestamp(3600))]
    rejected_messages = [
        make_message(1, 1, "view", make_timestamp(days=4000), sent_at=NOON)
    ]
    rejected_messages += [make_message(2, 1, "view", NOON, timestamp=None)]
    live_table = feed(monitoring.LiveTypeCounts, on_time_messages + rejected_messages)
    assert collect_sorted_rows(live_table.read()) == [
        (make_timestamp(-300), make_timestamp(300), "view", 1),
        (NOON, make_timestamp(600), "view", 1),
    ]
    assert collect_sorted_rows(
        live_table.untimely.read().select("offset_no", "value")
    ) == [(message["offset_no"], message["value"]) for message in rejected_messages]


def test_stream_failure_raises_and_leaves_no_active_queries(spark, feed, monkeypatch):
    def raise_storage_error(*_args):
        raise OSError("storage is full")

    monkeypatch.setattr(UpsertTable, "upsert", raise_storage_error)
    with pytest.raises(StreamingQueryException, match="storage is full"):
        feed(monitoring.LiveIngestHealth, [make_message(0, 1, "view", NOON)])
    assert spark.streams.active == []


def test_upsert_table_requires_only_latest_generation(spark, tmp_path):
    schema = schema_of(key=STRING, value=INT)
    upsert_table = UpsertTable(
        spark, str(tmp_path), schema, ["key"], batches_per_generation=2
    )
    batches = [[("a", 1), ("b", 1), (None, 1)], [("a", 2)], [("b", None), (None, 3)]]
    batches += [[], [("b", 5)]]
    expected = {}
    assert upsert_table.read().isEmpty()
    for batch_id, rows in enumerate(batches):
        upsert_table.upsert(
            table(spark, rows, schema.toDDL()), batch_id, col("value").isNull()
        )
        expected = {
            key: value for key, value in (expected | dict(rows)).items() if value
        }
        assert dict(collect_sorted_rows(upsert_table.read())) == expected
    assert collect_sorted_rows(upsert_table.read(as_of=1)) == [
        (None, 1),
        ("a", 2),
        ("b", 1),
    ]

    for generation in (0, 1):
        shutil.rmtree(tmp_path / f"generation={generation}")
    (tmp_path / "generation=2" / "batch_id=5" / "_temporary").mkdir(parents=True)
    assert collect_sorted_rows(upsert_table.read()) == [(None, 3), ("a", 2), ("b", 5)]
