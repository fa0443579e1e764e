"""Query scalability tests: no task skew, bounded table scans, and no Python UDFs."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lag,
    lit,
    spark_partition_id,
    struct,
    timestamp_seconds,
    to_json,
    when,
)

from eventlake.analytics import (
    audience,
    conversion,
    pages,
    products,
    sessions,
    traffic,
    users,
)
from eventlake.analytics.page_graph import page_click_depth
from eventlake.analytics.sketches import approx_dwell_quantiles, heavy_hitters
from eventlake.functions.clock import DAY, utc_date
from eventlake.functions.time_text import format_event_time
from eventlake.models.recommendations import product_recommendations, recommend
from eventlake.models.session_purchase import session_purchase_model
from eventlake.operators.codec import decode_messages
from eventlake.operators.metrics import daily_metrics
from eventlake.plans.daily import backfill_daily_metrics
from eventlake.plans.deduplication import deduplicate_raw_events
from eventlake.plans.merge import merge_new_events
from eventlake.quality import conformance, topic
from eventlake.schemas import EVENT_TYPES, MESSAGES
from eventlake.sources.datasets import read_table, table_path
from eventlake.sources.tables import RawTable
from eventlake.streaming.clean_events import stream_dedup_events
from eventlake.streaming.click_pairs import pair_with_clicks
from eventlake.streaming.daily_metrics import stream_daily_metrics
from eventlake.streaming.user_tables import stream_user_state_upsert
from eventlake.streaming.visits import stream_user_visits
from tests.building import NOON, make_timestamp, make_event, make_df, land, make_message
from tests.observing import get_physical_plan, settings, watching_tasks

NUM_ROWS = 60_000

# Make Spark plan queries on this small dataset as it would on a large table.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
}

# Maximum number of source table scans allowed for each query.
EXPECTED_SCAN_COUNTS = {
    traffic.lake_daily_metrics: 1,
    traffic.daily_summary_with_sessions: 1,
    traffic.period_metrics_rollup: 1,
    audience.rolling_active_users: 1,
    users.user_activity_profiles: 3,
    users.burst_users: 2,
    sessions.session_summaries: 1,
    sessions.sessionize_by_inactivity: 2,
    sessions.login_logout_spans: 1,
    sessions.peak_concurrent_sessions: 1,
    conversion.purchase_funnel: 1,
    conversion.last_click_attribution: 2,
    pages.page_transitions: 1,
    pages.top_page_paths: 2,
    approx_dwell_quantiles: 1,
    heavy_hitters: 2,
    topic.topic_offset_gaps: 1,
    topic.out_of_order_messages: 1,
    topic.arrival_delay_profile: 1,
    topic.retry_copy_profile: 1,
    conformance.payload_schema_drift: 1,
}

QUERIES_WITH_INTERMEDIATE_TABLES = [
    products.product_purchase_stats,
    users.user_identity_groups,
    page_click_depth,
    session_purchase_model,
    backfill_daily_metrics,
    deduplicate_raw_events,
    merge_new_events,
    product_recommendations,
    stream_daily_metrics,
    stream_dedup_events,
    stream_user_state_upsert,
    stream_user_visits,
]


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    """Write 40 days of skewed synthetic events: 1/3 in one session, 1/3 duplicates of one row."""
    data_dir = str(tmp_path_factory.mktemp("hot"))
    row_id = col("id")
    is_hot_session = row_id % 3 == 0
    is_duplicate = row_id % 3 == 1
    user_id = (
        when(is_hot_session, 1)
        .when(is_duplicate, 2)
        .otherwise(row_id / 30 + 3)
        .cast("int")
    )
    elapsed_seconds = when(is_duplicate, 0).otherwise(
        floor(row_id * (40 * DAY / NUM_ROWS))
    )
    value_seed = when(is_duplicate, EVENT_TYPES.index("view")).otherwise(
        F.abs(F.hash(row_id))
    )
    events_df = spark.range(NUM_ROWS, numPartitions=8).select(
        row_id,
        user_id.alias("user_id"),
        lit(list(EVENT_TYPES))[value_seed % len(EVENT_TYPES)].alias("event_type"),
        timestamp_seconds(elapsed_seconds + int(NOON.timestamp()) - 20 * DAY).alias(
            "event_ts"
        ),
        (value_seed % 97).alias("page_id"),
        (value_seed % 89).alias("product_id"),
    )
    events_df.withColumns(
        {
            "session_id": concat(lit("sess_"), "user_id"),
            "event_date": utc_date("event_ts"),
        }
    ).write.parquet(table_path(data_dir, "raw_events"))

    payload_fields = [
        "user_id",
        "event_type",
        format_event_time("event_ts").alias("timestamp"),
    ]
    events_df.select(
        col("user_id").cast("string").cast("binary").alias("key"),
        to_json(struct(*payload_fields)).cast("binary").alias("value"),
        lit(0).alias("partition_no"),
        (row_id * 64).alias("offset_no"),
        col("event_ts").alias("sent_at"),
    ).write.parquet(table_path(data_dir, "topic_messages"))
    return data_dir


@pytest.mark.parametrize(
    "query", [*EXPECTED_SCAN_COUNTS, *QUERIES_WITH_INTERMEDIATE_TABLES]
)
def test_query_avoids_task_skew_and_redundant_scans(spark, hot_dir, query):
    with settings(spark, LARGE_SCALE_CONF), watching_tasks(spark) as tasks:
        result_df = query(spark, hot_dir)
        result_df.toArrow()
    assert 0 < max(task.received for task in tasks) < NUM_ROWS / 5
    if query in EXPECTED_SCAN_COUNTS:
        assert (
            sum(task.scanned for task in tasks)
            <= EXPECTED_SCAN_COUNTS[query] * NUM_ROWS + 10
        )
    for expensive_operator in (
        "Python",
        "Pandas",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
    ):
        assert expensive_operator not in get_physical_plan(result_df)


def test_skew_check_detects_unbucketed_window(spark, hot_dir):
    user_window = Window.partitionBy("user_id").orderBy("event_ts")
    with settings(spark, LARGE_SCALE_CONF), watching_tasks(spark) as tasks:
        read_table(spark, hot_dir, "raw_events").select(
            lag("page_id").over(user_window)
        ).toArrow()
    assert max(task.received for task in tasks) >= NUM_ROWS / 3


def test_click_pairing_distributes_session_burst_across_partitions(spark):
    event_types = ["click"] * 8 + ["purchase"]
    messages = [
        make_message(n, 1, event_types[n % 9], make_timestamp(n // 150))
        for n in range(9_000)
    ]
    events_df = decode_messages(make_df(spark, messages, MESSAGES))
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        partition_counts_df = (
            pair_with_clicks(events_df, events_df).groupBy(spark_partition_id()).count()
        )
        pair_counts = [row["count"] for row in partition_counts_df.collect()]
    cumulative_clicks = [
        sum(n % 9 < 8 for n in range(150 * (second + 1))) for second in range(60)
    ]
    assert sum(pair_counts) == sum(
        cumulative_clicks[n // 150] for n in range(8, 9_000, 9)
    )
    assert max(pair_counts) < sum(pair_counts) / 5


def test_recommendations_avoid_task_skew_from_high_volume_buyer(spark):
    purchases = [(0, product_id) for product_id in range(3_000)] + [
        (user_id, 1) for user_id in range(1, 9_000)
    ]
    events = [
        make_event(user_id, "purchase", make_timestamp(days=-1), product_id=n)
        for user_id, n in purchases
    ]
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        recommendations_df = recommend(make_df(spark, events), NOON.date())
        with watching_tasks(spark) as tasks:
            assert recommendations_df.count() == 10 * 8_999
    assert max(task.received for task in tasks) < 9_000


def test_single_day_read_prunes_partitions_files_and_columns(spark, tmp_path):
    raw = RawTable(spark, str(tmp_path / "raw"))
    land(
        raw,
        make_message(0, 1, "view", NOON),
        make_message(1, 1, "view", make_timestamp(days=1)),
    )
    plan = get_physical_plan(daily_metrics(raw.read([NOON.date()]), [NOON.date()]))
    [partition_filters] = [
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    ]
    assert all(f"= {date_part})" in partition_filters for date_part in (2025, 1, 15))
    assert len(raw.read([NOON.date()]).inputFiles()) == 1
    assert "ReadSchema: struct<user_id:int,event_type:string,event_date:date>" in plan
