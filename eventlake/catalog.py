"""Registry of reports and streaming tables for the ``report`` and ``live`` CLI commands."""

from eventlake.analytics import (
    audience,
    conversion,
    page_graph,
    pages,
    products,
    sessions,
    sketches,
    traffic,
    users,
)
from eventlake.models import (
    abnormal_sessions,
    churn,
    forecast,
    recommendations,
    segments,
    session_purchase,
)
from eventlake.quality import conformance, files, history, readiness, topic
from eventlake.streaming.clean_events import LiveCleanEvents
from eventlake.streaming.click_pairs import LiveClickPurchasePairs
from eventlake.streaming.daily_metrics import LiveDailyMetrics
from eventlake.streaming.monitoring import LiveIngestHealth, LiveTypeCounts
from eventlake.streaming.trending import LiveTrendingPages
from eventlake.streaming.user_tables import LiveNewcomers, LiveUserState
from eventlake.streaming.visits import LiveVisits

# Each report takes (spark, data_dir). Any additional parameters become command-line options.
REPORTS = (
    readiness.raw_day_readiness,
    readiness.resolve_run_dates,
    files.validate_metrics_files,
    files.small_file_report,
    files.audit_sink_commits,
    files.landing_batch_profile,
    history.latest_run_metrics,
    history.metrics_restatements,
    history.metrics_run_cadence,
    history.validate_metrics_content,
    history.reconcile_metrics_with_raw,
    conformance.event_conformance_by_day,
    conformance.event_mix_drift,
    conformance.payload_schema_drift,
    topic.topic_offset_gaps,
    topic.topic_partition_skew,
    topic.arrival_delay_profile,
    topic.daily_run_wait_tradeoff,
    topic.retry_copy_profile,
    topic.out_of_order_messages,
    traffic.lake_daily_metrics,
    traffic.daily_summary_with_sessions,
    traffic.period_metrics_rollup,
    traffic.daily_type_trends,
    traffic.hourly_traffic_anomalies,
    audience.rolling_active_users,
    audience.user_growth_accounting,
    audience.weekly_retention_cohorts,
    users.user_activity_profiles,
    users.burst_users,
    users.user_identity_groups,
    sessions.session_summaries,
    sessions.sessionize_by_inactivity,
    sessions.login_logout_spans,
    sessions.peak_concurrent_sessions,
    conversion.purchase_funnel,
    conversion.last_click_attribution,
    pages.top_pages_daily,
    pages.page_transitions,
    pages.top_page_paths,
    page_graph.page_rank,
    page_graph.page_purchase_probability,
    page_graph.page_click_depth,
    products.product_purchase_stats,
    products.products_bought_together,
    sketches.approx_daily_uniques,
    sketches.user_sketch_rollup,
    sketches.approx_dwell_quantiles,
    sketches.heavy_hitters,
    churn.user_churn_model,
    session_purchase.session_purchase_model,
    segments.user_segments,
    recommendations.product_recommendations,
    forecast.hourly_traffic_forecast,
    abnormal_sessions.abnormal_session_scores,
)

LIVE_TABLES = {
    "daily-metrics": LiveDailyMetrics,
    "type-counts": LiveTypeCounts,
    "ingest-health": LiveIngestHealth,
    "clean-events": LiveCleanEvents,
    "visits": LiveVisits,
    "click-purchase-pairs": LiveClickPurchasePairs,
    "user-state": LiveUserState,
    "newcomers": LiveNewcomers,
    "trending-pages": LiveTrendingPages,
}
