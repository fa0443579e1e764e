"""Registry of all library queries, with reference SQL for those that can be expressed in SQL."""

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
from eventlake.plans import (
    chain,
    daily,
    deduplication,
    end_to_end,
    evolution,
    merge,
    publish,
    quarantine,
    recovery,
    refresh,
    replay,
)
from eventlake.quality import conformance, files, history, readiness, topic
from eventlake.streaming import (
    clean_events,
    click_pairs,
    daily_metrics,
    landing,
    monitoring,
    trending,
    user_tables,
    visits,
)

QUERIES_WITH_SQL = {
    publish.publish_event_messages: publish.EVENT_MESSAGES_SQL,
    landing.land_event_stream: landing.LANDED_ROWS_SQL,
    chain.daily_run_chain: chain.CHAIN_OUTCOMES_SQL,
    end_to_end.events_to_metrics_end_to_end: end_to_end.APP_EVENT_METRICS_SQL,
    daily.backfill_daily_metrics: daily.BACKFILLED_METRICS_SQL,
    daily.replace_day_metrics: daily.REPLACED_DAY_METRICS_SQL,
    daily.append_metrics_runs: daily.APPENDED_RUNS_SQL,
    daily.empty_day_metrics: daily.EMPTY_DAY_METRICS_SQL,
    refresh.refresh_metrics_for_late_events: refresh.REFRESHED_METRICS_SQL,
    deduplication.deduplicate_raw_events: deduplication.DISTINCT_EVENTS_SQL,
    merge.merge_new_events: merge.MERGE_COUNTS_SQL,
    recovery.recover_undated_events: recovery.RECOVERED_TIMESTAMPS_SQL,
    quarantine.quarantine_bad_messages: quarantine.INVALID_MESSAGES_SQL,
    replay.replay_quarantined_messages: replay.REPLAY_OUTCOMES_SQL,
    evolution.evolve_raw_schema: evolution.EXTENDED_ROWS_SQL,
    readiness.resolve_run_dates: readiness.RESOLVED_REQUESTS_SQL,
    readiness.raw_day_readiness: readiness.DAY_READINESS_SQL,
    files.validate_metrics_files: files.METRICS_FOLDER_CHECKS_SQL,
    files.small_file_report: files.SMALL_FILES_SQL,
    files.audit_sink_commits: files.COMMIT_PROBLEMS_SQL,
    files.landing_batch_profile: files.BATCH_PROFILE_SQL,
    history.validate_metrics_content: history.RUN_CHECKS_SQL,
    history.latest_run_metrics: history.LATEST_METRICS_SQL,
    history.metrics_restatements: history.RESTATEMENTS_SQL,
    history.metrics_run_cadence: history.RUN_CADENCE_SQL,
    history.reconcile_metrics_with_raw: history.RECONCILED_DAYS_SQL,
    conformance.event_conformance_by_day: conformance.RULE_VIOLATIONS_SQL,
    conformance.event_mix_drift: conformance.TYPE_DISTRIBUTION_SQL,
    conformance.payload_schema_drift: conformance.FIELD_TYPES_SQL,
    topic.topic_offset_gaps: topic.OFFSET_GAPS_SQL,
    topic.topic_partition_skew: topic.PARTITION_LOAD_SQL,
    topic.arrival_delay_profile: topic.DELAY_PROFILE_SQL,
    topic.daily_run_wait_tradeoff: topic.MISSED_BY_WAIT_SQL,
    topic.retry_copy_profile: topic.RETRY_PROFILE_SQL,
    topic.out_of_order_messages: topic.OUT_OF_ORDER_SQL,
    traffic.lake_daily_metrics: traffic.LAKE_DAILY_METRICS_SQL,
    traffic.daily_summary_with_sessions: traffic.DAY_SUMMARIES_SQL,
    traffic.period_metrics_rollup: traffic.PERIOD_METRICS_SQL,
    traffic.daily_type_trends: traffic.TYPE_TRENDS_SQL,
    traffic.hourly_traffic_anomalies: traffic.HOURLY_ANOMALIES_SQL,
    audience.rolling_active_users: audience.ACTIVE_USERS_SQL,
    audience.user_growth_accounting: audience.USER_GROWTH_SQL,
    audience.weekly_retention_cohorts: audience.RETENTION_SQL,
    users.user_activity_profiles: users.USER_PROFILES_SQL,
    users.burst_users: users.BURST_USERS_SQL,
    users.user_identity_groups: users.IDENTITY_GROUPS_SQL,
    sessions.session_summaries: sessions.SESSION_SUMMARIES_SQL,
    sessions.sessionize_by_inactivity: sessions.VISITS_SQL,
    sessions.login_logout_spans: sessions.LOGIN_SPANS_SQL,
    sessions.peak_concurrent_sessions: sessions.PEAK_SESSIONS_SQL,
    conversion.purchase_funnel: conversion.FUNNEL_SQL,
    conversion.last_click_attribution: conversion.LAST_CLICKS_SQL,
    pages.top_pages_daily: pages.TOP_PAGES_SQL,
    pages.page_transitions: pages.TRANSITIONS_SQL,
    pages.top_page_paths: pages.TOP_PATHS_SQL,
    page_graph.page_click_depth: page_graph.CLICK_DEPTHS_SQL,
    products.product_purchase_stats: products.PRODUCT_RANKS_SQL,
    products.products_bought_together: products.PRODUCT_PAIRS_SQL,
    sketches.heavy_hitters: sketches.HEAVY_HITTERS_SQL,
    daily_metrics.stream_daily_metrics: daily_metrics.TOPIC_DAILY_METRICS_SQL,
    monitoring.stream_sliding_type_counts: monitoring.SLIDING_TYPE_COUNTS_SQL,
    monitoring.stream_ingest_health: monitoring.INGEST_HEALTH_SQL,
    clean_events.stream_dedup_events: clean_events.DISTINCT_TOPIC_EVENTS_SQL,
    visits.stream_user_visits: visits.TOPIC_VISITS_SQL,
    click_pairs.stream_click_purchase_pairs: click_pairs.CLICK_PURCHASE_PAIRS_SQL,
    user_tables.stream_user_state_upsert: user_tables.USER_STATE_SQL,
    user_tables.stream_new_and_returning_users: user_tables.NEW_AND_RETURNING_USERS_SQL,
    trending.stream_trending_pages: trending.TRENDING_PAGES_SQL,
}

QUERIES_WITHOUT_SQL = [
    daily.daily_metrics_job,
    publish.topic_log_receipts,
    page_graph.page_rank,
    page_graph.page_purchase_probability,
    sketches.approx_daily_uniques,
    sketches.user_sketch_rollup,
    sketches.approx_dwell_quantiles,
    churn.user_churn_model,
    session_purchase.session_purchase_model,
    segments.user_segments,
    recommendations.product_recommendations,
    forecast.hourly_traffic_forecast,
    abnormal_sessions.abnormal_session_scores,
]
