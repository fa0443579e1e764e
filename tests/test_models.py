"""Tests that compare models with simple baselines on held-out data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventlake.models.abnormal_sessions import score_anomalies
from eventlake.models.churn import CHURN_AND_RECENCY_SQL, score_churn, user_churn_model
from eventlake.models.classifier import Classifier
from eventlake.models.forecast import (
    HOURLY_COUNTS_SQL,
    forecast_week,
    hourly_traffic_forecast,
)
from eventlake.models.recommendations import (
    BOUGHT_PRODUCTS_SQL,
    product_recommendations,
    recommend,
)
from eventlake.models.segments import USER_SHARES_SQL, segment_users, user_segments
from eventlake.models.session_purchase import (
    PURCHASE_AND_PAST_SHARE_SQL,
    build_session_features,
    session_purchase_model,
)
from eventlake.sources.datasets import read_table
from tests.building import DAY, NOON, make_timestamp, make_event, make_df, table
from tests.comparing import assert_rows_equal, collect_sorted_rows, fetch_sql_rows

CUTOFF = date(2025, 1, 13)


def compute_roc_auc(labels, scores):
    labels = np.array(labels)
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (
        pd.Series(scores).rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)


def assert_auc_comparable_to_baseline(model_rows, baseline_rows, slack):
    """Assert that the model's AUC is at most ``slack`` below the baseline's.

    Each row holds the keys, the label and a score, in that order. AUC is compared only when both
    classes have at least 100 rows.
    """
    assert [row[:-1] for row in model_rows] == [row[:-1] for row in baseline_rows]
    *_, labels, scores = zip(*model_rows, strict=True)
    assert all(0 <= score <= 1 for score in scores)
    if min(labels.count(True), labels.count(False)) >= 100:
        baseline_auc = compute_roc_auc(labels, [row[-1] for row in baseline_rows])
        assert compute_roc_auc(labels, scores) >= baseline_auc - slack


@pytest.mark.parametrize(
    ("labels", "chance"), [([], 0.5), ([True] * 2, 1.0), ([False], 0.0)]
)
def test_classifier_handles_single_class_or_empty_training_data(spark, labels, chance):
    model = Classifier.fit(
        table(spark, enumerate(labels), "x int, label boolean"), ["x"], "label"
    )
    assert_rows_equal(table(spark, [(5,)], "x int").select(model.chance()), [(chance,)])


def test_churn_auc_is_comparable_to_recency_baseline(spark, any_dir):
    baseline_rows = fetch_sql_rows(any_dir, CHURN_AND_RECENCY_SQL)
    assert_auc_comparable_to_baseline(
        collect_sorted_rows(user_churn_model(spark, any_dir)), baseline_rows, slack=0.03
    )


def test_churn_scores_ignore_events_on_or_after_cutoff(spark, sample_dir):
    events_df = read_table(spark, sample_dir, "raw_events")
    pre_cutoff_scores_df = score_churn(
        events_df.where(col("event_date") < CUTOFF), CUTOFF
    )
    assert_rows_equal(
        score_churn(events_df, CUTOFF).drop("churned"),
        collect_sorted_rows(pre_cutoff_scores_df.drop("churned")),
    )
    with pytest.raises(ValueError, match="not known"):
        score_churn(events_df, CUTOFF, [date(2024, 12, 31)])


def test_purchase_auc_is_comparable_to_past_purchase_share_baseline(spark, any_dir):
    baseline_rows = fetch_sql_rows(any_dir, PURCHASE_AND_PAST_SHARE_SQL)
    assert_auc_comparable_to_baseline(
        collect_sorted_rows(session_purchase_model(spark, any_dir)),
        baseline_rows,
        slack=0.02,
    )


def test_session_features_use_only_history_and_first_minute(spark):
    included_events = [
        make_event(1, "purchase", make_timestamp(days=-1), session_id="old")
    ]
    included_events += [
        make_event(1, "view", make_timestamp(-1), session_id="old"),
        make_event(1, "login", NOON),
    ]
    included_events += [
        make_event(1, "view", make_timestamp(60)),
        make_event(1, "view", make_timestamp(60)),
    ]
    excluded_events = [
        make_event(1, "view", make_timestamp(61)),
        make_event(1, "purchase", NOON),
        make_event(1, "logout", make_timestamp(5)),
    ]
    excluded_events += [make_event(1, "purchase", NOON, session_id="old")]
    excluded_events += [
        make_event(1, "click", make_timestamp(1), session_id="x"),
        make_event(1, "click", make_timestamp(61)),
    ]
    feature_cols = [
        "purchase_share",
        "log_events_before",
        "clicked_early",
        "viewed_early",
    ]
    features_df = build_session_features(
        make_df(spark, included_events + excluded_events)
    ).where("session_id = 'sess_1'")
    assert_rows_equal(features_df.select(feature_cols), [(0.5, np.log(3), 0, 1)])


def compute_min_kmeans_cost(points, n_init=10):
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(np.unique(points, axis=0), 4, replace=False)
        for _ in range(100):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            cluster_ids = distances.argmin(axis=1)
            centroids = np.array(
                [points[cluster_ids == k].mean(axis=0) for k in np.unique(cluster_ids)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_segmentation_cost_is_comparable_to_multi_start_kmeans(spark, sample_dir):
    segment_rows = collect_sorted_rows(user_segments(spark, sample_dir))
    assert [row[:-1] for row in segment_rows] == fetch_sql_rows(
        sample_dir, USER_SHARES_SQL
    )

    users = np.array(segment_rows)
    points = np.column_stack([np.log(users[:, 1]), users[:, 2:5]])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = users[:, 5].astype(int)
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array([points[segments == k].mean(axis=0) for k in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert (
        (points - centroids[segments]) ** 2
    ).sum() <= 1.15 * compute_min_kmeans_cost(points)


def test_users_with_identical_features_share_segment(spark):
    segments_df = segment_users(
        make_df(spark, [make_event(user_id, None, None) for user_id in range(3)] * 3)
    )
    assert collect_sorted_rows(segments_df) == [
        (user_id, 3, 0.0, 0.0, 0.0, 0) for user_id in range(3)
    ]


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, any_dir
):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for user_id, product_id, is_training in fetch_sql_rows(
        any_dir, BOUGHT_PRODUCTS_SQL
    ):
        (train_purchases if is_training else holdout_purchases)[user_id].add(product_id)
    buyer_counts = Counter(
        product_id for purchased in train_purchases.values() for product_id in purchased
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    recommendations_by_user = defaultdict(list)
    for user_id, *entry in collect_sorted_rows(product_recommendations(spark, any_dir)):
        recommendations_by_user[user_id].append(entry)
    assert set(recommendations_by_user) <= set(train_purchases)

    hits = bestseller_hits = 0
    for user_id, purchased in train_purchases.items():
        candidates = [
            product_id for product_id in bestsellers if product_id not in purchased
        ]
        ranks, product_ids, scores = (
            [entry[n] for entry in recommendations_by_user[user_id]] for n in range(3)
        )
        assert ranks == list(range(1, len(candidates[:10]) + 1))
        assert len(set(product_ids) & set(candidates)) == len(ranks)
        assert scores == sorted(scores, reverse=True)
        hits += not holdout_purchases[user_id].isdisjoint(product_ids)
        bestseller_hits += not holdout_purchases[user_id].isdisjoint(candidates[:10])
    if sum(bool(holdout_purchases[user_id]) for user_id in train_purchases) >= 40:
        assert hits >= 1.5 * bestseller_hits


def test_recommends_remaining_products_when_user_bought_nearly_all(spark):
    rows = [
        make_event(1, "purchase", make_timestamp(days=-1), product_id=product_id)
        for product_id in range(2048)
    ]
    rows += [make_event(2, "purchase", make_timestamp(days=-1), product_id=9999)]
    rows += [make_event(1, "purchase", NOON, product_id=9998)]
    recommendations_df = recommend(make_df(spark, rows), before=DAY).drop("score")
    assert collect_sorted_rows(recommendations_df) == [
        (1, 1, 9999),
        *((2, n + 1, n) for n in range(10)),
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    counts = Counter(
        {
            (hour, event_type): n
            for hour, event_type, n in fetch_sql_rows(sample_dir, HOURLY_COUNTS_SQL)
        }
    )
    forecasts = collect_sorted_rows(hourly_traffic_forecast(spark, sample_dir))
    assert len({row[:2] for row in forecasts}) == len(forecasts) == 840
    assert forecasts[0][0] == datetime(2025, 1, 20, tzinfo=UTC)
    model_error = baseline_error = 0
    for hour, event_type, actual, forecast in forecasts:
        assert actual == counts[hour, event_type]
        assert forecast >= 0
        model_error += abs(actual - forecast)
        baseline_error += abs(actual - counts[hour - timedelta(weeks=1), event_type])
    assert model_error < baseline_error


def test_forecast_ignores_outages_spikes_clock_skew_and_future_events(spark):
    typical_counts = {
        day: 6 if make_timestamp(days=day).weekday() == 0 else 3
        for day in range(-28, 7)
    }
    observed_counts = (
        typical_counts | {-3: 0, -8: 200, -9000: 50} | dict.fromkeys(range(7), 40)
    )
    rows = [
        make_event(1, "view", make_timestamp(days=day))
        for day, n in observed_counts.items()
        for _ in range(n)
    ]
    assert_rows_equal(
        forecast_week(make_df(spark, rows), DAY).where("forecast > 0"),
        [
            (make_timestamp(days=day), "view", 40, float(typical_counts[day]))
            for day in range(7)
        ],
    )


def test_forecast_uses_history_regardless_of_age(spark):
    def get_noon_forecast(counts):
        rows = [
            make_event(1, "view", make_timestamp(days=day))
            for day, n in counts.items()
            for _ in range(n)
        ]
        return (
            forecast_week(make_df(spark, rows), DAY)
            .select(F.max("forecast"))
            .first()[0]
        )

    old_counts = dict.fromkeys(range(-200, -60), 8)
    assert get_noon_forecast({-7: 5}) == 5
    assert get_noon_forecast({-7: 5} | old_counts) > 6


def test_injected_anomalies_score_in_top_percentile(spark, sample_dir):
    # Synthetic anomalies: a scraper, a brute-force login attack and a client that omits page_id.
    anomalous_events = [
        make_event(-7, "view", make_timestamp(n // 20), page_id=n) for n in range(400)
    ]
    anomalous_events += [
        make_event(-8, "login", make_timestamp(20 * n)) for n in range(60)
    ]
    anomalous_events += [
        make_event(-9, "click", make_timestamp(60 * n)) for n in range(25)
    ]
    # Also synthetic: a client with unparseable timestamps and an anonymous user crawling pages.
    anomalous_events += [make_event(-10, "view", None, page_id=1)] * 25
    anomalous_events += [
        make_event(None, "view", make_timestamp(n), page_id=n, session_id="sess_0")
        for n in range(300)
    ]
    events_df = read_table(spark, sample_dir, "raw_events").union(
        make_df(spark, anomalous_events)
    )
    scores_df = score_anomalies(events_df)
    assert scores_df.select(F.sum("event_count")).first()[0] == events_df.count()
    scored_rows = collect_sorted_rows(
        scores_df.select("abnormality", "user_id", "session_id", "main_reason")
    )
    top_percentile = scored_rows[-len(scored_rows) // 100 :]
    reasons = {
        user_id or session_id: reason
        for _, user_id, session_id, reason in top_percentile
    }
    assert reasons[-7] in ("events_per_minute", "distinct_pages")
    assert (reasons[-8], reasons[-9]) == ("login_count", "faulty_events")
    assert reasons[-10] == "untimed_events" and "sess_0" in reasons
