"""Predict churn: which recently active users will be inactive for the next two weeks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    when,
)

from eventlake.functions.columns import all_not_null, is_type, sum_if
from eventlake.models.classifier import Classifier
from eventlake.sources.calendar import ONE_DAY
from eventlake.sources.datasets import read_table
from eventlake.workspace import create_unique_dir, materialize

HISTORY_DAYS = 28
CHURN_DAYS = 14

FEATURES = (
    "days_away",
    "log_days_away",
    "log_days",
    "log_days_in_week",
    "log_events",
    "log_purchases",
)


def build_churn_features(events: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build features and a ``churned`` label for each cutoff and user active in the prior 28 days.

    Features use only those 28 days; the label uses only the 14 days starting at the cutoff.
    """
    first_day = min(cutoffs) - HISTORY_DAYS * ONE_DAY
    last_day = max(cutoffs) + (CHURN_DAYS - 1) * ONE_DAY
    age_days = datediff("cutoff", "event_date")

    def in_lookback(days: int) -> Column:
        return age_days.between(1, days)

    recency_days = F.min(when(in_lookback(HISTORY_DAYS), age_days))
    return (
        events.filter(
            all_not_null("user_id") & col("event_date").between(first_day, last_day)
        )
        .groupBy("user_id", "event_date")
        .agg(
            count("*").alias("events"), count_if(is_type("purchase")).alias("purchases")
        )
        .withColumn("cutoff", explode(lit(sorted(set(cutoffs)))))
        .groupBy("user_id", "cutoff")
        .agg(
            (count_if(age_days.between(1 - CHURN_DAYS, 0)) == 0).alias("churned"),
            recency_days.alias("days_away"),
            log(recency_days).alias("log_days_away"),
            log(count_if(in_lookback(HISTORY_DAYS))).alias("log_days"),
            log1p(count_if(in_lookback(7))).alias("log_days_in_week"),
            log(sum_if(in_lookback(HISTORY_DAYS), "events")).alias("log_events"),
            log1p(sum_if(in_lookback(HISTORY_DAYS), "purchases")).alias(
                "log_purchases"
            ),
        )
        .filter(all_not_null("days_away"))
    )


def score_churn(
    events: DataFrame, cutoff: date, training_cutoffs: Sequence[date] | None = None
) -> DataFrame:
    """Train on earlier cutoffs (by default, two weeks earlier) and score users as of ``cutoff``."""
    latest_allowed = cutoff - CHURN_DAYS * ONE_DAY
    training_cutoffs = training_cutoffs or [latest_allowed]
    if max(training_cutoffs) > latest_allowed:
        raise ValueError(
            f"Outcomes of cutoffs after {latest_allowed} are not known on {cutoff}."
        )

    features = build_churn_features(events, [*training_cutoffs, cutoff])
    features = materialize(features, create_unique_dir(events.sparkSession, "churn"))
    model = Classifier.fit(features.filter(col("cutoff") < cutoff), FEATURES, "churned")
    return features.filter(col("cutoff") == cutoff).select(
        "user_id", "churned", model.chance().alias("churn_score")
    )


def user_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 13)
) -> DataFrame:
    """Return each recently active user's two-week churn probability and ground-truth label."""
    return score_churn(read_table(spark, data_dir, "raw_events"), cutoff)


# DuckDB query for each scored user's ground-truth label, with days since last event as a baseline.
CHURN_AND_RECENCY_SQL = """
SELECT user_id, count(*) FILTER (age BETWEEN -13 AND 0) = 0 AS churned,
       min(age) FILTER (age BETWEEN 1 AND 28) AS days_away
FROM (SELECT user_id, DATE '2025-01-13' - event_date AS age FROM raw_events)
WHERE user_id IS NOT NULL GROUP BY user_id HAVING days_away IS NOT NULL
"""
