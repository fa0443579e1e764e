"""Score sessions for anomalies. High scores surface bots, abuse and broken clients.

Normal sessions are modelled by the mean and covariance of a few features, and a session's score is
its Mahalanobis distance from that baseline. This also detects unusual combinations, such as many
events in a short time. The model is fitted twice, with the second fit excluding the first fit's
highest-scoring sessions so that outliers don't inflate the covariance.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from eventlake.functions.clock import MINUTE, seconds_between
from eventlake.functions.columns import is_type
from eventlake.quality.conformance import rule_violations
from eventlake.schemas import SESSION_KEYS
from eventlake.sources.datasets import read_table
from eventlake.workspace import create_unique_dir, materialize

MEASURES = (
    "event_count",
    "duration_s",
    "events_per_minute",
    "distinct_pages",
    "purchase_count",
    "login_count",
    "faulty_events",
    "untimed_events",
    "no_user",
)

# Fraction of sessions kept for the second fit. The percentile has a relative error of 1 / _ACCURACY.
INLIER_FRACTION = 0.975
_ACCURACY = 1000

# Prevents a feature with near-zero variance among normal sessions from dominating the score.
MIN_VARIANCE = 0.05

_LOG_COLUMNS = [f"log_{measure}" for measure in MEASURES]


def measure_sessions(events: DataFrame) -> DataFrame:
    """Aggregate all events, including invalid ones, into one row of ``MEASURES`` per session.

    Guest sessions have a null user id. A user's events with no session id are scored as one group
    with zero duration, since they may come from any number of sessions.
    """
    event_ts = when(col("session_id").isNotNull(), col("event_ts"))
    duration = zeroifnull(seconds_between(F.min(event_ts), F.max(event_ts)))
    minutes = greatest(duration / MINUTE, lit(1))
    # Guests are common, so count a missing user once per session, not as a violation per event.
    violations = rule_violations()
    has_no_user = violations.pop("no_user")
    return events.groupBy(*SESSION_KEYS).agg(
        count("*").alias("event_count"),
        duration.alias("duration_s"),
        (count(event_ts) / minutes).alias("events_per_minute"),
        count_distinct("page_id").alias("distinct_pages"),
        count_if(is_type("purchase")).alias("purchase_count"),
        count_if(is_type("login")).alias("login_count"),
        count_if(greatest(*violations.values())).alias("faulty_events"),
        count_if(col("event_ts").isNull()).alias("untimed_events"),
        F.max(has_no_user.cast("long")).alias("no_user"),
    )


@dataclass(frozen=True)
class _Ordinary:
    """Mean and covariance of the features, log-scaled because counts span orders of magnitude."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, sessions: DataFrame) -> "_Ordinary":
        pairs = np.triu_indices(len(_LOG_COLUMNS))
        products = (
            col(_LOG_COLUMNS[i]) * col(_LOG_COLUMNS[j])
            for i, j in zip(*pairs, strict=True)
        )
        averages = sessions.select(*map(avg, _LOG_COLUMNS), *map(avg, products)).first()
        mean, moments = np.split(
            np.array([value or 0.0 for value in averages]), [len(_LOG_COLUMNS)]
        )
        second_moments = np.zeros((len(_LOG_COLUMNS), len(_LOG_COLUMNS)))
        second_moments[pairs] = second_moments.T[pairs] = moments
        covariance = second_moments - np.outer(mean, mean)
        return cls(mean, covariance + MIN_VARIANCE * np.eye(len(_LOG_COLUMNS)))

    def distance(self) -> Column:
        residuals = self._offsets()
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance))
        # The matrix is lower triangular, so the n-th component uses only the first n features.
        components = [
            sum(
                residual * weight
                for residual, weight in zip(residuals[: n + 1], row, strict=False)
            )
            for n, row in enumerate(whitening.tolist())
        ]
        return sqrt(sum(component * component for component in components))

    def furthest_measure(self) -> Column:
        stddevs = np.sqrt(np.diag(self.covariance)).tolist()
        z_scores = (
            struct((F.abs(residual) / stddev).alias("gap"), lit(name).alias("name"))
            for residual, stddev, name in zip(
                self._offsets(), stddevs, MEASURES, strict=True
            )
        )
        return greatest(*z_scores)["name"]

    def _offsets(self) -> list[Column]:
        return [
            col(name) - mean
            for name, mean in zip(_LOG_COLUMNS, self.mean.tolist(), strict=True)
        ]


def score_anomalies(events: DataFrame) -> DataFrame:
    """Return each session's features, ``abnormality`` and most deviant feature (``main_reason``)."""
    log_features = dict(zip(_LOG_COLUMNS, map(log1p, MEASURES), strict=True))
    sessions_dir = create_unique_dir(events.sparkSession, "sessions")
    sessions = materialize(
        measure_sessions(events).withColumns(log_features), sessions_dir
    )
    initial_distance = _Ordinary.fit(sessions).distance()
    threshold = sessions.select(
        percentile_approx(initial_distance, INLIER_FRACTION, _ACCURACY)
    ).scalar()
    model = _Ordinary.fit(sessions.filter(initial_distance <= threshold))
    return sessions.select(
        *SESSION_KEYS,
        *MEASURES,
        model.distance().alias("abnormality"),
        model.furthest_measure().alias("main_reason"),
    )


def abnormal_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline of normal sessions and score each session by its distance from it."""
    return score_anomalies(read_table(spark, data_dir, "raw_events"))
