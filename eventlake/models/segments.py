"""Segment users by activity level and event type mix."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    when,
)
from pyspark.util import inheritable_thread_target

from eventlake.functions.columns import all_not_null, is_type
from eventlake.sources.datasets import read_table
from eventlake.workspace import cached, create_unique_dir, scratch_folder, materialize

NUM_SEGMENTS = 4

# k-means can converge to a poor local optimum, so keep the best of several restarts.
NUM_RESTARTS = 4
MAX_ITERATIONS = 40
CENTRE_TOLERANCE = 0.005

_SHARES = {
    f"{event_type}_share": event_type for event_type in ("click", "view", "purchase")
}


def segment_users(events: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each user's event count, click, view and purchase shares, and k-means ``segment``."""
    users_df = (
        events.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            count("*").alias("event_count"),
            *(
                (count_if(is_type(t)) / count("*")).alias(name)
                for name, t in _SHARES.items()
            ),
        )
    )
    users_df = materialize(users_df, create_unique_dir(events.sparkSession, "segments"))
    if users_df.isEmpty():
        return users_df.withColumn("segment", lit(0))

    feature_vector = _standardise_features(
        users_df, [log("event_count"), *map(col, _SHARES)]
    )
    # Most users have low activity and identical features, so they reduce to few weighted points.
    # Materializing partitions the points by data size rather than by the shuffle partition count.
    with scratch_folder(users_df.sparkSession, "points") as scratch_dir:
        points_df = materialize(
            users_df.groupBy("event_count", *_SHARES).count(), scratch_dir
        )
        model = _fit_best_kmeans(
            points_df.select(feature_vector.alias("features"), "count"), num_segments
        )
    return model.transform(users_df.withColumn("features", feature_vector)).drop(
        "features"
    )


def _standardise_features(users_df: DataFrame, features: list[Column]) -> Column:
    """Return a vector of features scaled to mean 0 and variance 1, or set to 0 if constant."""
    feature_stats = users_df.select(
        *(array(avg(c), when(F.min(c) < F.max(c), stddev_pop(c))) for c in features)
    ).first()
    scaled = (
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    )
    return array_to_vector(array(*scaled))


def _fit_best_kmeans(points_df: DataFrame, num_segments: int) -> KMeansModel:
    @inheritable_thread_target(points_df.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=CENTRE_TOLERANCE,
            weightCol="count",
            predictionCol="segment",
            # The block solver fails when there are fewer distinct points than segments.
            solver="row",
        ).fit(points_df)

    with cached(points_df), ThreadPoolExecutor(NUM_RESTARTS) as pool:
        return min(
            pool.map(fit, range(NUM_RESTARTS)),
            key=lambda model: model.summary.trainingCost,
        )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by activity level and event type mix."""
    return segment_users(read_table(spark, data_dir, "raw_events"))


USER_SHARES_SQL = """
SELECT user_id, count(*) AS event_count,
       count(*) FILTER (event_type = 'click') / event_count AS click_share,
       count(*) FILTER (event_type = 'view') / event_count AS view_share,
       count(*) FILTER (event_type = 'purchase') / event_count AS purchase_share
FROM raw_events WHERE user_id IS NOT NULL GROUP BY user_id
"""
