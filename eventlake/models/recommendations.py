"""Recommend the ten products each buyer is most likely to purchase next.

A mixture model assigns buyers to clusters (the ``taste`` column). It alternates between counting
each cluster's purchases and reassigning each buyer to the cluster that best explains their basket.
Buyers are then recommended their cluster's best-selling products. Every step is linear in the
number of purchases. No user or product pairs are generated, yet each list is the exact top ten
under the model.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    log,
    posexplode,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from eventlake.functions.columns import all_not_null, hash_bucket, is_type
from eventlake.operators.split_groups import split_by_rank, with_running_sums
from eventlake.session import shuffle_partitions
from eventlake.sources.datasets import read_table
from eventlake.workspace import create_unique_dir, scratch_folder, materialize

TOP_K = 10
NUM_CLUSTERS = 16
REFINEMENT_ITERATIONS = 3

# Smoothing: the share of purchases independent of the cluster, and a pseudocount of buyers.
OUT_OF_CLUSTER_SHARE = 0.2
PRIOR_BUYERS = 0.1

# Weight of a same-cluster buyer relative to other buyers, who therefore mostly break ties.
CLUSTER_WEIGHT = 50

_RANKS_PER_BUCKET = 1024


def recommend(
    events: DataFrame,
    before: date,
    top_k: int = TOP_K,
    num_clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Rank the products each buyer doesn't own, using purchases dated earlier than ``before``."""
    work_dir = create_unique_dir(events.sparkSession, "recommendations")
    purchases_df = events.filter(
        is_type("purchase")
        & all_not_null("user_id", "product_id")
        & (col("event_date") < before)
    )
    user_products_df = materialize(
        purchases_df.groupBy("user_id", "product_id").count(), work_dir
    )

    # Initialising by most-purchased product separates clusters immediately, for any user count.
    tie_breaker = xxhash64("user_id", "product_id")
    top_product = F.max(struct("count", tie_breaker, "product_id"))["product_id"]
    buyers_df = user_products_df.groupBy("user_id").agg(
        hash_bucket(num_clusters, top_product).alias("taste"), count("*").alias("owned")
    )
    with scratch_folder(events.sparkSession, "tastes") as scratch_dir:
        for _ in range(REFINEMENT_ITERATIONS):
            buyers_df = materialize(buyers_df, scratch_dir)
            sales_df = materialize(
                _count_sales(user_products_df, buyers_df, num_clusters), scratch_dir
            )
            buyers_df = _assign_clusters(
                user_products_df, buyers_df, sales_df, num_clusters
            )
        buyers_df = materialize(buyers_df, work_dir)
        sales_df = materialize(
            _count_sales(user_products_df, buyers_df, num_clusters), scratch_dir
        )
        max_rank = buyers_df.select(F.max("owned") + top_k).scalar()
        rankings_df = materialize(
            _rank_products(sales_df).filter(col("place") <= max_rank), work_dir
        )
    return _select_top_unowned(user_products_df, buyers_df, rankings_df, top_k)


def _count_sales(
    user_products_df: DataFrame, buyers_df: DataFrame, num_clusters: int
) -> DataFrame:
    """Count each product's buyers per cluster (the ``sales`` array) and in total (``buyers``)."""
    cluster_counts = array(
        *(count_if(col("taste") == cluster) for cluster in range(num_clusters))
    )
    by_product = user_products_df.join(buyers_df, "user_id").groupBy("product_id")
    return by_product.agg(cluster_counts.alias("sales"), count("*").alias("buyers"))


def _assign_clusters(
    user_products_df: DataFrame,
    buyers_df: DataFrame,
    sales_df: DataFrame,
    num_clusters: int,
) -> DataFrame:
    """Assign each buyer to the cluster that maximises the likelihood of their basket.

    Counts exclude the buyer's own purchase; otherwise rare products would prevent reassignment.
    Each cluster gets its own column because array lambdas do not support code generation.
    """
    smoothed_sales = [
        col("sales")[cluster] + PRIOR_BUYERS for cluster in range(num_clusters)
    ]
    cluster_totals = sales_df.select(array(*map(F.sum, smoothed_sales))).scalar()
    current_cluster = col("taste")
    totals_col = col("sizes")
    probabilities = {
        f"chance_{cluster}": (
            smoothed_sales[cluster] - (current_cluster == cluster).cast("int")
        )
        / totals_col[cluster]
        for cluster in range(num_clusters)
    }
    background_prob = col("stray_chance")
    log_likelihoods = (
        F.sum(log(col(col_name) * (1 - OUT_OF_CLUSTER_SHARE) + background_prob))
        for col_name in probabilities
    )
    best_cluster = array_position("fits", array_max("fits")).cast("int") - 1
    return (
        user_products_df.join(buyers_df, "user_id")
        .join(sales_df, "product_id")
        .withColumn("sizes", cluster_totals)
        .withColumns(probabilities)
        .withColumn(
            "stray_chance",
            sum(map(col, probabilities)) * (OUT_OF_CLUSTER_SHARE / num_clusters),
        )
        .groupBy("user_id")
        .agg(array(*log_likelihoods).alias("fits"), count("*").alias("owned"))
        .select("user_id", best_cluster.alias("taste"), "owned")
    )


def _rank_products(sales_df: DataFrame) -> DataFrame:
    """Return each product's ``score`` and 1-based rank (``place``) within each cluster."""
    scored_df = sales_df.select("*", posexplode("sales").alias("taste", "sold")).select(
        "taste",
        "product_id",
        (CLUSTER_WEIGHT * col("sold") + col("buyers")).alias("points"),
    )
    ranked_df = with_running_sums(
        split_by_rank(scored_df, "points", "product_id").withColumn("one", lit(1)),
        keys=["taste"],
        order=["product_id"],
        place="one",
    )
    score = col("points") / CLUSTER_WEIGHT
    return ranked_df.select("taste", "place", "product_id", score.alias("score"))


def _select_top_unowned(
    user_products_df: DataFrame,
    buyers_df: DataFrame,
    rankings_df: DataFrame,
    top_k: int,
) -> DataFrame:
    """Return the ``top_k`` highest-ranked products that each buyer doesn't own.

    A buyer who owns n products only needs the first n + ``top_k`` ranks of their cluster. These
    ranks are bucketed to spread heavy buyers, such as resellers, across many tasks. Every buyer
    needs the first bucket, which has a fixed size and is broadcast. Only the later buckets, which
    few buyers need, are shuffled.
    """
    start_rank = col("first_place")
    max_rank = col("owned") + top_k
    bucket_starts = sequence(lit(1), max_rank, lit(_RANKS_PER_BUCKET))
    bucket_ranks = sequence(
        start_rank, least(start_rank + (_RANKS_PER_BUCKET - 1), max_rank)
    )
    rank_window = Window.partitionBy("user_id").orderBy("place")
    candidates_df = (
        buyers_df.withColumn("first_place", explode(bucket_starts))
        .repartition(
            shuffle_partitions(buyers_df.sparkSession), "user_id", "first_place"
        )
        .withColumn("place", explode(bucket_ranks))
    )
    is_first_bucket = col("place") <= _RANKS_PER_BUCKET
    first_bucket_df = candidates_df.join(
        broadcast(rankings_df.filter(is_first_bucket)), ["taste", "place"]
    )
    return (
        first_bucket_df.union(
            candidates_df.filter(~is_first_bucket).join(rankings_df, ["taste", "place"])
        )
        .join(user_products_df, ["user_id", "product_id"], "left_anti")
        .select(
            "user_id",
            row_number().over(rank_window).alias("rank_no"),
            "product_id",
            "score",
        )
        .filter(col("rank_no") <= top_k)
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, before: date = date(2025, 1, 13)
) -> DataFrame:
    """Recommend to each buyer ten products that they haven't bought yet."""
    return recommend(read_table(spark, data_dir, "raw_events"), before)


# DuckDB: each user's products, and whether each was first purchased in the training period.
BOUGHT_PRODUCTS_SQL = """
SELECT user_id, product_id, min(event_date) < DATE '2025-01-13' AS is_training FROM raw_events
WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
  AND event_date IS NOT NULL
GROUP BY ALL
"""
