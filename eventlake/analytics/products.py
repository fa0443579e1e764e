"""Product metrics: purchase rankings and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from eventlake.functions.columns import all_not_null, is_type
from eventlake.operators.baskets import find_copurchased_pairs
from eventlake.operators.split_groups import split_by_rank, with_running_sums
from eventlake.sources.datasets import read_table
from eventlake.workspace import create_unique_dir, materialize


def filter_product_purchases(events: DataFrame) -> DataFrame:
    """Return purchase events with a non-null ``product_id``."""
    return events.filter(is_type("purchase") & all_not_null("product_id"))


def rank_products(events: DataFrame) -> DataFrame:
    """Rank products by purchases, with buyer counts, repeat buyer counts and cumulative share.

    The ranking is global but avoids a single-partition sort of all products: rows are numbered
    within buckets of equal purchase count and adjacent ids, and only buckets are sorted globally.
    """
    products = (
        filter_product_purchases(events)
        .groupBy("product_id", "user_id")
        .agg(
            count("*").alias("purchases"),
            (F.min("event_date") < F.max("event_date")).alias("came_back"),
        )
        .groupBy("product_id")
        .agg(
            F.sum("purchases").alias("purchases"),
            count("user_id").alias("buyers"),
            count_if(all_not_null("user_id") & col("came_back")).alias("repeat_buyers"),
        )
    )
    products = materialize(products, create_unique_dir(events.sparkSession, "products"))
    ranked = with_running_sums(
        split_by_rank(products, "purchases", "product_id").withColumn("one", lit(1)),
        keys=[],
        order=["product_id"],
        rank_no="one",
        purchases_so_far="purchases",
    )
    running_share = (
        col("purchases_so_far") / products.select(F.sum("purchases")).scalar()
    )
    return ranked.select(
        *products.columns, "rank_no", running_share.alias("running_share")
    )


def compute_product_associations(events: DataFrame) -> DataFrame:
    """Compute confidence and lift for product pairs with at least two buyers in common."""
    user_products = (
        filter_product_purchases(events)
        .filter(all_not_null("user_id"))
        .select("user_id", "product_id")
    )
    user_products = materialize(
        user_products.distinct(), create_unique_dir(events.sparkSession, "bought")
    )
    total_buyers = user_products.select(count_distinct("user_id")).scalar()
    confidence = col("buyers_both") / col("buyers_a")
    return find_copurchased_pairs(user_products).withColumns(
        {"confidence": confidence, "lift": confidence * total_buyers / col("buyers_b")}
    )


def product_purchase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by purchases, with buyer counts and the cumulative share of purchases."""
    return rank_products(read_table(spark, data_dir, "raw_events"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs purchased by the same users, with confidence and lift."""
    return compute_product_associations(read_table(spark, data_dir, "raw_events"))


PRODUCT_RANKS_SQL = """
WITH products AS (
    SELECT product_id, sum(bought)::BIGINT AS purchases, count(user_id) AS buyers,
           count(user_id) FILTER (days >= 2) AS repeat_buyers
    FROM (
        SELECT product_id, user_id, count(*) AS bought, count(DISTINCT event_date) AS days
        FROM raw_events WHERE event_type = 'purchase' AND product_id IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS rank_no,
       sum(purchases) OVER ranking / sum(purchases) OVER () AS running_share
FROM products WINDOW ranking AS (ORDER BY purchases DESC, product_id)
"""

PRODUCT_PAIRS_SQL = """
WITH bought AS (
    SELECT user_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM raw_events WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY user_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS buyers_both,
       a.buyers AS buyers_a, b.buyers AS buyers_b, buyers_both / buyers_a AS confidence,
       buyers_both * (SELECT count(DISTINCT user_id) FROM bought) / (buyers_a * buyers_b) AS lift
FROM bought AS a JOIN bought AS b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers HAVING buyers_both >= 2
"""
