"""Exact co-purchase counts for product pairs with at least two buyers in common.

A naive self-join would let a single reseller with a million products emit half a trillion pairs,
nearly all with only that buyer. To avoid this, each product is first excluded from the largest
basket that contains it. A pair with two buyers is still found in the smaller of their baskets,
which is the largest for neither product. Two lookups per pair add back the excluded purchases.

As a result, the largest basket emits no pairs, the second largest emits only pairs that belong in
the result, and products with a single buyer are dropped. The remaining products are paired in
blocks, so that no single task has to process a whole basket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from eventlake.functions.columns import hash_bucket
from eventlake.session import shuffle_partitions
from eventlake.workspace import create_unique_dir, materialize

PRODUCTS_PER_BLOCK = 256


def find_copurchased_pairs(
    user_products_df: DataFrame, block_size: int = PRODUCTS_PER_BLOCK
) -> DataFrame:
    """Find all product pairs with two or more buyers in common.

    Returns ``product_a`` (the lower ID), ``product_b``, ``buyers_both``, ``buyers_a`` and
    ``buyers_b``. The input must contain distinct (``user_id``, ``product_id``) rows. It is read
    several times, so it should be materialized.
    """
    # Joins between materialized tables are broadcast if one side is small and split on skewed keys.
    work_dir = create_unique_dir(user_products_df.sparkSession, "baskets")
    basket_sizes_df = materialize(
        user_products_df.groupBy("user_id").agg(count("*").alias("basket_size")),
        work_dir,
    )
    items_df = user_products_df.join(basket_sizes_df, "user_id")
    product_stats_df = materialize(
        items_df.groupBy("product_id").agg(
            count("*").alias("buyers"),
            F.max(struct("basket_size", "user_id"))["user_id"].alias("top_buyer"),
        ),
        work_dir,
    )
    remaining_df = items_df.join(product_stats_df, "product_id").filter(
        col("user_id") != col("top_buyer")
    )

    pairs_df = _count_pairs(remaining_df, block_size)
    for side in "ab":
        side_stats_df = product_stats_df.toDF(
            f"product_{side}", f"buyers_{side}", f"top_buyer_{side}"
        )
        pairs_df = pairs_df.join(side_stats_df, f"product_{side}")
    for side, other_side in ("ab", "ba"):
        join_keys = [f"top_buyer_{side}", f"product_{other_side}"]
        lookup_df = user_products_df.select("user_id", "product_id", lit(1)).toDF(
            *join_keys, f"top_{side}_has_both"
        )
        pairs_df = pairs_df.join(lookup_df, join_keys, "left")

    same_top_buyer = col("top_buyer_a") == col("top_buyer_b")
    excluded_buyer_count = when(same_top_buyer, 1).otherwise(
        zeroifnull("top_a_has_both") + zeroifnull("top_b_has_both")
    )
    return pairs_df.select(
        "product_a",
        "product_b",
        (col("count") + excluded_buyer_count).alias("buyers_both"),
        "buyers_a",
        "buyers_b",
    ).filter(col("buyers_both") >= 2)


def _count_pairs(items_df: DataFrame, block_size: int) -> DataFrame:
    """Count users per product pair, using one intermediate row per pair of blocks in a basket."""
    num_blocks = ceil(col("basket_size") / block_size).cast("int")
    block = col("block")
    other_block = col("partner")
    replicated_df = (
        items_df.withColumn("block", hash_bucket(num_blocks, "product_id"))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least(block, other_block), "high": greatest(block, other_block)}
        )
    )
    # This shuffle is small but explodes into many rows, so its partitions must not be coalesced.
    num_partitions = shuffle_partitions(items_df.sparkSession)
    block_pair_keys = ["user_id", "low", "high"]
    return (
        replicated_df.repartition(num_partitions, *block_pair_keys)
        .groupBy(*block_pair_keys)
        .agg(
            collect_list(when(block == col("low"), col("product_id"))).alias("lows"),
            collect_list(when(block == col("high"), col("product_id"))).alias("highs"),
        )
        .select("low", "high", "highs", explode("lows").alias("one"))
        .select("low", "high", "one", explode("highs").alias("other"))
        .filter((col("low") < col("high")) | (col("one") < col("other")))
        .groupBy(
            least("one", "other").alias("product_a"),
            greatest("one", "other").alias("product_b"),
        )
        .count()
    )
