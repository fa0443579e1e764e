"""Page transition graph metrics: PageRank, purchase probability and click depth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    when,
)

from eventlake.functions.columns import all_not_null, is_type, sum_if
from eventlake.operators.fixed_point import solve_fixed_point
from eventlake.operators.graphs import hop_distances
from eventlake.operators.journeys import (
    LINKED_VIEWS_SQL,
    page_views,
    session_rows,
    with_adjacent_pages,
)
from eventlake.operators.split_groups import split_by_time, with_group_aggregates
from eventlake.schemas import SESSION_KEYS
from eventlake.sources.datasets import read_table
from eventlake.workspace import create_unique_dir, materialize

DAMPING = 0.85

# Sentinel for a purchase. It exceeds every page id, so it sorts after views in the same second.
_PURCHASE_NODE_ID = 2**31


def compute_pagerank(events: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute each viewed page's transition-weighted PageRank ``score``, excluding self-loops.

    A dangling page would distribute its score uniformly, just like a random jump. Dropping that
    score and normalizing the result to sum to 1 gives the same ranks and avoids a global sum in
    every iteration.
    """
    transitions, pages = _build_transition_counts(
        with_adjacent_pages(page_views(events))
    )
    transition_prob = when(col("next") != col("page_id"), col("steps") / col("moves"))
    edges = transitions.join(pages, "page_id").filter(transition_prob.isNotNull())
    terms = edges.select("page_id", "next", damping * transition_prob, lit(0.0)).union(
        pages.select("page_id", "page_id", lit(0.0), lit(1.0))
    )
    raw_scores = solve_fixed_point(terms.toDF("source", "target", "weight", "base"))
    score = col("value") / raw_scores.select(F.sum("value")).scalar()
    return raw_scores.select(col("node").alias("page_id"), score.alias("score"))


def compute_purchase_probabilities(events: DataFrame) -> DataFrame:
    """Compute, per start page, the probability that a random walk of transitions ends in purchase.

    A journey ends at its first purchase or, if it has none, with an exit after its last view.
    """
    event_ts = col("event_ts")
    page = col("page_id")
    node_id = when(is_type("purchase"), _PURCHASE_NODE_ID).when(is_type("view"), page)
    journey_events = (
        session_rows(events)
        .filter(is_type("view", "purchase") & node_id.isNotNull())
        .select(*SESSION_KEYS, event_ts, node_id.alias("page_id"))
        .distinct()
    )
    with_cutoff = with_group_aggregates(
        split_by_time(journey_events),
        SESSION_KEYS,
        bought_at=(F.min, when(page == _PURCHASE_NODE_ID, event_ts)),
    )
    journeys = with_cutoff.filter(event_ts <= coalesce("bought_at", event_ts)).drop(
        "bought_at"
    )
    transitions, pages = _build_transition_counts(
        with_adjacent_pages(journeys).filter(page != _PURCHASE_NODE_ID)
    )

    # Self-loops only delay the outcome, so normalize over the transitions that leave the page.
    transition_prob = col("steps") / (col("moves") + col("exits"))
    is_page_change = (col("next") != page) & (col("next") != _PURCHASE_NODE_ID)
    terms = transitions.join(pages, "page_id").select(
        when(is_page_change, col("next")).otherwise(page).alias("source"),
        page.alias("target"),
        when(is_page_change, transition_prob).otherwise(0.0).alias("weight"),
        when(col("next") == _PURCHASE_NODE_ID, transition_prob)
        .otherwise(0.0)
        .alias("base"),
    )
    purchase_prob = greatest(lit(0.0), least("value", lit(1.0)))
    return pages.join(solve_fixed_point(terms), page == col("node")).select(
        page.cast("int"), "view_count", purchase_prob.alias("buy_probability")
    )


def compute_click_depths(events: DataFrame) -> DataFrame:
    """Compute each page's hop distance from the most common entry page; null if unreachable."""
    transitions, pages = _build_transition_counts(
        with_adjacent_pages(page_views(events))
    )
    root = pages.orderBy(desc("entries"), "page_id").limit(1).select("page_id")
    edges = (
        transitions.filter(all_not_null("next"))
        .select("page_id", "next")
        .toDF("source", "target")
    )
    depths = hop_distances(edges, root.toDF("node")).withColumnRenamed(
        "node", "page_id"
    )
    return pages.join(depths, "page_id", "left").select(
        "page_id", root.scalar().alias("root_page"), "depth"
    )


def _build_transition_counts(linked_views: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize transition counts by ``page_id`` and ``next`` (null for exits), and page totals.

    This is the only pass over the events. Downstream steps use the much smaller graph.
    """
    graph_dir = create_unique_dir(linked_views.sparkSession, "page-graph")
    transitions = linked_views.groupBy("page_id", "next").agg(
        count("*").alias("steps"),
        count_if(col("previous").isNull()).alias("first_steps"),
    )
    transitions = materialize(transitions, graph_dir)
    pages = transitions.groupBy("page_id").agg(
        F.sum("steps").alias("view_count"),
        F.sum("first_steps").alias("entries"),
        sum_if(col("next") != col("page_id"), "steps").alias("moves"),
        sum_if(col("next").isNull(), "steps").alias("exits"),
    )
    return transitions, materialize(pages, graph_dir)


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page's importance with PageRank over observed page transitions."""
    return compute_pagerank(read_table(spark, data_dir, "raw_events"))


def page_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a journey through each page ends in a purchase."""
    return compute_purchase_probabilities(read_table(spark, data_dir, "raw_events"))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from the main entry page, if it is reachable."""
    return compute_click_depths(read_table(spark, data_dir, "raw_events"))


CLICK_DEPTHS_SQL = f"""
WITH RECURSIVE views AS ({LINKED_VIEWS_SQL}),
links AS (SELECT DISTINCT page_id, next_page FROM views WHERE next_page IS NOT NULL),
root AS (
    SELECT page_id FROM views WHERE previous_page IS NULL
    GROUP BY page_id ORDER BY count(*) DESC, page_id LIMIT 1
),
reached(page_id, depth) USING KEY (page_id) AS (
    SELECT page_id, 0 FROM root
    UNION ALL
    SELECT DISTINCT next_page, depth + 1 FROM reached JOIN links USING (page_id)
    WHERE next_page NOT IN (SELECT page_id FROM recurring.reached)
)
SELECT page_id, (SELECT page_id FROM root) AS root_page, depth
FROM (SELECT DISTINCT page_id FROM views) LEFT JOIN reached USING (page_id)
"""
