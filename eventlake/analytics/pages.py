"""Page metrics: top pages, page transitions and navigation paths."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
)

from eventlake.functions.columns import all_not_null, is_type
from eventlake.operators.journeys import (
    LINKED_VIEWS_SQL,
    VIEW_ORDER,
    page_views,
    with_adjacent_pages,
)
from eventlake.operators.split_groups import (
    collapse_runs_with_lag_lead,
    split_by_hash,
    with_group_aggregates,
)
from eventlake.schemas import PAGE_EVENT_TYPES, SESSION_KEYS
from eventlake.sources.datasets import read_table

TOP_PAGES = 10
TOP_PATHS = 100

_PATH_COLUMNS = ("page_1", "page_2", "page_3")


def rank_pages_by_day(events: DataFrame, top_n: int = TOP_PAGES) -> DataFrame:
    """Return the daily ``top_n`` pages by views, limiting per task before the final shuffle."""
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("view_count"), "page_id"
    )
    return (
        events.filter(
            is_type(*PAGE_EVENT_TYPES) & all_not_null("event_date", "page_id")
        )
        .groupBy("event_date", "page_id")
        .agg(
            count_if(is_type("view")).alias("view_count"),
            count_if(is_type("click")).alias("click_count"),
            count_distinct("user_id").alias("visitors"),
        )
        .filter(col("view_count") > 0)
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select(
            "event_date", "rank_no", "page_id", "view_count", "click_count", "visitors"
        )
        .withColumn("clicks_per_view", col("click_count") / col("view_count"))
    )


def count_transitions(events: DataFrame) -> DataFrame:
    """Return the count, distinct users and probability of each page-to-page transition."""
    # Aggregate per user first so the pair counts and page totals reuse the same shuffle.
    transitions = (
        with_adjacent_pages(page_views(events))
        .filter(all_not_null("next"))
        .groupBy(
            col("page_id").alias("from_page"), col("next").alias("to_page"), "user_id"
        )
        .count()
        .groupBy("from_page", "to_page")
        .agg(F.sum("count").alias("moves"), count("*").alias("movers"))
    )
    # A home page can lead to most other pages, so it is a hot key even after aggregation.
    with_totals = with_group_aggregates(
        split_by_hash(transitions, "to_page"),
        ["from_page"],
        departures=(F.sum, "moves"),
    )
    probability = col("moves") / col("departures")
    return with_totals.select(*transitions.columns, probability.alias("probability"))


def rank_paths(events: DataFrame, top_n: int = TOP_PATHS) -> DataFrame:
    """Return the ``top_n`` three-page paths by session count, with purchasing session counts."""
    session_paths = (
        collapse_runs_with_lag_lead(
            page_views(events), SESSION_KEYS, VIEW_ORDER, "page_id"
        )
        .filter(all_not_null("previous", "next"))
        .withColumnsRenamed(
            dict(zip(["previous", "page_id", "next"], _PATH_COLUMNS, strict=True))
        )
        .groupBy(*_PATH_COLUMNS, *SESSION_KEYS)
        .count()
    )
    rank_order = [desc("sessions"), desc("occurrences"), *_PATH_COLUMNS]
    top_paths = (
        session_paths.groupBy(*_PATH_COLUMNS)
        .agg(count("*").alias("sessions"), F.sum("count").alias("occurrences"))
        .orderBy(*rank_order)
        .limit(top_n)
    )
    # Join purchases only to the top paths, which caps both the rows per session and the broadcast
    # side at `top_n` rows. A semi join would be pushed below the `session_paths` shuffle, causing
    # the journeys to be recomputed.
    purchase_sessions = (
        events.filter(is_type("purchase"))
        .groupBy(*SESSION_KEYS)
        .agg(lit(True).alias("buys"))
    )
    return (
        session_paths.join(
            broadcast(top_paths.select(*_PATH_COLUMNS)), list(_PATH_COLUMNS)
        )
        .join(purchase_sessions, list(SESSION_KEYS), "left")
        .groupBy(*_PATH_COLUMNS)
        .agg(
            count("*").alias("sessions"),
            F.sum("count").alias("occurrences"),
            count("buys").alias("buying_sessions"),
        )
        .orderBy(*rank_order)
        .limit(top_n)
        .select(row_number().over(Window.orderBy(*rank_order)).alias("rank_no"), "*")
    )


def top_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten most viewed pages, with their clicks and visitors."""
    return rank_pages_by_day(read_table(spark, data_dir, "raw_events"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions within sessions."""
    return count_transitions(read_table(spark, data_dir, "raw_events"))


def top_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 most common three-page paths and count their sessions with a purchase."""
    return rank_paths(read_table(spark, data_dir, "raw_events"))


TOP_PAGES_SQL = """
SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY view_count DESC, page_id))::INT
           AS rank_no,
       page_id, view_count, click_count, visitors, click_count / view_count AS clicks_per_view
FROM (
    SELECT event_date, page_id, count(*) FILTER (event_type = 'view') AS view_count,
           count(*) FILTER (event_type = 'click') AS click_count,
           count(DISTINCT user_id) AS visitors
    FROM raw_events
    WHERE event_type IN ('view', 'click') AND event_date IS NOT NULL AND page_id IS NOT NULL
    GROUP BY ALL
) WHERE view_count > 0 QUALIFY rank_no <= 10
"""

TRANSITIONS_SQL = f"""
SELECT page_id AS from_page, next_page AS to_page, count(*) AS moves,
       count(DISTINCT user_id) AS movers,
       moves / sum(moves) OVER (PARTITION BY page_id) AS probability
FROM ({LINKED_VIEWS_SQL}) WHERE next_page IS NOT NULL GROUP BY page_id, next_page
"""

TOP_PATHS_SQL = f"""
WITH walked AS (
    SELECT user_id, session_id, page_id AS page_1,
           lead(page_id, 1) OVER journey AS page_2, lead(page_id, 2) OVER journey AS page_3
    FROM ({LINKED_VIEWS_SQL}) WHERE previous_page IS DISTINCT FROM page_id
    WINDOW journey AS (PARTITION BY user_id, session_id ORDER BY event_ts, page_id)
), buying AS (
    SELECT DISTINCT user_id, session_id, true AS buys FROM raw_events WHERE event_type = 'purchase'
), paths AS (
    SELECT page_1, page_2, page_3, count(DISTINCT (user_id, session_id)) AS sessions,
           count(*) AS occurrences,
           count(DISTINCT (user_id, session_id)) FILTER (buys) AS buying_sessions
    FROM walked LEFT JOIN buying USING (user_id, session_id) WHERE page_3 IS NOT NULL GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY sessions DESC, occurrences DESC, page_1, page_2, page_3))::INT
           AS rank_no, *
FROM paths QUALIFY rank_no <= 100
"""
