"""Session journeys: the deduplicated page views of a session, ordered by time and then page."""

from pyspark.sql import DataFrame

from eventlake.functions.columns import all_not_null, is_type
from eventlake.operators.split_groups import split_by_time, with_lag_lead
from eventlake.schemas import SESSION_KEYS

VIEW_ORDER = ("event_ts", "page_id")


def session_rows(events: DataFrame) -> DataFrame:
    """Return the events with a non-null user, session id and timestamp."""
    return events.filter(all_not_null(*SESSION_KEYS, "event_ts"))


def page_views(events: DataFrame) -> DataFrame:
    """Return the deduplicated page views of all sessions, bucketed by time."""
    views = session_rows(events).filter(is_type("view") & all_not_null("page_id"))
    return split_by_time(views.select(*SESSION_KEYS, *VIEW_ORDER).distinct())


def with_adjacent_pages(views: DataFrame) -> DataFrame:
    """Add the ``previous`` and ``next`` page of the same session, regardless of the time gap."""
    return with_lag_lead(views, SESSION_KEYS, VIEW_ORDER, "page_id")


# DuckDB: each distinct view with its previous and next page.
LINKED_VIEWS_SQL = """
SELECT *, lag(page_id) OVER journey AS previous_page, lead(page_id) OVER journey AS next_page
FROM (
    SELECT DISTINCT user_id, session_id, event_ts, page_id FROM raw_events
    WHERE event_type = 'view' AND user_id IS NOT NULL AND session_id IS NOT NULL
      AND event_ts IS NOT NULL AND page_id IS NOT NULL
) WINDOW journey AS (PARTITION BY user_id, session_id ORDER BY event_ts, page_id)
"""

# DuckDB: the events with a non-null user, session id and timestamp.
SESSION_ROWS_SQL = """
SELECT * FROM raw_events
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_ts IS NOT NULL
"""
