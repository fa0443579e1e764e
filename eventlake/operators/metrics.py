"""Daily metrics: event counts and exact distinct user counts, per event type and in total.

A rollup would shuffle each user once per type and again for the total. Instead, the known types
are pivoted into count columns on the total row and unpivoted at the end, so one shuffled row
covers them all.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from eventlake.schemas import DAILY_TOTAL, EVENT_TYPES
from eventlake.sources.calendar import day_rows, is_on

# The count columns produced by ``count_types``.
TYPE_COUNTS = ("all_events", *(f"{name}_events" for name in EVENT_TYPES))

_LABEL = f"if(is_total, '{DAILY_TOTAL}', event_type)"


def daily_metrics(events: DataFrame, days: Sequence[date] | None = None) -> DataFrame:
    """Compute ``event_count`` and ``unique_users`` per ``process_date`` and ``event_type``.

    Each day has one row per event type, including null, and one total row. If ``days`` is given,
    exactly those days are computed and a day without events gets a total row of zeros. Otherwise,
    every day that has events is computed.

    The events are scanned once. Each task pre-aggregates to about one row per day and user before
    the shuffle, and the shuffle key includes the user, so no day, type or user causes skew.
    """
    date_filter = (
        col("event_date").isNotNull() if days is None else is_on("event_date", days)
    )
    user_counts = count_types(events.filter(date_filter), "event_date", "user_id")
    if days is not None:
        calendar = day_rows(events.sparkSession, days, "event_date")
        zero_totals = calendar.selectExpr(
            "event_date", "true AS is_total", "0L AS all_events"
        )
        user_counts = user_counts.unionByName(zero_totals, allowMissingColumns=True)
    metrics_df = aggregate_by_type(
        user_counts,
        ["event_date"],
        event_count="sum({events})",
        unique_users="count(user_id) FILTER (WHERE {events} > 0)",
    )
    return metrics_df.withColumnRenamed("event_date", "process_date").drop("is_total")


def count_types(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Group by ``keys`` and return one ``is_total`` row per group with the ``TYPE_COUNTS``.

    Events of an unknown type, including null, are also counted in a row for their ``event_type``.
    """
    is_total_sql = (
        f"explode(if(event_type IN {EVENT_TYPES}, array(true), array(true, false)))"
    )
    return (
        events.withColumn("is_total", expr(is_total_sql))
        .groupBy(
            *keys, "is_total", expr("if(is_total, NULL, event_type) AS event_type")
        )
        .agg(
            expr("count(*) AS all_events"),
            *(
                expr(f"count_if(event_type = '{name}') AS {name}_events")
                for name in EVENT_TYPES
            ),
        )
    )


def aggregate_by_type(
    counts: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate ``count_types`` output by ``keys`` into one row per type and one ``is_total`` row.

    ``aggregates`` are SQL expressions with an ``{events}`` placeholder for a type's count column.
    One of them must be ``event_count``. A real type that matches the total label keeps its own row.
    """

    def build_struct_sql(count_col: str, is_total: str, event_type: str) -> str:
        fields = ", ".join(
            f"{sql.format(events=count_col)} AS {name}"
            for name, sql in aggregates.items()
        )
        return f"struct({is_total} AS is_total, {event_type} AS event_type, {fields})"

    structs = [build_struct_sql("all_events", "is_total", _LABEL)]
    structs += [
        build_struct_sql(f"{name}_events", "false", f"'{name}'") for name in EVENT_TYPES
    ]
    return (
        counts.groupBy(*keys, "is_total", "event_type")
        .agg(expr(f"array({', '.join(structs)}) AS figures"))
        .selectExpr(*keys, "inline(figures)")
        .filter("is_total OR event_count > 0")
    )


def with_total_rows(df: DataFrame) -> DataFrame:
    """Duplicate each row with the total label as its ``event_type``, flagged by ``is_total``.

    Grouping by both columns then yields the per-type and total aggregates in one pass.
    """
    exploded = df.withColumn("is_total", expr("explode(array(false, true))"))
    return exploded.withColumn("event_type", expr(_LABEL))


# DuckDB: the metrics of the relation {events} for the days returned by the query {days}.
DAILY_METRICS_SQL = """
SELECT process_date, event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users
FROM ({days}) AS days(process_date) JOIN {events} ON event_date = process_date
GROUP BY ALL
UNION ALL
SELECT process_date, '_DAILY_TOTAL_', count(event_date), count(DISTINCT user_id)
FROM ({days}) AS days(process_date) LEFT JOIN {events} ON event_date = process_date
GROUP BY ALL
"""
