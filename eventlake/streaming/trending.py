"""A live ranking of the pages with the largest hour-over-hour increase in views."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, explode, lit, row_number, sequence
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.clock import HOUR, hour_start, plus_seconds
from eventlake.functions.columns import all_not_null, is_type, sum_if
from eventlake.schemas import INT, LONG, TIMESTAMP, schema_of
from eventlake.streaming.arrivals import TIMELY_EVENTS_SQL, timely_events
from eventlake.streaming.running import LiveTable, stream_dataset
from eventlake.streaming.sinks import BATCH_ID, BatchLog, UpsertTable

TOP_N_PAGES = 5

_RANKING_KEYS = ["hour_start", "rank_no"]
_VIEWS_SCHEMA = schema_of(hour_start=TIMESTAMP, page_id=INT, views=LONG)
_RANKING_SCHEMA = schema_of(
    hour_start=TIMESTAMP,
    rank_no=INT,
    page_id=INT,
    view_count=LONG,
    previous_count=LONG,
    rise=LONG,
)


def rank_rising_pages(view_counts: DataFrame) -> DataFrame:
    """Return each hour's top five pages by view increase, from partial counts per hour and page."""
    is_current_hour = col("hours_ago") == 0
    rank_window = Window.partitionBy("hour_start").orderBy(desc("rise"), "page_id")
    # Spark applies the rank limit within each task before shuffling by hour.
    return (
        _expand_to_current_and_next_hour(view_counts)
        .groupBy("hour_start", "page_id")
        .agg(
            sum_if(is_current_hour, "views").alias("view_count"),
            sum_if(~is_current_hour, "views").alias("previous_count"),
        )
        .withColumn("rise", col("view_count") - col("previous_count"))
        .filter(col("rise") > 0)
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= TOP_N_PAGES)
    )


def _expand_to_current_and_next_hour(view_counts: DataFrame) -> DataFrame:
    exploded = view_counts.withColumn("hours_ago", explode(lit([0, 1])))
    return exploded.withColumn(
        "hour_start", plus_seconds("hour_start", col("hours_ago") * HOUR)
    )


class LiveTrendingPages(LiveTable):
    """Hourly page rankings. A batch re-ranks each hour with new views and the following hour."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.views = BatchLog(
            spark, f"{self.folder}/views", _VIEWS_SCHEMA, dated_by="hour_start"
        )
        self.table = UpsertTable(
            spark, f"{self.folder}/ranking", _RANKING_SCHEMA, _RANKING_KEYS
        )

    def start(self, messages: DataFrame, interval: str | None) -> StreamingQuery:
        views = timely_events(messages).filter(
            is_type("view") & all_not_null("page_id")
        )
        hourly_views = views.select(
            hour_start("event_ts").alias("hour_start"), "page_id"
        )
        return self._each_batch(hourly_views, self.write_batch, interval)

    def write_batch(self, views: DataFrame, batch_id: int) -> None:
        """Append the batch's view counts, then rewrite all five ranks for each affected hour."""
        view_counts = views.groupBy("hour_start", "page_id").agg(
            count("*").alias("views")
        )
        counts_with_adjacent_hours = self.views.append_and_look_around(
            view_counts, batch_id
        )
        affected_keys = (
            _expand_to_current_and_next_hour(
                counts_with_adjacent_hours.filter(col(BATCH_ID) == batch_id)
            )
            .select("hour_start")
            .distinct()
            .withColumn("rank_no", explode(sequence(lit(1), lit(TOP_N_PAGES))))
        )
        ranking = affected_keys.join(
            rank_rising_pages(counts_with_adjacent_hours), _RANKING_KEYS, "left"
        )
        self.table.upsert(ranking, batch_id, delete_if=col("page_id").isNull())

    def read(self) -> DataFrame:
        return self.table.read()


def stream_trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an hourly ranking of the top five pages by increase in views."""
    return stream_dataset(LiveTrendingPages, spark, data_dir)


TRENDING_PAGES_SQL = f"""
WITH hourly AS (
    SELECT date_trunc('hour', event_ts) AS hour_start, page_id, count(*) AS views
    FROM ({TIMELY_EVENTS_SQL}) WHERE event_type = 'view' AND page_id IS NOT NULL GROUP BY ALL
), rises AS (
    SELECT own.hour_start, own.page_id, own.views AS view_count,
           coalesce(previous.views, 0) AS previous_count, view_count - previous_count AS rise
    FROM hourly AS own LEFT JOIN hourly AS previous
        ON previous.page_id = own.page_id AND previous.hour_start = own.hour_start - INTERVAL 1 HOUR
)
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY rise DESC, page_id))::INT AS rank_no,
       page_id, view_count, previous_count, rise
FROM rises WHERE rise > 0 QUALIFY rank_no <= 5
"""
