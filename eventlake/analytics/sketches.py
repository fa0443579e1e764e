"""Bounded-size sketches and approximate aggregations for when exact results are too expensive."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    size,
    struct,
    transform,
    trunc,
    when,
    xxhash64,
)

from eventlake.functions.clock import seconds_between, week_start
from eventlake.functions.columns import all_not_null, hash_bucket
from eventlake.operators.journeys import LINKED_VIEWS_SQL, VIEW_ORDER, page_views
from eventlake.operators.metrics import with_total_rows
from eventlake.operators.split_groups import with_lag_lead
from eventlake.schemas import BINARY, DATE, SESSION_KEYS, schema_of
from eventlake.sources.datasets import read_table
from eventlake.workspace import create_unique_dir

# HyperLogLog with 2**15 registers: at most 32 KiB per sketch, with a standard error of 0.6%.
SKETCH_BITS = 15
TRAILING_DAYS = 28

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
DWELL_PERCENTILES = (50, 90, 99)

HEAVY_HITTER_FIELDS = ("user_id", "session_id", "page_id", "product_id")
HEAVY_HITTER_PERCENT = 1
HEAVY_HITTER_BUCKETS = 2048

_DAILY_SKETCH_SCHEMA = schema_of(event_date=DATE, users=BINARY)


def _build_hll_sketch(col_name: str) -> Column:
    # Hash the value first: Spark's sketch skips empty strings, which are valid session IDs.
    return hll_sketch_agg(when(all_not_null(col_name), xxhash64(col_name)), SKETCH_BITS)


def _estimate_cardinality(sketch_col: str) -> Column:
    # An unmerged sketch's estimate depends on update order. A self-union forces it to use only
    # its registers, so the estimate doesn't depend on how the rows were partitioned.
    merged = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged, merged))


def estimate_daily_uniques(events: DataFrame) -> DataFrame:
    """Compute daily metrics with approximate user and session counts, shuffling only sketches."""
    sketches_by_type = (
        events.filter(all_not_null("event_date"))
        .groupBy("event_date", "event_type")
        .agg(
            count("*").alias("events"),
            _build_hll_sketch("user_id").alias("users"),
            _build_hll_sketch("session_id").alias("sessions"),
        )
    )
    return (
        with_total_rows(sketches_by_type)
        .groupBy("event_date", "is_total", "event_type")
        .agg(
            F.sum("events").alias("event_count"),
            _estimate_cardinality("users").alias("approx_users"),
            _estimate_cardinality("sessions").alias("approx_sessions"),
        )
    )


def append_daily_sketches(events: DataFrame, path: str) -> DataFrame:
    """Append a sketch of each day's users to the table at ``path``, and return the table.

    Merging sketches doesn't double-count users, so a day can be appended again after late events.
    """
    events_by_day = events.filter(all_not_null("user_id", "event_date")).groupBy(
        "event_date"
    )
    events_by_day.agg(_build_hll_sketch("user_id").alias("users")).write.parquet(
        path, mode="append"
    )
    return events.sparkSession.read.schema(_DAILY_SKETCH_SCHEMA).parquet(path)


def estimate_period_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per week, month and trailing 28-day window from daily sketches."""
    event_date = col("event_date")

    def make_period(grain: str, first_day: Column, last_day: Column) -> Column:
        return struct(
            lit(grain).alias("grain"),
            first_day.alias("first_day"),
            last_day.alias("last_day"),
        )

    calendar_periods = array(
        make_period(
            "week", week_start(event_date), date_add(week_start(event_date), 6)
        ),
        make_period("month", trunc(event_date, "month"), F.last_day(event_date)),
    )
    trailing_periods = transform(
        sequence(lit(0), lit(TRAILING_DAYS - 1)),
        lambda offset: make_period(
            f"trailing_{TRAILING_DAYS}",
            date_add(event_date, offset - (TRAILING_DAYS - 1)),
            date_add(event_date, offset),
        ),
    )
    # A trailing period is reported only if it ends on a day with users.
    is_reported = col("grain").isin("week", "month") | (
        F.max(event_date) == col("last_day")
    )
    return (
        daily_sketches.select("*", inline(concat(calendar_periods, trailing_periods)))
        .groupBy("grain", "first_day", "last_day")
        .agg(
            size(collect_set(event_date)).cast("long").alias("days_with_users"),
            _estimate_cardinality("users").alias("approx_users"),
            is_reported.alias("is_wanted"),
        )
        .filter("is_wanted")
        .drop("is_wanted")
    )


def estimate_dwell_quantiles(events: DataFrame) -> DataFrame:
    """Estimate per-page percentiles of dwell time (seconds until the session's next view)."""
    fractions = [percent / 100 for percent in DWELL_PERCENTILES]
    dwell_seconds = seconds_between("event_ts", "next")
    return (
        with_lag_lead(page_views(events), SESSION_KEYS, VIEW_ORDER, "event_ts")
        .filter(all_not_null("next"))
        .groupBy("page_id")
        .agg(
            count("*").alias("dwells"),
            percentile_approx(dwell_seconds, fractions, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select(
            "page_id",
            "dwells",
            *(
                col("quantiles")[i].alias(f"dwell_p{p}")
                for i, p in enumerate(DWELL_PERCENTILES)
            ),
        )
    )


def find_heavy_hitters(events: DataFrame) -> DataFrame:
    """Find the user, session, page and product IDs in at least 1% of their column's non-null rows.

    Counting every value would shuffle every session ID, so the first pass counts only hash
    buckets. A heavy hitter must fall in a heavy bucket, and each column has at most 100 of those.
    The second pass counts only the values in heavy buckets. The resulting counts are exact.
    """
    # Offset each column's bucket IDs so that both passes can use a single integer key.
    bucket_ids = (
        when(
            all_not_null(name),
            i * HEAVY_HITTER_BUCKETS + hash_bucket(HEAVY_HITTER_BUCKETS, name),
        )
        for i, name in enumerate(HEAVY_HITTER_FIELDS)
    )
    bucketed = events.select(
        *HEAVY_HITTER_FIELDS, explode(array(*bucket_ids)).alias("bucket")
    )
    field_no = col("field_no")
    is_heavy = col("count") * 100 >= col("field_rows") * HEAVY_HITTER_PERCENT
    heavy_buckets = (
        bucketed.filter(all_not_null("bucket"))
        .groupBy("bucket")
        .count()
        .withColumn("field_no", (col("bucket") / HEAVY_HITTER_BUCKETS).cast("int"))
        .withColumn("field_rows", F.sum("count").over(Window.partitionBy(field_no)))
        .filter(is_heavy)
        .drop("count")
    )
    value_cols = (
        when(field_no == i, col(name)).alias(name)
        for i, name in enumerate(HEAVY_HITTER_FIELDS)
    )
    return (
        bucketed.join(broadcast(heavy_buckets), "bucket")
        .groupBy(field_no, "field_rows", *value_cols)
        .count()
        .filter(is_heavy)
        .select(
            lit(list(HEAVY_HITTER_FIELDS))[field_no].alias("field_name"),
            coalesce(*(col(name).cast("string") for name in HEAVY_HITTER_FIELDS)).alias(
                "field_value"
            ),
            "field_rows",
            col("count").alias("approx_count"),
        )
    )


def approx_daily_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct users and sessions as a cheaper alternative to the exact job."""
    return estimate_daily_uniques(read_table(spark, data_dir, "raw_events"))


def user_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and merge them to estimate distinct users over longer periods."""
    events = read_table(spark, data_dir, "raw_events")
    return estimate_period_users(
        append_daily_sketches(events, create_unique_dir(spark, "sketches"))
    )


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of dwell time for each page."""
    return estimate_dwell_quantiles(read_table(spark, data_dir, "raw_events"))


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, sessions, pages and products that each make up at least 1% of traffic."""
    return find_heavy_hitters(read_table(spark, data_dir, "raw_events"))


EXACT_DAILY_UNIQUES_SQL = """
SELECT event_date, grouping(event_type) = 1 AS is_total,
       CASE WHEN is_total THEN '_DAILY_TOTAL_' ELSE event_type END,
       count(*), count(DISTINCT user_id), count(DISTINCT session_id)
FROM raw_events WHERE event_date IS NOT NULL GROUP BY event_date, ROLLUP (event_type)
"""

EXACT_PERIOD_USERS_SQL = """
WITH active AS (
    SELECT DISTINCT user_id, event_date AS day FROM raw_events
    WHERE user_id IS NOT NULL AND event_date IS NOT NULL
), periods(grain, first_day, last_day) AS (
    SELECT 'week', date_trunc('week', day)::DATE AS monday, monday + 6 FROM active
    UNION SELECT 'month', date_trunc('month', day)::DATE, last_day(day) FROM active
    UNION SELECT 'trailing_28', day - 27, day FROM active
)
SELECT grain, first_day, last_day, count(DISTINCT day), count(DISTINCT user_id)
FROM periods JOIN active ON day BETWEEN first_day AND last_day GROUP BY ALL
"""

SORTED_DWELLS_SQL = f"""
SELECT page_id, list(dwell ORDER BY dwell)
FROM (
    SELECT page_id, date_diff('second', event_ts, lead(event_ts) OVER journey) AS dwell
    FROM ({LINKED_VIEWS_SQL})
    WINDOW journey AS (PARTITION BY user_id, session_id ORDER BY event_ts, page_id)
) WHERE dwell IS NOT NULL GROUP BY page_id
"""

HEAVY_HITTERS_SQL = """
SELECT field_name, field_value,
       (sum(count(*)) OVER (PARTITION BY field_name))::BIGINT AS field_rows,
       count(*) AS approx_count
FROM (
    SELECT unnest(['user_id', 'session_id', 'page_id', 'product_id']) AS field_name,
           unnest([user_id::VARCHAR, session_id, page_id::VARCHAR, product_id::VARCHAR])
               AS field_value
    FROM raw_events
) WHERE field_value IS NOT NULL GROUP BY field_name, field_value
QUALIFY approx_count * 100 >= field_rows
"""
