"""Topic audits: offset gaps, partition skew, delays, retry duplicates and out-of-order messages.

A topic has only a few partitions, and one hot key can account for a third of its messages. These
audits never process an entire topic partition or key in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    length,
    lit,
    struct,
    when,
)

from eventlake.functions.clock import DAY, HOUR, MINUTE, day_start, seconds_between
from eventlake.functions.columns import all_not_null, sum_if, utf8_text
from eventlake.operators.codec import DECODED_MESSAGES_SQL, decode_messages
from eventlake.operators.split_groups import (
    split_by_number,
    with_lag_lead,
    with_running_maxima,
)
from eventlake.schemas import EVENT_IDENTITY
from eventlake.sources.datasets import read_messages, read_table
from eventlake.sources.messages import require_offsets

# The daily job runs at 02:00 UTC on the following day.
DAILY_RUN_SECONDS = DAY + 2 * HOUR

DELAY_PERCENTILES = (50, 95, 99)

# Candidate wait times for the daily run, in hours after the end of the day.
WAIT_HOURS = (0, 1, 2, 6, 12, 24, 48, 72, 168, 336)

RETRY_WINDOWS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the offset ranges missing between consecutive messages in each partition."""
    offsets = require_offsets(messages).select("partition_no", "offset_no", "sent_at")
    lagged = with_lag_lead(
        split_by_number(offsets, "offset_no"),
        keys=["partition_no"],
        order=["offset_no"],
        value=struct("offset_no", "sent_at"),
    )
    previous_offset = col("previous.offset_no")
    current_offset = col("offset_no")
    return lagged.filter(current_offset - previous_offset > 1).select(
        "partition_no",
        (previous_offset + 1).alias("first_missing"),
        (current_offset - 1).alias("last_missing"),
        (current_offset - previous_offset - 1).alias("missing_count"),
        col("previous.sent_at").alias("sent_before"),
        col("sent_at").alias("sent_after"),
    )


def profile_partitions(messages: DataFrame) -> DataFrame:
    """Report each partition's load, most frequent key and count of keys spanning partitions."""
    has_key = col("key").isNotNull()
    per_key = (
        messages.groupBy("partition_no", "key")
        .agg(
            count("*").alias("sent"),
            F.sum(coalesce(length("value"), lit(0))).alias("bytes"),
        )
        .withColumn("partitions", count("*").over(Window.partitionBy("key")))
    )
    top_key = F.min(when(has_key, struct((-col("sent")).alias("rank"), "key")))
    per_partition = per_key.groupBy("partition_no").agg(
        F.sum("sent").alias("messages"),
        F.sum("bytes").alias("value_bytes"),
        sum_if(~has_key, "sent").alias("keyless"),
        count("key").alias("distinct_keys"),
        count_if(has_key & (col("partitions") > 1)).alias("split_keys"),
        top_key.alias("top"),
    )
    return per_partition.select(
        "partition_no",
        "messages",
        (col("messages") / messages.select(count("*")).scalar()).alias("message_share"),
        "value_bytes",
        "keyless",
        "distinct_keys",
        "split_keys",
        utf8_text("top.key").alias("top_key"),
        coalesce(-col("top.rank"), lit(0)).alias("top_key_messages"),
    )


def profile_delays(messages: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of the delay from event time to send time, in seconds.

    The percentiles come from a histogram with one row per date and second of delay. Its size
    depends on the topic's time span, not on the number of messages.
    """
    misses_run = (
        seconds_between(day_start("event_date"), "sent_at") >= DAILY_RUN_SECONDS
    )
    date_window = Window.partitionBy("event_date")
    histogram = (
        decode_messages(messages)
        .filter(all_not_null("event_ts"))
        .groupBy("event_date", seconds_between("event_ts", "sent_at").alias("delay"))
        .agg(count("*").alias("sent"), count_if(misses_run).alias("missed"))
        .withColumn("up_to_here", F.sum("sent").over(date_window.orderBy("delay")))
        .withColumn("in_day", F.sum("sent").over(date_window))
    )
    delay = col("delay")
    percentiles = (
        F.min(when(col("up_to_here") * 100 >= col("in_day") * p, delay)).alias(
            f"delay_p{p}"
        )
        for p in DELAY_PERCENTILES
    )
    return histogram.groupBy("event_date").agg(
        F.sum("sent").alias("messages"),
        sum_if(delay < 0, "sent").alias("early"),
        F.sum("missed").alias("missed_run"),
        *percentiles,
        F.max(delay).alias("delay_max"),
    )


def evaluate_wait_times(
    messages: DataFrame, wait_hours: Sequence[int] = WAIT_HOURS
) -> DataFrame:
    """Count missed messages and stale days for each candidate wait time before the daily run.

    Messages are pre-aggregated by event date and send hour, so only the counts are exploded.
    """
    hours_late = floor(
        (seconds_between(day_start("event_date"), "sent_at") - DAY) / HOUR
    )
    missed = col("missed")
    return (
        decode_messages(messages)
        .filter(all_not_null("event_date"))
        .groupBy("event_date", hours_late.alias("hours_late"))
        .count()
        .withColumn("wait_hours", explode(lit(sorted(set(wait_hours)))))
        .groupBy("wait_hours", "event_date")
        .agg(
            F.sum("count").alias("sent"),
            sum_if(col("hours_late") >= col("wait_hours"), "count").alias("missed"),
        )
        .groupBy("wait_hours")
        .agg(
            F.sum(missed).alias("missed_messages"),
            (F.sum(missed) / F.sum("sent")).alias("missed_share"),
            count_if(missed > 0).alias("stale_days"),
        )
    )


def profile_retries(messages: DataFrame) -> DataFrame:
    """Report duplicated events per date and the time between their first and last sends.

    A consumer with a one-hour deduplication window would still duplicate ``beyond_hour`` events.
    """
    send_count = col("copies")
    retry_span = col("span")
    return (
        decode_messages(messages)
        .filter(all_not_null("event_ts"))
        .groupBy("event_date", *EVENT_IDENTITY)
        .agg(
            count("*").alias("copies"),
            seconds_between(F.min("sent_at"), F.max("sent_at")).alias("span"),
        )
        .groupBy("event_date")
        .agg(
            count("*").alias("events"),
            count_if(send_count > 1).alias("repeated_events"),
            F.sum(send_count - 1).alias("extra_copies"),
            *(
                count_if(retry_span > n).alias(f"beyond_{name}")
                for name, n in RETRY_WINDOWS.items()
            ),
            F.max(retry_span).alias("longest_span_s"),
        )
    )


def find_out_of_order(messages: DataFrame) -> DataFrame:
    """Return messages with an older event time than a prior one of the same key and partition."""
    keyed = require_offsets(messages).filter(all_not_null("key"))
    keyed = decode_messages(keyed).filter(all_not_null("event_ts"))
    # The running max can safely include the current row because the comparison is strict.
    with_running_max = with_running_maxima(
        split_by_number(
            keyed.select("partition_no", "key", "offset_no", "event_ts"), "offset_no"
        ),
        keys=["key", "partition_no"],
        order=["offset_no"],
        newest_before="event_ts",
    )
    return with_running_max.filter(col("event_ts") < col("newest_before")).select(
        "partition_no",
        "offset_no",
        utf8_text("key").alias("key"),
        "event_ts",
        "newest_before",
        seconds_between("event_ts", "newest_before").alias("seconds_behind"),
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offsets that a landing job set to tolerate data loss would silently skip."""
    return find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def topic_partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the partition skew caused by keying on user, and each partition's hottest key."""
    return profile_partitions(read_table(spark, data_dir, "topic_messages"))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late each day's events arrive, and how many miss the daily run."""
    return profile_delays(read_messages(spark, data_dir))


def daily_run_wait_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many late events the daily job would miss if scheduled earlier or later."""
    return evaluate_wait_times(read_messages(spark, data_dir))


def retry_copy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often retries duplicate an event, and the delay until the last duplicate."""
    return profile_retries(read_messages(spark, data_dir))


def out_of_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List messages that violate the per-user ordering expected from partitioning by key."""
    return find_out_of_order(read_messages(spark, data_dir))


OFFSET_GAPS_SQL = """
SELECT partition_no, lag(offset_no) OVER offsets + 1 AS first_missing,
       offset_no - 1 AS last_missing, offset_no - first_missing AS missing_count,
       lag(sent_at) OVER offsets AS sent_before, sent_at AS sent_after
FROM topic_messages WINDOW offsets AS (PARTITION BY partition_no ORDER BY offset_no)
QUALIFY missing_count > 0
"""

PARTITION_LOAD_SQL = """
WITH keys AS (
    SELECT partition_no, key, count(*) AS sent, count(*) OVER (PARTITION BY key) AS partitions
    FROM topic_messages WHERE key IS NOT NULL GROUP BY partition_no, key
), keyed AS (
    SELECT partition_no, count(*) FILTER (partitions > 1) AS split, max(sent) AS most_sent,
           decode(first(key ORDER BY sent DESC, key)) AS top_key
    FROM keys GROUP BY ALL
)
SELECT partition_no, count(*) AS messages,
       messages / (SELECT count(*) FROM topic_messages) AS message_share,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       count(*) - count(key) AS keyless, count(DISTINCT key) AS distinct_keys,
       coalesce(split, 0) AS split_keys, top_key, coalesce(most_sent, 0) AS top_key_messages
FROM topic_messages LEFT JOIN keyed USING (partition_no)
GROUP BY partition_no, split, top_key, most_sent
"""

DELAY_PROFILE_SQL = f"""
SELECT event_date, messages, early, missed_run,
       delays[(messages * 50 + 99) // 100] AS delay_p50,
       delays[(messages * 95 + 99) // 100] AS delay_p95,
       delays[(messages * 99 + 99) // 100] AS delay_p99, delays[messages] AS delay_max
FROM (
    SELECT event_date, count(*) AS messages, count(*) FILTER (delay < 0) AS early,
           count(*) FILTER (sent_at >= event_date + INTERVAL 26 HOUR) AS missed_run,
           list(delay ORDER BY delay) AS delays
    FROM (
        SELECT *, date_diff('second', event_ts, date_trunc('second', sent_at)) AS delay
        FROM ({DECODED_MESSAGES_SQL}) WHERE event_ts IS NOT NULL
    ) GROUP BY event_date
)
"""

MISSED_BY_WAIT_SQL = f"""
SELECT wait_hours, count(*) FILTER (is_missed) AS missed_messages,
       missed_messages / count(*) AS missed_share,
       count(DISTINCT event_date) FILTER (is_missed) AS stale_days
FROM (
    SELECT *, sent_at >= event_date + to_hours(24 + wait_hours) AS is_missed
    FROM (SELECT *, unnest({list(WAIT_HOURS)}) AS wait_hours FROM ({DECODED_MESSAGES_SQL}))
    WHERE event_date IS NOT NULL
) GROUP BY wait_hours
"""

RETRY_PROFILE_SQL = f"""
SELECT event_date, count(*) AS events, count(*) FILTER (copies > 1) AS repeated_events,
       sum(copies)::BIGINT - events AS extra_copies, count(*) FILTER (span > 60) AS beyond_minute,
       count(*) FILTER (span > 3600) AS beyond_hour, count(*) FILTER (span > 86400) AS beyond_day,
       max(span) AS longest_span_s
FROM (
    SELECT event_date, count(*) AS copies,
           (floor(epoch(max(sent_at))) - floor(epoch(min(sent_at))))::BIGINT AS span
    FROM ({DECODED_MESSAGES_SQL}) WHERE event_ts IS NOT NULL
    GROUP BY event_date, {", ".join(EVENT_IDENTITY)}
) GROUP BY event_date
"""

OUT_OF_ORDER_SQL = f"""
SELECT partition_no, offset_no, decode(sent.key) AS key, event_ts,
       max(event_ts) OVER (
           PARTITION BY partition_no, sent.key ORDER BY offset_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_before,
       date_diff('second', event_ts, newest_before) AS seconds_behind
FROM ({DECODED_MESSAGES_SQL}) AS sent WHERE sent.key IS NOT NULL AND event_ts IS NOT NULL
QUALIFY event_ts < newest_before
"""
