"""Streaming join of purchases to the clicks that preceded them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, ceil, col, count, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventlake.functions.clock import MINUTE, plus_seconds, seconds_between, time_bucket
from eventlake.functions.columns import all_not_null, hash_bucket, is_type
from eventlake.schemas import INT, LONG, SESSION_KEYS, STRING, TIMESTAMP, schema_of
from eventlake.session import shuffle_partitions
from eventlake.sources.messages import require_offsets
from eventlake.streaming.arrivals import TIMELY_EVENTS_SQL, timely_events
from eventlake.streaming.running import LiveTable, stream_dataset
from eventlake.streaming.sinks import BATCH_ID, BatchLog

LOOKBACK_SECONDS = 10 * MINUTE

# Target events per block. A tile joins one block of purchases with one block of clicks.
TILE_EVENTS = 256

_SLOT_KEYS = [*SESSION_KEYS, "slot"]
_SIDES = ("purchase", "click")
_TILE_KEYS = [*_SLOT_KEYS, *(f"{side}_block" for side in _SIDES)]

_EVENT_SCHEMA = schema_of(
    partition_no=INT,
    offset_no=LONG,
    user_id=INT,
    session_id=STRING,
    event_type=STRING,
    event_ts=TIMESTAMP,
    page_id=INT,
    product_id=INT,
)
_PAIR_SCHEMA = schema_of(
    purchase_partition=INT,
    purchase_offset=LONG,
    click_partition=INT,
    click_offset=LONG,
    user_id=INT,
    product_id=INT,
    page_id=INT,
    seconds_between=LONG,
)


def pair_with_clicks(purchase_side: DataFrame, click_side: DataFrame) -> DataFrame:
    """Join each purchase to its session's clicks in the preceding ten minutes, inclusive.

    The join key is the session plus a ten-minute time bucket (``slot``). Each purchase probes two
    slots, so a long-running session is spread across tasks and distant clicks are never compared.
    Skewed slots are salted into tiles based on their row counts, because Spark detects skew from a
    join's input bytes and would not account for the number of output rows.
    """
    slot = time_bucket("event_ts", LOOKBACK_SECONDS)
    purchases = purchase_side.filter(is_type("purchase")).select(
        *SESSION_KEYS,
        explode(array(slot - 1, slot)).alias("slot"),
        col("partition_no").alias("purchase_partition"),
        col("offset_no").alias("purchase_offset"),
        col("event_ts").alias("purchase_ts"),
        "product_id",
    )
    clicks = click_side.filter(is_type("click")).select(
        *SESSION_KEYS,
        slot.alias("slot"),
        col("partition_no").alias("click_partition"),
        col("offset_no").alias("click_offset"),
        col("event_ts").alias("click_ts"),
        "page_id",
    )
    block_counts = _count_blocks(purchases, "purchase").join(
        _count_blocks(clicks, "click"), _SLOT_KEYS
    )
    lookback_start = plus_seconds("purchase_ts", -LOOKBACK_SECONDS)
    return (
        _replicate_to_tiles(purchases, block_counts, "purchase", "click")
        .join(
            _replicate_to_tiles(clicks, block_counts, "click", "purchase"), _TILE_KEYS
        )
        .filter(col("click_ts").between(lookback_start, col("purchase_ts")))
        .withColumn("seconds_between", seconds_between("click_ts", "purchase_ts"))
    )


def _count_blocks(events: DataFrame, side: str) -> DataFrame:
    return events.groupBy(_SLOT_KEYS).agg(
        ceil(count("*") / TILE_EVENTS).alias(f"{side}_blocks")
    )


def _replicate_to_tiles(
    events: DataFrame, block_counts: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Hash one side's events into blocks and replicate them for each block of the other side."""
    block_id = hash_bucket(col(f"{side}_blocks"), f"{side}_partition", f"{side}_offset")
    other_block_ids = sequence(lit(0), col(f"{other_side}_blocks").cast("int") - 1)
    return (
        events.join(block_counts, _SLOT_KEYS)
        .withColumns(
            {f"{side}_block": block_id, f"{other_side}_block": explode(other_block_ids)}
        )
        .drop(*(f"{join_side}_blocks" for join_side in _SIDES))
        .repartition(shuffle_partitions(events.sparkSession), *_TILE_KEYS)
    )


class LiveClickPurchasePairs(LiveTable):
    """Pairs of a purchase and an earlier click in the same session, regardless of arrival order.

    A stream-stream join requires either a watermark or unbounded state. Instead, clicks and
    purchases are stored in a Parquet table, from which each batch reads only the hours around its
    own events. A pair is written by the batch in which the second of its two events arrives.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.events = BatchLog(
            spark, f"{self.folder}/events", _EVENT_SCHEMA, dated_by="event_ts"
        )
        pair_table_schema = StructType(list(_PAIR_SCHEMA)).add("purchase_ts", TIMESTAMP)
        self.pairs = BatchLog(
            spark, f"{self.folder}/pairs", pair_table_schema, dated_by="purchase_ts"
        )

    def start(self, messages: DataFrame, interval: str | None) -> StreamingQuery:
        events = timely_events(require_offsets(messages))
        session_events = events.filter(
            all_not_null(*SESSION_KEYS) & is_type(*_SIDES)
        ).select(_EVENT_SCHEMA.names)
        return self._each_batch(session_events, self.write_batch, interval)

    def write_batch(self, events: DataFrame, batch_id: int) -> None:
        """Store the batch's clicks and purchases, then append the newly matched pairs."""
        candidate_events = self.events.append_and_look_around(events, batch_id)
        new_events = candidate_events.filter(col(BATCH_ID) == batch_id)
        pairs = pair_with_clicks(new_events, candidate_events)
        if batch_id > 0:
            pairs = pairs.union(
                pair_with_clicks(
                    candidate_events.filter(col(BATCH_ID) < batch_id), new_events
                )
            )
        self.pairs.append(pairs, batch_id)

    def read(self) -> DataFrame:
        return self.pairs.read().select(_PAIR_SCHEMA.names)


def stream_click_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic, pairing each purchase with clicks from the preceding ten minutes."""
    return stream_dataset(LiveClickPurchasePairs, spark, data_dir)


CLICK_PURCHASE_PAIRS_SQL = f"""
WITH timely AS ({TIMELY_EVENTS_SQL})
SELECT p.partition_no AS purchase_partition, p.offset_no AS purchase_offset,
       c.partition_no AS click_partition, c.offset_no AS click_offset,
       user_id, p.product_id, c.page_id,
       date_diff('second', c.event_ts, p.event_ts) AS seconds_between
FROM timely AS p JOIN timely AS c USING (user_id, session_id)
WHERE p.event_type = 'purchase' AND c.event_type = 'click' AND seconds_between BETWEEN 0 AND 600
"""
