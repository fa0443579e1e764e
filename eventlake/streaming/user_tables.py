"""Live tables with one row per user.

Both are streaming aggregations whose results are independent of arrival order. Partial aggregation
reduces a hot user key to one row per task before the shuffle.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.clock import DAY, plus_seconds
from eventlake.functions.columns import all_not_null, is_type
from eventlake.operators.codec import DECODED_MESSAGES_SQL, decode_messages
from eventlake.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP, schema_of
from eventlake.sources.datasets import read_table
from eventlake.sources.messages import require_offsets
from eventlake.sources.storage import StoragePath
from eventlake.streaming.running import LiveTable, stream_dataset
from eventlake.streaming.sinks import UpsertTable

# A user counts as returning after at least this long since their last event in the lake.
INACTIVITY_THRESHOLD_SECONDS = 14 * DAY

_USER_STATE_SCHEMA = schema_of(
    user_id=INT,
    event_count=LONG,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    last_event_type=STRING,
    last_session_id=STRING,
    signed_in=BOOLEAN,
)
_LAKE_USERS_SCHEMA = schema_of(user_id=INT, last_lake_ts=TIMESTAMP)
_NEW_AND_RETURNING_USERS_SCHEMA = schema_of(
    user_id=INT,
    status=STRING,
    first_sent_at=TIMESTAMP,
    last_lake_ts=TIMESTAMP,
    messages=LONG,
)


class LiveUserState(LiveTable):
    """Each user's current state by event time, so late events can't overwrite newer state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = UpsertTable(
            spark, f"{self.folder}/users", _USER_STATE_SCHEMA, ["user_id"]
        )

    def start(self, messages: DataFrame, interval: str | None) -> StreamingQuery:
        order_columns = ("event_ts", "partition_no", "offset_no")
        auth_event = struct(*order_columns, is_type("login").alias("is_login"))
        user_states = (
            decode_messages(require_offsets(messages))
            .filter(all_not_null("user_id", "event_ts"))
            .groupBy("user_id")
            .agg(
                count("*").alias("event_count"),
                F.min("event_ts").alias("first_ts"),
                F.max(struct(*order_columns, "event_type", "session_id")).alias("last"),
                F.max(when(is_type("login", "logout"), auth_event)).alias(
                    "last_switch"
                ),
            )
            .select(
                "user_id",
                "event_count",
                "first_ts",
                col("last.event_ts").alias("last_ts"),
                col("last.event_type").alias("last_event_type"),
                col("last.session_id").alias("last_session_id"),
                col("last_switch.is_login").alias("signed_in"),
            )
        )
        return self._each_batch(user_states, self.table.upsert, interval)

    def read(self) -> DataFrame:
        return self.table.read()


class LiveNewcomers(LiveTable):
    """Users in the stream who are absent from the lake or were inactive for at least two weeks.

    The first run snapshots each user's latest event time in the lake, so the lookup stays fixed
    as the lake grows. The snapshot is loaded into streaming state once, as a second source, to
    avoid joining every micro-batch against the full set of users.
    """

    def __init__(self, spark: SparkSession, folder: str, lake: DataFrame) -> None:
        super().__init__(spark, folder)
        self.lake = lake
        self.table = UpsertTable(
            spark, f"{self.folder}/users", _NEW_AND_RETURNING_USERS_SCHEMA, ["user_id"]
        )

    def start(self, messages: DataFrame, interval: str | None) -> StreamingQuery:
        user_events = decode_messages(messages).filter(all_not_null("user_id"))
        combined_activity = user_events.select(
            "user_id", "sent_at", lit(False).alias("in_lake")
        ).unionByName(
            self._lake_users().withColumn("in_lake", lit(True)),
            allowMissingColumns=True,
        )
        is_returning = plus_seconds(
            "last_lake_ts", INACTIVITY_THRESHOLD_SECONDS
        ) <= col("first_sent_at")
        users = (
            combined_activity.groupBy("user_id")
            .agg(
                F.min("sent_at").alias("first_sent_at"),
                F.max("last_lake_ts").alias("last_lake_ts"),
                count_if(~col("in_lake")).alias("messages"),
                F.max("in_lake").alias("in_lake"),
            )
            .filter(col("messages") > 0)
            .withColumn(
                "status", when(~col("in_lake"), "new").when(is_returning, "returning")
            )
        )
        # A late message can shorten the inactivity gap, so delete users who no longer qualify.
        write_batch = partial(self.table.upsert, delete_if=col("status").isNull())
        return self._each_batch(users, write_batch, interval)

    def read(self) -> DataFrame:
        return self.table.read()

    def _lake_users(self) -> DataFrame:
        path = f"{self.folder}/lake_users"
        if not StoragePath(self.spark, path).holds("_SUCCESS"):
            events_by_user = self.lake.filter(all_not_null("user_id")).groupBy(
                "user_id"
            )
            # Rows left by an interrupted attempt are harmless: the state keeps only their maximum.
            events_by_user.agg(F.max("event_ts").alias("last_lake_ts")).write.parquet(
                path, mode="append"
            )
        return self.spark.readStream.schema(_LAKE_USERS_SCHEMA).parquet(path)


def stream_user_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table of each user's last event and whether they are signed in."""
    return stream_dataset(LiveUserState, spark, data_dir)


def stream_new_and_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stream with the lake to find new users and those returning after two weeks."""
    lake = read_table(spark, data_dir, "raw_events")
    return stream_dataset(partial(LiveNewcomers, lake=lake), spark, data_dir)


USER_STATE_SQL = f"""
SELECT user_id, count(*) AS event_count, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       last(event_type ORDER BY event_ts, partition_no, offset_no) AS last_event_type,
       last(session_id ORDER BY event_ts, partition_no, offset_no) AS last_session_id,
       last(event_type = 'login' ORDER BY event_ts, partition_no, offset_no)
           FILTER (event_type IN ('login', 'logout')) AS signed_in
FROM ({DECODED_MESSAGES_SQL}) WHERE user_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY user_id
"""

NEW_AND_RETURNING_USERS_SQL = f"""
WITH senders AS (
    SELECT user_id, min(sent_at) AS first_sent_at, count(*) AS messages
    FROM ({DECODED_MESSAGES_SQL}) WHERE user_id IS NOT NULL GROUP BY ALL
), known AS (
    SELECT user_id AS known_id, max(event_ts) AS last_lake_ts FROM raw_events GROUP BY ALL
)
SELECT user_id,
       CASE WHEN known_id IS NULL THEN 'new'
            WHEN last_lake_ts + to_hours(14 * 24) <= first_sent_at THEN 'returning' END AS status,
       first_sent_at, last_lake_ts, messages
FROM senders LEFT JOIN known ON user_id = known_id WHERE status IS NOT NULL
"""
