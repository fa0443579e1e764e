"""Check that ingested rows and client JSON payloads conform to the event schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    from_json,
    least,
    lit,
    map_keys,
    posexplode_outer,
    size,
    sqrt,
    struct,
    when,
)

from eventlake.functions.columns import all_not_null, is_type
from eventlake.functions.json_text import (
    JSON_OPTIONS,
    mask_json_values,
    json_kind,
    tag_strings,
    untag,
)
from eventlake.operators.codec import MESSAGE_FIELDS_SQL
from eventlake.schemas import (
    EVENT_TYPES,
    INT,
    PAGE_EVENT_TYPES,
    PAYLOAD,
    PRODUCT_EVENT_TYPES,
    SESSION_PREFIX,
)
from eventlake.sources.datasets import read_messages, read_table

# Each event type's share of normal traffic, in percent.
EXPECTED_DISTRIBUTION = {
    "click": 40,
    "view": 35,
    "purchase": 5,
    "login": 10,
    "logout": 10,
}

# An event type has drifted if its count is under half the expected count and more than this many
# standard deviations below it. On low-volume days, the first condition can be met by chance.
MIN_Z_SCORE = 4


def rule_violations() -> dict[str, Column]:
    """Map each validation rule to a predicate that is true for raw rows that violate it."""
    is_known_type, needs_page, needs_product = (
        coalesce(is_type(*event_types), lit(False))
        for event_types in (EVENT_TYPES, PAGE_EVENT_TYPES, PRODUCT_EVENT_TYPES)
    )
    user_id, page_id, product_id, session_id = map(
        col, ["user_id", "page_id", "product_id", "session_id"]
    )
    return {
        "no_user": user_id.isNull(),
        "key_mismatch": ~col("key").eqNullSafe(user_id.cast("string")),
        "unknown_type": ~is_known_type,
        "page_missing": needs_page & page_id.isNull(),
        "page_stray": ~needs_page & page_id.isNotNull(),
        "product_missing": needs_product & product_id.isNull(),
        "product_stray": ~needs_product & product_id.isNotNull(),
        "bad_session": session_id.isNull()
        | ~session_id.rlike(rf"\A{SESSION_PREFIX}[0-9]+\z"),
    }


def count_violations(events_df: DataFrame) -> DataFrame:
    """Count rows and violations of each rule per event date, including the null date."""
    return events_df.groupBy("event_date").agg(
        count("*").alias("row_count"),
        *(
            count_if(is_violated).alias(rule)
            for rule, is_violated in rule_violations().items()
        ),
    )


def detect_type_drift(events_df: DataFrame) -> DataFrame:
    """Return each day's event type shares and its most underrepresented ``drifted_type``, if any.

    Each type is compared with its own expected count. This catches a release that stops sending
    purchases, even though total traffic barely changes.
    """
    total = col("event_count")

    def build_drift_candidate(name: str, percent: int) -> Column:
        observed = col(name) * 100
        expected = total * percent
        z_score = (expected - observed) / sqrt(expected * (100 - percent))
        has_drifted = (2 * observed < expected) & (z_score > MIN_Z_SCORE)
        candidate = struct(
            (observed / expected).alias("ratio"), lit(name).alias("name")
        )
        return when(has_drifted, candidate)

    drifted_type = least(
        *(build_drift_candidate(*item) for item in EXPECTED_DISTRIBUTION.items())
    )["name"]
    return (
        events_df.filter(all_not_null("event_date"))
        .groupBy("event_date")
        .agg(
            count("*").alias("event_count"),
            *(count_if(is_type(name)).alias(name) for name in EXPECTED_DISTRIBUTION),
        )
        .select(
            "event_date",
            total,
            *(
                (col(name) / total).alias(f"{name}_share")
                for name in EXPECTED_DISTRIBUTION
            ),
            drifted_type.isNotNull().alias("drifted"),
            drifted_type.alias("drifted_type"),
        )
    )


def profile_fields(messages_df: DataFrame) -> DataFrame:
    """Return the message count and first and last send time per top-level field and JSON type.

    Messages are pre-aggregated by their payload with its values masked. This leaves few distinct
    shapes, and only those are parsed and exploded into fields.
    """
    shapes_df = messages_df.groupBy(
        mask_json_values(col("value").cast("string")).alias("shape")
    ).agg(
        count("*").alias("messages"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    parsed_df = shapes_df.withColumn(
        "members",
        from_json(tag_strings(col("shape")), "map<string, string>", JSON_OPTIONS),
    )
    # The parsed map retains duplicate keys; count only the last occurrence.
    later_keys = F.slice(map_keys("members"), col("place") + 2, size("members"))
    is_duplicate = array_contains(later_keys, col("name"))
    integer_fields = [field.name for field in PAYLOAD if field.dataType == INT]
    expected_type = when(col("field_name").isin(integer_fields), "number").otherwise(
        "string"
    )
    return (
        parsed_df.select(
            "*", posexplode_outer("members").alias("place", "name", "text")
        )
        # A plain negation would make Spark infer a null filter that parses every message.
        .filter(is_duplicate.eqNullSafe(False))
        .groupBy(
            untag(col("name")).alias("field_name"),
            json_kind(col("text")).alias("json_kind"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
        )
        .withColumn(
            "declared",
            col("field_name").isin(PAYLOAD.names) & (col("json_kind") == expected_type),
        )
    )


def event_conformance_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each validation rule, per day."""
    return count_violations(read_table(spark, data_dir, "raw_events"))


def event_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which an event type falls far below its expected share, and report the type."""
    return detect_type_drift(read_table(spark, data_dir, "raw_events"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that clients send, including those dropped on ingestion."""
    return profile_fields(read_messages(spark, data_dir))


RULE_VIOLATIONS_SQL = """
SELECT event_date, count(*) AS row_count,
       count(*) FILTER (user_id IS NULL) AS no_user,
       count(*) FILTER (key IS DISTINCT FROM user_id::VARCHAR) AS key_mismatch,
       count(*) FILTER (kind NOT IN ('click', 'view', 'purchase', 'login', 'logout'))
           AS unknown_type,
       count(*) FILTER (kind IN ('click', 'view') AND page_id IS NULL) AS page_missing,
       count(page_id) FILTER (kind NOT IN ('click', 'view')) AS page_stray,
       count(*) FILTER (kind = 'purchase' AND product_id IS NULL) AS product_missing,
       count(product_id) FILTER (kind <> 'purchase') AS product_stray,
       count(*) FILTER (coalesce(session_id, '') NOT SIMILAR TO 'sess_[0-9]+') AS bad_session
FROM (SELECT *, coalesce(event_type, '') AS kind FROM raw_events) GROUP BY event_date
"""

TYPE_DISTRIBUTION_SQL = """
WITH days AS (
    SELECT event_date, count(*) AS event_count, histogram(event_type) AS counts
    FROM raw_events WHERE event_date IS NOT NULL GROUP BY event_date
), types AS (
    SELECT *, coalesce(counts[name], 0)::BIGINT AS seen, event_count * usual / 100 AS expected
    FROM days, (VALUES ('click', 40), ('view', 35), ('purchase', 5), ('login', 10), ('logout', 10))
        AS mix(name, usual)
)
SELECT * EXCLUDE (drifted_type), drifted_type IS NOT NULL AS drifted, drifted_type FROM (
    SELECT event_date, event_count,
           max(seen / event_count) FILTER (name = 'click') AS click_share,
           max(seen / event_count) FILTER (name = 'view') AS view_share,
           max(seen / event_count) FILTER (name = 'purchase') AS purchase_share,
           max(seen / event_count) FILTER (name = 'login') AS login_share,
           max(seen / event_count) FILTER (name = 'logout') AS logout_share,
           first(name ORDER BY seen * 100 / usual, name) FILTER (
               2 * seen < expected AND expected - seen > 4 * sqrt(expected * (1 - usual / 100))
           ) AS drifted_type
    FROM types GROUP BY event_date, event_count
)
"""

FIELD_TYPES_SQL = f"""
SELECT name AS field_name,
       CASE WHEN json_type = 'VARCHAR' THEN 'string'
            WHEN json_type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(json_type)
            ELSE 'number' END AS json_kind,
       count(*) AS messages, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       (field_name IN ('user_id', 'page_id', 'product_id') AND json_kind = 'number')
       OR (field_name IN ('event_type', 'timestamp', 'session_id') AND json_kind = 'string')
           AS declared
FROM ({MESSAGE_FIELDS_SQL}) GROUP BY 1, 2
"""
