"""Fixed schemas of the landing table, the event store and the dimensions.

Every read passes one of these schemas explicitly, so nothing is inferred from
data: an app named ``007`` stays the string ``"007"``.
"""

from pyspark.sql import types as T

# Columns of the event store, in their stored order.
EVENT_COLUMNS = [
    "id",
    "event_id",
    "app_slug",
    "platform",
    "user_id",
    "anonymous_id",
    "session_id",
    "event_type",
    "screen_name",
    "duration_ms",
    "properties",
    "timestamp",
    "app_version",
    "os_version",
    "received_at",
]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("app_slug", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("anonymous_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("duration_ms", T.DoubleType()),
        T.StructField("properties", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("os_version", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Raw landing table: one row per received request body.
BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

FUNNEL_STEPS_SCHEMA = T.StructType(
    [
        T.StructField("step_no", T.IntegerType()),
        T.StructField("step", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

TAXONOMY_SCHEMA = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("category_no", T.IntegerType()),
    ]
)

ERROR_TYPES_SCHEMA = T.StructType([T.StructField("event_type", T.StringType())])

SUBSCRIPTIONS_SCHEMA = T.StructType(
    [
        T.StructField("subscriber_id", T.StringType()),
        T.StructField("app_slug", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "batches": BATCH_SCHEMA,
    "event_log": EVENT_SCHEMA,
    "funnel_steps": FUNNEL_STEPS_SCHEMA,
    "event_taxonomy": TAXONOMY_SCHEMA,
    "error_types": ERROR_TYPES_SCHEMA,
    "subscriptions": SUBSCRIPTIONS_SCHEMA,
}

# The one-row dashboard snapshot.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("total", T.LongType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("users", T.LongType()),
        T.StructField("type_names", T.ArrayType(T.StringType())),
        T.StructField("type_counts", T.ArrayType(T.LongType())),
        T.StructField("screen_names", T.ArrayType(T.StringType())),
        T.StructField("screen_avg_sec", T.ArrayType(T.DoubleType())),
        T.StructField("screen_views", T.ArrayType(T.LongType())),
        T.StructField("funnel_names", T.ArrayType(T.StringType())),
        T.StructField("funnel_sessions", T.ArrayType(T.LongType())),
        T.StructField("purchase_sessions", T.LongType()),
        T.StructField("conversion_rate", T.DoubleType()),
        T.StructField("recent_ids", T.ArrayType(T.LongType())),
        T.StructField("apps", T.ArrayType(T.StringType())),
    ]
)
