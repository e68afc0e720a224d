"""Dashboard panels maintained incrementally over the stored event stream.

Counts are streaming aggregations with checkpointed state; exact distinct
counts first drop repeated ``(scope, key)`` pairs with ``dropDuplicates`` (its
state is spread over partitions by key) and then count what remains. Each
trigger publishes the complete, small result as a new version; the readers
turn it into the panel's final shape.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import ms_to_seconds_1dp
from ..operators import dims
from ..operators.by_app import with_app
from ..operators.metrics import conversion_rate, for_app, screen_exits
from ..operators.views import with_category
from ..sources import store, versions
from . import sinks
from .sinks import StreamRun


def _publish_complete(agg: DataFrame, out_path: str, checkpoint: str, trigger: dict | None):
    def publish(df: DataFrame, batch_id: int) -> None:
        versions.publish(df, out_path, batch_id)

    writer = agg.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return sinks.start(writer, trigger)


def _stream(spark, store_path, max_files_per_trigger):
    return store.read_event_stream(spark, store_path, max_files_per_trigger)


def _distinct_pairs(events: DataFrame, scope: list[str], pairs: list[tuple[str, object]]) -> DataFrame:
    """Distinct ``(scope, kind, key)`` rows; ``pairs`` maps a kind to its key column."""
    tagged = F.array(*[F.struct(F.lit(kind).alias("kind"), key.alias("key")) for kind, key in pairs])
    exploded = events.select(*scope, F.inline(tagged)).where(F.col("key").isNotNull())
    return exploded.dropDuplicates([*scope, "kind", "key"])


TYPE_COUNT_SCHEMA = T.StructType([T.StructField("event_type", T.StringType()), T.StructField("count", T.LongType())])


def start_events_by_type(spark, store_path, out_path, checkpoint, app=None, trigger=None, max_files_per_trigger=None):
    events = for_app(_stream(spark, store_path, max_files_per_trigger), app)
    agg = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))
    return StreamRun([_publish_complete(agg, out_path, checkpoint, trigger)])


def read_events_by_type(spark: SparkSession, out_path: str) -> DataFrame:
    return versions.read_latest(spark, out_path, TYPE_COUNT_SCHEMA).orderBy(F.desc("count"), "event_type")


def start_error_counts(spark, store_path, out_path, checkpoint, errors: DataFrame, app=None, trigger=None,
                       max_files_per_trigger=None):
    events = dims.keep_error_types(for_app(_stream(spark, store_path, max_files_per_trigger), app), errors)
    agg = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))
    return StreamRun([_publish_complete(agg, out_path, checkpoint, trigger)])


read_error_counts = read_events_by_type

APP_TOTAL_SCHEMA = T.StructType([T.StructField("app_slug", T.StringType()), T.StructField("total", T.LongType())])
PAIR_COUNT_SCHEMA = T.StructType(
    [T.StructField("app_slug", T.StringType()), T.StructField("kind", T.StringType()), T.StructField("count", T.LongType())]
)


def start_kpis_by_app(spark, store_path, out_path, checkpoint, trigger=None, max_files_per_trigger=None):
    """Per-app events (a running count) and exact distinct sessions and devices."""
    events = with_app(_stream(spark, store_path, max_files_per_trigger))
    totals = events.groupBy("app_slug").agg(F.count(F.lit(1)).alias("total"))
    pairs = _distinct_pairs(events, ["app_slug"], [("s", F.col("session_id")), ("u", F.col("anonymous_id"))])
    distinct_counts = pairs.groupBy("app_slug", "kind").agg(F.count(F.lit(1)).alias("count"))
    return StreamRun([
        _publish_complete(totals, f"{out_path}/totals", f"{checkpoint}/totals", trigger),
        _publish_complete(distinct_counts, f"{out_path}/distinct", f"{checkpoint}/distinct", trigger),
    ])


def _pivot_pairs(pairs: DataFrame, kinds: dict[str, str]) -> DataFrame:
    return pairs.groupBy("app_slug").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("count"))), F.lit(0)).cast("bigint").alias(name)
          for k, name in kinds.items()]
    )


def read_kpis_by_app(spark: SparkSession, out_path: str) -> DataFrame:
    totals = versions.read_latest(spark, f"{out_path}/totals", APP_TOTAL_SCHEMA)
    distinct = _pivot_pairs(versions.read_latest(spark, f"{out_path}/distinct", PAIR_COUNT_SCHEMA), {"s": "sessions", "u": "users"})
    return totals.join(distinct, "app_slug", "left").select(
        "app_slug", "total", F.coalesce("sessions", F.lit(0)).alias("sessions"), F.coalesce("users", F.lit(0)).alias("users")
    )


def start_conversion_by_app(spark, store_path, out_path, checkpoint, steps: DataFrame, trigger=None,
                            max_files_per_trigger=None):
    """Per-app exact distinct sessions, and those with the last funnel step."""
    last_step = dims.funnel_steps(steps)[-1][1]
    events = with_app(_stream(spark, store_path, max_files_per_trigger))
    purchase = F.when(F.col("event_type") == last_step, F.col("session_id"))
    pairs = _distinct_pairs(events, ["app_slug"], [("all", F.col("session_id")), ("purchase", purchase)])
    counts = pairs.groupBy("app_slug", "kind").agg(F.count(F.lit(1)).alias("count"))
    return StreamRun([_publish_complete(counts, out_path, checkpoint, trigger)])


def read_conversion_by_app(spark: SparkSession, out_path: str) -> DataFrame:
    pairs = versions.read_latest(spark, out_path, PAIR_COUNT_SCHEMA)
    wide = _pivot_pairs(pairs, {"all": "sessions", "purchase": "purchase_sessions"})
    return wide.select("app_slug", "sessions", "purchase_sessions", conversion_rate("purchase_sessions", "sessions"))


STEP_COUNT_SCHEMA = T.StructType([T.StructField("step", T.StringType()), T.StructField("count", T.LongType())])


def start_funnel(spark, store_path, out_path, checkpoint, steps: DataFrame, app=None, trigger=None,
                 max_files_per_trigger=None):
    """Exact distinct sessions per funnel step, each step on its own."""
    names = [s for _, s, _ in dims.funnel_steps(steps)]
    events = for_app(_stream(spark, store_path, max_files_per_trigger), app).where(F.col("event_type").isin(names))
    pairs = events.select(F.col("event_type").alias("step"), "session_id").dropDuplicates(["step", "session_id"])
    counts = pairs.groupBy("step").agg(F.count(F.lit(1)).alias("count"))
    return StreamRun([_publish_complete(counts, out_path, checkpoint, trigger)])


def read_funnel(spark: SparkSession, out_path: str, steps: DataFrame) -> DataFrame:
    step_list = dims.funnel_steps(steps)
    counts = versions.read_latest(spark, out_path, STEP_COUNT_SCHEMA)
    grid = spark.range(1).select(F.inline(dims.steps_literal(step_list))).drop("label")
    return (
        grid.join(counts, "step", "left")
        .select("step_no", "step", F.coalesce("count", F.lit(0)).cast("bigint").alias("sessions"))
        .orderBy("step_no")
    )


SCREEN_SCHEMA = T.StructType(
    [
        T.StructField("screen_name", T.StringType()),
        T.StructField("sum_ms", T.DoubleType()),
        T.StructField("views", T.LongType()),
    ]
)


def start_screen_time(spark, store_path, out_path, checkpoint, app=None, trigger=None, max_files_per_trigger=None):
    events = screen_exits(for_app(_stream(spark, store_path, max_files_per_trigger), app))
    agg = events.groupBy("screen_name").agg(F.sum("duration_ms").alias("sum_ms"), F.count(F.lit(1)).alias("views"))
    return StreamRun([_publish_complete(agg, out_path, checkpoint, trigger)])


def read_screen_time(spark: SparkSession, out_path: str) -> DataFrame:
    sums = versions.read_latest(spark, out_path, SCREEN_SCHEMA)
    return sums.select(
        "screen_name", ms_to_seconds_1dp(F.col("sum_ms") / F.col("views")).alias("avg_sec"), "views"
    ).orderBy(F.desc("avg_sec"), "screen_name")


CATEGORY_TYPE_SCHEMA = T.StructType(
    [
        T.StructField("category_no", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def start_category_totals(spark, store_path, out_path, checkpoint, taxonomy: DataFrame, errors: DataFrame, app=None,
                          trigger=None, max_files_per_trigger=None):
    """Per (category, type) counts with a stream-static join to the broadcast taxonomy."""
    events = dims.keep_error_types(for_app(_stream(spark, store_path, max_files_per_trigger), app), errors, keep=False)
    agg = with_category(events.select("event_type"), taxonomy).groupBy("category_no", "category", "event_type").agg(
        F.count(F.lit(1)).alias("count")
    )
    return StreamRun([_publish_complete(agg, out_path, checkpoint, trigger)])


def read_category_totals(spark: SparkSession, out_path: str) -> DataFrame:
    per_type = versions.read_latest(spark, out_path, CATEGORY_TYPE_SCHEMA)
    return (
        per_type.groupBy("category_no", "category")
        .agg(F.count(F.lit(1)).alias("n_types"), F.sum("count").cast("bigint").alias("total"))
        .orderBy("category_no")
    )
