"""Periodic dashboard snapshots and a whole live dashboard session.

A published snapshot covers exactly the micro-batches that the store stream has
delivered, never part of an append that is still being written. Refreshes of the
snapshot add the new events to what earlier ones counted; a dashboard session,
which checks its parts against each other, recomputes it from the store up to
the largest id delivered.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schema
from ..operators import dims
from ..operators.metrics import for_app
from ..operators.routing import subscriber_totals
from ..plans.running_snapshot import RunningSnapshot
from ..plans.snapshot import stats_snapshot
from ..sources import store, versions
from ..sources.literal import empty_df, rows_df
from . import sinks
from .sinks import StreamRun

SEEN_SCHEMA = T.StructType([T.StructField("max_id", T.LongType())])


def _seen_up_to(spark: SparkSession, marks_path: str, df: DataFrame, batch_id: int) -> int | None:
    previous = versions.read_latest(spark, marks_path, SEEN_SCHEMA, below=batch_id).agg(F.max("max_id")).first()[0]
    current = df.agg(F.max("id")).first()[0]
    known = [v for v in (previous, current) if v is not None]
    return max(known) if known else None


def start_refresh_stats(
    spark: SparkSession,
    store_path: str,
    out_path: str,
    checkpoint: str,
    steps: DataFrame,
    app: str | None = None,
    interval: str = "10 seconds",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamRun:
    """Publishes the all-time snapshot every ``interval`` while new events arrive.

    Each refresh reads only the events that are new since the one before. What
    it has counted is kept beside the checkpoint; another app or funnel needs a
    new checkpoint.
    """
    step_names = [step for _, step, _ in dims.funnel_steps(steps)]
    running = RunningSnapshot(spark, f"{checkpoint.rstrip('/')}-tallies", step_names, app)
    stream = store.read_event_stream(spark, store_path, max_files_per_trigger)

    def refresh(df: DataFrame, batch_id: int) -> None:
        versions.publish(running.add(df, batch_id), f"{out_path}/snapshots", batch_id)

    writer = stream.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return StreamRun([sinks.start(writer, trigger or {"processingTime": interval})])


def read_refresh_stats(spark: SparkSession, out_path: str, steps: DataFrame) -> DataFrame:
    """The last published snapshot; that of an empty store before the first event."""
    path = f"{out_path}/snapshots"
    if versions.latest_version(spark, path) is None:
        return stats_snapshot(empty_df(spark, schema.EVENT_SCHEMA), steps)
    return versions.read_latest(spark, path, schema.SNAPSHOT_SCHEMA)


SESSION_VIEW_SCHEMA = T.StructType(
    [
        T.StructField("refresh_no", T.LongType()),
        T.StructField("max_id", T.LongType()),
        T.StructField("new_events", T.LongType()),
        T.StructField("deliveries", T.LongType()),
        T.StructField("live_total", T.LongType()),
        T.StructField("total", T.LongType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("users", T.LongType()),
        T.StructField("conversion_rate", T.DoubleType()),
        T.StructField("feed_ids", T.ArrayType(T.LongType())),
        T.StructField("consistent", T.BooleanType()),
    ]
)


def start_dashboard_session(
    spark: SparkSession,
    store_path: str,
    out_path: str,
    checkpoint: str,
    steps: DataFrame,
    subscriptions: DataFrame,
    app: str | None = None,
    feed_size: int = 200,
    interval: str = "10 seconds",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamRun:
    """One open dashboard over time: snapshot, live counter and feed per refresh.

    Every refresh appends one view row: the counter carried forward from the
    previous view plus the newly delivered events, how often those go out to
    live subscribers (``deliveries``), the snapshot over the store up to the
    same id, and the head of the bounded live feed. ``consistent`` says that the
    counter equals the snapshot total and that the feed starts with the newest
    id. A retried refresh replaces its own view and reads only earlier ones.
    """
    stream = for_app(store.read_event_stream(spark, store_path, max_files_per_trigger), app).select("id", "app_slug")
    views_path = f"{out_path}/views"
    feed_path = f"{out_path}/feed"
    marks_path = f"{out_path}/_seen"
    feed_schema = T.StructType([T.StructField("id", T.LongType())])

    def refresh(df: DataFrame, batch_id: int) -> None:
        new_events = df.count()
        deliveries = subscriber_totals(df, subscriptions).agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
        seen = _seen_up_to(spark, marks_path, df, batch_id)
        previous = versions.read_latest(spark, views_path, SESSION_VIEW_SCHEMA, below=batch_id).select("live_total").collect()
        events = store.read_events(spark, store_path)
        bounded = events.where(F.col("id") <= F.lit(seen)) if seen is not None else events.limit(0)
        snap = stats_snapshot(bounded, steps, app).select(
            "total", "sessions", "users", "conversion_rate", F.get("recent_ids", F.lit(0)).alias("newest")
        ).first()
        feed = (
            versions.read_latest(spark, feed_path, feed_schema, below=batch_id)
            .unionByName(df.select("id"))
            .distinct()
            .orderBy(F.desc("id"))
            .limit(feed_size)
        )
        versions.publish(feed, feed_path, batch_id)
        feed_ids = [r.id for r in versions.read_latest(spark, feed_path, feed_schema).orderBy(F.desc("id")).collect()]
        live_total = previous[0].live_total + new_events if previous else snap.total
        newest = feed_ids[0] if feed_ids else None
        view = (
            batch_id, seen, new_events, deliveries, live_total, snap.total, snap.sessions, snap.users,
            snap.conversion_rate, feed_ids, live_total == snap.total and newest == snap.newest,
        )
        versions.append(rows_df(spark, [view], SESSION_VIEW_SCHEMA), views_path, batch_id)
        versions.publish(rows_df(spark, [(seen,)], SEEN_SCHEMA), marks_path, batch_id)

    writer = stream.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return StreamRun([sinks.start(writer, trigger or {"processingTime": interval})])


def read_dashboard_session(spark: SparkSession, out_path: str) -> DataFrame:
    """Every view of the session, in the order of its refreshes."""
    return versions.read_all(spark, f"{out_path}/views", SESSION_VIEW_SCHEMA).orderBy("refresh_no")
