"""Runnable jobs over a data folder of Parquet tables, one per dashboard question.

Each job takes a SparkSession and the folder holding ``batches``,
``event_log``, ``funnel_steps``, ``event_taxonomy``, ``error_types`` and
``subscriptions`` (``<name>.parquet``), reads what it needs with fixed schemas
and returns a DataFrame. Jobs that write tables or run streams put their
output and checkpoints in fresh folders below ``spark.checkpoint.dir``;
streaming jobs process everything available, stop, and return their final
result.
"""

from pyspark.sql import DataFrame, SparkSession

from . import workspace
from .operators import by_app, ingest, metrics, people, routing, sessions, usage, views
from .plans import ingest_job, newest, snapshot
from .sources import store, tables
from .streaming import aggregates, feeds, refresh

AVAILABLE_NOW = {"availableNow": True}


def _events(spark, data_dir):
    return tables.load(spark, data_dir, "event_log")


def _store_path(data_dir):
    return tables.table_path(data_dir, "event_log")


def _t(spark, data_dir, name):
    return tables.load(spark, data_dir, name)


# Dashboard metrics over the stored events (all apps unless noted).

def for_app(spark: SparkSession, data_dir: str, app: str | None = None) -> DataFrame:
    """Store rows of one app (exact, bytewise name), or every row when no app is given."""
    return metrics.for_app(_events(spark, data_dir), app)


def total_events(spark, data_dir, app=None):
    """Number of stored events, for one app or all apps."""
    return metrics.total_events(_events(spark, data_dir), app)


def unique_sessions(spark, data_dir, app=None):
    """Exact number of distinct client sessions, for one app or all apps."""
    return metrics.unique_sessions(_events(spark, data_dir), app)


def unique_users(spark, data_dir, app=None):
    """Exact number of distinct devices (not signed-in users), for one app or all apps."""
    return metrics.unique_users(_events(spark, data_dir), app)


def kpi_summary(spark, data_dir, app=None):
    """The three headline numbers in one row: events, sessions, devices."""
    return metrics.kpi_summary(_events(spark, data_dir), app)


def events_by_type(spark, data_dir, app=None):
    """Events per type, errors included, largest first."""
    return metrics.events_by_type(_events(spark, data_dir), app)


def screen_time(spark, data_dir, app=None):
    """Average seconds and views per screen, from screen exits with a name and a duration."""
    return metrics.screen_time(_events(spark, data_dir), app)


def funnel(spark, data_dir, app=None):
    """Distinct sessions per ordering-funnel step, each step counted on its own, zero-filled."""
    return metrics.funnel(_events(spark, data_dir), _t(spark, data_dir, "funnel_steps"), app)


def conversion(spark, data_dir, app=None):
    """Sessions that reached the last funnel step as a share of all sessions, in percent."""
    return metrics.conversion(_events(spark, data_dir), _t(spark, data_dir, "funnel_steps"), app)


def recent_events(spark, data_dir, app=None, n=100):
    """The latest arrived events (by arrival id, not event time), newest first."""
    return newest.recent_events(spark, _store_path(data_dir), app, n)


def list_apps(spark, data_dir):
    """Every app with stored events, for the app selector; never narrowed by an app filter."""
    return metrics.list_apps(_events(spark, data_dir))


def read_events(spark, data_dir):
    """The event store with its fixed schema; an absent store reads as empty."""
    return store.read_events(spark, _store_path(data_dir))


def stats_snapshot(spark, data_dir, app=None):
    """The whole dashboard snapshot in one row, all parts from one store state."""
    return snapshot.stats_snapshot(_events(spark, data_dir), _t(spark, data_dir, "funnel_steps"), app)


def snapshot_document(spark, data_dir, app=None):
    """The statistics snapshot as one JSON document in the dashboard's response shape."""
    return snapshot.snapshot_document(_events(spark, data_dir), _t(spark, data_dir, "funnel_steps"), app)


# Derived views.

def categorize(spark, data_dir):
    """Product category of every stored event and whether it is an error event."""
    return views.categorize(_events(spark, data_dir), _t(spark, data_dir, "event_taxonomy"), _t(spark, data_dir, "error_types"))


def category_totals(spark, data_dir, app=None):
    """Per category: event total and number of types seen, error types left out."""
    return views.category_totals(
        _events(spark, data_dir), _t(spark, data_dir, "event_taxonomy"), _t(spark, data_dir, "error_types"), app
    )


def category_breakdown(spark, data_dir, app=None):
    """Every non-error event type ranked by count within its category."""
    return views.category_breakdown(
        _events(spark, data_dir), _t(spark, data_dir, "event_taxonomy"), _t(spark, data_dir, "error_types"), app
    )


def error_counts(spark, data_dir, app=None):
    """Counts of the error event types that occur."""
    return views.error_counts(_events(spark, data_dir), _t(spark, data_dir, "error_types"), app)


def funnel_percentages(spark, data_dir, app=None):
    """Funnel steps with labels and integer shares of the first and of the largest step."""
    return views.funnel_percentages(_events(spark, data_dir), _t(spark, data_dir, "funnel_steps"), app)


def event_feed(spark, data_dir):
    """Live-feed classification of every event: type class and label, seconds, user or guest."""
    return views.event_feed(_events(spark, data_dir))


def event_details(spark, data_dir):
    """Every event unpivoted into its labelled detail fields, empty fields dropped."""
    return views.event_details(_events(spark, data_dir))


def event_properties(spark, data_dir):
    """One row per top-level property of each event, with a readable label and value."""
    return views.event_properties(_events(spark, data_dir))


def recent_feed(spark, data_dir, app=None, n=100):
    """Feed rows of the latest arrived events, newest first."""
    return views.recent_feed(_events(spark, data_dir), app, n)


# Every app at once.

def kpis_by_app(spark, data_dir):
    """Events, distinct sessions and distinct devices for every app at once."""
    return by_app.kpis_by_app(_events(spark, data_dir))


def events_by_type_by_app(spark, data_dir):
    """Event counts per app and type."""
    return by_app.events_by_type_by_app(_events(spark, data_dir))


def screen_time_by_app(spark, data_dir):
    """Average seconds and views per app and screen."""
    return by_app.screen_time_by_app(_events(spark, data_dir))


def funnel_by_app(spark, data_dir):
    """Funnel step session counts for every app, six zero-filled rows each."""
    return by_app.funnel_by_app(_events(spark, data_dir), _t(spark, data_dir, "funnel_steps"))


def conversion_by_app(spark, data_dir):
    """Purchase conversion of every app."""
    return by_app.conversion_by_app(_events(spark, data_dir), _t(spark, data_dir, "funnel_steps"))


def funnel_percentages_by_app(spark, data_dir):
    """Labelled funnel with integer shares for every app."""
    return by_app.funnel_percentages_by_app(_events(spark, data_dir), _t(spark, data_dir, "funnel_steps"))


def category_totals_by_app(spark, data_dir):
    """Per app and category: event total and types seen, errors left out."""
    return by_app.category_totals_by_app(
        _events(spark, data_dir), _t(spark, data_dir, "event_taxonomy"), _t(spark, data_dir, "error_types")
    )


def category_breakdown_by_app(spark, data_dir):
    """Non-error types ranked within their category, per app."""
    return by_app.category_breakdown_by_app(
        _events(spark, data_dir), _t(spark, data_dir, "event_taxonomy"), _t(spark, data_dir, "error_types")
    )


def error_counts_by_app(spark, data_dir):
    """Error event counts per app."""
    return by_app.error_counts_by_app(_events(spark, data_dir), _t(spark, data_dir, "error_types"))


def recent_events_by_app(spark, data_dir, n=100):
    """The latest arrived events of every app, a fixed number per app."""
    return by_app.recent_events_by_app(_events(spark, data_dir), n)


def approx_unique_users_by_app(spark, data_dir):
    """HyperLogLog estimate of distinct devices per app (1 % standard error)."""
    return by_app.approx_unique_users_by_app(_events(spark, data_dir))


def approx_unique_sessions_by_app(spark, data_dir):
    """HyperLogLog estimate of distinct sessions per app (1 % standard error)."""
    return by_app.approx_unique_sessions_by_app(_events(spark, data_dir))


def approx_funnel_by_app(spark, data_dir):
    """HyperLogLog estimates of funnel step sessions per app; absent steps are exactly 0."""
    return by_app.approx_funnel_by_app(_events(spark, data_dir), _t(spark, data_dir, "funnel_steps"))


def snapshots_by_app(spark, data_dir):
    """Writes the all-apps snapshot and one per app to a snapshot table and reads it back."""
    out = workspace.new_folder(spark, "snapshots")
    snapshot.snapshots_by_app(_events(spark, data_dir), _t(spark, data_dir, "funnel_steps")).write.parquet(out)
    return spark.read.parquet(out)


# Ingest steps over the landing table.

def _batches(spark, data_dir):
    return _t(spark, data_dir, "batches")


def read_batches(spark, data_dir):
    """Size and read status (too large, malformed, parsed) of every landed batch."""
    return ingest.read_batches(_batches(spark, data_dir))


def validate_batches(spark, data_dir):
    """Envelope status of every landed batch: valid or invalid by JSON types."""
    return ingest.validate_batches(_batches(spark, data_dir))


def reject_poisoned_batches(spark, data_dir):
    """Valid batches discarded whole because one element cannot be stored."""
    return ingest.reject_poisoned_batches(_batches(spark, data_dir))


def keep_valid_events(spark, data_dir):
    """Usable events of accepted batches with their ordinal among usable events."""
    return ingest.keep_valid_events(_batches(spark, data_dir))


def flatten_events(spark, data_dir):
    """Usable events with their envelope under store column names."""
    return ingest.flatten_events(_batches(spark, data_dir))


def promote_params(spark, data_dir):
    """Screen name and duration lifted from each usable event's params."""
    return ingest.promote_params(_batches(spark, data_dir))


def residual_properties(spark, data_dir):
    """The remaining params of each usable event as JSON text, or null."""
    return ingest.residual_properties(_batches(spark, data_dir))


def assign_event_ids(spark, data_dir):
    """The deduplication key of each usable event."""
    return ingest.assign_event_ids(_batches(spark, data_dir))


def normalize_timestamps(spark, data_dir):
    """Each usable event's epoch-millisecond time as a UTC instant."""
    return ingest.normalize_timestamps(_batches(spark, data_dir))


def stamp_arrival(spark, data_dir):
    """Arrival ids above the existing store, ordered by batch and ordinal, with receive times."""
    return ingest.stamp_arrival(_batches(spark, data_dir), _events(spark, data_dir))


def _staged_candidates(spark, data_dir):
    """Candidate events written once to the shared folder, so reports that read
    them twice (keys and rows) parse the landing table only once."""
    path = workspace.new_folder(spark, "candidates")
    ingest.candidate_events(_batches(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def dedupe_events(spark, data_dir):
    """Candidate events kept as first arrivals of their key, against the whole store."""
    candidates = _staged_candidates(spark, data_dir)
    return ingest.dedupe_events(candidates, _events(spark, data_dir)).select("batch_seq", "ordinal", "event_id")


def ingest_receipts(spark, data_dir):
    """Final status of every landed batch and the events it delivered."""
    return ingest.ingest_receipts(_batches(spark, data_dir))


def receipt_summary(spark, data_dir):
    """Batches per status and the events the accepted ones delivered."""
    return ingest.receipt_summary(ingest.ingest_receipts(_batches(spark, data_dir)))


def quarantine_batches(spark, data_dir):
    """Writes every rejected batch to a quarantine table and reads it back."""
    out = workspace.new_folder(spark, "quarantine")
    ingest.quarantine_batches(_batches(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def duplicate_drops(spark, data_dir):
    """Per accepted batch: events delivered, stored, and dropped as duplicates."""
    batches = _batches(spark, data_dir)
    return ingest.duplicate_drops(
        _staged_candidates(spark, data_dir), _events(spark, data_dir), ingest.ingest_receipts(batches)
    )


def key_collisions(spark, data_dir):
    """Event keys seen under several apps, with the app the store keeps."""
    return ingest.key_collisions(_staged_candidates(spark, data_dir), _events(spark, data_dir))


def rebuild_store(spark, data_dir):
    """Replays every landed batch into a new, empty store and returns its rows."""
    store_path = workspace.new_folder(spark, "store")
    ingest_job.rebuild_store(spark, _batches(spark, data_dir), store_path, workspace.new_folder(spark, "ingest"))
    return store.read_events(spark, store_path)


# Live delivery and streams over the stored events.

def route_events(spark, data_dir):
    """One row per delivery of a stored event to a live-dashboard subscriber."""
    return routing.route_events(_events(spark, data_dir), _t(spark, data_dir, "subscriptions"))


def subscriber_totals(spark, data_dir):
    """Live event counter of every subscriber."""
    return routing.subscriber_totals(_events(spark, data_dir), _t(spark, data_dir, "subscriptions"))


def _stream_dirs(spark, name):
    root = workspace.new_folder(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def subscriber_feeds(spark, data_dir, n=200):
    """Each subscriber's latest routed events, kept current by a stream over the store."""
    out, ckpt = _stream_dirs(spark, "subscriber-feeds")
    feeds.start_subscriber_feeds(spark, _store_path(data_dir), out, ckpt, n, AVAILABLE_NOW).await_termination()
    return feeds.read_subscriber_feeds(spark, out, _t(spark, data_dir, "subscriptions"))


def live_events(spark, data_dir, app=None, after_id=None):
    """Every stored event after a starting id (optionally one app) as a JSON message, via a stream."""
    out, ckpt = _stream_dirs(spark, "live-events")
    feeds.start_live_events(spark, _store_path(data_dir), out, ckpt, app, after_id, AVAILABLE_NOW).await_termination()
    return feeds.read_live_events(spark, out)


def running_total(spark, data_dir, app=None, initial=0):
    """Live event counter: a starting total plus one per stored event, kept in stream state."""
    out, ckpt = _stream_dirs(spark, "running-total")
    feeds.start_running_total(spark, _store_path(data_dir), out, ckpt, app, initial, AVAILABLE_NOW).await_termination()
    return feeds.read_running_total(spark, out, initial)


def rolling_feed(spark, data_dir, app=None, n=200):
    """A feed table of the latest stored events, kept current by a stream."""
    out, ckpt = _stream_dirs(spark, "rolling-feed")
    feeds.start_rolling_feed(spark, _store_path(data_dir), out, ckpt, app, n, AVAILABLE_NOW).await_termination()
    return feeds.read_feed(spark, out)


def stream_recent_by_app(spark, data_dir, n=200):
    """One feed of the latest stored events per app, kept current by a stream."""
    out, ckpt = _stream_dirs(spark, "recent-by-app")
    feeds.start_recent_by_app(spark, _store_path(data_dir), out, ckpt, n, AVAILABLE_NOW).await_termination()
    return feeds.read_feed(spark, out)


def stream_events_by_type(spark, data_dir, app=None):
    """Events per type maintained incrementally over the stored event stream."""
    out, ckpt = _stream_dirs(spark, "events-by-type")
    aggregates.start_events_by_type(spark, _store_path(data_dir), out, ckpt, app, AVAILABLE_NOW).await_termination()
    return aggregates.read_events_by_type(spark, out)


def stream_error_counts(spark, data_dir, app=None):
    """Error event counts maintained incrementally over the stored event stream."""
    out, ckpt = _stream_dirs(spark, "error-counts")
    errors = _t(spark, data_dir, "error_types")
    aggregates.start_error_counts(spark, _store_path(data_dir), out, ckpt, errors, app, AVAILABLE_NOW).await_termination()
    return aggregates.read_error_counts(spark, out)


def stream_kpis_by_app(spark, data_dir):
    """Per-app events, exact distinct sessions and devices, maintained over the stream."""
    out, ckpt = _stream_dirs(spark, "kpis-by-app")
    aggregates.start_kpis_by_app(spark, _store_path(data_dir), out, ckpt, AVAILABLE_NOW).await_termination()
    return aggregates.read_kpis_by_app(spark, out)


def stream_conversion_by_app(spark, data_dir):
    """Per-app exact purchase conversion maintained over the stream."""
    out, ckpt = _stream_dirs(spark, "conversion-by-app")
    steps = _t(spark, data_dir, "funnel_steps")
    aggregates.start_conversion_by_app(spark, _store_path(data_dir), out, ckpt, steps, AVAILABLE_NOW).await_termination()
    return aggregates.read_conversion_by_app(spark, out)


def stream_funnel(spark, data_dir, app=None):
    """Exact funnel step session counts maintained over the stream."""
    out, ckpt = _stream_dirs(spark, "funnel")
    steps = _t(spark, data_dir, "funnel_steps")
    aggregates.start_funnel(spark, _store_path(data_dir), out, ckpt, steps, app, AVAILABLE_NOW).await_termination()
    return aggregates.read_funnel(spark, out, steps)


def stream_screen_time(spark, data_dir, app=None):
    """Average seconds per screen maintained over the stream."""
    out, ckpt = _stream_dirs(spark, "screen-time")
    aggregates.start_screen_time(spark, _store_path(data_dir), out, ckpt, app, AVAILABLE_NOW).await_termination()
    return aggregates.read_screen_time(spark, out)


def stream_category_totals(spark, data_dir, app=None):
    """Category totals and types seen, maintained over the stream, errors left out."""
    out, ckpt = _stream_dirs(spark, "category-totals")
    taxonomy, errors = _t(spark, data_dir, "event_taxonomy"), _t(spark, data_dir, "error_types")
    aggregates.start_category_totals(
        spark, _store_path(data_dir), out, ckpt, taxonomy, errors, app, AVAILABLE_NOW
    ).await_termination()
    return aggregates.read_category_totals(spark, out)


def refresh_stats(spark, data_dir, app=None):
    """The dashboard snapshot recomputed as the store grows and published as a table."""
    out, ckpt = _stream_dirs(spark, "refresh-stats")
    steps = _t(spark, data_dir, "funnel_steps")
    refresh.start_refresh_stats(
        spark, _store_path(data_dir), out, ckpt, steps, app, trigger=AVAILABLE_NOW
    ).await_termination()
    return refresh.read_refresh_stats(spark, out, steps)


def live_dashboard_session(spark, data_dir, app=None):
    """One open dashboard over time: snapshot, counter and feed per refresh, checked for agreement."""
    out, ckpt = _stream_dirs(spark, "dashboard-session")
    steps = _t(spark, data_dir, "funnel_steps")
    refresh.start_dashboard_session(
        spark, _store_path(data_dir), out, ckpt, steps, _t(spark, data_dir, "subscriptions"), app, trigger=AVAILABLE_NOW
    ).await_termination()
    return refresh.read_dashboard_session(spark, out)


def drop_off_guide(spark: SparkSession, data_dir: str, app: str | None = None) -> DataFrame:
    """Where sessions stop in the ordering funnel, and the screen they were last seen on."""
    return sessions.drop_off_guide(_events(spark, data_dir), _t(spark, data_dir, "funnel_steps"), app)


def screen_flow(spark: SparkSession, data_dir: str, app: str | None = None) -> DataFrame:
    """How often users go from one screen to the next, where sessions enter and where they leave."""
    return sessions.screen_flow(_events(spark, data_dir), app)


def stitch_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices grouped into people by the users who signed in on them."""
    return people.stitch_people(_events(spark, data_dir))


def property_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which properties each event type carries, with which JSON types, how often and since when."""
    return views.property_catalog(_events(spark, data_dir))


def session_timeline(spark: SparkSession, data_dir: str, app: str | None = None) -> DataFrame:
    """Per session: first and last event time, events, and which funnel steps it reached."""
    return sessions.session_timeline(_events(spark, data_dir), tables.load(spark, data_dir, "funnel_steps"), app)


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and hour of receipt: the distribution of receipt time less event time."""
    return sessions.ingest_lag(_events(spark, data_dir))


def device_retention(spark: SparkSession, data_dir: str, app: str | None = None) -> DataFrame:
    """Of the devices first seen on a day, how many come back on each later day."""
    return sessions.device_retention(_events(spark, data_dir), app)


def rolling_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices and sessions of each app on each day, in the 7 days and in the 30 days up to it."""
    return usage.rolling_usage(_events(spark, data_dir))
