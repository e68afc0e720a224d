"""Streams over a multi-file store equal the batch queries, across micro-batches and restarts."""

import datetime as dt
import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pulseboard import schema
from pulseboard.operators import by_app, metrics, routing, views
from pulseboard.plans import ingest_job, snapshot
from pulseboard.sources import store, tables
from pulseboard.streaming import aggregates, ingest_stream, refresh

ONE_FILE = 1
AVAILABLE_NOW = {"availableNow": True}


def _rows(df, order=None):
    cols = [F.unix_micros(c).alias(c) if c in ("timestamp", "received_at") else F.col(c) for c in df.columns]
    out = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(out, key=repr) if order is None else out


def _write_in_parts(df, path, parts, key="id"):
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(path)


@pytest.fixture(scope="module")
def split_store(spark, data_root):
    from pulseboard import workspace

    data_dir = os.path.join(data_root, "sf0.01")
    path = workspace.new_folder(spark, "split-store")
    _write_in_parts(tables.load(spark, data_dir, "event_log"), path, 5)
    return data_dir, path


def _dirs(spark, name):
    from pulseboard import workspace

    root = workspace.new_folder(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def _lose_last_commit(checkpoint):
    """As if the process had died just after its last micro-batch wrote its result."""
    commits = Path(checkpoint, "commits")
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)


def test_panels_equal_batch(spark, split_store):
    data_dir, path = split_store
    events = store.read_events(spark, path)
    steps, taxonomy, errors = (tables.load(spark, data_dir, n) for n in ("funnel_steps", "event_taxonomy", "error_types"))

    out, ckpt = _dirs(spark, "kpis")
    aggregates.start_kpis_by_app(spark, path, out, ckpt, AVAILABLE_NOW, ONE_FILE).await_termination()
    assert _rows(aggregates.read_kpis_by_app(spark, out)) == _rows(by_app.kpis_by_app(events))

    out, ckpt = _dirs(spark, "funnel")
    aggregates.start_funnel(spark, path, out, ckpt, steps, None, AVAILABLE_NOW, ONE_FILE).await_termination()
    assert _rows(aggregates.read_funnel(spark, out, steps)) == _rows(metrics.funnel(events, steps))

    out, ckpt = _dirs(spark, "conversion")
    aggregates.start_conversion_by_app(spark, path, out, ckpt, steps, AVAILABLE_NOW, ONE_FILE).await_termination()
    assert _rows(aggregates.read_conversion_by_app(spark, out)) == _rows(by_app.conversion_by_app(events, steps))

    out, ckpt = _dirs(spark, "screens")
    aggregates.start_screen_time(spark, path, out, ckpt, None, AVAILABLE_NOW, ONE_FILE).await_termination()
    assert _rows(aggregates.read_screen_time(spark, out)) == _rows(metrics.screen_time(events))

    out, ckpt = _dirs(spark, "categories")
    aggregates.start_category_totals(spark, path, out, ckpt, taxonomy, errors, None, AVAILABLE_NOW, ONE_FILE).await_termination()
    assert _rows(aggregates.read_category_totals(spark, out)) == _rows(views.category_totals(events, taxonomy, errors))

    out, ckpt = _dirs(spark, "types")
    aggregates.start_events_by_type(spark, path, out, ckpt, "tixhub", AVAILABLE_NOW, ONE_FILE).await_termination()
    assert _rows(aggregates.read_events_by_type(spark, out)) == _rows(metrics.events_by_type(events, "tixhub"))


def test_restart_continues_without_double_counting(spark, data_root):
    from pulseboard import workspace

    data_dir = os.path.join(data_root, "sf0.01")
    history = tables.load(spark, data_dir, "event_log")
    path = workspace.new_folder(spark, "growing-store")
    cut = history.agg(F.percentile_approx("id", 0.5)).first()[0]
    history.where(F.col("id") <= cut).write.parquet(path)
    out, ckpt = _dirs(spark, "restart")
    aggregates.start_kpis_by_app(spark, path, out, ckpt, AVAILABLE_NOW).await_termination()
    history.where(F.col("id") > cut).write.mode("append").parquet(path)
    aggregates.start_kpis_by_app(spark, path, out, ckpt, AVAILABLE_NOW).await_termination()
    assert _rows(aggregates.read_kpis_by_app(spark, out)) == _rows(by_app.kpis_by_app(history))


def test_refresh_publishes_whole_snapshot(spark, split_store):
    data_dir, path = split_store
    steps = tables.load(spark, data_dir, "funnel_steps")
    out, ckpt = _dirs(spark, "refresh")
    refresh.start_refresh_stats(spark, path, out, ckpt, steps, None, trigger=AVAILABLE_NOW,
                                max_files_per_trigger=2).await_termination()
    want = snapshot.stats_snapshot(store.read_events(spark, path), steps)
    assert [tuple(r) for r in refresh.read_refresh_stats(spark, out, steps).collect()] == [tuple(r) for r in want.collect()]


def test_dashboard_session_stays_consistent(spark, split_store):
    data_dir, path = split_store
    steps = tables.load(spark, data_dir, "funnel_steps")
    subscriptions = tables.load(spark, data_dir, "subscriptions")
    out, ckpt = _dirs(spark, "session")

    def run():
        refresh.start_dashboard_session(spark, path, out, ckpt, steps, subscriptions, "tixhub", trigger=AVAILABLE_NOW,
                                        max_files_per_trigger=ONE_FILE).await_termination()
        return refresh.read_dashboard_session(spark, out).collect()

    views_ = run()
    assert len(views_) >= 2
    assert all(v.consistent for v in views_)
    routed = routing.route_events(store.read_events(spark, path), subscriptions).where("app_slug = 'tixhub'").count()
    assert sum(v.deliveries for v in views_) == routed
    _lose_last_commit(ckpt)
    assert run() == views_
    assert views_[-1].total == metrics.total_events(store.read_events(spark, path), "tixhub").first().total


def test_ingest_stream_equals_batch_ingest(spark, data_root):
    from pulseboard import workspace

    data_dir = os.path.join(data_root, "sf0.01")
    batches = tables.load(spark, data_dir, "batches")
    lo, hi = batches.agg(F.min("batch_seq"), F.max("batch_seq")).first()
    cut = lo + (hi - lo) // 2
    landing = workspace.new_folder(spark, "landing")
    _write_in_parts(batches.where(F.col("batch_seq") <= cut), landing, 2, key="batch_seq")

    batch_store = workspace.new_folder(spark, "batch-store")
    store.append_events(tables.load(spark, data_dir, "event_log"), batch_store)
    expected = ingest_job.ingest_batches(spark, batches, batch_store, workspace.new_folder(spark, "batch-work")).new_rows

    stream_store = workspace.new_folder(spark, "stream-store")
    store.append_events(tables.load(spark, data_dir, "event_log"), stream_store)
    root = workspace.new_folder(spark, "ingest-stream")

    def run():
        ingest_stream.start_ingest_stream(
            spark, landing, stream_store, f"{root}/work", f"{root}/checkpoint", AVAILABLE_NOW, max_files_per_trigger=1
        ).await_termination()

    run()
    # More batches land after the stop; one early batch is delivered again.
    _write_in_parts(batches.where(F.col("batch_seq") > cut), landing, 2, key="batch_seq")
    batches.orderBy("batch_seq").limit(3).write.mode("append").parquet(landing)
    run()
    got = ingest_stream.appended_rows(spark, f"{root}/work")
    assert _rows(got) == _rows(expected)
    assert store.read_events(spark, stream_store).count() == tables.load(spark, data_dir, "event_log").count() + got.count()
    receipts = ingest_stream.receipts(spark, f"{root}/work")
    assert receipts.count() == batches.select("batch_seq").distinct().count()


def test_route_events_on_a_stream(spark, split_store):
    data_dir, path = split_store
    subs = tables.load(spark, data_dir, "subscriptions")
    out, ckpt = _dirs(spark, "routed")
    routed = routing.route_events(store.read_event_stream(spark, path, ONE_FILE), subs)
    (routed.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
     .trigger(availableNow=True).start().awaitTermination())
    got = spark.read.parquet(out)
    assert _rows(got) == _rows(routing.route_events(store.read_events(spark, path), subs))


def test_stream_on_a_new_store(spark, data_root):
    from pulseboard import workspace

    data_dir = os.path.join(data_root, "sf0.001")
    history = tables.load(spark, data_dir, "event_log")
    path = workspace.new_folder(spark, "new-store")
    out, ckpt = _dirs(spark, "new-store-types")
    aggregates.start_events_by_type(spark, path, out, ckpt, None, AVAILABLE_NOW).await_termination()
    assert aggregates.read_events_by_type(spark, out).count() == 0
    store.append_events(history, path)
    aggregates.start_events_by_type(spark, path, out, ckpt, None, AVAILABLE_NOW).await_termination()
    assert _rows(aggregates.read_events_by_type(spark, out)) == _rows(metrics.events_by_type(history))


def test_published_versions_are_pruned(spark, split_store):
    _, path = split_store
    out, ckpt = _dirs(spark, "pruned")
    aggregates.start_events_by_type(spark, path, out, ckpt, None, AVAILABLE_NOW, ONE_FILE).await_termination()
    local = out.replace("file:", "")
    versions = [n for n in os.listdir(local) if n.startswith("v=")]
    assert len(versions) == 2
